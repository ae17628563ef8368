"""Tests for large-data code paths (forced on small inputs) and for physical query plans."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    spark_partition_id,
    xxhash64,
)

from certifeed.directory import available_queries
from certifeed.operators import skew
from certifeed.operators.numbering import (
    assign_surrogate_id,
    add_row_number_per_key,
    add_running_total,
)
from certifeed.operators.timeline import join_next_event
from certifeed.workspace import materialize
from tests.support.compare import assert_rows, executed_plan, collect_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")
QUERIES = available_queries()


@pytest.fixture
def lopsided(spark):
    """Return a skewed 900-row DataFrame where a third of the rows have key 0 and a third have a null key."""
    return materialize(
        spark.range(900).selectExpr(
            "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
        )
    )


def max_partition_rows(df) -> int:
    return max(
        row["count"]
        for row in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how, null_safe):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (None, "c"), (1, "d"), (2, "e")],
        "key bigint, label string",
    )
    salted = skew.skew_join(lopsided, lookup_df, ["key"], how, null_safe)
    assert "_salt" in executed_plan(salted)
    assert_rows(
        salted, collect_rows(skew.join_on(lopsided, lookup_df, ["key"], how, null_safe))
    )


def test_salting_spreads_hot_key_across_partitions(lopsided):
    counts = lopsided.groupBy("key").count()
    assert (
        max_partition_rows(
            lopsided.join(counts, "key", "left").where("NOT id <=> count")
        )
        >= 300
    )
    assert (
        max_partition_rows(
            skew.skew_join(lopsided, counts, ["key"], "left").where("NOT id <=> count")
        )
        < 300
    )


def test_hundreds_of_hot_keys_are_all_salted(spark):
    df = spark.range(300 * 40).selectExpr("id", "id % 300 AS key")
    key_counts = df.groupBy(xxhash64("key").alias("key")).agg(count("*").alias("rows"))
    with settings(spark, {"spark.sql.shuffle.partitions": "320"}):
        salted, _ = skew._salt(
            df, df, ["key"], skew._collect_hot_keys(key_counts), "salt"
        )
    assert (
        salted.groupBy("key")
        .agg(count_distinct("salt").alias("pieces"))
        .where("pieces > 1")
        .count()
        == 300
    )


def test_skew_join_computes_derived_input_once(spark, lopsided):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    derived = lopsided.mapInArrow(count_rows, lopsided.schema)
    assert skew.skew_join(derived, spark.range(2).toDF("key"), ["key"]).count() == 301
    assert rows_computed.value == 900


def test_skew_join_handles_hot_keys_on_both_sides(spark, lopsided):
    right = spark.range(120).selectExpr(
        "id AS other", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE id - 1 END AS key"
    )
    assert_rows(
        skew.skew_join_both(lopsided, right, ["key"]),
        collect_rows(lopsided.join(right, "key")),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_ids_follow_sort_order_regardless_of_partitioning(spark, partitions):
    values = random.Random(partitions).sample(range(-(10**12), 10**12), 500)
    df = spark.createDataFrame(
        [(value,) for value in values], "value bigint"
    ).repartition(partitions)
    assert_rows(
        assign_surrogate_id(df, [desc("value")], start=2**40),
        enumerate(sorted(values, reverse=True), start=2**40),
    )


def test_running_total_accumulates_across_partitions(spark):
    amounts = [i % 5 - 1 for i in range(300)]
    df = spark.createDataFrame(list(enumerate(amounts)), "place int, amount int")
    assert_rows(
        add_running_total(df, ["place"], "amount", "total"),
        zip(range(300), amounts, accumulate(amounts)),
    )


def test_row_number_on_skewed_keys_avoids_window_operator(lopsided):
    numbered = add_row_number_per_key(lopsided, ["key"], [desc("id")])
    window_exprs = [
        "row_number() OVER (PARTITION BY key ORDER BY id DESC)",
        "count(*) OVER (PARTITION BY key)",
    ]
    assert_rows(numbered, collect_rows(lopsided.selectExpr("*", *window_exprs)))
    assert "Window" not in executed_plan(numbered)


def test_join_next_event_matches_earliest_event_at_or_after_row(spark):
    events = [(7, 10), (3, 10), (9, 40), (1, 41)]
    df = spark.range(60).selectExpr("id AS row", "if(id < 20, 0, id) AS at")
    joined = join_next_event(
        df,
        "at",
        spark.createDataFrame(events, "event int, happened bigint"),
        "happened",
        "event",
    )
    expected = [
        (
            row_id,
            row_ts,
            *min(
                ((ts, event) for event, ts in events if ts >= row_ts),
                default=(None, None),
            )[::-1],
        )
        for row_id, row_ts in collect_rows(df)
    ]
    assert_rows(joined, expected)


@pytest.mark.parametrize(
    "name",
    ["fiche_statistics", "feed_date_audit", "snapshot_fiche_changes", "partner_churn"],
)
def test_records_are_scanned_and_parsed_once_in_the_jvm(spark, sample_dir, name):
    plan = executed_plan(QUERIES[name](spark, sample_dir))
    assert (
        plan.count("FileScan")
        == plan.count("Generate explode(filter(array(from_xml")
        == 1
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_snapshot_filter_is_pushed_down_and_xml_schema_is_pruned(spark, sample_dir):
    plan = executed_plan(QUERIES["fiche_rome_codes"](spark, sample_dir))
    assert "EqualTo(snapshot_date," in plan
    assert "CODES_ROME" in plan and "PARTENAIRES" not in plan


def test_top_fiches_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = executed_plan(QUERIES["top_fiches_per_occupation"](spark, sample_dir))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("lookup_fiche_children", "In(numero_fiche"),
        ("partner_siret_prefix_search", "StringStartsWith(siret_digits,012)"),
    ],
)
def test_lookup_predicates_are_pushed_down(spark, sample_dir, name, pushed):
    assert pushed in executed_plan(QUERIES[name](spark, sample_dir))
