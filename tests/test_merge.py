import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from certifeed.operators import merge
from certifeed.operators.columns import (
    add_missing_columns,
    conform_columns,
    union_feeds,
)
from certifeed.operators.constraints import (
    find_key_violations,
    find_orphans,
    count_table_rows,
)
from certifeed.operators.dedupe import dedupe_first, dedupe_last
from tests.support.compare import assert_rows, collect_rows

KEY, ORDER = ["key"], ["line"]


def create_target_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "own") for row in rows], "key int, value string, extra string"
    ).coalesce(2)


def create_source_df(spark, rows):
    numbered_rows = [(line_no, *row) for line_no, row in enumerate(rows)]
    return spark.createDataFrame(
        numbered_rows, "line int, key int, value string"
    ).coalesce(2)


@pytest.fixture
def target(spark):
    return create_target_df(spark, [(1, "a"), (2, "b")])


@pytest.fixture
def source(spark):
    return create_source_df(spark, [(2, "x"), (2, None), (3, "c"), (3, "d")])


def test_insert_missing_keeps_duplicate_source_keys(target, source):
    assert_rows(
        merge.insert_missing(target, source, KEY),
        [(1, "a", "own"), (2, "b", "own"), (3, "c", None), (3, "d", None)],
    )


def test_delete_missing_still_deletes_when_source_has_null_key(spark, target):
    assert_rows(
        merge.delete_missing(
            target, create_source_df(spark, [(2, "x"), (None, "y")]), KEY
        ),
        [(2, "b", "own")],
    )


def test_cascade_delete_keeps_children_with_null_foreign_key(spark):
    children = create_target_df(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    deleted_parents = create_source_df(spark, [(1, ""), (None, "")])
    assert_rows(
        merge.cascade_delete(children, deleted_parents, KEY).select("value"),
        [("c",), ("d",)],
    )


@pytest.mark.parametrize("buckets", [None, 4])
def test_update_overwrites_with_the_last_row_even_if_null(target, source, buckets):
    changes = merge.update_matched(target, source, KEY, ORDER, buckets=buckets)
    assert_rows(changes, [(1, "a", "own", "keep"), (2, None, "own", "update")])


def test_upsert_preserves_target_only_rows_and_columns(target, source):
    changes = merge.upsert(target, source, KEY, ORDER)
    assert_rows(
        changes,
        [(1, "a", "own", "keep"), (2, None, "own", "update"), (3, "d", None, "insert")],
    )


def test_additive_sync_preserves_ids_and_continues_the_sequence(target, source):
    changes = merge.sync_additive(
        target.selectExpr("key * 10L AS id", "key", "value"), source, KEY, ORDER
    )
    assert_rows(
        changes,
        [
            (10, 1, "a", "keep"),
            (20, 2, None, "update"),
            (21, 3, "c", "insert"),
            (22, 3, "d", "insert"),
        ],
    )
    assert (
        merge.sync_additive(merge.apply_changes(changes), source, KEY, ORDER).count()
        == 4
    )


def test_upsert_coalesce_keeps_first_name_and_last_non_null_site(spark):
    rows = [
        (1, 1, "A", None),
        (2, 1, "B", "w"),
        (3, 1, "C", None),
        (4, 2, None, None),
        (5, 2, "D", None),
    ]
    df = spark.createDataFrame(rows, "line int, key int, name string, site string")
    assert_rows(
        merge.upsert_coalesce(df, KEY, ORDER, ["name"], ["site"]),
        [(1, "A", "w"), (2, None, None)],
    )


def test_split_by_existence_does_not_drop_or_duplicate_rows(spark, source):
    matched_df, unmatched_df = merge.split_by_existence(
        source, create_target_df(spark, [(2, "a"), (2, "b")]), KEY
    )
    assert_rows(matched_df.select("line"), [(0,), (1,)])
    assert_rows(unmatched_df.select("line"), [(2,), (3,)])


def test_dedupe_keeps_whole_rows(source):
    assert_rows(dedupe_first(source, KEY, ORDER), [(2, 0, "x"), (3, 2, "c")])
    assert_rows(dedupe_last(source, KEY, ORDER), [(2, 1, None), (3, 3, "d")])


def test_constraint_checks(spark, target):
    source_df = create_source_df(spark, [(2, "x"), (2, "y"), (3, "z"), (None, "n")])
    assert_rows(
        find_key_violations(source_df, KEY),
        [(2, 2, "duplicate"), (None, 1, "null_key")],
    )
    assert_rows(find_orphans(source_df, target, "key").select("value"), [("z",)])
    assert_rows(
        count_table_rows({"some": source_df, "none": source_df.limit(0)}),
        [("some", 4), ("none", 0)],
    )


def test_schema_alignment(target, source):
    evolved_df = add_missing_columns(target, source.schema)
    assert add_missing_columns(evolved_df, source.schema).columns == [
        "key",
        "value",
        "extra",
        "line",
    ]
    assert_rows(conform_columns(target, ["value", "KEY"]), [("a", None), ("b", None)])
    assert_rows(
        union_feeds([target, source]).groupBy("feed_no").count(), [(1, 2), (2, 4)]
    )


ROWS = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, "a", "b"])),
    max_size=6,
)


@settings(max_examples=8, deadline=None, database=None)
@given(stored=ROWS, lines=ROWS)
def test_mirror_sync_matches_latest_source_values_and_is_idempotent(
    spark, stored, lines
):
    source = create_source_df(spark, lines)
    synced_df = merge.apply_changes(
        merge.sync_mirror(create_target_df(spark, stored), source, KEY, ORDER)
    )
    assert set(collect_rows(synced_df.drop("extra"))) == set(dict(lines).items())
    assert_rows(
        merge.apply_changes(merge.sync_mirror(synced_df, source, KEY, ORDER)),
        collect_rows(synced_df),
    )
