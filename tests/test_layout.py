"""Tests for merges into the bucketed fiches table and lookups in the Z-ordered partners table, on synthetic data."""

import re
from functools import partial
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from certifeed.operators.merge import apply_changes, upsert
from certifeed.operators.z_order import with_z_order
from certifeed.plans import csv_sync, enrichment, lookups, maintenance, xml_trials
from certifeed.plans.status_refresh import refresh_statuses
from certifeed.registry.layout import (
    LEGACY_PARTNER_TABLE,
    read_partners_by_prefix,
    stage_table,
)
from certifeed.registry.schema import DATA_TABLES, DETAIL_COLUMNS, NUMBER, SCHEMAS
from certifeed.sinks import buckets
from certifeed.sinks.store import Store
from certifeed.sources.tables import discover_tables, read_table, shallow_clone_store
from certifeed.workspace import materialize
from tests.support import brute_force
from tests.support.compare import (
    assert_rows,
    executed_plan,
    collect_rows,
    settings,
    written_plans,
)
from tests.support.plain_reading import open_folder

pytestmark = pytest.mark.usefixtures("as_if_large")


def operators_above_bucketed_scan(plans: list[str]) -> list[str]:
    """Return the ancestor operators of the single bucketed scan in the plans."""
    (plan,) = [plan for plan in plans if "Bucketed: true" in plan]
    nodes = re.findall(r"(?m)^([ :+-]*)(\w+)", plan.partition("Bucketed: true")[0])
    ancestors, depth = [], len(nodes[-1][0])
    for indent, name in reversed(nodes):
        if len(indent) < depth:
            ancestors, depth = [*ancestors, name], len(indent)
    return ancestors


def run_upsert(store: Store, source_df) -> list[tuple]:
    txn = store.begin()
    txn.ensure("table", source_df.schema)
    changes = buckets.merge_in_buckets(
        txn, "table", "key", source_df, partial(upsert, keys=["key"], order=["id"])
    )
    txn.publish()
    return collect_rows(changes)


def add_feed_to_store(store: Store, data_dir: str) -> str:
    """Add the feed_records table to the store and return its root for use as a data directory."""
    txn = store.begin()
    txn.adopt("feed_records", f"{data_dir}/feed_records.parquet")
    txn.publish()
    return store.root


@pytest.mark.parametrize("shuffle_partitions", ["3", "8", "20"])
def test_stored_fiches_are_not_shuffled(spark, awkward_dir, shuffle_partitions):
    store = shallow_clone_store(spark, awkward_dir)
    maintenance.compact_table(store, "fiches")
    with settings(
        spark, {"spark.sql.shuffle.partitions": shuffle_partitions}
    ), written_plans() as plans:
        changes = xml_trials.sync_fiches(spark, add_feed_to_store(store, awkward_dir))
    operators = operators_above_bucketed_scan(plans)
    assert "SortMergeJoin" in operators and "Exchange" not in operators
    assert_rows(changes, brute_force.sync_fiches(open_folder(awkward_dir)))


def test_bucketed_merge_matches_unbucketed_across_rebucketing_and_schema_evolution(
    spark, tmp_path, monkeypatch
):
    store, bucket_counts = Store(spark, str(tmp_path / "it's a störe #1")), []
    reference = spark.range(0).selectExpr("id", "string(id) AS key")
    for step, id_range in enumerate([(0, 3), (2, 5), (0, 0), (1, 400), (7, 8)]):
        batch = spark.range(*id_range).selectExpr(
            f"id + {1000 * step} AS id", "string(if(id % 3 = 0, 0, id)) AS key"
        )
        if step == 3:
            monkeypatch.setattr(buckets, "BUCKET_BYTES", 1)
            monkeypatch.setattr(buckets, "MAX_BUCKETS", 64)
        if step == 4:
            batch = batch.selectExpr("*", "'new' AS note")
            reference = reference.selectExpr("*", "string(NULL) AS note")
        expected = upsert(reference, batch, ["key"], ["id"])
        assert_rows(expected, run_upsert(store, batch))
        reference = spark.createDataFrame(apply_changes(expected).toArrow())
        assert_rows(store.table("table"), collect_rows(reference))
        bucket_counts.append(
            buckets.get_bucket_layout(store.current(), "table", "key").count
        )
    assert bucket_counts == [8, 8, 8, 64, 64] and not spark.catalog.listTables()


def test_small_enrichment_reads_and_rewrites_only_affected_buckets(spark, sample_dir):
    store = shallow_clone_store(spark, sample_dir)
    before = maintenance.compact_table(store, "fiches")
    number = before.table("fiches").first()[NUMBER]
    details = spark.range(1).selectExpr(
        "id", f"'{number}' AS {NUMBER}", *[f"'new' {name}" for name in DETAIL_COLUMNS]
    )
    with written_plans() as plans:
        changes = enrichment.enrich_existing(store, details, ["id"])
    old = set(before.paths("fiches"))
    new = set(store.current().paths("fiches"))
    assert (
        len(old) == len(new) == 8
        and store.unused_folders() == list(old - new)
        and len(old - new) == 1
    )
    assert "Exchange" not in operators_above_bucketed_scan(plans)
    assert_rows(
        changes.where("action != 'keep'").select(NUMBER, "activites_visees"),
        [(number, "new")],
    )
    unchanged_rows = collect_rows(
        before.table("fiches").where(f"{NUMBER} != '{number}'")
    )
    assert_rows(store.table("fiches").where(f"{NUMBER} != '{number}'"), unchanged_rows)
    assert_rows(apply_changes(changes.where("action = 'keep'")), unchanged_rows)


def test_status_refresh_rewrites_only_changed_buckets(spark, sample_dir):
    store = shallow_clone_store(spark, sample_dir)
    before = maintenance.compact_table(store, "fiches")
    number, status = before.table("fiches").select(NUMBER, "actif").first()
    lines = before.table("fiches").selectExpr(
        "1 AS line_id", NUMBER, f"if({NUMBER} = '{number}', 'NEW', actif) actif"
    )
    for expected in ([(number, status, "NEW")], []):
        assert_rows(refresh_statuses(store, lines, ["line_id"]), expected)
        assert len(
            set(store.current().paths("fiches")) - set(before.paths("fiches"))
        ) == len(expected)
        before = store.current()


@pytest.mark.parametrize("unlisted", [[], [7], [0], list(range(40))])
def test_delete_rewrites_only_buckets_with_deleted_fiches(spark, store, unlisted):
    fiches = spark.range(40).selectExpr(
        f"concat('RS', nullif(id, 0)) AS {NUMBER}", "string(id) AS id_fiche"
    )
    blocks = spark.range(40).selectExpr(
        "id", f"concat('RS', nullif(id, 0)) AS {NUMBER}"
    )
    maintenance.set_up(store)
    txn = store.begin()
    stage_table(txn, "fiches", fiches)
    stage_table(txn, "bloc_competences", blocks)
    before = txn.publish()
    listed = fiches.where(~fiches.id_fiche.isin(list(map(str, unlisted))))
    assert csv_sync.remove_unlisted_fiches(store, listed).count() == len(unlisted)
    after = store.current()
    assert_rows(after.table("fiches"), collect_rows(listed))
    retained = [
        (row_id, number)
        for row_id, number in collect_rows(blocks)
        if not number or row_id not in unlisted
    ]
    assert_rows(after.table("bloc_competences"), retained)
    assert len(set(before.paths("fiches")) - set(after.paths("fiches"))) == min(
        len(unlisted), 8
    )
    assert after.number == before.number + bool(unlisted)


def test_csv_sync_does_not_rewrite_unchanged_tables(spark, sample_dir):
    store = shallow_clone_store(spark, sample_dir)
    before = maintenance.compact_table(store, "fiches")
    summary = csv_sync.sync_lines(
        store,
        {"bloc_competences": read_table(spark, sample_dir, "csv_blocs")},
        ["line_id"],
    )
    unchanged_tables = [
        table
        for table in DATA_TABLES
        if store.current().paths(table) == before.paths(table)
    ]
    assert unchanged_tables == ["fiches", "certificateurs", "partenaires"]
    expected = [
        (table, 0, 0, 0, 0, 0, before.table(table).count())
        for table in unchanged_tables
    ]
    assert_rows(summary.where("table_name != 'bloc_competences'"), expected)


def test_lookups_use_bucket_pruning(spark, sample_dir):
    store = shallow_clone_store(spark, sample_dir)
    unbucketed = store.current()
    bucketed = maintenance.compact_table(store, "fiches")
    for numbers in ([], ["RS5000"], ["RS5000", "RNCP37395", "unknown"]):
        fiches = lookups.lookup_fiches(bucketed, numbers)
        assert_rows(fiches, collect_rows(lookups.lookup_fiches(unbucketed, numbers)))
        assert fiches.isEmpty() == (not numbers) and len(fiches.inputFiles()) <= len(
            numbers
        )
    counts = (
        read_partners_by_prefix(unbucketed, "")
        .groupBy("siret_digits")
        .count()
        .where("length(siret_digits) = 14")
    )
    rarest_siret, count = counts.sort("count", "siret_digits").first()
    partners = lookups.lookup_partners_by_siret_prefix(bucketed, rarest_siret)
    assert_rows(
        partners,
        collect_rows(lookups.lookup_partners_by_siret_prefix(unbucketed, rarest_siret)),
    )
    assert 0 < sum("bucket=" in file for file in partners.inputFiles()) <= count < 8


def test_z_values_sort_grid_in_z_order(spark):
    grid = spark.range(16).selectExpr(
        "id", "concat('RNCP', id div 4) AS row", "nullif(string(id % 4), '0') AS column"
    )
    sorted_ids = [
        row.id
        for row in with_z_order(grid, ["row", "column"], "place")
        .sort("place")
        .collect()
    ]
    assert sorted_ids == [0, 1, 4, 5, 2, 3, 6, 7, 8, 9, 12, 13, 10, 11, 14, 15]


def test_single_key_z_order_preserves_string_order_and_uses_codegen(spark):
    keys = [None, "", "${a}", "'", "\\", "a\nb", "b", "é", "\U0001f600"]
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    z_order_df = with_z_order(df, ["key"], "place")
    z_values = [z_value for _, z_value in z_order_df.sort("key").collect()]
    assert z_values == sorted(z_values) and len(set(z_values)) == len(keys) - 1
    project_nodes = [
        line for line in executed_plan(z_order_df).splitlines() if "Project" in line
    ]
    assert project_nodes and all(
        "*(1)" in node and "from_json" not in node for node in project_nodes
    )
    assert with_z_order(df.limit(0), ["key"], "place").isEmpty()


def test_max_resolution_z_order_stays_below_jit_method_size_limit(spark, capsys):
    grid = spark.range(1 << 20).selectExpr(
        "id", "string(id div 1024) AS row", "string(id % 1024) AS column"
    )
    z_order_df = with_z_order(materialize(grid), ["row", "column"], "place")
    z_order_df.explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000 * 3 / 4
    )
    for key, mask in {"row": 0xAAAAA, "column": 0x55555}.items():
        ranks = [
            rank
            for _, rank in sorted(
                collect_rows(z_order_df.selectExpr(key, f"place & {mask}").distinct())
            )
        ]
        assert len(ranks) == 1024 and ranks == sorted(ranks) and len(set(ranks)) > 512


def test_single_partners_table_supports_row_group_skipping_by_number_and_siret(
    spark, store
):
    partners = spark.range(60_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'RS5000', concat('RNCP', 30000 + pmod(hash(id), 5000))) AS numero_fiche",
        "'name' AS nom_partenaire",
        "if(id % 50 = 0, NULL, format_string('%03d %011d', pmod(hash(id, 1), 1000), id)) AS siret_partenaire",
        "'train' AS habilitation_partenaire",
    )
    txn = store.begin()
    txn.create(LEGACY_PARTNER_TABLE, partners.schema)
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        stage_table(txn, "partenaires", partners)
    version = txn.publish()
    assert (
        version.names() == ["partenaires"]
        and version.schema("partenaires") == SCHEMAS["partenaires"]
    )

    groups = [
        pq.read_metadata(urlparse(file).path).row_group(0)
        for file in version.table("partenaires").inputFiles()
    ]
    assert len(groups) == 64 and max(group.num_rows for group in groups) < 2000
    numbers = [f"RNCP{n}" for n in range(30100, 35000, 250)]
    sirets = map(str, range(100, 999, 45))
    for column_index, prefixes in {1: numbers, 5: sirets}.items():
        column_stats = [group.column(column_index).statistics for group in groups]
        scanned = [
            sum(
                stats.min[: len(prefix)] <= prefix <= stats.max
                for stats in column_stats
            )
            for prefix in prefixes
        ]
        assert sum(scanned) / len(scanned) <= 64 / 4 and not any(
            stats.null_count for stats in column_stats
        )
    result = read_partners_by_prefix(version, "012").drop("siret_digits")
    assert_rows(result, collect_rows(partners.where("siret_partenaire LIKE '012%'")))


@pytest.mark.parametrize("prefix", ["", "012"])
def test_partner_lookup_matches_with_and_without_clustering(spark, awkward_dir, prefix):
    expected = collect_rows(
        read_partners_by_prefix(discover_tables(spark, awkward_dir), prefix)
    )
    clustered = lookups.cluster_children(
        shallow_clone_store(spark, awkward_dir), ["partenaires"]
    )
    assert expected
    assert_rows(read_partners_by_prefix(clustered, prefix), expected)
