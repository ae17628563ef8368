from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from certifeed import workspace
from certifeed.plans import maintenance
from certifeed.registry.schema import SCHEMAS, STORE_TABLES
from certifeed.sinks.outputs import write_output
from certifeed.sinks.store import PublishConflict, Store
from certifeed.sources.tables import discover_tables, read_table, shallow_clone_store
from tests.support.compare import assert_rows


def publish(store: Store, **tables):
    draft = store.begin()
    for name, df in tables.items():
        draft.replace(name, df)
    return draft.publish()


def input_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_publish_is_atomic_across_tables(spark, store):
    first_version = publish(store, one=spark.range(1), two=spark.range(1))
    draft = store.begin()
    draft.replace("one", spark.range(5))
    draft.replace("two", spark.range(5))
    assert [store.table(name).count() for name in ("one", "two")] == [1, 1]
    draft.publish()
    assert [
        Store(spark, store.root).table(name).count() for name in ("one", "two")
    ] == [5, 5]
    assert (
        first_version.table("one").count() == store.version(1).table("two").count() == 1
    )


def test_publishing_stale_draft_raises_conflict(spark, store):
    stale_draft = store.begin()
    stale_draft.replace("one", spark.range(9))
    publish(store, one=spark.range(1))
    with pytest.raises(PublishConflict):
        stale_draft.publish()
    assert store.table("one").count() == 1


def test_unused_folders_lists_abandoned_draft_after_later_publish(spark, store):
    abandoned_draft = store.begin()
    abandoned_draft.replace("one", spark.range(9))
    assert store.unused_folders() == []
    publish(store, one=spark.range(1))
    assert store.unused_folders() == abandoned_draft.paths("one")


def test_restart_removes_only_its_own_unpublished_files(spark, store):
    published_files = input_files(publish(store, one=spark.range(1)).table("one"))
    interrupted_draft = store.begin()
    other_draft = store.begin()
    for draft in (interrupted_draft, other_draft):
        draft.replace("one", spark.range(9))
    staged_files = input_files(interrupted_draft.table("one"))
    restarted_draft = store.begin(interrupted_draft)
    restarted_draft.replace("one", spark.range(2))
    published_files += input_files(restarted_draft.publish().table("one"))
    store.begin(restarted_draft)
    assert staged_files and not any(file.exists() for file in staged_files)
    assert all(file.exists() for file in published_files) and store.unused_folders(
        kept_versions=2
    ) == other_draft.paths("one")


def test_consolidation_limits_part_count(spark, store):
    part_counts = []
    for batch in range(6):
        draft = store.begin()
        draft.append("log", spark.range(batch, batch + 1))
        draft.consolidate("log", fan_in=2)
        part_counts.append(len(draft.publish().paths("log")))
    assert part_counts == [1, 1, 2, 1, 2, 2]
    assert_rows(store.table("log"), [(batch,) for batch in range(6)])


def test_unused_folders_lists_superseded_table_from_run_still_in_use(spark, store):
    first_version = publish(store, replaced=spark.range(1), kept=spark.range(1))
    draft = store.begin()
    draft.apply("replaced", spark.sql("SELECT 1L AS id, 'insert' AS action"))
    draft.publish()
    assert store.unused_folders() == first_version.paths("replaced")
    assert store.unused_folders(kept_versions=2) == []


def test_append_evolves_schema_without_rewriting_existing_files(spark, store):
    existing_files = input_files(
        publish(store, log=spark.sql("SELECT 1 AS id")).table("log")
    )
    draft = store.begin()
    draft.append("log", spark.sql(f"SELECT 'new' AS note, {2**40} AS id"))
    log_df = draft.publish().table("log")
    assert_rows(log_df, [(1, None), (2**40, "new")])
    assert set(existing_files) < set(input_files(log_df))
    compacted_version = maintenance.compact_table(store, "log")
    assert (
        len(compacted_version.paths("log")) == 1
        and compacted_version.table("log").count() == 2
    )


def test_set_up_creates_declared_tables_once(store):
    version = maintenance.set_up(store)
    assert all(
        version.table(name).schema == SCHEMAS[name] and version.table(name).isEmpty()
        for name in STORE_TABLES
    )
    assert maintenance.set_up(store).number == version.number


def test_truncate_preserves_schema_and_is_atomic(spark, awkward_dir):
    store = shallow_clone_store(spark, awkward_dir)
    original_df = store.table("fiches")
    with pytest.raises(LookupError):
        maintenance.truncate_tables(store, ["fiches", "rncp"])
    assert not store.table("fiches").isEmpty()
    truncated_version = maintenance.truncate_tables(store, ["fiches"])
    assert (
        truncated_version.table("fiches").schema == original_df.schema
        and truncated_version.table("fiches").isEmpty()
    )
    assert (
        maintenance.truncate_tables(store, ["fiches"]).number
        == truncated_version.number
    )
    assert not read_table(spark, awkward_dir, "fiches").isEmpty()


def test_store_can_be_read_as_data_folder(spark, store, awkward_dir):
    maintenance.set_up(store, discover_tables(spark, awkward_dir))
    assert read_table(spark, store.root, "fiches").columns == SCHEMAS["fiches"].names
    cloned_df = shallow_clone_store(spark, store.root).table("partenaires")
    assert cloned_df.count() == read_table(spark, awkward_dir, "partenaires").count()


def test_clustered_output_is_range_partitioned_and_splits_skewed_key(
    spark, as_if_large
):
    skewed_df = spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, hash(id)) AS key")
    keys_per_file = sorted(
        pq.read_table(file)["key"].to_pylist()
        for file in input_files(write_output(skewed_df, cluster_by=["key", "id"]))
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert keys == sorted(keys) and max(map(len, keys_per_file)) < 300


def test_existing_output_is_never_overwritten(spark, tmp_path):
    with pytest.raises(AnalysisException):
        write_output(spark.range(1), str(tmp_path))


def test_only_temporary_tables_are_removed(spark):
    persistent_files = input_files(workspace.materialize(spark.range(1)))
    with workspace.temporary_tables(spark):
        temp_files = input_files(workspace.materialize(spark.range(1)))
        assert all(
            file.is_relative_to(urlparse(workspace.get_shared_folder(spark)).path)
            for file in temp_files
        )
    assert all(file.exists() for file in persistent_files) and not any(
        file.exists() for file in temp_files
    )
