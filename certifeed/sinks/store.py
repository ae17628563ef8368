"""A versioned store of Parquet tables with atomic multi-table commits.

    <root>/runs/<run>/<table>/     immutable data written by one run
    <root>/versions/<number>.json  manifest listing each table's directories

A run stages its tables in its own directory and publishes them by adding a single manifest.
Readers resolve tables through the latest manifest, so they never see a partial write or a mix of two
runs. No version references data staged by an interrupted run. An in-process retry replaces that staged
data. Nothing else is ever deleted: `Store.unused_folders` lists what an operator can safely remove.
"""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from certifeed.filesystem import Location, ManagedDirectory
from certifeed.operators.columns import create_empty_table, union_all
from certifeed.operators.merge import ACTION, DELETE
from certifeed.sinks.outputs import write_clustered


class PublishConflict(RuntimeError):
    """A concurrent run published first, so this run's tables are based on a stale version."""


def _version_file(spark: SparkSession, root: str, number: int) -> Location:
    return Location(spark, f"{root}/versions/{number:012d}.json")


def _get_merge_count(path: str) -> int:
    return int(path.rpartition("/")[2].partition(".merged-")[2] or 0)


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_table(spark, schema)
    )


class Version:
    """A snapshot of a store's tables and the job metadata (`marks`) saved with them."""

    def __init__(
        self,
        spark: SparkSession,
        number: int,
        tables: dict[str, dict],
        marks: dict[str, Any],
    ):
        self.spark = spark
        self.number = number
        self.marks = marks
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories, or an empty list if it is missing or newly created."""
        return list(self._tables[name]["paths"]) if name in self else []

    def schema(self, name: str) -> StructType:
        entry = self._tables[name]
        if "schema" not in entry:
            entry["schema"] = self.spark.read.parquet(
                *entry["paths"]
            ).schema.jsonValue()
        return StructType.fromJson(entry["schema"])

    def table(self, name: str) -> DataFrame:
        return read_folders(self.spark, self.schema(name), self.paths(name))


class Draft(Version):
    """The unpublished next version of a store. Different tables may be staged from different threads."""

    def __init__(self, root: str, base: Version):
        super().__init__(
            base.spark, base.number + 1, dict(base._tables), dict(base.marks)
        )
        self.base = base
        self._root = root
        self._staging = ManagedDirectory(
            self.spark, f"{root}/runs", f"{self.number:012d}"
        )
        self._folder = self._staging.qualified()
        self._may_be_published = False

    def abandon(self) -> None:
        """Delete the staged data and roll back to the base version, unless a publish was already attempted."""
        if not self._may_be_published:
            self._staging.remove()
            self._tables, self.marks = dict(self.base._tables), dict(self.base.marks)

    def folder(self, label: str) -> str:
        """Return a path inside this draft's staging directory."""
        return f"{self._folder}/{label}"

    def register(self, name: str, paths: Sequence[str], schema: StructType) -> None:
        """Register `paths` as a table's data directories. Their files may contain columns not in `schema`."""
        self._tables[name] = {
            "paths": list(paths),
            "schema": schema.toNullable().jsonValue(),
        }

    def adopt(self, name: str, path: str) -> None:
        """Register an existing Parquet table in place. Its files are never modified."""
        self._tables[name] = {"paths": [Location(self.spark, path).qualified()]}

    def share(self, name: str, source_version: Version) -> None:
        """Reference a table from another store without copying its data."""
        self._tables[name] = source_version._tables[name]

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table with the given schema, replacing any existing one."""
        self.register(name, [], schema)

    def ensure(self, name: str, schema: StructType) -> None:
        """Create the table if it does not exist, or add missing columns, which are null for existing rows."""
        current_schema = self.schema(name) if name in self else StructType()
        missing_fields = [
            field for field in schema if field.name not in current_schema.names
        ]
        if missing_fields:
            self.register(
                name,
                self.paths(name),
                StructType([*current_schema.fields, *missing_fields]),
            )

    def replace(self, name: str, df: DataFrame, cluster_by: Sequence[str] = ()) -> None:
        """Stage `df` as a full replacement of the table."""
        path = f"{self._folder}/{name}"
        write_clustered(df, path, cluster_by)
        self.register(name, [path], df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Stage an append, which may add new columns. Existing files are not rewritten."""
        existing_paths = self.paths(name)
        self.replace(
            name,
            (
                union_all([create_empty_table(self.spark, self.schema(name)), df])
                if name in self
                else df
            ),
        )
        self.register(name, [*existing_paths, *self.paths(name)], self.schema(name))

    def _write_split(
        self, folder: str, df: DataFrame, column: str, cluster_by: Sequence[str] = ()
    ) -> dict[str, str]:
        """Write `df` partitioned by `column` and map each value to its path. Values must not need path escaping."""
        path = f"{self._folder}/{folder}"
        write_clustered(df, path, cluster_by, split_by=[column])
        partition_dirs = [
            child
            for child in Location(self.spark, path).children()
            if child.startswith(f"{column}=")
        ]
        return {
            dirname.partition("=")[2]: f"{path}/{dirname}" for dirname in partition_dirs
        }

    def append_routed(self, df: DataFrame, column: str) -> DataFrame:
        """Append each row to the new or existing table named in `column`, in one write. Return the written rows."""
        for name, path in self._write_split("routed", df, column).items():
            schema = self.schema(name) if name in self else df.drop(column).schema
            self.register(name, [*self.paths(name), path], schema)
        return self.spark.read.schema(df.schema).parquet(f"{self._folder}/routed")

    def consolidate(self, name: str, fan_in: int) -> None:
        """Compact a table's last `fan_in` directories into one while they share the same compaction level.

        Run after every append, this keeps directory count and write amplification logarithmic in the number of appends.
        """
        paths = self.paths(name)
        schema = self.schema(name)
        while (
            len(paths) >= fan_in
            and len({_get_merge_count(path) for path in paths[-fan_in:]}) == 1
        ):
            compacted_path = (
                f"{self._folder}/{name}.merged-{_get_merge_count(paths[-1]) + 1}"
            )
            write_clustered(
                self.spark.read.schema(schema).parquet(*paths[-fan_in:]), compacted_path
            )
            paths[-fan_in:] = [compacted_path]
            self.register(name, paths, schema)

    def apply(
        self, name: str, changes_df: DataFrame, cluster_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage the result of applying a change set and return the change set as written.

        One write serves both: the output is partitioned by action, and the table omits the delete partition.
        """
        paths_by_action = self._write_split(name, changes_df, ACTION, cluster_by)
        self.register(
            name,
            [path for action, path in paths_by_action.items() if action != DELETE],
            self.schema(name),
        )
        return self.spark.read.schema(changes_df.schema).parquet(
            f"{self._folder}/{name}"
        )

    def drop(self, name: str) -> None:
        """Drop the table from the next version. Its files are retained for readers of earlier versions."""
        self._tables.pop(name, None)

    def has_changes(self) -> bool:
        return self._tables != self.base._tables or self.marks != self.base.marks

    def publish(self, **marks: Any) -> Version:
        """Atomically commit all staged tables and `marks`. No version is created if nothing changed."""
        self.marks.update(marks)
        if not self.has_changes():
            return self.base
        self._may_be_published = True
        manifest = Location(self.spark, f"{self._folder}/version.json")
        manifest.write_text(json.dumps({"tables": self._tables, "marks": self.marks}))
        if not manifest.move_to(_version_file(self.spark, self._root, self.number)):
            raise PublishConflict(
                f"version {self.number} of {self._root} was published by another run"
            )
        return Version(self.spark, self.number, self._tables, self.marks)


class Store:
    """Versioned tables under one root directory, supporting a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).qualified()
        manifests = Location(spark, f"{self.root}/versions").children()
        self._newest = int(manifests[-1].removesuffix(".json")) if manifests else 0

    def current(self) -> Version:
        """Return the latest published version. Reuse it for consistent reads across tables."""
        # Use a local counter because threads may share a store.
        latest = self._newest
        while _version_file(self.spark, self.root, latest + 1).exists():
            latest += 1
        self._newest = latest
        return self.version(latest)

    def version(self, number: int) -> Version:
        """Return the store's snapshot at the given version. Version 0 has no tables."""
        if not number:
            return Version(self.spark, 0, {}, {})
        return Version(
            self.spark,
            number,
            **json.loads(_version_file(self.spark, self.root, number).read_text()),
        )

    def table(self, name: str) -> DataFrame:
        return self.current().table(name)

    def begin(self, previous_draft: Draft | None = None) -> Draft:
        """Start a draft of the next version, first abandoning an earlier attempt's `previous_draft` if given."""
        if previous_draft:
            previous_draft.abandon()
        return Draft(self.root, self.current())

    def unused_folders(self, kept_versions: int = 1) -> list[str]:
        """List the superseded or orphaned table directories not referenced by the latest `kept_versions` versions.

        Data staged by a run that could still publish is excluded.
        """
        if kept_versions < 1:
            raise ValueError("at least the current version must be kept")
        latest = self.current().number
        retained = map(
            self.version, range(max(latest - kept_versions, 0) + 1, latest + 1)
        )
        live_paths = {
            path
            for version in retained
            for name in version.names()
            for path in version.paths(name)
        }
        live_parents = {path.rpartition("/")[0] for path in live_paths}
        runs = Location(self.spark, f"{self.root}/runs").children()
        inactive_runs = [
            f"{self.root}/runs/{run}"
            for run in runs
            if int(run.partition("-")[0]) <= latest
        ]
        table_dirs = [
            f"{run}/{table}"
            for run in inactive_runs
            for table in Location(self.spark, run).children()
        ]
        partition_dirs = [
            f"{table_dir}/{child}"
            for table_dir in sorted(live_parents.intersection(table_dirs))
            for child in Location(self.spark, table_dir).children()
            if "=" in child
        ]
        return [
            path
            for path in table_dirs + partition_dirs
            if path not in live_paths and path not in live_parents
        ]
