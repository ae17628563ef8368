"""Command-line interface: `python -m certifeed <command>`. A refused sync exits with status 1."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, time, timedelta
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from certifeed.directory import available_queries
from certifeed.filesystem import Location
from certifeed.plans import (
    csv_sync,
    database_sync,
    enrichment,
    inspection,
    lookups,
    maintenance,
    xml_runs,
    xml_sync,
)
from certifeed.plans.refusal import SyncRefused
from certifeed.plans.run_log import DEFAULT_SOURCE
from certifeed.plans.status_refresh import refresh_statuses
from certifeed.registry.schema import FICHES, STORE_TABLES
from certifeed.reports.entitlements import check_claims
from certifeed.session import create_session
from certifeed.sinks.database import Database
from certifeed.sinks.store import Store
from certifeed.sources import feed
from certifeed.sources.catalog import scan_resource_catalog
from certifeed.sources.tables import (
    discover_tables,
    read_table,
    stream_files,
    stream_table,
)
from certifeed.streaming import arrivals, inbox, records, scheduled, snapshots
from certifeed.workspace import temporary_tables

Options = argparse.Namespace

_KEYED_TABLES = (
    records.LATEST_FICHES,
    records.HOURLY_VOLUMES,
    records.OBSERVATIONS,
    records.STATUS_CHANGES,
    arrivals.RESOURCES,
)


def _read_catalog_and_landing(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, DataFrame]:
    is_json = options.catalog.endswith(".json")
    responses = (
        scan_resource_catalog(spark, options.catalog)
        if is_json
        else spark.read.parquet(options.catalog)
    )
    return responses, spark.read.parquet(options.landing)


def _set_up(spark: SparkSession, options: Options) -> None:
    """Create a store's missing tables, or import them from a directory of Parquet tables."""
    maintenance.set_up(
        Store(spark, options.store),
        options.tables and discover_tables(spark, options.tables),
    )


def _sync_catalog(spark: SparkSession, options: Options) -> None:
    """Sync the latest RNCP and RS exports listed in the catalog."""
    xml_sync.sync_latest_exports(
        Store(spark, options.store),
        *_read_catalog_and_landing(spark, options),
        options.source,
    )


def _sync_xml(spark: SparkSession, options: Options) -> None:
    """Sync the XML files or ZIP archives of a single export."""
    xml_sync.sync_xml(Store(spark, options.store), options.files, options.source)


def _try_xml(spark: SparkSession, options: Options) -> DataFrame:
    """Dry-run a separate sync for each directory's files and show the resulting row counts."""
    return xml_runs.count_rows_after_runs(
        xml_runs.dry_run_folders(Store(spark, options.store), options.files)
    )


def _choose_run(spark: SparkSession, options: Options) -> None:
    """Sync one of the directories from the last dry run."""
    xml_runs.choose_run(
        Store(spark, options.store),
        Location(spark, options.folder).qualified(),
        options.source,
    )


def _sync_feed(spark: SparkSession, options: Options) -> None:
    """Sync the latest snapshot of a data directory's record feed."""
    snapshot = feed.read_latest_snapshot(spark, options.data_dir)
    xml_sync.sync_records(Store(spark, options.store), snapshot, source=options.source)


def _sync_csv(spark: SparkSession, options: Options) -> DataFrame:
    """Reconcile the store with the files of a CSV export."""
    return csv_sync.sync_csv(Store(spark, options.store), options.files)


def _refresh_statuses(spark: SparkSession, options: Options) -> DataFrame:
    """Update only the statuses from a data directory's CSV export and show those that changed."""
    csv_rows = read_table(spark, options.data_dir, "csv_standard")
    return refresh_statuses(Store(spark, options.store), csv_rows, ["line_id"])


def _sync_database(spark: SparkSession, options: Options) -> None:
    """Sync the XML files of one export into a relational database."""
    database_sync.sync_xml_to_database(
        Database(spark, options.url), options.files, options.source
    )


def _enrich(spark: SparkSession, options: Options) -> None:
    """Overwrite the long text fields of existing fiches from XML files."""
    enrichment.enrich_from_xml(Store(spark, options.store), options.files)


def _enrich_day(spark: SparkSession, options: Options) -> None:
    """Overwrite the long text fields of existing fiches from one day's RNCP export, if there is one."""
    enrichment.enrich_for_day(
        Store(spark, options.store),
        *_read_catalog_and_landing(spark, options),
        options.day,
    )


def _preview(spark: SparkSession, options: Options) -> DataFrame:
    """Show the feed version, record count and first records of XML files or ZIP archives."""
    return inspection.preview_files(spark, options.files, options.records)


def _look_up(spark: SparkSession, options: Options) -> DataFrame:
    """Show one certification as published in XML files or ZIP archives."""
    return inspection.look_up_in_files(spark, options.files, options.number)


def _follow(spark: SparkSession, options: Options) -> None:
    """Process the data that has landed in a data directory since the last run with this checkpoint."""
    sink_args = Store(spark, options.store), options.checkpoint, options.every
    source_table = {"archives": "landed_files", "resources": "catalog_responses"}.get(
        options.stream, "feed_records"
    )
    stream = stream_table(spark, options.data_dir, source_table)
    manifests = stream_files(spark, options.data_dir, "snapshot_manifests")
    schedule = scheduled.Schedule(options.at, timedelta(minutes=options.patience))
    launchers = {
        "schedule": lambda: scheduled.run_scheduled_sync(
            options.data_dir, *sink_args, schedule
        ),
        "snapshots": lambda: snapshots.start_snapshot_sync(
            stream, manifests, *sink_args, schedule.patience
        ),
        "latest": lambda: records.start_fiche_upsert(stream, *sink_args),
        "volumes": lambda: records.start_hourly_volumes(stream, *sink_args),
        "status": lambda: records.start_status_changes(
            stream, read_table(spark, options.data_dir, FICHES), *sink_args
        ),
        "archives": lambda: arrivals.start_archive_ingest(stream, *sink_args),
        "resources": lambda: arrivals.start_resource_watch(stream, *sink_args),
    }
    launchers[options.stream]().awaitTermination()


def _status(spark: SparkSession, options: Options) -> DataFrame:
    """Show a store's tables and their sizes."""
    version = Store(spark, options.store).current()
    return maintenance.get_table_status(
        version, list(dict.fromkeys([*STORE_TABLES, *version.names()]))
    )


def _show(spark: SparkSession, options: Options) -> DataFrame:
    """Show one table of a store at the current or an earlier version."""
    store = Store(spark, options.store)
    version = store.version(options.version) if options.version else store.current()
    if options.table not in version:
        sys.exit(
            f"version {version.number} has no table {options.table}, only: {', '.join(version.names())}"
        )
    keyed_tables = {table.name: table for table in _KEYED_TABLES}
    return (
        keyed_tables[options.table].read(version)
        if options.table in keyed_tables
        else version.table(options.table)
    )


def _fiches(spark: SparkSession, options: Options) -> DataFrame:
    """Show the stored fiches with the given numbers."""
    return lookups.lookup_fiches(Store(spark, options.store).current(), options.numbers)


def _children(spark: SparkSession, options: Options) -> DataFrame:
    """Show the certifiers, partners and skill blocks of the given fiches."""
    return lookups.lookup_children(
        Store(spark, options.store).current(), options.numbers
    )


def _partners(spark: SparkSession, options: Options) -> DataFrame:
    """Show the partners whose SIRET starts with the given prefix."""
    return lookups.lookup_partners_by_siret_prefix(
        Store(spark, options.store).current(), options.prefix
    )


def _check_claims(spark: SparkSession, options: Options) -> DataFrame:
    """Check whether each claim's establishment is authorized to deliver the claimed certification."""
    return check_claims(
        spark.read.parquet(options.claims), Store(spark, options.store).current()
    )


def _truncate(spark: SparkSession, options: Options) -> None:
    """Truncate the given tables in one operation, keeping their schemas."""
    maintenance.truncate_tables(Store(spark, options.store), options.names)


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact tables into their configured layout, after many appends or an import."""
    for name in options.names:
        maintenance.compact_table(Store(spark, options.store), name)


def _unused(spark: SparkSession, options: Options) -> None:
    """List the directories that a store's latest versions no longer reference."""
    for directory in Store(spark, options.store).unused_folders(options.keep):
        print(directory)


def _parse_parameter(text: str, annotation: Any) -> Any:
    if get_origin(annotation) is Sequence:
        return text.split(",")
    target_type = next(iter(get_args(annotation)), annotation)
    return date.fromisoformat(text) if target_type is date else target_type(text)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a query on a data directory without modifying it."""
    query = available_queries()[options.query]
    parameters = inspect.signature(query).parameters
    overrides = dict(setting.split("=", 1) for setting in options.set)
    if unknown := overrides.keys() - list(parameters)[2:]:
        sys.exit(f"{options.query} has no parameter {', '.join(sorted(unknown))}")
    return query(
        spark,
        options.data_dir,
        **{
            name: _parse_parameter(text, parameters[name].annotation)
            for name, text in overrides.items()
        },
    )


def _list_queries() -> None:
    for name, query in available_queries().items():
        parameters = "".join(
            f" [{parameter}]"
            for parameter in list(inspect.signature(query).parameters)[2:]
        )
        print(f"{name}{parameters}\n    {inspect.getdoc(query).splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    argument_specs = {
        "store": {"help": "root folder of the store"},
        "data_dir": {"help": "folder of <table>.parquet tables"},
        "files": {"nargs": "+", "help": "files, in load order"},
        "folder": {"help": "a folder whose files were tried"},
        "url": {"help": "JDBC url"},
        "table": {"help": "a name shown by the status command"},
        "names": {"nargs": "+", "metavar": "table"},
        "number": {"help": "number of a fiche"},
        "numbers": {"nargs": "+", "metavar": "number"},
        "prefix": {"help": "first digits of the SIRET"},
        "claims": {"help": "Parquet table with the columns numero_fiche and siret"},
        "query": {
            "choices": available_queries(),
            "metavar": "query",
            "help": "a name shown by the list command",
        },
        "stream": {
            "choices": [
                "schedule",
                "snapshots",
                "latest",
                "volumes",
                "status",
                "archives",
                "resources",
            ]
        },
        "--catalog": {
            "required": True,
            "help": "table of catalog responses, or a pattern of *.json files",
        },
        "--landing": {"required": True, "help": "table of landed files"},
        "--checkpoint": {
            "required": True,
            "help": "shared folder in which the stream keeps its progress",
        },
        "--tables": {
            "metavar": "DATA_DIR",
            "help": "folder whose Parquet tables the store starts with",
        },
        "--source": {"default": DEFAULT_SOURCE, "help": "label for the run log"},
        "--records": {
            "type": int,
            "default": 3,
            "help": "how many records to show of each file",
        },
        "--day": {
            "type": date.fromisoformat,
            "help": "YYYY-MM-DD; by default the day of the last catalog response",
        },
        "--version": {
            "type": int,
            "help": "number of the version; by default the newest",
        },
        "--keep": {
            "type": int,
            "default": 2,
            "help": "how many versions must stay readable",
        },
        "--every": {
            "help": "keep running, with a batch at this interval, such as '5 minutes'"
        },
        "--patience": {
            "type": float,
            "default": inbox.DELIVERY_TIMEOUT / timedelta(minutes=1),
            "help": "minutes to wait for records that a manifest has promised",
        },
        "--at": {
            "nargs": "+",
            "type": time.fromisoformat,
            "default": scheduled.Schedule().times,
            "help": "UTC times of day at which the schedule syncs; by default 06:00 and 18:00",
        },
        "--set": {
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "a parameter of the query",
        },
        "--output": {
            "help": "write the whole result to this new Parquet folder instead of showing its beginning"
        },
    }
    commands: dict[str, tuple[Callable, str]] = {
        "set-up": (_set_up, "store --tables"),
        "sync-catalog": (_sync_catalog, "store --catalog --landing --source"),
        "sync-xml": (_sync_xml, "store files --source"),
        "try-xml": (_try_xml, "store files --output"),
        "choose-run": (_choose_run, "store folder --source"),
        "sync-feed": (_sync_feed, "store data_dir --source"),
        "sync-csv": (_sync_csv, "store files --output"),
        "refresh-statuses": (_refresh_statuses, "store data_dir --output"),
        "sync-database": (_sync_database, "url files --source"),
        "enrich": (_enrich, "store files"),
        "enrich-day": (_enrich_day, "store --catalog --landing --day"),
        "preview": (_preview, "files --records --output"),
        "look-up": (_look_up, "number files --output"),
        "follow": (
            _follow,
            "stream store data_dir --checkpoint --every --at --patience",
        ),
        "status": (_status, "store --output"),
        "show": (_show, "store table --version --output"),
        "fiches": (_fiches, "store numbers --output"),
        "children": (_children, "store numbers --output"),
        "partners": (_partners, "store prefix --output"),
        "check-claims": (_check_claims, "store claims --output"),
        "truncate": (_truncate, "store names"),
        "compact": (_compact, "store names"),
        "unused": (_unused, "store --keep"),
        "query": (_query, "query data_dir --set --output"),
    }
    parser = argparse.ArgumentParser(prog="certifeed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names.split():
            subparser.add_argument(argument, **argument_specs[argument])
    subparsers.add_parser("list", help="List the queries and their parameters.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _parser().parse_args(argv)
    if options.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("certifeed").setLevel(logging.INFO)
    spark = spark or create_session()
    with temporary_tables(spark):
        try:
            result = options.run(spark, options)
        except SyncRefused as error:
            print(f"refused: {error}", file=sys.stderr)
            return 1
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(truncate=60)
    return 0
