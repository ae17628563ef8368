"""Incrementally apply deactivations and reactivations from the CSV export between full syncs.

Few fiches change status on a given day. Change detection reads only two columns from the store, and only
buckets containing a changed fiche are rewritten.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from certifeed.operators.dedupe import dedupe_last
from certifeed.operators.merge import update_matched
from certifeed.registry.layout import ensure_tables
from certifeed.registry.schema import FICHES, NUMBER
from certifeed.sinks.buckets import merge_in_buckets
from certifeed.sinks.store import Store
from certifeed.sources.tables import read_table, shallow_clone_store

REFRESHED_STATUSES = "refreshed_statuses"


def refresh_statuses(store: Store, lines: DataFrame, order: Sequence[str]) -> DataFrame:
    """Update each stored fiche with the last non-null `actif` for its number, without inserts or deletes.

    Returns the number, `previous_actif` and `actif` of the changed fiches, as published in `REFRESHED_STATUSES`.
    """
    draft = store.begin()
    ensure_tables(draft, [FICHES])
    latest = dedupe_last(
        lines.select(NUMBER, "actif", *order).dropna(subset=[NUMBER, "actif"]),
        [NUMBER],
        order,
    )
    joined = (
        draft.table(FICHES)
        .selectExpr(NUMBER, "actif AS previous_actif")
        .join(latest.drop(*order), NUMBER)
    )
    draft.replace(REFRESHED_STATUSES, joined.where("NOT actif <=> previous_actif"))
    merge_fn = partial(update_matched, keys=[NUMBER], order=[NUMBER])
    merge_in_buckets(draft, FICHES, NUMBER, draft.table(REFRESHED_STATUSES), merge_fn)
    return draft.publish().table(REFRESHED_STATUSES)


def csv_status_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only the statuses from the CSV export, and return the changed fiches as stored after the update."""
    store = shallow_clone_store(spark, data_dir)
    changed = refresh_statuses(
        store, read_table(spark, data_dir, "csv_standard"), ["line_id"]
    ).drop("actif")
    return changed.join(store.table(FICHES), NUMBER).select(
        NUMBER, "intitule", "previous_actif", "actif"
    )
