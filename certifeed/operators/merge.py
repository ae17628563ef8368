"""Merge operators that compute the next state of a table from its current rows and a source.

None of them modifies the target. Those that take an `order` use the latest source row per key,
overwrite every target column that the source also has (even with null), and return a *change set*:
the target's columns plus an `action` for each row. Key matching is null-safe unless stated
otherwise, so first reject any rows whose null keys should not match.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct, when

from certifeed.operators.columns import union_all
from certifeed.operators.numbering import assign_surrogate_id
from certifeed.operators.skew import join_on, skew_join

ACTION = "action"
INSERT = "insert"
UPDATE = "update"
KEEP = "keep"
DELETE = "delete"


def _filter_by_key_presence(
    df: DataFrame, other: DataFrame, keys: Sequence[str], present: bool
) -> DataFrame:
    how = "left_semi" if present else "left_anti"
    return skew_join(df, other.select(*keys).distinct(), keys, how, null_safe=True)


def _get_latest_values(
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Deduplicate to the latest values per key, in a non-null `_new` struct, then repartition into `buckets` if given."""
    values = struct(lit(True).alias("_present"), *columns)
    latest = source.groupBy(*keys).agg(max_by(values, struct(*order)).alias("_new"))
    return latest.repartition(buckets, *keys) if buckets else latest


def _get_shared_columns(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> list[str]:
    return [
        name for name in target.columns if name in source.columns and name not in keys
    ]


def _build_update_columns(
    target: DataFrame, columns: Sequence[str]
) -> list[Column | str]:
    return [
        (
            expr(f"if(_new IS NULL, `{name}`, _new.`{name}`) AS `{name}`")
            if name in columns
            else name
        )
        for name in target.columns
    ]


def split_by_existence(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the source into rows whose key exists in the target and rows whose key does not."""
    target_keys = target.select(*keys, lit(True).alias("_known")).distinct()
    flagged = skew_join(source, target_keys, keys, "left", null_safe=True)
    return flagged.where("_known").drop("_known"), flagged.where("_known IS NULL").drop(
        "_known"
    )


def insert_missing(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Insert all source rows whose key is not in the target, including duplicates. `enrich` may add columns to them."""
    new_rows = _filter_by_key_presence(source, target, keys, present=False)
    return union_all([target, enrich(new_rows) if enrich else new_rows]).select(
        *target.columns
    )


def delete_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep only the target rows whose key exists in the source."""
    return _filter_by_key_presence(target, source, keys, present=True)


def cascade_delete(
    child: DataFrame, deleted_parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the child rows of deleted parents. Rows with a null foreign key have no parent and are kept."""
    return _filter_by_key_presence(
        child, deleted_parents.dropna(subset=list(keys)), keys, present=False
    )


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    unmatched: str = KEEP,
    buckets: int | None = None,
) -> DataFrame:
    """Update target rows that match a source row and assign the `unmatched` action to the rest. Nothing is inserted.

    Pass `buckets` only if `keys` are the target's primary key and it is hash-bucketed by them into that many buckets.
    The join then skips null-safe matching and skew handling, and doesn't shuffle the target.
    """
    columns = _get_shared_columns(target, source, keys)
    latest = _get_latest_values(source, keys, order, columns, buckets)
    joined = (join_on if buckets else skew_join)(
        target, latest, keys, "left", null_safe=not buckets
    )
    action = when(col("_new").isNull(), unmatched).otherwise(UPDATE)
    return joined.select(*_build_update_columns(target, columns), action.alias(ACTION))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    unmatched: str = KEEP,
    buckets: int | None = None,
) -> DataFrame:
    """Update existing keys, insert new ones and assign the `unmatched` action to the rest, in a single join.

    `keys` must be the target's primary key: unique in the target and non-null on both sides. The target is not
    shuffled if it is already hash-bucketed by `keys` and `buckets` matches its bucket count.
    """
    columns = _get_shared_columns(target, source, keys)
    joined = target.withColumn("_stored", lit(True)).join(
        _get_latest_values(source, keys, order, columns, buckets), list(keys), "full"
    )
    action = (
        when(col("_new").isNull(), unmatched)
        .when(col("_stored"), UPDATE)
        .otherwise(INSERT)
    )
    return joined.select(*_build_update_columns(target, columns), action.alias(ACTION))


def upsert_coalesce(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep_first: Sequence[str],
    fill_latest: Sequence[str],
) -> DataFrame:
    """Return one row per key, with its first row's `keep_first` values and its latest non-null `fill_latest` values."""
    sort_key = struct(*order)
    return df.groupBy(*keys).agg(
        *[min_by(name, sort_key).alias(name) for name in keep_first],
        *[
            max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
            for name in fill_latest
        ],
    )


def sync_mirror(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Update, insert and delete rows so that the resulting keys exactly match the source's.

    The target may contain duplicate or null keys. Deleted rows appear with their existing values.
    """
    latest = _get_latest_values(
        source, keys, order, _get_shared_columns(target, source, keys)
    )
    new_rows = join_on(
        latest, target.select(*keys).distinct(), keys, "left_anti", null_safe=True
    )
    inserts = new_rows.select(*keys, "_new.*", lit(INSERT).alias(ACTION)).drop(
        "_present"
    )
    return union_all(
        [update_matched(target, source, keys, order, unmatched=DELETE), inserts]
    )


def greatest_id(table: DataFrame) -> int:
    """Return the maximum `id`, or 0 for an empty table."""
    return table.agg(F.max("id")).first()[0] or 0


def sync_additive(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    last_id: int | None = None,
) -> DataFrame:
    """Update matched rows, insert every unmatched source row and delete nothing.

    Existing rows keep their `id`. New ids start after `last_id`, which defaults to the target's maximum id.
    """
    first_id = (greatest_id(target) if last_id is None else last_id) + 1

    def prepare_inserts(new_rows: DataFrame) -> DataFrame:
        return assign_surrogate_id(new_rows, order, start=first_id).withColumn(
            ACTION, lit(INSERT)
        )

    return insert_missing(
        update_matched(target, source, keys, order), source, keys, prepare_inserts
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Return the table that results from applying a change set."""
    return changes.where(col(ACTION) != DELETE).drop(ACTION)
