"""Column expressions for arrays and other nested types."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)


def length_of(items: Column | str) -> Column:
    """Return the array size as a bigint, or 0 for a null array."""
    return coalesce(array_size(items), lit(0)).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(F.array(value), func)[0]


def null_if_empty(items: Column) -> Column:
    return bind_once(items, lambda array: when(array_size(array) > 0, array))


def concat_lists(*arrays: Column) -> Column:
    """Concatenate arrays, skipping null arrays instead of returning null as `concat` does."""
    return flatten(array_compact(F.array(*arrays)))


def distinct_in_order(items: Column) -> Column:
    """Drop nulls and duplicates, preserving first-occurrence order."""
    return array_distinct(array_compact(items))


def sort_array_stable_desc(items: Column, field: str) -> Column:
    """Sort structs by `field` in descending order; ties keep their original order."""
    keyed_items = transform(
        items, lambda item, index: struct(item[field], -index, item.alias("item"))
    )
    return sort_array(keyed_items, asc=False)["item"]


def deduplicate_by_key(items: Column, key: str) -> Column:
    """Keep the first struct for each value of the non-null field `key`, sorted by that field."""
    keyed_items = transform(
        items,
        lambda item, index: struct(item[key].alias("key"), index, item.alias("item")),
    )

    def keep_first_per_key(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda entry, index: ~entry["key"].eqNullSafe(
                get(sorted_items, index - 1)["key"]
            ),
        )

    return bind_once(sort_array(keyed_items), keep_first_per_key)["item"]


def join_items(items: Column, separator: str = " | ") -> Column:
    """Join an array of strings with `separator`; return null for an empty array."""
    return array_join(null_if_empty(items), separator)


def to_json_nullable(value: Column | str) -> Column:
    """Serialize a nested value to JSON, including null fields. A null value stays null."""
    return to_json(value, {"ignoreNullFields": "false"})
