"""Forward as-of join that matches each row to the next event in time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from certifeed.operators.columns import union_all
from certifeed.operators.numbering import add_running_total
from certifeed.operators.skew import skew_join


def join_next_event(
    df: DataFrame,
    row_time_col: str,
    events: DataFrame,
    event_time_col: str,
    event_id_col: str,
) -> DataFrame:
    """Left-join each row to the earliest event at or after its time. Ties go to the smallest event id.

    Both tables are unioned into one timeline. A row preceded by n events matches event n + 1,
    which turns the range join into an equi-join. Times must not be null, and the tables
    must have no column names in common.
    """
    timeline = union_all(
        [
            df.withColumns({"_time": col(row_time_col), "_is_event": lit(0)}),
            events.withColumns({"_time": col(event_time_col), "_is_event": lit(1)}),
        ]
    )
    numbered = add_running_total(
        timeline,
        ["_time", "_is_event", event_id_col, *df.columns],
        "_is_event",
        "_event_no",
    )
    keyed_rows = numbered.where(col("_is_event") == 0).select(
        *df.columns, (col("_event_no") + 1).alias("_event_no")
    )
    keyed_events = numbered.where(col("_is_event") == 1).select(
        *events.columns, "_event_no"
    )
    return skew_join(keyed_rows, keyed_events, ["_event_no"], "left").drop("_event_no")
