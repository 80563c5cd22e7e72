"""As-of join: match each row to the latest event with the same key at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.operators.grouping import summarise, union_all
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import checkpoint


def as_of_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, tie_break: str
) -> DataFrame:
    """Add the matching event as the struct `match`, or null if there is none. Ties go to the highest `tie_break`.

    To avoid a range join, both inputs are unioned and aggregated to one row per key and timestamp, and events are
    forward-filled with a window. The window runs per key and day first, then per key over only the end-of-day
    and requested timestamps, so that a hot key's history is spread over many tasks.
    `df` is scanned twice and should be cheap to read.
    """
    key_list = ", ".join(keys)
    payload = ", ".join(column for column in events.columns if column not in keys)
    candidates = events.selectExpr(
        *keys, time_col, f"struct({payload}) AS match", "false AS asked"
    )
    combined = union_all([candidates, df.selectExpr(*keys, time_col, "true AS asked")])
    timeline = summarise(
        combined,
        *keys,
        time_col,
        match=f"max_by(match, match.{tie_break})",
        asked="max(asked)",
    )

    day_window = f"PARTITION BY {key_list}, date({time_col}) ORDER BY {time_col}"
    filled_within_day = timeline.selectExpr(
        *keys,
        time_col,
        "asked",
        f"last(match) IGNORE NULLS OVER ({day_window} ROWS UNBOUNDED PRECEDING) AS match",
        f"lead({time_col}) OVER ({day_window}) IS NULL AS ends_day",
    )
    key_window = f"PARTITION BY {key_list} ORDER BY {time_col} ROWS UNBOUNDED PRECEDING"
    filled_across_days = filled_within_day.filter("asked OR ends_day").selectExpr(
        *keys,
        time_col,
        "asked",
        f"last(match) IGNORE NULLS OVER ({key_window}) AS match",
    )
    matches = checkpoint(
        filled_across_days.filter("asked AND match IS NOT NULL").drop("asked")
    )
    return lookup_join(df, matches, [*keys, time_col])
