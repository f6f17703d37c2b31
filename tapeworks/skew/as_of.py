"""As-of (point-in-time) join of probe rows against a history.

A join on the key with a time condition would pair every row with its key's entire history.
Instead, both sides are unioned into one timeline, which is sorted once and scanned in order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapeworks.skew.windows import Running, with_running_aggregates

_SORT_COLUMNS = ("_time", "_is_probe", "_tie")


def as_of_join(
    probe_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    probe_order: tuple[str, str],
    history_order: tuple[str, str],
    **columns: Running,
) -> DataFrame:
    """Add aggregates of ``history_df``, matched on ``keys``, to each probe row as of its timestamp.

    Each order is a pair of non-null columns: a timestamp and a numeric tiebreaker. History rows at
    exactly the probe's timestamp are included. ``columns`` should only reference columns that are
    absent from ``probe_df``.
    """

    def with_sort_columns(
        df: DataFrame, order: tuple[str, str], is_probe: bool
    ) -> DataFrame:
        time_col, tiebreaker_col = order
        sort_exprs = (col(time_col), lit(is_probe), col(tiebreaker_col))
        return df.withColumns(dict(zip(_SORT_COLUMNS, sort_exprs, strict=True)))

    timeline_df = with_sort_columns(history_df, history_order, False).unionByName(
        with_sort_columns(probe_df, probe_order, True), allowMissingColumns=True
    )
    joined_df = with_running_aggregates(
        timeline_df, keys, _SORT_COLUMNS, **columns
    ).filter("_is_probe")
    return joined_df.select(*probe_df.columns, *columns)
