"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` collects all of a group's distinct values in one task's memory. This
module computes a histogram's cumulative weights slice by slice, so that a regular aggregation can
select the percentiles::

    rank_histogram(histogram_df, ["symbol"], "size", "count").groupBy("symbol").agg(
        percentile("size", 99)
    )
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tapeworks.skew.windows import group_sum, running_sum, with_running_aggregates
from tapeworks.sources.scratch import materialize


def rank_histogram(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the cumulative and total group weights required by :func:`percentile`.

    ``histogram_df`` must have one row per group and value.
    """
    return with_running_aggregates(
        materialize(histogram_df, "histogram"),
        keys,
        [value_col],
        weight_so_far=running_sum(col(weight_col)),
        group_weight=group_sum(col(weight_col)),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative weight reaches ``percent`` of the group total."""
    meets_threshold = col("weight_so_far") * 100 >= col("group_weight") * percent
    return F.min(when(meets_threshold, col(value_col)))
