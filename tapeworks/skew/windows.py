"""Running aggregates, bounded windows and lookaheads over groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    last,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from tapeworks.functions.times import to_micros
from tapeworks.skew.slices import IS_SPLIT_COLUMN, SLICE_COLUMN, Slicing, find_slices


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value`` over a group's rows up to the current row, ignoring nulls.

    ``over_rows`` aggregates a sorted window. ``over_slice`` aggregates an entire unsorted slice,
    given each row's sort key. ``combine`` merges the partial result of earlier slices with that of
    later rows.
    """

    value: Column
    over_rows: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow

    def before(self) -> "Running":
        """Return the same aggregate with the current row excluded from its frame."""
        return replace(self, frame_end=-1)


def running_sum(value: Column) -> Running:
    """Return the running sum of ``value``."""
    return Running(
        value,
        over_rows=F.sum,
        over_slice=lambda column, _: F.sum(column),
        combine=lambda earlier, later: coalesce(earlier + later, earlier, later),
    )


def group_sum(value: Column) -> Running:
    """Return the sum of ``value`` over the entire group, including following rows."""
    return replace(running_sum(value), frame_end=Window.unboundedFollowing)


def running_max(value: Column) -> Running:
    """Return the running maximum of ``value``."""
    return Running(
        value,
        over_rows=F.max,
        over_slice=lambda column, _: F.max(column),
        combine=greatest,
    )


def running_min(value: Column) -> Running:
    """Return the running minimum of ``value``."""
    return Running(
        value,
        over_rows=F.min,
        over_slice=lambda column, _: F.min(column),
        combine=least,
    )


def last_non_null(value: Column) -> Running:
    """Return the latest non-null ``value`` (forward fill)."""
    return Running(
        value,
        over_rows=lambda column: last(column, ignorenulls=True),
        over_slice=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=lambda earlier, later: coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **columns: Running
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted by ``order``.

    The key and order columns must not be null. Each slice is scanned independently and then
    combined with the partial aggregates of the preceding slices. ``df`` is shuffled once but read
    up to four times, so it should be cheap to read.
    """
    slicing = find_slices(df, keys, order)
    sliced_df = slicing.assign(df)
    # Repartition explicitly, or Spark would compute the aggregate inputs first and shuffle them too.
    partial_df = _scan(sliced_df.repartition(SLICE_COLUMN, *keys), slicing, columns)
    return _apply_slice_offsets(partial_df, sliced_df, slicing, columns)


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    **running_aggs: Running,
) -> DataFrame:
    """Add window columns that read at most ``reach`` preceding or following rows within a group.

    ``columns`` is called with the window spec. Slices overlap by a few rows, so one shuffle is
    enough. ``order`` must have no ties within a group, and neither it nor ``keys`` may be null.
    ``running_aggs`` are computed afterwards over the same slices and may use the new columns.
    """
    slicing = find_slices(df, keys, order, overlap=reach)
    sliced_df = (
        slicing.spread(df, is_copy="_is_copy")
        .withColumns(columns(_slice_window(slicing)))
        .filter(~col("_is_copy"))
        .drop("_is_copy")
    )
    return _apply_slice_offsets(
        _scan(sliced_df, slicing, running_aggs), sliced_df, slicing, running_aggs
    )


def with_lookahead_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    horizons: Mapping[str, timedelta],
) -> DataFrame:
    """For each horizon, add the group's latest ``value_col`` as of the row's time plus the horizon.

    ``order`` is a timestamp column followed by its tiebreakers. A row enters the lookahead frame
    one horizon before its own timestamp, and is replicated only if that time falls in an earlier
    slice. Each slice then computes the lookahead with a range frame.
    """
    time_col, *tiebreaker_cols = order
    lead = col("_lead")
    entry = struct(*order, col(value_col).alias("_value"))
    lead_offsets = {name: -to_micros(horizon) for name, horizon in horizons.items()}

    def with_shifted_time(df: DataFrame, lead: Column) -> DataFrame:
        return df.withColumn("_lead", lead).withColumn(
            "_seen_at", expr("_micros + _lead")
        )

    micros_df = df.withColumn("_micros", unix_micros(time_col))
    exploded_leads = explode(lit([0, *lead_offsets.values()]).cast("array<long>"))
    slicing = find_slices(
        with_shifted_time(micros_df, exploded_leads),
        keys,
        ["_seen_at", "_lead", *tiebreaker_cols],
    )
    sliced_df = shifted_df = slicing.assign(
        with_shifted_time(micros_df, lit(0).cast("long"))
    )
    if slicing.levels:
        original_df = sliced_df.withColumnRenamed(SLICE_COLUMN, "_home").drop(
            IS_SPLIT_COLUMN
        )
        shifted_df = slicing.assign(with_shifted_time(original_df, exploded_leads))
        sliced_df = shifted_df.filter((lead == 0) | (col(SLICE_COLUMN) != col("_home")))

    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy("_micros")
    lookahead_cols = {
        name: F.max(entry).over(
            slice_window.rangeBetween(Window.unboundedPreceding, -offset)
        )
        for name, offset in lead_offsets.items()
    }
    running_aggs = {
        name: running_max(when(lead == offset, entry))
        for name, offset in lead_offsets.items()
    }
    partial_df = (
        sliced_df.repartition(SLICE_COLUMN, *keys)
        .withColumns(lookahead_cols)
        .filter(lead == 0)
    )
    latest_df = _apply_slice_offsets(partial_df, shifted_df, slicing, running_aggs)
    return latest_df.select(
        *df.columns, *(col(name)["_value"].alias(name) for name in horizons)
    )


def _slice_window(slicing: Slicing) -> WindowSpec:
    return Window.partitionBy(SLICE_COLUMN, *slicing.keys).orderBy(*slicing.order)


def _scan(
    sliced_df: DataFrame, slicing: Slicing, columns: Mapping[str, Running]
) -> DataFrame:
    """Compute the running aggregates in ``columns`` independently within each slice."""

    def build_window_expr(agg: Running) -> Column:
        frame = _slice_window(slicing).rowsBetween(
            Window.unboundedPreceding, agg.frame_end
        )
        return agg.over_rows(agg.value).over(frame)

    return sliced_df.select(
        "*", *(build_window_expr(agg).alias(name) for name, agg in columns.items())
    )


def _apply_slice_offsets(
    partial_df: DataFrame,
    sliced_df: DataFrame,
    slicing: Slicing,
    columns: Mapping[str, Running],
) -> DataFrame:
    """Merge per-slice results with those of the group's other slices and drop the slice columns."""
    base_df = partial_df.drop(SLICE_COLUMN, IS_SPLIT_COLUMN)
    if not (columns and slicing.levels):
        return base_df
    offsets = col("_carry")
    combined_cols = {
        name: agg.combine(offsets[name], col(name)) for name, agg in columns.items()
    }
    joined_df = slicing.attach(
        partial_df, _compute_slice_offsets(sliced_df, slicing, columns)
    )
    return joined_df.withColumns(combined_cols).select(*base_df.columns)


def _compute_slice_offsets(
    sliced_df: DataFrame, slicing: Slicing, columns: Mapping[str, Running]
) -> DataFrame:
    """For each slice of a split group, compute the other slices' contribution to its aggregates."""
    group_window = Window.partitionBy(*slicing.keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_aggs, offsets = [], []
    for name, agg in columns.items():
        slice_aggs.append(agg.over_slice(agg.value, struct(*slicing.order)).alias(name))
        cross_slice_agg = agg.over_rows(col(name))
        offset = cross_slice_agg.over(group_window.orderBy(SLICE_COLUMN))
        if agg.frame_end == Window.unboundedFollowing:
            offset = agg.combine(
                offset, cross_slice_agg.over(group_window.orderBy(desc(SLICE_COLUMN)))
            )
        offsets.append(offset.alias(name))
    return (
        sliced_df.filter(IS_SPLIT_COLUMN)
        .groupBy(SLICE_COLUMN, *slicing.keys)
        .agg(*slice_aggs)
        .select(SLICE_COLUMN, *slicing.keys, struct(*offsets).alias("_carry"))
    )
