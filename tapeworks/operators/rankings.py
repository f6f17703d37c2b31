"""Rank symbols by trailing one-hour volume for many as-of minutes at once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    create_map,
    explode,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tapeworks.functions.aggregates import or_zero
from tapeworks.functions.times import period_number, period_start
from tapeworks.market import ONE_HOUR, ONE_MINUTE, MINUTELY
from tapeworks.operators.bars import bar_range_scan
from tapeworks.skew.windows import running_sum, with_running_aggregates
from tapeworks.sources.scratch import materialize

_MINUTES_PER_HOUR = ONE_HOUR // ONE_MINUTE


def compute_trailing_hour_rankings(
    minute_bars: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the top ``depth`` symbols by trailing-hour volume for each ``minute`` in ``requests``.

    Minutes are numbered from the epoch and must be unique in ``requests``. Volumes are expanded
    only for those minutes. To handle skew, a minute with very many symbols is ranked in slices.
    """
    first, last = requests.agg(
        or_zero(F.min("minute")), or_zero(F.max("minute"))
    ).first()
    bounds = (
        period_start(lit(minute), ONE_MINUTE)
        for minute in (first - _MINUTES_PER_HOUR, last)
    )
    intervals = _compute_trailing_volumes(
        bar_range_scan(minute_bars, MINUTELY, *bounds)
    )

    start, end = (
        col("earlier")[col(bound) - col("base")] for bound in ("since", "until")
    )
    volumes = (
        materialize(
            intervals.withColumn("base", _floor_to_hour("since")), "trailing-volumes"
        )
        .join(materialize(_index_requested_minutes(requests), "timetable"), "base")
        .select(
            "symbol", "total_volume", inline(F.slice("asked", start + 1, end - start))
        )
        .withColumn("shortfall", -col("total_volume"))
    )
    ranked = with_running_aggregates(
        volumes, ["minute"], ["shortfall", "symbol"], rank=running_sum(lit(1))
    )
    rank = col("rank").cast("int").alias("volume_rank")
    return ranked.filter("rank <= depth").select(
        "minute", rank, "symbol", "total_volume"
    )


def _floor_to_hour(minute_col: str) -> Column:
    return col(minute_col) - pmod(minute_col, lit(_MINUTES_PER_HOUR))


def _index_requested_minutes(requests: DataFrame) -> DataFrame:
    """Collect requests into a sorted ``asked`` array per two-hour bucket starting at ``base``.

    Two hours cover any volume interval that starts in the bucket's first hour. ``earlier[n]`` is
    the number of requests in the bucket before minute ``base + n``.
    """

    def count_requests_before(minute: Column) -> Column:
        return size(F.filter("asked", lambda request: request["minute"] < minute))

    base = col("base")
    return (
        requests.withColumn(
            "base",
            explode(
                array(
                    _floor_to_hour("minute"),
                    _floor_to_hour("minute") - _MINUTES_PER_HOUR,
                )
            ),
        )
        .groupBy("base")
        .agg(sort_array(collect_list(struct("minute", "depth"))).alias("asked"))
        .withColumn(
            "earlier",
            transform(
                sequence(base, base + 2 * _MINUTES_PER_HOUR), count_requests_before
            ),
        )
    )


def _compute_trailing_volumes(minute_bars: DataFrame) -> DataFrame:
    """Compute each symbol's trailing-hour volumes with validity intervals ``[since, until)``.

    The rolling sum changes only when a bar enters or leaves the one-hour window, so it is computed
    at those minutes and stays valid until the next change.
    """
    entry_minute = period_number(MINUTELY.start, ONE_MINUTE) + 1
    change_events = explode(
        create_map(lit(1), entry_minute, lit(-1), entry_minute + _MINUTES_PER_HOUR)
    )
    window = Window.partitionBy("symbol").orderBy("since")
    return (
        minute_bars.repartition("symbol")
        .select("symbol", "total_volume", change_events.alias("sign", "since"))
        .withColumns(
            {
                "until": lead("since").over(window),
                "num_bars": F.sum("sign").over(window),
                "total_volume": F.sum(col("sign") * or_zero("total_volume")).over(
                    window
                ),
            }
        )
        .filter("num_bars > 0 AND since < until")
        .select("symbol", "total_volume", "since", "until")
    )
