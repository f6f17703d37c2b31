"""Tests that sliced windows match native Spark windows and split hot keys across slices."""

import math
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead

from tapeworks.skew import slices, windows
from tapeworks.skew.as_of import as_of_join
from tapeworks.skew.quantiles import percentile, rank_histogram
from tapeworks.skew.slices import SLICE_COLUMN, find_slices
from tests.builders import utc_time, make_df
from tests.comparison import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")

ORDER_COLUMNS = ["time", "seq"]


def make_skewed_rows() -> list[tuple]:
    """Generate rows where most share a key, half share a timestamp and nearly all values are null."""
    rng = Random(3)
    return [
        (
            rng.choices(["hot", 'w"arm\\', "", "😀", "rare"], [60, 20, 10, 10, 0.2])[0],
            utc_time("12:00")
            + timedelta(seconds=rng.choice([0, rng.randint(-5000, 5000)])),
            seq,
            rng.choices([None, rng.randint(-50, 50)], [49, 1])[0],
        )
        for seq in range(-1500, 1500)
    ]


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(
        spark,
        "key string, time timestamp, seq bigint, value bigint",
        make_skewed_rows(),
    )


@pytest.fixture(params=["one level", "shuffled levels"], autouse=True)
def levels(request, monkeypatch):
    """Also run each test as for a very large group: multi-level slicing, boundaries not broadcast."""
    if request.param == "shuffled levels":
        monkeypatch.setattr(slices, "FAN_OUT", 4)
        monkeypatch.setattr(slices, "_BROADCAST_SLICES", 0)


def test_slice_size_is_bounded_for_large_groups(spark, monkeypatch):
    monkeypatch.setattr(slices, "MAX_SLICE_ROWS", 300)
    df = spark.range(15_000).withColumn("key", col("id") % 1)
    slice_sizes = (
        find_slices(df, ["key"], ["id"]).assign(df).groupBy(SLICE_COLUMN).count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 3 * 300


def test_hot_keys_and_timestamps_are_split_across_slices(rows):
    slice_sizes = (
        find_slices(rows, ["key"], ORDER_COLUMNS)
        .assign(rows)
        .groupBy(SLICE_COLUMN, "key")
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 0.15 * rows.count()


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "over all rows"])
def test_running_aggregates_match_native_windows(rows, keys):
    value = col("value")
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(*ORDER_COLUMNS)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    agg_pairs = {
        "sum": (windows.running_sum(value), F.sum(value).over(running_window)),
        "sum_before": (
            windows.running_sum(value).before(),
            F.sum(value).over(preceding_window),
        ),
        "total": (windows.group_sum(value), F.sum(value).over(group_window)),
        "max": (windows.running_max(value), F.max(value).over(running_window)),
        "min_before": (
            windows.running_min(value).before(),
            F.min(value).over(preceding_window),
        ),
        "last": (
            windows.last_non_null(value),
            last(value, ignorenulls=True).over(running_window),
        ),
    }
    actual_df = windows.with_running_aggregates(
        rows, keys, ORDER_COLUMNS, **{name: pair[0] for name, pair in agg_pairs.items()}
    )
    expected_df = rows.withColumns({name: pair[1] for name, pair in agg_pairs.items()})
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("reach", [1, 5, 40])
def test_lag_and_lead_match_native_windows(rows, reach):
    def build_lag_lead_columns(window):
        return {
            "back": lag("seq", reach).over(window),
            "ahead": lead("seq", reach).over(window),
        }

    assert find_slices(rows, ["key"], ORDER_COLUMNS, overlap=reach).levels
    lead_sum = windows.running_sum(col("ahead"))
    actual_df = windows.with_bounded_window_columns(
        rows, ["key"], ORDER_COLUMNS, reach, build_lag_lead_columns, summed=lead_sum
    )
    window = Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    expected_df = rows.withColumns(build_lag_lead_columns(window)).withColumn(
        "summed", F.sum("ahead").over(window)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_lookahead_values_match_brute_force_search(rows):
    horizons = {"soon": timedelta(seconds=2), "later": timedelta(hours=1)}
    actual_df = windows.with_lookahead_values(
        rows, ["key"], ORDER_COLUMNS, "seq", horizons
    )
    input_rows = make_skewed_rows()

    def get_seq_as_of(key, cutoff):
        return max(
            (time, seq)
            for row_key, time, seq, _ in input_rows
            if row_key == key and time <= cutoff
        )[1]

    actual_rows = collect_sorted_rows(actual_df)
    assert len(actual_rows) == len(input_rows)
    for key, time, _, _, *lookahead_values in actual_rows:
        assert lookahead_values == [
            get_seq_as_of(key, time + horizon) for horizon in horizons.values()
        ]


def test_as_of_join_includes_history_at_or_before_probe_time(spark, rows):
    probe_rows = [
        (key, utc_time("12:00") + timedelta(seconds=offset), offset)
        for key in ("hot", "", "unknown")
        for offset in (-9000, -1, 0, 1, 9000)
    ]
    probes_df = make_df(spark, "key string, asked_at timestamp, id bigint", probe_rows)
    seq_sum = windows.running_sum(col("seq"))
    joined_df = as_of_join(
        probes_df, rows, ["key"], ("asked_at", "id"), ("time", "seq"), seen=seq_sum
    )

    def sum_seqs_as_of(key, cutoff):
        seqs = [
            seq
            for row_key, time, seq, _ in make_skewed_rows()
            if row_key == key and time <= cutoff
        ]
        return sum(seqs) if seqs else None

    assert collect_sorted_rows(joined_df) == [
        (*probe, sum_seqs_as_of(*probe[:2])) for probe in sorted(probe_rows)
    ]


def test_percentiles_are_exact(rows):
    percents = (1, 50, 99, 100)
    ranked_df = rank_histogram(
        rows.groupBy("key", "time").count(), ["key"], "time", "count"
    )
    actual_df = ranked_df.groupBy("key").agg(
        *(percentile("time", p).alias(f"p{p}") for p in percents)
    )
    assert actual_df.count() == 5
    for key, *values in collect_sorted_rows(actual_df):
        times = sorted(
            time for row_key, time, _, _ in make_skewed_rows() if row_key == key
        )
        assert values == [times[math.ceil(p * len(times) / 100) - 1] for p in percents]
