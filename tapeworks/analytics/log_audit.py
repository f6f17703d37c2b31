"""Audit the trade log for offset gaps, duplicate records and partition skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, min_by, octet_length

from tapeworks.functions.aggregates import sum_or_zero
from tapeworks.functions.times import floor_hour, to_micros, micros_between
from tapeworks.market import ONE_MINUTE, TRADE_FIELDS
from tapeworks.operators.trades import (
    decode_trades,
    is_complete,
    normalize_trades,
    extract_valid_trades,
)
from tapeworks.skew.windows import with_bounded_window_columns


def log_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each log partition."""
    lagged_records = with_bounded_window_columns(
        records.select("log_partition", "log_offset", "logged_at"),
        keys=["log_partition"],
        order=["log_offset"],
        reach=1,
        columns=lambda window: {
            "first_missing": lag("log_offset").over(window) + 1,
            "before_at": lag("logged_at").over(window),
        },
    )
    return lagged_records.filter("first_missing < log_offset").select(
        "log_partition",
        "first_missing",
        (col("log_offset") - 1).alias("last_missing"),
        (col("log_offset") - col("first_missing")).alias("num_missing"),
        "before_at",
        col("logged_at").alias("after_at"),
    )


def log_partition_load(records: DataFrame) -> DataFrame:
    """Compute each partition's record count, payload bytes and record share per hour of log time.

    ``num_invalid`` counts records that fail validation, and ``num_late`` counts valid records
    logged over a minute after their event time. An outlier partition indicates a hot key or a
    faulty producer.
    """
    is_late = micros_between("made_at", "logged_at") > to_micros(ONE_MINUTE)
    hourly_window = Window.partitionBy("hour_start")
    return (
        normalize_trades(decode_trades(records))
        .groupBy(floor_hour("logged_at").alias("hour_start"), "log_partition")
        .agg(
            count("*").alias("num_records"),
            sum_or_zero(octet_length("payload")).alias("payload_bytes"),
            count_if(~is_complete()).alias("num_invalid"),
            count_if(is_complete() & is_late).alias("num_late"),
        )
        .withColumn(
            "record_share",
            col("num_records") / F.sum("num_records").over(hourly_window),
        )
    )


def redelivered_volume(records: DataFrame) -> DataFrame:
    """Return the hour bars inflated by redelivered records, with the excess trades and volume.

    The log has no trade IDs. However, identical fills of one order are logged together, so a record
    counts as redelivered if it duplicates one with an earlier log timestamp.
    """
    num_copies = col("copies")
    num_redelivered = col("copies") - col("originals")
    return (
        extract_valid_trades(records)
        .groupBy(*TRADE_FIELDS, "logged_at")
        .count()
        .groupBy(*TRADE_FIELDS)
        .agg(
            F.sum("count").alias("copies"),
            min_by("count", "logged_at").alias("originals"),
        )
        .groupBy("symbol", floor_hour("made_at").alias("hour_start"))
        .agg(
            F.sum(num_copies).alias("num_transactions"),
            F.sum(num_copies * col("size")).alias("total_volume"),
            F.sum(num_redelivered).alias("resent_trades"),
            F.sum(num_redelivered * col("size")).alias("resent_volume"),
        )
        .filter(col("resent_trades") > 0)
    )
