"""Migrate the bar stores and the price store to new stores with 64-bit metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tapeworks.market import BAR_METRICS, Grain
from tapeworks.operators.bars import build_bars
from tapeworks.operators.prices import parse_cache_entries
from tapeworks.operators.trades import drop_incomplete_trades
from tapeworks.sources.capture import Capture
from tapeworks.sources.cassandra import build_bar_table_ddl
from tapeworks.sources.folders import Folder
from tapeworks.sources.scratch import materialize
from tapeworks.sources.tables import KeyedTable


def migrate(
    source: Capture,
    bar_tables: Mapping[Grain, KeyedTable],
    price_table: KeyedTable,
    ddl_dir: str,
) -> None:
    """Copy the stores from ``source``, rebuilding from its trades any bars that overflow int32.

    The bar table DDL is written to ``ddl_dir``. Every table write is an upsert, so the migration is
    safe to rerun after an interruption at any point. Raises RuntimeError if a written row is
    missing or differs in the target.
    """
    folder = Folder(source.spark, ddl_dir)
    for grain, table in bar_tables.items():
        if not folder.holds(filename := f"{grain.name}_aggregates.cql"):
            folder.write_new(filename, build_bar_table_ddl(grain))
        rebuilt_bars = build_bars(drop_incomplete_trades(source.trades()), grain)
        overflow_bars = materialize(
            rebuilt_bars.filter(exceeds_int32()), "oversized-bars"
        )
        copied_bars = source.bars(grain).join(
            overflow_bars, ["symbol", grain.start], "left_anti"
        )
        _write_and_verify(
            copied_bars.unionByName(overflow_bars), table, f"{grain.name} bars"
        )
    _write_and_verify(parse_cache_entries(source.price_cache()), price_table, "prices")


def exceeds_int32() -> Column:
    """Return a predicate that is true when either bar metric is outside the int32 range."""
    count_fits, volume_fits = (
        col(name).between(-(2**31), 2**31 - 1) for name in BAR_METRICS
    )
    return (count_fits & volume_fits).eqNullSafe(False)


def _write_and_verify(df: DataFrame, table: KeyedTable, description: str) -> None:
    table.upsert(df)
    if missing_count := df.subtract(table.read().select(*df.columns)).count():
        raise RuntimeError(
            f"{missing_count} {description} did not arrive unchanged in the new store"
        )
