"""Tests for the options and columns passed to the Kafka and Cassandra connectors.

The connectors are mocked, so no broker or database is involved.
"""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit, now, uuid, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tapeworks.market import HOURLY, MINUTELY
from tapeworks.sources import layouts
from tapeworks.sources.cassandra import get_cassandra_bar_tables
from tapeworks.sources.tables import ConnectorTable, ParquetTable
from tapeworks.sources.trade_log import KafkaLog
from tapeworks.streaming import activity, archiver, live_candles
from tapeworks.streaming.group import StreamGroup
from tapeworks.warehouse import Warehouse
from tests.builders import utc_time, message, make_df, make_trade_frame
from tests.comparison import collect_table_rows, collect_sorted_rows
from tests.streams import FailingTable

HEADERS_TYPE = "array<struct<key: string, value: binary>>"


class FakeSparkIO:
    """Returns ``stored`` for every load and records the latest options and written DataFrame."""

    stored = written = options = None


@pytest.fixture
def connector(monkeypatch):
    fake_io = FakeSparkIO()

    def load(reader, **options):
        fake_io.options = options
        return fake_io.stored

    def save(writer, **options):
        fake_io.options, fake_io.written = options, writer._df

    monkeypatch.setattr(DataFrameReader, "load", load)
    monkeypatch.setattr(DataFrameWriter, "save", save)
    return fake_io


def test_kafka_log_reads_from_earliest_offset_and_writes_without_keys(spark, connector):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = make_df(
        spark,
        schema,
        [(None, b"{}", 2, offset, utc_time("12:00")) for offset in (70, 71)],
    )
    connector.stored = records_df.withColumn("headers", lit(None).cast(HEADERS_TYPE))
    log = KafkaLog(
        spark, "broker.invalid:9092", "trades", {"maxOffsetsPerTrigger": "10"}
    )

    assert collect_sorted_rows(log.read()) == [
        (2, 70, utc_time("12:00"), b"{}"),
        (2, 71, utc_time("12:00"), b"{}"),
    ]
    expected = {
        "subscribe": "trades",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    assert connector.options.items() >= expected.items()

    log.append(log.read(), "batch")
    assert connector.written.columns == ["value", "headers"]
    assert connector.options.items() >= {"format": "kafka", "topic": "trades"}.items()


@pytest.fixture
def topic_in_files(spark, tmp_path, monkeypatch):
    """Return a KafkaLog backed by Parquet files. Like a broker, it accepts duplicate messages."""
    topic_dir = str(tmp_path / "topic")
    schema = f"value binary, headers {HEADERS_TYPE}, partition int, offset bigint, timestamp timestamp"
    metadata_columns = {
        "partition": lit(0),
        "offset": xxhash64(uuid()),
        "timestamp": now(),
    }

    def save(writer, **_):
        writer._df.withColumns(metadata_columns).write.parquet(topic_dir, mode="append")

    def load(reader, **options):
        assert options.items() >= {"format": "kafka", "includeHeaders": "true"}.items()
        return reader.schema(schema).parquet(topic_dir)

    monkeypatch.setattr(DataFrameWriter, "save", save)
    monkeypatch.setattr(DataFrameReader, "load", load)
    monkeypatch.setattr(DataStreamReader, "load", load)
    return KafkaLog(spark, "broker.invalid:9092", "trades")


def test_batch_published_twice_is_counted_once(
    spark, rig, feed, topic_in_files, tmp_path
):
    trade = message("12:00:10", 5)
    feed.send(make_trade_frame(trade, trade, message("12:09:00")))
    warehouse = Warehouse(spark, str(rig.folder), topic_in_files)
    failing_warehouse = Warehouse(
        spark, str(rig.folder), topic_in_files, prices=FailingTable(warehouse.prices)
    )
    with pytest.raises(StreamingQueryException, match="staged failure"):
        failing_warehouse.ingest(feed.frames)
    warehouse.run(feed.frames)

    headers_df = spark.read.parquet(str(tmp_path / "topic")).selectExpr(
        "string(headers[0].value)"
    )
    assert collect_sorted_rows(headers_df) == [
        (f'{{"frame_seq":1,"pos":{pos}}}',) for pos in (0, 0, 1, 1, 2, 2)
    ]
    assert topic_in_files.read().count() == 3
    assert collect_table_rows(warehouse.bars[MINUTELY]) == [
        ("ETHUSD", utc_time("12:00"), 2, 10)
    ]


def test_archive_and_live_views_deduplicate_redelivered_records(
    spark, topic_in_files, tmp_path
):
    def send(*sequenced_trades):
        records = [
            (seq, json.dumps(fields).encode()) for seq, fields in sequenced_trades
        ]
        topic_in_files.append(
            make_df(spark, "seq bigint, payload binary", records), "batch"
        )

    def make_trade(time, size):
        fields = {"symbol": "A", "side": "Buy", "size": size, "price": 2.0}
        return {"timestamp": utc_time(time).isoformat(), **fields}

    candles = ParquetTable(
        spark, f"{tmp_path}/candles", live_candles.LIVE_CANDLES_LAYOUT
    )
    rankings = ParquetTable(spark, f"{tmp_path}/rankings", activity.RANKINGS_LAYOUT)

    def run_streams():
        with StreamGroup(f"{tmp_path}/checkpoints") as streams:
            live_candles.start_live_candles(streams, topic_in_files, candles)
            activity.start_top_symbols(streams, topic_in_files, rankings)
            return (
                archiver.start_archive(streams, topic_in_files, f"{tmp_path}/archive"),
                archiver.start_quarantine(
                    streams, topic_in_files, f"{tmp_path}/quarantine"
                ),
            )

    identical_trades = [(seq, make_trade("12:00", 5)) for seq in (1, 2)]
    invalid_trade = (3, make_trade("12:00", None))
    send(*identical_trades, identical_trades[0], invalid_trade)
    run_streams()
    send(*identical_trades, invalid_trade, (4, make_trade("15:00", 1)))
    archive, quarantine = run_streams()

    assert collect_sorted_rows(archive.read().select("size")) == [(1,), (5,), (5,)]
    assert quarantine.read().count() == 1
    assert collect_sorted_rows(
        candles.read().select("num_transactions", "total_volume")
    ) == [(1, 1), (2, 10)]
    assert collect_sorted_rows(rankings.read().select("total_volume")) == [(10,)] * 12


def test_price_cache_supports_external_store(spark, connector, tmp_path):
    connector.stored = make_df(
        spark, layouts.PRICE_CACHE_LAYOUT.schema, [("A_Buy", 2.5, 1, 0)]
    )
    prices = ConnectorTable(
        spark, "key-value", {"table": "prices"}, layouts.PRICE_CACHE_LAYOUT
    )
    response_df = Warehouse(spark, str(tmp_path), prices=prices).respond(
        "/current_price", "A"
    )
    assert collect_sorted_rows(response_df) == [
        ('{"symbol":"A","buy_price":2.5,"sell_price":null}',)
    ]
    assert not (tmp_path / "prices").exists()


def test_cassandra_bars_use_stored_column_names(spark, connector):
    schema = "hour timestamp, symbol string, num_transactions int, total_volume int"
    connector.stored = make_df(spark, schema, [(utc_time("12:00"), "A", 1, 2)])
    table = get_cassandra_bar_tables(spark, "market")[HOURLY]

    assert table.read().columns == [
        "symbol",
        "hour_start",
        "num_transactions",
        "total_volume",
    ]
    table.upsert(table.read())
    assert collect_sorted_rows(connector.written.select(connector.stored.columns)) == [
        (utc_time("12:00"), "A", 1, 2)
    ]
    expected = {"keyspace": "market", "table": "hour_aggregates", "mode": "append"}
    assert connector.options.items() >= expected.items()
