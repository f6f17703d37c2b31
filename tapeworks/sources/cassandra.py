"""Cassandra bar tables. Requires the Spark Cassandra Connector on the classpath."""

from pyspark.sql import SparkSession

from tapeworks.market import GRAINS, Grain
from tapeworks.sources import layouts
from tapeworks.sources.tables import ConnectorTable


def build_bar_table_ddl(grain: Grain) -> str:
    """Return the CQL to create a bar table. Metrics are bigint because volumes overflow 32 bits."""
    return (
        f"CREATE TABLE IF NOT EXISTS {grain.name}_aggregates (\n"
        "    symbol text,\n"
        f"    {grain.name} timestamp,\n"
        "    num_transactions bigint,\n"
        "    total_volume bigint,\n"
        f"    PRIMARY KEY (symbol, {grain.name})\n"
        ");\n"
    )


def get_cassandra_bar_tables(
    spark: SparkSession, keyspace: str
) -> dict[Grain, ConnectorTable]:
    """Return the ``minute_aggregates`` and ``hour_aggregates`` tables in ``keyspace``.

    The tables must already exist; see :func:`build_bar_table_ddl`. The cluster is set by the
    session's ``spark.cassandra.connection.host``.
    """
    return {
        grain: ConnectorTable(
            spark,
            format="org.apache.spark.sql.cassandra",
            options={"keyspace": keyspace, "table": f"{grain.name}_aggregates"},
            layout=layouts.bars(grain),
            stored_names={grain.start: grain.name},
        )
        for grain in GRAINS
    }
