"""Serialize query results as compact JSON documents for clients."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    create_map,
    sort_array,
    struct,
    to_json,
    transform,
)

from tapeworks.market import BAR_METRICS, HOURLY
from tapeworks.operators.bars import collect_series_by_symbol

# The keys and the time format that clients expect.
_HOUR_KEY = "hour"
_RANKING_KEY = "top_cryptocurrencies"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def render_json(value: Column) -> Column:
    """Serialize ``value`` to a JSON ``document`` column with explicit nulls and UTC timestamps."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": _TIME_FORMAT,
    }
    return to_json(value, options).alias("document")


def render_series_documents(hour_bars: DataFrame) -> DataFrame:
    """Render hourly results as one ``{"<symbol>":[{"hour":...,<metrics>},...]}`` per symbol.

    The market-wide document is unbounded in size, so it is never built in a single task; see
    :func:`iter_merged_document`.
    """
    metrics = [name for name in BAR_METRICS if name in hour_bars.columns]

    def format_bar(bar: Column) -> Column:
        values = (bar[name].alias(name) for name in metrics)
        return struct(bar[HOURLY.start].alias(_HOUR_KEY), *values)

    document = render_json(create_map("symbol", transform("series", format_bar)))
    return collect_series_by_symbol(hour_bars, HOURLY).select("symbol", document)


def render_row_documents(results: DataFrame) -> DataFrame:
    """Return each row's ``symbol`` and a JSON object of all its columns."""
    return results.select("symbol", render_json(struct(*results.columns)))


def render_ranking_document(ranking: DataFrame) -> DataFrame:
    """Render a top-N ``ranking`` as a single document, even if the ranking is empty."""
    entries = sort_array(collect_list(struct("volume_rank", "symbol", "total_volume")))
    output_entries = transform(entries, lambda entry: entry.dropFields("volume_rank"))
    return ranking.agg(render_json(struct(output_entries.alias(_RANKING_KEY))))


def iter_merged_document(documents: DataFrame) -> Iterator[str]:
    """Merge all ``documents`` into one JSON object, yielding its text in chunks for streaming."""
    yield "{"
    for index, row in enumerate(documents.toLocalIterator()):
        yield ("," if index else "") + row.document[1:-1]
    yield "}"
