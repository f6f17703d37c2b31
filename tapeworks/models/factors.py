"""Extract the common factors of all symbols' hourly returns.

The returns form a matrix with a row per symbol and a column per hour, and the factors are its
leading right singular vectors. The matrix stays distributed; only a product with one row per hour
and a fixed number of columns is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    max_by,
    posexplode,
    signum,
    size,
    sqrt,
    struct,
)

from tapeworks.analytics.co_movement import compute_hourly_returns
from tapeworks.functions.times import period_number
from tapeworks.market import ONE_HOUR
from tapeworks.sources.scratch import materialize

_MAX_ITERATIONS = 200

# Values below this fraction of the largest eigenvalue are treated as rounding error.
_NUMERICAL_TOLERANCE = 1e-11

# Number of matrix cells a task holds in dense form at a time.
_CELLS_PER_BLOCK = 4_000_000


def market_return_factors(
    trades: DataFrame,
    num_factors: int = 3,
    min_returns: int = 12,
    search_width: int = 256,
) -> DataFrame:
    """Return each symbol's ``loading`` on each factor, with the factor's ``explained_share``.

    A symbol needs at least ``min_returns`` returns, not all zero. Its row is zero-filled for
    missing hours and L2-normalized, but not centred. Each factor's sign is chosen so that its
    largest-magnitude loading is positive.

    Histories of up to ``search_width`` hours take one pass over the rows. Longer histories are
    solved to the same precision by subspace iteration with ``search_width`` vectors.
    """
    returns = compute_hourly_returns(trades).where(col("log_return").isNotNull())
    cells = collect_list(
        struct(period_number("hour_start", ONE_HOUR).alias("hour"), "log_return")
    )
    matrix_df = materialize(
        returns.groupBy("symbol")
        .agg(cells.alias("cells"), sqrt(F.sum(col("log_return") ** 2)).alias("length"))
        .where((size("cells") >= min_returns) & (col("length") > 0))
        .select("symbol", "length", "cells.hour", "cells.log_return"),
        "return-rows",
    )
    traded_hours = matrix_df.select(explode("hour").alias("hour")).agg(
        collect_set("hour")
    )
    hours = np.sort(traded_hours.first()[0])
    factors = _compute_top_singular_vectors(matrix_df, hours, num_factors, search_width)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for symbols, block in _iter_dense_blocks(batches, hours):
            yield pd.DataFrame({"symbol": symbols, "loadings": list(block @ factors)})

    loadings = matrix_df.mapInPandas(
        project, "symbol string, loadings array<double>"
    ).select("symbol", posexplode("loadings").alias("place", "loading"))
    factor_stats = loadings.groupBy("place").agg(
        signum(max_by("loading", F.abs("loading"))).alias("sign"),
        avg(col("loading") ** 2).alias("explained_share"),
    )
    # Broadcast the stats, which have only one row per factor.
    return loadings.join(broadcast(factor_stats), "place").select(
        "symbol",
        (col("place") + 1).alias("factor"),
        (col("sign") * col("loading")).alias("loading"),
        "explained_share",
    )


def _compute_top_singular_vectors(
    matrix_df: DataFrame, hours: np.ndarray, k: int, subspace_dim: int
) -> np.ndarray:
    """Return up to ``k`` right singular vectors with positive singular values, as columns."""
    if len(hours) == 0:
        return np.empty((0, 0))
    initial_vectors = np.random.default_rng(1).standard_normal(
        (len(hours), min(subspace_dim, len(hours)))
    )
    basis = np.linalg.qr(initial_vectors).Q
    for _ in range(_MAX_ITERATIONS):
        gram_product = _multiply_gram_matrix(matrix_df, hours, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        eigenvalues = eigenvalues[::-1][:k]
        eigenvectors = eigenvectors[:, ::-1][:, :k]
        factors = basis @ eigenvectors
        tolerance = _NUMERICAL_TOLERANCE * eigenvalues[0]
        if (
            np.abs(gram_product @ eigenvectors - factors * eigenvalues).max()
            <= tolerance
        ):
            return factors[:, eigenvalues > tolerance]
        basis = np.linalg.qr(gram_product).Q
    raise RuntimeError(
        f"the factors did not settle in {_MAX_ITERATIONS} passes; widen the search"
    )


def _multiply_gram_matrix(
    matrix_df: DataFrame, hours: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis`` from per-partition sums, where ``X`` is ``matrix_df``."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sum = np.zeros_like(basis)
        for _, block in _iter_dense_blocks(batches, hours):
            partial_sum += block.T @ (block @ basis)
        yield pd.DataFrame(
            {"cell": np.arange(partial_sum.size), "value": partial_sum.ravel()}
        )

    partial_sums = matrix_df.mapInPandas(sum_partition, "cell bigint, value double")
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["value"].to_numpy().reshape(basis.shape)


def _iter_dense_blocks(
    batches: Iterator[pd.DataFrame], hours: np.ndarray
) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield sparse rows as dense, L2-normalized rows with their symbols, in bounded-size blocks."""
    rows_per_block = max(1, _CELLS_PER_BLOCK // max(1, len(hours)))
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            rows = batch.iloc[start : start + rows_per_block]
            row_indices = np.repeat(np.arange(len(rows)), rows["hour"].map(len))
            col_indices = np.searchsorted(hours, np.concatenate(rows["hour"].tolist()))
            block = np.zeros((len(rows), len(hours)))
            block[row_indices, col_indices] = np.concatenate(
                rows["log_return"].tolist()
            )
            yield rows["symbol"].tolist(), block / rows["length"].to_numpy()[:, None]
