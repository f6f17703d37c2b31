"""Label each period of each symbol as calm or turbulent.

Returns are modelled by a hidden Markov model (HMM) with two states that differ in variance, fitted
per symbol over its full history. Both states include a rare outlier component for bad ticks. This
keeps the two jumps around a bad tick from being fitted as their own state, without clipping returns.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lag,
    log,
    sort_array,
    sqrt,
    struct,
    when,
)

from tapeworks.analytics.candles import get_close_prices
from tapeworks.functions.times import period_number, period_start
from tapeworks.market import ONE_MINUTE, Grain

# A fit has converged when an iteration changes its log likelihood by less than this per return.
_TOLERANCE = 1e-6
_STEPS_PER_BLOCK = 500_000

# Pseudo-counts that regularize short series: states tend to persist, and neither variance can
# collapse to zero.
_PRIOR_TRANSITIONS = np.array([[9.0, 1.0], [1.0, 9.0]])
_PRIOR_RETURNS = 1.0

# The probability that a return comes from a bad tick, and the variance of such a log return.
_BAD_TICK_RATE = 0.002
_BAD_TICK_VARIANCE = 1.0

# The parameters that a second state adds: a variance and two transition probabilities.
_EXTRA_PARAMETERS = 3


def detect_volatility_regimes(
    trades: DataFrame, period: timedelta = 15 * ONE_MINUTE
) -> DataFrame:
    """Return the ``regime`` and turbulent probability of each traded period after a symbol's first.

    ``regime_volatility`` is the standard deviation of a one-period log return in that state. A
    series is labelled calm throughout if one variance fits it about as well as two.
    """
    grain = Grain("period", period)
    symbol_window = Window.partitionBy("symbol").orderBy("number")
    step = struct("number", "log_return", "square")
    series = (
        get_close_prices(trades, grain)
        .withColumn("number", period_number(grain.start, period))
        .withColumn(
            "log_return",
            log(col("close_price") / lag("close_price").over(symbol_window)),
        )
        .withColumn("elapsed", col("number") - lag("number").over(symbol_window))
        .where(col("log_return").isNotNull())
        .withColumn("square", col("log_return") ** 2 / col("elapsed"))
        .groupBy("symbol")
        .agg(sort_array(collect_list(step)).alias("steps"))
        .select("symbol", "steps.number", "steps.log_return", "steps.square")
    )
    fitted = series.mapInPandas(
        _fit_hmm_batches,
        "symbol string, number array<bigint>, log_return array<double>,"
        " turbulent_probability array<double>, variances array<double>",
    )
    steps = inline(arrays_zip("number", "log_return", "turbulent_probability"))
    is_turbulent = col("turbulent_probability") > 0.5
    return fitted.select("symbol", "variances", steps).select(
        "symbol",
        period_start(col("number"), period).alias(grain.start),
        "log_return",
        when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
        "turbulent_probability",
        sqrt(col("variances")[is_turbulent.cast("int")]).alias("regime_volatility"),
    )


def _fit_hmm_batches(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fit an HMM per series, vectorized over blocks of series NaN-padded to the same length."""
    for chunk in chunks:
        remaining = chunk.sort_values(
            "square", key=lambda sq_returns: -sq_returns.map(len)
        )
        while len(remaining):
            max_length = len(remaining["square"].iloc[0])
            block_size = max(1, _STEPS_PER_BLOCK // max_length)
            block = remaining.iloc[:block_size]
            remaining = remaining.iloc[block_size:]
            lengths = block["square"].map(len).to_numpy()
            sq_returns = np.full((len(block), max_length), np.nan)
            sq_returns[np.arange(max_length) < lengths[:, None]] = np.hstack(
                block["square"].tolist()
            )
            turbulent_probs, variances = _fit_hmm(sq_returns)
            yield block.drop(columns="square").assign(
                turbulent_probability=[
                    row[:n] for row, n in zip(turbulent_probs, lengths, strict=True)
                ],
                variances=list(variances),
            )


def _fit_hmm(sq_returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit each row of squared returns; return turbulent probabilities and both state variances."""
    has_moves = (sq_returns > 0).any(axis=1, keepdims=True)
    base_var = np.nanmedian(
        np.where(sq_returns > 0, sq_returns, np.where(has_moves, np.nan, 1)), axis=1
    )
    # A five-step rolling median is robust to a bad tick, so its peak reflects sustained volatility.
    peak_var = pd.DataFrame(sq_returns.T).rolling(5).median().max().to_numpy()
    initial_variances = np.column_stack([base_var, np.fmax(peak_var, 4 * base_var)])
    posteriors, variances, log_likelihood = _baum_welch(
        sq_returns, initial_variances, base_var
    )
    _, null_variances, null_log_likelihood = _baum_welch(
        sq_returns, np.column_stack([base_var] * 2), base_var
    )

    # Use the Bayesian information criterion to compare against a null model with identical states.
    bic_penalty = (
        _EXTRA_PARAMETERS / 2 * np.log((~np.isnan(sq_returns)).sum(axis=1) + 1)
    )
    has_two_states = (
        has_moves & (log_likelihood - null_log_likelihood > bic_penalty)[:, None]
    )
    turbulent_probs = np.take_along_axis(
        posteriors, variances.argmax(axis=1)[:, None, None], axis=2
    )[:, :, 0]
    variances = (
        np.where(has_two_states, np.sort(variances, axis=1), null_variances) * has_moves
    )
    return np.where(has_two_states, np.minimum(turbulent_probs, 1.0), 0.0), variances


def _baum_welch(
    sq_returns: np.ndarray, variances: np.ndarray, prior_var: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run EM until each row converges; return state posteriors, variances and log likelihoods."""
    is_observed = ~np.isnan(sq_returns)
    sq_returns = np.nan_to_num(sq_returns)[:, :, None]
    outlier_density = _BAD_TICK_RATE * _gaussian_density(sq_returns, _BAD_TICK_VARIANCE)
    posteriors = np.zeros((*is_observed.shape, 2))
    transition_counts = np.zeros((len(is_observed), 2, 2))
    log_likelihood = np.full(len(is_observed), -np.inf)
    rows = np.arange(len(is_observed))
    while len(rows):
        transition_probs = transition_counts[rows] + _PRIOR_TRANSITIONS
        transition_probs /= transition_probs.sum(axis=2, keepdims=True)
        inlier_density = (1 - _BAD_TICK_RATE) * _gaussian_density(
            sq_returns[rows], variances[rows, None]
        )
        density = np.maximum(inlier_density + outlier_density[rows], 1e-100)
        posteriors[rows], transition_counts[rows], new_log_likelihood = (
            _forward_backward(density, is_observed[rows], transition_probs)
        )

        weights = posteriors[rows] * inlier_density / density
        weighted_sum = (weights * sq_returns[rows]).sum(
            axis=1
        ) + _PRIOR_RETURNS * prior_var[rows, None]
        variances[rows] = weighted_sum / (weights.sum(axis=1) + _PRIOR_RETURNS)
        not_converged = np.abs(
            new_log_likelihood - log_likelihood[rows]
        ) > _TOLERANCE * is_observed[rows].sum(axis=1)
        log_likelihood[rows] = new_log_likelihood
        rows = rows[not_converged]
    return posteriors, variances, log_likelihood


def _gaussian_density(
    sq_returns: np.ndarray, variance: np.ndarray | float
) -> np.ndarray:
    return np.exp(-sq_returns / (2 * variance)) / np.sqrt(variance)


def _forward_backward(
    density: np.ndarray, is_observed: np.ndarray, transition_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each series' state posteriors, expected transition counts and log likelihood."""
    density = np.where(is_observed[:, :, None], density, 1.0)
    forward = np.empty_like(density)
    backward = np.ones_like(density)
    scale = np.empty(is_observed.shape)
    predicted = np.full((len(density), 2), 0.5)
    for step in range(density.shape[1]):
        joint = predicted * density[:, step]
        scale[:, step] = joint.sum(axis=1)
        forward[:, step] = joint / scale[:, step, None]
        predicted = np.einsum("si,sij->sj", forward[:, step], transition_probs)
    scaled_density = density / scale[:, :, None]
    for step in range(density.shape[1] - 1, 0, -1):
        weighted_backward = scaled_density[:, step] * backward[:, step]
        backward[:, step - 1] = np.einsum(
            "sij,sj->si", transition_probs, weighted_backward
        )
    backward *= is_observed[:, :, None]
    pair_weights = np.einsum(
        "sti,stj->sij", forward[:, :-1], (scaled_density * backward)[:, 1:]
    )
    return (
        forward * backward,
        pair_weights * transition_probs,
        np.log(scale).sum(axis=1),
    )
