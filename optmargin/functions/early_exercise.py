"""Values of options that may be exercised at any time, from a price lattice.

Without dividends and with a positive rate an early exercise never pays for a call,
so only puts need the lattice. All rows of a batch go through it side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

STEPS = 128
LARGEST = 700.0  # exponents up to here are finite


def _lattice(spot: np.ndarray, rate: np.ndarray, spread: np.ndarray, last: np.ndarray, t: np.ndarray, steps: int) -> np.ndarray:
    """Put values at strike 1; ``last`` gives values one step before expiry from spots."""
    up = spread / np.sqrt(steps)
    growth = np.exp(rate * t / steps)
    chance = (growth - np.exp(-up)) / (np.exp(up) - np.exp(-up))

    def spots(step: int) -> np.ndarray:
        moves = 2 * np.arange(step + 1) - step
        return np.exp(np.clip(np.log(spot)[:, None] + up[:, None] * moves, -LARGEST, LARGEST))

    level = spots(steps - 1)
    values = np.maximum(1 - level, last(level, up[:, None], (rate * t / steps)[:, None]))
    for step in range(steps - 2, -1, -1):
        values = (chance[:, None] * values[:, 1:] + (1 - chance[:, None]) * values[:, :-1]) / growth[:, None]
        values = np.maximum(values, 1 - spots(step))
    return values[:, 0]


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    """Within 1e-7, by the polynomial of Abramowitz and Stegun 26.2.17."""
    k = 1 / (1 + 0.2316419 * np.abs(x))
    tail = np.exp(-np.minimum(x * x / 2, LARGEST)) / np.sqrt(2 * np.pi) * k * (
        0.319381530 + k * (-0.356563782 + k * (1.781477937 + k * (-1.821255978 + k * 1.330274429)))
    )
    return np.where(x < 0, tail, 1 - tail)


def _european_put(spot: np.ndarray, spread: np.ndarray, discount: np.ndarray) -> np.ndarray:
    d1 = (np.log(spot) + discount) / spread + spread / 2
    return np.exp(-discount) * _normal_cdf(spread - d1) - spot * _normal_cdf(-d1)


def american_put(
    spot: np.ndarray, strike: np.ndarray, rate: np.ndarray, vol: np.ndarray, t: np.ndarray, steps: int = STEPS
) -> np.ndarray:
    """Put values for positive spot, strike and ``vol * sqrt(t)``, within about 0.02% of the strike.

    The last step is priced in closed form, which takes out the lattice's ripples, and the
    results of two lattices are extrapolated to endlessly many steps.
    """
    spread = vol * np.sqrt(t)
    fine, coarse = (_lattice(spot / strike, rate, spread, _european_put, t, n) for n in (steps, steps // 2))
    return strike * np.maximum(2 * fine - coarse, np.maximum(1 - spot / strike, 0))


@F.arrow_udf(DoubleType())
def american_put_column(spot: pa.Array, strike: pa.Array, rate: pa.Array, vol: pa.Array, t: pa.Array) -> pa.Array:
    """:func:`american_put` for a column; null where any input is null."""
    columns = [x.to_numpy(zero_copy_only=False).astype(float) for x in (spot, strike, rate, vol, t)]
    known = np.flatnonzero(~np.isnan(columns).any(0))
    values = np.full(len(spot), np.nan)
    for start in range(0, len(known), 4096):
        rows = known[start : start + 4096]
        values[rows] = american_put(*(x[rows] for x in columns))
    return pa.array(values, from_pandas=True)
