"""Black-Scholes pricing as native Spark column expressions.

Spark has no ``erf``. The normal tail uses Hart's (1968) rational
approximation, as given by G. West, "Better approximations to cumulative
normal functions" (Wilmott, 2005), for |x| < 4, and beyond it Laplace's
continued fraction for the Mills ratio, evaluated to a fixed depth. Both keep
relative accuracy in the far tail (within about 2e-13 of ``erfc`` up to 37
standard deviations), which matters for deep out-of-the-money options.
Everything stays inside whole-stage codegen; no row is sent to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation of the normal tail, Horner coefficients,
# highest power first (numerator of degree 6, denominator of degree 7).
HART_NUMERATOR = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
HART_DENOMINATOR = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Where the rational form hands over to the continued fraction, the depth of
# the continued fraction, and sqrt(2 * pi).
HART_SWITCH = 4.0
FRACTION_DEPTH = 24
SQRT_2PI = 2.5066282746310002


def _double(x: float) -> str:
    """A double literal in Spark SQL text (a bare ``1.5`` would be a decimal)."""
    return f"{float(x)!r}D"


def _horner_sql(coefficients, x: str) -> str:
    acc = _double(coefficients[0])
    for c in coefficients[1:]:
        acc = f"({acc} * {x} + {_double(c)})"
    return acc


def mills_denominator_sql(a: str) -> str:
    """``a + 1/(a + 2/(a + 3/(...)))`` to :data:`FRACTION_DEPTH` levels (1 / Mills ratio)."""
    acc = a
    for k in range(FRACTION_DEPTH, 0, -1):
        acc = f"({a} + {_double(k)} / {acc})"
    return acc


def normal_tail_sql(a: str) -> str:
    """SQL text for P(Z > a), a >= 0, where ``a`` is a column reference or SQL expression.

    Built as one expression string so it reaches the JVM in a single call.
    """
    gauss = f"exp(-({a}) * ({a}) / 2.0D)"
    return (
        f"CASE WHEN {a} < {_double(HART_SWITCH)} THEN {gauss} * {_horner_sql(HART_NUMERATOR, a)} "
        f"/ {_horner_sql(HART_DENOMINATOR, a)} "
        f"ELSE {gauss} / {mills_denominator_sql(a)} / {_double(SQRT_2PI)} END"
    )


def normal_tail(a) -> Column:
    """P(Z > a) for a >= 0, accurate to double precision.

    ``a`` is a column name (fast: the expression is sent as one SQL string)
    or a Column (built operation by operation).
    """
    if isinstance(a, str):
        return F.expr(normal_tail_sql(f"`{a}`"))
    gauss = F.exp(-(a * a) / F.lit(2.0))
    rational = gauss * _horner(HART_NUMERATOR, a) / _horner(HART_DENOMINATOR, a)
    acc = a
    for k in range(FRACTION_DEPTH, 0, -1):
        acc = a + F.lit(float(k)) / acc
    continued = gauss / acc / F.lit(SQRT_2PI)
    return (
        F.when(a < F.lit(HART_SWITCH), rational)
        .otherwise(continued)
    )


def _horner(coefficients, x: Column) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_cdf(x: Column) -> Column:
    """Standard normal CDF. Null and NaN give null."""
    x = F.when(~F.isnan(x), x)
    tail = normal_tail(F.abs(x))
    return F.when(x < 0, tail).otherwise(F.lit(1.0) - tail)


def _valid_inputs(spot, strike, rate, vol, t) -> Column:
    cols = (spot, strike, rate, vol, t)
    ok = F.lit(True)
    for c in cols:
        ok = ok & c.isNotNull() & ~F.isnan(c)
    return ok & (t >= 0) & (vol >= 0) & (spot > 0) & (strike > 0)


def black_scholes(spot, strike, rate, vol, t, call_put) -> Column:
    """Value of a European option without dividends.

    ``call_put`` equal to exactly ``'P'`` prices a put; anything else,
    including ``'p'`` and null, prices a call. With ``vol * sqrt(t) = 0`` the
    value is the discounted intrinsic value. Negative time or volatility, a
    non-positive spot or strike, or any null or NaN input give null.
    """
    spot, strike, rate, vol, t = (
        F.col(c) if isinstance(c, str) else c for c in (spot, strike, rate, vol, t)
    )
    call_put = F.col(call_put) if isinstance(call_put, str) else call_put
    ok = _valid_inputs(spot, strike, rate, vol, t)
    is_put = F.coalesce(call_put == F.lit("P"), F.lit(False))
    spread = vol * F.sqrt(F.when(ok, t))
    discounted = strike * F.exp(-rate * t)
    diffusive = ok & (spread > 0)
    d1 = F.when(
        diffusive,
        (F.log(spot / strike) + (rate + vol * vol / F.lit(2.0)) * t) / spread,
    )
    d2 = d1 - spread
    call = spot * norm_cdf(d1) - discounted * norm_cdf(d2)
    put = discounted * norm_cdf(-d2) - spot * norm_cdf(-d1)
    intrinsic_call = F.greatest(spot - discounted, F.lit(0.0))
    intrinsic_put = F.greatest(discounted - spot, F.lit(0.0))
    return (
        F.when(~ok, F.lit(None).cast("double"))
        .when(spread == 0, F.when(is_put, intrinsic_put).otherwise(intrinsic_call))
        .when(is_put, put)
        .otherwise(call)
    )


def with_black_scholes(df, spot, strike, rate, vol, t, call_put, name: str):
    """Add column ``name``: :func:`black_scholes` computed in staged projections."""
    return with_black_scholes_many(df, strike, rate, vol, call_put, [(spot, t, name)])


def with_black_scholes_many(df, strike, rate, vol, call_put, valuations):
    """Add one Black-Scholes value per ``(spot, t, name)`` in ``valuations``.

    The CDF repeats its argument many times, so ``d1``, ``d2``, their absolute
    values and normal tails each get their own projection, shared by all
    valuations. Catalyst does not collapse projections that would duplicate
    non-trivial expressions, so generated code stays linear in size.
    """
    strike, rate, vol = (F.col(c) if isinstance(c, str) else c for c in (strike, rate, vol))
    call_put = F.col(call_put) if isinstance(call_put, str) else call_put
    temps = []

    def tmp(name, key):
        col = f"__{name}_{key}"
        temps.append(col)
        return col

    put_col = tmp("bs", "put")
    stage1 = {put_col: F.coalesce(call_put == F.lit("P"), F.lit(False))}
    stage2, stage3, stage4, finals = {}, {}, {}, {}
    for spot, t, name in valuations:
        spot = F.col(spot) if isinstance(spot, str) else spot
        t = F.col(t) if isinstance(t, str) else t
        ok = _valid_inputs(spot, strike, rate, vol, t)
        c = {k: tmp(name, k) for k in ("ok", "s", "disc", "spread", "d1", "d2", "a1", "a2", "t1", "t2")}
        spread = vol * F.sqrt(F.when(ok, t))
        stage1.update({
            c["ok"]: ok,
            c["s"]: spot,
            c["disc"]: strike * F.exp(-rate * t),
            c["spread"]: spread,
            c["d1"]: F.when(
                ok & (spread > 0),
                (F.log(spot / strike) + (rate + vol * vol / F.lit(2.0)) * t) / spread,
            ),
        })
        stage2[c["d2"]] = F.col(c["d1"]) - F.col(c["spread"])
        stage3[c["a1"]] = F.abs(F.col(c["d1"]))
        stage3[c["a2"]] = F.abs(F.col(c["d2"]))
        stage4[c["t1"]] = normal_tail(c["a1"])
        stage4[c["t2"]] = normal_tail(c["a2"])
        col = {k: F.col(v) for k, v in c.items()}
        one = F.lit(1.0)
        is_put = F.col(put_col)
        n_d1 = F.when(col["d1"] < 0, col["t1"]).otherwise(one - col["t1"])
        n_d2 = F.when(col["d2"] < 0, col["t2"]).otherwise(one - col["t2"])
        n_minus_d1 = F.when(col["d1"] < 0, one - col["t1"]).otherwise(col["t1"])
        n_minus_d2 = F.when(col["d2"] < 0, one - col["t2"]).otherwise(col["t2"])
        call = col["s"] * n_d1 - col["disc"] * n_d2
        put = col["disc"] * n_minus_d2 - col["s"] * n_minus_d1
        intrinsic_call = F.greatest(col["s"] - col["disc"], F.lit(0.0))
        intrinsic_put = F.greatest(col["disc"] - col["s"], F.lit(0.0))
        finals[name] = (
            F.when(~col["ok"], F.lit(None).cast("double"))
            .when(col["spread"] == 0, F.when(is_put, intrinsic_put).otherwise(intrinsic_call))
            .when(is_put, put)
            .otherwise(call)
        )
    staged = df.withColumns(stage1).withColumns(stage2).withColumns(stage3).withColumns(stage4)
    return staged.withColumns(finals).drop(*temps)
