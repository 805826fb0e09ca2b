"""Pricing, rounding and labels against hand values and plain Python."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from optmargin.functions.formatting import counterparty_label, round_cents
from optmargin.functions.pricing import norm_cdf, with_black_scholes
from optmargin.functions.sql import register_sql_functions


def python_cdf(x):
    # erfc keeps full relative precision in the left tail, where 1 + erf(x) cancels.
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def python_bs(s, k, r, v, t, cp):
    d1 = (math.log(s / k) + (r + v * v / 2) * t) / (v * math.sqrt(t))
    d2 = d1 - v * math.sqrt(t)
    if cp == "P":
        return k * math.exp(-r * t) * python_cdf(-d2) - s * python_cdf(-d1)
    return s * python_cdf(d1) - k * math.exp(-r * t) * python_cdf(d2)


def test_cdf_matches_erf(spark):
    xs = [i / 100.0 for i in range(-900, 901, 7)] + [-37.5, 40.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", norm_cdf(F.col("x")).alias("n")).collect()
    for row in got:
        assert abs(row.n - python_cdf(row.x)) < 1e-15
        if -37 <= row.x < 0:
            assert math.isclose(row.n, python_cdf(row.x), rel_tol=1e-12), row.x


def price(spark, rows):
    df = spark.createDataFrame(rows, "s double, k double, r double, v double, t double, cp string")
    return with_black_scholes(df, "s", "k", "r", "v", "t", "cp", "value").collect()


def test_textbook_values(spark):
    # Standard textbook cases: S=100, K=100, r=5%, v=20%, t=1 and S=42, K=40, r=10%, v=20%, t=0.5.
    got = price(spark, [
        (100.0, 100.0, 0.05, 0.2, 1.0, "C"), (100.0, 100.0, 0.05, 0.2, 1.0, "P"),
        (42.0, 40.0, 0.10, 0.2, 0.5, "C"), (42.0, 40.0, 0.10, 0.2, 0.5, "P"),
    ])
    expected = [10.4505835722, 5.5735260223, 4.7594223929, 0.8085993729]
    for row, e in zip(got, expected):
        assert abs(row.value - e) < 1e-9


def test_matches_python_everywhere(spark):
    rows = [(s, k, 0.01, v, t, cp) for s in (0.5, 2.0, 13.0) for k in (0.4, 2.1, 15.0)
            for v in (0.05, 0.3, 4.0) for t in (0.01, 0.5, 3.0) for cp in ("C", "P")]
    for row, inputs in zip(price(spark, rows), rows):
        expected = python_bs(*inputs)
        assert math.isclose(row.value, expected, rel_tol=1e-9, abs_tol=1e-12), inputs


def test_edges(spark):
    got = price(spark, [
        (12.0, 10.0, 0.01, 0.3, 0.0, "C"),   # t = 0: intrinsic
        (12.0, 10.0, 0.01, 0.3, 0.0, "P"),
        (10.0, 10.0, 0.01, 0.3, 0.0, "C"),   # at the money on expiry
        (12.0, 10.0, 0.01, 0.0, 1.0, "C"),   # zero volatility: discounted intrinsic
        (12.0, 10.0, 0.01, 0.3, -0.01, "C"),  # expired
        (0.0, 10.0, 0.01, 0.3, 1.0, "C"),
        (12.0, None, 0.01, 0.3, 1.0, "C"),
        (12.0, 10.0, 0.01, float("nan"), 1.0, "C"),
        (12.0, 10.0, 0.01, 0.3, 1.0, "p"),   # only 'P' is a put
        (12.0, 10.0, 0.01, 0.3, 1.0, None),
    ])
    v = [r.value for r in got]
    assert v[0] == pytest.approx(2.0) and v[1] == 0.0 and v[2] == 0.0
    assert v[3] == pytest.approx(12.0 - 10.0 * math.exp(-0.01))
    assert v[4] is None and v[5] is None and v[6] is None and v[7] is None
    call = python_bs(12.0, 10.0, 0.01, 0.3, 1.0, "C")
    assert v[8] == pytest.approx(call, rel=1e-12) and v[9] == pytest.approx(call, rel=1e-12)


def test_put_call_parity(spark):
    rows = [(s, 10.0, 0.01, 0.4, 0.7, cp) for s in (5.0, 9.9, 10.0, 17.0) for cp in ("C", "P")]
    got = [r.value for r in price(spark, rows)]
    for i in range(0, len(got), 2):
        s = rows[i][0]
        assert got[i] - got[i + 1] == pytest.approx(s - 10.0 * math.exp(-0.01 * 0.7), abs=1e-12)


def test_round_cents_and_labels(spark):
    df = spark.createDataFrame([(-0.125, "7"), (0.125, "12345"), (1.005, "0123"), (None, "")], "x double, id string")
    got = df.select(round_cents("x").alias("r"), counterparty_label("id").alias("l")).collect()
    assert [r.r for r in got] == [-0.12, 0.13, 1.0, None]
    assert [r.l for r in got] == ["CPTY 0007", "CPTY 12345", "CPTY 0123", "CPTY 0000"]


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT blackscholes_udf(100e0, 100e0, 0.05e0, 0.2e0, 1e0, 'C') AS c, "
        "blackscholes_udf(100e0, 100e0, 0.05e0, 0.2e0, 1e0, 'P') AS p, "
        "blackscholes_udf(12e0, 10e0, 0.01e0, 0.3e0, 0e0, 'C') AS i, "
        "position_change_udf(3e0, 100e0, 0.5e0) AS pc, format_cpty_udf('42') AS l, "
        "rounding_udf(-0.125e0) AS r"
    ).first()
    assert row.c == pytest.approx(10.4505835722, abs=1e-9)
    assert row.p == pytest.approx(5.5735260223, abs=1e-9)
    assert row.i == pytest.approx(2.0)
    assert row.pc == 150.0 and row.l == "CPTY 0042" and row.r == -0.12


def test_sql_functions_over_rows_without_time_or_spread(spark):
    register_sql_functions(spark)
    rows = [(12.0, 10.0, 0.3, 0.0, "C"), (12.0, 10.0, 0.0, 1.0, "P"), (12.0, 0.0, 0.3, 1.0, "C"), (100.0, 100.0, 0.2, 1.0, "C")]
    table = spark.createDataFrame(rows, "s double, k double, v double, t double, cp string").repartition(2)
    table.createOrReplaceTempView("edge_options")
    got = spark.sql(
        "SELECT s, k, v, t, blackscholes_udf(s, k, 0e0, v, t, cp) AS value FROM edge_options"
    ).collect()
    values = {(r.k, r.v, r.t): r.value for r in got}
    assert values[10.0, 0.3, 0.0] == 2.0 and values[10.0, 0.0, 1.0] == 0.0 and values[0.0, 0.3, 1.0] is None
    assert math.isclose(values[100.0, 0.2, 1.0], python_bs(100.0, 100.0, 0.0, 0.2, 1.0, "C"), rel_tol=1e-12)
