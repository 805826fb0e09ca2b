"""The margin job's per-row functions, callable by name from SQL.

They are registered as SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``),
so they expand into native expressions inside the query plan and need no
Python worker:

- ``blackscholes_udf(S, K, r, v, t, CP)``: European option value (``CP = 'P'``
  prices a put, anything else a call); null for t < 0, v < 0, S <= 0, K <= 0
  or a null/NaN input; the discounted intrinsic value when v sqrt(t) = 0.
- ``position_change_udf(volume, lot_size, value_change)``: their product.
- ``format_cpty_udf(cpty_id)``: ``'CPTY '`` plus the id zero-padded to 4.
- ``rounding_udf(amount)``: cents, halves toward +infinity.

Helpers ``norm_tail(a)`` and ``norm_cdf(x)`` are registered too. Literals are
written as doubles (``365e0``-style) so no decimal arithmetic creeps in.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from optmargin.functions.pricing import normal_tail_sql


def sql_function_statements() -> list[str]:
    tail = (
        "CREATE OR REPLACE TEMPORARY FUNCTION norm_tail(a DOUBLE) RETURNS DOUBLE RETURN "
        + normal_tail_sql("a")
    )
    cdf = (
        "CREATE OR REPLACE TEMPORARY FUNCTION norm_cdf(x DOUBLE) RETURNS DOUBLE RETURN "
        "CASE WHEN isnan(x) THEN NULL WHEN x < 0e0 THEN norm_tail(abs(x)) ELSE 1e0 - norm_tail(abs(x)) END"
    )
    bs_core = (
        "CREATE OR REPLACE TEMPORARY FUNCTION bs_from_d(S DOUBLE, disc DOUBLE, d1 DOUBLE, d2 DOUBLE, "
        "put BOOLEAN) RETURNS DOUBLE RETURN "
        "CASE WHEN put THEN disc * norm_cdf(-d2) - S * norm_cdf(-d1) "
        "ELSE S * norm_cdf(d1) - disc * norm_cdf(d2) END"
    )
    # Spark evaluates a nested function's arguments for every row, whichever branch of the
    # CASE it stands in, so no divisor may be zero.
    d1 = "(ln(S / nullif(K, 0e0)) + (r + v * v / 2e0) * t) / nullif(v * sqrt(t), 0e0)"
    bs = (
        "CREATE OR REPLACE TEMPORARY FUNCTION blackscholes_udf(S DOUBLE, K DOUBLE, r DOUBLE, "
        "v DOUBLE, t DOUBLE, CP STRING) RETURNS DOUBLE RETURN "
        "CASE WHEN S IS NULL OR K IS NULL OR r IS NULL OR v IS NULL OR t IS NULL "
        "OR isnan(S) OR isnan(K) OR isnan(r) OR isnan(v) OR isnan(t) "
        "OR t < 0e0 OR v < 0e0 OR S <= 0e0 OR K <= 0e0 THEN CAST(NULL AS DOUBLE) "
        "WHEN v * sqrt(t) = 0e0 THEN CASE WHEN coalesce(CP = 'P', false) "
        "THEN greatest(K * exp(-r * t) - S, 0e0) ELSE greatest(S - K * exp(-r * t), 0e0) END "
        "ELSE bs_from_d(S, K * exp(-r * t), "
        f"{d1}, {d1} - v * sqrt(t), "
        "coalesce(CP = 'P', false)) END"
    )
    position = (
        "CREATE OR REPLACE TEMPORARY FUNCTION position_change_udf(volume DOUBLE, lotSize DOUBLE, "
        "valueChange DOUBLE) RETURNS DOUBLE RETURN volume * lotSize * valueChange"
    )
    label = (
        "CREATE OR REPLACE TEMPORARY FUNCTION format_cpty_udf(cpty_id STRING) RETURNS STRING RETURN "
        "concat('CPTY ', lpad(cpty_id, greatest(length(cpty_id), 4), '0'))"
    )
    rounding = (
        "CREATE OR REPLACE TEMPORARY FUNCTION rounding_udf(amount DOUBLE) RETURNS DOUBLE RETURN "
        "floor(amount * 100e0 + 0.5e0) / 100e0"
    )
    return [tail, cdf, bs_core, bs, position, label, rounding]


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the functions in the session; returns their names."""
    for statement in sql_function_statements():
        spark.sql(statement)
    return ["norm_tail", "norm_cdf", "bs_from_d", "blackscholes_udf", "position_change_udf",
            "format_cpty_udf", "rounding_udf"]
