"""Approximate summaries against exact brute-force answers at sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from optmargin.operators.deals import current_deal_book
from optmargin.plans import deal_book, margining
from optmargin.sources.tables import table_path


def book(spark, folder):
    return current_deal_book(spark.read.parquet(table_path(folder, "deals")))


def test_heavy_series(spark, sf001):
    exact = {r.isin: r.n for r in book(spark, sf001).groupBy("isin").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r.isin: r.deals for r in deal_book.approx_heavy_series(spark, sf001).collect()}
    for isin, count in exact.items():
        if count > 0.01 * n:
            assert isin in got
        if count < 0.005 * n:
            assert isin not in got
    for isin, estimate in got.items():
        assert abs(estimate - exact[isin]) <= 0.001 * n


def test_distinct_counterparties(spark, sf001):
    b = book(spark, sf001)
    ids = b.select("underlying", F.explode(F.array("buyer_id", "seller_id")).alias("c"))
    exact = {r.underlying: r.n for r in ids.groupBy("underlying").agg(F.count_distinct("c").alias("n")).collect()}
    got = {r.underlying: r.counterparties for r in deal_book.approx_counterparties_per_underlying(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 1


def _rank_ok(values, q, value):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_margin_quantiles(spark, sf001):
    values = [r.margin_call for r in margining.margin_calls(spark, sf001).collect() if r.margin_call is not None]
    got = sorted((r.quantile, r.margin_call) for r in margining.approx_margin_quantiles(spark, sf001).collect())
    assert [q for q, _ in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
    for q, v in got:
        assert _rank_ok(values, q, v)


def test_position_change_quantiles(spark, sf001):
    valued = margining._valued_deals(
        margining.RawInputs.load(spark, sf001), margining.DEFAULT_CONFIG, ("underlying",)
    ).where(F.col("position_change").isNotNull())
    by = {}
    for r in valued.select("underlying", F.abs("position_change").alias("a")).collect():
        by.setdefault(r.underlying, []).append(r.a)
    got = margining.approx_position_change_quantiles(spark, sf001).collect()
    assert {r.underlying for r in got} == set(by)
    for r in got:
        assert _rank_ok(by[r.underlying], r.quantile, r.abs_change)
