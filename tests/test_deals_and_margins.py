"""Deal book, generated deals and margin laws on small made-up books."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from optmargin.operators import margin
from optmargin.operators.deals import DEAL_SHARES, current_deal_book, sample_deals
from optmargin.operators.instruments import assign_instrument_ids
from optmargin.plans import margining

T = dt.datetime(2025, 6, 1, 10, 0)
DEAL_SCHEMA = (
    "deal_id long, version int, action string, trade_time timestamp_ntz, received_time timestamp_ntz, "
    "buyer_id string, seller_id string, volume int, isin string, lot_size double"
)


def test_book_takes_highest_version(spark):
    # Made-up feed rows: an out-of-order amendment, a cancel and a re-sent copy.
    rows = [
        (1, 1, "NEW", T, T, "a", "b", 5, "X1", 100.0),
        (1, 3, "AMEND", T, T, "a", "b", 7, "X1", 100.0),
        (1, 2, "AMEND", T, T, "a", "b", 6, "X1", 100.0),   # arrives after version 3
        (2, 1, "NEW", T, T, "a", "c", 1, "X2", 100.0),
        (2, 2, "CANCEL", T, T, "a", "c", 1, "X2", 100.0),
        (3, 1, "NEW", T, T, "c", "c", None, "X3", None),
        (3, 1, "NEW", T, T, "c", "c", None, "X3", None),   # re-sent copy
    ]
    book = current_deal_book(spark.createDataFrame(rows, DEAL_SCHEMA), ["buyer_id", "volume"]).collect()
    assert sorted((r.deal_id, r.version, r.volume) for r in book) == [(1, 3, 7), (3, 1, None)]


def test_legs_and_nets(spark):
    valued = spark.createDataFrame(
        [(1, "a", "b", 10.0), (2, "b", "c", -4.0), (3, "c", "c", 2.0), (4, "d", "a", None)],
        "deal_id long, buyer_id string, seller_id string, position_change double",
    )
    legs = margin.margin_legs(valued)
    nets = {r.cpty_id: r.margin_call for r in margin.net_margins(legs).collect()}
    assert nets == {"a": None, "b": -14.0, "c": 4.0, "d": None}
    buyers = {r.cpty_id: r.margin_call for r in margin.buyer_margins(valued).collect()}
    sellers = {r.cpty_id: r.margin_call for r in margin.seller_margins(valued).collect()}
    for cpty in ("b", "c"):
        assert nets[cpty] == pytest.approx(buyers.get(cpty, 0.0) + sellers.get(cpty, 0.0))


def test_margins_total_zero_and_swap(spark, sf001):
    nets = margining.net_margins(spark, sf001)
    total = nets.where(F.col("margin_call").isNotNull()).agg(F.sum("margin_call")).first()[0]
    scale = nets.agg(F.sum(F.abs("margin_call"))).first()[0]
    # Counterparties with a null leg are left out, so only check the total when none is null.
    if nets.where(F.col("margin_call").isNull()).count() == 0:
        assert abs(total) <= 1e-9 * max(scale, 1.0)
    valued = margining.deal_valuations(spark, sf001)
    swapped = valued.select(
        "deal_id", F.col("seller_id").alias("buyer_id"), F.col("buyer_id").alias("seller_id"), "position_change"
    )
    a = {r.cpty_id: r.margin_call for r in margin.net_margins(margin.margin_legs(valued)).collect()}
    b = {r.cpty_id: r.margin_call for r in margin.net_margins(margin.margin_legs(swapped)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(-b[k], abs=1e-6)


def test_generated_deals_are_reproducible(spark):
    inst = spark.createDataFrame(
        [(i, f"P{i % 3}", "U", "C", dt.date(2026, 1, 1), 1.0 + i, "XHEX", "EUR", 100.0) for i in range(7)],
        "instrument_id long, product string, underlying string, call_put string, expiry date, strike double, "
        "exchange string, currency string, lot_size double",
    )
    a = sample_deals(spark, inst, 5000, 3, seed=11, num_partitions=1).orderBy("deal_no").collect()
    b = sample_deals(spark, inst, 5000, 3, seed=11, num_partitions=7).orderBy("deal_no").collect()
    c = sample_deals(spark, inst, 5000, 3, seed=12).orderBy("deal_no").collect()
    assert a == b and a != c
    assert all(r.buyer_id != r.seller_id for r in a)
    assert {r.buyer_id for r in a} == {"0", "1", "2"} and {r.seller_id for r in a} == {"0", "1", "2"}
    assert min(r.volume for r in a) >= 1 and max(r.volume for r in a) <= 99
    assert {r.instrument_id for r in a} == set(range(7))
    with pytest.raises(ValueError):
        sample_deals(spark, inst, 10, 1)


def test_shuffle_join_path_gives_same_margins(spark, sf001):
    """With the broadcast bound at 0 every lookup join falls back to a shuffle join."""
    from optmargin.config import DEFAULT_CONFIG

    no_broadcast = DEFAULT_CONFIG.with_(broadcast_max_rows=0)
    shuffled = margining.margin_calls_with(spark, sf001, no_broadcast)
    assert shuffled.collect() == margining.margin_calls(spark, sf001).collect()


def test_rollup_sums_each_level(spark):
    # Made-up legs: a null amount makes every total that holds it null, but not the others.
    rows = [("a", "X", 5.0), ("a", "X", -2.0), ("a", "Y", 1.0), ("b", "X", -5.0), ("b", "Y", None), (None, "X", 4.0)]
    legs = spark.createDataFrame(rows, "cpty_id string, underlying string, amount double")
    assert {tuple(row) for row in margin.margin_rollup(legs).collect()} == {
        ("cpty_underlying", "a", "X", 3.0, 7.0, 2),
        ("cpty_underlying", "a", "Y", 1.0, 1.0, 1),
        ("cpty_underlying", "b", "X", -5.0, 5.0, 1),
        ("cpty_underlying", "b", "Y", None, None, 1),
        ("cpty_underlying", None, "X", 4.0, 4.0, 1),
        ("cpty", "a", None, 4.0, 8.0, 3),
        ("cpty", "b", None, None, None, 2),
        ("cpty", None, None, 4.0, 4.0, 1),
        ("underlying", None, "X", 2.0, 16.0, 4),
        ("underlying", None, "Y", None, None, 2),
        ("total", None, None, None, None, 6),
    }


def test_instrument_ids_follow_the_sort_order(spark):
    # Made-up series: one product with most rows, equal strikes and a missing expiry.
    day = dt.date(2026, 1, 16)
    rows = [
        ("P", side, expiry, float(k % 7), f"I{k}{side}", "U", "XHEX", "EUR", 100.0, k)
        for k in range(40) for side in "CP" for expiry in [None if k % 5 == 0 else day + dt.timedelta(k % 3)]
    ] + [("A", "P", day, 1.0, "I1", "U", "XHEX", "EUR", 100.0, 1), ("Z", "C", day, 1.0, "I2", "U", "XHEX", "EUR", 100.0, 2)]
    series = spark.createDataFrame(
        rows, "product string, call_put string, expiry date, strike double, isin string, underlying string, "
        "exchange string, currency string, lot_size double, line_no long"
    )
    found = assign_instrument_ids(series).orderBy("instrument_id").collect()
    assert [row.instrument_id for row in found] == list(range(len(rows)))
    expected = sorted(rows, key=lambda r: (r[0], r[1], r[2] or dt.date.min, *r[3:]))
    assert [row.isin for row in found] == [row[4] for row in expected]


def test_numbering_deals_rows_out_once(spark, tmp_path):
    path = str(tmp_path / "series")
    spark.range(40).selectExpr(
        "concat('P', id % 3) product", "if(id % 2 = 0, 'C', null) call_put", "date'2026-01-16' expiry",
        "double(id % 5) strike", "concat('X', id) isin", "'U' underlying", "'E' exchange", "'EUR' currency",
        "100.0D lot_size", "int(id) line_no",
    ).write.parquet(path)
    # Series have a product once they are joined with the product map.
    numbered = assign_instrument_ids(spark.read.parquet(path).where("product is not null"))
    assert sorted(r.instrument_id for r in numbered.collect()) == list(range(40))
    plan = numbered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1


def test_book_sorts_no_rows_before_they_are_dealt_out(spark):
    rows = spark.range(10).selectExpr("id as deal_id", "id % 3 as version", "'NEW' as action")
    executed = current_deal_book(rows, ("deal_id",))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in executed.split("Exchange")[0] and "Sort" not in executed.split("Exchange")[1]


def test_book_is_dealt_into_many_shares_whatever_the_session_sets(spark):
    rows = spark.range(10).selectExpr("id as deal_id", "id % 3 as version", "'NEW' as action")
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < DEAL_SHARES
    executed = current_deal_book(rows, ("deal_id",))._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange") == 1 and f", {DEAL_SHARES})" in executed.split("Exchange")[1]
