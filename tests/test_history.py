"""Instrument master and margin backfill against direct recomputation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same_rows
from optmargin.config import DEFAULT_CONFIG
from optmargin.operators import margin
from optmargin.operators.backfill import run_days
from optmargin.plans import margining, reference_data
from optmargin.plans.inputs import RawInputs, book_of, instruments_of, prices_of, valuations_of

D29, D30 = dt.date(2025, 12, 29), dt.date(2025, 12, 30)


def test_master_versions_follow_series_changes(spark, sf001, scratch):
    master = reference_data.instrument_master_upsert(spark, sf001, path=scratch).collect()
    changes = {r.isin: r.change for r in reference_data.series_changes(spark, sf001).collect()}
    raw = RawInputs.load(spark, sf001)
    before = {r.isin for r in instruments_of(raw, day=D29).collect()}
    after = {r.isin for r in instruments_of(raw, day=D30).collect()}
    versions = {}
    for r in master:
        versions.setdefault(r.isin, []).append((r.valid_from, r.valid_to))
    assert set(versions) == before | after
    for isin, vs in versions.items():
        vs.sort()
        change = changes.get(isin)
        if change == "listed":
            assert vs == [(D30, None)]
        elif change == "delisted":
            assert vs == [(D29, D30)]
        elif change == "changed":
            assert vs == [(D29, D30), (D30, None)]
        else:
            assert vs == [(D29, None)]
    # Applying the last day again changes nothing.
    again = reference_data.instrument_master_upsert(spark, sf001, days=(D30,), path=scratch).collect()
    assert_same_rows(again, master)


def direct_margins(spark, folder, day, prev):
    """Margin calls for one day computed the plain way: filter deals, revalue, net."""
    cfg = DEFAULT_CONFIG.with_(today=day, yesterday=prev)
    raw = RawInputs.load(spark, folder)
    prices = prices_of(raw, cfg).where(F.col("date") <= F.lit(day))
    book = book_of(raw, margin.MARGIN_BOOK_COLUMNS + ("trade_time",)).where(F.to_date("trade_time") <= F.lit(day))
    vals = valuations_of(raw, cfg, instruments=instruments_of(raw, DEFAULT_CONFIG), prices=prices)
    return margin.margin_calls_from_book(book, vals).collect()


def test_backfill_equals_daily_recomputation(spark, sf001, scratch):
    history = margining.margin_history(spark, sf001, n=5, out=scratch).collect()
    raw = RawInputs.load(spark, sf001)
    pairs = run_days(prices_of(raw), D30, 5)
    assert {r.as_of for r in history} == {d for d, _ in pairs}
    for day, prev in (pairs[0], pairs[-1]):
        got = [(r.cpty_id, r.counterpart, r.margin_call) for r in history if r.as_of == day]
        assert_same_rows(got, direct_margins(spark, sf001, day, prev), cents={2})
    # Rerunning one day replaces only that day for readers.
    again = margining.margin_history(spark, sf001, n=5, out=scratch, only_day=pairs[-1][0]).collect()
    assert {r.as_of for r in again} == {pairs[-1][0]}
    stored = margining.latest_history(spark, scratch).collect()
    assert len(stored) == len(history)


def test_margin_call_changes_follow_history(spark, sf001, scratch):
    changes = margining.margin_call_changes(spark, sf001, n=4, out=scratch).collect()
    by_cpty = {}
    for r in changes:
        by_cpty.setdefault(r.cpty_id, []).append(r)
    for rows in by_cpty.values():
        rows.sort(key=lambda r: r.as_of)
        assert rows[0].previous_as_of is None and rows[0].change is None
        for before, row in zip(rows, rows[1:]):
            assert row.previous_as_of == before.as_of and row.previous_call == before.margin_call
            if row.margin_call is None or before.margin_call is None:
                assert row.change is None
            else:
                assert abs(row.change - (row.margin_call - before.margin_call)) < 1e-9


def test_backfill_without_deals_replaces_earlier_rows(spark, sf0001, scratch, monkeypatch):
    assert margining.margin_history(spark, sf0001, n=2, out=scratch).count() > 0
    monkeypatch.setattr(margining, "book_of", lambda *args, **kwargs: book_of(*args, **kwargs).limit(0))
    assert margining.margin_history(spark, sf0001, n=2, out=scratch).count() == 0


def test_bilateral_margins_net_both_directions(spark):
    # Invented deals: both directions, a null, a deal of a counterparty with itself.
    rows = [("10", "9", 5.0), ("9", "10", 2.0), ("9", "10", 0.005), ("1", "2", None), ("1", "2", 1.0), ("3", "3", 7.0)]
    valued = spark.createDataFrame(rows, "buyer_id string, seller_id string, position_change double")
    assert {tuple(r) for r in margin.bilateral_margins(valued).collect()} == {("10", "9", 3, 3.0), ("1", "2", 2, None)}
