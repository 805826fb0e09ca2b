"""Risk and deal-history jobs against plain SQL, plain Python and hand-worked books."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from optmargin.functions.early_exercise import american_put
from optmargin.operators import clearing, compression, daily_summaries, deal_history
from optmargin.operators.deals import current_deal_book
from optmargin.plans import deal_book, risk
from optmargin.plans.inputs import RawInputs, book_of
from optmargin.plans.risk_statements import STATEMENTS
from optmargin.sources.tables import RAW_TABLES, table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(os.path.join(root, request.param)):
        pytest.skip("no such test tables")
    return os.path.join(root, request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, folder, name):
    job = getattr(risk, name, None) or getattr(deal_book, name)
    result = job(spark, folder)
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(folder, table)}')")
    expected = con.execute(STATEMENTS[name])
    assert result.columns == [column[0] for column in expected.description]
    kinds = dict(result.dtypes)
    cents = {k for k, c in enumerate(result.columns) if kinds[c] == "double" and c != "trade_price"}
    assert_same_rows(result.collect(), expected.fetchall(), abs_=1e-7, cents=cents)


def plain_american_put(spot, strike, rate, vol, t, steps=1200):
    up = vol * math.sqrt(t / steps)
    growth = math.exp(rate * t / steps)
    chance = (growth - math.exp(-up)) / (math.exp(up) - math.exp(-up))

    def gain(step):
        return np.maximum(strike - spot * np.exp(np.minimum(up * (2 * np.arange(step + 1) - step), 600)), 0)

    values = gain(steps)
    for step in range(steps - 1, -1, -1):
        values = np.maximum((chance * values[1:] + (1 - chance) * values[:-1]) / growth, gain(step))
    return values[0]


def test_early_exercise_within_a_thousandth_of_the_strike():
    cases = [(s, 100.0, r, v, t) for s in (40.0, 90.0, 100.0, 180.0) for r in (0.01, 0.05)
             for v in (0.1, 0.4, 2.0, 15.0) for t in (1 / 365, 0.5, 3.0)]
    found = american_put(*np.array(cases).T)
    for case, value in zip(cases, found):
        assert value == pytest.approx(plain_american_put(*case), abs=0.1), case
    # The value in Hull's textbook example: 50, 50, 10%, 40%, five months.
    assert american_put(*np.array([[50.0, 50.0, 0.1, 0.4, 5 / 12]]).T)[0] == pytest.approx(4.28, abs=0.01)


def test_early_exercise_laws(spark, folder):
    rows = risk.early_exercise_values(spark, folder).collect()
    assert any(r.premium for r in rows) and any(r.american_value is not None and r.call_put == "C" for r in rows)
    for row in rows:
        assert (row.premium is None) == (row.american_value is None)
        if row.premium is not None:
            assert row.premium >= 0 and (row.call_put == "P" or row.premium == 0)


def test_reversals_at_the_edges(spark):
    t = dt.datetime(2025, 6, 2, 9, 59, 59, 999999)
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    # Made-up deals: exactly an hour, a microsecond more, the same moment, and a deal with oneself.
    rows = [(1, t, "a", "b", 5), (2, t + hour, "b", "a", 3), (3, t + hour + tick, "b", "a", 9), (4, t, "b", "a", None),
            (5, t, "c", "c", 1), (6, t, "c", "c", 1), (7, t, "a", "0b", 1)]
    book = spark.createDataFrame(
        [(*row, "X") for row in rows], "deal_id long, trade_time timestamp_ntz, buyer_id string, seller_id string, volume int, isin string"
    )
    found = [(r.deal_id, r.reversal_id, r.buyer_id, r.reversed_volume) for r in deal_history.reversed_deals(book).collect()]
    assert sorted(found) == [(1, 2, "a", 3), (1, 4, "a", None)]


def test_prices_hold_until_the_next(spark):
    day = dt.date(2025, 1, 3)
    prices = spark.createDataFrame([("U", day, 1.0), ("U", day + dt.timedelta(3), 2.0)], "equity string, date date, price double")
    found = {r.day.day: (r.trade_price, r.latest) for r in deal_history.prices_by_day(prices).collect()}
    assert found == {3: (1.0, False), 4: (1.0, False), 5: (1.0, False), 6: (2.0, True)}


def _nets(rows):
    nets = defaultdict(int)
    for isin, lot_size, buyer, seller, volume in rows:
        nets[isin, lot_size, buyer] += volume
        nets[isin, lot_size, seller] -= volume
    return {k: v for k, v in nets.items() if v}


def _plain_matches(nets):
    """Deals from two lines, walked side by side."""
    found = []
    for group in {k[:2] for k in nets}:
        lines = [sorted(((abs(n), k[2]) for k, n in nets.items() if k[:2] == group and (n > 0) == buys), key=lambda x: (-x[0], x[1]))
                 for buys in (True, False)]
        (buyers, sellers), left = lines, [0, 0]
        b = s = -1
        while True:
            if not left[0]:
                b += 1
                if b == len(buyers):
                    break
                left[0] = buyers[b][0]
            if not left[1]:
                s += 1
                left[1] = sellers[s][0]
            size = min(left)
            found.append((*group, buyers[b][1], sellers[s][1], size))
            left = [x - size for x in left]
    return found


def test_compression_keeps_positions(spark, folder):
    columns = ["isin", "lot_size", "buyer_id", "seller_id", "volume"]
    book = [tuple(r) for r in book_of(RawInputs.load(spark, folder)).select("deal_id", *columns).collect()]
    found = [tuple(r) for r in deal_book.compress_deals(spark, folder).select("deal_id", *columns).collect()]
    sized = [r for r in book if r[2] is not None and r[5] is not None]
    expected = [r for r in book if r[2] is None or r[5] is None]
    groups = defaultdict(list)
    for row in sized:
        groups[row[1:3]].append(row)
    for rows in groups.values():
        new = _plain_matches(_nets(r[1:] for r in rows))
        expected += [(None, *r) for r in new] if len(new) < len(rows) else rows
    assert_same_rows(found, expected)
    assert len(found) < len(book)


def test_compression_of_offsetting_deals(spark):
    rows = [(1, "X", 1.0, "a", "b", 5), (2, "X", 1.0, "b", "a", 5), (3, "Y", 1.0, "a", "b", 5), (4, "X", None, "a", "b", 1)]
    book = spark.createDataFrame(rows, "deal_id long, isin string, lot_size double, buyer_id string, seller_id string, volume int")
    assert sorted(r.deal_id for r in compression.compress_deals(book).collect()) == [3, 4]


@pytest.mark.parametrize("funds_share", [0.25, 1.0])
def test_clearing_payments_meet_the_rules(spark, folder, scratch, funds_share):
    rows = risk.clearing_payments(spark, folder, funds_share, out=scratch).collect()
    assert rows
    assert sum(r.paid for r in rows) == pytest.approx(sum(r.received for r in rows))
    for r in rows:
        assert r.paid == pytest.approx(min(r.owed, funds_share * r.owed + r.received), rel=1e-6, abs=1e-9)
        assert r.defaults == (r.paid < r.owed * (1 - 1e-9))
    assert funds_share < 1 or not any(r.defaults for r in rows)


def test_clearing_chain_by_hand(spark):
    # a owes b 100 and has 50; b owes c 100 and has 50, plus what a pays; c owes nothing.
    owing = spark.createDataFrame([("a", "b", 100.0), ("b", "c", 100.0), ("c", "d", 0.0)], "debtor string, creditor string, amount double")
    found = clearing.clearing_payments(owing, 0.5, lambda table, _: table)
    assert {r.cpty_id: (r.paid, r.received, r.defaults) for r in found.collect()} == {
        "a": (50.0, 0.0, True), "b": (100.0, 50.0, False), "c": (0.0, 100.0, False), "d": (0.0, 0.0, False)
    }


def test_rolling_counterparties_are_close(spark, folder):
    found = {(r.underlying, r.trade_date): r.counterparties for r in deal_book.rolling_active_counterparties(spark, folder).collect()}
    days = defaultdict(set)
    for r in current_deal_book(RawInputs.load(spark, folder).deals).collect():
        days[r.underlying, r.trade_time.date()] |= {r.buyer_id, r.seller_id}
    assert set(found) == set(days)
    close = 0
    for (underlying, day), count in found.items():
        exact = len(set().union(*(days.get((underlying, day - dt.timedelta(k)), set()) for k in range(30))))
        close += abs(count - exact) <= 0.05 * exact
    assert close >= 0.95 * len(found)


def test_summaries_answer_any_range(spark):
    rows = [(None, dt.datetime(2025, 1, k % 5 + 1), str(k), str(k + 1)) for k in range(20)]
    book = spark.createDataFrame(rows, "underlying string, trade_time timestamp_ntz, buyer_id string, seller_id string")
    summaries = daily_summaries.daily_counterparties(book)
    found = daily_summaries.counterparties_between(summaries, dt.date(2025, 1, 1), dt.date(2025, 1, 1)).first()
    assert (found.underlying, found.counterparties) == (None, 8)
    assert daily_summaries.counterparties_between(summaries, dt.date(2025, 1, 1), dt.date(2025, 1, 5)).first().counterparties == 21
    assert summaries.select(F.count("*")).first()[0] == 5
