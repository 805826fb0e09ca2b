"""The end-to-end job writes its tables and one report file, and a rerun gives the same files."""

from __future__ import annotations

import glob
import os

import pytest

from optmargin.config import DEFAULT_CONFIG
from optmargin.plans import margining
from optmargin.plans.inputs import RawInputs, instruments_of


def report_lines(run_folder):
    files = glob.glob(os.path.join(run_folder, "report", "*", "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as handle:
        return handle.read().splitlines()


def test_end_to_end_report(spark, sf0001, scratch):
    result = margining.run_end_to_end(spark, sf0001, out=scratch)
    runs = sorted(glob.glob(os.path.join(scratch, "run=*")))
    assert len(runs) == 1
    for table in ("instruments", "prices", "deal_book", "margin_calls", "report"):
        assert os.path.isdir(os.path.join(runs[0], table))
    lines = report_lines(runs[0])
    assert lines[0] == "COUNTERPART;MARGIN CALL"
    rows = result.collect()
    assert len(lines) == len(rows) + 1
    expected = margining.margin_calls(spark, sf0001).collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in expected]
    for line, row in zip(lines[1:], rows):
        label, amount = line.split(";")
        assert label == row.counterpart
        if row.margin_call is None:
            assert amount == ""
        else:
            assert "E" not in amount and len(amount.split(".")[1]) == 2
            assert abs(float(amount) - row.margin_call) < 1e-9
    # A second run (as after a stop) writes a new folder with the same report.
    margining.run_end_to_end(spark, sf0001, out=scratch)
    runs = sorted(glob.glob(os.path.join(scratch, "run=*")))
    assert len(runs) == 2
    assert report_lines(runs[0]) == report_lines(runs[1])


def test_stopped_run_continues_with_its_finished_stages(spark, sf0001, scratch, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(margining.margin, "margin_calls_from_book", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            margining.run_end_to_end(spark, sf0001, out=scratch, run="today")
    run = os.path.join(scratch, "run=today")
    before = {stage: os.listdir(os.path.join(run, stage)) for stage in ("instruments", "prices", "deal_book")}
    result = margining.run_end_to_end(spark, sf0001, out=scratch, run="today").collect()
    assert result == margining.margin_calls(spark, sf0001).collect()
    assert before == {stage: os.listdir(os.path.join(run, stage)) for stage in before}


def test_run_for_another_universe(spark, sf0001, scratch):
    raw = RawInputs.load(spark, sf0001)
    one = instruments_of(raw).groupBy("underlying").count().orderBy("underlying").first()["underlying"]
    cfg = DEFAULT_CONFIG.with_(universe=[one], prior_spot="yesterday")
    result = margining.run_end_to_end(spark, sf0001, out=scratch, cfg=cfg).collect()
    assert result == margining.margin_calls_with(spark, sf0001, cfg).collect()
    assert result != margining.margin_calls(spark, sf0001).collect()


def test_generated_book_margins_add_up_to_zero(spark, sf0001):
    rows = margining.generated_book_margins(spark, sf0001, n_deals=5_000, n_cptys=20, seed=3).collect()
    assert len(rows) == 20
    calls = [row.margin_call for row in rows if row.margin_call is not None]
    if len(calls) == 20:
        assert abs(sum(calls)) < 20 * 0.01
