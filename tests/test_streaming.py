"""Stream jobs, fed in several files with a stop in between, end equal to the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from optmargin.operators.deals import current_deal_book
from optmargin.sources.quotes import clean_prices
from optmargin.sources.tables import table_path
from optmargin.streaming import price_stream


def _split(spark, data_dir, table, folder, parts, order_by):
    """Write ``table`` as ``parts`` files, newest rows first, to exercise out-of-order arrival."""
    df = spark.read.parquet(table_path(data_dir, table))
    ranked = df.withColumn("_part", F.pmod(F.xxhash64(*order_by), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, source):
    """Move the first files into the watched folder; the rest arrive later."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


def _data_folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    names = ["sf0.001"]
    # The odd tables (nulls, repeated rows, repeated keys) sit beside the scale folders.
    if root and os.path.isdir(os.path.join(root, "odd")):
        names.append("odd")
    return names


@pytest.fixture(scope="module", params=_data_folders())
def sf0001(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.fixture(scope="module")
def deal_parts(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deal-parts"))
    return _split(spark, sf0001, "deals", folder, 4, ["deal_id", "version"])


def _run_in_two_steps(job, spark, data_dir, parts, tmp_path):
    source = str(tmp_path / "source")
    out = str(tmp_path / "out")
    _feed(parts[:2], source)
    job(spark, data_dir, out=out, source=source, max_files_per_trigger=1)
    _feed(parts[2:], source)
    return job(spark, data_dir, out=out, source=source, max_files_per_trigger=1)


def test_stream_prices_equal_batch_prices(spark, sf0001, tmp_path_factory, tmp_path):
    folder = str(tmp_path_factory.mktemp("quote-parts"))
    parts = _split(spark, sf0001, "quote_lines", folder, 3, ["file_name", "line_no"])
    result = _run_in_two_steps(price_stream.stream_price_ingest, spark, sf0001, parts, tmp_path)
    expected = clean_prices(spark.read.parquet(table_path(sf0001, "quote_lines")))
    assert_same_rows(result.collect(), expected.select(*result.columns).collect())


def test_stream_prices_write_one_file_per_changed_equity(spark, tmp_path):
    # Made-up quote files of six equities; the second delivery has one of them only.
    def deliver(name, equities):
        rows = [
            (f"{equity}-2025-01-02-2025-12-30.csv", day, f"2025-06-{day:02d};1;1;1;1;1;{day}.5;1;1;1;1;")
            for equity in equities for day in range(10, 20)
        ]
        frame = spark.createDataFrame(rows, "file_name string, line_no int, line string")
        frame.coalesce(1).write.parquet(str(tmp_path / name))
        _feed([str(tmp_path / name)], str(tmp_path / "source"))
        return price_stream.stream_price_ingest(spark, "", out=str(tmp_path / "out"), source=str(tmp_path / "source"))

    assert deliver("first", "ABCDEF").count() == 60
    assert deliver("second", "B").count() == 60
    files = spark.read.parquet(str(tmp_path / "out" / "prices")).inputFiles()
    assert sorted(f.split("/prices/")[1].rsplit("/", 1)[0] for f in files) == [
        *(f"batch_id=0/equity={equity}" for equity in "ABCDEF"), "batch_id=1/equity=B"
    ]
