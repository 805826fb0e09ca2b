"""Files as suppliers deliver them, corrected margin calls, and stored prices of a past day."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from compare import assert_same_rows
from optmargin.plans.inputs import RawInputs
from optmargin.sources import files


def deliver(spark, data_dir, folder, end):
    """Write the tables as text files with line ends ``end``; returns the product map as pairs."""
    raw = RawInputs.load(spark, data_dir)
    for name, lines in (("series", raw.series_lines), ("quotes", raw.quote_lines)):
        os.makedirs(f"{folder}/{name}")
        texts = {}
        for row in sorted(lines.collect(), key=lambda r: (r.file_name, r.line_no)):
            texts.setdefault(row.file_name, []).append(row.line + end)
        for file_name, own in texts.items():
            with open(f"{folder}/{name}/{file_name}", "w", encoding="utf-8", newline="") as file:
                file.writelines(own)
    os.makedirs(f"{folder}/vendor_codes")
    with open(f"{folder}/vendor_codes/codes.csv", "w", encoding="utf-8", newline="") as file:
        file.write(f"PRODUCT ID;LEGAL PRODUCT GROUP{end}")
        file.writelines(f"{r.product_id};{r.legal_product_group or ''}{end}" for r in raw.vendor_codes.collect())
    files.write_table(raw.deals, f"{folder}/deals")
    return [tuple(r) for r in raw.product_map.select("product", "underlying").collect()]


def test_vendor_file_keeps_quoted_line_breaks(spark, tmp_path):
    # Made-up names that hold a separator and a line break.
    (tmp_path / "codes.csv").write_bytes(b'PRODUCT ID;PRODUCT NAME\r\nA;"x;\ny"\r\nB;\r\n')
    found = files.read_delivered_codes(spark, str(tmp_path))
    assert_same_rows(found.select("product_id", "product_name").collect(), [("A", "x;\ny"), ("B", None)])
