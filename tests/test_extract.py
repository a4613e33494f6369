"""The extract parser against a brute-force parser built on Python's csv module."""

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from fleetpulse.schemas import SOURCE_COLUMNS, SOURCE_NAMES
from fleetpulse.sources import extract
from pyspark.sql import types as T

INT_RANGES = {T.ShortType: 2 ** 15, T.IntegerType: 2 ** 31, T.LongType: 2 ** 63}


def convert(raw, dtype):
    """(ok, value) under the load rules; raw is None for an empty unquoted field."""
    if raw is None:
        return True, None
    if isinstance(dtype, T.StringType):
        return True, raw
    if isinstance(dtype, T.DateType):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
            return False, None
        try:
            return True, dt.date.fromisoformat(raw)
        except ValueError:
            return False, None
    if isinstance(dtype, T.DecimalType):
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", raw):
            return False, None
        try:
            v = Decimal(raw).quantize(Decimal(1).scaleb(-dtype.scale), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return False, None
        return (len(v.as_tuple().digits) <= dtype.precision or v == 0), v
    bound = INT_RANGES[type(dtype)]
    if not re.fullmatch(r"[+-]?[0-9]+", raw):
        return False, None
    v = int(raw)
    return -bound <= v < bound, v


def brute_force(lines):
    """(errors {(file, line): reason}, loaded {(file, line): values}, bad fields set)."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    errors, loaded, bad_fields = {}, {}, set()
    for f, rows in by_file.items():
        rows.sort()
        parsed = []
        for n, line in rows:
            text = line[:-1] if line.endswith("\r") else line
            text = text[1:] if text.startswith("﻿") else text
            if text.strip() == "" or text.startswith("#"):
                continue
            try:
                fields = next(csv.reader([text], quoting=csv.QUOTE_NOTNULL, strict=True))
            except csv.Error:
                fields = None
            parsed.append((n, fields))
        header = dict(parsed).get(1)
        header_ok = header is not None and header == SOURCE_NAMES
        for n, fields in parsed:
            if not header_ok:
                errors[(f, n)] = "bad_header"
                continue
            if n == 1:
                continue
            if fields is None or len(fields) != len(SOURCE_COLUMNS):
                errors[(f, n)] = "field_count"
                continue
            values, ok_all = [], True
            for raw, (name, dtype) in zip(fields, SOURCE_COLUMNS):
                ok, v = convert(raw, dtype)
                if not ok:
                    ok_all = False
                    bad_fields.add((f, n, name, raw))
                values.append(v)
            if ok_all:
                loaded[(f, n)] = tuple(values)
            else:
                errors[(f, n)] = "bad_value"
    return errors, loaded, bad_fields


def _check(spark, lines_df):
    lines = [tuple(r) for r in lines_df.collect()]
    errors, loaded, bad_fields = brute_force(lines)
    got_err = {(r["file_name"], r["line_no"]): r["reason"] for r in extract.parse_errors(lines_df).collect()}
    assert got_err == errors
    classified = extract.classify_lines(lines_df)
    valid = classified.where("reason IS NULL AND line_no != 1").select("file_name", "line_no", "_values.*")
    got_rows = {(r[0], r[1]): tuple(r[2:]) for r in valid.collect()}
    assert got_rows == loaded
    got_bad = {tuple(r) for r in extract.nonconforming_fields(lines_df).collect()}
    assert got_bad == bad_fields


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_matches_brute_force(spark, data_root, folder):
    _check(spark, spark.read.parquet(f"{data_root}/{folder}/extract_lines.parquet"))


def test_extract_edge_cases(spark):
    # made-up extract lines for the test
    header = ",".join(SOURCE_NAMES)
    base = ["A1", "Tractor", "m", "mf", "r", "d", "2020-01-01", "1.25", "10", "1", "1", "x", "1.0", "1.00",
            "50", "3", "1.0", "1.0", "rt", "1", "1", "1", "1", "1", "1.00", "1.00", "t", "Y", "1", "N",
            "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1.0", "1", "1"]

    def line(**changes):
        b = list(base)
        for i, v in changes.items():
            b[int(i[1:])] = v
        return ",".join(b)

    rows = [("good.csv", 1, "﻿" + header + "\r"), ("good.csv", 2, line()),
            ("good.csv", 3, line(c2='""', c3='"a,""b"""', c7="1.255")),
            ("good.csv", 4, line(c7='""')), ("good.csv", 5, line(c6="2026-02-30")),
            ("good.csv", 6, line(c8='"12,5"')), ("good.csv", 7, ",".join(base[:44])),
            ("good.csv", 8, "# trailer"), ("good.csv", 9, ""), ("good.csv", 10, line(c7="99999.99")),
            ("good.csv", 11, line(c0="") + "\r"), ("good.csv", 12, line(c15="2147483648")),
            ("good.csv", 13, line(c43="NaN")), ("good.csv", 14, line(c2='"x"y')),
            ("bad.csv", 1, header.replace("asset_type", "type")), ("bad.csv", 2, line()),
            ("bad.csv", 3, "   ")]
    _check(spark, spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    loaded = extract.load_rows(spark.createDataFrame(rows[:4], "file_name string, line_no long, line string"),
                               7, "2027-01-02T00:00:00Z", "2027-01-01")
    got = sorted((r["asset_subtype_model"], r["manufacturer"], str(r["asset_age_years"]), r["load_batch_id"])
                 for r in loaded.collect())
    assert got == [("", 'a,"b"', "1.26", 7), ("m", "mf", "1.25", 7)]


def test_every_line_is_loaded_or_rejected(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    rows = [tuple(r) for r in lines.collect()]

    def ignored(line):
        text = line[:-1] if line.endswith("\r") else line
        text = text[1:] if text.startswith("\ufeff") else text
        return text.strip() == "" or text.startswith("#")

    n_ignored = sum(1 for _, _, line in rows if ignored(line))
    classified = extract.classify_lines(lines)
    good_headers = classified.where("line_no = 1 AND reason IS NULL").count()
    loaded = classified.where("reason IS NULL AND line_no != 1").count()
    rejected = classified.where("reason IS NOT NULL").count()
    assert loaded + rejected + n_ignored + good_headers == len(rows)


def test_csv_files_read_as_lines(spark, tmp_path):
    # made-up CSV files for the test: a BOM header with CRLF endings, and a plain file
    header = ",".join(SOURCE_NAMES)
    row = ",".join(["A9", "Tractor", '"m, x"', "mf"] + [""] * 41)
    (tmp_path / "a.csv").write_bytes(("﻿" + header + "\r\n" + row + "\r\n# end\r\n").encode("utf-8"))
    (tmp_path / "b.csv").write_text(header + "\n" + row + "\n\n" + row)
    lines = extract.read_csv_lines(spark, str(tmp_path))
    got = sorted((r["file_name"], r["line_no"]) for r in lines.collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 1), ("b.csv", 2), ("b.csv", 3), ("b.csv", 4)]
    loaded = extract.load_rows(lines, 1, "2027-01-02T00:00:00Z", "2027-01-01")
    assert sorted(r["asset_subtype_model"] for r in loaded.collect()) == ["m, x"] * 3
    assert extract.parse_errors(lines).count() == 0
