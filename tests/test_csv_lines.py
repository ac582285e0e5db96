"""The CSV line parser against a plain-Python parser built on the csv module."""

import csv
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankpulse.plans.ingest import csv_scan
from bankpulse.schema import CSV_HEADER, CSV_LINES_SCHEMA, EXTRACT_COLUMNS, EXTRACT_TYPES
from bankpulse.sources.csv_lines import parse_lines, rejected_lines
from bankpulse.sources.inputs import read_csv_lines

INT = re.compile(r"[+-]?[0-9]+")
DBL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _kind(column):
    return EXTRACT_TYPES[column].simpleString()


def reference_parse(rows):
    valid, rejected = {}, {}
    for file_name, line_no, line in rows:
        text = line[1:] if line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        if line_no == 1 or text == "" or text == CSV_HEADER:
            continue
        fields = next(csv.reader([text]))
        if len(fields) != len(EXTRACT_COLUMNS):
            rejected[(file_name, line_no)] = "field_count"
            continue
        record, ok = [], True
        for column, field in zip(EXTRACT_COLUMNS, fields):
            kind = _kind(column)
            if kind == "string":
                record.append(field if field != "" else None)
                continue
            value = field.strip(" \t")
            if value == "":
                record.append(None)
            elif kind == "double" and DBL.fullmatch(value):
                record.append(float(value))
            elif kind in RANGES and INT.fullmatch(value) and RANGES[kind][0] <= int(value) <= RANGES[kind][1]:
                record.append(int(value))
            else:
                ok = False
                break
        if ok:
            valid[(file_name, line_no)] = tuple(record)
        else:
            rejected[(file_name, line_no)] = "bad_value"
    return valid, rejected


def _check(spark, lines_df):
    rows = [(r.file_name, r.line_no, r.line) for r in lines_df.collect()]
    want_valid, want_rejected = reference_parse(rows)
    got_valid = {
        (r["file_name"], r["line_no"]): tuple(r[c] for c in EXTRACT_COLUMNS) for r in csv_scan(lines_df).collect()
    }
    got_rejected = {
        (r["file_name"], r["line_no"]): r["reason"] for r in rejected_lines(parse_lines(lines_df)).collect()
    }
    assert got_valid == want_valid
    assert got_rejected == want_rejected
    return got_valid, got_rejected


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_parser_matches_python_csv_module(spark, data_root, scale):
    valid, rejected = _check(spark, read_csv_lines(spark, f"{data_root}/{scale}"))
    assert valid and rejected


def test_handmade_lines(spark):
    # Made-up lines exercising quoting, byte-order marks, carriage returns and bad values.
    good = "1,100,Smith,600,France,Male,30,3,100.50,1,1,0,5000.00,0"
    lines = [
        ("a.csv", 1, "﻿" + CSV_HEADER + "\r"),
        ("a.csv", 2, good + "\r"),
        ("a.csv", 3, '2,101,"Doe, Jr",600,France,Male,30,3, 1.2E5 ,1,1,0,5000,0'),
        ("a.csv", 4, '3,102,"O""Brien",600,France,Male,30,3,0,1,1,0,5000,'),
        ("a.csv", 5, ""),
        ("a.csv", 6, CSV_HEADER),
        ("a.csv", 7, "4,103,Short,600"),
        ("a.csv", 8, "5,104,Bad,600,France,Male,n/a,3,0,1,1,0,5000,0"),
        ("a.csv", 9, "6,105,Bad,600,France,Male,30,3,1.234,50,1,1,0,5000,0"),
        ("a.csv", 10, "7,106,Bad,600,France,Male,12a,3,0,1,1,0,5000,0"),
        ("a.csv", 11, "8,107,,600,,, 31 ,,,,,,,"),
        ("a.csv", 12, "9,108,Bad,600,France,Male,30.5,3,0,1,1,0,5000,0"),
        ("a.csv", 13, "10,109,Bad,600,France,Male,99999999999,3,0,1,1,0,5000,0"),
        ("a.csv", 14, '11,110,"Cut, J'),
        ("b.csv", 1, good),
    ]
    df = spark.createDataFrame(lines, CSV_LINES_SCHEMA)
    valid, rejected = _check(spark, df)
    assert set(valid) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 11)}
    assert valid[("a.csv", 3)][2] == "Doe, Jr" and valid[("a.csv", 3)][8] == 120000.0
    assert valid[("a.csv", 4)][2] == 'O"Brien' and valid[("a.csv", 4)][13] is None
    assert valid[("a.csv", 11)][2] is None and valid[("a.csv", 11)][6] == 31
    assert rejected == {
        ("a.csv", 7): "field_count",
        ("a.csv", 8): "bad_value",
        ("a.csv", 9): "field_count",
        ("a.csv", 10): "bad_value",
        ("a.csv", 12): "bad_value",
        ("a.csv", 13): "bad_value",
        ("a.csv", 14): "field_count",
    }


text_field = st.text(alphabet='ab ,"?\'é-', max_size=10)
int_field = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
long_field = st.one_of(st.none(), st.integers(-(2**62), 2**62))
money_field = st.one_of(st.none(), st.integers(-10**9, 10**9).map(lambda c: c / 100))


@st.composite
def records(draw):
    values = []
    for column in EXTRACT_COLUMNS:
        kind = _kind(column)
        if kind == "string":
            values.append(draw(text_field))
        elif kind == "bigint":
            values.append(draw(long_field))
        elif kind == "int":
            values.append(draw(int_field))
        else:
            values.append(draw(money_field))
    return values


def _as_line(values):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(["" if v is None else v for v in values])
    return out.getvalue()


@settings(max_examples=10, deadline=None)
@given(st.lists(records(), min_size=1, max_size=30))
def test_written_records_parse_back(spark, rows):
    # Made-up records written with Python's csv writer, then parsed by the line parser.
    lines = [("gen.csv", i + 2, _as_line(v)) for i, v in enumerate(rows)]
    lines.append(("gen.csv", 1, CSV_HEADER))
    parsed = {r["line_no"]: r for r in csv_scan(spark.createDataFrame(lines, CSV_LINES_SCHEMA)).collect()}
    assert len(parsed) == len(rows)
    for i, values in enumerate(rows):
        got = parsed[i + 2]
        for column, value in zip(EXTRACT_COLUMNS, values):
            expected = None if value == "" else value
            assert got[column] == expected, (column, value, got[column])
