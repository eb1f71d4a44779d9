"""Readers: delimited files under a declared schema, and raw upload lines."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from calyx.sources.delimited import read_delimited
from calyx.sources.uploads import bad_row, parse_lines, typed_lines, usable_rows

SCHEMA = StructType([StructField("a", DoubleType()), StructField("b", DoubleType()), StructField("g", StringType())])
# A made-up malformed file: CRLF endings, no final newline, a header that differs from the schema.
MALFORMED = "a;b;other\r\n1;2.5;x\r\nbad;3;y\r\n4;;z\r\n5;6\r\n7;8;w;extra\r\n1,5;2;v"


@pytest.fixture
def malformed(scratch):
    path = os.path.join(scratch, "upload.csv")
    with open(path, "w", newline="") as fh:
        fh.write(MALFORMED)
    return path


def test_permissive_scan(spark, malformed):
    rows = [tuple(r) for r in read_delimited(spark, malformed, SCHEMA).collect()]
    assert rows == [(1.0, 2.5, "x"), (None, 3.0, "y"), (4.0, None, "z"), (5.0, 6.0, None),
                    (7.0, 8.0, "w"), (None, 2.0, "v")]


def test_failfast_raises(spark, malformed):
    with pytest.raises(Exception):
        read_delimited(spark, malformed, SCHEMA, mode="FAILFAST").collect()


def test_dropmalformed_keeps_clean_rows(spark, malformed):
    rows = [tuple(r) for r in read_delimited(spark, malformed, SCHEMA, mode="DROPMALFORMED").collect()]
    assert rows == [(1.0, 2.5, "x"), (4.0, None, "z")]


# Made-up upload lines covering each parsing rule.
LINES = [
    (1, 1, 1, "﻿SL;SW;PL;PW;Species\r"),
    (2, 1, 2, "5.1;3.5;1.4;0.2;florens-alba\r"),
    (3, 1, 3, "5,1; 3.5 ;1.4cm;NA;x\r"),
    (4, 1, 4, "\r"),
    (5, 1, 5, ""),
    (6, 1, 6, "5;-;NaN;null"),
    (7, 1, 7, '"6.2";1e1;+2.;.5;"Florens Alba";extra'),
    (8, 1, 8, "1;2;3;4;"),
    (9, 2, 1, "a;b;c;d;e"),
    (10, 2, 2, "-1.5;0;2E-1;7;q"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, file_id bigint, line_no int, line string")


def test_upload_parse_rules(lines):
    got = {r["line_id"]: r for r in parse_lines(lines).collect()}
    assert sorted(got) == [2, 3, 6, 7, 8, 10]
    assert tuple(got[2])[2:7] == (5.1, 3.5, 1.4, 0.2, "florens-alba")
    assert tuple(got[3])[2:7] == (None, 3.5, None, None, "x")
    r6 = got[6]
    assert r6["sepal_length"] == 5.0 and r6["sepal_width"] is None and math.isnan(r6["petal_length"])
    assert r6["petal_width"] is None and r6["label"] is None and r6["n_fields"] == 4
    assert tuple(got[7])[2:8] == (6.2, 10.0, 2.0, 0.5, "Florens Alba", 6)
    assert got[8]["label"] is None
    assert tuple(got[10])[2:6] == (-1.5, 0.0, 0.2, 7.0)


def test_bad_and_usable_rows(lines):
    bad = {r["line_id"]: r["bad"] for r in parse_lines(lines).withColumn("bad", bad_row()).collect()}
    assert bad == {2: False, 3: True, 6: True, 7: True, 8: False, 10: False}
    # Line 7 has six fields but four valid numbers, so it can be scaled.
    assert [r["line_id"] for r in usable_rows(lines).collect()] == [2, 7, 8]
    assert typed_lines(lines).where("_data").count() == 6
