"""Response validation, field names and flattening. Bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tickerlake.functions.columns import safe_field_name

SCHEMA = "symbol string, function string, http_status int, body string, fetched_at timestamp"
T0 = dt.datetime(2026, 1, 6, 12)


def _responses(spark, rows):
    return spark.createDataFrame([(s, f, h, b, T0) for s, f, h, b in rows], SCHEMA)


def _daily(series: dict) -> str:
    return json.dumps({"Meta Data": {"1. Information": "Daily"}, "Time Series (Daily)": series})


def test_safe_field_names(spark):
    names = ["1. open", "52WeekHigh", "Market Cap", "  2.   close ", "é-x", "10.5"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(safe_field_name(F.col("n"))).collect()]
    assert got == ["open", "_52WeekHigh", "Market_Cap", "close", "__x", "_5"]


def test_empty_field_name_fails(spark):
    df = spark.createDataFrame([("1.",)], "n string")
    with pytest.raises(PySparkException):
        df.select(safe_field_name(F.col("n"))).collect()
