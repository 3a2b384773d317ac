"""Typing and newest-observation deduplication of the raw logs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.factories import raw_rows
from tickerlake.operators.staging import stage_companies, stage_prices, stage_prices_as_of

D1, D2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


def test_newest_extract_wins(spark):
    raw = raw_rows(spark, [
        ("AAA", "2026-01-02", D1, "1", "1", "1", "100", "10"),
        ("AAA", "2026-01-02", D2, "1", "1", "1", "101", "10"),
    ])
    rows = stage_prices(raw).collect()
    assert len(rows) == 1 and rows[0].close_price == Decimal("101")


def test_ties_prefer_greatest_close_then_open_and_null_lowest(spark):
    raw = raw_rows(spark, [
        ("AAA", "2026-01-02", D1, "5", "9", "1", None, "10"),
        ("AAA", "2026-01-02", D1, "4", "9", "1", "7.0", "10"),
        ("AAA", "2026-01-02", D1, "6", "9", "1", "7.00", "10"),
        ("AAA", "2026-01-02", D1, "6", "9", "1", "7.00", "10"),
    ])
    rows = stage_prices(raw).collect()
    assert len(rows) == 1
    assert rows[0].close_price == Decimal("7") and rows[0].open_price == Decimal("6")


def test_text_is_kept_and_future_rows_stay(spark):
    raw = raw_rows(spark, [(" aaa.B", "2099-01-02", D1, "1", "1", "1", "1", "-5")])
    row = stage_prices(raw).first()
    assert row.ticker == " aaa.B" and row.trade_date == dt.date(2099, 1, 2) and row.volume == -5


def test_unparsable_value_fails(spark):
    raw = raw_rows(spark, [("AAA", "2026-01-02", D1, "1", "1", "1", "n/a", "1")])
    with pytest.raises(PySparkException):
        stage_prices(raw).collect()


def test_unparsable_date_fails(spark):
    raw = raw_rows(spark, [("AAA", "2026", D1, "1", "1", "1", "1", "1")])
    with pytest.raises(PySparkException):
        stage_prices(raw).collect()


def test_as_of_ignores_later_extracts(spark):
    raw = raw_rows(spark, [
        ("AAA", "2026-01-02", D1, "1", "1", "1", "100", "10"),
        ("AAA", "2026-01-02", D2, "1", "1", "1", "101", "10"),
        ("AAA", "2026-01-05", D2, "1", "1", "1", "102", "10"),
    ])
    rows = stage_prices_as_of(raw, "2026-01-01 12:00:00").collect()
    assert [(r.trade_date, r.close_price) for r in rows] == [(dt.date(2026, 1, 2), Decimal("100"))]


COMPANY_SCHEMA = ("symbol string, _extracted_at timestamp, _source_series string, Name string, Sector string, "
                  "Industry string, Exchange string, Currency string, MarketCapitalization string")


def test_newer_profile_wins_even_with_nulls(spark):
    raw = spark.createDataFrame([
        ("AAA", D1, "OVERVIEW", "Old", "ENERGY", "Oil", "NYSE", "USD", "10"),
        ("AAA", D2, "OVERVIEW", "New ", None, None, "NYSE", "USD", None),
    ], COMPANY_SCHEMA)
    row = stage_companies(raw).first()
    assert row.company_name == "New " and row.sector is None and row.market_cap is None


def test_market_cap_none_fails(spark):
    raw = spark.createDataFrame([("AAA", D1, "OVERVIEW", "A", "ENERGY", "Oil", "NYSE", "USD", "None")],
                                COMPANY_SCHEMA)
    with pytest.raises(PySparkException):
        stage_companies(raw).collect()
