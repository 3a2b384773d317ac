"""Small raw tables built inside tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = ("symbol string, trade_date string, _extracted_at timestamp, _source_series string, "
              "open string, high string, low string, close string, volume string")

EXTRACT = dt.datetime(2026, 1, 6)


def raw_rows(spark, rows):
    """rows: (symbol, date, extracted_at, open, high, low, close, volume) tuples."""
    data = [(s, d, e, "Time Series (Daily)", o, h, lo, c, v) for s, d, e, o, h, lo, c, v in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def series(spark, symbol: str, closes, start=dt.date(2026, 1, 1), extracted=EXTRACT):
    days = weekdays(start, len(closes))
    return raw_rows(spark, [
        (symbol, d.isoformat(), extracted, str(c), str(c), str(c), str(c), "100") for d, c in zip(days, closes)
    ])
