"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(28,9)"
MARKET_CAP_TYPE = "decimal(38,9)"
DATE_FORMAT = "yyyy-MM-dd"

# Trading sessions in a year, used to annualise daily volatility, and weeks in
# a year for weekly bars.
SESSIONS_PER_YEAR = 252
WEEKS_PER_YEAR = 52

# Trend labels of the report, for a true, false and NULL golden-cross flag.
UPTREND = "Uptrend"
DOWNTREND = "Downtrend"
INSUFFICIENT = "Insufficient history"


def _fail_unparsed(text: Column, parsed: Column, what: str, name: str) -> Column:
    """``parsed``, or a job failure when non-NULL text did not parse.

    Independent of the session's ANSI setting: a bad value always stops the
    job instead of turning into a silent NULL.
    """
    message = F.concat(F.lit(f"cannot read {name} as {what}: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_decimal(name: str, dtype: str = PRICE_TYPE) -> Column:
    """Exact decimal value of a text column; NULL stays NULL, garbage fails."""
    text = F.col(name)
    return _fail_unparsed(text, text.try_cast(dtype), dtype, name)


def parse_long(name: str) -> Column:
    """Integer value of a text column; NULL stays NULL, garbage fails."""
    text = F.col(name)
    return _fail_unparsed(text, text.try_cast("bigint"), "bigint", name)


def parse_date(name: str) -> Column:
    """A ``yyyy-MM-dd`` text column as a date; NULL stays NULL, garbage fails."""
    text = F.col(name)
    return _fail_unparsed(text, F.try_to_date(text, DATE_FORMAT), "date", name)


def safe_field_name(name: Column) -> Column:
    """Vendor field name turned into a column name.

    Strips surrounding white space, drops a leading ``N.`` index and the
    spaces after it, replaces every code point outside ``[A-Za-z0-9_]`` with
    ``_`` and prefixes ``_`` to a leading digit. An empty result fails the job.
    ``'1. open'`` gives ``open``, ``'52WeekHigh'`` gives ``_52WeekHigh``.
    """
    stripped = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    unindexed = F.regexp_replace(stripped, r"(?U)^\d+\.\s*", "")
    cleaned = F.regexp_replace(unindexed, r"[^A-Za-z0-9_]", "_")
    prefixed = F.when(cleaned.rlike("^[0-9]"), F.concat(F.lit("_"), cleaned)).otherwise(cleaned)
    empty = F.concat(F.lit("field name sanitises to an empty string: '"), name, F.lit("'"))
    return F.when(F.length(cleaned) == 0, F.raise_error(empty)).otherwise(prefixed)


def surrogate_key(ticker: str = "ticker", trade_date: str = "trade_date") -> Column:
    """Merge key of a session: lower-case hex MD5 of ``ticker-yyyy-MM-dd``."""
    return F.md5(F.concat(F.col(ticker), F.lit("-"), F.date_format(F.col(trade_date), DATE_FORMAT)))


def simple_return(close: str = "close_price", prev: str = "prev_close_price") -> Column:
    """``(close - prev) / prev``: exact difference, division in double.

    NULL when either price is NULL or the previous close is zero.
    """
    change = (F.col(close) - F.col(prev)).cast("double")
    return F.when(F.col(prev) != 0, change / F.col(prev).cast("double"))


def ratio_minus_one(num: Column, den: Column) -> Column:
    """``num / den - 1`` in double, NULL when either is NULL or ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double") - 1.0)


def trend_label(flag: str = "golden_cross_flag") -> Column:
    """Three-valued label of the trend flag."""
    c = F.col(flag)
    return F.when(c, F.lit(UPTREND)).when(~c, F.lit(DOWNTREND)).otherwise(F.lit(INSUFFICIENT))


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from ``earlier`` to ``later`` as a bigint."""
    return F.datediff(later, earlier).cast("bigint")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)
