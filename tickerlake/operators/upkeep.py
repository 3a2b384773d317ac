"""Upkeep of the price data: which vendor calls come next, and taking back extracts that were wrong."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.incremental import read_fact, write_fact
from tickerlake.operators.marts import price_fact
from tickerlake.operators.quality import FRESHNESS
from tickerlake.operators.staging import PRICE_COLUMNS, PRICE_PREFERENCE, stage_prices, type_prices
from tickerlake.sources.raw_store import FUNCTIONS
from tickerlake.sources.responses import OK, classify_responses

CALLS_PER_DAY = 25
# Statuses of a response that answers its call. An empty one says that the vendor has no such record.
ANSWERED = [OK, "malformed_series", "empty"]


# --- the next vendor calls --------------------------------------------------------------


def fetch_plan(responses: DataFrame, raw: dict[str, DataFrame], calls_per_day: int = CALLS_PER_DAY) -> DataFrame:
    """Calls that are due, stalest first, spread over days of ``calls_per_day``.

    Every known symbol needs each of the vendor's functions. A call is due when
    it was never answered, or when its last answer is older than the table's
    freshness threshold at the newest moment in the tables. Calls never
    answered come first, then those that exceed their threshold most.
    """
    answered = F.when(F.col("status").isin(ANSWERED), F.col("fetched_at"))
    calls = classify_responses(responses).select("symbol", "function", answered.alias("at"))
    moments = responses.agg(F.max("fetched_at").alias("at"))
    for table, rows in raw.items():
        calls = calls.unionByName(rows.select("symbol", F.lit(FUNCTIONS[table]).alias("function"), F.col("_extracted_at").alias("at")))
        moments = moments.union(rows.agg(F.max("_extracted_at")))
    now = moments.agg(F.max("at")).scalar()

    limits = {FUNCTIONS[table]: int(FRESHNESS[table][0].total_seconds()) for table in raw}
    # Ages are weighted so that whole numbers compare like age divided by threshold.
    shared = math.lcm(*limits.values())
    needed = F.array(*[
        F.struct(F.lit(name).alias("function"), F.col(f"at_{i}").alias("last_answer_at"), F.lit(limit).alias("limit"),
                 F.lit(shared // limit).alias("weight"))
        for i, (name, limit) in enumerate(limits.items())])
    last = calls.where("symbol is not null").groupBy("symbol").agg(
        *[F.max(F.when(F.col("function") == name, F.col("at"))).alias(f"at_{i}") for i, name in enumerate(limits)])
    age = F.unix_micros(now) - F.unix_micros("last_answer_at")
    due = last.select("symbol", F.inline(needed)).withColumn("age", age).where(
        F.col("age").isNull() | (F.col("age") > F.col("limit") * F.lit(1_000_000).cast("bigint")))
    # At most three short rows for each listed symbol: few enough to number in one task.
    order = Window.orderBy((F.col("age") * F.col("weight")).desc_nulls_first(), "symbol", "function")
    return due.withColumn("position", F.row_number().over(order).cast("bigint")).select(
        "symbol", "function", "last_answer_at", "position",
        (F.floor((F.col("position") - 1) / calls_per_day) + 1).cast("bigint").alias("plan_day"))


# --- taking back extracts ------------------------------------------------------------------


def extracted_between(from_time: Column, to_time: Column) -> Column:
    return F.col("_extracted_at").between(from_time, to_time)


def without_withdrawn(raw: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The raw log without the extracts in the table of withdrawn rows.

    A withdrawal takes all rows of an extract time, so the times are enough to
    tell them. A withdrawn extract that lands once more stays withdrawn.
    """
    return raw.join(withdrawn.select("_extracted_at").distinct(), "_extracted_at", "left_anti").select(*raw.columns)


def withdrawal_effects(raw: DataFrame, wrong: Column) -> DataFrame:
    """Sessions whose staged row is withdrawn, with what the rest of the log knows of them.

    Both states come from one aggregate over the log: the newest of all rows
    of a session and the newest of those that stay.
    """
    bar = F.struct(*PRICE_PREFERENCE)
    sessions = type_prices(raw).groupBy("ticker", "trade_date").agg(
        F.max(bar).alias("staged"), F.max(F.when(~F.coalesce(wrong, F.lit(False)), bar)).alias("rest"))
    gone = sessions.select("*", F.col("staged._extracted_at").alias("_extracted_at")).where(wrong)
    return gone.select(
        "ticker", "trade_date", F.when(F.col("rest").isNull(), "removed").otherwise("reverted").alias("outcome"),
        F.col("staged.close_price").alias("withdrawn_close_price"), F.col("_extracted_at").alias("withdrawn_extracted_at"),
        *[F.col(f"rest.{c}").alias(c) for c in [*PRICE_COLUMNS, "volume", "_extracted_at"]])


def withdraw_from_fact(fact: DataFrame, rest: DataFrame, wrong: Column, path: str, loaded_at=None) -> DataFrame:
    """The fact with its withdrawn rows reverted to the ``rest`` of the raw log, or deleted where it has none.

    Only the dates that hold such rows are written, to the new folder ``path``;
    all other dates are read from ``fact`` as they are.
    """
    # At most the calendar's dates; as literals they prune the scans.
    dates = [r[0] for r in fact.where(wrong).select("trade_date").distinct().collect()]
    touched = F.coalesce(F.col("trade_date").isin(dates), F.lit(False))
    keys = fact.where(wrong).select("ticker", "trade_date")
    reverted = price_fact(stage_prices(rest).join(keys, ["ticker", "trade_date"], "left_semi"), loaded_at)
    kept = fact.where(touched & ~F.coalesce(wrong, F.lit(False)))
    write_fact(kept.unionByName(reverted, allowMissingColumns=True), path)
    rewritten, untouched = read_fact(fact.sparkSession, path), fact.where(~touched)
    return untouched if rewritten is None else untouched.unionByName(rewritten, allowMissingColumns=True)
