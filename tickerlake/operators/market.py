"""Views over the whole market: peers, activity totals, calm and turbulent periods, and what moved on the report."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import SESSIONS_PER_YEAR
from tickerlake.session import new_workspace
from tickerlake.sources.tables import publish

# A task compares two blocks of tickers, a tile of one at a time. Every ticker is sent once for each block, so blocks grow with
# the market up to PEER_BLOCK; PEER_BLOCKS of them are enough to keep many tasks busy.
PEER_BLOCK, PEER_BLOCKS, PEER_TILE = 2048, 8, 512
# Least sessions that two tickers must share, and the variance, relative to the squares, that still counts as constant.
SHARED_SESSIONS = 252
CONSTANT = 1e-12

# Least returns in a period between two changes of volatility.
SHORTEST_REGIME = 30

IGNORED_CHANGES = ("is_latest_session", "days_from_latest")


# --- peers ------------------------------------------------------------------------------


def correlations(a: np.ndarray, b: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared sessions and correlation of every row of ``a`` with every row of ``b``; NaN stands for no return.

    The correlation is NaN where two rows share fewer than ``least`` sessions
    or one of them is constant on these.
    """
    has_a, has_b = np.isfinite(a), np.isfinite(b)
    # Around their own mean, so that rounding stays small.
    a = np.where(has_a, a - np.nanmean(a, axis=1, keepdims=True), 0.0)
    b = np.where(has_b, b - np.nanmean(b, axis=1, keepdims=True), 0.0)
    has_a, has_b = has_a.astype(float), has_b.astype(float)
    shared, sum_a, sum_b = has_a @ has_b.T, a @ has_b.T, has_a @ b.T
    square_a, square_b = shared * (a**2 @ has_b.T), shared * (has_a @ (b**2).T)
    spread_a, spread_b = square_a - sum_a**2, square_b - sum_b**2
    fit = (shared >= least) & (spread_a > CONSTANT * square_a) & (spread_b > CONSTANT * square_b)
    with np.errstate(divide="ignore", invalid="ignore"):
        return shared.astype(np.int64), np.where(fit, (shared * (a @ b.T) - sum_a * sum_b) / np.sqrt(spread_a * spread_b), np.nan)


def closest_peers(returns: DataFrame, count: int = 10, least: int = SHARED_SESSIONS) -> DataFrame:
    """For each ticker, the ``count`` others in the market whose daily returns correlate most with its own.

    Peers are exact: correlations between tickers are so low that an index by
    similar directions would miss most of them. Tickers form blocks of bounded
    size, and each task compares two blocks as matrices and keeps the best few
    of each ticker. Work grows with the square of the listed tickers, not of
    their sessions or extracts. The returns are stored once, as plain arrays.
    """
    series = returns.where("daily_return is not null").groupBy("ticker").agg(
        F.collect_list(F.struct("trade_date", "daily_return")).alias("returns")).where(F.size("returns") >= least).select(
        "ticker", F.col("returns.trade_date").alias("dates"), F.col("returns.daily_return").alias("returns"))
    series = publish(series, f"{new_workspace(returns.sparkSession, 'closest-peers')}/returns")
    tickers = series.count()
    blocks = max(1, -(-tickers // PEER_BLOCK), min(PEER_BLOCKS, -(-tickers // PEER_TILE)))
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    cells = series.select("ticker", "dates", "returns", own.alias("own"), other.alias("other")).select(
        "ticker", "dates", "returns", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compared(table: pa.Table) -> pa.Table:
        # In the order of names, so that a stable sort leaves ties that way.
        table = table.take(pa.array(np.argsort(np.array(table["ticker"].to_pylist(), object))))
        names = np.array(table["ticker"].to_pylist(), object)
        counts = pc.list_value_length(table["returns"]).to_numpy()
        dates, places = np.unique(pc.list_flatten(table["dates"]).cast(pa.int32()).to_numpy(), return_inverse=True)
        matrix = np.full((len(names), len(dates)), np.nan)
        matrix[np.repeat(np.arange(len(names)), counts), places] = pc.list_flatten(table["returns"]).to_numpy()
        lower = table["own"].to_numpy() == table["low"][0].as_py()
        same = table["low"][0].as_py() == table["high"][0].as_py()
        rows = []

        def keep_best(mine: np.ndarray, theirs: np.ndarray, shared: np.ndarray, found: np.ndarray) -> None:
            for i, best in enumerate(np.argsort(-found, axis=1, kind="stable")[:, :count]):
                rows.extend((mine[i], theirs[j], int(shared[i, j]), float(found[i, j])) for j in best if np.isfinite(found[i, j]))

        mine, theirs = np.flatnonzero(lower), np.flatnonzero(lower if same else ~lower)
        for first in range(0, len(mine) if len(theirs) else 0, PEER_TILE):
            tile = mine[first:first + PEER_TILE]
            shared, found = correlations(matrix[tile], matrix[theirs], least)
            found[names[tile][:, None] == names[theirs]] = np.nan
            keep_best(names[tile], names[theirs], shared, found)
            if not same:
                keep_best(names[theirs], names[tile], shared.T, found.T)
        types = (pa.string(), pa.string(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)],
                        ["ticker", "peer", "common_sessions", "correlation"])

    near = cells.groupBy("low", "high").applyInArrow(compared, "ticker string, peer string, common_sessions bigint, correlation double")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")).cast("bigint")
    return near.withColumn("rank", rank).where(F.col("rank") <= count).select(
        "ticker", "peer", "rank", "common_sessions", "correlation")


# --- activity ---------------------------------------------------------------------------


def market_totals(report: DataFrame) -> DataFrame:
    """Sessions, tickers, volume, turnover and mean return by month, sector and exchange, with every subtotal.

    The report is read once and reduced to one row per ticker and month, from
    which all eight levels are added up.
    """
    groups = ["month", "sector", "exchange"]
    monthly = report.withColumn("month", F.date_format("trade_date", "yyyy-MM")).groupBy(*groups, "ticker").agg(
        F.count("*").alias("sessions"), F.sum("volume").alias("volume"),
        F.sum(F.col("close_price").cast("double") * F.col("volume")).alias("turnover"),
        F.sum("daily_return").alias("returns"), F.count("daily_return").alias("returned"))
    level = F.concat_ws("+", *[F.when(F.grouping(g) == 0, g) for g in groups])
    return monthly.cube(*groups).agg(
        F.when(level == "", "total").otherwise(level).alias("level"), F.sum("sessions").alias("sessions"),
        F.count_distinct("ticker").alias("tickers"), F.sum("volume").alias("total_volume"), F.sum("turnover").alias("turnover"),
        F.try_divide(F.sum("returns"), F.sum("returned")).alias("mean_return"),
    ).select("level", *groups, "sessions", "tickers", "total_volume", "turnover", "mean_return").where("sessions > 0")


# --- calm and turbulent periods ------------------------------------------------------------


def regime_starts(large: np.ndarray, shortest: int = SHORTEST_REGIME) -> list[int]:
    """Where the periods begin that split a row of large and small returns at the least cost.

    A period costs the surprise of its mix of large and small returns, and a
    fixed price that grows with the history. Of equal splits, the one with
    fewer periods stands, then the one with earlier changes.
    """
    size = len(large)
    if size < 2 * shortest:
        return [0]
    upto, price = np.r_[0, np.cumsum(large)], 3 * np.log(size)
    cost, periods, starts = np.full(size + 1, np.inf), np.zeros(size + 1, np.int64), [[] for _ in range(size + 1)]
    cost[0] = 0.0
    for end in range(shortest, size + 1):
        begins = np.r_[0, np.arange(shortest, end - shortest + 1)]
        length, many = end - begins, upto[end] - upto[begins]
        few = length - many
        surprise = -2 * (many * np.log(np.maximum(many, 1) / length) + few * np.log(np.maximum(few, 1) / length))
        total = cost[begins] + surprise + price
        ties = begins[total <= total.min() + 1e-9 * (1 + abs(total.min()))]
        begin = min(ties, key=lambda b: (periods[b], [*starts[b], b])) if len(ties) > 1 else ties[0]
        cost[end], periods[end], starts[end] = total.min(), periods[begin] + 1, [*starts[begin], int(begin)]
    return starts[size]


def volatility_regimes(returns: DataFrame) -> DataFrame:
    """Periods between the lasting changes of each ticker's volatility.

    Only whether a return is larger than the ticker's median counts, so that
    single bad prices do not start a period. A task holds one ticker's history.
    """
    schema = "ticker string, regime bigint, first_date date, last_date date, sessions bigint, volatility_annualized double"

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date", ignore_index=True)
        moved = rows["daily_return"].abs()
        starts = regime_starts((moved > moved.median()).to_numpy())
        parts = [rows.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
        return pd.DataFrame([
            (p["ticker"].iloc[0], i, p["trade_date"].iloc[0], p["trade_date"].iloc[-1], len(p),
             p["daily_return"].std() * SESSIONS_PER_YEAR**0.5 if len(p) > 1 else None)
            for i, p in enumerate(parts, 1)
        ], columns=[c.split()[0] for c in schema.split(", ")])

    return returns.where("daily_return is not null").select("ticker", "trade_date", "daily_return").groupBy("ticker").applyInPandas(
        split, schema)


# --- what moved -------------------------------------------------------------------------


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of the ``new`` report that the ``old`` one lacks or holds with other values, and which columns differ.

    Recency is left out, because it moves every day. Doubles count as equal up
    to rounding.
    """
    keys = ["ticker", "trade_date"]
    compared = [f for f in new.schema.fields if f.name not in (*keys, *IGNORED_CHANGES)]

    def differs(name: str, kind: str) -> F.Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if kind != "double":
            return ~a.eqNullSafe(b)
        near = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
        return ~F.coalesce(near, a.isNull() & b.isNull())

    values = [f.name for f in compared]
    both = new.select(*keys, F.struct(*values).alias("new")).join(old.select(*keys, F.struct(*values).alias("old")), keys, "left")
    names = F.concat_ws(",", *[F.when(differs(f.name, f.dataType.simpleString()), f.name) for f in compared])
    added = F.col("old").isNull()
    return both.withColumn("changed_columns", F.when(~added, names)).where(added | (F.col("changed_columns") != "")).select(
        *keys, F.when(added, "added").otherwise("changed").alias("change"), "changed_columns",
        F.col("old.close_price").alias("old_close_price"), F.col("new.close_price").alias("close_price"),
        F.col("old.trend_label").alias("old_trend_label"), F.col("new.trend_label").alias("trend_label"))
