"""Plain SQL statements of what the jobs return, for checking them with another engine.

Each constant is one DuckDB query over the tables registered as views under
their own names (``raw_daily_prices``, ``raw_company_overview`` ...). They
restate the definitions directly (window functions and ``QUALIFY``), with no
regard for how the Spark jobs are planned.
"""

from __future__ import annotations

_PRICE_PREFERENCE = (
    "_extracted_at DESC, close_price DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST, "
    "low_price DESC NULLS LAST, volume DESC NULLS LAST"
)


def _staged(table: str, where: str = "TRUE") -> str:
    return f"""
    SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, _extracted_at
    FROM (
        SELECT symbol AS ticker, CAST(strptime(trade_date, '%Y-%m-%d') AS DATE) AS trade_date,
               CAST(open AS DECIMAL(28,9)) AS open_price, CAST(high AS DECIMAL(28,9)) AS high_price,
               CAST(low AS DECIMAL(28,9)) AS low_price, CAST(close AS DECIMAL(28,9)) AS close_price,
               CAST(volume AS BIGINT) AS volume, _extracted_at
        FROM {table} WHERE {where}
    )
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY {_PRICE_PREFERENCE}) = 1
    """


STAGED_PRICES = _staged("raw_daily_prices")
STAGED_WEEKLY_PRICES = _staged("raw_weekly_prices")
STAGED_PRICES_AS_OF_2025 = _staged("raw_daily_prices", "_extracted_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'")

STAGED_COMPANIES = """
    SELECT ticker, company_name, sector, industry, exchange, currency, market_cap, _extracted_at
    FROM (
        SELECT symbol AS ticker, Name AS company_name, Sector AS sector, Industry AS industry,
               Exchange AS exchange, Currency AS currency,
               CAST(MarketCapitalization AS DECIMAL(38,9)) AS market_cap, _extracted_at
        FROM raw_company_overview
    )
    QUALIFY row_number() OVER (
        PARTITION BY ticker
        ORDER BY _extracted_at DESC, market_cap DESC NULLS LAST, company_name DESC NULLS LAST,
                 sector DESC NULLS LAST, industry DESC NULLS LAST, exchange DESC NULLS LAST,
                 currency DESC NULLS LAST) = 1
"""


def _returns(staged: str) -> str:
    return f"""
    SELECT ticker, trade_date, prev_trade_date,
           CAST(date_diff('day', prev_trade_date, trade_date) AS BIGINT) AS days_since_prev_session,
           open_price, high_price, low_price, close_price, prev_close_price,
           CASE WHEN prev_close_price <> 0
                THEN CAST(close_price - prev_close_price AS DOUBLE) / CAST(prev_close_price AS DOUBLE) END
               AS daily_return,
           volume, _extracted_at
    FROM (
        SELECT *, lag(close_price) OVER w AS prev_close_price, lag(trade_date) OVER w AS prev_trade_date
        FROM ({staged}) WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    )
    """


DAILY_RETURNS = _returns(STAGED_PRICES)


def _rolling(returns: str, return_col: str, unit: str, periods: int) -> str:
    def ma(n: int) -> str:
        return (f"CASE WHEN session_index >= {n} THEN CAST(round(avg(close_price) OVER "
                f"(w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW), 9) AS DECIMAL(28,9)) END "
                f"AS close_ma_{n}_{unit}")

    return f"""
    SELECT *, close_ma_30_{unit} > close_ma_50_{unit} AS golden_cross_flag
    FROM (
        SELECT *, {ma(7)}, {ma(30)}, {ma(50)},
               CASE WHEN session_index >= 31
                         AND count({return_col}) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 2
                    THEN stddev_samp({return_col}) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt({periods})
               END AS volatility_30_{unit}_annualized
        FROM (
            SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS BIGINT) AS session_index
            FROM ({returns})
        )
        WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    )
    """


ROLLING_METRICS = f"""
    SELECT ticker, trade_date, session_index, open_price, high_price, low_price, close_price, prev_close_price,
           daily_return, days_since_prev_session, close_ma_7_session, close_ma_30_session, close_ma_50_session,
           volatility_30_session_annualized, golden_cross_flag, volume, _extracted_at
    FROM ({_rolling(DAILY_RETURNS, 'daily_return', 'session', 252)})
"""

WEEKLY_ROLLING_METRICS = f"""
    SELECT ticker, trade_date, session_index, close_price, prev_close_price, weekly_return,
           close_ma_7_week, close_ma_30_week, close_ma_50_week, volatility_30_week_annualized, golden_cross_flag
    FROM ({_rolling(
        f"SELECT * RENAME (daily_return AS weekly_return) FROM ({_returns(STAGED_WEEKLY_PRICES)})",
        'weekly_return', 'week', 52)})
"""

TICKER_REPORT = f"""
    WITH perf AS ({ROLLING_METRICS}), companies AS ({STAGED_COMPANIES}),
         latest AS (SELECT max(trade_date) AS d FROM perf)
    SELECT p.ticker, c.company_name, c.sector, c.industry, c.exchange, c.currency, c.market_cap,
           p.trade_date, p.open_price, p.high_price, p.low_price, p.close_price, p.volume, p.daily_return,
           p.close_ma_7_session, p.close_ma_30_session, p.close_ma_50_session,
           p.volatility_30_session_annualized, p.golden_cross_flag,
           CASE WHEN p.golden_cross_flag IS TRUE THEN 'Uptrend'
                WHEN p.golden_cross_flag IS FALSE THEN 'Downtrend'
                ELSE 'Insufficient history' END AS trend_label,
           p.trade_date = l.d AS is_latest_session,
           CAST(date_diff('day', p.trade_date, l.d) AS BIGINT) AS days_from_latest
    FROM perf p JOIN companies c ON p.ticker = c.ticker, latest l
"""

CHECK_SESSION_GAPS = f"""
    SELECT ticker, trade_date, days_since_prev_session FROM ({DAILY_RETURNS}) WHERE days_since_prev_session > 5
"""

CHECK_STAGED_PRICES = f"""
    WITH s AS ({STAGED_PRICES})
    SELECT ticker, trade_date, check_name FROM (
        SELECT ticker, trade_date, unnest([
            CASE WHEN ticker IS NULL THEN 'not_null_ticker' END,
            CASE WHEN trade_date IS NULL THEN 'not_null_trade_date' END,
            CASE WHEN open_price IS NULL THEN 'not_null_open_price' END,
            CASE WHEN high_price IS NULL THEN 'not_null_high_price' END,
            CASE WHEN low_price IS NULL THEN 'not_null_low_price' END,
            CASE WHEN close_price IS NULL THEN 'not_null_close_price' END,
            CASE WHEN volume IS NULL THEN 'not_null_volume' END,
            CASE WHEN _extracted_at IS NULL THEN 'not_null__extracted_at' END,
            CASE WHEN high_price < low_price THEN 'high_ge_low' END,
            CASE WHEN close_price < low_price OR close_price > high_price THEN 'close_in_range' END,
            CASE WHEN volume < 0 THEN 'volume_non_negative' END
        ]) AS check_name FROM s
    ) WHERE check_name IS NOT NULL
"""

CHECK_RETURNS = f"""
    SELECT ticker, trade_date, 'return_outlier' AS check_name, daily_return
    FROM ({DAILY_RETURNS}) WHERE abs(daily_return) >= 0.5
    UNION ALL
    SELECT ticker, trade_date, 'prev_date_before', daily_return
    FROM ({DAILY_RETURNS}) WHERE prev_trade_date >= trade_date
"""

CHECK_WARMUP_NULLS = f"""
    SELECT ticker, trade_date, session_index, 'ma_30_warmup' AS check_name
    FROM ({ROLLING_METRICS}) WHERE session_index < 30 AND close_ma_30_session IS NOT NULL
    UNION ALL
    SELECT ticker, trade_date, session_index, 'ma_50_warmup'
    FROM ({ROLLING_METRICS}) WHERE session_index < 50 AND close_ma_50_session IS NOT NULL
"""

CHECK_VOLATILITY_AFTER_WARMUP = f"""
    SELECT ticker, trade_date, session_index FROM ({ROLLING_METRICS})
    WHERE session_index >= 31 AND volatility_30_session_annualized IS NULL
"""

CHECK_VOLATILITY_RANGE = f"""
    SELECT ticker, trade_date, 'volatility_non_negative' AS check_name, 'error' AS severity,
           volatility_30_session_annualized
    FROM ({ROLLING_METRICS}) WHERE volatility_30_session_annualized < 0
    UNION ALL
    SELECT ticker, trade_date, 'volatility_below_2', 'warn', volatility_30_session_annualized
    FROM ({ROLLING_METRICS}) WHERE volatility_30_session_annualized >= 2.0
"""

CHECK_MA_WITHIN_BOUNDS = f"""
    WITH r AS ({ROLLING_METRICS}), b AS (SELECT min(close_price) AS lo, max(close_price) AS hi FROM r)
    SELECT ticker, trade_date, close_ma_30_session FROM r, b
    WHERE close_ma_30_session < b.lo OR close_ma_30_session > b.hi
"""

CHECK_RAW_REQUIRED = """
    SELECT 'raw_daily_prices' AS source_name, 'symbol' AS column_name, symbol, _extracted_at
      FROM raw_daily_prices WHERE symbol IS NULL
    UNION ALL SELECT 'raw_daily_prices', 'trade_date', symbol, _extracted_at
      FROM raw_daily_prices WHERE trade_date IS NULL
    UNION ALL SELECT 'raw_daily_prices', '_extracted_at', symbol, _extracted_at
      FROM raw_daily_prices WHERE _extracted_at IS NULL
    UNION ALL SELECT 'raw_weekly_prices', 'symbol', symbol, _extracted_at
      FROM raw_weekly_prices WHERE symbol IS NULL
    UNION ALL SELECT 'raw_weekly_prices', 'trade_date', symbol, _extracted_at
      FROM raw_weekly_prices WHERE trade_date IS NULL
    UNION ALL SELECT 'raw_weekly_prices', '_extracted_at', symbol, _extracted_at
      FROM raw_weekly_prices WHERE _extracted_at IS NULL
    UNION ALL SELECT 'raw_company_overview', 'symbol', symbol, _extracted_at
      FROM raw_company_overview WHERE symbol IS NULL
    UNION ALL SELECT 'raw_company_overview', '_extracted_at', symbol, _extracted_at
      FROM raw_company_overview WHERE _extracted_at IS NULL
"""

CHECK_STAGED_COMPANIES = f"""
    WITH c AS ({STAGED_COMPANIES})
    SELECT ticker, check_name, severity FROM (
        SELECT ticker, unnest([
            CASE WHEN ticker IS NULL THEN {{'n': 'not_null_ticker', 's': 'error'}} END,
            CASE WHEN company_name IS NULL THEN {{'n': 'not_null_company_name', 's': 'error'}} END,
            CASE WHEN sector IS NULL THEN {{'n': 'not_null_sector', 's': 'error'}} END,
            CASE WHEN exchange IS NULL THEN {{'n': 'not_null_exchange', 's': 'error'}} END,
            CASE WHEN currency IS NULL THEN {{'n': 'not_null_currency', 's': 'error'}} END,
            CASE WHEN market_cap IS NULL THEN {{'n': 'not_null_market_cap', 's': 'error'}} END,
            CASE WHEN _extracted_at IS NULL THEN {{'n': 'not_null__extracted_at', 's': 'error'}} END,
            CASE WHEN sector NOT IN ('TECHNOLOGY', 'COMMUNICATION SERVICES', 'CONSUMER CYCLICAL',
                 'CONSUMER DEFENSIVE', 'FINANCIAL SERVICES', 'HEALTHCARE', 'ENERGY', 'INDUSTRIALS', 'UTILITIES',
                 'REAL ESTATE', 'BASIC MATERIALS') THEN {{'n': 'accepted_sector', 's': 'warn'}} END,
            CASE WHEN market_cap <= 0 THEN {{'n': 'market_cap_positive', 's': 'error'}} END
        ]) AS f FROM c
    ), LATERAL (SELECT f.n AS check_name, f.s AS severity) WHERE f IS NOT NULL
"""

RESTATEMENT_AUDIT = """
    WITH t AS (
        SELECT DISTINCT symbol AS ticker, CAST(strptime(trade_date, '%Y-%m-%d') AS DATE) AS trade_date,
               CAST(close AS DECIMAL(28,9)) AS close, _extracted_at
        FROM raw_daily_prices WHERE close IS NOT NULL
    ),
    g AS (
        SELECT ticker, trade_date, count(DISTINCT close) AS versions,
               arg_min(close, (_extracted_at, close)) AS first_close, min(_extracted_at) AS first_extracted_at,
               arg_max(close, (_extracted_at, close)) AS latest_close, max(_extracted_at) AS latest_extracted_at
        FROM t GROUP BY ticker, trade_date
    )
    SELECT ticker, trade_date, versions, first_close, first_extracted_at, latest_close, latest_extracted_at,
           CASE WHEN first_close <> 0
                THEN CAST(latest_close AS DOUBLE) / CAST(first_close AS DOUBLE) - 1 END AS change_pct
    FROM g WHERE versions > 1
"""

DUPLICATE_SESSIONS_RAW = """
    SELECT symbol, trade_date, count(*) AS row_count, count(DISTINCT _extracted_at) AS extract_count,
           count(DISTINCT CAST(close AS DECIMAL(28,9))) AS distinct_closes,
           count(DISTINCT CAST(volume AS DECIMAL(38,0))) AS distinct_volumes
    FROM raw_daily_prices GROUP BY symbol, trade_date HAVING count(*) > 1
"""

MARKET_BREADTH = f"""
    SELECT trade_date, count(*) AS tickers,
           count(*) FILTER (WHERE daily_return > 0) AS advancing,
           count(*) FILTER (WHERE daily_return < 0) AS declining,
           count(*) FILTER (WHERE daily_return = 0) AS unchanged,
           count(*) FILTER (WHERE golden_cross_flag) AS uptrend,
           count(*) FILTER (WHERE NOT golden_cross_flag) AS downtrend,
           count(*) FILTER (WHERE golden_cross_flag IS NULL) AS insufficient,
           CASE WHEN count(golden_cross_flag) > 0
                THEN count(*) FILTER (WHERE golden_cross_flag) / count(golden_cross_flag) END AS pct_uptrend
    FROM ({ROLLING_METRICS}) GROUP BY trade_date
"""

GOLDEN_CROSS_EVENTS = f"""
    SELECT ticker, trade_date,
           CASE WHEN golden_cross_flag AND NOT prev_flag THEN 'golden_cross' ELSE 'death_cross' END AS event,
           close_ma_30_session, close_ma_50_session
    FROM (
        SELECT *, lag(golden_cross_flag) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_flag
        FROM ({ROLLING_METRICS})
    )
    WHERE golden_cross_flag <> prev_flag
"""

MONTHLY_RETURNS = f"""
    WITH m AS (
        SELECT ticker, strftime(trade_date, '%Y-%m') AS month, count(*) AS sessions,
               arg_max(close_price, trade_date) FILTER (WHERE close_price IS NOT NULL) AS month_close
        FROM ({STAGED_PRICES}) GROUP BY ticker, month
    )
    SELECT ticker, month, sessions, month_close,
           CASE WHEN prev <> 0 THEN CAST(month_close AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END AS monthly_return
    FROM (SELECT *, lag(month_close) OVER (PARTITION BY ticker ORDER BY month) AS prev FROM m)
"""

RANGE_252_SESSION = f"""
    SELECT ticker, trade_date, high_252_session, low_252_session,
           CASE WHEN high_252_session <> 0
                THEN CAST(close_price AS DOUBLE) / CAST(high_252_session AS DOUBLE) - 1 END AS pct_from_high
    FROM (
        SELECT ticker, trade_date, close_price,
               max(high_price) OVER w AS high_252_session, min(low_price) OVER w AS low_252_session
        FROM ({STAGED_PRICES})
        WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
    )
"""

MAX_DRAWDOWN = f"""
    WITH c AS (
        SELECT ticker, trade_date, close_price,
               max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak
        FROM ({STAGED_PRICES}) WHERE close_price IS NOT NULL
    ),
    d AS (
        SELECT *, CASE WHEN peak = 0 THEN 0.0
                       ELSE 1.0 - CAST(close_price AS DOUBLE) / CAST(peak AS DOUBLE) END AS dd FROM c
    ),
    best AS (
        SELECT ticker, max(dd) AS max_drawdown FROM d GROUP BY ticker
    ),
    trough AS (
        SELECT d.ticker, best.max_drawdown, min(d.trade_date) AS trough_date
        FROM d JOIN best ON d.ticker = best.ticker AND d.dd = best.max_drawdown GROUP BY ALL
    )
    SELECT t.ticker, t.max_drawdown,
           CASE WHEN t.max_drawdown > 0 THEN (
               SELECT min(c2.trade_date) FROM c c2 JOIN c c3 ON c3.ticker = t.ticker AND c3.trade_date = t.trough_date
               WHERE c2.ticker = t.ticker AND c2.trade_date <= t.trough_date AND c2.close_price = c3.peak) END
               AS peak_date,
           CASE WHEN t.max_drawdown > 0 THEN t.trough_date END AS trough_date
    FROM trough t
"""

TOP_MOVERS_DAILY = f"""
    WITH p AS (SELECT trade_date, ticker, daily_return FROM ({ROLLING_METRICS}) WHERE daily_return IS NOT NULL)
    SELECT trade_date, 'gainer' AS direction,
           CAST(row_number() OVER (PARTITION BY trade_date ORDER BY daily_return DESC, ticker) AS INTEGER) AS rank,
           ticker, daily_return
    FROM p QUALIFY rank <= 10
    UNION ALL
    SELECT trade_date, 'loser',
           CAST(row_number() OVER (PARTITION BY trade_date ORDER BY daily_return ASC, ticker) AS INTEGER),
           ticker, daily_return
    FROM p QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY daily_return ASC, ticker) <= 10
"""

VOLATILITY_RANK_DAILY = f"""
    SELECT trade_date, ticker, volatility_30_session_annualized,
           rank() OVER (PARTITION BY trade_date ORDER BY volatility_30_session_annualized DESC) AS vol_rank,
           CASE WHEN count(*) OVER (PARTITION BY trade_date) > 1
                THEN CAST(rank() OVER (PARTITION BY trade_date ORDER BY volatility_30_session_annualized) - 1
                          AS DOUBLE) / (count(*) OVER (PARTITION BY trade_date) - 1)
                ELSE 0.0 END AS vol_percentile
    FROM ({ROLLING_METRICS}) WHERE volatility_30_session_annualized IS NOT NULL
"""

WEEKLY_DAILY_RECONCILE = f"""
    WITH d AS (
        SELECT ticker, date_trunc('week', trade_date) AS wk,
               arg_min_null(open_price, trade_date) AS daily_open, max(high_price) AS daily_high,
               min(low_price) AS daily_low, arg_max_null(close_price, trade_date) AS daily_close,
               CAST(sum(volume) AS BIGINT) AS daily_volume
        FROM ({STAGED_PRICES}) GROUP BY ALL
    )
    SELECT w.ticker, w.trade_date, w.open_price AS weekly_open, d.daily_open, w.high_price AS weekly_high,
           d.daily_high, w.low_price AS weekly_low, d.daily_low, w.close_price AS weekly_close, d.daily_close,
           w.volume AS weekly_volume, d.daily_volume,
           coalesce(w.open_price = d.daily_open, FALSE) AND coalesce(w.high_price = d.daily_high, FALSE)
           AND coalesce(w.low_price = d.daily_low, FALSE) AND coalesce(w.close_price = d.daily_close, FALSE)
           AND coalesce(w.volume = d.daily_volume, FALSE) AS agrees
    FROM ({STAGED_WEEKLY_PRICES}) w JOIN d ON w.ticker = d.ticker AND date_trunc('week', w.trade_date) = d.wk
"""

SECTOR_DAILY_SUMMARY = f"""
    SELECT sector, trade_date, count(*) AS tickers, avg(daily_return) AS avg_daily_return,
           count(*) FILTER (WHERE trend_label = 'Uptrend') AS uptrend_tickers,
           CAST(sum(volume) AS BIGINT) AS total_volume
    FROM ({TICKER_REPORT}) GROUP BY sector, trade_date
"""

LATEST_TICKER_SCORECARD = f"""
    SELECT ticker, company_name, sector, trade_date, close_price, daily_return, volatility_30_session_annualized,
           trend_label, days_from_latest
    FROM ({TICKER_REPORT})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) = 1
"""

TICKER_COVERAGE = f"""
    WITH r AS ({DAILY_RETURNS}),
    spans AS (
        SELECT ticker, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
               count(*) AS sessions, count(*) FILTER (WHERE days_since_prev_session > 5) AS long_gaps
        FROM r GROUP BY ticker
    ),
    ex AS (
        SELECT symbol AS ticker, count(DISTINCT _extracted_at) AS extracts, max(_extracted_at) AS last_extracted_at
        FROM raw_daily_prices GROUP BY symbol
    )
    SELECT s.ticker, s.first_trade_date, s.last_trade_date, s.sessions, s.long_gaps,
           coalesce(ex.extracts, 0) AS extracts, ex.last_extracted_at,
           s.ticker IN (SELECT ticker FROM ({STAGED_COMPANIES})) AS has_profile
    FROM spans s LEFT JOIN ex ON s.ticker = ex.ticker
"""

COMPANY_HISTORY = """
    WITH per_extract AS (
        SELECT * FROM (
            SELECT symbol AS ticker, Name AS company_name, Sector AS sector, Industry AS industry,
                   Exchange AS exchange, Currency AS currency,
                   CAST(MarketCapitalization AS DECIMAL(38,9)) AS market_cap, _extracted_at
            FROM raw_company_overview
        )
        QUALIFY row_number() OVER (
            PARTITION BY ticker, _extracted_at
            ORDER BY market_cap DESC NULLS LAST, company_name DESC NULLS LAST, sector DESC NULLS LAST,
                     industry DESC NULLS LAST, exchange DESC NULLS LAST, currency DESC NULLS LAST) = 1
    ),
    marked AS (
        SELECT *, lag((company_name, sector, industry, exchange, currency))
                      OVER (PARTITION BY ticker ORDER BY _extracted_at) AS prev,
                  row_number() OVER (PARTITION BY ticker ORDER BY _extracted_at) AS n
        FROM per_extract
    )
    SELECT ticker, company_name, sector, industry, exchange, currency, _extracted_at AS valid_from,
           lead(_extracted_at) OVER (PARTITION BY ticker ORDER BY _extracted_at) AS valid_to,
           lead(_extracted_at) OVER (PARTITION BY ticker ORDER BY _extracted_at) IS NULL AS is_current
    FROM marked
    WHERE n = 1 OR (company_name, sector, industry, exchange, currency) IS DISTINCT FROM prev
"""

PRICE_FACT_REPAIRS = f"""
    SELECT s.ticker, s.trade_date, CASE WHEN f.daily_price_key IS NULL THEN 'added' ELSE 'corrected' END AS action,
           f.close_price AS stored_close_price, s.open_price, s.high_price, s.low_price, s.close_price, s.volume, s._extracted_at
    FROM ({STAGED_PRICES}) s
    LEFT JOIN price_fact_snapshot f ON f.daily_price_key = md5(s.ticker || '-' || strftime(s.trade_date, '%Y-%m-%d'))
    WHERE f.daily_price_key IS NULL
       OR (s.open_price, s.high_price, s.low_price, s.close_price, s.volume)
          IS DISTINCT FROM (f.open_price, f.high_price, f.low_price, f.close_price, f.volume)
"""

MARKET_TOTALS = f"""
    WITH report AS (SELECT *, strftime(trade_date, '%Y-%m') AS month FROM ({TICKER_REPORT}))
    SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END,
                                     CASE WHEN grouping(sector) = 0 THEN 'sector' END,
                                     CASE WHEN grouping(exchange) = 0 THEN 'exchange' END), ''), 'total') AS level,
           month, sector, exchange, count(*) AS sessions, count(DISTINCT ticker) AS tickers,
           CAST(sum(volume) AS BIGINT) AS total_volume, sum(CAST(close_price AS DOUBLE) * volume) AS turnover,
           avg(daily_return) AS mean_return
    FROM report
    GROUP BY CUBE (month, sector, exchange)
    HAVING count(*) > 0
"""

CLOSEST_PEERS = f"""
    WITH returns AS (SELECT ticker, trade_date, daily_return FROM ({DAILY_RETURNS}) WHERE daily_return IS NOT NULL)
    SELECT *
    FROM (
        SELECT ticker, peer, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank,
               common_sessions, correlation
        FROM (
            SELECT a.ticker, b.ticker AS peer, count(*) AS common_sessions, corr(a.daily_return, b.daily_return) AS correlation
            FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.ticker <> b.ticker
            GROUP BY a.ticker, b.ticker
            HAVING count(*) >= 252 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
        )
    )
    WHERE rank <= 10
"""

_EXTRACT_DAY = "CAST(timezone('UTC', _extracted_at) AS DATE)"
_NEWEST_DAY = f"(SELECT max({_EXTRACT_DAY}) FROM raw_daily_prices)"
_REMAINING_PRICES = _staged("raw_daily_prices", f"{_EXTRACT_DAY} <> {_NEWEST_DAY}")
WITHDRAWN_SESSIONS = f"""
    SELECT w.ticker, w.trade_date, CASE WHEN r.ticker IS NULL THEN 'removed' ELSE 'reverted' END AS outcome,
           w.close_price AS withdrawn_close_price, w._extracted_at AS withdrawn_extracted_at,
           r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r._extracted_at
    FROM ({STAGED_PRICES}) w LEFT JOIN ({_REMAINING_PRICES}) r USING (ticker, trade_date)
    WHERE CAST(timezone('UTC', w._extracted_at) AS DATE) = {_NEWEST_DAY}
    """

TICKER_SILENCES = """
    WITH extracts AS (
        SELECT DISTINCT 'raw_daily_prices' AS source_name, symbol, _extracted_at AS seen FROM raw_daily_prices
        UNION SELECT 'raw_weekly_prices', symbol, _extracted_at FROM raw_weekly_prices
        UNION SELECT 'raw_company_overview', symbol, _extracted_at FROM raw_company_overview),
    limits(source_name, warn_after, error_after) AS (VALUES
        ('raw_daily_prices', INTERVAL 36 HOURS, INTERVAL 72 HOURS), ('raw_weekly_prices', INTERVAL 192 HOURS, INTERVAL 336 HOURS),
        ('raw_company_overview', INTERVAL 840 HOURS, INTERVAL 1440 HOURS)),
    followed AS (
        SELECT *, lead(seen) OVER (PARTITION BY source_name, symbol ORDER BY seen) AS resumed_at,
               max(seen) OVER (PARTITION BY source_name) AS newest
        FROM extracts WHERE symbol IS NOT NULL AND seen IS NOT NULL)
    SELECT source_name, symbol, seen AS silent_from, resumed_at,
           CASE WHEN coalesce(resumed_at, newest) > seen + error_after THEN 'error' ELSE 'warn' END AS status
    FROM followed JOIN limits USING (source_name) WHERE coalesce(resumed_at, newest) > seen + warn_after
    """

# Query name to the SQL of its result.
BY_QUERY = {
    "stage_prices": STAGED_PRICES,
    "stage_weekly_prices": STAGED_WEEKLY_PRICES,
    "stage_prices_as_of": STAGED_PRICES_AS_OF_2025,
    "stage_companies": STAGED_COMPANIES,
    "daily_returns": DAILY_RETURNS,
    "rolling_metrics": ROLLING_METRICS,
    "weekly_rolling_metrics": WEEKLY_ROLLING_METRICS,
    "ticker_report": TICKER_REPORT,
    "check_session_gaps": CHECK_SESSION_GAPS,
    "check_staged_prices": CHECK_STAGED_PRICES,
    "check_returns": CHECK_RETURNS,
    "check_warmup_nulls": CHECK_WARMUP_NULLS,
    "check_volatility_after_warmup": CHECK_VOLATILITY_AFTER_WARMUP,
    "check_volatility_range": CHECK_VOLATILITY_RANGE,
    "check_ma_within_bounds": CHECK_MA_WITHIN_BOUNDS,
    "check_raw_required": CHECK_RAW_REQUIRED,
    "check_staged_companies": CHECK_STAGED_COMPANIES,
    "restatement_audit": RESTATEMENT_AUDIT,
    "duplicate_sessions_raw": DUPLICATE_SESSIONS_RAW,
    "market_breadth": MARKET_BREADTH,
    "golden_cross_events": GOLDEN_CROSS_EVENTS,
    "monthly_returns": MONTHLY_RETURNS,
    "range_252_session": RANGE_252_SESSION,
    "max_drawdown": MAX_DRAWDOWN,
    "top_movers_daily": TOP_MOVERS_DAILY,
    "volatility_rank_daily": VOLATILITY_RANK_DAILY,
    "weekly_daily_reconcile": WEEKLY_DAILY_RECONCILE,
    "sector_daily_summary": SECTOR_DAILY_SUMMARY,
    "latest_ticker_scorecard": LATEST_TICKER_SCORECARD,
    "ticker_coverage": TICKER_COVERAGE,
    "company_history": COMPANY_HISTORY,
    "price_fact_repair": PRICE_FACT_REPAIRS,
    "market_totals": MARKET_TOTALS,
    "closest_peers": CLOSEST_PEERS,
    "withdraw_extracts": WITHDRAWN_SESSIONS,
    "stream_ticker_silences": TICKER_SILENCES,
}
