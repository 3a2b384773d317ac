"""Equity price analytics on Spark.

Landed vendor responses become append-only raw logs; the logs are typed and
deduplicated, turned into returns, moving averages, volatility and trend
signals per ticker, published as a company dimension, an incrementally merged
price fact, a performance fact and a flat report, and checked at every layer.
Everything is a DataFrame transformation, so Catalyst plans each output as one
query and the work spreads over the cluster by ticker and session.
"""

__version__ = "0.1.0"
