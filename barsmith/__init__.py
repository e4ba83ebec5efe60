"""barsmith: market-bar analytics on Spark.

Turns landed quote responses and topic messages into typed, deduplicated
5-minute bars and window aggregates, keeps them in keyed tables, answers
trailing-window reports and request replays, and trains one regression
forest per symbol to predict the next price change. Every operator is a
DataFrame-to-DataFrame function over all symbols at once; the ``plans``
package wires them into jobs that read a folder of Parquet tables.
"""

__all__ = ["session", "schemas"]
