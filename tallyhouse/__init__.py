"""tallyhouse: a Spark warehouse for sales, advertising and sales-rep feeds.

Feeds are landed as load-day partitioned Parquet, refined through raw,
staging and final layers (tolerant typing, per-run deduplication, keyed
upserts), checked with declarative data-quality rules and reported on:
year-over-year revenue growth, same-day ad impact and 7-day first- and
last-touch attribution, plus a set of analytics built on the same layers.

Everything is expressed with DataFrame operations so Catalyst can prune,
push down and plan the shuffles; no row-at-a-time Python runs in a hot path.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
