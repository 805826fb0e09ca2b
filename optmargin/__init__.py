"""Margining of listed equity options on Spark.

The package turns raw exchange series lines, vendor product codes, a product
map, per-equity quote files and a deal feed into typed tables, values every
option with Black-Scholes and nets each deal's day-over-day change in value into
one margin call per counterparty.

Layout:

- ``sources``: parsing of raw line tables and file readers / writers.
- ``functions``: column expressions (pricing, rounding, labels) and SQL functions.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs over a data directory, one per published query.
- ``streaming``: Structured Streaming versions of the deal and price jobs.
"""

from optmargin.config import MarginConfig, DEFAULT_CONFIG

__all__ = ["MarginConfig", "DEFAULT_CONFIG"]
