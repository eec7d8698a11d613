"""Load, validate and report birth statistics with Spark.

Flat files of aggregated birth figures are validated, normalised into a star schema, and reported
by state, gender and the mother's education. See README.md to get started.
"""

__version__ = "0.1.0"
