"""Approximate profiles of large feeds. Each scans once and shuffles only fixed-size sketches."""

from pyspark.sql import DataFrame

from natalis.functions.rules import all_present
from natalis.operators.grouping import aggregate
from natalis.schema import FACT_KEY, FLAT_FIELDS, MEASURES

PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def column_profile(feed: DataFrame) -> DataFrame:
    """Return row, null and approximate distinct counts for each flat field and the fact key."""
    column_groups = {field: (field,) for field in FLAT_FIELDS} | {"fact_key": FACT_KEY}
    # Hash first to support every data type and to count empty strings, which the sketch would skip.
    hashes = feed.selectExpr(
        *(
            f"IF({all_present(columns)}, xxhash64({', '.join(columns)}), NULL) AS {name}"
            for name, columns in column_groups.items()
        )
    )
    summaries = ", ".join(
        f"""struct('{name}' AS column_name, count(*) AS row_count,
                   count(*) - count({name}) AS null_count,
                   hll_sketch_estimate(hll_sketch_agg({name}, {SKETCH_BITS})) AS approx_distinct)"""
        for name in column_groups
    )
    return hashes.selectExpr(f"array({summaries}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def measure_quantiles(df: DataFrame) -> DataFrame:
    """Estimate percentiles of each measure per year. Every estimate is an observed value."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    summaries = ", ".join(f"""struct('{name}' AS measure, count({name}) AS value_count,
                   CAST(percentile_approx({name}, array({fractions}), {QUANTILE_ACCURACY})
                        AS ARRAY<DECIMAL(11,1)>) AS estimates)""" for name in MEASURES)
    percentile_map = f"map_from_arrays(array{PERCENTILES}, estimates)"
    return (
        aggregate(
            df.filter("year IS NOT NULL"), ["year"], f"array({summaries}) AS summaries"
        )
        .selectExpr("year", "inline(summaries)")
        .selectExpr("*", f"explode({percentile_map}) AS (percentile, estimate)")
        .select("year", "measure", "percentile", "value_count", "estimate")
    )
