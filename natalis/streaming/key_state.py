"""Compact streaming state per fact key.

State store cost depends mostly on row count rather than row width. Keys with the same state and
education code therefore share one row covering both genders and a few consecutive years. Each key
has its own columns in that row, and the three measures are bit-packed into a single integer.
"""

from pyspark.sql import DataFrame

from natalis.functions.metrics import AGE_TENTHS, WEIGHT_TENTHS
from natalis.operators.grouping import aggregate
from natalis.streaming.sink import TAKEN_AT

_YEAR_BITS = 1
_SLOTS = range(2 << _YEAR_BITS)

# 33, 11 and 18 bits cover the full range of each measure's type, offset to reserve 0 for null.
PACKED_MEASURES = f"""
    shiftleft(coalesce(births + 4294967296L, 0), 29)
    | shiftleft(coalesce({AGE_TENTHS} + 1000, 0), 18)
    | coalesce({WEIGHT_TENTHS} + 100000, 0) AS measures"""
UNPACKED_MEASURES = (
    "CAST(nullif(shiftright(measures, 29), 0) - 4294967296L AS INT) AS births",
    "CAST((nullif(shiftright(measures, 18) & 2047, 0) - 1000) * 0.1 AS DECIMAL(3,1))"
    " AS mother_average_age",
    "CAST((nullif(measures & 262143, 0) - 100000) * 0.1 AS DECIMAL(5,1)) AS average_birth_weight",
)


def aggregate_by_fact_key(feed: DataFrame, **agg_exprs: str) -> DataFrame:
    """Aggregate a stream by fact key. The key columns must be non-null.

    Each value in ``agg_exprs`` must be a single aggregate call, and may reference the packed
    ``measures`` and ``taken_at``. Each micro-batch emits the updated keys and any keys that share
    their state store row. ``is_new`` flags the keys first seen in that micro-batch.
    """
    slot_expr = f"(year & {(1 << _YEAR_BITS) - 1}) * 2 + IF(gender = 'M', 1, 0) AS slot"
    agg_exprs |= {"first_taken_at": "min(taken_at)"}
    pivoted_df = aggregate(
        feed.selectExpr("*", PACKED_MEASURES, TAKEN_AT, slot_expr),
        [
            "education_level_code",
            f"shiftright(year, {_YEAR_BITS}) AS period",
            "state_abbreviation",
            "IF(gender = 'M', 'F', gender) AS even_gender",
        ],
        "max(taken_at) AS last_taken_at",
        *(
            f"{expr} FILTER (WHERE slot = {slot}) AS {name}_{slot}"
            for slot in _SLOTS
            for name, expr in agg_exprs.items()
        ),
    )

    def build_stack_args(slot: int) -> str:
        year_expr = f"shiftleft(period, {_YEAR_BITS}) + {slot // 2}"
        gender_expr = "'M'" if slot % 2 else "even_gender"
        return ", ".join(
            [year_expr, gender_expr, *(f"{name}_{slot}" for name in agg_exprs)]
        )

    output_cols = ", ".join(["year", "gender", *agg_exprs])
    unpivoted_df = pivoted_df.selectExpr(
        "education_level_code",
        "state_abbreviation",
        "last_taken_at",
        f"stack({len(_SLOTS)}, {', '.join(map(build_stack_args, _SLOTS))}) AS ({output_cols})",
    )
    return (
        unpivoted_df.filter("first_taken_at IS NOT NULL")
        .selectExpr("*", "first_taken_at = last_taken_at AS is_new")
        .drop("first_taken_at", "last_taken_at")
    )
