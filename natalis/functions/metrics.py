"""The seven report metrics, computed from mergeable partial aggregates.

``FACT_SUMS`` maps a fact to a row of partial aggregates. ``merge_sum_exprs`` merges those any
number of times, in a group-by, a window or a persisted table. ``METRICS_FROM_SUMS`` computes the
final metrics.

Ages and weights are summed as 64-bit integers in units of tenths. This is exact for trillions of
facts and avoids double rounding: Spark's decimal ``avg`` rounds to five places first, which can
push a mean across a rounding boundary.
"""

METRIC_TYPES = {
    "births": "bigint",
    "avg_mother_average_age": "int",
    "min_mother_average_age": "int",
    "max_mother_average_age": "int",
    "avg_average_birth_weight": "decimal(4,3)",
    "min_average_birth_weight": "decimal(4,3)",
    "max_average_birth_weight": "decimal(4,3)",
}
METRICS = tuple(METRIC_TYPES)


def to_tenths(measure: str) -> str:
    """Scale a measure with one decimal place to an integer number of tenths."""
    return f"CAST({measure} * 10 AS BIGINT)"


AGE_TENTHS = to_tenths("mother_average_age")
WEIGHT_TENTHS = to_tenths("average_birth_weight")

# Partial aggregate name -> (expression for a single fact, merge function).
_SUMS = {
    "fact_count": ("1L", "sum"),
    "births": ("CAST(births AS BIGINT)", "sum"),
    "age_sum": (AGE_TENTHS, "sum"),
    "age_min": (AGE_TENTHS, "min"),
    "age_max": (AGE_TENTHS, "max"),
    "weight_sum": (WEIGHT_TENTHS, "sum"),
    "weight_min": (WEIGHT_TENTHS, "min"),
    "weight_max": (WEIGHT_TENTHS, "max"),
}
SUM_TYPES = dict.fromkeys(_SUMS, "bigint")
FACT_SUMS = tuple(f"{value} AS {name}" for name, (value, _) in _SUMS.items())


def merge_sum_exprs(window: str = "") -> list[str]:
    """Return expressions that merge partial aggregates; ``window`` is an optional ``OVER`` clause."""
    return [
        f"{agg_func}({name}) {window} AS {name}"
        for name, (_, agg_func) in _SUMS.items()
    ]


def exact_sum(value: str) -> str:
    """Sum integers as ``DECIMAL(38,0)``, which avoids overflow and is independent of row order."""
    return f"sum(CAST({value} AS DECIMAL(38,0)))"


def births_weighted_mean(measure: str, births: str = "births") -> str:
    """Return the mean of a measure weighted by ``births``, ignoring rows with null ``births``."""
    return f"CAST({exact_sum(f'{to_tenths(measure)} * {births}')} AS DOUBLE) / (10D * sum({births}))"


def _rounded_mean(total_tenths: str, count: str) -> str:
    """Return the mean in whole units, rounded half away from zero."""
    return f"(({total_tenths} + IF({total_tenths} < 0, -5, 5) * {count}) DIV (10 * {count}))"


def _mean_years(total_tenths: str, count: str = "1") -> str:
    return f"CAST({_rounded_mean(total_tenths, count)} AS INT)"


def _mean_kilograms(total_tenths: str, count: str = "1") -> str:
    grams = _rounded_mean(total_tenths, count)
    overflow = f"raise_error(concat('Numeric overflow: cannot report a weight of ', {grams}, ' g'))"
    return (
        f"IF(abs({grams}) >= 10000, {overflow}, CAST({grams} * 0.001 AS DECIMAL(4,3)))"
    )


METRICS_FROM_SUMS = (
    "births",
    f"{_mean_years('age_sum', 'fact_count')} AS avg_mother_average_age",
    f"{_mean_years('age_min')} AS min_mother_average_age",
    f"{_mean_years('age_max')} AS max_mother_average_age",
    f"{_mean_kilograms('weight_sum', 'fact_count')} AS avg_average_birth_weight",
    f"{_mean_kilograms('weight_min')} AS min_average_birth_weight",
    f"{_mean_kilograms('weight_max')} AS max_average_birth_weight",
)
