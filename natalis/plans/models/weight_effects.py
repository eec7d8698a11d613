"""Additive model of birth weight: an overall mean plus state, gender, education and year effects."""

from pyspark.sql import DataFrame

from natalis.operators.backfitting import additive_effects
from natalis.operators.joins import is_small, skew_join
from natalis.operators.quantiles import quartiles
from natalis.schema import COLUMN_TYPES
from natalis.sources.scratch import materialize

# Maps each factor to its column, in fitting order.
FACTORS = {
    "state": "state_abbreviation",
    "gender": "gender",
    "education": "education_level_code",
    "year": "year",
}
WIDE_FACTOR = "education"
SWEEPS = 10

# The predictor weights each fact by its births up to this cap, at which its average is stable.
FULL_WEIGHT_BIRTHS = 100


def _fit(facts: DataFrame, target: str, sample_weight: str) -> DataFrame:
    training_data = facts.selectExpr(
        *(f"{column} AS {factor}" for factor, column in FACTORS.items()),
        f"CAST({target} AS DOUBLE) AS value",
        f"{sample_weight} AS weight",
    )
    return additive_effects(
        training_data, list(FACTORS), wide=WIDE_FACTOR, sweeps=SWEEPS
    )


def adjusted_weights(facts: DataFrame) -> DataFrame:
    """Return each member's mean birth weight, both raw and adjusted for the other three factors.

    Facts are weighted by births, so only those with a positive birth count are included.
    """
    return _fit(
        facts.filter("births > 0"), "average_birth_weight", "births"
    ).selectExpr(
        "factor",
        "member",
        "weight AS births",
        "mean AS raw_weight",
        "overall + effect AS adjusted_weight",
    )


def fit_predictor(facts: DataFrame) -> DataFrame:
    """Fit a model for ``predict_weights``, as a table of factor, member, effect and overall mean.

    Outliers such as wrong units and placeholders are clipped to three interquartile ranges beyond
    the quartiles before fitting. Coefficients are rounded to about a milligram so that they don't
    depend on summation order.
    """
    gender_quartiles = quartiles(facts, ["gender"], "average_birth_weight")
    q1, q3 = gender_quartiles.selectExpr(
        "coalesce(min(q1), 0)", "coalesce(max(q3), 0)"
    ).first()
    clipped = f"greatest({q1 - 3 * (q3 - q1)}, least(average_birth_weight, {q3 + 3 * (q3 - q1)}))"
    model = _fit(facts, clipped, f"greatest(1, least(births, {FULL_WEIGHT_BIRTHS}))")
    rounded_exprs = (
        f"rint({name} * 1024) / 1024 AS {name}" for name in ("effect", "overall")
    )
    return model.selectExpr("factor", "member", *rounded_exprs)


def predict_weights(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_weight`` in grams using only the fact key. Unseen members have zero effect."""
    scored = df
    # Join the education effects last, since only they may require a shuffle.
    for factor in sorted(FACTORS, key=lambda factor: factor == WIDE_FACTOR):
        effects = _get_factor_effects(model, factor)
        row_id = ", ".join(df.columns)
        scored = skew_join(scored, effects, [FACTORS[factor]], "left", spread_by=row_id)
    scored = scored.withColumn("overall", model.selectExpr("max(overall)").scalar())
    effects = " + ".join(f"coalesce({factor}_effect, 0)" for factor in FACTORS)
    return scored.selectExpr(*df.columns, f"overall + {effects} AS predicted_weight")


def _get_factor_effects(model: DataFrame, factor: str) -> DataFrame:
    """Return one factor's effects. For a large model, materialize them to get their actual size."""
    column = FACTORS[factor]
    effects = model.filter(f"factor = '{factor}'").selectExpr(
        f"try_cast(member AS {COLUMN_TYPES[column]}) AS {column}",
        f"effect AS {factor}_effect",
    )
    return effects if is_small(effects) else materialize(effects)
