"""Validation checks for the rows of a batch, in the order they are applied.

Some errors can be detected from the row alone. Others depend on existing values: those stored,
added by an accepted batch, or added by an earlier row of the same batch. These checks are modelled
as *claims* on a resource:

- a row claims a one-to-one mapping between its state abbreviation and state name;
- it does the same for its education code and label;
- it claims exclusive use of its fact key.

A claim fails if the resource already has a different value. A null label claims the key with a null
value, which fails unless the key already exists.
"""

from enum import IntEnum

from pyspark.sql import DataFrame

from natalis.functions.digest import set_digest
from natalis.functions.rules import (
    FACT_KEY_TEXT,
    GENDER_MESSAGE,
    KNOWN_GENDER,
    missing_message,
)
from natalis.operators.grouping import aggregate, first_per_key, union_all
from natalis.operators.joins import skew_join
from natalis.operators.ordering import over
from natalis.plans.quality.keys import (
    ROW_ID,
    duplicate_key_message,
    find_duplicate_key_rows,
)
from natalis.plans.quality.labels import (
    conflict_message,
    duplicate_label_message,
    missing_label_message,
)
from natalis.schema import (
    DIMENSIONS,
    EDUCATION,
    FACT_JOIN_KEY,
    MEASURES,
    STATE,
    Dimension,
)
from natalis.sources.scratch import materialize
from natalis.star import StarSchema


class ValidationStep(IntEnum):
    """The checks applied to each row, in order."""

    CONVERSION = 1
    GENDER = 2
    STATE_KEY = 3
    STATE_LABEL = 4
    YEAR = 5
    EDUCATION_KEY = 6
    EDUCATION_LABEL = 7
    NULL_VALUE = 8
    FACT_KEY = 9


# The check name reported to the sender when a step fails.
CHECK_NAMES = {
    ValidationStep.CONVERSION: "conversion",
    ValidationStep.GENDER: "gender",
    ValidationStep.STATE_KEY: "state",
    ValidationStep.STATE_LABEL: "state",
    ValidationStep.YEAR: "year",
    ValidationStep.EDUCATION_KEY: "education",
    ValidationStep.EDUCATION_LABEL: "education",
    ValidationStep.NULL_VALUE: "null_value",
    ValidationStep.FACT_KEY: "duplicate_key",
}

# The key and label validation steps for each dimension.
MEMBER_STEPS = {
    "state": (ValidationStep.STATE_KEY, ValidationStep.STATE_LABEL),
    "education": (ValidationStep.EDUCATION_KEY, ValidationStep.EDUCATION_LABEL),
}

# The step that performs the null check for each fact column.
_REQUIRED = {
    "state_abbreviation": ValidationStep.STATE_KEY,
    "year": ValidationStep.YEAR,
    "education_level_code": ValidationStep.EDUCATION_KEY,
    **dict.fromkeys(("gender", *MEASURES), ValidationStep.NULL_VALUE),
}


def summarise_batches(rows: DataFrame) -> DataFrame:
    """Aggregate everything validation needs, except the fact keys, in a single scan.

    Each batch has two grouping sets, both with a ``row_count`` and the minimum ``ordinal``:
    education code and label when ``by_level`` is true, and otherwise year, state and row-level
    error, if any.
    """
    cases = [(f"NOT {KNOWN_GENDER}", ValidationStep.GENDER, GENDER_MESSAGE)]
    if "unreadable" in rows.columns:
        cases.insert(
            0, ("unreadable IS NOT NULL", ValidationStep.CONVERSION, "unreadable")
        )
    for column, step in _REQUIRED.items():
        cases.append((f"{column} IS NULL", step, missing_message(f"'{column}'")))
    steps = " ".join(f"WHEN {condition} THEN {step}" for condition, step, _ in cases)
    messages = " ".join(
        f"WHEN {condition} THEN {message}" for condition, _, message in cases
    )
    validated = rows.selectExpr(
        "*", f"CASE {steps} END AS step", f"CASE {messages} END AS message"
    )

    keys = ["batch_id", "by_level"]
    keys += [
        f"IF(by_level, {name}, NULL) AS {name}"
        for name in (EDUCATION.key, EDUCATION.label)
    ]
    other_columns = ("year", STATE.key, STATE.label, "step", "message")
    keys += [f"IF(by_level, NULL, {name}) AS {name}" for name in other_columns]
    exploded = validated.selectExpr("*", "explode(array(true, false)) AS by_level")
    return materialize(
        aggregate(exploded, keys, "count(*) AS row_count", "min(ordinal) AS ordinal")
    )


def batch_years(summary: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``batch_id`` and ``year``."""
    by_year = summary.filter("NOT by_level")
    return aggregate(by_year, ["batch_id", "year"], "sum(row_count) AS row_count")


def row_faults(summary: DataFrame) -> DataFrame:
    """Return row-level errors as ``batch_id``, ``ordinal``, ``step`` and ``message``.
    Only the first invalid row of each batch is guaranteed to be included."""
    return summary.filter("step IS NOT NULL").select(
        "batch_id", "ordinal", "step", "message"
    )


def build_claims(rows: DataFrame, summary: DataFrame, star: StarSchema) -> DataFrame:
    """Build the claims that could fail or add a member, omitting those that match stored data.

    A claim has ``step``, ``resource`` and ``value``, plus the ``batch_id`` and ``ordinal`` of the
    first row in the batch to make it. ``stored_value`` is the resource's value in the warehouse,
    and ``own_value`` is the first non-null value the batch has assigned to it so far. Ties on
    ordinal are ordered with null values last.
    """
    claims = union_all(
        _member_claims(summary, star, dimension) for dimension in DIMENSIONS
    )
    # Any three distinct values (at most one null) include a failure, so later ones can't be a
    # batch's first error. Spark drops them before the shuffle, however skewed the resource is.
    order_by = "ordinal, value NULLS LAST"
    window = over(
        ["batch_id", "resource", "step"], order_by, "ROWS UNBOUNDED PRECEDING"
    )
    ranked = claims.selectExpr(
        "*",
        f"first(value, true) {window} AS own_value",
        f"row_number() {window} AS rank",
    )
    fact_claims = _fact_claims(rows, star.facts_near(rows, summary))
    return union_all([ranked.filter("rank <= 3").drop("rank"), fact_claims])


def _fact_claims(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Build claims for fact keys that already exist or are duplicated in the input.

    Keys that occur in the same set of batches share an outcome, so they form a single resource: a
    batch sent twice produces two claims regardless of its size. A duplicate key within a batch adds
    a second value. ``fact_key`` is the key of the claim's first row.
    """
    resource = f"CAST({set_digest(['batch_id'])} AS STRING) AS resource"
    row_num = f"row_number() {over([*FACT_JOIN_KEY, 'batch_id'], 'ordinal')} AS copy"
    duplicates = find_duplicate_key_rows(
        rows.filter(KNOWN_GENDER), facts, resource
    ).selectExpr("*", row_num)
    duplicates = duplicates.filter("copy <= 2").selectExpr(
        "*", f"{FACT_KEY_TEXT} AS fact_key"
    )
    claim_keys = ["batch_id", "resource", "stored", "copy"]
    return first_per_key(duplicates, claim_keys, "ordinal", ["fact_key"]).selectExpr(
        "batch_id",
        "ordinal",
        f"{ValidationStep.FACT_KEY} AS step",
        "resource",
        "concat(batch_id, '/', copy) AS value",
        "IF(stored, 'stored', NULL) AS stored_value",
        "concat(batch_id, '/', 1) AS own_value",
        "fact_key",
    )


def _member_claims(
    summary: DataFrame, star: StarSchema, dimension: Dimension
) -> DataFrame:
    key = dimension.key
    label = dimension.label
    existing_members = star.members(dimension)
    key_step, label_step = MEMBER_STEPS[dimension.name]
    by_key = existing_members.withColumnRenamed(label, "stored_label")
    by_label = existing_members.withColumnRenamed(key, "stored_key")
    keyed_rows = summary.filter(f"{key} IS NOT NULL")
    joined = skew_join(keyed_rows, by_key, [key], "left", spread_by=ROW_ID)
    label_counts = aggregate(keyed_rows, [label], "count(*) AS size")
    new_pairs = aggregate(
        joined.filter(f"stored_label IS NULL OR {label} <> stored_label"),
        ["batch_id", key, label, "stored_label"],
        "min(ordinal) AS ordinal",
    )
    unpivot_expr = f"""stack(2,
        {key_step}, CAST({key} AS STRING), {label}, stored_label,
        {label_step}, {label}, CAST({key} AS STRING), CAST(stored_key AS STRING)
    ) AS (step, resource, value, stored_value)"""
    return (
        skew_join(
            new_pairs, by_label, [label], "left", spread_by=ROW_ID, sizes=label_counts
        )
        .selectExpr("batch_id", "ordinal", unpivot_expr)
        .filter("resource IS NOT NULL")
    )


def claim_faults(claims: DataFrame, prior_value: str = "NULL") -> DataFrame:
    """Return failed claims in the ``row_faults`` schema, given values set by earlier batches."""
    messages = {ValidationStep.FACT_KEY: duplicate_key_message("fact_key")}
    for dimension in DIMENSIONS:
        key_step, label_step = MEMBER_STEPS[dimension.name]
        missing_label = missing_label_message(dimension, "resource")
        conflict = conflict_message(dimension, "resource", "value", "expected")
        messages[key_step] = f"IF(value IS NULL, {missing_label}, {conflict})"
        messages[label_step] = duplicate_label_message(
            dimension, "resource", "expected"
        )
    return (
        claims.selectExpr(
            "*", f"coalesce(stored_value, {prior_value}, own_value) AS expected"
        )
        .filter("expected IS NULL OR value <> expected")
        .selectExpr(
            "batch_id", "ordinal", "step", f"{_case_by_step(messages)} AS message"
        )
    )


def first_fault_per_batch(errors: DataFrame) -> DataFrame:
    """Return each batch's first error, ordered by row ordinal and then validation step."""
    earliest = aggregate(
        errors, ["batch_id"], "min(struct(ordinal, step, message)) AS fault"
    )
    return earliest.select("batch_id", "fault.*")


def first_errors(errors: DataFrame) -> DataFrame:
    """Format each batch's first error for senders: first_bad_ordinal, failed_check and message."""
    names = {step: f"'{name}'" for step, name in CHECK_NAMES.items()}
    return first_fault_per_batch(errors).selectExpr(
        "batch_id",
        "ordinal AS first_bad_ordinal",
        f"{_case_by_step(names)} AS failed_check",
        "message",
    )


def _case_by_step(exprs_by_step: dict[ValidationStep, str]) -> str:
    cases = " ".join(f"WHEN {step} THEN {expr}" for step, expr in exprs_by_step.items())
    return f"CASE step {cases} END"
