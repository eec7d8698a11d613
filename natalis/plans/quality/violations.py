"""Run all checks on a feed, treating it as a single load with no invalid rows filtered out."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from natalis.functions.rules import (
    FACT_KEY_TEXT,
    GENDER_MESSAGE,
    IS_COMPLETE,
    KNOWN_GENDER,
    explode_violations,
    missing_message,
)
from natalis.operators.grouping import aggregate, union_all
from natalis.plans.quality.keys import duplicate_keys, duplicate_key_message
from natalis.plans.quality.labels import (
    DimensionMembers,
    duplicate_label_message,
    missing_label_message,
)
from natalis.schema import FACT_COLUMNS
from natalis.star import StarSchema

# Maps each rule to the summary column that counts its violating rows.
RULE_COLUMNS = {
    "null_value": "null_rows",
    "gender": "gender_rows",
    "duplicate_key": "duplicate_rows",
    "label_conflict": "conflict_rows",
    "label_taken": "taken_rows",
}


def _build_violations(
    df: DataFrame, rule: str, column: str, value: str, message: str
) -> DataFrame:
    return df.selectExpr(
        "ordinal",
        "batch_id",
        f"'{rule}' AS rule",
        f"{column} AS column_name",
        f"CAST({value} AS STRING) AS value",
        f"{message} AS message",
    )


def find_missing_values(
    feed: DataFrame, dimensions: Iterable[DimensionMembers]
) -> DataFrame:
    """Return a violation per null fact column and per label missing from a new key's first row."""
    cases = ((f"{column} IS NULL", f"'{column}' AS name") for column in FACT_COLUMNS)
    nulls = feed.filter(f"NOT {IS_COMPLETE}").selectExpr(
        "ordinal", "batch_id", explode_violations(*cases)
    )
    violations = [
        _build_violations(nulls, "null_value", "name", "NULL", missing_message("name"))
    ]
    for members in dimensions:
        dimension = members.dimension
        column, message = f"'{dimension.label}'", missing_label_message(
            dimension, dimension.key
        )
        violations.append(
            _build_violations(members.unnamed(), "null_value", column, "NULL", message)
        )
    return union_all(violations)


def find_invalid_genders(feed: DataFrame) -> DataFrame:
    """Return rows whose gender is non-null and not exactly M or F."""
    return feed.filter(f"NOT {KNOWN_GENDER}").select("ordinal", "batch_id", "gender")


def find_all_violations(feed: DataFrame, star: StarSchema) -> DataFrame:
    """Return every violation with its ordinal, batch_id, rule, column_name, value and message."""
    dimensions = DimensionMembers.of_both(feed, star)
    duplicates = duplicate_keys(feed, star)
    key_expr = FACT_KEY_TEXT
    violations = [
        find_missing_values(feed, dimensions),
        _build_violations(
            find_invalid_genders(feed), "gender", "'gender'", "gender", GENDER_MESSAGE
        ),
        _build_violations(
            duplicates,
            "duplicate_key",
            "'fact_key'",
            key_expr,
            duplicate_key_message(key_expr),
        ),
    ]
    for members in dimensions:
        label = members.dimension.label
        duplicate_message = duplicate_label_message(
            members.dimension, label, "owner_key"
        )
        violations += [
            _build_violations(
                members.conflicts(feed),
                "label_conflict",
                f"'{label}'",
                label,
                "message",
            ),
            _build_violations(
                members.taken(), "label_taken", f"'{label}'", label, duplicate_message
            ),
        ]
    return union_all(violations)


def summarize(feed: DataFrame, violations: DataFrame) -> DataFrame:
    """Count each batch's total rows and those violating each rule or any rule (``bad_rows``)."""
    flag_exprs = (
        f"bool_or(rule = '{rule}') AS {column}" for rule, column in RULE_COLUMNS.items()
    )
    count_exprs = (
        f"count_if({column}) AS {column}" for column in RULE_COLUMNS.values()
    )
    invalid_rows = aggregate(violations, ["batch_id", "ordinal"], *flag_exprs)
    invalid_counts = aggregate(
        invalid_rows, ["batch_id"], *count_exprs, "count(*) AS bad_rows"
    )
    row_counts = aggregate(feed, ["batch_id"], "count(*) AS row_count")
    return row_counts.join(invalid_counts, "batch_id", "left").fillna(0)
