"""Migrate legacy tables that were stored without constraints into a validated warehouse.

Rows go through the checks ``null_value``, ``gender``, ``too_long``, ``duplicate_key``,
``duplicate_label`` and ``no_parent`` in order, and each check sees only the rows that passed the
previous ones. Deduplication by key or label keeps the earliest written row. The only values ever
modified are incorrect leap flags.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from natalis.functions.calendar import is_leap_year
from natalis.functions.conversion import TEXT_LIMITS
from natalis.functions.rules import KNOWN_GENDER, all_present
from natalis.operators.grouping import aggregate, union_all
from natalis.operators.joins import skew_join
from natalis.plans.quality.audit import audit
from natalis.plans.quality.keys import HAS_PARENTS, flag_parents
from natalis.schema import FACTS, LEVELS, STAR_TABLES, STATES, UNIQUE_KEYS, YEARS, Table
from natalis.session import run_in_parallel
from natalis.sources.scratch import materialize
from natalis.sources.warehouse import Warehouse
from natalis.star import StarSchema

# One quarantine table per source table, holding the unmodified rejected rows and the reason.
QUARANTINES = {
    table: Table(
        f"quarantined_{table.name}",
        {"row_id": "bigint"} | table.columns | {"reason": "string"},
    )
    for table in STAR_TABLES
}


class ConstraintViolationError(RuntimeError):
    """Raised when the written tables violate a constraint."""


def migrate_legacy_tables(legacy: StarSchema, root: str) -> DataFrame:
    """Write the valid rows of ``legacy`` to a new warehouse at ``root`` and the rest to
    ``QUARANTINES``, then audit it. Return each row's ``table_name``, ``row_id`` and ``outcome``.
    """
    spark = legacy.facts.sparkSession
    dimensions = (STATES, YEARS, LEVELS)
    results = run_in_parallel(
        spark, lambda table: materialize(_validate_table(legacy, table)), dimensions
    )
    validated = dict(zip(dimensions, results))
    parents = StarSchema(*(df.filter("reason IS NULL") for df in results), legacy.facts)
    facts = flag_parents(materialize(_validate_table(legacy, FACTS)), parents, "row_id")
    validated[FACTS] = _flag_failing_rows(facts, f"NOT {HAS_PARENTS}", "no_parent")

    accepted = {table: df.filter("reason IS NULL") for table, df in validated.items()}
    accepted[YEARS] = accepted[YEARS].withColumn("leap", expr(is_leap_year("year")))
    rejected = {
        QUARANTINES[table]: df.dropna(subset="reason")
        for table, df in validated.items()
    }
    warehouse = Warehouse.create(spark, root)
    warehouse.snapshot().append(accepted | rejected)
    if violations := audit(warehouse.star()).filter("violations > 0").collect():
        raise ConstraintViolationError(
            f"The tables at {root} break constraints: {violations}"
        )

    accepted_outcomes = {
        YEARS: f"IF(leap <=> ({is_leap_year('year')}), 'kept', 'corrected')"
    }
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            "row_id",
            f"coalesce(reason, {accepted_outcomes.get(table, repr('kept'))}) AS outcome",
        )
        for table, df in validated.items()
    )


def _validate_table(legacy: StarSchema, table: Table) -> DataFrame:
    """Run the single-table checks and add a rejection ``reason``, null for rows that pass."""
    required_present = all_present(name for name in table.columns if name != "leap")
    df = legacy.tables[table].selectExpr(
        "*", f"IF({required_present}, NULL, 'null_value') AS reason"
    )
    if table is FACTS:
        df = _flag_failing_rows(df, f"NOT {KNOWN_GENDER}", "gender")
    for name in table.columns:
        if name in TEXT_LIMITS:
            df = _flag_failing_rows(
                df, f"length({name}) > {TEXT_LIMITS[name]}", "too_long"
            )

    unique_keys = (key for key_table, key in UNIQUE_KEYS if key_table is table)
    for key, reason in zip(unique_keys, ("duplicate_key", "duplicate_label")):
        valid_rows = df.filter("reason IS NULL")
        key_counts = aggregate(valid_rows, key, "min(row_id) AS first", "count(*) AS n")
        duplicates = materialize(key_counts.filter("n > 1").drop("n"))
        df = skew_join(df, duplicates, key, "left", spread_by="row_id")
        df = _flag_failing_rows(df, "row_id > first", reason).drop("first")
    return df


def _flag_failing_rows(df: DataFrame, condition: str, reason: str) -> DataFrame:
    return df.withColumn(
        "reason", expr(f"coalesce(reason, IF({condition}, '{reason}', NULL))")
    )
