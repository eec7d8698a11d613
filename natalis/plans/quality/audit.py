"""Audit the stored tables for constraint violations.

Constraints are enforced by the load jobs, not by Parquet, so tables that were copied in or written
by other tools should be audited before they are used for reporting.
"""

from pyspark.sql import DataFrame

from natalis.functions.calendar import is_leap_year
from natalis.functions.rules import KNOWN_GENDER, all_present
from natalis.operators.grouping import aggregate, union_all
from natalis.schema import FACTS, UNIQUE_KEYS, YEARS, Table
from natalis.sources.scratch import materialize
from natalis.star import StarSchema

_ROW_RULES = {
    YEARS: {"leap flag": f"leap = ({is_leap_year('year')})"},
    FACTS: {"gender": KNOWN_GENDER},
}


def audit(star: StarSchema) -> DataFrame:
    """Count the violating rows (``violations``) for each ``table_name`` and ``rule``.

    For a duplicated unique key, all rows but one are counted. The fact table is scanned twice.
    """
    summary = _fact_summary(star.facts)
    counts = [_unpivot_violation_counts(FACTS, summary.filter("by_level"))]
    counts += [
        _unpivot_violation_counts(table, df.selectExpr(_violation_counts_expr(table)))
        for table, df in star.tables.items()
        if table is not FACTS
    ]
    for table, key in UNIQUE_KEYS:
        duplicate_counts = aggregate(
            star.tables[table].dropna(subset=key), key, "count(*) - 1 AS n"
        )
        counts.append(
            _sum_violations(duplicate_counts, table, f"unique ({', '.join(key)})")
        )
    for key, parent in star.parents.items():
        key_counts = aggregate(summary.dropna(subset=key), [key], "sum(n) AS n")
        counts.append(
            _sum_violations(
                key_counts.join(parent, key, "left_anti"), FACTS, f"parent ({key})"
            )
        )
    return union_all(counts)


def _get_row_rules(table: Table) -> dict[str, str]:
    return {"not null": all_present(table.columns)} | _ROW_RULES.get(table, {})


def _violation_counts_expr(table: Table) -> str:
    """Build an aggregate expression that counts violations of each of the table's row rules."""
    count_exprs = (
        f"count_if(NOT ({predicate}))" for predicate in _get_row_rules(table).values()
    )
    return f"array({', '.join(count_exprs)}) AS broken"


def _fact_summary(facts: DataFrame) -> DataFrame:
    """Count facts and violations by education (``by_level``) and by state and year in one scan."""
    group_keys = [
        "by_level",
        "IF(by_level, NULL, state_abbreviation) AS state_abbreviation",
        "IF(by_level, NULL, year) AS year",
        "IF(by_level, education_level_code, NULL) AS education_level_code",
    ]
    exploded = facts.selectExpr("*", "explode(array(true, false)) AS by_level")
    return materialize(
        aggregate(exploded, group_keys, "count(*) AS n", _violation_counts_expr(FACTS))
    )


def _unpivot_violation_counts(table: Table, counts: DataFrame) -> DataFrame:
    entries = (
        f"'{rule}', coalesce(sum(broken[{i}]), 0)"
        for i, rule in enumerate(_get_row_rules(table))
    )
    return counts.selectExpr(f"map({', '.join(entries)}) AS counts").selectExpr(
        f"'{table.name}' AS table_name", "explode(counts) AS (rule, violations)"
    )


def _sum_violations(counts: DataFrame, table: Table, rule: str) -> DataFrame:
    return counts.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{rule}' AS rule",
        "coalesce(sum(n), 0) AS violations",
    )
