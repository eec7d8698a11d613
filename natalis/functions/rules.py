"""Row-level validation rules shared by the quality checks, loads and monitors."""

from collections.abc import Iterable

from natalis.schema import FACT_COLUMNS, FACT_KEY


def all_present(columns: Iterable[str]) -> str:
    """Return a predicate that is true if all columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


# Evaluates to null for a null gender, which is reported as a missing value instead.
KNOWN_GENDER = "(gender IN ('M', 'F'))"
HAS_FACT_KEY = all_present(FACT_KEY)
IS_COMPLETE = all_present(FACT_COLUMNS)
IS_WELL_FORMED = f"({IS_COMPLETE} AND {KNOWN_GENDER})"

FACT_KEY_TEXT = f"concat_ws(', ', {', '.join(FACT_KEY)})"
GENDER_MESSAGE = "format_string('The gender %s is neither M nor F', gender)"


def missing_message(column_name: str) -> str:
    return f"concat('The row has no ', {column_name})"


def explode_violations(*checks: tuple[str, str]) -> str:
    """Return a SQL generator that emits one row per violation, so all checks run in one scan.

    Each check is a pair of a violation condition and the aliased fields of the row to emit.
    """
    structs = ", ".join(
        f"IF({condition}, struct({fields}), NULL)" for condition, fields in checks
    )
    has_violation = " OR ".join(f"({condition})" for condition, _ in checks)
    return f"inline(IF({has_violation}, array_compact(array({structs})), NULL))"
