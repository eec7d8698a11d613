"""Strict conversion of raw input strings to the column types of the flat schema.

Spark's casts are more lenient than the input format: they accept tabs around numbers and non-ASCII
digits, for example, and don't enforce string lengths. Values are therefore validated before casting.
"""

from natalis.schema import COLUMN_TYPES

# Maximum length of each text field, in code points.
TEXT_LIMITS = {
    "state": 50,
    "state_abbreviation": 2,
    "gender": 1,
    "mother_education_level": 255,
}

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_PLAIN_DECIMAL = r"^[0-9]+\.[0-9]+\z"


def convert_field(field: str, text: str) -> str:
    """Convert ``text`` to the type of ``field``, or to null if it is invalid.

    Trailing spaces beyond the length limit are truncated, integers must fit in 32 bits, and
    decimals are rounded to one place, half away from zero.
    """
    sql_type = COLUMN_TYPES[field]
    if field in TEXT_LIMITS:
        limit = TEXT_LIMITS[field]
        return f"IF(length(rtrim({text})) <= {limit}, substr({text}, 1, {limit}), NULL)"
    if not _is_decimal(field):
        return f"IF({_is_number(field, text)}, CAST(try_cast({text} AS INT) AS {sql_type}), NULL)"
    # Plain decimals take the fast path. For other formats, the cast to double only guards against
    # extreme exponents, which a decimal cast would expand in full.
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_DECIMAL}' THEN try_cast({text} AS {sql_type})
        WHEN NOT {_is_number(field, text)} THEN NULL
        WHEN abs(try_cast({text} AS DOUBLE)) < 0.01 THEN CAST(0 AS {sql_type})
        WHEN abs(try_cast({text} AS DOUBLE)) < 1e6 THEN try_cast({text} AS {sql_type})
    END"""


def conversion_error_message(field: str, text: str) -> str:
    """Return an expression for the reason that ``convert_field`` rejected ``text``."""
    if field in TEXT_LIMITS:
        return "'too_long'"
    return f"IF({_is_number(field, text)}, 'out_of_range', 'not_a_number')"


def _is_decimal(field: str) -> bool:
    return COLUMN_TYPES[field].startswith("decimal")


def _is_number(field: str, text: str) -> str:
    return f"{text} RLIKE r'{_DECIMAL if _is_decimal(field) else _INTEGER}'"
