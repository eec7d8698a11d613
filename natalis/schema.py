"""Table definitions, column types and constants for the births data model."""

from dataclasses import dataclass

FACT_KEY = ("state_abbreviation", "year", "education_level_code", "gender")
# FACT_KEY reordered for joins: sorting is much faster with a high-cardinality leading column.
FACT_JOIN_KEY = ["education_level_code", "year", "state_abbreviation", "gender"]
MEASURES = ("births", "mother_average_age", "average_birth_weight")
FACT_COLUMNS = FACT_KEY + MEASURES
STATE_YEAR = ("year", "state_abbreviation")

# Fields of a denormalized input row, in CSV column order.
FLAT_FIELDS = (
    "state",
    "state_abbreviation",
    "year",
    "gender",
    "mother_education_level",
    "education_level_code",
    "births",
    "mother_average_age",
    "average_birth_weight",
)

# The report lists only states above this annual birth count, and omits the unknown education code.
STATE_THRESHOLD = 200_000
UNKNOWN_EDUCATION = -9

COLUMN_TYPES = {
    "state": "string",
    "state_abbreviation": "string",
    "year": "bigint",
    "leap": "boolean",
    "gender": "string",
    "mother_education_level": "string",
    "education_level_code": "bigint",
    "births": "int",
    "mother_average_age": "decimal(3,1)",
    "average_birth_weight": "decimal(5,1)",
    "ordinal": "bigint",
    "batch_id": "bigint",
    "message_id": "bigint",
    "sent_at": "timestamp_ntz",
    "file_id": "bigint",
    "line_no": "bigint",
    "line": "string",
}


def build_column_types(*names: str, **extra_columns: str) -> dict[str, str]:
    """Map ``names`` to their SQL types in ``COLUMN_TYPES``, followed by ``extra_columns``."""
    return {name: COLUMN_TYPES[name] for name in names} | extra_columns


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types and optional partition column."""

    name: str
    columns: dict[str, str]
    partition: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


STATES = Table("state_dim", build_column_types("state_abbreviation", "state"))
YEARS = Table("year_data", build_column_types("year", "leap"))
LEVELS = Table(
    "education_level",
    build_column_types("education_level_code", "mother_education_level"),
)
FACTS = Table("birth_facts", build_column_types(*FACT_COLUMNS), partition="year")
STAR_TABLES = (STATES, YEARS, LEVELS, FACTS)
# The same tables from a legacy source with no enforced constraints; ``row_id`` is insertion order.
LEGACY_TABLES = tuple(
    Table(f"legacy_{table.name}", {"row_id": "bigint"} | table.columns)
    for table in STAR_TABLES
)

FEED = Table(
    "birth_feed", build_column_types("ordinal", "batch_id", "sent_at", *FLAT_FIELDS)
)
CSV_LINES = Table("csv_lines", build_column_types("file_id", "line_no", "line"))
MESSAGES = Table(
    "direct_facts", build_column_types("message_id", "sent_at", *FACT_COLUMNS)
)


@dataclass(frozen=True)
class Dimension:
    """A dimension that requires a one-to-one mapping between keys and labels."""

    name: str
    table: Table
    key: str
    label: str
    conflict_message: str


# Conflict messages are formatted with the key, the incoming label and the existing label.
STATE = Dimension(
    name="state",
    table=STATES,
    key="state_abbreviation",
    label="state",
    conflict_message=(
        "State abbreviation %s does not match state name %s. Previous state name was %s"
    ),
)
EDUCATION = Dimension(
    name="education",
    table=LEVELS,
    key="education_level_code",
    label="mother_education_level",
    conflict_message=(
        "Education level code %s does not match education level %s. Previous education level was %s"
    ),
)
DIMENSIONS = (STATE, EDUCATION)

UNIQUE_KEYS = (
    (STATES, (STATE.key,)),
    (STATES, (STATE.label,)),
    (YEARS, ("year",)),
    (LEVELS, (EDUCATION.key,)),
    (LEVELS, (EDUCATION.label,)),
    (FACTS, FACT_KEY),
)
