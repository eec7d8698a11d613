"""Naive reference loader that processes one character, one row and one batch at a time."""

import re
from calendar import isleap
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from operator import itemgetter

from natalis.schema import FACTS, LEVELS, STATES, YEARS, Table


def split_line(line: str | None) -> list[str | None] | None:
    """Split a CSV line into nine fields, or return ``None`` if it is malformed."""
    fields, in_quotes, prev_char = [None], False, ""
    for char in line or "":
        if char == '"':
            in_quotes = not in_quotes
            fields[-1] = (fields[-1] or "") + (
                '"' if in_quotes and prev_char == '"' else ""
            )
        elif char == "," and not in_quotes:
            fields.append(None)
        else:
            fields[-1] = (fields[-1] or "") + char
        prev_char = char
    return None if in_quotes or len(fields) != 9 else fields


def _text_converter(max_length: int):
    def convert(text: str) -> str:
        if text[max_length:].strip(" "):
            raise ValueError("too_long")
        return text[:max_length]

    return convert


def _parse_integer(text: str) -> int:
    if not re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")):
        raise ValueError("not_a_number")
    if not -(2**31) <= int(text) < 2**31:
        raise ValueError("out_of_range")
    return int(text)


def _decimal_converter(upper_bound: int):
    def convert(text: str) -> Decimal:
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?|[0-9]*\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
        ):
            raise ValueError("not_a_number")
        if Decimal(text).copy_abs() >= upper_bound - Decimal("0.05"):
            raise ValueError("out_of_range")
        return Decimal(text).quantize(Decimal("0.1"), ROUND_HALF_UP)

    return convert


_CONVERTERS = (
    _text_converter(50),
    _text_converter(2),
    _parse_integer,
    _text_converter(1),
    _text_converter(255),
    _parse_integer,
    _parse_integer,
)
CONVERTERS = (*_CONVERTERS, _decimal_converter(100), _decimal_converter(10_000))


def convert_line(line: str | None) -> tuple | None:
    """Parse a CSV line into nine typed values, or return ``None`` if parsing fails."""
    fields = split_line(line)
    try:
        return fields and tuple(
            None if text is None else convert(text)
            for convert, text in zip(CONVERTERS, fields)
        )
    except ValueError:
        return None


@dataclass
class Database:
    """In-memory star schema. ``log`` maps each batch to (first bad ordinal, failed check, counts of
    facts, states, years and levels added); ``origins`` maps added fact keys to (batch, ordinal).
    """

    states: dict
    years: dict
    levels: dict
    facts: dict
    origins: dict = field(default_factory=dict)
    log: dict = field(default_factory=dict)

    @classmethod
    def holding(cls, tables: dict[Table, list[tuple]]) -> "Database":
        facts = {row[:4]: row[4:] for row in tables.get(FACTS, [])}
        return cls(
            *(dict(tables.get(table, [])) for table in (STATES, YEARS, LEVELS)), facts
        )

    def tables(self) -> dict[Table, list[tuple]]:
        return {
            STATES: list(self.states.items()),
            YEARS: list(self.years.items()),
            LEVELS: list(self.levels.items()),
            FACTS: [key + measures for key, measures in self.facts.items()],
        }

    def load_feed(self, feed: list[tuple]) -> "Database":
        for batch_id, rows in groupby(
            sorted(feed, key=itemgetter(1, 0)), itemgetter(1)
        ):
            self._load(batch_id, [(row[0], row[3:]) for row in rows])
        return self

    def load_lines(self, lines: list[tuple]) -> "Database":
        for file_id, rows in groupby(
            sorted(lines, key=itemgetter(0, 1)), itemgetter(0)
        ):
            self._load(
                file_id,
                [
                    (line_no, convert_line(line))
                    for _, line_no, line in rows
                    if line_no != 1
                ],
            )
        return self

    def _load(self, batch_id: int, rows: list[tuple]) -> None:
        tables = (self.facts, self.states, self.years, self.levels, self.origins)
        initial_sizes = [len(table) for table in tables]
        for ordinal, row in rows:
            if failed_check := self._insert(row, (batch_id, ordinal)):
                for table, size in zip(tables, initial_sizes):
                    while len(table) > size:
                        table.popitem()
                self.log[batch_id] = (ordinal, failed_check, 0, 0, 0, 0)
                return
        added_counts = [
            len(table) - size for table, size in zip(tables[:4], initial_sizes)
        ]
        self.log[batch_id] = (None, None, *added_counts)

    def _insert(self, row: tuple | None, origin: tuple) -> str | None:
        if row is None:
            return "conversion"
        state_name, state_code, year, gender, level_label, level_code, *measures = row
        key = (state_code, year, level_code, gender)
        if gender not in ("M", "F", None):
            return "gender"
        if not _try_add_member(self.states, state_code, state_name):
            return "state"
        if year is None:
            return "year"
        if not _try_add_member(self.levels, level_code, level_label):
            return "education"
        if gender is None or None in measures:
            return "null_value"
        if key in self.facts:
            return "duplicate_key"
        self.years.setdefault(year, isleap(year))
        self.facts[key], self.origins[key] = tuple(measures), origin
        return None


def _try_add_member(dimension: dict, key: object, label: str | None) -> bool:
    if key in dimension:
        return label in (None, dimension[key])
    if key is None or label is None or label in dimension.values():
        return False
    dimension[key] = label
    return True
