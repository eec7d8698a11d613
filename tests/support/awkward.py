"""Generate small synthetic test tables with a high proportion of edge cases.

Keys and labels have low cardinality, so key conflicts, cross-batch dependencies and chained
overlaps are far more common than in typical data. Some existing facts have no dimension rows.
"""

from calendar import isleap
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from random import Random

from natalis.schema import (
    CSV_LINES,
    FACTS,
    FEED,
    LEGACY_TABLES,
    LEVELS,
    MESSAGES,
    STATES,
    YEARS,
    Table,
)

STORED_STATES = {
    "VL": "Velmorra",
    "vl": "velmorra",
    "QU": 'Quo"te, Upper',
    "ØS": "Østre",
    "": " ",
}
NEW_STATES = {"N1": "Newa", "N2": "Newb", "N3": "", "N ": "Newa "}
STORED_LEVELS = {
    -9: "Not recorded",
    -1: "",
    3: "Third\\",
    10: "Ａ wide",
    11: "\U0001d400 bold",
    12: "A very long qualification, " * 5,
    13: "#hash",
}
NEW_LEVELS = {code: f"Level {code}" for code in range(20, 32)}
STORED_YEARS = (1979, 1981, 1982, 1985, 2015, 2016, 2018, 2019, 2020, 2021)


def tables(seed: int, batches: int = 150) -> dict[Table, list[tuple]]:
    rng = Random(seed)
    return {
        STATES: list(STORED_STATES.items()),
        YEARS: [(year, isleap(year)) for year in (*STORED_YEARS, 1987)],
        LEVELS: list(STORED_LEVELS.items()),
        FACTS: _generate_facts(rng),
        FEED: _generate_feed(rng, batches),
        CSV_LINES: _generate_csv_lines(rng, batches),
        MESSAGES: _generate_messages(rng),
        **dict(zip(LEGACY_TABLES, _generate_legacy_tables(rng))),
    }


def _generate_measures(rng: Random) -> tuple:
    if rng.random() < 0.25:
        return 100_000, Decimal("26.5"), Decimal("3250.5")
    return (
        _maybe_edge_case(
            rng, 0.15, [0, -7, -150_000, 2**31 - 1], rng.randrange(40_000)
        ),
        Decimal(_maybe_edge_case(rng, 0.05, [999, -265, 0], rng.randrange(180, 400)))
        / 10,
        Decimal(
            _maybe_edge_case(rng, 0.05, [99_994, 32, -5], rng.randrange(29_000, 36_000))
        )
        / 10,
    )


def _maybe_edge_case(
    rng: Random, probability: float, edge_cases: list, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_timestamp(rng: Random) -> datetime | None:
    timestamp = datetime(2026, 3, 7, 23, 30) + timedelta(
        minutes=30 * rng.randrange(100)
    )
    return _maybe_edge_case(rng, 0.3, [None, datetime(2026, 3, 8, 2, 30)], timestamp)


def _generate_facts(rng: Random) -> list[tuple]:
    keys = product(
        [*STORED_STATES, "XX"], [*STORED_YEARS, 1999], [*STORED_LEVELS, 77], "MF"
    )
    return [(*key, *_generate_measures(rng)) for key in keys if rng.random() < 0.45]


def _generate_flat_row(rng: Random) -> tuple:
    states = STORED_STATES | NEW_STATES
    levels = STORED_LEVELS | NEW_LEVELS
    state = rng.choice(list(states))
    code = rng.choice(list(levels))
    row = (
        _maybe_edge_case(
            rng,
            0.12,
            [None] * 30 + [*states.values(), "Velmora", "NEWA"],
            states[state],
        ),
        state,
        _maybe_edge_case(
            rng, 0.1, STORED_YEARS, rng.choice([1900, 2000, 2022, 2023, 2024, 2400, -4])
        ),
        _maybe_edge_case(rng, 0.01, ["f", "", "U"], rng.choice("MF")),
        _maybe_edge_case(
            rng, 0.15, [None] * 50 + [*levels.values(), " THIRD"], levels[code]
        ),
        code,
        *_generate_measures(rng),
    )
    return tuple(_maybe_edge_case(rng, 0.002, [None], value) for value in row)


def _generate_batches(rng: Random, num_batches: int) -> list[list[tuple]]:
    batches = [[_generate_flat_row(rng)]]
    while len(batches) < num_batches:
        new_rows = [_generate_flat_row(rng) for _ in range(rng.randint(1, 5))]
        overlapping = new_rows + batches[-1][:1]
        replayed = rng.choice(batches)[::-1]
        batches.append(
            _maybe_edge_case(
                rng, 0.4, [overlapping] * 4 + [replayed] * 3 + [new_rows * 4], new_rows
            )
        )
    return batches


def _generate_feed(rng: Random, num_batches: int) -> list[tuple]:
    rows = [
        (
            2**40 + 1000 * batch_idx + 3 * row_idx,
            7 * batch_idx - 20,
            _generate_timestamp(rng),
            *row,
        )
        for batch_idx, batch_rows in enumerate(_generate_batches(rng, num_batches))
        for row_idx, row in enumerate(batch_rows)
    ]
    return rng.sample(rows, len(rows))


def _format_csv_field(rng: Random, value: object) -> str:
    if value is None:
        return ""
    text = str(value)
    if not isinstance(value, str):
        text = _maybe_edge_case(rng, 0.1, [f" {text}  "], text)
        numeric_edge_cases = [
            "NaN",
            "1,0",
            "+007",
            "3.2E1",
            ".55",
            "99.95",
            "2147483648",
        ]
        text = _maybe_edge_case(rng, 0.01, numeric_edge_cases, text)
    if not text or set(text) & set(',"') or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text


def _generate_csv_lines(rng: Random, num_files: int) -> list[tuple]:
    rows = [(-1, 1, "only,a,header")]
    for file_id, batch in enumerate(_generate_batches(rng, num_files)):
        rows.append((file_id, 1, rng.choice(["a,b", None, '"open'])))
        for row_number, row in enumerate(batch, 1):
            line = ",".join(_format_csv_field(rng, value) for value in row)
            malformed = [
                None,
                "",
                f"{line},",
                f'{line},"',
                line[:12],
                line.replace(",", ";"),
            ]
            rows.append(
                (file_id, 2 * row_number, _maybe_edge_case(rng, 0.02, malformed, line))
            )
    return rng.sample(rows, len(rows))


def _generate_messages(rng: Random) -> list[tuple]:
    rows = []
    for message_id in range(5, 3000, 5):
        fact = (
            rng.choice([*STORED_STATES, "XX"]),
            rng.choice([1987, 1999, 2019, 2020]),
            rng.choice([-9, 3, 10, 11, 77]),
            _maybe_edge_case(rng, 0.03, ["m", ""], rng.choice("MF")),
            *_generate_measures(rng),
        )
        row = (
            message_id,
            _generate_timestamp(rng),
            *(_maybe_edge_case(rng, 0.02, [None], value) for value in fact),
        )
        rows += [row] * _maybe_edge_case(rng, 0.1, [2, 3], 1)
    return rng.sample(rows, len(rows))


def _generate_legacy_tables(rng: Random) -> list[list[tuple]]:
    def generate_rows(num_rows: int, *pools: list) -> list[tuple]:
        return [
            (
                row_id,
                *(
                    _maybe_edge_case(rng, 0.04, [None], rng.choice(pool))
                    for pool in pools
                ),
            )
            for row_id in rng.sample(range(-50, 5000), num_rows)
        ]

    states = (
        STORED_STATES
        | NEW_STATES
        | {"VL ": "x" * 51, "\U0001d400" * 2: "\U0001d400" * 50}
    )
    levels = STORED_LEVELS | {14: "y" * 255, 15: "y" * 255 + " "}
    years = [1900, 2000, 2019, 2020, 2021, 2024]
    return [
        generate_rows(25, list(states), list(states.values())),
        generate_rows(9, years, [True, False, None]),
        generate_rows(20, list(levels), list(levels.values())),
        generate_rows(
            900,
            list(states),
            years,
            list(levels),
            [*"MFMFm", "M "],
            *zip(_generate_measures(rng)),
        ),
    ]
