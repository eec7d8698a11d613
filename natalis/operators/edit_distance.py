"""Exact similarity join for texts within Levenshtein distance 2, without a cross join.

Each known text is split into equal segments. Two edits affect at most two segments, so a matching
text has all the others unchanged. Each pair of segments defines a *gap* (the two segments) and a
*frame* (the rest of the text). The frame is the blocking key: only texts that share one are
compared.

Templated names produce skewed frames. In those, the join key also includes the gap's deletion
variants (``remnant``): the strings left after deleting up to two characters. No frame has to be
capped, and the work in a skewed frame scales with the number of texts rather than pairs.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from natalis.operators.grouping import aggregate, repartition_across_cores
from natalis.operators.joins import skew_join
from natalis.sources.scratch import materialize

SEGMENTS = 8

# A frame is skewed if its pair count exceeds this limit or its gaps' number of deletion variants.
MAX_PAIRS_PER_FRAME = 20_000

# Length changes that up to two edits can cause in the two segments of a gap.
_LENGTH_DELTAS = [
    pair for pair in product(range(-2, 3), repeat=2) if sum(map(abs, pair)) <= 2
]


def within_two_edits(texts: DataFrame, known_texts: DataFrame) -> DataFrame:
    """Return ``text``, ``known_text`` and ``distance`` for all pairs at most two edits apart.

    Both inputs must have distinct ``text`` values. An edit inserts, deletes or substitutes one code
    point. Texts too long to match any known text are filtered out before splitting.
    """
    texts = texts.filter(
        length("text") <= known_texts.selectExpr("max(length(text)) + 2").scalar()
    )
    splits = materialize(
        _split_frames_and_gaps(texts, _LENGTH_DELTAS, is_known=False).unionByName(
            _split_frames_and_gaps(known_texts, [(0, 0)], is_known=True)
        )
    )
    splits = skew_join(splits, _shared_frames(splits), ["frame"], spread_by="text")
    keyed = _add_deletion_keys(splits)
    known_side = keyed.filter("is_known").selectExpr(
        "remnant", "text AS known_text", "gap AS known_gap"
    )
    # Force a sort-merge join: the optimizer underestimates the exploded rows and might broadcast.
    pairs = keyed.filter("NOT is_known").join(known_side.hint("merge"), "remnant")
    # Prefilter on gaps, which are far cheaper to compare than full texts. A pair may share many
    # frames, so materialize the deduplicated candidates to compute each distance only once.
    candidates = pairs.filter("gap IS NULL OR levenshtein(gap, known_gap, 2) >= 0")
    candidates = materialize(candidates.select("text", "known_text").distinct())
    distances = candidates.selectExpr(
        "*", "levenshtein(text, known_text, 2) AS distance"
    )
    return distances.filter("distance >= 0")


def _shared_frames(splits: DataFrame) -> DataFrame:
    """Return the frames present on both sides of the join, flagging skewed ones as ``crowded``."""
    frame_stats = aggregate(
        splits,
        ["frame"],
        "1D * count_if(is_known) * count_if(NOT is_known) AS pairs",
        "sum(length(gap) * (length(gap) + 1D) / 2 + 1) AS remnants",
    )
    is_skewed = f"pairs > least(remnants, {MAX_PAIRS_PER_FRAME}) AS crowded"
    return materialize(frame_stats.filter("pairs > 0").selectExpr("frame", is_skewed))


def _inline_pairs(pairs, first_col: str, second_col: str) -> str:
    values = ", ".join(f"struct({a}, {b})" for a, b in pairs)
    return f"inline(array({values})) AS ({first_col}, {second_col})"


def _split_frames_and_gaps(
    texts: DataFrame, length_deltas: list[tuple[int, int]], is_known: bool
) -> DataFrame:
    """Generate each text's frames and gaps, aligned to the segments of a potential known match."""
    bounds = (
        repartition_across_cores(texts, "text")
        .selectExpr("text", _inline_pairs(length_deltas, "stretch_1", "stretch_2"))
        .selectExpr("*", "length(text) - stretch_1 - stretch_2 AS size")
        .selectExpr(
            "*",
            _inline_pairs(combinations(range(SEGMENTS), 2), "segment_1", "segment_2"),
        )
        .selectExpr(
            "*",
            f"segment_1 * size DIV {SEGMENTS} AS start_1",
            f"(segment_1 + 1) * size DIV {SEGMENTS} + stretch_1 AS end_1",
            f"segment_2 * size DIV {SEGMENTS} + stretch_1 AS start_2",
            f"(segment_2 + 1) * size DIV {SEGMENTS} + stretch_1 + stretch_2 AS end_2",
        )
        .filter("size >= 0 AND start_1 <= end_1 AND start_2 <= end_2")
    )

    def substr_expr(start: str, end: str) -> str:
        return f"substr(text, {start} + 1, {end} - {start})"

    frame_parts = f"{substr_expr('0', 'start_1')}, {substr_expr('end_1', 'start_2')}, substr(text, end_2 + 1)"
    return bounds.selectExpr(
        f"{is_known} AS is_known",
        "text",
        f"xxhash64(size, segment_1, segment_2, {frame_parts}) AS frame",
        f"concat({substr_expr('start_1', 'end_1')}, {substr_expr('start_2', 'end_2')}) AS gap",
    )


def _add_deletion_keys(splits: DataFrame) -> DataFrame:
    """Add the join key: a hash of the frame and, in skewed frames, of each gap deletion variant.

    In skewed frames the variants replace the gap, which is set to null. Each variant deletes two
    positions from the gap; a position past the end deletes nothing.
    """
    variant_expr = "concat(substr(part, 1, i - 1), substr(part, i + 1, j - i - 1), substr(part, j + 1))"
    return (
        repartition_across_cores(splits, "frame", "text")
        .selectExpr("*", "IF(crowded, gap, '') AS part")
        .selectExpr("*", "explode(sequence(1, length(part) + 1)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, length(part) + 2)) AS j")
        .selectExpr(
            "is_known",
            "text",
            "IF(crowded, NULL, gap) AS gap",
            f"xxhash64(frame, {variant_expr}) AS remnant",
        )
    )
