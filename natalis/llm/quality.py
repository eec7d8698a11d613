"""Quality rules: signals within each text, and lines that repeat across the documents of a host.

Menus, footers and licence notes are lines that many documents of one host share. They are found by
counting line hashes and cut out; a document that was little else is rejected. Only built-in
functions are used, and only hashes are shuffled for the counting.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from natalis.llm.frames import (
    WORD_PATTERN,
    join_sparse_results,
    fetch_rows_by_key,
    let,
    row_key,
    checkpoint_and_cleanup,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from natalis.operators.grouping import aggregate
from natalis.operators.joins import skew_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
SHINGLE_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep.

    A text needs ``min_words``, of which at most ``max_repeat_percent`` may lie in repeated windows
    of ``window`` words. A line is boilerplate if it stands in more than ``max_line_documents`` of
    its host's documents, however many the host has. Very short lines recur by chance, so a run of
    such lines needs ``min_run_words`` in all. A document is depleted if less than
    ``min_kept_share`` of its words are left without them. Texts are near copies if the Jaccard
    similarity of their shingles reaches ``near_copy_similarity``.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 10
    min_run_words: int = 3
    min_kept_share: float = 0.5
    near_copy_similarity: float = 0.8


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``text_signals``, and

    - ``base_failed``: the text is too short or too repetitive;
    - ``n_removed_lines``, ``n_removed_words`` and ``clean_text``, the text without boilerplate;
    - ``kept``: it neither failed nor is depleted.

    Lines compare without regard to case, spacing and the values of numbers; blank ones always stay.
    Equal texts count as one document, so copies don't turn each other into boilerplate, and so do
    near copies of a text that would deplete each other. The documents without a host form one host.
    A null or empty text has no words and fails.
    """
    removed = _find_boilerplate(docs, host, rules)
    signals = text_signals(text_or_empty(), rules.window)
    judged = join_sparse_results(
        docs, row_key(host), removed, lambda some: with_struct_fields(some, signals)
    )
    n_words = col("n_words")
    lines = coalesce("removed_lines", array().cast("array<int>"))
    lost = coalesce("n_removed_words", lit(0))
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return judged.withColumns(
        {
            "base_failed": failed,
            "removed_lines": lines,
            "n_removed_lines": size(lines).cast("long"),
            "n_removed_words": lost,
            "clean_text": _remove_lines(col("text"), lines),
            "kept": ~failed & (n_words - lost >= rules.min_kept_share * n_words),
        }
    )


def text_signals(text: Column, window: int = 8) -> Column:
    """A struct of counts for a text that isn't null.

    ``n_words`` and ``word_chars``, their code points; ``n_symbols``; ``n_dup_lines``, lines with a
    word that equal an earlier one; ``n_repeat_words``, words in a window that occurs twice or more.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def signals(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), signals)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column, window: int) -> Column:
    """Most texts are cleared by their window hashes; the others sort the windows themselves."""
    starts = sequence(lit(1), size(words) - window + 1)
    hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda codes: transform(
            starts, lambda at: xxhash64(F.slice(codes, at, window))
        ),
    )
    windows = transform(
        starts,
        lambda at: struct(
            concat_ws(" ", F.slice(words, at, window)).alias("words"), at.alias("at")
        ),
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(this: Column, place: Column) -> Column:
            before, after = (get(ordered, place + step)["words"] for step in (-1, 1))
            return (this["words"] == before) | (this["words"] == after)

        return sort_array(F.filter(ordered, has_twin)["at"])

    def covered(found: Column) -> Column:
        gains = transform(
            found, lambda at, i: least(at - get(found, i - 1), lit(window))
        )
        return F.aggregate(gains, lit(0), lambda total, gain: total + gain)

    return (
        when(size(words) <= window, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(let(let(sort_array(windows), repeated_starts), covered))
    )


def _find_boilerplate(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """Per document ``key`` that has any: the numbers of its boilerplate lines, and their words."""
    lines = checkpoint_and_cleanup(_hashed_lines(docs, host))
    uses = aggregate(lines, ["host", "line"], "count(DISTINCT content) AS documents")
    common = checkpoint_and_cleanup(
        uses.filter(col("documents") > rules.max_line_documents)
    )
    copies = _count_near_duplicates(
        docs.select(row_key(host).alias("key"), "text"), lines, common, rules
    )
    frequent = common.join(copies, ["host", "line"], "left").filter(
        expr("documents - coalesce(copies, 0)") > rules.max_line_documents
    )
    frequent = checkpoint_and_cleanup(frequent.select("host", "line"))
    hits = skew_join(lines, frequent, ["host", "line"], spread_by="key, line_no")
    runs = (
        hits.select("key", "line_no", "place", "words")
        .distinct()
        .selectExpr(
            "*", "place - row_number() OVER (PARTITION BY key ORDER BY place) AS run"
        )
        .selectExpr("*", "sum(words) OVER (PARTITION BY key, run) AS run_words")
    )
    return checkpoint_and_cleanup(
        aggregate(
            runs.filter(col("run_words") >= rules.min_run_words),
            ["key"],
            "sort_array(collect_list(line_no)) AS removed_lines",
            "sum(words) AS n_removed_words",
        )
    )


def _count_near_duplicates(
    texts: DataFrame, lines: DataFrame, common: DataFrame, rules: QualityRules
) -> DataFrame:
    """Per ``common`` line, how many of its texts are near ``copies`` of its leader.

    The texts that the common lines would deplete are compared. A line's leader is the one of them
    with the least share of other words, so the closest to what they have in common.
    """
    line = ["host", "line"]
    marked = skew_join(lines, common, line, "left", spread_by="key, line_no")
    shares = aggregate(
        marked, ["key"], "sum(IF(documents IS NULL, words, 0)) / sum(words) AS own"
    )
    depleted = checkpoint_and_cleanup(shares.filter(col("own") < rules.min_kept_share))
    members = skew_join(
        lines.join(depleted, "key"), common, line, spread_by="key, line_no"
    )
    members = checkpoint_and_cleanup(members.select(*line, "own", "key", "content"))
    leaders = checkpoint_and_cleanup(
        aggregate(members, line, "min(struct(own, key, content)) AS leader")
    )
    led = skew_join(members, leaders, line, spread_by="key").filter(
        "content != leader.content"
    )
    led = led.withColumn("leader", col("leader.key"))

    pairs = checkpoint_and_cleanup(led.select("key", "leader").distinct())
    sizes = checkpoint_and_cleanup(aggregate(pairs, ["leader"], "count(*) AS size"))
    theirs = fetch_rows_by_key(texts, sizes.selectExpr("leader AS key"))
    theirs = checkpoint_and_cleanup(
        theirs.select(col("key").alias("leader"), _shingles().alias("theirs"))
    )
    compared = skew_join(
        fetch_rows_by_key(texts, pairs),
        theirs,
        ["leader"],
        spread_by="key",
        sizes=sizes,
    )

    def similarity(ours: Column) -> Column:
        return size(array_intersect(ours, "theirs")) / size(array_union(ours, "theirs"))

    near = compared.filter(let(_shingles(), similarity) >= rules.near_copy_similarity)
    copies = led.join(
        checkpoint_and_cleanup(near.select("key", "leader")), ["key", "leader"]
    )
    return aggregate(copies, line, "count(DISTINCT content) AS copies")


def _shingles() -> Column:
    """The hashes of the runs of ``SHINGLE_WORDS`` in the ``text``; a shorter text is one run."""

    def hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
        return transform(starts, lambda at: xxhash64(F.slice(words, at, SHINGLE_WORDS)))

    return let(split_words(lower("text")), hashes)


def _hashed_lines(docs: DataFrame, host: str) -> DataFrame:
    """One row per line with a word, and its ``place`` among these. Folding case and numbers keeps
    every line and word where it is."""
    keyed = docs.select(
        row_key(host).alias("key"),
        xxhash64(host).alias("host"),
        xxhash64("text").alias("content"),
        regexp_replace(lower("text"), "[0-9]+", "0").alias("folded"),
    )
    own = ["key", "host", "content"]
    numbered = transform(
        split("folded", "\n"),
        lambda line, n: struct(n.alias("line_no"), split_words(line).alias("words")),
    )
    filled = F.filter(numbered, lambda line: size(line["words"]) > 0)
    return keyed.select(*own, posexplode(filled).alias("place", "line")).selectExpr(
        *own,
        "line.line_no",
        "place",
        "xxhash64(line.words) AS line",
        "size(line.words) AS words"
    )


def _remove_lines(text: Column, numbers: Column) -> Column:
    """Join the stretches of lines between the sorted line ``numbers``."""

    def stretches(lines: Column) -> Column:
        before = array_prepend(numbers, -1)
        after = array_append(numbers, size(lines))
        kept = zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))
        return array_join(flatten(kept), "\n")

    return when(size(numbers) == 0, text).otherwise(let(split(text, "\n"), stretches))
