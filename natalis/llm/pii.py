"""Finding personal data by bootstrapping from the contexts of well-formed identifiers.

E-mail addresses, IP addresses, card and phone numbers that pass their checks are the *seeds*. The
one or two words before or after them are *patterns*. Patterns and the identifier-like strings
beside them form a bipartite graph, which is scored in turns (as in Snowball, Agichtein and Gravano,
2000): a pattern is as good as its instances, and a new instance as good as its patterns. That finds
what no format describes, such as the customer number after "reach me at". Only built-in functions
are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    floor,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from natalis.llm.frames import (
    join_sparse_results,
    let,
    bloom_prefilter,
    row_key,
    checkpoint_and_cleanup,
    text_or_empty,
)
from natalis.operators.grouping import aggregate
from natalis.operators.joins import skew_join

# The formats, with possessive repeats and guards at their starts. That doesn't change what they
# match, but keeps the search linear and off the stack however long a run of characters is.
FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED = "identifier"
KINDS = (*FORMATS, DISCOVERED)

# What a pattern may extract: a token with a digit, "@" or "_", and any groups of digits after it.
_CANDIDATE_PATTERN = r"(?<![A-Za-z0-9._@+/-])[A-Za-z.+/-]*+[0-9@_](?:[._@+/:-]*+[A-Za-z0-9]++)*+(?:\x20[0-9]++\b)*+"
_MIN_CANDIDATE_LENGTH = 6
_CUE_WORD_PATTERN = r"\p{L}+"
_CONTEXT_CHARS = 48
_SPANS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint,confidence:double>>"
_CHUNK_CHARS = 512


@dataclass(frozen=True)
class BootstrapSettings:
    """How far trust spreads.

    A pattern counts once it has ``min_support`` trusted instances and ``min_confidence``, the mean
    confidence of all its instances. At least ``min_selectivity`` of the occurrences of its words in
    the whole corpus must be beside a candidate, which rules out phrases like "of the". Discoveries
    become evidence themselves, for at most ``iterations`` steps away from the seeds.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.1


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    bootstrap: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add ``spans``: structs of ``kind``, ``start``, ``end`` and ``confidence``, in the order of
    ``KINDS`` and then by start. Places count code points from 0, and the end is exclusive.

    Each format takes its leftmost matches that don't overlap and drops those that fail its check.
    These spans always stay, and different kinds may overlap; a discovered span overlaps no other.
    ``known`` may list further seeds in its first column. A null or empty text has no spans. An
    instance counts once per pattern, so copies of a document don't add to a pattern's support.
    """
    mentions = checkpoint_and_cleanup(_extract_mentions(docs))
    seeds = mentions.filter(col("kind") != DISCOVERED).select("instance")
    if known is not None:
        seeds = seeds.union(known.select(xxhash64(lower(known[0]))))
    trusted = _propagate_confidence(
        _build_pattern_graph(docs, mentions, bootstrap), seeds.distinct(), bootstrap
    )
    found = skew_join(mentions, trusted, ["instance"], spread_by="key, start")
    rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
    ordered = sort_array(
        collect_list(struct(rank, "kind", "start", "end", "confidence"))
    )
    spans = found.groupBy("key").agg(
        transform(ordered, lambda span: span.dropFields("rank")).alias("spans")
    )
    marked = join_sparse_results(docs, row_key(), checkpoint_and_cleanup(spans))
    return marked.withColumn("spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with a tag such as ``[EMAIL]`` for each span; spans that overlap share one tag."""
    starts = sort_array(transform(spans, lambda span: struct(span.start, span.kind)))
    # With starts and ends sorted apart, a gap lies just where a start follows the end before.
    ends = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))

    def rewrite(chunks: Column) -> Column:
        def gap_and_tag(end: Column, following: Column) -> Column:
            start = coalesce(following.start, length(text))
            tag = concat(lit("["), upper(following.kind), lit("]"))
            return when(
                start >= end, concat_ws("", _chunked_substring(chunks, end, start), tag)
            )

        return array_join(zip_with(ends, starts, gap_and_tag), "")

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return when(size(spans) == 0, text).otherwise(let(chunks, rewrite))


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """A substring of a text in chunks. ``substring`` alone would count from the start each time."""
    first, last = (floor(place / _CHUNK_CHARS).cast("int") for place in (start, end))
    near = array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return substring(
        near, (start % _CHUNK_CHARS + 1).cast("int"), (end - start).cast("int")
    )


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_digits(value)), ""), luhn_term)
    total = F.aggregate(terms, lit(0), lambda so_far, term: so_far + term)
    return when(length(_digits(value)).between(13, 19), total % 10 == 0)


_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: lit(True),
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: length(_digits(value)).between(9, 15),
    DISCOVERED: lambda value: length(value) >= _MIN_CANDIDATE_LENGTH,
}


def _cue_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_CUE_WORD_PATTERN), 0)


def _find_matches(kind: str, pattern: str) -> Column:
    """Each match in ``text`` with its surroundings, and the ``advance`` from the last one's end."""
    text = col("text")

    def described(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, place: struct(
                lit(kind).alias("kind"),
                place.alias("place"),
                value.alias("value"),
                (length(gaps[place]) + length(value)).alias("advance"),
                right(gaps[place], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[place + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def located(values: Column) -> Column:
        gaps = split(text, pattern)
        return when(size(values) > 0, let(gaps, lambda bound: described(values, bound)))

    possible = text.contains("@") if kind == "email" else lit(True)
    found = when(possible, let(regexp_extract_all(text, lit(pattern), 0), located))
    return coalesce(found, array())


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """The valid matches of the formats, and the candidates that overlap none of them."""
    texts = docs.select(row_key().alias("key"), "text").filter(
        col("text").rlike("[0-9@_]")
    )
    patterns = FORMATS | {DISCOVERED: _CANDIDATE_PATTERN}
    matches = texts.select(
        "key", inline(concat(*map(_find_matches, patterns, patterns.values())))
    )
    matches = aggregate(matches, matches.columns, "count(*) AS copies").repartition(
        "key"
    )

    value, kind = col("value"), col("kind")
    so_far = Window.partitionBy("key", "kind").orderBy("place")
    valid = (
        matches.withColumn("end", F.sum("advance").over(so_far))
        .withColumn("start", col("end") - length(value))
        .filter(
            coalesce(
                *(
                    when(kind == name, check(value))
                    for name, check in _VALIDATORS.items()
                )
            )
        )
    )
    in_text = Window.partitionBy("key")
    last_end = F.max(when(kind != DISCOVERED, col("end"))).over(
        in_text.orderBy("start")
    )
    next_start = F.min(when(kind != DISCOVERED, col("start"))).over(
        in_text.orderBy(desc("start"))
    )
    return (
        valid.withColumn(
            "overlaps", (last_end > col("start")) | (next_start < col("end"))
        )
        .filter((kind != DISCOVERED) | ~col("overlaps").eqNullSafe(True))
        .withColumn("instance", xxhash64(lower(value)))
        .select("key", "kind", "start", "end", "instance", "copies", "before", "after")
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """The edges between selective patterns, each a ``side`` and a ``cue``, and their instances."""
    worded = mentions.withColumns(
        {side: _cue_words(col(side)) for side in ("before", "after")}
    )
    slots = worded.selectExpr(
        "instance",
        "copies",
        """stack(4,
            'before', try_element_at(before, -1),
            'before', try_element_at(before, -2) || ' ' || try_element_at(before, -1),
            'after', get(after, 0),
            'after', get(after, 0) || ' ' || get(after, 1)) AS (side, words)""",
    ).filter("words IS NOT NULL")
    slots = slots.withColumn("cue", xxhash64(split("words", " ")))
    edges = checkpoint_and_cleanup(
        aggregate(slots, ["side", "cue", "instance"], "sum(copies) AS slots")
    )
    patterns = aggregate(
        edges, ["side", "cue"], "count(*) AS instances", "sum(slots) AS slots"
    )
    patterns = checkpoint_and_cleanup(
        patterns.filter(col("instances") >= bootstrap.min_support)
    )
    selective = patterns.join(
        _count_cue_occurrences(docs, patterns.select("cue")), "cue"
    ).filter(col("slots") >= bootstrap.min_selectivity * col("occurrences"))
    selective = checkpoint_and_cleanup(selective.select("side", "cue", "instances"))
    return checkpoint_and_cleanup(
        skew_join(edges.drop("slots"), selective, ["side", "cue"], spread_by="instance")
    )


def _count_cue_occurrences(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """How often words and pairs of words occur in the corpus, at least for the given cues."""
    words = docs.select(_cue_words(text_or_empty()).alias("words"))
    placed = words.select("words", posexplode_outer("words").alias("place", "word"))
    phrases = placed.selectExpr("word", "get(words, place + 1) AS next").selectExpr(
        "stack(2, xxhash64(word), IF(next IS NULL, NULL, xxhash64(word, next))) AS cue"
    )
    return aggregate(
        bloom_prefilter(phrases, cues, "cue"), ["cue"], "count(*) AS occurrences"
    )


def _propagate_confidence(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """Each trusted ``instance`` with its ``confidence``, which is 1 for seeds."""
    seeds = trusted = checkpoint_and_cleanup(seeds.withColumn("confidence", lit(1.0)))
    if edges.isEmpty():
        return seeds
    for _ in range(bootstrap.iterations):
        patterns = aggregate(
            skew_join(edges, trusted, ["instance"], spread_by="cue"),
            ["side", "cue"],
            "count(*) AS support",
            "sum(confidence) / (max(instances) + 1) AS score",
        ).filter(
            (col("support") >= bootstrap.min_support)
            & (F.round("score", 9) >= bootstrap.min_confidence)
        )
        extracted = skew_join(
            edges,
            checkpoint_and_cleanup(patterns),
            ["side", "cue"],
            spread_by="instance",
        )
        # Patterns on one side overlap, so only the two sides are independent evidence.
        found = aggregate(
            extracted,
            ["instance"],
            """round(1 - (1 - max(IF(side = 'before', score, 0)))
                       * (1 - max(IF(side = 'after', score, 0))), 9) AS confidence""",
        )
        trusted = checkpoint_and_cleanup(
            aggregate(seeds.union(found), ["instance"], "max(confidence) AS confidence")
        )
    return trusted
