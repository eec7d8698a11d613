"""Mix sources by target weight so that every output shard is an unbiased sample of the whole mix.

1. Assign each source a target word count and hash its documents into blocks.
2. Compute each source's *quota*: the exact number of blocks, across consecutive epochs, needed to
   reach its target. An epoch is one permutation of the source's blocks.
3. Recursively bisect the shards, splitting the quotas between the halves with a multivariate
   hypergeometric draw. This is equivalent to shuffling all blocks globally before sharding.
4. Give each shard its own range of every source's permuted blocks and shuffle them locally.

Steps 1 to 3 only use document sizes. A document's position is derived from its hash, so its text
is only shuffled to route it to its shard.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from natalis.llm.frames import (
    row_key,
    checkpoint_and_cleanup,
    text_or_empty,
    split_words,
)
from natalis.operators.grouping import aggregate

MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler needs a population under a billion; block size grows to fit.
_MAX_BLOCKS = 500_000_000
_SEARCH_BUCKETS = 4096

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The mix has ``volume`` times the corpus word count, and each document appears at most
    ``max_epochs`` times. ``block_words`` and ``shard_words`` are approximate block and shard sizes.

    The document at which a source reaches its target is truncated. With ``whole_documents`` it is
    instead kept whole or dropped, whichever is closer to the target.
    """

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 4096
    shard_words: int = 1_000_000
    whole_documents: bool = False
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """Result of ``mix_sources``.

    ``rows`` has one row for each time a document is sampled, ordered within its shard. Each row has
    the document's columns plus a ``draw`` struct with its ``shard``, ``epoch`` and ``words``.
    """

    rows: DataFrame
    sizes: DataFrame

    def per_document(self) -> DataFrame:
        """Summarize each input row: ``doc_id``, ``size``, its source's ``source_size`` and
        ``target``, the number of words sampled (``taken``) and the destination ``shards``.
        """
        draws = aggregate(
            self.rows.select("draw.*").distinct(),
            ["source_no", "key"],
            "sum(words) AS taken",
            "sort_array(collect_list(shard)) AS shards",
        )
        return self.sizes.join(draws, ["source_no", "key"], "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "coalesce(shards, array()) AS shards",
        )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> MixResult:
    """Mix documents by ``source``. The result is deterministic for the same rows and seed.

    ``weights`` is either a mapping from source to weight (default 0) or a function that computes
    the weights from the list of sources, sorted by code point. Null counts as a source and sorts
    last. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.

    Documents with no words are never sampled. Duplicate rows are all counted and treated
    identically; if they fall on the cutoff, they split the remaining word budget.
    """
    spark = docs.sparkSession
    metadata_cols = [
        row_key().alias("key"),
        col("source").cast("string").alias("source"),
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
    ]
    sizes = checkpoint_and_cleanup(docs.select(*metadata_cols))
    source_plans = _plan_sources(sizes, weights, settings)
    sizes = _assign_blocks(sizes, source_plans, settings.seed)
    cutoffs = checkpoint_and_cleanup(_find_source_cutoffs(sizes))
    quotas = dict(cutoffs.select("source_no", "quota").collect())
    total_words = source_plans.agg(F.sum("target")).first()[0] or 0
    num_shards = max(1, math.ceil(total_words / settings.shard_words))
    shard_ranges = checkpoint_and_cleanup(
        _build_shard_ranges(spark, quotas, num_shards, settings.seed)
    )

    with_blocks = _assign_blocks(
        docs.select(struct("*").alias("doc"), *metadata_cols),
        source_plans,
        settings.seed,
    )
    draws = _explode_epochs(with_blocks.join(broadcast(cutoffs), "source_no"), settings)
    sharded = (
        draws.withColumn("zone", expr(f"position DIV ceil(quota / {num_shards})"))
        .join(shard_ranges, ["source_no", "zone"])
        .filter("position >= first AND position < first + blocks_taken")
    )
    if not settings.whole_documents:
        text = col("doc.text")
        truncated = when(col("words") < col("size"), _first_words(text, col("words")))
        sharded = sharded.withColumn(
            "doc", col("doc").withField("text", coalesce(truncated, text))
        )
    shuffled = sharded.repartition("shard").sortWithinPartitions(
        "shard", xxhash64("lot", "epoch"), "key"
    )
    doc_cols = (
        col("doc")[name].alias(name) for name in docs.columns if name.lower() != "draw"
    )
    draw = struct("shard", "epoch", "words", "source_no", "key").alias("draw")
    return MixResult(shuffled.select(*doc_cols, draw), sizes)


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``volume`` times the total word count across sources by weight.

    Each target is capped at ``max_epochs`` times the source's size. The excess is redistributed by
    weight among any sources still below their cap.
    """
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights can't be negative")
    targets = [Fraction(0)] * len(sizes)
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: sizes[i] / nonzero_weights[i]):
        share = remaining_words * nonzero_weights[i] / remaining_weight
        targets[i] = min(share, Fraction(max_epochs * sizes[i]))
        remaining_words -= targets[i]
        remaining_weight -= nonzero_weights[i]
    return targets


def split_quotas(
    quotas: np.ndarray, num_shards: int, shard_ids: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in ``shard_ids`` with its start position and block count for every source.

    Each tree node has its own seeded random stream, so tasks that compute different shards get
    consistent results without coordinating. Total block counts per shard differ by at most one.
    """
    total = int(quotas.sum())
    stack = [(0, num_shards, np.zeros_like(quotas), quotas)]
    while stack:
        low, high, starts, counts = stack.pop()
        if high <= shard_ids.start or low >= shard_ids.stop:
            continue
        if high - low == 1:
            yield low, starts, counts
            continue
        mid = (low + high) // 2
        left_size = total * mid // num_shards - total * low // num_shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            counts, left_size
        )
        stack += [(mid, high, starts + left, counts - left), (low, mid, starts, left)]


def _plan_sources(
    sizes: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Build each source's sampling plan: its target, its last epoch and that epoch's word budget
    (``due``), and a permutation ``(stride * block + shift) mod blocks`` for each epoch.
    """
    totals = dict(
        aggregate(sizes, ["source"], "sum(size)").limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing")
    names = sorted(totals, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    source_sizes = [totals[name] for name in names]
    targets = capped_targets(
        source_sizes, source_weights, settings.volume, settings.max_epochs
    )
    block_words = max(
        settings.block_words, settings.max_epochs * sum(source_sizes) / _MAX_BLOCKS
    )
    rng = np.random.default_rng(settings.seed)

    def sample_permutation(num_blocks: int) -> tuple[int, int]:
        stride, shift = rng.integers(num_blocks, size=2).tolist()
        while math.gcd(stride, num_blocks) != 1:
            stride += 1
        return stride, shift

    rows = []
    for source_no, (name, size, target) in enumerate(zip(names, source_sizes, targets)):
        num_blocks = max(1, math.ceil(size / block_words))
        last_epoch = max(0, round(target) - 1) // max(size, 1)
        word_budget = round(target) - last_epoch * size
        permutations = [sample_permutation(num_blocks) for _ in range(last_epoch + 1)]
        rows.append(
            (
                name,
                source_no,
                size,
                float(target),
                num_blocks,
                last_epoch,
                word_budget,
                permutations,
            )
        )
    return sizes.sparkSession.createDataFrame(
        rows,
        "name string, source_no int, source_size long, target double, blocks long, "
        "last_epoch int, due long, orders array<struct<stride:long,shift:long>>",
    )


def _assign_blocks(df: DataFrame, source_plans: DataFrame, seed: int) -> DataFrame:
    """Add the source's plan, a seeded key hash (``lot``) and the block's per-epoch ``ranks``."""
    with_plan = df.join(broadcast(source_plans), col("source").eqNullSafe(col("name")))
    ranks_expr = (
        "transform(orders, o -> (o.stride * pmod(lot, blocks) + o.shift) % blocks)"
    )
    return with_plan.withColumn("lot", xxhash64(lit(seed), "key")).withColumn(
        "ranks", expr(ranks_expr)
    )


def _find_source_cutoffs(sizes: DataFrame) -> DataFrame:
    """Find where each source reaches its target in its last epoch, and derive its block ``quota``.

    Per-bucket totals first locate the range of blocks containing the cutoff, so only that range
    needs to be sorted.
    """

    def filter_to_cutoff(df: DataFrame, *order_cols: str) -> DataFrame:
        words_before = (
            F.sum("words").over(Window.partitionBy("source_no").orderBy(*order_cols))
            - df.words
        )
        return df.withColumn("due", df.due - words_before).filter(
            "due > 0 AND due <= words"
        )

    ranked = sizes.withColumn("rank", expr("ranks[last_epoch]")).withColumn(
        "part", expr(f"rank * {_SEARCH_BUCKETS} DIV blocks")
    )
    bucket_totals = aggregate(
        ranked, ["source_no", "due", "part"], "sum(size) AS words"
    )
    cutoff_buckets = broadcast(filter_to_cutoff(bucket_totals, "part").drop("words"))
    doc_totals = aggregate(
        ranked.drop("due").join(cutoff_buckets, ["source_no", "part"]),
        ["source_no", "due", "rank", "lot"],
        "sum(size) AS words",
        "count(*) AS copies",
        "max(last_epoch * blocks + rank + 1) AS quota",
    )
    return filter_to_cutoff(doc_totals, "rank", "lot").selectExpr(
        "source_no", "quota", "lot AS last_lot", "due DIV copies AS last_words"
    )


def _explode_epochs(df: DataFrame, settings: MixSettings) -> DataFrame:
    """Explode each document into one row per epoch that samples it, with the number of ``words``
    sampled and its ``position`` within the source's quota."""
    cutoff_expr = (
        "IF(2 * last_words >= size, size, 0)"
        if settings.whole_documents
        else "last_words"
    )
    words_expr = f"""CASE WHEN position < quota - 1 OR position = quota - 1 AND lot < last_lot THEN size
                     WHEN position = quota - 1 AND lot = last_lot THEN {cutoff_expr} END"""
    return (
        df.select("*", posexplode("ranks").alias("epoch", "rank"))
        .withColumn("position", expr("epoch * blocks + rank"))
        .withColumn("words", expr(words_expr))
        .filter("words > 0")
    )


def _build_shard_ranges(
    spark: SparkSession, quotas: dict[int, int], num_shards: int, seed: int
) -> DataFrame:
    """Compute the range of block positions that each shard takes from each source.

    Each range is emitted once per ``zone`` of positions it overlaps. This turns the lookup of a
    position's shard into an equi-join, with about two rows per source and shard.
    """
    source_ids = np.array(sorted(quotas), np.int32)
    source_quotas = np.array([quotas[source_no] for source_no in source_ids], np.int64)

    def generate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, starts, counts in split_quotas(
                source_quotas, num_shards, shard_ids, seed
            ):
                columns = [
                    np.full(len(source_quotas), shard),
                    source_ids,
                    source_quotas,
                    starts,
                    counts,
                ]
                yield pa.record_batch(
                    columns, ["shard", "source_no", "quota", "first", "taken"]
                )

    schema = "shard long, source_no int, quota long, first long, taken long"
    ranges = (
        spark.range(num_shards if quotas else 0)
        .mapInArrow(generate_ranges, schema)
        .filter("taken > 0")
    )
    zone_width = f"ceil(quota / {num_shards})"
    zone_expr = f"explode(sequence(first DIV {zone_width}, (first + taken - 1) DIV {zone_width})) AS zone"
    return ranges.selectExpr(
        "source_no", "shard", "first", "taken AS blocks_taken", zone_expr
    )


def _first_words(text: Column, num_words: Column) -> Column:
    words_with_spaces = regexp_extract_all(
        text, lit(r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"), 0
    )
    return array_join(F.slice(words_with_spaces, 1, num_words.cast("int")), "")
