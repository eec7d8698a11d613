"""Pack tokenized documents into sequences and report the optimality gap.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are hashed into
partitions of bounded size, each packed with best-fit decreasing. Dual-feasible functions (Fekete
and Schepers, 2001) give a lower bound for each partition; one that meets its bound is optimal and
final. The remaining partitions are paired, and each pair repacks its unfilled sequences together.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from natalis import session
from natalis.llm.batches import lengths_to_offsets, concat_ranges, small_batches
from natalis.llm.frames import checkpoint_and_cleanup
from natalis.llm.tokenizing import TextEncoder, read_tokenizer
from natalis.operators.grouping import aggregate, union_all

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
_PLACEMENT_SCHEMA = "piece_id long, length long, part long, sequence_id long, offset long, bound long, gap long"
_ROUNDING_STEPS = range(1, 21)

# Keep batches small: tokenization needs many times the text's size in memory. That memory is
# outside the executor heap, as are the buffers Spark uses to build batches for Python.
TEXT_BYTES = 1 << 20
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_BYTES)}


@dataclass(frozen=True)
class PackSettings:
    """Settings for sequence packing.

    Sequences hold up to ``capacity`` tokens, and ``end_id`` is the end-of-document token. Each
    partition has about ``partition_pieces`` pieces. Partitions with an optimality gap are repacked
    for at most ``exchanges`` rounds, paired with a different partition each round.
    """

    capacity: int = 2048
    end_id: int = 0
    partition_pieces: int = 16_384
    exchanges: int = 3


def pack_documents(
    docs: DataFrame, tokenizer_file: str, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into sequences.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in
    the document, ``length``, token ``ids`` as little-endian 32-bit integers, their checksum
    ``ids_crc32``, and the columns added by ``place``.

    A null or empty text yields one piece containing only the end token. Duplicate rows are packed
    once per occurrence. Other columns of ``docs`` are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(docs.sparkSession, tokenizer_file)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_broadcast.value)
        for batch in small_batches(batches, size=TEXT_BYTES):
            yield _split_into_pieces(
                batch["doc_id"], *encoder.encode(batch["text"]), settings
            )
            pa.default_memory_pool().release_unused()

    pieces = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )
    with session.settings(docs.sparkSession, _ARROW_BATCH_CONF):
        pieces = checkpoint_and_cleanup(
            pieces.withColumn("piece_id", monotonically_increasing_id())
        )
    placements = place(pieces.select("piece_id", "length"), settings)
    return pieces.join(placements.drop("length"), "piece_id").drop("piece_id")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    parts_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    return aggregate(pieces, ["sequence_id"], parts_expr).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def place(pieces: DataFrame, settings: PackSettings = PackSettings()) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with a unique ``piece_id`` and a ``length``.

    Also adds the piece's partition (``part``), a lower ``bound`` on that partition's sequence
    count, and the number of sequences it uses above the bound (``gap``).
    """
    capacity = settings.capacity
    num_partitions = max(1, math.ceil(pieces.count() / settings.partition_pieces))
    partitioned = pieces.withColumn(
        "part", pmod(xxhash64("piece_id"), lit(num_partitions))
    )

    def pack_partition(pdf: pd.DataFrame) -> pd.DataFrame:
        return _add_optimality_gap(_pack_best_fit_decreasing(pdf, capacity), capacity)

    def repack_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        return _repack_partition_pair(pdf, capacity)

    optimal_dfs = []
    current = checkpoint_and_cleanup(
        partitioned.groupBy("part").applyInPandas(pack_partition, _PLACEMENT_SCHEMA)
    )
    # Pair partitions whose ids differ in a single bit, using a different bit each round.
    for bit in range(min(settings.exchanges, (num_partitions - 1).bit_length())):
        above_bound = current.where("gap > 0")
        if above_bound.isEmpty():
            break
        optimal_dfs.append(current.where("gap = 0"))
        pairs = above_bound.groupBy(col("part").bitwiseOR(1 << bit).alias("pair"))
        current = checkpoint_and_cleanup(
            pairs.applyInPandas(repack_pair, _PLACEMENT_SCHEMA)
        )
    return union_all([*optimal_dfs, current])


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in input order, to the fullest bin with enough free space.

    Returns each item's bin id and offset in that bin. A bin's id is the index of its first item.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_idx
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms sizes so that items that fit in a bin still fit, which makes
    the transformed total a lower bound. Tries every threshold t (items below t count as zero, items
    above capacity - t as a full bin), both alone and followed by rounding to multiples of 1/k of a
    bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    scales = [(sizes, capacity)]
    for k in _ROUNDING_STEPS:
        steps, remainder = np.divmod((k + 1) * sizes, capacity)
        scales.append(
            (np.where(remainder == 0, k * sizes, steps * capacity), k * capacity)
        )
    cumulative_counts = lengths_to_offsets(counts)
    num_large = len(lengths) - cumulative_counts[capacity - thresholds + 1]
    best_bound = 0
    for scaled_sizes, scaled_capacity in scales:
        cumulative_sizes = lengths_to_offsets(counts * scaled_sizes)
        medium_total = (
            cumulative_sizes[capacity - thresholds + 1] - cumulative_sizes[thresholds]
        )
        best_bound = max(
            best_bound, int((num_large - (-medium_total // scaled_capacity)).max())
        )
    return best_bound


def _pack_best_fit_decreasing(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack with best-fit decreasing, using each sequence's first ``piece_id`` as its unique id."""
    pdf = pdf.sort_values(["length", "piece_id"], ascending=[False, True])
    bin_ids, offsets = best_fit(pdf["length"].tolist(), capacity)
    return pdf.assign(sequence_id=pdf["piece_id"].to_numpy()[bin_ids], offset=offsets)


def _add_optimality_gap(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    bound = lower_bound(pdf["length"].to_numpy(), capacity)
    return pdf.assign(bound=bound, gap=pdf["sequence_id"].nunique() - bound)


def _repack_partition_pair(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack the unfilled sequences of two partitions together, unless that needs more sequences.

    The first partition receives the fullest sequences, as many as it contributed, so it is likely
    to meet its bound. Free space accumulates in the second, where a later round can use it to
    reduce the sequence count.
    """
    first_part = pdf["part"].min()
    second_part = pdf["part"].max()
    is_unfilled = pdf.groupby("sequence_id")["length"].transform("sum") < capacity
    if first_part == second_part or not is_unfilled.any():
        return pdf
    unfilled = pdf[is_unfilled]
    repacked = _pack_best_fit_decreasing(unfilled, capacity)
    seq_lengths = repacked.groupby("sequence_id")["length"].sum()
    if len(seq_lengths) > unfilled["sequence_id"].nunique():
        return pdf
    fullest_ids = seq_lengths.nlargest(
        unfilled.loc[unfilled["part"] == first_part, "sequence_id"].nunique()
    ).index
    repacked["part"] = np.where(
        repacked["sequence_id"].isin(fullest_ids), first_part, second_part
    )
    combined = pd.concat([pdf[~is_unfilled], repacked])
    return pd.concat(
        _add_optimality_gap(part, capacity) for _, part in combined.groupby("part")
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, settings: PackSettings
) -> pa.RecordBatch:
    ids = np.insert(ids, lengths_to_offsets(token_counts)[1:], settings.end_id).astype(
        "<u4", copy=False
    )
    pieces_per_doc = token_counts // settings.capacity + 1
    doc_indices = np.repeat(np.arange(len(token_counts)), pieces_per_doc)
    piece_indices = concat_ranges(np.zeros_like(pieces_per_doc), pieces_per_doc)
    starts = piece_indices * settings.capacity
    lengths = np.minimum(token_counts[doc_indices] + 1 - starts, settings.capacity)
    blobs = [
        piece.tobytes() for piece in np.split(ids, lengths_to_offsets(lengths)[1:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids_crc32": pa.array(map(zlib.crc32, blobs), pa.int64()),
            "ids": pa.array(blobs, pa.binary()),
        }
    )
