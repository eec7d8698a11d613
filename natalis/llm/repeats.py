"""Exact substring deduplication (Lee et al., 2022) using suffix sorting.

A single suffix array would be many times the size of the corpus. Only suffixes that could share
their first ``window`` bytes need to be co-located, so the array is built in independent partitions:

1. Split texts into segments of windows with the same anchor (minimizer). Windows whose anchor
   occurs only once can't be repeated, so hashes alone eliminate most of the text.
2. Count identical segments and fetch the bytes of one representative.
3. Hash-partition by anchor into partitions of a few megabytes, and sort their suffixes by
   bucket-pointer refinement. A window is repeated if its bucket holds more than one occurrence.

A skewed anchor with too many distinct segments for one partition, such as a very common line, is
split recursively using longer anchors. Eventually an anchor spans a whole window, so every
partition fits in a task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from natalis.llm.batches import small_batches
from natalis.llm.frames import (
    join_results,
    fetch_rows_by_key,
    let,
    row_key,
    checkpoint_and_cleanup,
    text_or_empty,
)
from natalis.llm.suffix_buckets import MAX_WINDOW, split_into_segments, repeated_windows
from natalis.operators.grouping import aggregate
from natalis.operators.joins import skew_join

_CONTENT_KEY = ["anchor", "digest"]


def remove_repeats(
    docs: DataFrame, window: int = 200, part_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Text is treated as UTF-8. Matches may overlap or occur within one document, but never cross
    document boundaries. All occurrences are removed, so duplicate rows end up empty unless they are
    shorter than the window. Adds ``removed``, the maximal spans with ``start`` and exclusive
    ``end``, and ``kept_bytes``, the remaining bytes, which may contain partial characters. Null is
    treated as empty.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have 1 to {MAX_WINDOW} bytes")
    data = text_or_empty().cast("binary")
    texts = docs.select(row_key().alias("key"), data.alias("data"))
    runs = _repeated_runs(texts, window, max(1, window // 6), part_bytes)
    byte_ranges = runs.withColumn("end", col("end") + window - 1)
    spans = checkpoint_and_cleanup(
        _merge_intervals(byte_ranges, ["key"]).withColumnRenamed("spans", "removed")
    )
    removed = coalesce("removed", array())
    return join_results(docs, row_key(), spans).withColumns(
        {"removed": removed, "kept_bytes": _remove_spans(data, removed)}
    )


def _repeated_runs(
    texts: DataFrame, window: int, gram_size: int, part_bytes: int
) -> DataFrame:
    """Return runs of repeated windows as (key, start, end) for texts given as (key, data)."""
    occurrences = _shared_segments(texts, window, gram_size)
    distinct_segments = aggregate(
        occurrences,
        [*_CONTENT_KEY, "windows"],
        "count(*) AS copies",
        "min(struct(key, start)) AS first",
    )
    segments_by_doc = distinct_segments.groupBy("first.key").agg(
        collect_list(struct(*_CONTENT_KEY, "copies", "first.start", "windows")).alias(
            "wanted"
        )
    )
    segment_data = fetch_rows_by_key(
        texts, checkpoint_and_cleanup(segments_by_doc)
    ).selectExpr(
        f"""inline(transform(wanted, w -> struct(w.anchor, w.digest, w.copies,
            substring(data, w.start + 1, w.windows + {window - 1}) AS data)))"""
    )
    segments = checkpoint_and_cleanup(
        segment_data.toDF(*_CONTENT_KEY, "copies", "data")
    )
    anchor_sizes = checkpoint_and_cleanup(
        aggregate(segments, ["anchor"], "sum(length(data)) AS bytes")
    )
    num_partitions = math.ceil(
        (anchor_sizes.agg(F.sum("bytes")).first()[0] or 1) / part_bytes
    )

    skewed_anchors = anchor_sizes.filter(col("bytes") > part_bytes).select("anchor")
    if gram_size == window or skewed_anchors.isEmpty():
        runs = _find_runs_by_partition(segments, num_partitions, window)
    else:
        skew_flags = checkpoint_and_cleanup(
            skewed_anchors.withColumn("crowded", lit(True))
        )
        flagged_segments = checkpoint_and_cleanup(
            skew_join(segments, skew_flags, ["anchor"], "left", spread_by="digest")
        )
        runs = _find_runs_by_partition(
            flagged_segments.filter("crowded IS NULL"), num_partitions, window
        ).union(
            _find_runs_recursively(
                flagged_segments.filter("crowded"), window, gram_size, part_bytes
            )
        )
    occurrence_spans = skew_join(
        occurrences,
        checkpoint_and_cleanup(_merge_intervals(runs, _CONTENT_KEY)),
        _CONTENT_KEY,
        spread_by="key, start",
    )
    return occurrence_spans.selectExpr(
        "key", "start", "explode(spans) AS run"
    ).selectExpr("key", "start + run.start AS start", "start + run.end AS end")


def _shared_segments(texts: DataFrame, window: int, gram_size: int) -> DataFrame:
    """Return segments whose anchor occurs more than once. Anchor and digest identify the bytes."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "data"):
            data = batch["data"].to_pylist()
            if not (strides := list(split_into_segments(data, window, gram_size))):
                continue
            rows, starts, window_counts, anchors, recurring = map(
                np.concatenate, zip(*strides)
            )
            spans = zip(
                rows.tolist(),
                starts.tolist(),
                (starts + window_counts + window - 1).tolist(),
            )
            digests = [
                xxh3_64_intdigest(data[row][start:end]) for row, start, end in spans
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "start": starts.astype(np.int32),
                    "windows": window_counts.astype(np.int32),
                    "anchor": anchors,
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "recurring": recurring,
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, windows int, anchor long, digest long, recurring boolean"
    segments = checkpoint_and_cleanup(texts.mapInArrow(segment_batches, schema))
    anchor_counts = aggregate(segments, ["anchor"], "sum(IF(recurring, 2, 1)) AS uses")
    shared_anchors = checkpoint_and_cleanup(
        anchor_counts.filter("uses > 1").select("anchor")
    )
    return checkpoint_and_cleanup(
        skew_join(
            segments.drop("recurring"),
            shared_anchors,
            ["anchor"],
            spread_by="key, start",
        )
    )


def _find_runs_by_partition(
    segments: DataFrame, num_partitions: int, window: int
) -> DataFrame:
    """Find the runs of repeated windows in each distinct segment, partitioning by anchor."""

    def find_runs(partition: pa.Table) -> pa.Table:
        copies = partition["copies"].to_numpy()
        rows, starts, window_counts = repeated_windows(
            partition["data"].to_pylist(), copies, window
        )
        runs = partition.select(_CONTENT_KEY).take(rows)
        runs = runs.append_column("start", pa.array(starts, pa.int32()))
        return runs.append_column("end", pa.array(starts + window_counts, pa.int32()))

    partitions = segments.groupBy(
        pmod(xxhash64("anchor"), lit(num_partitions)).alias("part")
    )
    return partitions.applyInArrow(
        find_runs, "anchor long, digest long, start int, end int"
    )


def _find_runs_recursively(
    segments: DataFrame, window: int, gram_size: int, part_bytes: int
) -> DataFrame:
    """Like ``_find_runs_by_partition``, but treat the segments as a corpus with longer anchors."""
    texts = segments.selectExpr(
        "struct(anchor, digest) AS key",
        "explode(array_repeat(data, IF(copies > 1, 2, 1))) AS data",
    )
    runs = _repeated_runs(texts, window, window - (window - gram_size) // 4, part_bytes)
    return runs.select("key.*", "start", "end")


def _merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's (``start``, ``end``) intervals into maximal ``spans``.

    With starts and ends sorted separately, gaps are exactly where a start follows the prior end.
    """
    agg_exprs = (
        f"sort_array(collect_list({bound})) AS {bound}s" for bound in ("start", "end")
    )
    return aggregate(intervals.distinct(), keys, *agg_exprs).selectExpr(
        *keys,
        """zip_with(filter(starts, (start, i) -> (start <= get(ends, i - 1)) IS NOT TRUE),
                    filter(ends, (end, i) -> (get(starts, i + 1) <= end) IS NOT TRUE),
                    (start, end) -> struct(start, end)) AS spans""",
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def join_remaining(raw: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(raw))
        slices = zip_with(
            starts, ends, lambda lo, hi: substring(raw, lo + 1, hi - lo).cast("string")
        )
        # Casts between binary and string preserve the bytes, even if they aren't valid UTF-8.
        return array_join(slices, "").cast("binary")

    return let(data, join_remaining)
