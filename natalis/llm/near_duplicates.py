"""Grouping near-duplicate documents by the weighted Jaccard similarity of their shingles.

BagMinHash signatures are cut into bands, and texts that share a band share a bucket. Two texts are
linked only after their exact multiset overlap has been verified, and the classes are the connected
components of all such links. No bucket is capped, yet its pairs are never written out:

1. Equal texts become one node.
2. Every node is verified against the first node of each of its buckets. That settles buckets of
   two, and joins most of a large group of near copies.
3. Where the rest of a bucket still lies in several classes, tasks of bounded size compare the nodes
   outside its largest class with all others, and return just enough links to connect them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    greatest,
    least,
    md5,
    monotonically_increasing_id,
    size,
    unhex,
)

from natalis.llm.bag_minhash import Bags, band_hashes, overlaps
from natalis.llm.batches import to_list_array, flatten_list_array, small_batches
from natalis.llm.frames import (
    join_results,
    fetch_rows_by_key,
    row_key,
    checkpoint_and_cleanup,
    temp_column_name,
    text_or_empty,
)
from natalis.operators.components import connected_components
from natalis.operators.grouping import aggregate
from natalis.operators.joins import skew_join
from natalis.sources.scratch import new_scratch_path, scratch_scope, write_table

_SIGNATURE_BATCH_BYTES = 512 << 10


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Texts are near if their bags of ``shingle_words`` have a similarity of ``threshold`` or more.

    With the default bands, a pair at 0.8 shares none with a chance of 1 in 20,000, and one at 0.9
    with 1 in 5 billion. A task compares two blocks of about ``block_nodes`` or ``block_shingles``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    block_nodes: int = 1024
    block_shingles: int = 500_000

    def reached(self, shared, total_size):
        """Whether bags that share so much of their summed sizes are near; for columns or arrays."""
        return shared / (total_size - shared) >= self.threshold


def near_duplicate_classes(
    docs: DataFrame, nearness: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Add ``class_id``, the least ``doc_id`` in a document's class, and ``is_representative``.

    Words are split at ASCII white space and compared in lower case. Texts with fewer words than a
    shingle are near only if all their words agree; empty and null texts form one class. Repeated
    rows share their class and their flag. Different texts with the same id are judged apart.
    """
    return join_results(docs, row_key(), _assign_classes(docs, nearness))


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep exactly one row of each class, with the least ``doc_id``, and only its own columns."""
    key = temp_column_name()
    folder = new_scratch_path(docs.sparkSession)
    with scratch_scope():
        chosen = _assign_classes(docs, nearness).filter("is_representative")
        chosen = write_table(chosen.select(col("key").alias(key)), folder)
    once = docs.withColumn(key, row_key()).dropDuplicates([key])
    return once.join(chosen, key, "left_semi").drop(key)


def _assign_classes(docs: DataFrame, nearness: NearDuplicateSettings) -> DataFrame:
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    signed = checkpoint_and_cleanup(_compute_lsh_buckets(texts, nearness))
    nodes = aggregate(
        signed, ["digest"], "min(key) AS key", "first(buckets) AS buckets"
    )
    nodes = checkpoint_and_cleanup(
        nodes.withColumn("node", monotonically_increasing_id())
    )
    roots = _find_connected_components(nodes, texts, nearness)

    rooted = nodes.join(roots, "node", "left").selectExpr(
        "digest", "coalesce(root, node) AS root"
    )
    members = signed.select("key", "digest").distinct()
    members = checkpoint_and_cleanup(
        skew_join(members, rooted, ["digest"], spread_by="key").drop("digest")
    )
    firsts = aggregate(
        members, ["root"], "min(struct(key.doc_id IS NULL, key)).key AS first"
    )
    return skew_join(
        members, checkpoint_and_cleanup(firsts), ["root"], spread_by="key"
    ).selectExpr("key", "first.doc_id AS class_id", "key = first AS is_representative")


def _compute_lsh_buckets(
    texts: DataFrame, nearness: NearDuplicateSettings
) -> DataFrame:
    """Each row's ``key``, the ``digest`` of its text, and its ``buckets``, one for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=_SIGNATURE_BATCH_BYTES):
            bags = Bags.of_shingles(batch["text"], nearness.shingle_words)
            signatures = bags.signatures(nearness.bands * nearness.band_size)
            hashes = band_hashes(signatures, nearness.bands).ravel()
            buckets = to_list_array(hashes, np.full(len(batch), nearness.bands))
            yield batch.drop_columns("text").append_column("buckets", buckets)

    key = texts.schema["key"].dataType.simpleString()
    digested = texts.withColumn("digest", unhex(md5("text")))
    return digested.mapInArrow(sign, f"key {key}, digest binary, buckets array<long>")


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, nearness: NearDuplicateSettings
) -> DataFrame:
    """``node`` and ``root`` for every node that isn't the first of its class."""
    entries = nodes.selectExpr("node", "explode(buckets) AS bucket")
    buckets = aggregate(entries, ["bucket"], "min(node) AS pivot", "count(*) AS nodes")
    buckets = checkpoint_and_cleanup(buckets.filter("nodes > 1"))
    entries = checkpoint_and_cleanup(
        skew_join(entries, buckets, ["bucket"], spread_by="node")
    )
    candidates = nodes.join(entries.select("node").distinct(), "node").select(
        "key", "node"
    )
    bags = checkpoint_and_cleanup(
        _build_shingle_bags(
            fetch_rows_by_key(texts, checkpoint_and_cleanup(candidates)), nearness
        )
    )

    followers = entries.filter("node != pivot")
    pairs = checkpoint_and_cleanup(followers.select("node", "pivot").distinct())
    paired = skew_join(
        pairs, bags.toDF("pivot", "other", "other_size"), ["pivot"], spread_by="node"
    )
    shared = size(array_intersect("bag", "other"))
    near = nearness.reached(shared, col("size") + col("other_size"))
    roots = connected_components(
        checkpoint_and_cleanup(
            paired.join(bags, "node").filter(near).select("node", "pivot")
        )
    )

    rest = followers.filter("nodes > 2").join(
        bags.drop("bag").join(roots, "node", "left"), "node"
    )
    rest = checkpoint_and_cleanup(
        rest.selectExpr("bucket", "node", "size", "coalesce(root, node) AS root")
    )
    links = checkpoint_and_cleanup(_links_between_classes(rest, bags, nearness))
    return roots if links.isEmpty() else connected_components(roots.union(links))


def _build_shingle_bags(texts: DataFrame, nearness: NearDuplicateSettings) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            elements, sizes = Bags.of_shingles(
                batch["text"], nearness.shingle_words
            ).as_sets()
            bags = to_list_array(elements.view(np.int64), sizes)
            yield pa.record_batch({"node": batch["node"], "bag": bags, "size": sizes})

    return texts.select("node", "text").mapInArrow(
        shingle, "node long, bag array<long>, size long"
    )


def _links_between_classes(
    entries: DataFrame, bags: DataFrame, nearness: NearDuplicateSettings
) -> DataFrame:
    """Pairs of roots whose classes have near nodes in a common bucket, enough to connect them all.

    A bucket's nodes outside its largest class fill the first blocks, and that class the others. A
    tile is one of the first blocks together with itself or a later block.
    """
    classes = aggregate(
        entries, ["bucket", "root"], "count(*) AS nodes", "sum(size) AS shingles"
    )
    load = f"greatest(nodes / {nearness.block_nodes}, shingles / {nearness.block_shingles})"
    mixed = aggregate(
        classes.withColumn("load", expr(load)),
        ["bucket"],
        "count(*) AS classes",
        "max_by(root, load) AS largest",
        "ceil(max(load)) AS inner_blocks",
        "ceil(sum(load) - max(load)) AS outer_blocks",
    )
    mixed = checkpoint_and_cleanup(mixed.filter("classes > 1"))
    block = """IF(root = largest, outer_blocks + pmod(xxhash64(node), inner_blocks),
                  pmod(xxhash64(node), outer_blocks))"""
    partners = "sequence(0, outer_blocks + IF(root = largest, 0, inner_blocks) - 1)"
    tiles = (
        skew_join(entries, mixed, ["bucket"], spread_by="node")
        .join(bags.drop("size"), "node")
        .selectExpr(
            "bucket",
            "root",
            "bag",
            f"{block} AS block",
            f"explode({partners}) AS partner",
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )

    def compare(tile: pa.Table) -> pa.Table:
        elements, sizes = flatten_list_array(tile["bag"])
        roots = tile["root"].to_numpy()
        blocks = tile["block"].to_numpy()
        left, right = (blocks == tile[side][0].as_py() for side in ("low", "high"))
        shared = overlaps(elements, sizes, left, right)
        near = nearness.reached(shared, sizes[left, None] + sizes[right])
        ours, theirs = np.nonzero(near & (roots[left, None] != roots[right]))
        nodes, lowest = _to_star_edges(roots[left][ours], roots[right][theirs])
        return pa.table({"node": nodes, "root": lowest})

    grouped = tiles.groupBy("bucket", "low", "high")
    return grouped.applyInArrow(compare, "node long, root long").distinct()


def _to_star_edges(
    ours: np.ndarray, theirs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace a tile's links by one for each node, to the lowest that they connect it with."""
    nodes, ends = np.unique(np.stack([ours, theirs]), return_inverse=True)
    labels = np.arange(len(nodes))
    ends = ends.reshape(2, -1)
    while ends.size:
        np.minimum.at(labels, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        ends = labels[ends]
        ends = ends[:, ends[0] != ends[1]]
    moved = nodes[labels] != nodes
    return nodes[moved], nodes[labels][moved]
