"""Resolve the one-to-one mapping between dimension keys and labels.

Stored mappings always take precedence, followed by the first occurrence in the feed. Labels are
compared by exact match, and null labels define no mapping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from natalis.operators.grouping import aggregate, first_per_key
from natalis.operators.joins import skew_join
from natalis.schema import DIMENSIONS, Dimension
from natalis.session import run_in_parallel
from natalis.sources.scratch import materialize
from natalis.star import StarSchema


def conflict_message(
    dimension: Dimension, key: str, label: str, known_label: str
) -> str:
    return (
        f"format_string('{dimension.conflict_message}', {key}, {label}, {known_label})"
    )


def missing_label_message(dimension: Dimension, key: str) -> str:
    return f"format_string('The new {dimension.key} %s comes without {dimension.label}', {key})"


def duplicate_label_message(dimension: Dimension, label: str, owner_key: str) -> str:
    template = f"The {dimension.label} %s already belongs to {dimension.key} %s"
    return f"format_string('{template}', {label}, {owner_key})"


@dataclass(frozen=True)
class DimensionMembers:
    """A dimension's stored members and the new members that a feed would add.

    ``new`` has one row per key not yet stored, identifying the key's first row (``first_ordinal``,
    ``first_batch_id``) and its first labelled row (``ordinal``, ``batch_id`` and the label).
    """

    dimension: Dimension
    stored: DataFrame
    new: DataFrame

    @classmethod
    def of(
        cls, feed: DataFrame, star: StarSchema, dimension: Dimension
    ) -> DimensionMembers:
        key = dimension.key
        label = dimension.label
        stored = star.members(dimension)
        key_label_pairs = first_per_key(
            feed.filter(f"{key} IS NOT NULL"), [key, label], "ordinal", ["batch_id"]
        )
        labelled_ordinal = f"IF({label} IS NULL, NULL, ordinal)"
        # Aggregate before joining, or the join would send all labels of a key to a single task.
        feed_keys = aggregate(
            key_label_pairs,
            [key],
            "min(ordinal) AS first_ordinal",
            "min_by(batch_id, ordinal) AS first_batch_id",
            f"min({labelled_ordinal}) AS ordinal",
            f"min_by(batch_id, {labelled_ordinal}) AS batch_id",
            f"min_by({label}, {labelled_ordinal}) AS {label}",
        )
        return cls(
            dimension, stored, materialize(feed_keys.join(stored, key, "left_anti"))
        )

    @classmethod
    def of_both(cls, feed: DataFrame, star: StarSchema) -> list[DimensionMembers]:
        """Build the members of the state and education dimensions in parallel."""
        return run_in_parallel(
            feed.sparkSession, lambda dim: cls.of(feed, star, dim), DIMENSIONS
        )

    @property
    def _pair(self) -> tuple[str, str]:
        return self.dimension.key, self.dimension.label

    def proposals(self) -> DataFrame:
        """Return the proposed members: each new key with its first label and that label's row."""
        return self.new.filter("ordinal IS NOT NULL").select(
            *self._pair, "ordinal", "batch_id"
        )

    def admitted(self) -> DataFrame:
        """Return the proposals whose label is neither stored nor proposed earlier, with ordinals."""
        key, label = self._pair
        first_per_label = first_per_key(self.proposals(), [label], "ordinal", [key])
        return first_per_label.join(self.stored, label, "left_anti").select(
            key, label, "ordinal"
        )

    def merged(self) -> DataFrame:
        """Union the stored and admitted members. ``first_ordinal`` is null for stored members."""
        admitted = self.admitted().withColumnRenamed("ordinal", "first_ordinal")
        return self.stored.unionByName(admitted, allowMissingColumns=True)

    def unnamed(self) -> DataFrame:
        """Return rows that introduce a key without a label, even if a later row provides one."""
        return self.new.filter("NOT first_ordinal <=> ordinal").selectExpr(
            "first_ordinal AS ordinal", "first_batch_id AS batch_id", self.dimension.key
        )

    def taken(self) -> DataFrame:
        """Return the proposals whose label already belongs to another key (``owner_key``)."""
        key, label = self._pair
        owners = self.merged().selectExpr(label, f"{key} AS owner_key")
        return skew_join(self.proposals(), owners, [label], spread_by=key).filter(
            f"{key} <> owner_key"
        )

    def conflicts(self, feed: DataFrame) -> DataFrame:
        """Return rows whose label isn't their key's ``known_label``, with the load error message."""
        key, label = self._pair
        known_labels = self.stored.unionByName(self.proposals().select(key, label))
        message = conflict_message(self.dimension, key, label, "known_label")
        return (
            skew_join(
                feed,
                known_labels.withColumnRenamed(label, "known_label"),
                [key],
                spread_by="ordinal",
            )
            .filter(f"{label} <> known_label")
            .selectExpr(
                "ordinal",
                "batch_id",
                key,
                label,
                "known_label",
                f"{message} AS message",
            )
        )
