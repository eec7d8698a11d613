"""Label repair helpers: fuzzy matching of unknown labels and grouping of related conflicts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from natalis.operators.components import connected_components
from natalis.operators.edit_distance import within_two_edits
from natalis.operators.grouping import aggregate
from natalis.operators.joins import skew_join
from natalis.schema import Dimension
from natalis.sources.scratch import materialize

# Labels are trimmed and lowercased (ASCII letters only) before comparison.
_NORMALIZED_LABEL = (
    f"translate(trim(label), '{ascii_uppercase}', '{ascii_lowercase}') AS text"
)


def suggest_labels(
    feed: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Match each unknown feed label to the closest stored label within an edit distance of two.

    Ties go to the label that sorts first. With no match, ``suggestion`` and ``distance`` are null.
    """
    stored_labels = stored.selectExpr(f"{dimension.label} AS label")
    feed_labels = feed.selectExpr(f"{dimension.label} AS label").dropna()
    unknown = aggregate(feed_labels, ["label"], "count(*) AS row_count").join(
        stored_labels, "label", "left_anti"
    )
    unknown = materialize(unknown.selectExpr("*", _NORMALIZED_LABEL))
    known = aggregate(stored_labels, [_NORMALIZED_LABEL], "min(label) AS suggestion")

    candidates = within_two_edits(
        unknown.select("text").distinct(), known.select("text")
    )
    best_matches = aggregate(
        skew_join(
            candidates,
            known.toDF("known_text", "suggestion"),
            ["known_text"],
            spread_by="text",
        ),
        ["text"],
        "min(struct(distance, suggestion)) AS best",
    )
    return skew_join(unknown, best_matches, ["text"], "left", spread_by="label").select(
        "label", "row_count", "best.suggestion", "best.distance"
    )


def conflict_groups(
    feed: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Group the key-label pairs that are connected, directly or transitively, by a key or label.

    Each group is identified by its minimum label and has ``group_keys`` keys and ``group_labels``
    labels.
    """
    columns = (f"{dimension.key} AS key", f"{dimension.label} AS label")
    combined = feed.selectExpr(*columns, "false AS stored").union(
        stored.selectExpr(*columns, "true")
    )
    combined = combined.filter("key IS NOT NULL AND label <> ''")
    pairs = materialize(
        aggregate(combined, ["key", "label"], "bool_or(stored) AS stored")
    )

    # Link each key's labels to its minimum label, so that the graph has only labels as vertices.
    anchors = materialize(aggregate(pairs, ["key"], "min(label) AS anchor"))
    pairs = skew_join(pairs, anchors, ["key"], spread_by="label")
    components = connected_components(
        pairs.filter("label <> anchor").select("label", "anchor")
    )
    pairs = materialize(
        skew_join(
            pairs, components.toDF("label", "root"), ["label"], "left", spread_by="key"
        ).selectExpr(
            "CAST(key AS STRING) AS member_key",
            "label",
            "stored",
            "coalesce(root, label) AS group_label",
            "label = anchor AS is_anchor",
        )
    )
    groups = aggregate(
        pairs,
        ["group_label"],
        "count_if(is_anchor) AS group_keys",
        "count(DISTINCT label) AS group_labels",
    )
    conflicts = materialize(groups.filter("group_keys > 1 OR group_labels > 1"))
    return skew_join(
        pairs, conflicts, ["group_label"], spread_by="member_key, label"
    ).select(
        "member_key", "label", "stored", "group_label", "group_keys", "group_labels"
    )
