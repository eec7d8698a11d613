"""K-means clustering of education levels by mother's age and birth weight."""

from pyspark.sql import DataFrame

from natalis.functions.metrics import births_weighted_mean
from natalis.operators.grouping import aggregate
from natalis.operators.kmeans import stable, with_cluster
from natalis.schema import EDUCATION, UNKNOWN_EDUCATION
from natalis.sources.scratch import materialize

_MEANS = {"mean_age": "mother_average_age", "mean_weight": "average_birth_weight"}


def cluster_levels(facts: DataFrame, k: int) -> DataFrame:
    """Return each known level's births-weighted mean age and weight, and ``cluster`` (1 to ``k``).

    Both means are standardised so that they contribute equally. Clusters are numbered in order of
    their lowest education code.
    """
    eligible_facts = facts.filter(
        f"births > 0 AND {EDUCATION.key} <> {UNKNOWN_EDUCATION}"
    )
    mean_exprs = (
        f"{births_weighted_mean(measure)} AS {name}" for name, measure in _MEANS.items()
    )
    levels = materialize(aggregate(eligible_facts, [EDUCATION.key], *mean_exprs))
    clustered = with_cluster(
        _standardise_means(levels), [f"z_{name}" for name in _MEANS], k
    )

    min_codes = aggregate(clustered, ["cluster"], f"min({EDUCATION.key}) AS code")
    cluster_order = min_codes.selectExpr(
        "sort_array(collect_list(struct(code, cluster))).cluster"
    )
    return clustered.withColumn("in_order", cluster_order.scalar()).selectExpr(
        EDUCATION.key,
        *_MEANS,
        "CAST(array_position(in_order, cluster) AS INT) AS cluster",
    )


def _standardise_means(levels: DataFrame) -> DataFrame:
    moments = levels.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in _MEANS)
    )
    z_scores = (
        (
            f"({name} - ({stable(mean)!r}D)) / {stable(stddev)!r}D AS z_{name}"
            if stddev
            else f"0D AS z_{name}"
        )
        for name, (mean, stddev) in zip(_MEANS, moments.first())
    )
    return levels.selectExpr("*", *z_scores)
