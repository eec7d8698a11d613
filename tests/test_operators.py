"""Test the distributed operators against brute-force reference implementations."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import pytest

from natalis.operators import kmeans, overlap
from natalis.operators.claims import failing_batches
from natalis.operators.components import connected_components
from natalis.operators.edit_distance import MAX_PAIRS_PER_FRAME, within_two_edits
from natalis.operators.joins import is_small, skew_join, prefilter_history, drop_orphans
from natalis.operators.kmeans import ConvergenceError, seed_centres, with_cluster
from natalis.operators.ordering import assign_range_blocks, running_sum, with_neighbour
from natalis.session import settings
from natalis.sources.scratch import materialize
from tests.support.distance import edit_distance
from tests.support.tables import bag, frame, collect_tuples


@pytest.mark.parametrize(
    ("seed", "max_in_memory"), [(0, 0), (1, 0), (2, 40), (3, 10_000)]
)
def test_failing_batches_matches_sequential_execution(spark, seed, max_in_memory):
    rng, claims, committed, failed = Random(seed), [], {}, []
    for batch_id in range(60):
        writes = {f"r{n}": rng.choice("aaab") for n in rng.sample(range(60), 3)}
        dependencies = {f"r{rng.randrange(60)}" for _ in range(rng.randrange(4) // 3)}
        claims += [(resource, batch_id, value) for resource, value in writes.items()]
        claims += [(resource, batch_id, None) for resource in dependencies]
        if (
            dependencies <= committed.keys()
            and writes | committed == committed | writes
        ):
            committed |= writes
        else:
            failed.append((batch_id,))
    redundant_claims = [(f"twin of {resource}", *rest) for resource, *rest in claims]
    schema = {"resource": "string", "batch_id": "bigint", "value": "string"}
    assert 10 < len(failed) < 50
    assert bag(
        failing_batches(frame(spark, schema, claims + redundant_claims), max_in_memory)
    ) == bag(failed)


def test_conflict_chain_exceeding_memory_limit_is_resolved_in_chunks(spark):
    claims = [(f"r{n + step}", n, str(n)) for n in range(1000) for step in (0, 1)]
    df = frame(
        spark, {"resource": "string", "batch_id": "bigint", "value": "string"}, claims
    )
    assert bag(failing_batches(df, max_in_memory=701)) == bag(zip(range(1, 1000, 2)))


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    rng = Random(0)
    nodes = rng.sample(
        [f"{prefix}{n}" for n in range(500) for prefix in "aＡ\U0001d400"], 1500
    )
    chain = nodes[:900]
    hub = nodes[900:1498]
    pair = nodes[1498:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], spoke) for spoke in hub),
        pair,
        pair[::-1],
    ]
    edges_df = frame(
        spark, {"a": "string", "b": "string"}, rng.sample(edges, len(edges))
    )
    assert bag(connected_components(edges_df.repartition(8))) == bag(
        (node, min(group))
        for group in (chain, hub, pair)
        for node in group
        if node != min(group)
    )


@pytest.mark.parametrize(
    ("template", "longest"), [("{}", 9), ("Diploma in weaving ({} board)", 5)]
)
@pytest.mark.parametrize("max_pairs", [0, MAX_PAIRS_PER_FRAME])
def test_within_two_edits_matches_brute_force(
    spark, monkeypatch, template, longest, max_pairs
):
    monkeypatch.setattr(
        "natalis.operators.edit_distance.MAX_PAIRS_PER_FRAME", max_pairs
    )
    rng = Random(longest)

    def generate_texts(count):
        lengths = (rng.randint(0, longest) for _ in range(count))
        words = ("".join(rng.choices("abé\U0001d400", k=length)) for length in lengths)
        return sorted({template.format(word) for word in words})

    references = generate_texts(400)
    shifted = [
        variant for text in references[::9] for variant in (f"x{text[:-1]}", text[2:])
    ]
    queries = sorted({*generate_texts(150), *shifted})
    input_dfs = (
        frame(spark, {"text": "string"}, zip(texts)) for texts in (queries, references)
    )
    actual_df = within_two_edits(*input_dfs)
    distances = (
        (text, ref, edit_distance(text, ref)) for text in queries for ref in references
    )
    assert bag(actual_df) == bag(row for row in distances if row[2] <= 2)


def test_count_shared_items_handles_items_in_every_group(spark, monkeypatch):
    monkeypatch.setattr(overlap, "GROUPS_PER_TILE", 4)
    rng = Random(0)
    groups_by_item = {
        item: rng.sample(range(12), rng.randint(1, 3)) for item in range(300)
    }
    groups_by_item |= {-1: range(30), -2: range(30)}
    rows = [
        (item, group) for item, groups in groups_by_item.items() for group in groups
    ] * 2
    expected = Counter(
        pair
        for groups in groups_by_item.values()
        for pair in combinations(sorted(groups), 2)
    )
    actual_df = overlap.count_shared_items(
        frame(spark, {"item": "int", "g": "int"}, rows), ["item"], "g"
    )
    assert bag(actual_df) == bag(
        (later, earlier, n) for (earlier, later), n in expected.items()
    )


def test_running_sum_accumulates_across_blocks(spark, as_if_large):
    rng = Random(0)
    values = {"hot": [rng.randint(-9, 9) for _ in range(900)], "a": [1, 2], "z": [5]}
    rows = [
        (group, position, x)
        for group, xs in values.items()
        for position, x in enumerate(xs)
    ]
    rng.shuffle(rows)
    df = frame(spark, {"g": "string", "place": "int", "x": "int"}, rows)
    totals_df = running_sum(
        assign_range_blocks(df, "g", "place"), "x", "total", ["g"], "place"
    )
    assert totals_df.where("g = 'hot'").select("block").distinct().count() == 8
    assert bag(totals_df.select("g", "place", "total")) == bag(
        (group, *entry)
        for group, xs in values.items()
        for entry in enumerate(accumulate(xs))
    )


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_drop_orphans_with_and_without_broadcast(spark, threshold):
    child_df = frame(spark, {"key": "int"}, [(1,), (1,), (2,), (None,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        parent_df = frame(spark, {"key": "int"}, [(1,), (3,)])
        assert is_small(parent_df) == (threshold != "-1")
        assert collect_tuples(drop_orphans(child_df, parent_df, "key")) == [(1,), (1,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_and_distributes_hot_keys(spark, as_if_large, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id DIV 4 END"
    )
    df = materialize(
        spark.range(400_000).selectExpr("id", f"{key_expr} AS key", "'x' AS part")
    )
    lookup_df = spark.range(0, 100_000, 2).selectExpr(
        "id AS key", "'x' AS part", "-id AS value"
    )
    joined_df = skew_join(df, lookup_df, ["key", "part"], how, spread_by="id")
    assert bag(joined_df) == bag(df.join(lookup_df, ["key", "part"], how))
    rows_per_partition = bag(joined_df.selectExpr("spark_partition_id()"))
    assert max(rows_per_partition.values()) < 0.4 * rows_per_partition.total()


def test_history_is_prefiltered_only_for_small_increments(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert (
            prefilter_history(spark.range(10_000), spark.range(5), ["id"]).count() == 5
        )
        assert (
            prefilter_history(spark.range(10_000), spark.range(5_000), ["id"]).count()
            == 10_000
        )


def test_with_neighbour_returns_lag_and_lead_across_blocks(spark, as_if_large):
    df = with_neighbour(
        assign_range_blocks(spark.range(50), "id"), "struct(id)", "before", "id"
    )
    df = with_neighbour(df, "struct(id)", "after", "id", following=True)
    assert sorted(
        collect_tuples(df.selectExpr("id", "before.id AS a", "after.id AS b"))
    ) == list(zip(range(50), [None, *range(49)], [*range(1, 50), None]))


def test_kmeans_initialization_considers_all_points(spark):
    outliers = [[1e9 * n] for n in (1, 2, 3)]
    points_df = spark.range(20_000).selectExpr(
        "array(IF(id IN (1, 2, 3), id * 1e9, id)) AS point"
    )
    for centroids in seed_centres(
        points_df.selectExpr("*", "1 AS copies"), k=4, trials=3
    ):
        assert sorted(centroids)[1:] == outliers


def test_kmeans_raises_when_not_converged(spark):
    points_df = spark.range(2000).selectExpr("sqrt(id) AS x")
    with pytest.raises(ConvergenceError):
        with_cluster(points_df, ["x"], 5, tolerance=0, max_steps=2)


def test_kmeans_selects_trial_with_lowest_final_cost(spark, monkeypatch):
    values = Random(4).sample(range(1000), 60)
    points_df = frame(spark, {"x": "double"}, [(float(x),) for x in values])
    fast_seeds = [68, 198, 254]
    slow_seeds = [819, 826, 865]
    initial_centroids = [
        [[float(x)] for x in seeds] for seeds in (fast_seeds, slow_seeds)
    ]
    monkeypatch.setattr(kmeans, "seed_centres", lambda *_: initial_centroids)
    clusters = (
        with_cluster(points_df, ["x"], 3, trials=2).toPandas().groupby("cluster").x
    )
    # The fast trial has the lower cost after five iterations, but converges at a cost of 532,989.
    assert (clusters.var(ddof=0) * clusters.size()).sum() == pytest.approx(
        490_627, abs=1
    )
