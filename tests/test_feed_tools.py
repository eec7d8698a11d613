"""Test label suggestions against brute force, and approximate statistics against exact values."""

import re
from collections import Counter, defaultdict

from natalis.plans.quality import jobs
from natalis.plans.quality.profile import PERCENTILES
from natalis.schema import DIMENSIONS, FACT_KEY, FACTS, FEED, FLAT_FIELDS, MEASURES
from tests.support.distance import edit_distance
from tests.support.tables import bag, read_dataset, collect_tuples


def rows_as_dicts(dataset, table):
    return [dict(zip(table.columns, row)) for row in dataset[table]]


def folded(label):
    return re.sub("[A-Z]", lambda match: match[0].lower(), label.strip(" "))


def test_suggestions_are_the_nearest_stored_labels(spark, data_dir):
    dataset, expected = read_dataset(data_dir), []
    for dimension in DIMENSIONS:
        stored_labels = [label for _, label in dataset[dimension.table]]
        for label, count in Counter(
            row[dimension.label] for row in rows_as_dicts(dataset, FEED)
        ).items():
            if label is not None and label not in stored_labels:
                candidates = (
                    (edit_distance(folded(label), folded(s)), s) for s in stored_labels
                )
                matches = (candidate for candidate in candidates if candidate[0] <= 2)
                distance, suggestion = min(matches, default=(None, None))
                expected.append((dimension.name, label, count, suggestion, distance))
    assert bag(jobs.label_repair_suggestions(spark, data_dir)) == bag(expected)


def test_profile_counts_are_exact_and_distinct_estimates_within_tolerance(
    spark, data_dir
):
    feed = rows_as_dicts(read_dataset(data_dir), FEED)
    profile = collect_tuples(jobs.approx_feed_profile(spark, data_dir))
    assert [name for name, *_ in profile] == [*FLAT_FIELDS, "fact_key"]
    for name, row_count, null_count, estimate in profile:
        columns = FACT_KEY if name == "fact_key" else [name]
        values = [tuple(row[column] for column in columns) for row in feed]
        non_null_values = [value for value in values if None not in value]
        distinct_count = len(set(non_null_values))
        assert (row_count, null_count) == (len(feed), len(feed) - len(non_null_values))
        assert abs(estimate - distinct_count) <= 0.03 * distinct_count


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    dataset = read_dataset(data_dir)
    groups = defaultdict(list)
    for source, table in (("feed", FEED), ("stored", FACTS)):
        for row in rows_as_dicts(dataset, table):
            for measure in MEASURES:
                if row["year"] is not None and row[measure] is not None:
                    groups[source, row["year"], measure].append(row[measure])
    actual = collect_tuples(jobs.approx_measure_quantiles(spark, data_dir))
    assert bag(row[:4] for row in actual) == bag(
        (*key, p) for key in groups for p in PERCENTILES
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row[:3], row[5], row[3]))
    for *key, percentile, count, estimate in actual:
        values = groups[tuple(key)]
        assert count == len(values) and estimate in values
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.002) * count - 1
        )
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.002) * count + 1
        )
