"""Fuzzy matching of misspelled labels, checked against brute-force comparison in plain Python."""

import random
from collections import Counter

from pyspark.sql.functions import col

from barrelhouse.operators import components
from barrelhouse.operators.components import connected_components
from barrelhouse.operators.spelling import build_alias_groups, find_fuzzy_matches
from tests.support import row_multiset, make_df, collect_tuples


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def labels(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("AB1:*𝔼", k=rng.randint(1, 6))) for _ in range(count)]


def make_fields_df(spark, names):
    return make_df(spark, [(name,) for name in names], "field string")


def test_alias_groups_include_transitive_matches(spark):
    names = labels(5, 260)
    label_counts = Counter(names)
    group_by_label = {label: {label} for label in label_counts}
    for left in label_counts:
        for right in label_counts:
            if left < right and edit_distance(left, right) == 1:
                merged = group_by_label[left] | group_by_label[right]
                group_by_label.update(dict.fromkeys(merged, merged))
    assert (
        1 in map(len, group_by_label.values())
        and max(map(len, group_by_label.values())) > 20
    )

    groups_df = build_alias_groups(
        make_fields_df(spark, [*names, None, " "]), ["field"]
    )
    assert row_multiset(groups_df) == {
        (
            "field",
            label,
            label_counts[label],
            min(group, key=lambda x: (-label_counts[x], x)),
            len(group),
        ): 1
        for label, group in group_by_label.items()
    }


def test_fuzzy_match_picks_closest_entry_and_breaks_ties_lexicographically(spark):
    label_counts = Counter([*labels(6, 150), *[name.lower() for name in labels(7, 20)]])
    entries = labels(7, 60)

    def find_closest_match(name):
        distance, entry = min(
            (edit_distance(name.upper(), entry), entry) for entry in entries
        )
        return (entry, distance) if distance <= 1 else (None, None)

    fact_labels = [*label_counts.elements(), None, " "]
    catalog_labels = [*entries, None, ""]
    assert row_multiset(
        find_fuzzy_matches(
            make_fields_df(spark, fact_labels), make_fields_df(spark, catalog_labels)
        )
    ) == {
        **{
            (name, label_counts[name], *find_closest_match(name)): 1
            for name in label_counts
            if name not in entries
        },
        (" ", 1, None, None): 1,
    }


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    calls = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: calls.append(df) or original_materialize(df),
    )
    edges_df = spark.range(1, 2000).select("id", col("id") - 1).toDF("one", "other")
    assert dict(collect_tuples(connected_components(edges_df))) == dict.fromkeys(
        range(1, 2000), 0
    )
    assert len(calls) <= 13


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(
        make_df(spark, [(1, 1)], "one long, other long")
    ).isEmpty()
