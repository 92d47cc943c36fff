"""Fuzzy matching of labels at edit distance 1: one inserted, deleted or substituted character.

Labels are never compared pairwise. Each label generates one pattern per wildcard position, where
the wildcard replaces a character or is inserted: ``AB`` gives ``*AB *B A*B A* AB*``. Distinct
labels share a pattern if and only if their edit distance is 1, so grouping by pattern finds all
matches at a cost that scales with the number of labels rather than the number of pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    isnotnull,
    left,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    substr,
    unhex,
    when,
)

from barrelhouse.functions.text import normalize_label
from barrelhouse.operators.catalog import get_catalog_fields, out_of_catalog
from barrelhouse.operators.cleaning import drop_computed_nulls, normalize_labels
from barrelhouse.operators.components import connected_components
from barrelhouse.operators.joins import lookup_join
from barrelhouse.session import materialize, repartition_across_cores
from barrelhouse.steps import Steps


def build_alias_groups(
    facts: DataFrame, columns: Sequence[str] = ("field", "operator")
) -> DataFrame:
    """Map each normalized label to the most frequent label connected to it by single edits."""
    label_counts = _count_labels(facts, columns)
    labels = materialize(label_counts.withColumn("node", monotonically_increasing_id()))

    # A pattern is shared by at most one label per character of the alphabet. Linking each to the
    # minimum node gives the same connected components as linking every pair.
    min_node = F.min("node").over(Window.partitionBy("label_kind", "pattern"))
    edges = _explode_edit_patterns(labels).select("node", min_node.alias("hub"))

    with Steps(facts.sparkSession) as steps:
        members = lookup_join(
            labels, steps.result(connected_components(edges, steps.store)), ["node"]
        )
    members = members.withColumn("root", coalesce("root", "node"))
    most_frequent = F.min(struct(-col("row_count"), "label"))["label"]
    groups = members.groupBy("root").agg(
        most_frequent.alias("canonical_label"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["root"]).drop("node", "root")


def find_fuzzy_matches(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each uncataloged field with its closest catalog entry within edit distance 1, if any.

    ``distance`` is 0 if the two differ only in case, spacing or accents.
    """
    field_counts = (
        facts.filter("field IS NOT NULL")
        .groupBy("field")
        .agg(count("*").alias("row_count"))
    )
    label = normalize_label(col("field"))
    catalog_patterns = (
        _explode_edit_patterns(get_catalog_fields(catalog).withColumn("label", label))
        .groupBy("pattern")
        .agg(F.min("field").alias("catalog_field"))
    )
    unmatched = _explode_edit_patterns(
        out_of_catalog(field_counts, catalog).withColumn("label", label)
    )
    match = when(isnotnull("catalog_field"), struct("distance", "catalog_field"))
    best_matches = (
        lookup_join(
            unmatched, catalog_patterns.filter("pattern IS NOT NULL"), ["pattern"]
        )
        .groupBy("field", "row_count")
        .agg(F.min(match).alias("match"))
    )
    return best_matches.select(
        "field", "row_count", "match.catalog_field", "match.distance"
    )


def _count_labels(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per normalized label, pre-aggregating so each raw label is normalized once."""
    unpivoted = facts.unpivot([], list(columns), "label_kind", "label")
    raw_counts = unpivoted.groupBy("label_kind", "label").count()
    labels = drop_computed_nulls(normalize_labels(raw_counts, ["label"]), ["label"])
    return labels.groupBy("label_kind", "label").agg(F.sum("count").alias("row_count"))


def _explode_edit_patterns(labels: DataFrame) -> DataFrame:
    """Explode each ``label`` into its wildcard patterns (``distance`` 1) and exact pattern (0).

    ``pattern`` is a 128-bit hash, which keeps shuffle size from being quadratic in label length.
    """
    # Even slots insert the wildcard before a character, odd slots replace it, and -1 has no wildcard.
    slots = explode_outer(sequence(lit(-1), 2 * char_length("label")))
    slot = col("slot")
    prefix_len = shiftright(slot, 1)
    prefix_and_suffix = concat(
        left("label", prefix_len), substr("label", prefix_len + 1 + slot % 2)
    )
    literal_chars = when(slot < 0, col("label")).otherwise(prefix_and_suffix)
    pattern_text = concat(prefix_len.cast("string"), lit(":"), literal_chars)
    return (
        repartition_across_cores(labels, "label")
        .withColumn("slot", slots)
        .withColumns(
            {"pattern": unhex(md5(pattern_text)), "distance": (slot >= 0).cast("long")}
        )
        .drop("slot")
    )
