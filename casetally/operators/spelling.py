"""Fuzzy join of names by edit distance that finds every match without comparing all pairs.

Both sides get blocking keys such that any two matching names share at least one. An equi-join on the keys
generates candidates, which are then filtered by Levenshtein distance.

* Short names: two names within ``k`` edits become equal when at most ``k`` characters are deleted from each.
  These deletion keys are almost whole names, so names that only share a common word do not become candidates.
* Long names would have too many deletion keys. A reference name is split into ``k + 2`` segments, at least two of
  which are unaffected by any edit; both also appear in the other name, shifted by at most ``k`` positions. Each
  key is a pair of segments, so a single shared segment does not produce a candidate.

Both strategies are exact. The length threshold between them is above the length of any real name.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.operators.combining import union_all
from casetally.session import get_shuffle_partitions

MAX_SHORT_NAME_LENGTH = 96


def _deletion_keys(names_df: DataFrame, name_col: str, edits: int) -> DataFrame:
    variant = F.col("rest")
    delete_pos = F.col("cut")
    last_delete_pos = F.col("last_cut")
    variants_df = names_df.withColumns({"rest": F.col(name_col), "last_cut": F.lit(1)})
    for _ in range(edits):
        # Deletions go from left to right, and the position past the end is a no-op. Deleting any character in a
        # run of identical characters gives the same variant, so only the first is deleted.
        variants_df = (
            variants_df.withColumn(
                "cut", F.explode(F.sequence(last_delete_pos, F.length(variant) + 1))
            )
            .filter(
                (delete_pos == last_delete_pos)
                | (
                    F.substring(variant, delete_pos, 1)
                    != F.substring(variant, delete_pos - 1, 1)
                )
            )
            .withColumns(
                {
                    "rest": F.overlay(variant, F.lit(""), delete_pos, 1),
                    "last_cut": delete_pos,
                }
            )
        )
    return variants_df.select(*names_df.columns, F.xxhash64(variant).alias("key"))


def _segment_pair_keys(
    names_df: DataFrame, name_col: str, edits: int, slack: int
) -> DataFrame:
    """Generate segment-pair keys, allowing the name length and segment offsets to vary by up to ``slack``."""
    length, num_segments = F.col("length"), edits + 2
    segment_pairs = F.lit([list(pair) for pair in combinations(range(num_segments), 2)])

    def segment_start(index: Column) -> Column:
        return F.floor(index * length / num_segments).cast("int")

    def explode_within_slack(value: Column) -> Column:
        return F.explode(F.sequence(F.greatest(value - slack, F.lit(0)), value + slack))

    keyed_df = names_df.withColumn(
        "length", explode_within_slack(F.length(name_col))
    ).withColumn("pair", F.explode(segment_pairs))
    keyed_df = keyed_df.withColumn("key", F.xxhash64(length, "pair"))
    for segment_index in (F.col("pair")[0], F.col("pair")[1]):
        segment = F.substring(
            name_col,
            F.col("start") + 1,
            segment_start(segment_index + 1) - segment_start(segment_index),
        )
        keyed_df = keyed_df.withColumn(
            "start", explode_within_slack(segment_start(segment_index))
        ).withColumn("key", F.xxhash64("key", segment))
    return keyed_df.select(*names_df.columns, "key")


def fuzzy_join_names(
    names_df: DataFrame, reference_df: DataFrame, groups: Sequence[str], edits: int
) -> DataFrame:
    """Join each ``name`` to every ``listed_name`` in its group within ``edits`` edits, adding their ``distance``.

    An edit inserts, deletes or substitutes one Unicode code point. Both inputs should be deduplicated.
    """
    # The inputs are small but explode into many keys, so repartition explicitly instead of relying on input size.
    num_partitions = get_shuffle_partitions(names_df.sparkSession)
    names_df = names_df.repartition(num_partitions, "name")
    reference_df = reference_df.repartition(num_partitions, "listed_name")
    name_length = F.length("name")
    reference_length = F.length("listed_name")
    probe_df = union_all(
        _deletion_keys(
            names_df.filter(name_length <= MAX_SHORT_NAME_LENGTH + edits), "name", edits
        ),
        _segment_pair_keys(
            names_df.filter(name_length > MAX_SHORT_NAME_LENGTH - edits),
            "name",
            edits,
            slack=edits,
        ),
    )
    index_df = union_all(
        _deletion_keys(
            reference_df.filter(reference_length <= MAX_SHORT_NAME_LENGTH),
            "listed_name",
            edits,
        ),
        _segment_pair_keys(
            reference_df.filter(reference_length > MAX_SHORT_NAME_LENGTH),
            "listed_name",
            edits,
            slack=0,
        ),
    )
    # Force a sort-merge join: the planner does not know that keys outnumber names 100 to 1, and might broadcast.
    candidates_df = (
        probe_df.join(index_df.hint("merge"), [*groups, "key"]).drop("key").distinct()
    )
    scored_df = candidates_df.withColumn(
        "distance", F.levenshtein("name", "listed_name")
    )
    return scored_df.filter(F.col("distance") <= edits)
