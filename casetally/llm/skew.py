"""Salted joins for skewed data, where a single key may account for a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.session import get_shuffle_partitions

# Groups with fewer rows than this are never worth salting.
_MIN_HOT_GROUP_SIZE = 100
# Salted slices are this many times smaller than a partition, since several may hash to the same partition.
_SLICES_PER_PARTITION = 4


def skew_join_groups(
    members_df: DataFrame, groups_df: DataFrame, key: str, member_col: str
) -> DataFrame:
    """Inner-join rows with their groups, salting hot keys so that no large group ends up in a single task.

    A group is hot if it exceeds the mean partition size, so there are fewer hot groups than partitions. Hot keys are
    broadcast, their member rows are salted, and their group row is replicated once per salt.

    Args:
        members_df: The member rows.
        groups_df: A materialized table with one row per ``key`` and that key's member count in ``size``.
        key: The join key column.
        member_col: A column that distinguishes rows within a group. It is hashed to derive the salt.
    """
    total_rows, max_group_size = groups_df.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    hot_threshold = max(
        total_rows / get_shuffle_partitions(members_df.sparkSession),
        _MIN_HOT_GROUP_SIZE,
    )
    if max_group_size <= hot_threshold:
        return members_df.join(groups_df.hint("shuffle_hash"), key)

    n_slices = F.ceil(F.col("size") * _SLICES_PER_PARTITION / hot_threshold).cast("int")
    hot_keys_df = F.broadcast(
        groups_df.filter(F.col("size") > hot_threshold).select(
            key, n_slices.alias("salt")
        )
    )
    n_salts = F.coalesce("salt", F.lit(1))
    salted_df = members_df.join(hot_keys_df, key, "left").withColumn(
        "salt", F.pmod(F.hash(member_col), n_salts)
    )
    replicated_df = groups_df.join(hot_keys_df, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("shuffle_hash"), [key, "salt"]).drop(
        "salt"
    )
