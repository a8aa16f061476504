"""Test skew joins with hot keys."""

import pytest
from pyspark.sql import functions as F

from casetally.llm.frames import checkpoint
from casetally.llm.skew import skew_join_groups
from tests.support import rows


def create_members_and_groups(spark, num_rows: int, num_hot_rows: int):
    join_key = F.when(F.col("id") < num_hot_rows, -1).when(
        F.col("id") % 50 > 0, F.col("id") % 700
    )
    members = spark.range(num_rows).select(join_key.alias("key"), "id")
    groups = members.groupBy("key").agg(
        F.count("*").alias("size"), F.min("id").alias("leader")
    )
    return members, checkpoint(groups.filter("NOT key <=> 7"))


@pytest.mark.parametrize("count, hot", [(0, 0), (300, 0), (3000, 1000), (500, 500)])
def test_skew_join_matches_inner_join(spark, scattered, count, hot):
    members, groups = create_members_and_groups(spark, count, hot)
    assert rows(skew_join_groups(members, groups, "key", "id")) == rows(
        members.join(groups, "key")
    )


def test_hot_key_is_spread_across_partitions(spark, scattered):
    members, groups = create_members_and_groups(spark, 6000, 4000)
    joined = checkpoint(
        skew_join_groups(members, groups, "key", "id").withColumn(
            "task", F.spark_partition_id()
        )
    )
    partition_counts = [
        count for _, count in rows(joined.filter("key = -1").groupBy("task").count())
    ]
    assert sum(partition_counts) == 4000
    assert len(partition_counts) >= 5 and max(partition_counts) < 1500
