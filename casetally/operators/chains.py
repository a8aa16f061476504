"""Resolve chains of directed edges to their terminal nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.operators.combining import union_all
from casetally.storage.workspace import materialize


def resolve_chains(
    edges: DataFrame, group_keys: Sequence[str], source: str, target: str
) -> DataFrame:
    """Resolve each ``source`` to its terminal node. Each source must have one outgoing edge within its group.

    Returns one row per edge, with the terminal node as ``target`` and the path length as ``hops``. If the path is
    part of a cycle or leads into one, ``loops`` is true and both are null.

    Uses pointer jumping: each iteration extends an unresolved path by the path from its current target, doubling
    its length, so a chain of ``n`` edges takes about ``log2(n)`` joins. A chain contains subchains of every shorter
    length, so once an iteration resolves no path, all remaining paths lead into cycles.
    """
    keys = [*group_keys, source]
    unresolved = edges.select(
        *keys,
        target,
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("ended"),
    )
    resolved: list[DataFrame] = []
    while True:
        successors = union_all(unresolved, *resolved).select(
            *group_keys,
            F.col(source).alias(target),
            F.struct(target, "hops", "ended").alias("onward"),
        )
        paths = materialize(
            unresolved.join(successors, [*group_keys, target], "left").select(
                *keys,
                F.coalesce(F.col("onward")[target], F.col(target)).alias(target),
                (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
                F.coalesce("onward.ended", F.lit(True)).alias("ended"),
            )
        )
        resolved.append(paths.filter("ended"))
        unresolved = paths.filter("NOT ended")
        any_resolved, all_resolved = paths.agg(
            F.bool_or("ended"), F.bool_and("ended")
        ).first()
        if all_resolved or not any_resolved:
            break
    all_paths = union_all(*resolved, unresolved.select(*keys))
    return all_paths.select(*keys, target, "hops", F.isnull("ended").alias("loops"))
