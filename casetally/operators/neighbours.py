"""Approximate nearest neighbour search by cosine similarity, scaling roughly linearly with the number of vectors.

Similar vectors rank a set of pivots in a similar order (Esuli, Information Processing & Management 48(5), 2012).
Sorting by that ranking co-locates them, and the sorted rows are searched in fixed-size blocks, so dense clusters
cannot cause skew. Any single sort order misses some neighbours, so passes with new pivots are added until the
result reaches the target recall, measured against the exact neighbours of a sample.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.operators.combining import union_all
from casetally.session import get_shuffle_partitions, create_small_df
from casetally.storage.workspace import materialize

BLOCK_SIZE = 2048
RECALL_SAMPLE_SIZE = 512

_PIVOT_POOL_SIZE = 1024
_PIVOT_BITS = 6
_RANKS_IN_KEY = 9
_PIVOT_SETS_PER_PASS = 4
_PAIR_SCHEMA = "id bigint, neighbour bigint, similarity double"


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    tolerance: float = 0.01,
    target_recall: float = 0.96,
    block_size: int = BLOCK_SIZE,
    max_passes: int = 32,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``id``, ranked by ``rank_no``. Each ``vector`` must be non-zero.

    Every ``similarity`` is exact, but the choice of ``neighbour`` is approximate: at least ``target_recall`` of the
    sampled rows are within ``tolerance`` of the true similarity for their rank. Raises ``RuntimeError`` if, after
    ``max_passes``, that target is not met or any vector has too few neighbours.
    """
    num_vectors = vectors.count()
    if num_vectors < 2:
        return _keep_top_k(create_small_df(vectors.sparkSession, [], _PAIR_SCHEMA), k)
    sample = (
        vectors.orderBy(F.xxhash64("id"))
        .limit(RECALL_SAMPLE_SIZE + _PIVOT_POOL_SIZE)
        .toArrow()
    )
    ids, unit_vectors = _unpack_and_normalize(sample.combine_chunks().to_batches()[0])
    exact_df = materialize(
        _brute_force_search(
            vectors, ids[:RECALL_SAMPLE_SIZE], unit_vectors[:RECALL_SAMPLE_SIZE], k
        )
    )
    ground_truth = exact_df.select(
        "id", "rank_no", F.col("similarity").alias("attainable")
    )

    num_partitions = min(
        max(num_vectors * _PIVOT_SETS_PER_PASS // block_size, 1),
        get_shuffle_partitions(vectors.sparkSession),
    )
    rng = np.random.default_rng(0)
    previous_top_k: list[DataFrame] = []
    for _ in range(max_passes):
        pivot_sets = [
            rng.permutation(unit_vectors[-_PIVOT_POOL_SIZE:])[: 2**_PIVOT_BITS]
            for _ in range(_PIVOT_SETS_PER_PASS)
        ]
        partitioned_df = _with_sort_keys(vectors, pivot_sets).repartitionByRange(
            num_partitions, "key", "id"
        )
        candidates = _search_blocks(
            partitioned_df.sortWithinPartitions("key", "id"), k, block_size
        )
        top_k = materialize(
            _keep_top_k(union_all(candidates, *previous_top_k).repartition("id"), k)
        )
        previous_top_k = [top_k]

        within_tolerance = (
            F.col("similarity") >= F.col("attainable") - tolerance
        ).cast("int")
        row_count, recall = (
            top_k.join(ground_truth, ["id", "rank_no"], "left")
            .agg(F.count("*"), F.avg(within_tolerance))
            .first()
        )
        if (
            row_count == num_vectors * min(k, num_vectors - 1)
            and recall >= target_recall
        ):
            return top_k
    raise RuntimeError(
        f"{max_passes} passes did not reach a recall of {target_recall}; allow more, or larger blocks"
    )


def _unpack_and_normalize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's ids and its L2-normalized vectors."""
    matrix = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
    return batch["id"].to_numpy(), matrix / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )


def _top_k_pairs(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    candidate_ids: np.ndarray,
    candidate_vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the top ``k`` candidates per query vector, excluding self-matches. Vectors must be normalized."""
    similarity = query_vectors @ candidate_vectors.T
    top_n = min(k + 1, len(candidate_ids))
    columns = np.argpartition(similarity, -top_n, axis=1)[:, -top_n:].ravel()
    rows = np.repeat(np.arange(len(query_ids)), top_n)
    pairs = pa.record_batch(
        {
            "id": query_ids[rows],
            "neighbour": candidate_ids[columns],
            "similarity": similarity[rows, columns],
        }
    )
    return pairs.filter(query_ids[rows] != candidate_ids[columns])


def _keep_top_k(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("id", "neighbour").agg(
        F.least(F.max("similarity"), F.lit(1.0)).alias("similarity")
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    )
    return deduplicated.select(
        "id", rank.alias("rank_no"), "neighbour", "similarity"
    ).filter(F.col("rank_no") <= k)


def _brute_force_search(
    vectors: DataFrame, query_ids: np.ndarray, query_vectors: np.ndarray, k: int
) -> DataFrame:
    """Find the exact neighbours of a small set of query vectors in one full scan."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _top_k_pairs(
                query_ids, query_vectors, *_unpack_and_normalize(batch), k
            )

    return _keep_top_k(vectors.mapInArrow(search_partition, _PAIR_SCHEMA), k)


def _with_sort_keys(vectors: DataFrame, pivot_sets: list[np.ndarray]) -> DataFrame:
    """Emit each vector once per pivot set, with a ``key`` that bit-packs the set's index and the nearest pivots."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, unit_vectors = _unpack_and_normalize(batch)
            for set_index, pivots in enumerate(pivot_sets):
                key = np.full(batch.num_rows, set_index, dtype=np.int64)
                for pivot_index in np.argsort(
                    -unit_vectors @ pivots.T, axis=1, kind="stable"
                ).T[:_RANKS_IN_KEY]:
                    key = key << _PIVOT_BITS | pivot_index
                yield batch.append_column("key", pa.array(key))

    return vectors.mapInArrow(add_keys, f"{vectors.schema.toDDL()}, key bigint")


def _search_blocks(sorted_df: DataFrame, k: int, block_size: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, unit_vectors = _unpack_and_normalize(batch)
            for block in np.array_split(
                np.arange(batch.num_rows), -(-batch.num_rows // block_size)
            ):
                # Deduplicate: a block that spans two pivot sets may contain the same vector twice.
                unique_idx = block[np.unique(ids[block], return_index=True)[1]]
                yield _top_k_pairs(
                    ids[unique_idx],
                    unit_vectors[unique_idx],
                    ids[unique_idx],
                    unit_vectors[unique_idx],
                    k,
                )

    return sorted_df.mapInArrow(search_partition, _PAIR_SCHEMA)
