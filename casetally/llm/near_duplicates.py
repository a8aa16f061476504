"""Near-duplicate detection using locality-sensitive hashing (LSH) over bands of SetSketch registers.

Documents with identical shingle sets are deduplicated first. Sets that match on a whole band of registers share a
*bucket*. Candidate pairs are filtered by a likelihood test on their sketches and then verified on their full sets:

1. Compare each bucket's members with its first member. This connects even a very large group of near duplicates.
2. Count each document's *exclusive* shingles, those that occur in no other component. This needs no pairwise
   comparisons and prunes the members that cannot reach the similarity threshold with anything in their bucket.
3. Compare the remaining members with the one that has the fewest exclusive shingles. Among pages generated from one
   template, a document that matches any page also matches that one.
4. If a bucket still spans several components, mark its largest class of members that need no comparison with each
   other as *passive*, and compare the other, *active* members with all members.

Every pair that shares a bucket is therefore compared, already connected or proven dissimilar. Candidate pairs are
never materialized: comparisons run in *tiles* of bounded size, which emit only edges that connect two components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.arrays import iter_text_slices
from casetally.llm.components import connected_components
from casetally.llm.frames import (
    left_join_null_safe,
    batch_udf,
    checkpoint,
    map_groups,
    store,
    with_struct_fields,
)
from casetally.llm.set_sketch import SetSketch, hash_shingles
from casetally.llm.skew import skew_join_groups
from casetally.operators.evaluation import broadcast_if_small

# Blocks with fewer shingles than this do not justify the fixed overhead of a tile.
_MIN_BLOCK_SIZE = 16_000
_TILE_KEY = ["group", "left", "right"]
_CANDIDATE_SCHEMA = (
    "group long, left long, right long, block long, band int, component long, "
    "doc_id long, version int, n_shingles long, registers binary"
)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        min_percent: Minimum Jaccard similarity for two documents to match, in percent.
        shingle_words: Number of words per shingle.
        bands: Number of LSH bands. A pair with similarity ``s`` shares no band with probability
            ``(1 - s ** band_registers) ** bands``: by default under one in a million at 0.75, and one in a billion
            at 0.8.
        band_registers: Number of registers per band.
        doubt: Log-likelihood ratio cutoff. A pair estimated below the similarity threshold is still verified unless
            the estimate is more than ``exp(doubt)`` times as likely as the threshold.
        block_shingles: Approximate number of shingles in each of a tile's two blocks. Bounds task memory and
            does not affect the result.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 52
    band_registers: int = 5
    doubt: float = 16.0
    block_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")

    @property
    def sketch(self) -> SetSketch:
        """A SetSketch with enough registers for all bands."""
        return SetSketch(self.bands * self.band_registers)


def group_near_duplicates(
    docs: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true for that document.

    A text that is null or has no words matches nothing. Neither does a row with a null ``doc_id``, which is kept and
    has a null component. Rows that share an id, including duplicate rows, form one node with all of their edges.
    """
    join_keys = [F.col("doc_id").cast("long"), F.hash("text")]
    texts = docs.select(
        join_keys[0].alias("doc_id"), join_keys[1].alias("version"), "text"
    )
    sketches = store(sketch_documents(texts, search).drop("text"))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sets, duplicate_edges = _deduplicate_shingle_sets(valid_sketches)

    members = _get_bucket_members(unique_sets, search)
    candidate_docs = checkpoint(
        unique_sets.join(members.select("doc_id").distinct(), "doc_id")
        .join(texts, ["doc_id", "version"])
        .dropDuplicates(["doc_id", "version"])
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = tiles.join(candidate_docs.drop("text"), "doc_id")
        filtered = map_groups(
            candidates,
            _TILE_KEY,
            ["block"],
            partial(_filter_candidates, search=search),
            _CANDIDATE_SCHEMA,
        )
        with_texts = filtered.join(
            candidate_docs.select("doc_id", "version", "text"), ["doc_id", "version"]
        )
        return map_groups(
            with_texts,
            _TILE_KEY,
            ["block", "doc_id"],
            partial(_verify_candidates, search=search),
            "a long, b long",
        )

    star_tiles = _build_star_tiles(
        members.withColumn("component", F.col("doc_id")), search
    )
    components = connected_components(find_edges(star_tiles).union(duplicate_edges))
    unresolved = _get_unresolved_members(
        _get_non_leader_members(members, components),
        candidate_docs.drop("registers"),
        search,
    )
    if not unresolved.isEmpty():
        components = _merge_components(
            components, find_edges(_build_star_tiles(unresolved, search))
        )
        components = _merge_components(
            components,
            find_edges(
                _remaining_tiles(
                    _get_non_leader_members(unresolved, components), search
                )
            ),
        )

    documents = sketches.select("doc_id", "version", "n_shingles").distinct()
    component = F.coalesce("component", "doc_id")
    assignments = documents.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select(
        *documents.columns,
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
    return left_join_null_safe(docs, join_keys, assignments)


def sketch_documents(
    docs: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add ``n_shingles``, the 128-bit ``set_digest`` and the ``registers`` of each text's shingle set."""

    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            shingle_sets = hash_shingles(texts, search.shingle_words)
            registers = [
                row
                for i in range(0, len(shingle_sets), 64)
                for row in search.sketch.registers(shingle_sets[i : i + 64])
            ]
            fields = {
                "n_shingles": pa.array(
                    [len(shingles) for shingles in shingle_sets], pa.int64()
                ),
                "set_digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                    pa.binary(),
                ),
                "registers": pa.array(
                    [row.tobytes() for row in registers], pa.binary()
                ),
            }
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    return with_struct_fields(
        docs,
        batch_udf(
            compute_sketches, "n_shingles long, set_digest binary, registers binary"
        )("text"),
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first document for each distinct shingle set, and the edges from its duplicates to it."""
    first_doc = F.min(F.struct("doc_id", "version", "n_shingles", "registers"))
    grouped = sketches.groupBy("set_digest").agg(
        first_doc.alias("first"), F.count("*").alias("size")
    )
    unique_sets = checkpoint(grouped.select("set_digest", "size", "first.*"))
    duplicated_sets = unique_sets.filter("size > 1").select(
        "set_digest", "size", F.col("doc_id").alias("b")
    )
    edges = skew_join_groups(
        sketches.select("set_digest", F.col("doc_id").alias("a")),
        duplicated_sets,
        "set_digest",
        "a",
    )
    return unique_sets.drop("set_digest", "size"), edges.select("a", "b")


def _get_bucket_members(
    unique_sets: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return the members of non-singleton buckets, with the bucket's ``size`` and ``leader`` (smallest ``doc_id``)."""
    band_bytes = 2 * search.band_registers
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(search.bands)
    ]
    weight = F.col("n_shingles") + search.sketch.size
    bands = unique_sets.select(
        "doc_id",
        weight.alias("weight"),
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    buckets = (
        bands.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("leader"))
        .filter("size > 1")
    )
    # The join is highly selective and leaves a large bucket's rows colocated, so repartition to reduce skew.
    return checkpoint(
        skew_join_groups(bands, checkpoint(buckets), "bucket", "doc_id").repartition(
            "doc_id"
        )
    )


def _build_star_tiles(members: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Build tiles that compare each leader with the members of all of its buckets."""
    rows = checkpoint(
        members.select(
            F.col("leader").alias("group"), "component", "doc_id", "weight"
        ).distinct()
    )
    group_weights = rows.groupBy("group").agg(
        F.max("weight").alias("active_weight"), F.sum("weight").alias("passive_weight")
    )
    return _build_tiles(
        rows.withColumn("band", F.lit(0)),
        group_weights,
        F.col("doc_id") == F.col("group"),
        search,
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components that new edges connect. Connected components are computed on the new edges only."""
    merged = connected_components(edges)
    with_roots = components.join(
        broadcast_if_small(merged.toDF("component", "root")), "component", "left"
    )
    return checkpoint(
        merged.union(with_roots.select("node", F.coalesce("root", "component")))
    )


def _get_non_leader_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members compared with their leader but not yet with each other, with their current ``component``."""
    return (
        members.filter("size > 2 AND doc_id != leader")
        .drop("size", "leader", "component")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )


def _get_unresolved_members(
    members: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return the members that could still match another component in their bucket.

    The member with the fewest exclusive shingles becomes the bucket's new leader.
    """
    documents = checkpoint(
        members.select("doc_id", "component").distinct().join(texts, "doc_id")
    )
    rows = checkpoint(
        members.join(_filter_by_shingle_overlap(documents, search), "doc_id")
    )
    leader = F.min(F.struct("own", "doc_id"))
    buckets = rows.groupBy("bucket").agg(
        F.count("*").alias("size"),
        leader["doc_id"].alias("leader"),
        leader["own"].alias("least_own"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    unresolved = rows.join(
        broadcast_if_small(checkpoint(buckets.filter("mixed"))), "bucket"
    ).filter("room >= least_own")
    return checkpoint(unresolved.drop("least_own", "mixed").repartition("doc_id"))


def _remaining_tiles(members: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    """Build tiles that compare the members outside a bucket's largest passive class with all other members.

    A passive class needs no internal comparisons. Each component is one, and the members with ``room < own`` form
    another: in any such pair, the one with fewer exclusive shingles has a ``room`` below the other's exclusive count.
    """
    rows = checkpoint(members.withColumnRenamed("bucket", "group"))
    component = F.array(F.col("component").cast("string"))
    classes = F.when(
        F.col("room") < F.col("own"), F.array_append(component, "unlike")
    ).otherwise(component)
    group_weights = (
        rows.select("group", "weight", F.explode(classes).alias("class"))
        .groupBy("group", "class")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("class", "weight").alias("largest"),
            (
                F.sum(F.when(F.col("class") != "unlike", F.col("weight")))
                - F.max("weight")
            ).alias("active_weight"),
            F.max("weight").alias("passive_weight"),
        )
        .filter("active_weight > 0")
    )
    return _build_tiles(
        rows, group_weights, ~F.array_contains(classes, F.col("largest")), search
    )


def _filter_by_shingle_overlap(
    documents: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Keep the documents that share enough shingles with all other components combined for a match to be possible.

    Returns ``own``, the number of exclusive shingles, and ``room``, the maximum number of shingles that a matching
    document may add to the pair's union. A matching document adds at least its exclusive shingles.
    """

    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                [
                    hashes.view(np.int64)
                    for hashes in hash_shingles(texts, search.shingle_words)
                ]
            )

    key = ["doc_id", "version", "n_shingles"]
    with_shingles = documents.select(
        *key,
        "component",
        batch_udf(compute_shingles, "array<long>")("text").alias("shingles"),
    )
    shingles = with_shingles.select(
        *key, "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    shared_counts = (
        shingles.join(
            checkpoint(shingle_flags.filter("crosses")), "shingle", "left_semi"
        )
        .groupBy(*key)
        .count()
    )
    n_exclusive = F.col("n_shingles") - F.col("count")
    max_extra = F.expr(f"100 * count DIV {search.min_percent} - n_shingles")
    return (
        shared_counts.filter(max_extra >= 0)
        .groupBy("doc_id")
        .agg(F.min(n_exclusive).alias("own"), F.max(max_extra).alias("room"))
    )


def _build_tiles(
    rows: DataFrame,
    group_weights: DataFrame,
    is_active: Column,
    search: NearDuplicateConfig,
) -> DataFrame:
    """Hash-partition each group into blocks, active blocks first, and pair each active block with every later one.

    Passive rows are never compared with each other, so a group's cost scales with its size times its active size.
    """
    n_active_blocks = F.ceil(F.col("active_weight") / search.block_shingles)
    # A small active side is cheap to replicate, so its group is split into many small tiles.
    capacity = F.least(
        F.greatest(2 * F.col("active_weight"), F.lit(_MIN_BLOCK_SIZE)),
        F.lit(search.block_shingles),
    )
    n_passive_blocks = F.ceil(F.col("passive_weight") / capacity)
    row_hash = F.xxhash64("doc_id", "group")
    block = F.when(is_active, F.pmod(row_hash, n_active_blocks)).otherwise(
        n_active_blocks + F.pmod(row_hash, n_passive_blocks)
    )
    other_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_active, n_active_blocks + n_passive_blocks).otherwise(n_active_blocks)
        - 1,
    )
    return (
        rows.join(checkpoint(group_weights), "group")
        .select(
            "group",
            "band",
            "component",
            "doc_id",
            block.alias("block"),
            F.explode(other_blocks).alias("other"),
        )
        .filter("other != block")
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .drop("other")
    )


class _Tile:
    """Two blocks of one group, left block first. A tile of adjacent blocks also compares rows within the left one."""

    def __init__(self, rows: Iterator, search: NearDuplicateConfig):
        self.rows, self._search = list(rows), search
        self.components = np.array([row.component for row in self.rows])
        self._sizes = np.array([row.n_shingles for row in self.rows])
        self._registers = np.frombuffer(
            b"".join(row.registers for row in self.rows), "<u2"
        ).reshape(len(self.rows), -1)

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left row's index and its candidates in other components, using the current ``components``."""
        first_row = self.rows[0]
        n_left = sum(row.block == first_row.left for row in self.rows)
        for row_idx in range(n_left):
            start = row_idx + 1 if first_row.right == first_row.left + 1 else n_left
            candidates = start + np.flatnonzero(
                self.components[start:] != self.components[row_idx]
            )
            if len(candidates) and len(
                candidates := self._plausible(row_idx, candidates, first_row.band)
            ):
                yield row_idx, candidates

    def _plausible(self, row_idx: int, candidates: np.ndarray, band: int) -> np.ndarray:
        """Return the candidates that may reach the threshold, most similar first, skipping pairs in earlier bands."""
        search = self._search
        sketch = self._search.sketch
        threshold = self._search.min_percent / 100
        size = self._sizes[row_idx]
        candidate_sizes = self._sizes[candidates]
        candidates = candidates[
            100 * np.minimum(size, candidate_sizes)
            >= search.min_percent * np.maximum(size, candidate_sizes)
        ]
        matches = self._registers[candidates] == self._registers[row_idx]
        # Prune clear non-matches with Hoeffding's bound before computing any log-likelihoods.
        within_bound = matches.sum(
            axis=1, dtype=np.int32
        ) >= sketch.size * threshold - math.sqrt(search.doubt * sketch.size / 2)
        if not within_bound.any():
            return candidates[:0]
        in_earlier_band = (
            matches[within_bound]
            .reshape(-1, search.bands, search.band_registers)[:, :band]
            .all(axis=2)
            .any(axis=1)
        )
        candidates = candidates[within_bound][~in_earlier_band]

        row_registers = self._registers[row_idx]
        candidate_registers = self._registers[candidates]
        stats = (
            (row_registers > candidate_registers).sum(axis=1),
            (row_registers < candidate_registers).sum(axis=1),
            size / (size + self._sizes[candidates]),
        )
        estimate = sketch.similarity(*stats)
        log_likelihood_ratio = sketch.log_likelihood(
            estimate, *stats
        ) - sketch.log_likelihood(threshold, *stats)
        is_plausible = (estimate >= threshold) | (log_likelihood_ratio <= search.doubt)
        return candidates[is_plausible][
            np.argsort(-estimate[is_plausible], kind="stable")
        ]


def _filter_candidates(rows: Iterator, search: NearDuplicateConfig) -> Iterator[tuple]:
    """Yield the rows of a tile that belong to a candidate pair, so that only their texts need to be fetched."""
    tile = _Tile(rows, search)
    has_candidate = np.zeros(len(tile.rows), bool)
    for row_idx, candidates in tile.candidates():
        has_candidate[row_idx] = has_candidate[candidates] = True
    for i in np.flatnonzero(has_candidate):
        row = tile.rows[i]
        tile_fields = row.group, row.left, row.right, row.block, row.band
        yield *tile_fields, row.component, row.doc_id, row.version, row.n_shingles, row.registers


def _verify_candidates(rows: Iterator, search: NearDuplicateConfig) -> Iterator[tuple]:
    """Yield edges between a tile's components, verified by exact Jaccard similarity. The edges form a forest."""
    tile = _Tile(rows, search)
    text_slices = iter_text_slices(
        [pa.array([row.text for row in tile.rows], pa.large_string())]
    )
    shingle_sets = [
        shingles
        for texts in text_slices
        for shingles in hash_shingles(texts, search.shingle_words)
    ]
    for row_idx, candidates in tile.candidates():
        while len(candidates):
            other_idx = candidates[0]
            candidates = candidates[1:]
            n_shared = len(
                np.intersect1d(
                    shingle_sets[row_idx], shingle_sets[other_idx], assume_unique=True
                )
            )
            if 100 * n_shared >= search.min_percent * (
                len(shingle_sets[row_idx]) + len(shingle_sets[other_idx]) - n_shared
            ):
                low, high = sorted(tile.components[[row_idx, other_idx]].tolist())
                tile.components[tile.components == high] = low
                candidates = candidates[tile.components[candidates] != low]
                yield low, high
