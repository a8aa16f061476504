"""Test SetSketch, connected components and near-duplicate grouping against a brute-force all-pairs reference."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from casetally.llm import near_duplicates
from casetally.llm.components import connected_components
from casetally.llm.near_duplicates import (
    NearDuplicateConfig,
    _filter_by_shingle_overlap,
    group_near_duplicates,
)
from casetally.llm.set_sketch import SetSketch, hash_shingles
from casetally.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_duplicate_groups(
    rows: list[tuple[int, str | None]],
) -> list[tuple[int, int, bool]]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    pairs = itertools.combinations(
        [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 175 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    labels = reference_connected_components(shingle_sets, edges)
    return [
        (len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def random_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def test_hashed_shingles_preserve_set_sizes_and_intersections():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b\nc  d",
        "a b c d e",
        "a a a a a a a",
        "ab c d",
        "b a c d",
        "É",
        "é",
    ]
    hashed = hash_shingles(pa.array(texts), 5)
    expected = [shingles(text) for text in texts]
    for i, j in itertools.product(range(len(texts)), repeat=2):
        assert len(np.intersect1d(hashed[i], hashed[j])) == len(
            expected[i] & expected[j]
        )


def test_sketch_merge_is_exact_regardless_of_batching():
    sketch = SetSketch(260)
    elements = random_hashes(0, 5000)
    for split_index in (1, 40, 2500):
        first, second, empty = sketch.registers(
            [elements[:split_index], elements[split_index:], elements[:0]]
        )
        (expected,) = sketch.registers([elements])
        assert (sketch.merge(sketch.merge(first, empty), second) == expected).all()


@pytest.mark.parametrize("scale", [1, 10, 300])
def test_registers_collide_independently_at_jaccard_similarity_rate(scale):
    sketch = SetSketch(260)
    unions = [random_hashes(seed, 8 * scale) for seed in range(300)]
    first = sketch.registers([union[: 7 * scale] for union in unions])
    second = sketch.registers([union[scale:] for union in unions])
    assert (first == second).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        0.75**5, abs=0.015
    )
    observed = (
        (first > second).sum(axis=1),
        (first < second).sum(axis=1),
        np.float64(0.5),
    )
    estimates = sketch.similarity(*observed)
    assert estimates.mean() == pytest.approx(0.75, abs=0.006)
    assert estimates.std() < 0.032
    for delta in (-0.01, 0.01):
        assert (
            sketch.log_likelihood(estimates, *observed)
            > sketch.log_likelihood(estimates + delta, *observed)
        ).all()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((299, leaf) for leaf in range(200, 230)),
    ]
    edges += [(rng.randrange(-80, 0), rng.randrange(-80, 0)) for _ in range(60)]
    labels = reference_connected_components(set(itertools.chain(*edges)), edges)
    actual = connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


@pytest.mark.parametrize("block_shingles", [500_000, 3000])
def test_groups_match_brute_force(spark, block_shingles):
    rng = random.Random(1)
    passage = generate_text(1, 130)
    # Cover copies on both sides of the threshold, a chain with dissimilar ends, and documents that share only a passage.
    texts = [
        apply_random_edits(generate_text(2, 150), rng.randrange(2, 5), rng)
        for _ in range(70)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, _: apply_random_edits(text, 3, rng),
        initial=generate_text(3, 150),
    )
    texts += [
        f"{passage} {generate_text(100 + i, rng.randrange(15, 60))}" for i in range(50)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        generate_text(4, 20_000),
        apply_random_edits(generate_text(4, 20_000), 100, rng),
    ]
    texts += [generate_text(5, 80)] * 30
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = group_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(block_shingles=block_shingles)
    )
    assert collect_in_input_order(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(rows)


def test_overlap_filter_prunes_documents_sharing_only_boilerplate(spark):
    def make_boilerplate_row(doc_id, component, num_extra_words):
        text = (
            f"{generate_text(1, 104)} {generate_text(100 + component, num_extra_words)}"
        )
        return doc_id, 0, len(shingles(text)), component, text

    # The boilerplate has 100 shingles. The last two documents share all their shingles but are already in one component.
    rows = [
        make_boilerplate_row(*args)
        for args in [(1, 1, 0), (2, 2, 33), (3, 3, 34), (4, 4, 60), (5, 4, 60)]
    ]
    df = create_small_df(
        spark,
        rows,
        "doc_id long, version int, n_shingles long, component long, text string",
    )
    assert sorted(
        row.doc_id
        for row in _filter_by_shingle_overlap(df, NearDuplicateConfig()).collect()
    ) == [1, 2]


def make_templated_pages(unique_word_counts: list[int]) -> list[tuple[int, str]]:
    template = generate_text(1, 154)
    return [
        (doc_id, template + "".join(f" p{doc_id}w{i}" for i in range(count)))
        for doc_id, count in enumerate(unique_word_counts)
    ]


@pytest.mark.parametrize(
    "fewest_own_words", [15, 26], ids=["some linked", "none linked"]
)
def test_templated_pages_are_grouped_without_all_pairs_comparison(
    spark, monkeypatch, fewest_own_words
):
    captured_tiles = []
    original_remaining_tiles = near_duplicates._remaining_tiles

    def spy_remaining_tiles(*args):
        captured_tiles.append(original_remaining_tiles(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    rows = make_templated_pages(
        random.Random(2).choices(range(fewest_own_words, 50), k=300)
    )
    result = group_near_duplicates(documents(spark, rows))
    assert collect_in_input_order(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(rows)
    assert all(tiles.isEmpty() for tiles in captured_tiles)


def test_finds_templated_duplicates_that_match_no_bucket_leader(spark):
    # With one register per band, the earliest pages are the leaders of nearly every bucket.
    rows = make_templated_pages([30] * 120)
    rows += [
        (1000 + doc_id, text.rsplit(" ", num_dropped)[0] + " end")
        for (doc_id, text), num_dropped in zip(rows[60:], range(1, 29))
    ]
    result = group_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(bands=12, band_registers=1)
    )
    assert collect_in_input_order(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(rows)


def test_remaining_tiles_skip_member_pairs_that_cannot_match(spark):
    members = [(7, 0, i, i, 100, 30, 40 if i == 0 else 20) for i in range(50)]
    schema = "bucket long, band int, component long, doc_id long, weight long, own long, room long"
    tiles = near_duplicates._remaining_tiles(
        create_small_df(spark, members, schema), NearDuplicateConfig()
    ).collect()
    assert sorted((row.doc_id, row.block) for row in tiles) == [
        (0, 0),
        *[(i, 1) for i in range(1, 50)],
    ]


def test_inclusive_threshold_with_null_ids_duplicate_ids_and_conflicting_columns(spark):
    words = [f"w{i}" for i in range(104)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:79])
    below_threshold = " ".join(words[26:])
    rows = [
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (None, full_text),
        (5, "x y"),
        (5, "x y"),
        (6, "x y"),
        (6, below_threshold),
    ]
    result = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept", "component", "node")
    )
    expected = [(1, True), (1, False), (3, True), (None, True), *[(3, False)] * 4]
    assert collect_in_input_order(result, "component_id", "kept") == expected
    assert_input_columns_preserved(result)


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
