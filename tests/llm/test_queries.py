"""Test the corpus queries on the sample tables against SQL, tokenizer library and brute-force references."""

import hashlib
import os
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from casetally.llm import queries, statements
from casetally.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS
from tests.llm.test_byte_bpe import load_tiktoken_encoding
from tests.llm.test_quality_rules import COUNT_COLUMNS, reference_counts
from tests.llm.test_suffix_dedup import (
    reference_remove_repeats_and_passages,
    reference_remove_repeats,
)
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Return a directory with the smallest sample tables plus synthetic edge-case texts and duplicate pages."""
    extra_records = {
        "documents": [
            {"doc_id": 10**6 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            {"page_id": -i, "html": html}
            for i, html in enumerate([None, "x" * 999, "é" * 500] * 3, 1)
        ],
        "benchmark": [{"item_id": -1, "text": "IT'S they"}],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, records in extra_records.items():
        sample = pq.read_table(
            os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(records, sample.schema)]
        )
        pq.write_table(combined, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archive_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["archives", "near duplicates", "benchmark"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for view in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        assert_same_rows(
            query(spark, data_dir).toArrow(), connection.sql(statement).to_arrow_table()
        )


def test_encode_documents(spark, data_dir, texts):
    encoded = load_tiktoken_encoding(
        resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
    ).encode_ordinary_batch(list(texts.values()))
    assert rows(queries.encode_documents(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for (doc_id, text), ids in zip(texts.items(), encoded)
    ]


def test_export_token_files(spark, data_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    encoded = [
        np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for text in texts.values()
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = zip(texts, starts, map(len, encoded), map(zlib.crc32, encoded))
    assert rows(queries.export_token_files(spark, data_dir)) == list(expected)


def test_remove_long_repeats(spark, data_dir, texts):
    sizes = [len(text.encode()) for text in texts.values()]
    remainders = reference_remove_repeats(list(texts.values()), 400)
    nullable_texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result = queries.remove_long_repeats(spark, data_dir)
    assert rows(result.withColumn("n_spans", result.n_spans > 0)) == [
        (
            doc_id,
            size,
            size - len(remainder),
            size > len(remainder),
            sha256(remainder),
            *cleaned,
        )
        for doc_id, size, remainder, cleaned in zip(
            texts,
            sizes,
            remainders,
            reference_remove_repeats_and_passages(nullable_texts, 400, 50),
        )
    ]


def test_remove_long_repeats_strips_short_word_passages_from_cleaned_text(
    spark, tmp_path
):
    passage = " ".join(f"a{i}" for i in range(51))
    below_threshold = " ".join(f"b{i}" for i in range(49))
    input_texts = [
        f"one {passage} two",
        f"three {passage} four",
        f"five {below_threshold}",
        f"six {below_threshold}",
    ]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": input_texts}),
        tmp_path / "documents.parquet",
    )
    cleaned = [
        (len(passage), "one  two"),
        (len(passage), "three  four"),
        (0, input_texts[2]),
        (0, input_texts[3]),
    ]
    assert rows(queries.remove_long_repeats(spark, str(tmp_path))) == [
        (doc_id, len(text), 0, 0, sha256(text.encode()), *cleaned[doc_id])
        for doc_id, text in enumerate(input_texts)
    ]


def test_deduplicate_chunks_empties_later_duplicates(spark, data_dir, texts):
    seen, num_duplicates = set(), 0
    for doc_id, n_bytes, n_removed, *_, remainder in rows(
        queries.deduplicate_chunks(spark, data_dir)
    ):
        assert len((remainder or "").encode()) == n_bytes - n_removed
        if texts[doc_id] in seen and n_bytes >= 96:
            assert remainder == ""
            num_duplicates += 1
        seen.add(texts[doc_id])
    assert num_duplicates


def test_quality_verdicts(spark, data_dir, texts):
    for doc_id, *counts, base_failed, kept in rows(
        queries.quality_verdicts(spark, data_dir),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    ):
        assert tuple(counts) == reference_counts(texts[doc_id])
        assert base_failed == (counts[0] < 50 or 2 * counts[-1] > counts[0])
        assert not (base_failed and kept)
