"""Test the corpus pipeline on synthetic documents, each of which targets one stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casetally.llm.frames import store
from casetally.llm.queries import BYTE_RANKS_FILE, SCHEMAS
from casetally.llm.vocabulary import resolve_tokenizer_path
from casetally.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_byte_bpe import load_tiktoken_encoding
from tests.support import rows

CLEAN = generate_text(1, 200)
LONG = generate_text(2, 40_000)
PASSAGE = generate_text(3, 60)
ITEM = generate_text(4, 20)
DOCUMENTS = [
    (1, CLEAN),
    (2, f"{CLEAN} and more"),
    (3, f"{generate_text(5, 90)} ({PASSAGE})"),
    (4, f"[{PASSAGE}] {generate_text(6, 90)}"),
    (5, f"{generate_text(7, 100)} {ITEM}"),
    (6, f"{LONG} {ITEM}."),
    (7, generate_text(8, 60)),
    (7, generate_text(8, 60)),
    (None, generate_text(9, 60)),
    *enumerate(EDGE_CASE_TEXTS, 10),
]
EXPECTED_TEXTS = [
    (None, generate_text(9, 60)),
    (1, CLEAN),
    (3, f"{generate_text(5, 90)} ()"),
    (4, f"[] {generate_text(6, 90)}"),
    (6, f"{LONG} ."),
    (7, ""),
    (7, ""),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    create_small_df(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_is_applied_and_preserves_other_columns(spark, data_dir):
    conflicting_columns = ["kept", "remainder", "contaminated", "column_0"]
    docs = with_conflicting_columns(
        documents(spark, DOCUMENTS), *conflicting_columns
    ).withColumn("n_chars", F.length("text"))
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for doc_id, in rows(docs, "doc_id")])
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 4, 5, 6, 7, 7],
        *[[None, 1, 3, 4, 5, 6, 7, 7]] * 2,
        [None, 1, 3, 4, 6, 7, 7],
    ]
    assert rows(docs, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in EXPECTED_TEXTS
    ]
    assert set(rows(docs, *conflicting_columns)) == {
        ("mine",) * len(conflicting_columns)
    }
    assert_input_columns_preserved(docs)


@pytest.mark.parametrize(
    ("given", "final"),
    [(DOCUMENTS, EXPECTED_TEXTS), ([], [])],
    ids=["documents", "none"],
)
def test_run_returns_token_ids_of_remaining_documents(spark, data_dir, given, final):
    documents(spark, given).write.parquet(f"{data_dir}/documents.parquet")
    reference_tokenizer = load_tiktoken_encoding(
        resolve_tokenizer_path(BYTE_RANKS_FILE)
    )
    expected = [
        (doc_id, reference_tokenizer.encode_ordinary(text)) for doc_id, text in final
    ]
    assert rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids") == expected


def test_removes_repeated_passage_of_fifty_short_words(spark, data_dir):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in [("é", 50), ("b", 49)]
    )
    assert len(at_threshold.encode()) < 400
    texts = [
        f"one {at_threshold} two",
        f"{at_threshold}\nthree",
        f"four {below_threshold} five",
        f"six {below_threshold}",
    ]
    result = corpus_pipeline.cut_long_repeats(
        spark, documents(spark, list(enumerate(texts))), data_dir
    )
    assert rows(result, "doc_id", "text") == list(
        enumerate(["one  two", "\nthree", *texts[2:]])
    )
