"""From raw documents to token ids: quality rules, near duplicates, long repeats, test passages, and encoding.

Every stage takes the documents that the one before it kept. All but the last return the columns they were given,
whatever their names, with ``n_chars`` counted anew where the text has changed. Null and empty texts, null and shared
ids, repeated rows and empty tables pass through each stage as its operator defines.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm.decontamination import decontaminate
from casetally.llm.frames import store
from casetally.llm.near_duplicates import group_near_duplicates
from casetally.llm.quality_rules import apply_quality_rules
from casetally.llm.queries import read_table, token_round_trip
from casetally.llm.suffix_dedup import remove_repeated_strings


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return _apply_operator(docs, lambda df: apply_quality_rules(df).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep, of each group of near duplicates, the document with the least id."""
    return _apply_operator(docs, lambda df: group_near_duplicates(df).filter("kept"))


def cut_long_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes or 50 words. Documents are retained even if left empty."""
    return _apply_operator(
        docs,
        lambda df: _replace_text_with_remainder(remove_repeated_strings(df, words=50)),
    )


def remove_test_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the ``benchmark`` table and remove matching passages from the rest."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_operator(
        docs,
        lambda df: _replace_text_with_remainder(
            decontaminate(df, benchmark_df).filter("NOT contaminated")
        ),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token ids and the digest of the decoded bytes."""
    return token_round_trip(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_long_repeats),
    ("decontamination", remove_test_passages),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator with passthrough columns temporarily renamed so that its output cannot overwrite them."""
    standard_columns = ("doc_id", "text", "n_chars")
    temp_names = [
        name if name in standard_columns else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def _replace_text_with_remainder(docs: DataFrame) -> DataFrame:
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("remainder") != F.col("text"), F.length("remainder"))
        docs = docs.withColumn(
            "n_chars",
            F.coalesce(new_length.cast(docs.schema["n_chars"].dataType), "n_chars"),
        )
    return docs.withColumn("text", F.col("remainder"))
