"""Queries that run the corpus operators on the tables in a data directory, with digests for comparing runs."""

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm.byte_bpe import encode_texts
from casetally.llm.chat_template import parse_turns, unescape
from casetally.llm.chat_windows import WindowBudget, format_conversations
from casetally.llm.chunk_dedup import remove_repeated_chunks
from casetally.llm.decontamination import decontaminate
from casetally.llm.frames import checkpoint, map_consecutive_groups, store
from casetally.llm.near_duplicates import group_near_duplicates
from casetally.llm.quality_rules import apply_quality_rules
from casetally.llm.suffix_dedup import remove_repeated_strings
from casetally.llm.token_files import read_token_files, write_token_files
from casetally.llm.vocabulary import resolve_tokenizer_path
from casetally.llm.warc_captures import assemble_captures, resolve_revisits
from casetally.llm.warc_files import read_records, write_archives
from casetally.storage.workspace import resolve_output_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Test set items, which must not leak into the training data.
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, which must contain at least the :data:`SCHEMAS` columns that its operator needs."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC transactions, then read the archives back and return each page's payload metadata."""
    output_dir = resolve_output_folder(spark, output)
    write_archives(
        read_table(spark, data_dir, "pages"), output_dir, datetime.now(timezone.utc)
    )
    response_fields = [
        f"response.{name}"
        for name in ("record_type", "refers_to", "payload_bytes", "payload_sha1")
    ]
    transactions = assemble_captures(
        store(read_records(spark, output_dir, payloads=False))
    )
    is_complete = (
        F.isnotnull("response") & (F.size("requests") == 1) & (F.size("metadata") == 1)
    )
    captures = transactions.filter(
        F.assert_true(is_complete, "A capture lacks one of its records").isNull()
    ).select(
        "capture_id",
        F.get("metadata", 0)["fields"]["page-id"].cast("long").alias("page_id"),
        F.struct(*response_fields).alias("response"),
    )
    resolved_response = F.coalesce("original.response", "response")
    return resolve_revisits(checkpoint(captures)).select(
        "page_id",
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_sha1"].alias("payload_digest"),
        "response.record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def deduplicate_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the chunks that occurred earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_removal_count_columns(),
        "removed_spans",
        F.col("remainder").alias("text"),
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded bytes."""
    return token_round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def remove_long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and return removal statistics for each document.

    A repeated 50-word passage can be shorter than 400 bytes. ``text`` is the document with both kinds of duplicate
    removed, and ``n_repeated`` is the number of bytes that they cover together.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_strings(docs, words=50, apart=True, as_bytes=True).select(
        "doc_id",
        *_removal_count_columns(),
        F.sha2(F.coalesce("remainder", F.lit(b"")), 256).alias("kept_sha256"),
        F.col("cleaned.n_removed").alias("n_repeated"),
        F.col("cleaned.remainder").alias("text"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    evaluated_df = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=count_columns
    )
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "rejected_by",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each document's group of near duplicates, of which the one with the least id is kept."""
    grouped_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as binary token shards, then read back each document's location and checksum."""
    output_dir = resolve_output_folder(spark, output)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        output_dir,
        end_id=1,
        splits_into_words=True,
    )
    return read_token_files(spark, output_dir, with_ids=False)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that each document shares with the benchmark items, and flag contaminated documents."""
    return decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, with digests of the ids and of the decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    return encode_texts(
        docs.select("doc_id", "text"), ranks_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def conversation_digests(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Format turns as windows, parse them back, and hash each conversation's turns and the text in its loss spans."""

    def hash_conversation(windows: Iterator) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for window in windows:
            for role, text in list(parse_turns(window.text))[window.n_context_turns :]:
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(window.text[span["start"] : span["stop"]])
                for span in window.loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(window.text)
            n_windows += 1
        yield window.conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows

    schema = """
        conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
        n_windows long
    """
    windows_df = format_conversations(
        turns_df,
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir),
        budget,
        together=True,
    )
    return map_consecutive_groups(windows_df, ["conv_id"], hash_conversation, schema)


def _removal_count_columns() -> list[Column]:
    return [
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        F.col("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
    ]
