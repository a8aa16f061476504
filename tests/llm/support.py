"""Synthetic documents and helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.session import create_small_df

# Texts that tend to break tokenizers, byte offsets and splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "one",
    "Ünïcödé ÉCOLE straße İstanbul 日本語のテキスト。🙂🙃 é ́x ΟΔΟΣ Σ",
    "nul\x00byte \x1c\x1d\x1e\x1f sep\x85next   nbsp   em 　 wide   line ﻿ bom",
    "it's  they're   we'll 'd 'S 12345 3.14 ½ !!! ?  \n  trailing  ",
    "end.\nNext,\n\n  \nline...'s a.'s b,́ \r\nc.d",
    "<|endoftext|> <|startoftext|>x </s>[INST]",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text from a fixed vocabulary of synthetic words."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def _make_word(word_id: int) -> str:
    syllables = ["ka", "lo", "mi", "né", "su", "tor", "vü", "zel", "ash", "bri"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from ``(doc_id, text)`` pairs, with the input index in the ``row`` column."""
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    return create_small_df(
        spark, indexed_rows, "row long, doc_id long, text string"
    ).repartition(partitions, "row")


def collect_in_input_order(result: DataFrame, *columns: str) -> list:
    """Collect the given columns from a DataFrame derived from :func:`documents`, in input order."""
    rows = sorted(result.select("row", *columns).collect())
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    default_names = ("doc", "version", "key", "found", "fields", "start", "stop", "a.b")
    return df.withColumns(
        {name: F.lit("mine") for name in (*default_names, *extra_names)}
    )


def assert_input_columns_preserved(result: DataFrame) -> None:
    """Assert that the default columns added by :func:`with_conflicting_columns` are unchanged."""
    preserved_df = result.select(
        "doc", "version", "key", "found", "fields", "start", "stop", "`a.b`"
    ).distinct()
    assert [tuple(row) for row in preserved_df.collect()] == [("mine",) * 8]
