"""Test text metrics against a pure Python reference, plus rule ordering and short-circuiting in the cascade."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from casetally.llm import quality_rules
from casetally.llm.quality_rules import (
    RULES,
    Measure,
    Rule,
    apply_quality_rules,
    plan_cascade,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a", "b", "ab", "🙂", "#", " ", " ", "\n", "\r"], k=length)
        )
        for length in range(150)
    ]
    # The long text has enough trigrams for some of their 32-bit hashes to collide.
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_text(1, 250_000),
        "la " * 50_000,
    ]
    result = apply_quality_rules(
        documents(spark, list(enumerate(texts))), report=COUNT_COLUMNS
    )
    assert collect_in_input_order(result, *COUNT_COLUMNS) == [
        reference_counts(text) for text in texts
    ]


def test_each_rule_rejects_violating_text_and_keeps_prose(spark):
    texts_by_reason = {
        None: generate_text(1, 50),
        "too_few_words": generate_text(1, 49),
        "repeated_words": f"{generate_text(2, 40)} {generate_text(2, 40)}",
        "repeated_lines": "\n".join([generate_text(3, 200), *["Menu"] * 5]),
        "symbols": generate_text(4, 80).replace(" ", "### "),
        "word_length": " ".join(
            generate_text(seed, 5).replace(" ", "") for seed in range(60)
        ),
        "few_letters": " ".join([generate_text(5, 29), *map(str, range(1000, 1031))]),
    }
    result = apply_quality_rules(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in texts_by_reason.values()]),
            "kept",
        )
    )
    assert collect_in_input_order(result, "rejected_by", "kept") == [
        (reason, reason is None) for reason in texts_by_reason
    ]
    assert_input_columns_preserved(result)


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_rows(spark):
    texts = [
        f"# {generate_text(seed, 30)} {generate_text(seed, 30)}" for seed in range(6)
    ] + [generate_text(seed, 60) for seed in range(4)]
    expensive_rule = next(rule for rule in RULES if rule.name == "repeated_words")
    noop_rule = Rule("idle", ("n_lines",), lambda n: n > 9)
    cheap_rule = Rule("cheap", ("n_symbols",), lambda n: n > 0)
    docs = documents(spark, list(enumerate(texts)))
    steps = plan_cascade(docs, [expensive_rule, noop_rule, cheap_rule])
    assert [(step.rule, step.selectivity) for step in steps] == [
        (cheap_rule, 0.6),
        (noop_rule, 0),
        (expensive_rule, 0),
    ]
    assert (
        plan_cascade(
            docs, [noop_rule, cheap_rule, expensive_rule], free=["n_repeat_words"]
        )[0].rule
        == expensive_rule
    )


def test_rejected_documents_skip_later_measures(spark, monkeypatch):
    raising_measure = Measure(
        "text",
        lambda text: F.when(text == "", F.raise_error("reached")).otherwise(0),
        F.length,
    )
    monkeypatch.setitem(quality_rules.MEASURES, "trap", raising_measure)
    rules = [RULES[0], Rule("later", ("trap",), lambda value: value > 0)]
    result = apply_quality_rules(
        documents(spark, [(1, None), (2, ""), (3, generate_text(1, 60))]),
        rules,
        sample_rows=0,
    )
    assert collect_in_input_order(result.filter("kept"), "doc_id") == [3]


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    apply_quality_rules(
        spark.range(9).select(F.col("id").cast("string").alias("text"))
    ).filter("kept").explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
