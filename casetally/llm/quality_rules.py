"""A short-circuiting cascade of quality rules, ordered by rejections per unit of cost.

The cascade is a single native Spark expression. Each measure is computed just before the first rule that needs it,
so documents rejected by a cheap rule skip the expensive ones. Rule order affects the reported rejection reason and
the runtime, but never which documents are kept.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.frames import with_struct_fields
from casetally.llm.text_measures import (
    count_characters,
    count_lettered,
    count_repeated_words,
    count_repeats,
    count_symbols,
    let,
    lines_of,
    words_of,
)


@dataclass(frozen=True)
class Measure:
    """A value derived from the text or another measure. ``work`` estimates its cost in bytes scanned by a regex."""

    source: str
    value: Callable[[Column], Column]
    work: Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """A document rejection rule. ``rejects`` is a predicate on the named measures or ``text``; null counts as false."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


@dataclass(frozen=True)
class CascadeStep:
    """A planned rule with its mean incremental cost and rejection rate on the sampled documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


MEASURES = {
    "words": Measure(
        "text", words_of, lambda text: 4 * F.octet_length(text).cast("long")
    ),
    "lines": Measure("text", lines_of, F.octet_length),
    "n_words": Measure("words", F.size, lambda words: F.lit(1)),
    "n_lines": Measure("lines", F.size, lambda lines: F.lit(1)),
    "word_chars": Measure("words", count_characters, lambda words: 8.0 * F.size(words)),
    "n_lettered_words": Measure(
        "words", count_lettered, lambda words: 25.0 * F.size(words)
    ),
    "n_symbols": Measure("text", count_symbols, F.octet_length),
    "n_dup_lines": Measure("lines", count_repeats, lambda lines: 40.0 * F.size(lines)),
    "n_repeat_words": Measure(
        "words",
        count_repeated_words,
        lambda words: F.size(words) * (60 + F.log2(F.size(words) + 1)),
    ),
}

RULES = (
    Rule("too_few_words", ("n_words",), lambda n_words: n_words < 50),
    Rule(
        "repeated_words",
        ("n_repeat_words", "n_words"),
        lambda n_repeated, n_words: n_repeated > 0.5 * n_words,
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda n_repeated, n_lines: n_repeated > 0.5 * n_lines,
    ),
    Rule(
        "symbols",
        ("n_symbols", "n_words"),
        lambda n_symbols, n_words: n_symbols > 0.25 * n_words,
    ),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda n_chars, n_words: ~n_chars.between(2.0 * n_words, 20.0 * n_words),
    ),
    Rule(
        "few_letters",
        ("n_lettered_words", "n_words"),
        lambda n_lettered, n_words: n_lettered < 0.5 * n_words,
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the name of the first rule in the cascade that rejects the document.

    Each row is evaluated on its full text only, regardless of ids and duplicate rows. Null text is treated as empty.

    Args:
        docs: The documents to evaluate.
        rules: The rules to apply, in any order.
        report: Names of count measures in :data:`MEASURES` to add as columns. These are computed for every document.
        sample_rows: Approximate number of documents that :func:`plan_cascade` samples.
    """
    ordered_rules = [
        step.rule for step in plan_cascade(docs, rules, report, sample_rows)
    ]

    def build_rejection_reason(
        remaining_rules: Sequence[Rule], computed: Mapping[str, Column]
    ) -> Column:
        if not remaining_rules:
            return F.lit(None).cast("string")
        rule = remaining_rules[0]
        return _with_measures(
            rule.measures,
            computed,
            lambda updated: F.when(
                _rejection_condition(rule, updated), rule.name
            ).otherwise(build_rejection_reason(remaining_rules[1:], updated)),
        )

    def build_result(computed: Mapping[str, Column]) -> Column:
        counts = [computed[name].cast("long").alias(name) for name in report]
        return F.struct(
            *counts,
            build_rejection_reason(ordered_rules, computed).alias("rejected_by")
        )

    # Spark does not push filters through a generator, so filtering on the result does not recompute it.
    evaluated_df = with_struct_fields(
        docs,
        F.explode_outer(
            F.array(_with_measures(report, _base_measures(), build_result))
        ),
    )
    return evaluated_df.withColumn("kept", F.isnull("rejected_by"))


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    free: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[CascadeStep]:
    """Order the rules greedily on a random sample. Ties go to the cheaper rule, and then to the earlier one.

    Each step picks the rule that rejects the most remaining documents per unit of cost. Measures computed for an
    earlier rule or listed in ``free`` add no cost. Costs are estimated rather than timed, so the order is reproducible.
    """
    measure_names = _resolve_dependencies(
        name for rule in rules for name in rule.measures
    )

    def build_profile(computed: Mapping[str, Column]) -> Column:
        costs = [
            MEASURES[name]
            .work(computed[MEASURES[name].source])
            .cast("double")
            .alias(name)
            for name in measure_names
        ]
        return F.struct(
            F.array(*[_rejection_condition(rule, computed) for rule in rules]).alias(
                "verdicts"
            ),
            *costs
        )

    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    # One row per distinct combination of rule outcomes in the sample.
    outcome_stats = (
        sample_df.select(
            F.inline_outer(
                F.array(_with_measures(measure_names, _base_measures(), build_profile))
            )
        )
        .groupBy("verdicts")
        .agg(
            F.count("*").alias("documents"),
            *[F.sum(name).alias(name) for name in measure_names]
        )
        .collect()
    )

    steps = []
    pending_rules = dict(enumerate(rules))
    computed_names = set(_resolve_dependencies(free))
    while pending_rules:
        n_remaining = max(sum(row.documents for row in outcome_stats), 1)
        rejection_counts = Counter()
        for row in outcome_stats:
            rejection_counts.update(
                {i: row.documents for i in pending_rules if row.verdicts[i]}
            )
        candidates = {}
        for i, rule in pending_rules.items():
            cost = sum(
                row[name]
                for name in _resolve_dependencies(rule.measures)
                if name not in computed_names
                for row in outcome_stats
            )
            candidates[i] = CascadeStep(
                rule, 1 + cost / n_remaining, rejection_counts[i] / n_remaining
            )
        best_idx = max(
            candidates,
            key=lambda i: (
                candidates[i].selectivity / candidates[i].cost,
                -candidates[i].cost,
            ),
        )
        steps.append(candidates[best_idx])
        computed_names.update(
            _resolve_dependencies(pending_rules.pop(best_idx).measures)
        )
        outcome_stats = [row for row in outcome_stats if not row.verdicts[best_idx]]
    return steps


def _base_measures() -> dict[str, Column]:
    return {"text": F.coalesce("text", F.lit(""))}


def _rejection_condition(rule: Rule, computed: Mapping[str, Column]) -> Column:
    return rule.rejects(*[computed[name] for name in rule.measures])


def _resolve_dependencies(names: Iterable[str]) -> list[str]:
    """Return the named measures and their transitive dependencies in topological order."""
    chains = (
        [*_resolve_dependencies([MEASURES[name].source]), name]
        for name in names
        if name != "text"
    )
    return list(dict.fromkeys(name for chain in chains for name in chain))


def _with_measures(
    names: Sequence[str],
    computed: Mapping[str, Column],
    body: Callable[[Mapping[str, Column]], Column],
) -> Column:
    """Apply ``body`` to ``computed`` extended with the named measures, evaluating each measure only once."""
    missing = [name for name in _resolve_dependencies(names) if name not in computed]
    if not missing:
        return body(computed)
    name, measure = missing[0], MEASURES[missing[0]]
    return let(
        measure.value(computed[measure.source]),
        lambda value: _with_measures(names, {**computed, name: value}, body),
    )
