"""Split conversations into training windows that fit a token budget.

Prefix sums of per-turn token counts first split a conversation into sections of a few dozen windows, so that no
conversation has to fit in one task, and then determine which whole turns go in each window. A window repeats the
system turn and some recent history as context. Every assistant turn is a training target in exactly one window and
is masked from the loss wherever it is repeated.
"""

import bisect
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.chat_template import BOS_TOKEN, split_markers, format_turn_parts
from casetally.llm.frames import batch_udf, checkpoint, map_groups
from casetally.llm.spans import SPANS_TYPE
from casetally.llm.vocabulary import SPLIT_PATTERN, read_ranks
from casetally.operators.evaluation import broadcast_if_small
from casetally.operators.ordering import scan_in_order

WINDOW_SCHEMA = f"""
    conv_id long, first_turn long, n_context_turns int, n_tokens long, over_budget boolean, text string,
    loss_spans {SPANS_TYPE}
"""

# The tokenizer fails on a run of a million similar characters. Splitting before a space does not change the tokens.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,20000}(?= \S|\Z)|.{1,20000}", re.DOTALL)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    Attributes:
        tokens: Maximum number of tokens per window. Each template marker counts as one token.
        history_turns: Maximum number of earlier turns repeated as context, excluding the system turn.
        history_tokens: Maximum total number of tokens in those turns.
        section_windows: Section size as a multiple of ``tokens``. Each section starts a new window.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_windows: int = 64

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens or self.section_windows < 1:
            raise ValueError(
                "The history must be smaller than the budget, and a section must hold a window"
            )

    @property
    def section_tokens(self) -> int:
        """Number of tokens between the starts of consecutive sections."""
        return self.tokens * self.section_windows


class _Turn(NamedTuple):
    role: str
    text: str
    n_tokens: int


def format_conversations(
    turns: DataFrame,
    ranks_path: str,
    budget: WindowBudget = WindowBudget(),
    *,
    together: bool = False,
) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to :data:`WINDOW_SCHEMA`, dropping other columns.

    Rows are ordered by ``turn`` (nulls last), then by role and text prefix. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Text is never
    truncated: a turn that does not fit alongside the system turn gets a window flagged ``over_budget``.

    In the output, ``first_turn`` is the zero-based index of the window's first new turn and serves as the sort key
    within a conversation. The first ``n_context_turns`` turns in ``text`` are repeated context. ``loss_spans`` holds
    the code point offsets of the escaped text of each new assistant turn.

    With ``together``, each conversation's windows are contiguous and sorted, for consumers that need to stream them.
    This adds a shuffle only for the windows of multi-section conversations.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", role, text)
    # Sort keys are sampled and shared between tasks, so keep the full text out of the key.
    sort_key = F.struct(
        F.isnull("turn"), "turn", "role", F.substring("text", 1, 32), F.xxhash64("text")
    )

    # Upper bound on a turn's token count, even after escaping. It shows that most conversations fit in one section.
    max_tokens = 2 * (F.octet_length("role").cast("long") + F.octet_length("text")) + 3
    sizes_df = rows.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(max_tokens).alias("most_tokens")
    )
    long_ids_df = broadcast_if_small(
        checkpoint(sizes_df.filter(F.col("most_tokens") > budget.section_tokens))
    )
    broadcast_ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    short_df, long_df = (
        _count_tokens(
            rows.join(
                long_ids_df, F.col("conv_id").eqNullSafe(F.col("long_id")), join_type
            ),
            broadcast_ranks,
        )
        for join_type in ("left_anti", "left_semi")
    )
    short_windows_df = map_groups(
        short_df,
        ["conv_id"],
        [sort_key],
        partial(_build_windows, budget=budget),
        WINDOW_SCHEMA,
    )
    sections_df = _assign_sections(
        checkpoint(long_df.withColumn("order", sort_key).drop("turn")), budget
    )
    long_windows_df = map_groups(
        sections_df,
        ["conv_id", "section"],
        ["position"],
        partial(_build_section_windows, budget=budget),
        WINDOW_SCHEMA,
    )
    return short_windows_df.union(
        long_windows_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "first_turn"
        )
        if together
        else long_windows_df
    )


def _assign_sections(rows: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``position`` and a ``section`` using distributed prefix sums.

    A section's first turn carries the latest ``system`` turn. The turns just before a section are copied into it as
    history and flagged ``lent``.
    """
    prefix_sums_df = scan_in_order(
        rows,
        ["order"],
        ["conv_id"],
        total_before={"position": F.lit(1), "offset": F.col("n_tokens")},
        last_before={
            "previous_tokens": F.col("n_tokens"),
            "system": F.when(F.col("role") == "system", F.struct("text", "n_tokens")),
        },
    )
    shifts = (-F.col("previous_tokens"), 0, budget.history_tokens)
    prev_section, current_section, last_section = (
        F.floor((F.col("offset") + shift) / budget.section_tokens) for shift in shifts
    )
    exploded_df = prefix_sums_df.withColumn(
        "section", F.explode(F.sequence(current_section, last_section))
    )
    system = F.when(current_section != prev_section, F.col("system"))
    is_history = F.col("section") != current_section
    return exploded_df.select(
        "conv_id",
        *_Turn._fields,
        "position",
        "section",
        system.alias("system"),
        is_history.alias("lent"),
    )


def _count_tokens(rows: DataFrame, broadcast_ranks: Broadcast) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )

        def count_turn_tokens(role: str, text: str) -> int:
            parts = split_markers("".join(format_turn_parts(role, text)))
            chunks = (
                chunk
                for plain_text in parts[::2]
                for chunk in _TEXT_CHUNK_PATTERN.findall(plain_text)
            )
            return len(parts[1::2]) + sum(
                len(encoding.encode_ordinary(chunk)) for chunk in chunks
            )

        for roles, texts in batches:
            yield pa.array(
                map(count_turn_tokens, roles.to_pylist(), texts.to_pylist()), pa.int64()
            )

    return rows.withColumn(
        "n_tokens", batch_udf(count_batch_tokens, "long")("role", "text")
    )


def _build_section_windows(section: Iterator, budget: WindowBudget) -> Iterator[tuple]:
    rows = list(section)
    start = sum(row.lent for row in rows)
    system = [
        _Turn(role="system", **row.system)
        for row in rows[start : start + 1]
        if row.system
    ]
    return _build_windows(rows, budget, start, system, skipped=rows[0].position)


def _build_windows(
    rows: Iterable,
    budget: WindowBudget,
    start: int = 0,
    system: Sequence[_Turn] = (),
    skipped: int = 0,
) -> Iterator[tuple]:
    """Yield windows from row ``start`` onward, with the ``system`` turn, if any, as context.

    ``skipped`` is the number of turns in the conversation that precede ``rows``.
    """
    rows = list(rows)
    turns = [_Turn(row.role, row.text, row.n_tokens) for row in rows]
    prefix_sums = list(accumulate((turn.n_tokens for turn in turns), initial=0))

    while start < len(turns):
        if turns[start].role == "system":
            system = []
        remaining_tokens = budget.tokens - 1 - sum(turn.n_tokens for turn in system)
        history_budget = max(
            min(budget.history_tokens, remaining_tokens - turns[start].n_tokens), 0
        )
        history_start = max(
            bisect.bisect_left(prefix_sums, prefix_sums[start] - history_budget),
            start - budget.history_turns,
        )
        history = [turn for turn in turns[history_start:start] if turn.role != "system"]

        remaining_tokens -= sum(turn.n_tokens for turn in history)
        stop = max(
            bisect.bisect_right(prefix_sums, prefix_sums[start] + remaining_tokens) - 1,
            start + 1,
        )
        if stop < len(turns):
            # A prompt without its response gives no training signal, so defer it to the next window.
            stop = max(
                (i + 1 for i in range(start, stop) if turns[i].role == "assistant"),
                default=stop,
            )

        yield rows[0].conv_id, skipped + start, *_render_window(
            [*system, *history], turns[start:stop], budget
        )
        system = [turn for turn in turns[start:stop] if turn.role == "system"][
            -1:
        ] or system
        start = stop


def _render_window(
    context_turns: list[_Turn], new_turns: list[_Turn], budget: WindowBudget
) -> tuple:
    parts = [BOS_TOKEN]
    length = len(BOS_TOKEN)
    loss_spans = []
    for i, turn in enumerate(context_turns + new_turns):
        opening, text, closing = format_turn_parts(turn.role, turn.text)
        if i >= len(context_turns) and turn.role == "assistant":
            loss_spans.append(
                (length + len(opening), length + len(opening) + len(text))
            )
        parts += opening, text, closing
        length += len(opening) + len(text) + len(closing)
    n_tokens = 1 + sum(turn.n_tokens for turn in context_turns + new_turns)
    return (
        len(context_turns),
        n_tokens,
        n_tokens > budget.tokens,
        "".join(parts),
        loss_spans,
    )
