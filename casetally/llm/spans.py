"""Remove byte ranges from texts. A span is the half-open interval ``[start, stop)``."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.frames import (
    DOCUMENT_KEY,
    left_join_null_safe,
    batch_udf,
    checkpoint,
    document_key,
    with_struct_fields,
)

SPANS_TYPE = "array<struct<start: int, stop: int>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged


def split_around_spans(text: bytes, spans: list[Span]) -> list[bytes]:
    """Return the parts of a text before, between and after the given merged spans."""
    starts = [0, *(stop for _, stop in spans)]
    stops = [*(start for start, _ in spans), len(text)]
    return [text[start:stop] for start, stop in zip(starts, stops)]


def remove_spans(
    docs: DataFrame, spans: DataFrame, *, min_run: int = 1, as_bytes: bool = False
) -> DataFrame:
    """Remove the given spans from their documents.

    Args:
        docs: The input documents. A null text is treated as zero bytes and stays null.
        spans: Rows with the document key, ``start`` and ``stop``. Overlapping and duplicate spans are allowed.
        min_run: Minimum length in bytes of a merged span. Shorter ones are not removed.
        as_bytes: Return the remaining bytes as binary. Otherwise return a string, dropping the partial UTF-8
            sequences left where a span splits a character.

    Returns:
        ``docs`` with ``remainder``, ``removed_spans`` (the merged spans) and ``n_removed`` (their total bytes).
    """

    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, packed_spans in batches:
            for offset in range(0, len(texts), 256):
                yield _remove_spans_batch(
                    texts.slice(offset, 256),
                    packed_spans.slice(offset, 256),
                    min_run,
                    as_bytes,
                )

    spans_by_doc = checkpoint(
        spans.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(_pack_span()).alias("removed_spans")
        )
    )
    return_type = _removal_schema(as_bytes)
    return with_struct_fields(
        left_join_null_safe(docs, document_key(), spans_by_doc),
        batch_udf(remove_from_batches, return_type)("text", "removed_spans"),
    )


def remove_span_tiers(
    docs: DataFrame, spans: DataFrame, extra_spans: DataFrame, *, as_bytes: bool = False
) -> DataFrame:
    """Remove ``spans`` both on their own and combined with ``extra_spans``, joining the corpus only once.

    Returns:
        The output of :func:`remove_spans` for ``spans``, plus a ``cleaned`` struct with the same three fields for
        both sets of spans combined. ``cleaned.remainder`` is always a string.
    """

    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch[0]), 256):
                texts, base_spans, all_spans = (
                    column.slice(offset, 256) for column in batch
                )
                base_result, cleaned = _remove_spans_batch(
                    texts, base_spans, 1, as_bytes
                ), _remove_spans_batch(texts, all_spans, 1, as_bytes=False)
                field_names = [field.name for field in base_result.type]
                yield pa.StructArray.from_arrays(
                    [*base_result.flatten(), cleaned], [*field_names, "cleaned"]
                )

    tiers = spans.select(
        *DOCUMENT_KEY, _pack_span().alias("removed_spans")
    ).unionByName(
        extra_spans.select(*DOCUMENT_KEY, _pack_span().alias("cleaned")),
        allowMissingColumns=True,
    )
    agg_exprs = [
        F.collect_set(name).alias(name) for name in ("removed_spans", "cleaned")
    ]
    joined = left_join_null_safe(
        docs, document_key(), checkpoint(tiers.groupBy(*DOCUMENT_KEY).agg(*agg_exprs))
    )
    return_type = f"{_removal_schema(as_bytes)}, cleaned struct<{_removal_schema(as_bytes=False)}>"
    return with_struct_fields(
        joined,
        batch_udf(remove_from_batches, return_type)(
            "text", "removed_spans", F.concat("removed_spans", "cleaned")
        ),
    )


def _pack_span() -> Column:
    return F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop")


def _removal_schema(as_bytes: bool) -> str:
    return f"remainder {'binary' if as_bytes else 'string'}, removed_spans {SPANS_TYPE}, n_removed long"


def _remove_spans_batch(
    texts: pa.Array, packed_spans: pa.Array, min_run: int, as_bytes: bool
) -> pa.StructArray:
    remainders, removed_spans = [], []
    for text, doc_spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), packed_spans.to_pylist()
    ):
        merged = merge_spans(divmod(span, 1 << 32) for span in doc_spans or ())
        merged = [(start, stop) for start, stop in merged if stop - start >= min_run]
        if merged:
            parts = split_around_spans(text, merged)
            text = b"".join(
                parts
                if as_bytes
                else (part.decode(errors="ignore").encode() for part in parts)
            )
        remainders.append(text)
        removed_spans.append(merged)
    fields = {
        "remainder": pa.array(remainders, pa.binary()).view(
            pa.binary() if as_bytes else pa.string()
        ),
        "removed_spans": pa.array(removed_spans, ARROW_SPANS_TYPE),
        "n_removed": pa.array(
            [sum(stop - start for start, stop in merged) for merged in removed_spans],
            pa.int64(),
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
