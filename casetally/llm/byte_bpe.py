"""Byte-level BPE implemented in SQL and run by an in-process DuckDB in each partition, without a shuffle.

Each word is represented as one row per token. A recursive query joins these rows to the merge table and merges each
word's leftmost lowest-rank pair until no mergeable pair remains. Decoding is an ordered aggregation. The token ids
match those of tiktoken without special tokens.
"""

import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casetally.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from casetally.llm.frames import batch_udf, with_struct_fields
from casetally.llm.vocabulary import (
    Encoder,
    CachingEncoder,
    compile_split_pattern,
    encode_by_segments,
    concat_lists,
    read_ranks,
)

# Each row holds a token, its byte offsets and the next token. Rank and offsets are packed into 21 bits each so that a
# single aggregation finds the leftmost lowest-rank pair. The pair's second row becomes the merged token.
MERGE_SQL = """
WITH RECURSIVE state(word, start, stop, token, next_token, finished) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min((rank::BIGINT << 42) | (start::BIGINT << 21) | (start + width)) AS pair
            FROM state JOIN merges ON token = left_token AND next_token = right_token
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 42)::INT AS rank,
                ((pair >> 21) & 2097151)::INT AS pair_start, (pair & 2097151)::INT AS pair_stop
            FROM best
        )
        SELECT word, if(stop = pair_stop, pair_start, start), stop, if(stop = pair_stop, rank, token),
            if(stop = pair_start, rank, next_token), rank IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT finished AND start IS DISTINCT FROM pair_start
    )
)
SELECT start, token FROM state WHERE finished ORDER BY start
"""

# Aggregate bytes as hex strings because a token may not be valid UTF-8.
DECODE_SQL = """
SELECT line, CASE WHEN count(hex) = count(*) THEN unhex(string_agg(hex, '' ORDER BY position)) END
FROM token_rows LEFT JOIN tokens USING (token)
GROUP BY line
"""

# Each merge in a word costs one query iteration, so longer words are processed in chunks of this many bytes.
_PART_BYTES = 128
_OVERLAP = 6
# Batch size per query, in bytes or token ids, to bound memory usage.
_QUERY_ROWS = 1 << 17
_PACKED_LIMIT = 1 << 21


def encode_texts(
    docs: DataFrame, ranks_path: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column. Null and empty texts yield no ids; other columns are not read.

    ``round_trip`` also adds ``decoded`` as :func:`decode_ids` would, but without a second Python process per task.
    """
    tokens, merges = _build_vocabulary_tables(read_ranks(ranks_path))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tokens, merges, compile_split_pattern())
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _database(broadcast_model.value[0]) as database:
            encoder = _BpeEncoder(database, *broadcast_model.value)
            segment_encoder = CachingEncoder(
                partial(
                    encoder.encode_segments,
                    encode_words=CachingEncoder(encoder.encode_words),
                )
            )
            for texts in iter_text_slices(batches, 2 << 20):
                fields = {"ids": encode_by_segments(texts, segment_encoder)}
                if round_trip:
                    fields["decoded"] = _decode(database, fields["ids"])
                yield pa.StructArray.from_arrays(fields.values(), list(fields))

    output_schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return with_struct_fields(docs, batch_udf(encode_batches, output_schema)("text"))


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into ``decoded`` bytes: empty for a null or empty list, and null if any id is null or unknown."""
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(
        _build_token_table(read_ranks(ranks_path))
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _database(broadcast_tokens.value) as database:
            for id_lists in batches:
                yield _decode(database, id_lists)

    return df.withColumn("decoded", batch_udf(decode_batches, "binary")("ids"))


def _database(tokens: pa.Table) -> duckdb.DuckDBPyConnection:
    """Create a task-local, in-memory DuckDB database containing the ``tokens`` table."""
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    database.from_arrow(tokens).select("token, hex(bytes) AS hex").create("tokens")
    return database


def _build_token_table(ranks: dict[bytes, int]) -> pa.Table:
    return pa.table(
        {
            "token": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(ranks, pa.large_binary()),
        }
    )


def _build_vocabulary_tables(ranks: dict[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the token table and the merge table, which lists every token pair that concatenates to another token."""
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _PACKED_LIMIT
    ):
        raise ValueError(
            f"A vocabulary needs a token for every byte, and ranks below {_PACKED_LIMIT}"
        )
    merges = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank, len(token))
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 4).T
    return _build_token_table(ranks), pa.table(
        list(columns), ["left_token", "right_token", "rank", "width"]
    )


def _decode(database: duckdb.DuckDBPyConnection, id_lists: pa.ListArray) -> pa.Array:
    """Decode lists of token ids to bytes. Ids are queried in fixed-size batches, so a list may span several queries."""
    ids = id_lists.flatten()
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(id_lists), dtype=np.int32), counts)
    token_rows = pa.table(
        {
            "line": row_indices,
            "position": np.arange(len(ids), dtype=np.int32),
            "token": ids,
        }
    )
    chunks_by_row: list[list[bytes | None]] = [[] for _ in range(len(id_lists))]
    for offset in range(0, len(ids), _QUERY_ROWS):
        database.register("token_rows", token_rows.slice(offset, _QUERY_ROWS))
        for row_index, content in database.sql(DECODE_SQL).fetchall():
            chunks_by_row[row_index].append(content)
    return pa.array(
        [None if None in chunks else b"".join(chunks) for chunks in chunks_by_row],
        pa.binary(),
    )


class _BpeEncoder:
    """BPE encoder for the words of a single partition."""

    def __init__(
        self,
        database: duckdb.DuckDBPyConnection,
        tokens: pa.Table,
        merges: pa.Table,
        pattern: re.Pattern,
    ):
        self._database, self._pattern = database, pattern
        self._spellings = tokens["bytes"].combine_chunks()
        self._ids = tokens["token"].to_numpy()
        single_bytes = pa.array(
            [bytes([byte]) for byte in range(256)], pa.large_binary()
        )
        self._byte_ids = self._ids[
            pc.index_in(single_bytes, self._spellings).to_numpy()
        ]
        self._widths = np.zeros(self._ids.max() + 1, np.int64)
        self._widths[self._ids] = pc.binary_length(self._spellings)
        database.from_arrow(merges).create("merges")

    def encode_segments(
        self, segments: pa.Array, encode_words: Encoder
    ) -> pa.ListArray:
        """Split each text segment into words with the pre-tokenization pattern and return its token ids."""
        word_arrays, word_counts = [], []
        for batch in iter_text_slices([segments], _QUERY_ROWS):
            texts = (
                segment.decode(errors="replace")
                for segment in batch.to_numpy(zero_copy_only=False)
            )
            words_by_segment = list(map(self._pattern.findall, texts))
            word_arrays.append(
                pa.array(
                    [word for words in words_by_segment for word in words],
                    pa.large_string(),
                )
            )
            word_counts += map(len, words_by_segment)
        return concat_lists(
            encode_words(pa.concat_arrays(word_arrays).view(pa.large_binary())),
            lengths_to_offsets(word_counts),
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, by direct lookup if it is in the vocabulary and by BPE merges otherwise."""
        vocab_idx = pc.index_in(words, self._spellings).fill_null(-1).to_numpy()
        is_long = pc.binary_length(words).to_numpy() > _PART_BYTES
        known_idx, short_idx, long_idx = map(
            np.flatnonzero,
            (vocab_idx >= 0, (vocab_idx < 0) & ~is_long, (vocab_idx < 0) & is_long),
        )
        encoded = [
            to_list_array(
                self._ids[vocab_idx[known_idx]], np.arange(len(known_idx) + 1)
            ),
            *self._merge(words.take(short_idx)),
            self._merge_in_parts(words.take(long_idx).to_pylist()),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate((known_idx, short_idx, long_idx)))
        )

    def _merge(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for batch in iter_text_slices([words], _QUERY_ROWS):
            data, offsets = to_byte_buffer(batch)
            if len(data) >= _PACKED_LIMIT:
                raise ValueError(
                    "The vocabulary lets merges run back through megabytes of one word"
                )
            tokens = self._byte_ids[data]
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            word_indices = np.repeat(
                np.arange(len(batch), dtype=np.int32), np.diff(offsets)
            )
            starts = np.arange(len(data), dtype=np.int32)
            self._database.register(
                "word_bytes",
                pa.table(
                    {
                        "word": word_indices,
                        "start": starts,
                        "token": tokens,
                        "next_token": next_tokens,
                    }
                ),
            )
            merged = self._database.sql(MERGE_SQL).fetchnumpy()
            yield to_list_array(
                merged["token"], np.searchsorted(merged["start"], offsets)
            )

    def _merge_in_parts(self, words: list[bytes]) -> pa.ListArray:
        """Encode long words left to right in chunks, each overlapping the last few tokens before it.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own bytes.
        So if re-encoding leaves the first overlap token unchanged, all earlier tokens are correct. Otherwise the
        overlap is doubled and the chunk is retried.
        """
        cache: dict[bytes, array] = {}

        def encode_chunks(*chunks: bytes) -> list[array]:
            if uncached := [
                chunk for chunk in dict.fromkeys(chunks) if chunk not in cache
            ]:
                id_lists = chain.from_iterable(
                    self._merge(pa.array(uncached, pa.large_binary()))
                )
                cache.update(
                    zip(uncached, (array("i", ids.as_py()) for ids in id_lists))
                )
            return [cache[chunk] for chunk in chunks]

        def slice_with_overlap(tokens: array, word: bytes, chunk_start: int) -> bytes:
            return word[
                chunk_start
                - sum(self._widths[token] for token in tokens) : chunk_start
                + _PART_BYTES
            ]

        # Warm the cache in bulk: the overlap tokens rarely depend on more than the previous chunk.
        boundaries = [
            (word, chunk_start)
            for word in words
            for chunk_start in range(_PART_BYTES, len(word), _PART_BYTES)
        ]
        predictions = encode_chunks(
            *[
                word[chunk_start - _PART_BYTES : chunk_start]
                for word, chunk_start in boundaries
            ]
        )
        encode_chunks(
            *[
                slice_with_overlap(prediction[-_OVERLAP:], *boundary)
                for prediction, boundary in zip(predictions, boundaries)
            ]
        )

        ids, offsets = array("i"), [0]
        for word in words:
            for chunk_start in range(0, len(word), _PART_BYTES):
                for attempt in count():
                    overlap_start = max(len(ids) - (_OVERLAP << attempt), offsets[-1])
                    (chunk_ids,) = encode_chunks(
                        slice_with_overlap(ids[overlap_start:], word, chunk_start)
                    )
                    if (
                        overlap_start == offsets[-1]
                        or chunk_ids[0] == ids[overlap_start]
                    ):
                        break
                ids[overlap_start:] = chunk_ids
            offsets.append(len(ids))
        return to_list_array(np.frombuffer(ids, np.int32), offsets)
