"""Store a corpus as one array of token ids in binary shards, with Elias-Fano encoded document boundaries.

The output folder contains two files per shard:

- ``<shard>.ids``: the raw token ids as little-endian unsigned integers of 2 bytes (4 for large vocabularies), so
  that a trainer can memory-map the file;
- ``<shard>.index``: a header, followed by the document boundaries and document ids as two Elias-Fano sequences.

The ``manifest`` Parquet table lists the shards and their offsets in the global array. It is written last, so a folder
without it is incomplete.
"""

import itertools
import math
import os
import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casetally.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    to_list_buffer,
    lengths_to_offsets,
    find_runs,
    iter_text_slices,
)
from casetally.llm.elias_fano import EliasFano, encode
from casetally.llm.frames import checkpoint
from casetally.llm.vocabulary import CachingEncoder, encode_by_segments
from casetally.operators.ordering import scan_in_order
from casetally.session import default_settings
from casetally.storage.files import list_folder, open_file, publish, read_bytes, to_uri

_MAGIC = b"TOKIDX01"
# Header fields: magic number, bytes per token id, number of leading documents with a null doc_id, minimum doc_id.
_HEADER_FORMAT = "<8sBIq"
_SHARD_SCHEMA = "shard string, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
# Per-document overhead used when sizing shards, so that empty documents cannot accumulate in a single shard.
_ROW_BYTES = 64
# Bytes of text to tokenize at a time. Larger Arrow batches would only take up memory in both the JVM and Python.
_BATCH_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    *,
    splits_into_words: bool = False,
    shard_bytes: int = 128 << 20,
) -> None:
    """Tokenize each full text without special tokens, append ``end_id``, and write in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows with the same ``doc_id`` are all
    written, ordered by a hash of their text.

    Args:
        docs: The input documents.
        tokenizer_path: Path to a ``tokenizers`` library file. Any truncation or padding it configures is disabled.
        folder: The output folder. It must be empty or not yet exist.
        end_id: The end-of-document token id.
        splits_into_words: Whether the tokenizer splits text at the same boundaries as
            :func:`casetally.llm.vocabulary.encode_by_segments`. If so, each task encodes a distinct word only once,
            which is several times faster.
        shard_bytes: Approximate bytes of input text per shard.
    """
    spark = docs.sparkSession
    folder = to_uri(spark, folder)
    if list_folder(folder, missing_ok=True):
        raise FileExistsError(f"{folder} is not empty")
    driver_tokenizer = Tokenizer.from_file(tokenizer_path)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    # A Python worker deserializes a broadcast only once. Each additional tokenizer instance would leak a cache there.
    tokenizer = spark.sparkContext.broadcast(driver_tokenizer)
    write_shard = partial(
        _write_shard,
        tokenizer=tokenizer,
        folder=folder,
        end_id=end_id,
        by_segments=splits_into_words,
    )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = (
        texts.agg(
            F.sum(F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = texts.repartitionByRange(
        max(
            math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
        ),
        *sort_keys,
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    ):
        shards = checkpoint(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_shard, _SHARD_SCHEMA
            )
        )
    scan_in_order(
        shards, ["shard"], total_before={"start": F.col("n_tokens")}
    ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    The end-of-document token is included. The checksum is computed over the ids as little-endian 32-bit integers,
    regardless of their stored width. Set ``with_ids=False`` to verify files without transferring the ids to the JVM.
    """
    folder = to_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            shard = TokenShard(f"{folder}/{manifest_row['shard']}")
            starts = manifest_row["start"] + shard.offsets(np.arange(len(shard)))
            for first_doc, count in zip(*find_runs(starts >> 20)):
                token_lists = shard.read(first_doc, count)
                ids, offsets = to_list_buffer(token_lists)
                columns = {
                    "doc_id": shard.doc_ids(first_doc + np.arange(count)),
                    "start": starts[first_doc : first_doc + count],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": list(
                        map(zlib.crc32, np.split(ids.astype("<u4"), offsets[1:-1]))
                    ),
                }
                yield pa.record_batch(
                    columns | {"ids": token_lists} if with_ids else columns
                )

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
    return shards.mapInArrow(
        read_shards,
        f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA,
    )


class TokenShard:
    """Random-access reader for the documents of one shard, identified by its URI without the file extension."""

    def __init__(self, uri: str):
        self._uri, index = uri, read_bytes(f"{uri}.index")
        magic, id_bytes, self._unnamed, self._least_id = struct.unpack_from(
            _HEADER_FORMAT, index
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri}.index is not an index of token ids")
        self._type = np.dtype(f"<u{id_bytes}")
        self._bounds = EliasFano(index, struct.calcsize(_HEADER_FORMAT))
        self._names = EliasFano(index, self._bounds.stop)

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def offsets(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the starting token offset within the shard for each document index."""
        return self._bounds.select(doc_indices).astype(np.int64)

    def doc_ids(self, doc_indices: np.ndarray) -> pa.Array:
        """Return the ``doc_id`` for each document index."""
        has_id = doc_indices >= self._unnamed
        ids = np.zeros(len(doc_indices), np.int64)
        ids[has_id] = (
            self._names.select(doc_indices[has_id] - self._unnamed).view(np.int64)
            + self._least_id
        )
        return pa.array(ids, mask=~has_id)

    def read(self, first_doc: int, count: int = 1) -> pa.ListArray:
        """Return the token ids of ``count`` consecutive documents, reading only their byte range."""
        bounds = self.offsets(first_doc + np.arange(count + 1))
        start = int(bounds[0])
        length = int(bounds[-1] - bounds[0])
        with open_file(f"{self._uri}.ids") as file:
            content = file.read_at(
                length * self._type.itemsize, start * self._type.itemsize
            )
        return to_list_array(
            np.frombuffer(content, self._type, length).astype(np.int32), bounds - start
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    folder: str,
    end_id: int,
    by_segments: bool,
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition as a shard. Idempotent: a task retry overwrites the files with identical bytes."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    # A task has one core, but the tokenizers library would otherwise start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenize = partial(_tokenize, tokenizer.value)
    if by_segments:
        tokenize = partial(
            encode_by_segments, encode=CachingEncoder(tokenize, capacity=64 << 20)
        )
    id_dtype = np.dtype(
        "<u2" if max(end_id, *tokenizer.value.get_vocab().values()) <= 0xFFFF else "<u4"
    )

    shard_name = f"part-{TaskContext.get().partitionId():08d}"
    doc_ids = []
    lengths = []
    with publish(f"{folder}/{shard_name}.ids") as file:
        for batch in itertools.chain([first_batch], batches):
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            for texts in iter_text_slices([batch["text"]], _BATCH_BYTES):
                ids, offsets = to_list_buffer(tokenize(texts))
                file.write(np.insert(ids.astype(id_dtype), offsets[1:], end_id))
                lengths.append(np.diff(offsets) + 1)

    bounds = lengths_to_offsets(np.concatenate(lengths))
    doc_ids = pa.concat_arrays(doc_ids)
    non_null_doc_ids = doc_ids.drop_null().to_numpy()
    min_doc_id = non_null_doc_ids[0] if len(non_null_doc_ids) else 0
    with publish(f"{folder}/{shard_name}.index") as file:
        file.write(
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                id_dtype.itemsize,
                doc_ids.null_count,
                min_doc_id,
            )
        )
        file.write(
            encode(bounds) + encode((non_null_doc_ids - min_doc_id).view(np.uint64))
        )
    yield pa.record_batch(
        {"shard": [shard_name], "n_documents": [len(doc_ids)], "n_tokens": bounds[-1:]}
    )


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded = []
    for text_slice in iter_text_slices(
        [to_binary_array(*to_byte_buffer(texts))], 1 << 14
    ):
        strings = [
            text.decode(errors="replace")
            for text in text_slice.to_numpy(zero_copy_only=False)
        ]
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        encoded.append(pa.array(ids, pa.list_(pa.int32())))
    return pa.concat_arrays(encoded)
