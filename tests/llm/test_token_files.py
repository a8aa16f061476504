"""Test Elias-Fano encoding, and check token shards against the tokenizers library."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casetally.llm.elias_fano import EliasFano, encode
from casetally.llm.queries import WORD_TOKENIZER_FILE
from casetally.llm.token_files import TokenShard, read_token_files, write_token_files
from casetally.llm.vocabulary import CachingEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=300).map(sorted)
)
def test_elias_fano_round_trip(values):
    buffer = b"before" + encode(np.array(values, np.uint64))
    sequence = EliasFano(buffer + b"after", len(b"before"))
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert sequence.stop == len(buffer)


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 100_000))
    encoded = encode(offsets)
    assert 8 * len(encoded) / len(offsets) < np.log2(1000) + 2.6
    assert (EliasFano(encoded).select(np.arange(len(offsets))) == offsets).all()


def test_elias_fano_rejects_decreasing_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano(encode(np.array([1, 2]))).select([2])


@pytest.mark.parametrize(("capacity", "encoded"), [(1000, 3), (0, 4)])
def test_caching_avoids_reencoding_without_changing_results(capacity, encoded):
    cache_misses = []

    def encode_as_bytes(strings):
        cache_misses.extend(strings)
        return pa.array(map(list, strings.to_pylist()), pa.list_(pa.int32()))

    encoder = CachingEncoder(encode_as_bytes, capacity)
    for strings in ([b"a", b"bc", b"a"], [b"d", b"bc"], []):
        assert encoder(pa.array(strings, pa.large_binary())).to_pylist() == list(
            map(list, strings)
        )
    assert len(cache_misses) == encoded


@pytest.mark.parametrize(
    ("name", "splits_into_words", "end_id", "id_type"),
    [
        (WORD_TOKENIZER_FILE, True, 1, "<u2"),
        (WORD_TOKENIZER_FILE, False, 70_000, "<u4"),
        ("byte_bpe_50k.json", True, 0, "<u2"),
    ],
)
def test_token_files_match_reference_ids_in_order(
    spark, tmp_path, name, splits_into_words, end_id, id_type
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *(generate_text(i, i) for i in range(200)),
    ]
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(texts),
        (900, "twice"),
        (900, "twice"),
        (2**63 - 1, "z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "shard", "ids")
    tokenizer_path = resolve_tokenizer_path(name)
    write_token_files(
        docs, tokenizer_path, str(tmp_path), end_id, splits_into_words=splits_into_words
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    starts = itertools.accumulate(map(len, ids), initial=0)
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = list(
        zip([doc_id for doc_id, _ in rows], starts, map(len, ids), checksums, ids)
    )
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == expected

    files = sorted(tmp_path.glob("*.ids"))
    assert np.concatenate(
        [np.fromfile(file, id_type) for file in files]
    ).tolist() == list(itertools.chain(*ids))
    last_shard = TokenShard(files[-1].with_suffix("").as_uri())
    assert last_shard.read(len(last_shard) - 1).to_pylist() == ids[-1:]


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        str(tmp_path),
        1,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)
