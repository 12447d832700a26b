"""Token ids and token files against the tokenizer's own library."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicpulse.llm.bpe import encode_and_decode
from civicpulse.llm.token_files import Shard, read_token_shards, write_token_shards
from civicpulse.session import scratch_dir

SCHEMA = "doc_id long, text string"
#: Made-up texts with special tokens, contractions and letters whose lower case is unusual.
TRICKY = ["It's we'LL <|endoftext|>x <|startoftext|>", "ΟΔΟΣ İstanbul ½ x² ª é \x1c\x1d\x85\xa0 DON'T", "<|ENDOFTEXT|>", "é ́e ''s 's'll"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows(shared_texts):
    return [(i * 7 % 1009, text) for i, text in enumerate([*shared_texts, *TRICKY])]


def ids_of(tokenizer_file, text):
    return Tokenizer.from_file(tokenizer_file).encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding_equal_the_library(spark, rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    got = {r.doc_id: r for r in encode_and_decode(spark.createDataFrame(rows, SCHEMA), tokenizer_file, keep=True).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        ids, row = ids_of(tokenizer_file, text), got[doc_id]
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        raw = np.array(ids, dtype="<u4").tobytes()
        assert (bytes(row.ids), row.decoded, row.n_tokens) == (raw, decoded, len(ids))
        assert row.ids_sha256 == hashlib.sha256(raw).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_files_give_back_the_ids(spark, rows, tokenizer_file, monkeypatch):
    monkeypatch.setattr("civicpulse.llm.token_files.SHARD_BYTES", 3_000)
    docs = spark.createDataFrame([*rows, rows[3], (None, "left out")], SCHEMA).repartition(3)
    path = scratch_dir(spark, "tokens")
    dictionary = write_token_shards(docs, path, tokenizer_file)
    got = read_token_shards(spark, path, dictionary).orderBy("start").collect()
    expected, start = [], 0
    for doc_id, text in sorted([*rows, rows[3]], key=lambda r: r[0]):
        raw = np.array([*ids_of(tokenizer_file, text), 1], dtype="<u4").tobytes()
        expected.append((doc_id, start, len(raw) // 4, zlib.crc32(raw), raw))
        start += len(raw) // 4
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) for r in got] == expected

    file = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path}/shard=1").first().content
    with pytest.raises(ValueError):
        Shard(bytes(file), b"another dictionary")


def test_empty_tables(spark, tokenizer_file):
    docs = spark.createDataFrame([], SCHEMA)
    assert encode_and_decode(docs, tokenizer_file).collect() == []
    path = scratch_dir(spark, "tokens")
    assert read_token_shards(spark, path, write_token_shards(docs, path, tokenizer_file)).collect() == []


def test_pieces_that_come_up_again_are_not_forgotten():
    from civicpulse.llm.wordwise import Memory

    asked = []

    def encode(strings):
        asked.extend(strings)
        return np.array([int(s) for s in strings], dtype=np.uint32), np.ones(len(strings), dtype=np.int64)

    memory = Memory(encode, 4)
    for strings in (["1", "2"], ["1", "3", "4", "5"], ["1", "6"], ["2", "1"]):
        ids, lengths = memory([strings])
        assert ids.tolist() == [int(s) for s in strings] and lengths.tolist() == [len(strings)]
    assert asked.count("1") == 1 and asked.count("2") == 2
