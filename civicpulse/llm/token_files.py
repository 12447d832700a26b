"""Token ids in binary shard files that give single documents quickly.

A shard holds consecutive documents, each compressed on its own with a dictionary that all shards
share. Its head names the dictionary by hash and has the offset of every document:

    magic, dictionary's SHA-256, bytes per id, number of documents     (fixed size)
    document ids, offsets, token counts                                (64-bit integers, little-endian)
    the compressed documents

Shards are written and read through Spark, so they can lie in any store that the cluster reaches.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.wordwise import Encoded, TextEncoder

MAGIC = b"TOKSHRD1"
_HEAD = struct.Struct("<8s32sII")
#: Documents and characters of each that at most go into the training of the dictionary.
DICTIONARY_DOCUMENTS, DICTIONARY_CHARACTERS, DICTIONARY_BYTES = 2000, 4000, 64 << 10
#: Bytes of compressed documents in a shard; its last document may exceed them.
SHARD_BYTES = 16 << 20
#: New pieces that the tokenizer gets as one text.
JOINED_PIECES = 1000
#: Shards that one task can number.
_TASK_BITS = 24


class Shard:
    """The documents of one shard file."""

    def __init__(self, data: bytes, dictionary: bytes):
        magic, digest, self._width, count = _HEAD.unpack_from(data)
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token shard, or written with another dictionary")
        index = np.frombuffer(data, dtype="<i8", count=3 * count, offset=_HEAD.size).reshape(3, count)
        self.doc_ids, self._offsets, self.counts = index
        self._data, self._body = memoryview(data), _HEAD.size + index.nbytes
        self._open = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()

    def ids(self, at: int) -> np.ndarray:
        """The ids of one document; only its own bytes are read."""
        begin = self._body + int(self._offsets[at])
        end = self._body + int(self._offsets[at + 1]) if at + 1 < len(self._offsets) else None
        frame = zstandard.get_frame_parameters(self._data[begin:])
        raw = self._open.decompress(self._data[begin:end], max_output_size=frame.content_size)
        return np.frombuffer(raw, dtype=f"<u{self._width}").astype(np.uint32)


def pack_shard(doc_ids: list[int], counts: list[int], frames: list[bytes], dictionary: bytes, width: int) -> bytes:
    lengths = np.array([len(f) for f in frames], dtype="<i8")
    index = np.array([doc_ids, np.cumsum(lengths) - lengths, counts], dtype="<i8")
    return b"".join([_HEAD.pack(MAGIC, hashlib.sha256(dictionary).digest(), width, len(frames)), index.tobytes(), *frames])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for a process. Many new pieces go to the library as one text, which costs less than one by one.

    Pieces are normalized and hold no space, so a space between them is all that the library has to look for. The
    last token of each piece ends in the suffix of words.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.normalizer = None
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary, suffix = tokenizer.get_vocab(with_added_tokens=True), tokenizer.model.end_of_word_suffix
    last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(pieces: list[str]) -> Encoded:
        joined = [" ".join(pieces[at : at + JOINED_PIECES]) for at in range(0, len(pieces), JOINED_PIECES)]
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        lengths = np.diff(np.flatnonzero(last[ids]), prepend=-1)
        if len(lengths) != len(pieces):
            # a token inside of a piece looks like a last one, or the tokenizer marks no ends
            found = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return ids, lengths

    return TextEncoder(tokenizer_json, encode)


def train_dictionary(docs: DataFrame, count: int, tokenizer_json: str, end_id: int, width: int) -> bytes:
    """A dictionary from the serialized ids of a bounded sample of `count` documents; empty if there are too few."""
    place = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    likely = docs.where("text <> ''").where(place <= 2 * DICTIONARY_DOCUMENTS / max(count, 1))
    sample = likely.select(F.substring("text", 1, DICTIONARY_CHARACTERS), place.alias("place")).orderBy("place").limit(DICTIONARY_DOCUMENTS)
    texts = [r[0] for r in sample.collect()]
    samples = [np.append(ids, end_id).astype(f"<u{width}").tobytes() for ids in _encoder(tokenizer_json)(texts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> bytes:
    """Encode whole texts and write them to `path`, in ascending order of their ids; return the dictionary.

    `end_id` is appended to each document. A null text counts as empty. Repeated ids follow each other;
    rows without an id are left out, as the files are looked up by it. An empty table gives no shard.

    Documents are sorted into ranges of ids. A task encodes its range as it streams past and closes a shard whenever
    it is full, so it holds one shard at most.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).where("id IS NOT NULL")
    width = 2 if _largest_id(tokenizer_json, end_id) < 1 << 16 else 4
    dictionary = train_dictionary(docs, docs.where("text <> ''").count(), tokenizer_json, end_id, width)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, dictionary))
    shard_bytes = SHARD_BYTES

    def pack(batches):
        tokenizer_json, dictionary = shared.value
        encoder = _encoder(tokenizer_json)
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor(level=3)
        number = TaskContext.get().partitionId() << _TASK_BITS
        doc_ids, counts, frames, held = [], [], [], 0

        def shard():
            return pa.record_batch({"shard": pa.array([number], pa.int64()), "file": pa.array([pack_shard(doc_ids, counts, frames, dictionary, width)], pa.binary())})

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for id_, ids in zip(part.column("id").to_pylist(), encoder(part.column("text").to_pylist())):
                    frames.append(press.compress(np.append(ids, end_id).astype(f"<u{width}").tobytes()))
                    doc_ids.append(id_)
                    counts.append(len(ids) + 1)
                    held += len(frames[-1])
                    if held >= shard_bytes:
                        yield shard()
                        number += 1
                        doc_ids, counts, frames, held = [], [], [], 0
        if frames:
            yield shard()

    order = ["id", F.xxhash64("text")]
    files = docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, "shard long, file binary")
    # one folder for each shard: Spark's text writer puts the bytes down as they are, and a line end after them
    files.select("shard", F.col("file").cast("string").alias("file")).write.partitionBy("shard").text(path)
    return dictionary


def _largest_id(tokenizer_json: str, end_id: int) -> int:
    from tokenizers import Tokenizer

    return max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True).values())


def read_token_shards(spark: SparkSession, path: str, dictionary: bytes) -> DataFrame:
    """Every document of the shards under `path`: doc_id, start, n_tokens, ids_crc32 and ids.

    `start` is the number of ids in all documents before it; `ids` and the checksum are over
    little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for number, data in zip(batch.column("shard").to_pylist(), batch.column("content").to_pylist()):
                shard = Shard(data, dictionary)
                before = np.cumsum(shard.counts) - shard.counts
                for at in range(0, len(shard.counts), 500):
                    some = range(at, min(at + 500, len(shard.counts)))
                    ids = [shard.ids(i).astype("<u4").tobytes() for i in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in (
                            ([number] * len(some), pa.int64()), (shard.doc_ids[some], pa.int64()), (before[some], pa.int64()),
                            (shard.counts[some], pa.int64()), ([zlib.crc32(x) for x in ids], pa.int64()), (ids, pa.binary()),
                        )], ["shard", "doc_id", "before", "n_tokens", "ids_crc32", "ids"],
                    )

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    files = files.select(F.regexp_extract("path", r"shard=(\d+)", 1).cast("long").alias("shard"), "content")
    documents = files.mapInArrow(read, "shard long, doc_id long, before long, n_tokens long, ids_crc32 long, ids binary")
    # one row for each shard: its number of ids, from the sums in its head
    totals = files.mapInArrow(_totals(dictionary), "shard long, total long")
    begin = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("begin"))
    return documents.join(begin, "shard").select("doc_id", (F.col("begin") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")


def _totals(dictionary: bytes):
    def total(batches):
        for batch in batches:
            sums = [int(Shard(data, dictionary).counts.sum()) for data in batch.column("content").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(sums, pa.int64())], ["shard", "total"])

    return total
