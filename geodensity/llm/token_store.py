"""Documents as token ids in compact files, each document readable alone.

Ids are stored as little-endian 32-bit numbers. Short texts compress badly on their own, so all share one
zstandard dictionary, trained on the id arrays of a bounded sample. Every document is its own compressed frame.
Frames lie back to back in packs, one row of a Parquet file each, beside an index that says where each
document's frame begins and how many ids come before it. Spark's writer commits the files, so a task that runs
twice leaves nothing behind twice, and any storage that Spark reaches will do.

A store has three tables: ``packs``, ``shards`` (ids in each sorted partition) and ``dictionary``.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geodensity.llm.text import small_batches

PACK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
# The dictionary learns from at most this many documents, none longer than this many bytes.
SAMPLE_DOCS = 2000
SAMPLE_DOC_BYTES = 16 << 10
DICTIONARY_BYTES = 64 << 10
LEVEL = 3

_PACK = (
    "shard int, pack int, first_id bigint, last_id bigint, dictionary string, "
    "documents array<struct<doc_id: bigint, offset: int, size: int, start: bigint, n_tokens: bigint>>, frames binary"
)


_VISIBLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_ALNUM = np.array([chr(b).isascii() and chr(b).isalnum() for b in range(256)])
# First bytes of the characters that include all white space outside of ASCII.
_MAYBE_BLANK = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray | None]:
    """The tokenizer, and the marks before which it always ends a word; None if it doesn't work on words of bytes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    parts = json.loads(definition)
    before = parts.get("pre_tokenizer") or {}
    plain = parts.get("normalizer") is None and before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
    added = "".join(t["content"] for t in parts.get("added_tokens", [])).encode()
    if not plain or b" " in added or b"\n" in added:
        return Tokenizer.from_str(definition), None
    return Tokenizer.from_str(definition), _VISIBLE & ~_ALNUM & ~np.isin(np.arange(256), list(added))


def _cuts(data: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Places between bytes that no word of a byte-level tokenizer spans.

    These lie before and after a line break, and before a space, between two visible characters, and where a mark
    follows a letter or digit.
    """
    maybe = _MAYBE_BLANK[data]
    maybe[1:] |= _MAYBE_BLANK[data[:-1]]
    maybe[2:] |= _MAYBE_BLANK[data[:-2]]
    solid = _VISIBLE[data] | ((data >= 0x80) & ~maybe)
    lone = np.zeros(len(data) + 1, dtype=bool)
    lone[1:-2] = ((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) & solid[:-2] & solid[2:]
    latin = np.zeros(len(data), dtype=bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut = lone.copy()
    cut[1:] |= lone[:-1] & np.append(data == 0x0A, False)[:-1]
    cut[1:-1] |= marks[data[1:]] & (_ALNUM[data[:-1]] | latin[:-1])
    return cut


def _pieces(texts: pa.Array, marks: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """Texts in pieces that a tokenizer encodes alike alone and in the text, and the number of pieces of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if marks is None or offsets[0] == offsets[-1]:
        return texts, np.ones(len(texts), dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    begins = offsets - offsets[0]
    cut = _cuts(data, marks)
    cut[begins] = True
    at = np.flatnonzero(cut)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.diff(np.searchsorted(at, begins))


def encode_texts(texts: pa.Array, definition: str, end_id: int | None = None) -> list[np.ndarray]:
    """Token ids of each text, followed by ``end_id`` if given; a null text is empty.

    Each distinct word is encoded once for all texts.
    """
    tokenizer, marks = _tokenizer(definition)
    if not len(texts):
        return []
    pieces, per_text = _pieces(texts, marks)
    coded = pieces.dictionary_encode()
    kinds = tokenizer.encode_batch_fast([b.decode("utf-8", "replace") for b in coded.dictionary.to_pylist()], add_special_tokens=False)
    sizes = np.fromiter((len(k) for k in kinds), dtype=np.int64, count=len(kinds))
    known = np.fromiter(chain.from_iterable(k.ids for k in kinds), dtype="<u4", count=sizes.sum())
    which = coded.indices.to_numpy()
    lengths = sizes[which]
    ends = np.cumsum(lengths)
    begins_of_kind = np.cumsum(sizes) - sizes
    ids = known[np.repeat(begins_of_kind[which] - (ends - lengths), lengths) + np.arange(lengths.sum())]
    text_ends = np.concatenate([[0], ends])[np.cumsum(per_text)]
    tail = np.array([] if end_id is None else [end_id], dtype="<u4")
    return [np.concatenate([part, tail]) for part in np.split(ids, text_ends[:-1])]


def train_dictionary(docs: DataFrame, definition: str, end_id: int | None, id_col: str = "doc_id", text_col: str = "text") -> bytes:
    """A dictionary for short id arrays, from a sample by hash of the id; empty if there are too few to learn from."""
    short = docs.filter(F.octet_length(text_col) <= SAMPLE_DOC_BYTES).select(F.col(text_col).alias("text"), F.xxhash64(id_col).alias("place"))
    sample = short.orderBy("place", "text").limit(SAMPLE_DOCS).toArrow()["text"].combine_chunks()
    arrays = [ids.tobytes() for ids in encode_texts(sample, definition, end_id)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


def _hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them in ascending order of their ids, null first; ``path`` must be new.

    ``definition`` is the JSON text of a tokenizer. Null texts are empty. Rows with the same id are documents of their
    own, in order of a hash of their texts, so one id may hold any share of the rows.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, definition, end_id, id_col, text_col)
    shared = spark.sparkContext.broadcast((definition, dictionary, _hash(dictionary)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary, named = shared.value
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        shard, number, start, size = TaskContext.get().partitionId(), 0, 0, 0
        index, frames = [], []

        def packed() -> pa.RecordBatch:
            ids = [d["doc_id"] for d in index if d["doc_id"] is not None] or [None]
            row = {"shard": shard, "pack": number, "first_id": ids[0], "last_id": ids[-1], "dictionary": named, "documents": index, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in small_batches(batches, lambda b: b.column("text"), BATCH_BYTES):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(batch.column("text"), definition, end_id)):
                frame = compressor.compress(ids.tobytes())
                if index and size + len(frame) > PACK_BYTES:
                    yield packed()
                    index, frames, number, size = [], [], number + 1, 0
                index.append({"doc_id": doc_id, "offset": size, "size": len(frame), "start": start, "n_tokens": len(ids)})
                frames.append(frame)
                size, start = size + len(frame), start + len(ids)
        if index:
            yield packed()

    document = pa.struct([("doc_id", pa.int64()), ("offset", pa.int32()), ("size", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())])
    schema = pa.schema(
        [("shard", pa.int32()), ("pack", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary", pa.string()), ("documents", pa.list_(document)), ("frames", pa.binary())]
    )
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(pack, _PACK).write.option("compression", "none").parquet(f"{path}/packs")
    last = F.element_at("documents", -1)
    totals = spark.read.parquet(f"{path}/packs").groupBy("shard").agg(F.max(last["start"] + last["n_tokens"]).alias("n_tokens"))
    totals.write.parquet(f"{path}/shards")
    spark.createDataFrame([(_hash(dictionary), bytearray(dictionary))], "hash string, dictionary binary").write.parquet(f"{path}/dictionary")


def _shard_starts(shards: DataFrame) -> DataFrame:
    """Ids before each shard. One row per sorted partition, so the table is small at any size of the corpus."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select(F.col("shard").alias("of_shard"), F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))


def read_token_store(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit) of each document.

    With ``doc_id``, only the documents with that id: Spark skips packs by the range of ids that they cover, and of
    the rest only the frames that the index names are decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast((stored["hash"], bytes(stored["dictionary"])))
    packs = spark.read.parquet(f"{path}/packs")
    if doc_id is not None:
        packs = packs.filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named, dictionary = shared.value
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["dictionary"] != named:
                raise ValueError(f"pack {row['pack']} of shard {row['shard']} was written with another dictionary")
            index = [d for d in row["documents"] if doc_id is None or d["doc_id"] == doc_id]
            ids = [reader.decompress(row["frames"][d["offset"] : d["offset"] + d["size"]]) for d in index]
            columns = [pa.array([d[k] for d in index], pa.int64()) for k in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([pa.array([row["shard"]] * len(index), pa.int32()), *columns, pa.array(ids, pa.binary())], names=["shard", "doc_id", "start", "n_tokens", "ids"])

    documents = packs.mapInArrow(unpack, "shard int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    starts = F.broadcast(_shard_starts(spark.read.parquet(f"{path}/shards")))
    return documents.join(starts, F.col("shard") == F.col("of_shard")).select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
