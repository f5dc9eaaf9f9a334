"""Token files in document order, compressed by a static range asymmetric numeral system.

A file is a Parquet table; each row is a segment of documents that follow each
other.  All blocks of a segment share its table of token frequencies.  A block
holds interleaved streams, the states in which their decoding starts, and a
checksum, so any block can be read on its own and blocks can be read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherloom.llm.tokenizer import definition, encoder, id_bytes
from weatherloom.llm.words import slices

#: Frequencies add up to 2 ** SCALE; states lie in [LOW, 2 ** 32 * LOW).
SCALE, LOW = 20, np.uint64(1 << 31)
SEGMENT_TOKENS, BLOCK_TOKENS, STREAMS = 8 << 20, 1 << 20, 2048
SEGMENT = ("part int, segment int, doc_ids array<long>, sizes array<int>, tokens array<int>, frequencies array<int>, "
           "blocks array<struct<size:int,streams:int,crc32:long,states:binary,words:binary>>")
_SHIFT, _WORD, _MASK = np.uint64(SCALE), np.uint64(32), np.uint64((1 << SCALE) - 1)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` (all positive) scaled to whole numbers from 1 that add up to 2 ** SCALE."""
    scaled = np.maximum(1, (counts * ((1 << SCALE) / counts.sum())).astype(np.int64))
    rest = (1 << SCALE) - int(scaled.sum())
    order = np.argsort(-scaled, kind="stable")
    for at in order:  # the most frequent tokens bear the rounding
        step = max(rest, 1 - int(scaled[at]))
        scaled[at] += step
        rest -= step
        if rest == 0:
            break
    return scaled


def compress(symbols: np.ndarray, freqs: np.ndarray) -> tuple[int, bytes, bytes]:
    """``symbols`` (positions in ``freqs``) as the number of streams, their first states for reading, and their words."""
    freqs = freqs.astype(np.uint64)
    starts = np.cumsum(freqs) - freqs
    streams = max(1, min(STREAMS, len(symbols) // 64))
    states, words = np.full(streams, LOW, dtype=np.uint64), []
    for lo in range((len(symbols) - 1) // streams * streams, -1, -streams):
        own = symbols[lo:lo + streams]
        x, f = states[:len(own)], freqs[own]
        full = x >= f << np.uint64(63 - SCALE)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        high = x // f
        states[:len(own)] = (high << _SHIFT) + (x - high * f) + starts[own]
    return streams, states.tobytes(), np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b""


def expand(size: int, streams: int, states: bytes, words: bytes, freqs: np.ndarray) -> np.ndarray:
    """The ``size`` symbols of one block."""
    freqs = freqs.astype(np.uint64)
    starts, symbol = np.cumsum(freqs) - freqs, np.repeat(np.arange(len(freqs), dtype=np.int32), freqs.astype(np.int64))
    x, stream, at = np.frombuffer(states, dtype=np.uint64).copy(), np.frombuffer(words, dtype="<u4").astype(np.uint64), 0
    out = np.empty(size, dtype=np.int32)
    for lo in range(0, size, streams):
        now = x[:size - lo]
        slot = now & _MASK
        own = symbol[slot]
        out[lo:lo + streams] = own
        now = freqs[own] * (now >> _SHIFT) + slot - starts[own]
        need = np.flatnonzero(now < LOW)
        now[need] = now[need] << _WORD | stream[at:at + len(need)]
        at += len(need)
        x[:len(now)] = now
    return out


def _segment(part: int, number: int, doc_ids: list, sizes: np.ndarray, ids: np.ndarray) -> dict:
    counts = np.bincount(ids)
    tokens = np.flatnonzero(counts)
    symbols, freqs = (np.cumsum(counts > 0) - 1)[ids], frequencies(counts[tokens])
    blocks = []
    for lo in range(0, len(ids), BLOCK_TOKENS):
        streams, states, words = compress(symbols[lo:lo + BLOCK_TOKENS], freqs)
        own = ids[lo:lo + BLOCK_TOKENS]
        blocks.append({"size": len(own), "streams": streams, "crc32": zlib.crc32(own), "states": states, "words": words})
    return {"part": part, "segment": number, "doc_ids": doc_ids, "sizes": sizes.tolist(), "tokens": tokens.tolist(),
            "frequencies": freqs.tolist(), "blocks": blocks}


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, doc_id: str = "doc_id", text: str = "text",
                      tokenizer: str | None = None) -> None:
    """Write the token ids of every whole text, each followed by ``end_id``, to a new folder ``path`` by ascending id.

    Documents without an id come first; those that share an id lie together, in
    the order of a hash of their texts.  A null or empty text is its end id alone.
    """
    spec = definition(tokenizer)
    block = pa.struct([("size", pa.int32()), ("streams", pa.int32()), ("crc32", pa.int64()), ("states", pa.binary()),
                       ("words", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32())),
                        ("frequencies", pa.list_(pa.int32())), ("blocks", pa.list_(block))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, keys = TaskContext.get().partitionId(), 0, [], []
        encode = encoder(spec).texts

        def flush() -> pa.RecordBatch:
            row = _segment(part, number, keys, np.concatenate([s for s, _ in held]), np.concatenate([i for _, i in held]))
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for rows in slices(batches, "text"):
            ids, sizes = encode(rows.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), np.uint32(end_id)).astype("<u4")
            held.append((sizes + 1, ids))
            keys = keys + rows.column("doc_id").to_pylist()
            if sum(len(i) for _, i in held) >= SEGMENT_TOKENS:
                yield flush()
                number, held, keys = number + 1, [], []
        if held:
            yield flush()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files at ``path``: part, segment, doc_id, start in the segment, ids (little-endian unsigned 32-bit).

    A block whose checksum differs is an error.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, segment, doc_ids, sizes, tokens, freqs, blocks = (c[i] for c in batch.columns)
                tokens, freqs, ids = tokens.values.to_numpy(), freqs.values.to_numpy(), []
                for b in (b.as_py() for b in blocks):
                    ids.append(tokens[expand(b["size"], b["streams"], b["states"], b["words"], freqs)].astype("<u4"))
                    if zlib.crc32(ids[-1]) != b["crc32"]:
                        raise ValueError(f"{path}: a block of segment {part}.{segment} is damaged")
                ends = np.cumsum(sizes.values.to_numpy(), dtype=np.int64)
                offsets = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), key.as_py(), dtype=np.int32)) for key in (part, segment)]
                    + [doc_ids.values, pa.array(offsets[:-1]), id_bytes(np.concatenate(ids), np.diff(offsets))], names=["part", "segment", "doc_id", "start", "ids"])

    return spark.read.schema(SEGMENT).parquet(path).mapInArrow(
        unpack, "part int, segment int, doc_id long, start long, ids binary")


def place_documents(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` as read from ``path`` with ``start`` counted from the first file on, not from the segment.

    The window runs over one row per segment, which stands for millions of tokens.
    Leave out ``ids`` before, so that they take no part in the join.
    """
    before = documents.sparkSession.read.schema(SEGMENT).parquet(path).select(
        "part", "segment", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("size")).select(
        "part", "segment", (F.sum("size").over(Window.orderBy("part", "segment")) - F.col("size")).alias("before"))
    return documents.join(before, ["part", "segment"]).withColumn("start", F.col("start") + F.col("before")) \
        .drop("part", "segment", "before")
