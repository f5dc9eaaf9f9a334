"""Importance resampling: draw documents whose words are distributed like those of a target corpus.

A feature is a word or two words in a row, hashed into a bucket by CRC-32.  A
bucket's gain says how much more common its features are in the target than in
the documents.  A document's weight is its mean gain; with Gumbel noise added,
the highest scores are a sample without replacement in proportion to exp(weight).

The CRCs of all distinct features of a part of the table are computed together:
features of equal length form a matrix of bytes, and one array operation for
each of its columns updates all of them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.llm.words import find_words, mixed, runs, slices, text_bytes
from weatherloom.session import cut_lineage

#: Bytes between words: all of ASCII but digits and letters.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Fewer features of one length than this are hashed one by one: a matrix with few rows and many columns doesn't pay.
LEAST_ROWS = 16


def _crc_table() -> np.ndarray:
    """The CRC-32 of each byte, by the reflected polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def crc32_rows(rows: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of each row of a matrix of bytes, all rows updated column by column."""
    crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = CRC_TABLE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
    return ~crc


def crc32_parts(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of each part of ``data``; parts of equal size share a matrix."""
    out = np.empty(len(starts), dtype=np.uint32)
    order = np.argsort(sizes, kind="stable")
    edges = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        group = order[a:b]
        size = int(sizes[group[0]])
        if len(group) < LEAST_ROWS:
            out[group] = [zlib.crc32(data[s:s + size]) for s in starts[group].tolist()]
        else:
            out[group] = crc32_rows(data[starts[group][:, None] + np.arange(size)])
    return out


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of ``texts``, the text that each belongs to, and the number of words of each text."""
    data, bounds = text_bytes(texts)
    hashes, first, sizes = find_words(data, bounds, lower=True, between=SEPARATORS)
    before = np.searchsorted(first, bounds)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(before))
    # All words in a row with one space between: a pair of words is then one part of these bytes.
    at = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int((sizes + 1).sum()), ord(" "), dtype=np.uint8)
    chars = data[runs(first, sizes)]
    joined[runs(at, sizes)] = np.where((chars >= ord("A")) & (chars <= ord("Z")), chars + np.uint8(32), chars)
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    keys = np.concatenate([hashes, mixed(hashes[pair] * np.uint64(3) + hashes[pair + 1])])
    starts = np.concatenate([at, at[pair]])
    lengths = np.concatenate([sizes, sizes[pair] + 1 + sizes[pair + 1]])
    _, one, codes = np.unique(keys ^ lengths.astype(np.uint64), return_index=True, return_inverse=True)
    found = crc32_parts(joined, starts[one], lengths[one]) % np.uint32(buckets)
    return found[codes], np.concatenate([owner, owner[pair]]), np.diff(before)


def bucket_counts(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts lie in each bucket; ``buckets`` numbers reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for part in slices(batches, text):
            total += np.bincount(feature_buckets(part.column(text), buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    sums = np.zeros(buckets, dtype=np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sums[row.bucket] = row.n
    return sums


def bucket_gains(target: np.ndarray, offered: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share of ``target`` over its share of ``offered``, rounded down; one is added to all counts."""
    all_target, all_offered = int(target.sum()) + len(target), int(offered.sum()) + len(offered)
    return np.array([math.floor(1000 * math.log((t + 1) * all_offered / ((s + 1) * all_target)))
                     for t, s in zip(target.tolist(), offered.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` without its text, as struct ``row``, with ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""
    rows = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("row"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, owner, words = feature_buckets(part.column("text"), len(gains))
            features = np.bincount(owner, minlength=len(words))
            total = np.zeros(len(words), dtype=np.int64)
            np.add.at(total, owner, gains[found])
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                names=["row", "n_words", "n_features", "weight"])

    schema = rows.select("row").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    return rows.mapInArrow(score, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
             seed: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` without its text, as struct ``row``, with ``n_features``, ``weight``, ``score`` and ``rank``.

    Words are runs of ASCII digits and letters and of all other characters; A-Z are
    lowered.  Of the documents with ``least_words`` words or more, the ``percent``
    percent with the highest scores are drawn; ``rank`` numbers them from 1, equal
    scores by id, and is null for all others.  The noise depends on ``seed`` and id, so
    reruns agree.  Null and empty texts have no features and weight 0.  A null id counts
    as an empty one and comes last among equals.  Repeated rows are drawn each for
    itself, with equal scores.  An empty ``docs`` gives no rows, an empty ``target`` is
    one in which all buckets are equal.
    """
    gains = bucket_gains(bucket_counts(target, text, buckets), bucket_counts(docs, text, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row")[doc_id].cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scored = cut_lineage(weigh(docs, gains, text).select(
        "row", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform)))).alias("score"),
        (F.col("n_words") >= least_words).alias("offered")))
    # Rows with one score are numbered in a task of their own; the noise spreads even equal weights over thousands of scores.
    every = Window.partitionBy(F.lit(0))
    levels = scored.where("offered").groupBy("offered", "score").agg(F.count("*").alias("n")).select(
        "offered", "score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"),
        F.floor(F.sum("n").over(every) * percent / 100).alias("drawn"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("offered", "score").orderBy(F.col("row")[doc_id].asc_nulls_last()))
    return scored.join(levels, ["offered", "score"], "left").withColumn("place", place).select(
        "row", "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank"))
