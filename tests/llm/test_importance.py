"""Importance resampling against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from weatherloom.llm.importance import crc32_parts, crc32_rows, resample

DOCS = "doc_id long, text string, rank string, row int, score double"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(f"{rnd.choice('abcdefgh')}{rnd.randrange(1 + i % 7)}" for _ in range(rnd.randrange(60))), "r", 1, 0.5)
            for i in range(150)]
    odd = [None, "", "...", "Ärger-mit_Ünicode 中文 x" * 9, "W" * 1_100_000 + " b", "A1 b2 " * 40_000, "\x00a\x7fb" * 15]
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(odd)]
    return spark.createDataFrame(rows + rows[:5] + [(None, "a1 " * 30, "r", 1, 0.5)] * 2, DOCS)


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame([("a0 B0 c0 a0 b0",), ("h1 h1 h2",), (None,)], "text string")


def features(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def scores(docs, target, buckets):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in features(text)[0])

    held, wanted = counts(r.text for r in docs), counts(r.text for r in target)
    total, goal = sum(held.values()) + buckets, sum(wanted.values()) + buckets
    for r in docs:
        found, n_words = features(r.text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * total / ((held[b] + 1) * goal)))
                 for b in (zlib.crc32(f.encode()) % buckets for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        noise = int(hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        yield r.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32))), n_words


@pytest.mark.parametrize("buckets", [10_000, 50])
def test_equals_plain_python(docs, target, buckets):
    rows = list(scores(docs.collect(), target.collect(), buckets))
    offered = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = offered[:len(offered) * 25 // 100]
    got = resample(docs, target, buckets=buckets).select("row.doc_id", "n_features", "weight", "score", "rank").collect()
    assert Counter(r[:4] for r in got) == Counter(r[:4] for r in rows)
    ranked = sorted((r for r in got if r.rank is not None), key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, len(drawn) + 1))
    assert [r[:4] for r in ranked] == [r[:4] for r in drawn]


def test_draws_documents_like_the_target(spark):
    docs = spark.createDataFrame([(i, " ".join(f"{'near' if i % 10 == 0 else 'far'}{(i * k) % 50}" for k in range(200))) for i in range(1000)],
                                 "doc_id long, text string")
    target = docs.where("doc_id % 10 = 0 and doc_id < 300").select("text")
    drawn = resample(docs, target, percent=10).where("rank is not null").select("row.doc_id").collect()
    assert len(drawn) == 100 and sum(r.doc_id % 10 == 0 for r in drawn) > 60


def test_empty_tables(docs, target):
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).where("rank is not null").count() > 0


def test_checksums_of_equal_lengths_together():
    rnd = np.random.default_rng(3)
    rows = rnd.integers(0, 256, (500, 13), dtype=np.uint8)
    assert crc32_rows(rows).tolist() == [zlib.crc32(r.tobytes()) for r in rows]
    data, sizes = rnd.integers(0, 256, 5000, dtype=np.uint8), rnd.integers(0, 40, 3000)
    starts = rnd.integers(0, 4900, 3000)
    assert crc32_parts(data, starts, sizes).tolist() == [zlib.crc32(data[s:s + n].tobytes()) for s, n in zip(starts, sizes)]
