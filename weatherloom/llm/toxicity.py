"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another.  Each model sees the words of a text and
the probabilities of the categories before it.  In training these come from models
that haven't seen the text, so later models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom.llm.words import find_words, slices, text_bytes

#: Bytes between words: ASCII other than letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], dtype=np.uint64)
#: Folds of the training texts, least texts of a feature, and how many features are chosen how often.
FOLDS, LEAST_TEXTS, CHOSEN, CHOICES = 5, 5, 40, 3


@dataclass
class Link:
    """The model of one category: sorted features, their weights, those of the categories before, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    before: np.ndarray
    bias: float


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", most: int = 5_000) -> DataFrame:
    """Up to ``most`` documents with all their ``labels``, chosen by a hash of the id.

    ``most`` bounds what is broadcast here and what the driver holds in ``fit``.
    Labels without an id or with a null are left out.
    """
    chosen = labels.dropna().dropDuplicates([doc_id]).orderBy(F.xxhash64(F.lit(5), doc_id), doc_id).limit(most)
    return docs.join(F.broadcast(chosen), doc_id).limit(most)


@dataclass
class Matrix:
    """Which texts have which features: one entry for each."""

    features: np.ndarray
    text: np.ndarray
    feature: np.ndarray
    n_texts: int

    def columns(self, chosen: np.ndarray) -> np.ndarray:
        """The columns of the features at the positions ``chosen``, as 0 and 1."""
        place = np.full(len(self.features), -1)
        place[chosen] = np.arange(len(chosen))
        column, out = place[self.feature], np.zeros((self.n_texts, len(chosen)))
        out[self.text[column >= 0], column[column >= 0]] = 1
        return out

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each feature, the sum of ``values`` over the texts that have it."""
        return np.bincount(self.feature, weights=values[self.text], minlength=len(self.features))


def matrix(texts: list[np.ndarray]) -> Matrix:
    """The features of ``texts`` that at least ``LEAST_TEXTS`` of them have."""
    features, place, counts = np.unique(np.concatenate([*texts, np.zeros(0, dtype=np.uint64)]), return_inverse=True, return_counts=True)
    often = counts >= LEAST_TEXTS
    kept = often[place]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return Matrix(features[often], owner[kept], (np.cumsum(often) - 1)[place[kept]], len(texts))


def _fit_link(texts: Matrix, before: np.ndarray, truth: np.ndarray, use: np.ndarray) -> tuple[Link, np.ndarray]:
    """Ridge logistic regression on the features that tell most about ``truth``, and its probabilities for all texts.

    It learns from the texts with ``use`` 1.  Features are chosen in rounds by what the
    model so far gets wrong, so that the many features of one common text don't crowd
    out the others.
    """
    hits, n = float(truth @ use), float(use.sum())
    share = (hits + 0.5) / (n + 1)
    bias = np.log(share / (1 - share))
    chosen, w, p = np.zeros(0, dtype=np.int64), np.append(np.zeros(before.shape[1]), bias), np.full(len(truth), share)
    for _ in range(CHOICES if 0 < hits < n else 0):
        gain = texts.sums(use * (truth - p)) ** 2 / (texts.sums(use * p * (1 - p)) + 0.5)
        chosen = np.union1d(chosen, np.argsort(-gain, kind="stable")[:CHOSEN])
        x = np.column_stack([texts.columns(chosen), before, np.ones(len(truth))])
        w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 0.1)
        w[-1], ridge[-1] = bias, 1e-3
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (use * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (use * (truth - p)) - ridge * w)
            w += step
            if np.abs(step).max() < 1e-3:
                break
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    return Link(texts.features[chosen], w[:len(chosen)], w[len(chosen):-1], float(w[-1])), p


def _predict(link: Link, texts: list[np.ndarray], before: np.ndarray) -> np.ndarray:
    """The link's probability for each of ``texts``, given as sorted features."""
    score = before @ link.before + link.bias
    if len(link.features):
        for i, own in enumerate(texts):
            at = np.minimum(np.searchsorted(link.features, own), len(link.features) - 1)
            score[i] += link.weights[at[link.features[at] == own]].sum()
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _texts(column: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text: its words as hashes, and their first four and five bytes, which word forms share."""
    data, starts = text_bytes(column)
    hashes, first, sizes = find_words(data, starts, lower=True, between=BETWEEN)
    head, heads = np.zeros(len(first), dtype=np.uint64), []
    for k in range(5):
        inside = sizes > k
        head[inside] = head[inside] << np.uint64(8) | LOWER[data[first[inside] + k]]
        if k >= 3:
            heads.append(head.copy())
    bounds = np.searchsorted(first, starts)
    return [np.unique(np.concatenate([hashes[a:b], heads[0][a:b], heads[1][a:b]])) for a, b in zip(bounds, bounds[1:])]


def fit(sample: DataFrame, categories: Sequence[str], text: str = "text") -> list[Link]:
    """A chain for the 0/1 columns ``categories`` of ``sample``, in this order.

    Texts are turned into hashed words on the executors; the driver gets those only.
    Give it a bounded sample.  Without texts, or without both kinds of a category, the
    link predicts the category's share.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            words = pa.array([w.view(np.int64) for w in _texts(rows.column(text))], type=pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([words, *(rows.column(c) for c in categories)], names=["words", *categories])

    schema = T.StructType([T.StructField("words", T.ArrayType(T.LongType())), *(T.StructField(c, T.DoubleType()) for c in categories)])
    rows = sample.select(text, *(F.col(c).cast("double") for c in categories)).mapInArrow(hashed, schema).toArrow()
    texts = [np.sort(x.values.to_numpy().view(np.uint64)) for x in rows["words"]]
    order = sorted(range(len(texts)), key=lambda i: texts[i].tobytes())  # so that reruns share their folds
    texts, fold = matrix([texts[i] for i in order]), np.arange(len(texts)) % FOLDS
    chain, before = [], np.zeros((len(fold), 0))
    for category in categories:
        truth, unseen = rows[category].to_numpy()[order], np.zeros(len(fold))
        for k in range(FOLDS):
            unseen[fold == k] = _fit_link(texts, before, truth, (fold != k).astype(float))[1][fold == k]
        chain.append(_fit_link(texts, before, truth, np.ones(len(fold)))[0])
        before = np.column_stack([before, unseen])
    return chain


def score(docs: DataFrame, chain: Sequence[Link], categories: Sequence[str], text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the probability ``p_<category>`` of each category for the whole text.

    Null and empty texts are scored as texts without words; repeated rows are scored
    alike; an empty table gives no rows; existing columns of these names are replaced.
    """
    added = [f"p_{c}" for c in categories]
    kept = [c for c in docs.columns if c != text and c not in added]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            texts, found = _texts(rows.column(text)), np.zeros((rows.num_rows, 0))
            for link in chain:
                found = np.column_stack([found, _predict(link, texts, found)])
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *map(pa.array, found.T)], names=[*kept, *added])

    schema = T.StructType([*docs.select(*kept).schema, *(T.StructField(c, T.DoubleType()) for c in added)])
    return docs.select(*kept, text).mapInArrow(apply, schema)
