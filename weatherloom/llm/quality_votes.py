"""Text quality by weak supervision.

A handful of rules each vote for a good or a bad text, or abstain.  How far each
can be trusted is estimated from how they agree over the whole corpus, by
expectation-maximisation over the counts of vote patterns, and the posterior
probability of a good text decides.  One odd trait doesn't reject a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom.llm.words import WHITE_SPACE, find_words, mixed, slices, text_bytes, windows
from weatherloom.session import cut_lineage

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_distinct", "n_marks",
          "n_odd_words", "n_stutter")
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
#: Share of a trait from which on a text gets a bad vote, and up to which it gets a good one, if any.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.15, None),
    "odd words": ("n_odd_words", "n_words", 0.15, 0.03),
    "repeats": ("n_repeat_words", "n_words", 0.2, 0.05),
    "lines": ("n_dup_lines", "n_lines", 0.4, None),
    "capitals": ("n_upper", "word_chars", 0.3, None),
    "marks": ("n_marks", "n_words", 0.3, None),
    "stutter": ("n_stutter", "n_words", 0.2, None),
}


def _repeated(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that its text has more than once."""
    grams, whole = windows(hashes, bounds, size)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(grams)].astype(np.uint64)
    at = np.flatnonzero(whole)
    keys = mixed(grams[at] + owner[at] * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]] if len(at) else at
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + size, -1)
    return np.cumsum(change)[:-1] > 0


def _lines(text: str) -> tuple[int, int]:
    """Lines of ``text`` with a word, and those among them that equal an earlier one."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return len(lines), len(lines) - len(set(lines))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts ``COUNTS`` of each whole text in place of it; all 0 for a null or blank text."""
    kept = [c for c in docs.columns if c != text and c not in COUNTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            data, starts = text_bytes(rows.column(text))
            hashes, first, sizes = find_words(data, starts)
            bounds = np.searchsorted(first, starts)

            def total(marked: np.ndarray, cuts: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[cuts])

            keys = np.unique(mixed(hashes + np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))),
                             return_index=True)[1]
            distinct = np.zeros(len(hashes), dtype=bool)
            distinct[keys] = True
            # Two marks in a row, or a mark alone, make a word odd.
            mark = np.concatenate([[0], np.cumsum(PUNCTUATION[data] & np.append(PUNCTUATION[data[1:]], False))])
            odd = (mark[first + sizes - 1] > mark[first]) | ((sizes == 1) & PUNCTUATION[data[first]])
            again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[:len(hashes)]
            again[bounds[:-1][bounds[:-1] < len(hashes)]] = False
            lines = np.array([_lines(t or "") for t in rows.column(text).to_pylist()], dtype=np.int64).reshape(-1, 2)
            found = {"n_words": np.diff(bounds), "word_chars": total(~WHITE_SPACE[data] & (data & 0xC0 != 0x80), starts),
                     "n_symbols": total(SYMBOLS[data], starts), "n_dup_lines": lines[:, 1], "n_lines": lines[:, 0],
                     "n_repeat_words": total(_repeated(hashes, bounds, 8), bounds),
                     "n_upper": total((data >= 0x41) & (data <= 0x5A), starts), "n_distinct": total(distinct, bounds),
                     "n_marks": total((data == ord("!")) | (data == ord("?")), starts),
                     "n_odd_words": total(odd, bounds), "n_stutter": total(again, bounds)}
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *(pa.array(found[c]) for c in COUNTS)],
                                             names=[*kept, *COUNTS])

    schema = T.StructType([*docs.select(*kept).schema, *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return docs.select(*kept, text).mapInArrow(count, schema)


def votes() -> dict[str, Column]:
    """Each rule's vote on a row of ``measures``: 1 good, -1 bad, 0 abstains."""
    out = {}
    for name, (part, whole, bad, good) in RULES.items():
        share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        out[name] = F.when(share >= bad, -1).when(F.lit(False) if good is None else share <= good, 1).otherwise(0)
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    out["word length"] = F.when((length < 2.5) | (length > 14), -1).otherwise(0)
    variety = F.col("n_distinct") / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    out["variety"] = F.when(variety < 1.5, -1).when(variety > 3, 1).otherwise(0)
    return out


def trust(patterns: np.ndarray, counts: np.ndarray, prior: float = 100.0) -> np.ndarray:
    """For each rule, what a vote of -1, 0 or 1 adds to the log odds of a good text; the last row holds the share of good texts.

    ``patterns`` has a row for each combination of votes, ``counts`` how many texts
    have it.  ``prior`` imagined texts of either kind start the estimate.  A bad vote
    always stays rare among good texts and likelier among bad ones, so the two
    classes can't change places in a corpus without bad texts.
    """
    hit = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    usual = np.einsum("p,prv->rv", counts, hit)[:, 1:] + 1
    usual /= usual.sum(axis=1, keepdims=True)  # how votes that aren't bad fall, whatever the text
    start = np.stack([np.column_stack([np.full(len(usual), bad), (1 - bad) * usual]) for bad in (0.4, 0.01)])
    chances, good = start, 0.9
    for _ in range(300):
        odds = np.log(chances[1] / chances[0])
        p = 1 / (1 + np.exp(-np.log(good / (1 - good)) - np.einsum("prv,rv->p", hit, odds)))
        mass = np.stack([counts * (1 - p), counts * p])
        new = np.einsum("cp,prv->crv", mass, hit) + prior * start
        new /= new.sum(axis=2, keepdims=True)
        for votes_of, (low, high) in zip(new, ((0.1, 0.99), (0.0005, 0.05))):
            bad = np.clip(votes_of[:, 0], low, high)
            votes_of[:, 1:] *= ((1 - bad) / (1 - votes_of[:, 0]))[:, None]
            votes_of[:, 0] = bad
        done, chances = np.abs(new - chances).max() < 1e-7, new
        good = float(np.clip(mass[1].sum() / counts.sum(), 0.5, 0.98))
        if done:
            break
    return np.vstack([np.log(chances[1] / chances[0]), np.full(3, np.log(good / (1 - good)))])


def verdicts(rows: DataFrame, weights: np.ndarray | None = None, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """``rows`` of ``measures`` with ``base_failed``, ``p_good`` and ``kept``.

    ``weights`` come from ``trust``; without them, they are estimated from all rows
    that don't fail at once.
    """
    rules = list(votes().values())
    rows = rows.withColumn("base_failed", (F.col("n_words") < least_words)
                           | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    if weights is None:
        # At most 3 ** 9 combinations of votes reach the driver.
        seen = rows.where(~F.col("base_failed")).groupBy(F.array(*rules).alias("votes")).count().collect()
        patterns = np.array([r["votes"] for r in seen]).reshape(len(seen), len(rules))
        weights = trust(patterns, np.array([r["count"] for r in seen], dtype=float)) if seen else np.zeros((len(rules) + 1, 3))
    score = F.lit(float(weights[-1, 0]))
    for vote, (bad, none, good) in zip(rules, weights[:-1].tolist()):
        score = score + F.when(vote == -1, bad).when(vote == 0, none).otherwise(good)
    return rows.withColumn("p_good", 1 / (1 + F.exp(-score))) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with its counts, ``base_failed``, ``p_good`` and ``kept``.

    A text fails at once with under 20 words, or if more than 30 per cent of them lie
    in eight-word sequences that come again.  Any other is kept if it is good with a
    probability of a half or more.  Null and blank texts fail; repeated rows are judged
    alike; an empty table gives no rows; columns named like the results are replaced.
    """
    return verdicts(cut_lineage(measures(docs.drop("base_failed", "p_good", "kept"), text)))


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    Texts are measured twice, once for the rules' trust and once beside the row itself,
    which costs less than a join that shuffles all texts.
    """
    rows = measures(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("_text")), "_text")
    return verdicts(rows).where("kept").select("row.*")
