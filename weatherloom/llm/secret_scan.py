"""Secrets in texts: known forms, and random strings that a tokenizer's vocabulary can't shorten."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weatherloom.llm.words import slices

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+")
CANDIDATE, PART = re.compile(r"[A-Za-z0-9+/_=-]+"), re.compile(r"[A-Za-z0-9]+")
#: Characters between joining ones that a random string has at least once.
LONG_PART = 6
#: Forms of strings that look random but aren't secret: digests and UUIDs.
KNOWN = re.compile(r"(?<![a-z0-9])(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?![a-z0-9])", re.IGNORECASE)
#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def token_ranks(path: str | None = None) -> dict[bytes, int]:
    """The vocabulary at ``path``, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``, read on the driver (under 1 MB)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def looks_random(word: str, encode, shortest: int, ratio: float) -> bool:
    """Whether ``word`` has letters and takes a token for every ``ratio`` characters or fewer.

    Without digits only letters count, or short words with hyphens between would look random.
    """
    if len(word) < shortest or not any(c.isalpha() for c in word):
        return False
    if any(c.isdigit() for c in word):
        return len(word) <= ratio * len(encode(word))
    parts = PART.findall(word)
    return sum(map(len, parts)) <= ratio * sum(len(encode(part)) for part in parts)


def random_stretches(run: str, encode, shortest: int, ratio: float) -> Iterator[tuple[int, int]]:
    """Start and end of what looks random in ``run``: all that lies between known forms, or else parts that follow each other.

    Each part gains ``ratio`` for a token and loses its length, so ordinary words end a
    stretch, and a random string with joining characters inside stays whole.
    """
    start = 0
    for known in [*KNOWN.finditer(run), None]:
        end = known.start() if known else len(run)
        if looks_random(run[start:end], encode, shortest, ratio):
            yield start, end
        elif end - start >= shortest:
            parts = [(m.start(), m.end(), ratio * len(encode(m[0])) - len(m[0])) for m in PART.finditer(run, start, end)]
            first = 0
            while first < len(parts):
                total, best, last = 0.0, 0.0, None
                for k in range(first, len(parts)):
                    total += parts[k][2]
                    if total < 0:
                        break
                    if total >= best:
                        best, last = total, k
                if last is None:
                    first += 1
                    continue
                # One joining character separates a stretch from other parts; more belong to it, as padding does.
                a = parts[first - 1][1] + 1 if first else start
                b = parts[last + 1][0] - 1 if last + 1 < len(parts) else end
                # A list of short words or numbers has no part that looks random by itself.
                if any(y - x >= LONG_PART and gain >= 0 for x, y, gain in parts[first:last + 1]) \
                        and looks_random(run[a:b], encode, shortest, ratio):
                    yield a, b
                first = last + 1
        start = known.end() if known else end


def find_secrets(text: str, encode, shortest: int = 20, ratio: float = 2.2) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) of each secret of ``text``, by start; ``encode`` gives the tokens of a string."""
    found = []
    small = text.lower()
    if any(word in small for word in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    # The other kinds have no blanks, so only long words can hold them.
    if any(len(word) >= min(20, shortest) for word in text.split()):
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 24]
        base = sorted(found, key=lambda s: s[1])
        for m in CANDIDATE.finditer(text):
            if m.end() - m.start() >= shortest:
                spans = [(m.start() + a, m.start() + b) for a, b in random_stretches(m[0], encode, shortest, ratio)]
                found += [("random", *s) for s in spans if not any(a < s[1] and s[0] < b for _, a, b in base)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame, text: str = "text", spans: str = "secrets", shortest: int = 20, ratio: float = 2.2,
         vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the secrets of each whole text: kind, start and end in code points, by start.

    ``assign`` is a value given to a password, token or key, ``access`` a cloud access
    key, ``hex`` a long hexadecimal string.  ``random`` is any other string of
    ``shortest`` characters or more, with letters, that takes a token for every
    ``ratio`` characters or fewer, also within a longer run such as a path or a
    setting.  Digests and UUIDs are left out, and so is what touches another secret.  Null and empty texts have an empty list; repeated rows stay; an
    empty table stays empty; an existing column ``spans`` is replaced.
    """
    ranks, docs = token_ranks(vocabulary), docs.drop(spans)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for rows in slices(batches, text):
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "", encode, shortest, ratio)]
                     for t in rows.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, type=kind)], names=[*rows.schema.names, spans])

    return docs.mapInArrow(search, T.StructType([*docs.schema, T.StructField(spans, SPANS)]))


def covered(text: str, spans: list[dict], mask: str) -> str:
    """``text`` with ``mask`` in place of each span; spans that overlap share one."""
    out, end = [], 0
    for s in spans:
        if s["start"] >= end:
            out += [text[end:s["start"]], mask]
        end = max(end, s["end"])
    return "".join([*out, text[end:]])


def masked(docs: DataFrame, text: str = "text", mask: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by ``mask``; null texts stay null."""
    names = docs.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = pa.array([t and covered(t, spans, mask) for t, spans in zip(
                rows.column(text).to_pylist(), rows.column("_secrets").to_pylist())], type=pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == text else rows.column(c) for c in names], names=names)

    return scan(docs, text, "_secrets", **options).mapInArrow(replace, docs.schema)
