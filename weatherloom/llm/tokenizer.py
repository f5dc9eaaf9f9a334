"""Token ids of whole texts by way of their distinct words.

The word tokenizer never joins characters across a blank, so the ids of a text
are those of its words in a row, and a word that comes again is not encoded again.
"""

from __future__ import annotations

import os
import re
from itertools import islice

import numpy as np
import pyarrow as pa

from weatherloom.llm.words import distinct_words, runs

#: Blanks, tabs and line ends, which yield no tokens.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0D]] = True
#: In words of these characters lower case is one character for each, and the tokenizer's split pattern is PARTS.
PLAIN = re.compile(r"[\x21-\x7e\xc0-\xff]+")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_encoders: dict[str, WordEncoder] = {}


def definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``, read on the driver.

    Tasks get its text (under 2 MB), so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def load(tokenizer: str):
    """A tokenizer without truncation, padding or threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    loaded = Tokenizer.from_str(tokenizer)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of ``sizes``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def id_bytes(ids: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """``ids`` cut into values of ``sizes`` ids, each id as a little-endian unsigned 32-bit number."""
    ends = np.concatenate([[0], np.cumsum(4 * sizes)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(
        np.ascontiguousarray(ids, dtype="<u4"))])


class Numbers(dict):
    """Numbers keys from 0 as they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class WordEncoder:
    """Encodes words, remembering up to ``most`` of them and of their parts; beyond that it starts afresh."""

    def __init__(self, tokenizer: str, most: int = 500_000):
        self.tokenizer, self.most = load(tokenizer), most
        from tokenizers import pre_tokenizers
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_level = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.parts: dict[str, list[int]] = {}
        self.forget()

    def forget(self) -> None:
        self.numbers, self.ids, self.ends = Numbers(), np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _word(self, word: str) -> list[int]:
        if not PLAIN.fullmatch(word) or "<|" in word:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = []
        for part in PARTS.findall(word.lower()):
            known = self.parts.get(part)
            if known is None:
                chars = part if part.isascii() else part.translate(self.byte_level)
                self.parts[part] = known = [t.id for t in self.tokenizer.model.tokenize(chars)]
            ids += known
        return ids

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` in a row and the number of each."""
        if len(self.numbers) > self.most:
            self.forget()
        if len(self.parts) > self.most:
            self.parts.clear()
        known = len(self.numbers)
        codes = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        if fresh := len(self.numbers) - known:
            ids, sizes = [], []
            for word in [*islice(reversed(self.numbers), fresh)][::-1]:
                own = self._word(word)
                ids += own
                sizes.append(len(own))
            self.ids = np.concatenate([self.ids, np.array(ids, dtype=np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        sizes = np.diff(self.ends)[codes]
        return self.ids[runs(self.ends[codes], sizes)], sizes

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and the number of each; null is empty."""
        words, codes, counts = distinct_words(texts, BLANK)
        return spread(*self.words(words.to_numpy(zero_copy_only=False).tolist()), codes, counts)


def spread(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts, and the number of each, from those of distinct words.

    ``ids`` and ``sizes`` describe the distinct words, ``codes`` says which of them
    follow each other in the texts, and ``counts`` how many each text has.
    """
    starts, own = np.cumsum(sizes) - sizes, sizes[codes]
    upto, last = np.concatenate([[0], np.cumsum(own)]), np.cumsum(counts)
    return ids[runs(starts[codes], own)], upto[last] - upto[last - counts]


def encoder(tokenizer: str) -> WordEncoder:
    """This process's encoder for ``tokenizer``, kept from task to task."""
    if tokenizer not in _encoders:
        _encoders.clear()
        _encoders[tokenizer] = WordEncoder(tokenizer)
    return _encoders[tokenizer]
