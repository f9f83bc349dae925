"""Token counts by byte-pair merging of many words at once, without making the tokens."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.token_ids import load_tokenizer, white_space
from tillscope.llm.words import NOT_SPACE, HashIndex, distinct, find_words, hash_ranges, mix, per_text, pieces, text_bytes

_NEVER = np.int32(np.iinfo(np.int32).max)
_PIECE = 4 << 20
_AT_ONCE = 1 << 15
_REMEMBERED = 800_000


class _Merges:
    """The merge rules of a BPE tokenizer file: rank and result of each pair of symbols."""

    def __init__(self, model: dict):
        vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = self._key(*(np.array([vocabulary[pair[side]] for pair in pairs], np.int64) for side in (0, 1)))
        order = np.argsort(keys)
        self._index = HashIndex(keys)
        self._ranks = np.append(order.astype(np.int32), _NEVER)
        self.results = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        last = max(ord(c) for c in vocabulary if len(c) == 1)
        self.symbols = np.array([[vocabulary.get(chr(c) + end, -1) for c in range(last + 1)] for end in ("", self.suffix)], np.int32)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._index.find(self._key(left, right))]

    def count(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How many symbols are left of each sequence once no pair can be merged.

        The sequences (none empty) stand one after the other in ``symbols``.  In each
        round every sequence merges its pair of lowest rank, wherever it stands.
        """
        left = np.ones(len(sizes), np.int64)
        names = np.arange(len(sizes))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        ranks = np.full(len(symbols), _NEVER)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            ended = lowest == _NEVER
            if ended.any():
                left[names[ended]] = sizes[ended]
                stay = np.repeat(~ended, sizes)
                symbols, ranks, names, lowest, sizes = symbols[stay], ranks[stay], names[~ended], lowest[~ended], sizes[~ended]
                owner = np.repeat(np.arange(len(names)), sizes)
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # in a run such as "aaa" every other pair merges, from the left
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]
            symbols[at] = self.results[ranks[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            now = (np.cumsum(stay) - 1)[at]
            symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
            for i in (now, now[now > 0] - 1):
                after = np.minimum(i + 1, len(symbols) - 1)
                pair = (after > i) & (owner[i] == owner[after])
                ranks[i] = np.where(pair, self.ranks(symbols[i], symbols[after]), _NEVER)
        return left


class _Counter:
    """Token counts of white-space separated words; the counts of words met before are kept, up to a bounded number."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        with open(path, encoding="utf-8") as f:
            self._merges = _Merges(json.load(f)["model"])
        self._marks = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: list[tuple[HashIndex, np.ndarray]] = []

    def texts(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        data, offsets = text_bytes(column)
        starts, ends, first = find_words(data, offsets, NOT_SPACE)
        hashes = hash_ranges(data, starts, ends)
        which, sample = distinct(hashes)
        counts, left = np.zeros(len(sample), np.int64), np.arange(len(sample))
        for index, known in self._known:
            at = index.find(hashes[sample[left]])
            counts[left[at >= 0]] = known[at[at >= 0]]
            left = left[at < 0]
        if len(left):
            spaces = np.append(0, np.cumsum(white_space(data)[1], dtype=np.int64))
            s, e = starts[sample[left]], ends[sample[left]]
            words = [data[a:b].tobytes().decode() for a, b in zip(s, e, strict=True)]
            counts[left] = self._words(words, spaces[e] > spaces[s])
            if sum(len(x[1]) for x in self._known) + len(left) <= _REMEMBERED:
                self._known.append((HashIndex(hashes[sample[left]]), counts[left]))
        return per_text(counts[which], first)

    def _words(self, words: list[str], spaced: np.ndarray) -> np.ndarray:
        """Counts of distinct words; those with other white space or a special token inside are left to the tokenizer."""
        counts = np.zeros(len(words), np.int64)
        odd = spaced | np.array([any(mark in word for mark in self._marks) for word in words])
        for i in np.flatnonzero(odd):
            counts[i] = len(self._tokenizer.encode(words[i], add_special_tokens=False).ids)
        plain = np.flatnonzero(~odd)
        for lo in range(0, len(plain), _AT_ONCE):
            own = plain[lo : lo + _AT_ONCE]
            joined = self._tokenizer.normalizer.normalize_str(" ".join([words[i] for i in own]))
            begin = np.append(0, np.cumsum([len(word) + 1 for word in joined.split(" ")]))
            split = self._tokenizer.pre_tokenizer.pre_tokenize_str(joined)
            codes = np.frombuffer("".join([text for text, _ in split]).encode("utf-32-le"), np.uint32)
            sizes = np.array([len(text) for text, _ in split], np.int64)
            symbols = self._merges.symbols[0][codes]
            last = np.cumsum(sizes) - 1
            symbols[last] = self._merges.symbols[1][codes[last]]
            word = np.searchsorted(begin, [at[0] for _, at in split], side="right") - 1
            counts[own] = np.bincount(word, weights=self._merges.count(symbols, sizes), minlength=len(own))
        return counts


@lru_cache(maxsize=2)
def _counter(path: str) -> _Counter:
    return _Counter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, as the tokenizer would count its tokens without adding any.

    The tokenizer must be a BPE tokenizer over bytes that drops white space.  A null
    or empty text has no bytes and no tokens; repeated rows stay repeated; other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE):
            column = batch.column("text")
            size = np.diff(text_bytes(column)[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size), pa.array(_counter(tokenizer_file).texts(column))], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
