"""Language identification: word frequencies first, character n-grams for words never seen."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope.llm.words import LETTERS, HashIndex, find_words, hash_ranges, per_text, pieces, text_bytes

UNDETERMINED = "und"
#: Lengths, in characters, of the n-grams that stand in for an unseen word, tried in this order.
NGRAMS = (4, 3, 2, 1)
_SMOOTHING = 0.1


def _ngrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, owner): the character n-grams inside the byte ranges, and the range of each."""
    first = np.zeros(len(data) + 1, bool)
    first[:-1] = (data & 0xC0) != 0x80
    chars = np.append(np.flatnonzero(first), len(data))
    lo, hi = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    many = np.maximum(hi - lo - n + 1, 0)
    owner = np.repeat(np.arange(len(starts)), many)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many) + lo[owner]
    return hash_ranges(data, chars[at], chars[at + n]), owner


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, ends, first, hashes) of the lower-cased letter words of a column."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    starts, ends, first = find_words(data, offsets, LETTERS)
    return data, starts, ends, first, hash_ranges(data, starts, ends)


@dataclass
class _Table:
    """Log frequencies by language of one kind of unit (words, or n-grams of one length)."""

    index: HashIndex
    logs: np.ndarray  # one row per language


@dataclass
class LanguageModel:
    """Languages, their log shares, and the tables for words (key 0) and n-grams (key: their length)."""

    languages: list[str]
    prior: np.ndarray
    tables: dict[int, _Table]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """(language, score) of each text: the likeliest language and its posterior probability."""
        data, starts, ends, first, hashes = _words(column)
        sizes = np.diff(first)
        lettered = sizes > 0
        # words of characters beyond ASCII may hold no letter at all
        for i in np.flatnonzero(lettered & (per_text((data[starts] < 0x80).astype(np.int64), first) == 0)):
            lettered[i] = any(c.isalpha() for c in column[int(i)].as_py())
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        at = self.tables[0].index.find(hashes)
        unseen = np.flatnonzero(at < 0)
        distinct, which = np.unique(hashes[unseen], return_inverse=True)
        sample = np.empty(len(distinct), np.int64)
        sample[which] = unseen
        sample.sort()
        fallback = self._by_ngrams(data, starts[sample], ends[sample])
        slot = HashIndex(distinct).find(hashes[sample])
        row = np.empty(len(distinct), np.int64)
        row[slot] = np.arange(len(sample))
        totals = np.empty((len(self.languages), len(column)))
        for i, logs in enumerate(self.tables[0].logs):
            scores = logs[at]
            scores[unseen] = fallback[i][row[which]]
            totals[i] = per_text(scores.astype(np.float64), first) + self.prior[i]
        best = totals.argmax(axis=0)
        score = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        names = [self.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered, strict=True)]
        return names, np.where(lettered, score, 0.0)

    def _by_ngrams(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mean log frequency, by language, of each word's longest n-grams of which any is known (else 0)."""
        out = np.zeros((len(self.languages), len(starts)), np.float32)
        left = np.arange(len(starts))
        for n in NGRAMS:
            if not len(left):
                break
            hashes, owner = _ngrams(data, starts[left], ends[left], n)
            at = self.tables[n].index.find(hashes)
            owner, at = owner[at >= 0], at[at >= 0]
            known = np.bincount(owner, minlength=len(left))
            for i, logs in enumerate(self.tables[n].logs):
                sums = np.bincount(owner, weights=logs[at], minlength=len(left))
                out[i, left] = sums / np.maximum(known, 1)
            left = left[known == 0]
        return out


def fit(docs: DataFrame, lang: str = "lang", text: str = "text", sample_bytes: int = 16 << 20, least: int = 2) -> LanguageModel:
    """Learn from rows with a text and a language.

    Each language gives about ``sample_bytes`` of text at most (whole texts,
    picked by a hash of the text), which bounds the model that goes to every
    executor.  Words and n-grams seen fewer than ``least`` times are left out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()}
    languages = sorted(name for name, size in sizes.items() if size)
    if not languages:
        return LanguageModel([], np.zeros(0), {})
    shares = spark.createDataFrame([(x, min(1.0, sample_bytes / sizes[x])) for x in languages], "lang string, share double")
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    sample = rows.join(F.broadcast(shares), "lang").where(spread).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            for name in pc.unique(batch.column("lang")):
                own = batch.filter(pc.equal(batch.column("lang"), name)).column("text")
                data, starts, ends, _, hashes = _words(own)
                for kind, found in [(0, hashes), *((n, _ngrams(data, starts, ends, n)[0]) for n in NGRAMS)]:
                    units, counts = np.unique(found, return_counts=True)
                    columns = [pa.repeat(name, len(units)), pa.repeat(pa.scalar(kind), len(units))]
                    yield pa.RecordBatch.from_arrays(
                        [*(c.cast(t) for c, t in zip(columns, (pa.string(), pa.int32()), strict=True)), pa.array(units.view(np.int64)), pa.array(counts)],
                        ["lang", "kind", "unit", "n"],
                    )

    counted = sample.mapInArrow(count, "lang string, kind int, unit long, n long")
    by_unit = counted.groupBy("kind", "unit").pivot("lang", languages).agg(F.sum("n"))
    total = sum((F.coalesce(F.col(f"`{x}`"), F.lit(0)) for x in languages), F.lit(0))
    found = by_unit.where(total >= least).toPandas().fillna(0)
    tables = {}
    for kind in (0, *NGRAMS):
        own = found[found["kind"] == kind]
        index = HashIndex(own["unit"].to_numpy(np.int64).view(np.uint64))
        counts = own[languages].to_numpy(np.float64)[np.argsort(own["unit"].to_numpy(np.int64).view(np.uint64))]
        logs = np.log((counts + _SMOOTHING) / (counts.sum(axis=0) + _SMOOTHING * (len(own) + 1)))
        tables[kind] = _Table(index, np.ascontiguousarray(logs.T, np.float32))
    all_bytes = sum(sizes[x] for x in languages)
    return LanguageModel(languages, np.log([sizes[x] / all_bytes for x in languages]), tables)


def identify(
    docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, after the columns of ``docs`` named in ``keep``, in a struct ``row``.

    ``lang_pred`` is a learned language, or ``und`` with score 0 for a text that
    is null or has no letter; ``score`` is the model's probability of it.
    Repeated rows stay repeated; columns not kept are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            names, scores = shared.value.predict(batch.column("text"))
            found = [pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "lang_pred", "score"])

    row = [F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")] if keep else []
    rows = docs.select(*row, F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = StructType(rows.schema.fields[:-1]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, found)
