"""Benchmark passages inside documents: exact matches of item-sized word windows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.words import LETTERS_DIGITS, HashIndex, pieces, word_hashes

_EXPAND = 1 << 20


def _windows(items: DataFrame, window: int) -> DataFrame:
    """(item, words): the distinct windows of each item, as word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, first = word_hashes(batch.column("text"), LETTERS_DIGITS)
            sizes = np.diff(first)
            many = np.where(sizes == 0, 0, np.maximum(sizes - window + 1, 1))
            owner = np.repeat(np.arange(len(sizes)), many)
            start = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
            length = np.minimum(sizes[owner], window)
            at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
            words = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(hashes[at].view(np.int64))
            )
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owner)), words], ["item", "words"])

    return items.mapInArrow(run, "item string, words array<long>").distinct()


def _count_words(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the (ascending) vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(HashIndex(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        counts = np.zeros(len(index.keys) + 1, np.int64)
        for batch in pieces(batches, "text"):
            hashes, _ = word_hashes(batch.column("text"), LETTERS_DIGITS)
            counts += np.bincount(index.find(hashes) + 1, minlength=len(counts))
        used = np.flatnonzero(counts[1:])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[1:][used])], ["word", "n"])

    found = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[found["word"].to_numpy(np.int64)] = found["n"]
    return counts


@dataclass
class _Block:
    """Windows by the one word that a document must hold to hold the window: its rarest."""

    prefix: HashIndex
    runs: np.ndarray  # windows of prefix word i: runs[i] to runs[i + 1]
    words: np.ndarray  # one row of hashes per window
    length: np.ndarray
    offset: np.ndarray  # of the prefix word in the window
    item: np.ndarray
    names: list[str | None]

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, item) of every window occurrence in the texts."""
        found = self.prefix.find(hashes)
        at = np.flatnonzero(found >= 0)
        many = (self.runs[1:] - self.runs[:-1])[found[at]]
        upto, done, out = np.cumsum(many), 0, [(np.zeros(0, np.int64),) * 3]
        while done < len(at):
            stop = max(int(np.searchsorted(upto, (upto[done - 1] if done else 0) + _EXPAND, side="right")), done + 1)
            part, copies = at[done:stop], many[done:stop]
            place = np.repeat(part, copies)
            window = np.arange(len(place)) - np.repeat(np.cumsum(copies) - copies, copies) + self.runs[found[place]]
            start = place - self.offset[window]
            text = np.searchsorted(first, place, side="right") - 1
            fits = (start >= first[text]) & (start + self.length[window] <= first[text + 1])
            start, window = start[fits], window[fits]
            for k in range(self.words.shape[1]):
                inside = k < self.length[window]
                same = ~inside | (hashes[np.where(inside, start + k, 0)] == self.words[window, k])
                start, window = start[same], window[same]
            out.append((start, self.length[window], self.item[window]))
            done = stop
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _block(docs: DataFrame, windows: DataFrame) -> _Block:
    rows = windows.toArrow().combine_chunks()
    lists = rows.column("words").combine_chunks()
    length = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten().to_numpy().view(np.uint64)
    begin = np.cumsum(length) - length
    words = np.zeros((len(length), int(length.max(initial=1))), np.uint64)
    row = np.repeat(np.arange(len(length)), length)
    column = np.arange(len(flat)) - begin[row]
    words[row, column] = flat
    vocabulary = np.unique(flat)
    counts = _count_words(docs, vocabulary)
    rarity = np.full(words.shape, np.iinfo(np.int64).max)
    rarity[row, column] = counts[np.searchsorted(vocabulary, flat)]
    offset = rarity.argmin(axis=1)
    prefix = words[np.arange(len(words)), offset]
    order = np.argsort(prefix, kind="stable")
    index = HashIndex(np.unique(prefix))
    runs = np.searchsorted(prefix[order], np.append(index.keys, 0)[:-1])
    encoded = rows.column("item").combine_chunks().dictionary_encode()
    item = encoded.indices.fill_null(len(encoded.dictionary)).to_numpy(zero_copy_only=False).astype(np.int64)
    return _Block(
        index, np.append(runs, len(order)), words[order], length[order], offset[order], item[order], [*encoded.dictionary.to_pylist(), None]
    )


def _mark(batch: pa.RecordBatch, block: _Block) -> pa.RecordBatch:
    hashes, first = word_hashes(batch.column("text"), LETTERS_DIGITS)
    start, length, item = block.search(hashes, first)
    text = np.searchsorted(first, start, side="right") - 1
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + length, -1)
    before = batch.column("spans")
    owner = np.repeat(np.arange(len(before)), before.value_lengths().to_numpy(zero_copy_only=False))
    for side, sign in (("start", 1), ("end", -1)):
        np.add.at(edges, first[owner] + before.flatten().field(side).to_numpy(zero_copy_only=False), sign)
    covered = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    turns = np.diff(covered.astype(np.int8))
    cuts = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(hashes))]
    cuts = np.unique(cuts[covered[cuts] & covered[cuts + 1]])
    lo, hi = (np.sort(np.concatenate([np.flatnonzero(turns == sign), cuts])) for sign in (1, -1))
    of = np.searchsorted(first, lo, side="right") - 1
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(of, np.arange(len(first))), pa.int32()),
        pa.StructArray.from_arrays([pa.array(lo - first[of]), pa.array(hi - first[of])], ["start", "end"]),
    )
    pairs = np.unique(text * (len(block.names) + 1) + item)
    whose, which = pairs // (len(block.names) + 1), pairs % (len(block.names) + 1)
    earlier = batch.column("items").to_pylist()
    for doc, name in zip(whose.tolist(), which.tolist(), strict=True):
        earlier[doc] = [*earlier[doc], block.names[name]]
    columns = {"spans": spans, "items": pa.array(earlier, pa.list_(pa.string())), "n_words": pa.array(np.diff(first))}
    return pa.RecordBatch.from_arrays([columns.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_windows: int = 500_000,
    keep: Sequence[str] = (),
) -> DataFrame:
    """(doc_id, n_words, spans, items) of every row, after the columns of ``docs`` named in ``keep``, in a struct ``row``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased.  Each item gives its windows of ``window`` consecutive
    words; a shorter item is one window.  ``spans`` are the merged word ranges
    (start, end past the last) that lie in an occurrence of a window, ``items``
    the distinct ids, as strings, of items with an occurring window.  A null or
    empty text has no words and neither hits nor is hit; items with a null id
    count as one item.

    The words of a window are ordered by their count in all documents.  A
    document that holds the window holds its rarest word, so only places of
    those words are looked up; the window must fit in the document there, and is
    then compared word by word.  At most ``block_windows`` windows go to the
    executors at a time; more are matched block after block.
    """
    row = [F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")] if keep else []
    rows = docs.select(*row, F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    windows = _windows(items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")), window).checkpoint()
    blocks = max(1, -(-windows.count() // block_windows))
    empty = [F.array().cast("array<struct<start:long,end:long>>").alias("spans"), F.array().cast("array<string>").alias("items")]
    frame = rows.select("*", F.lit(0).cast("long").alias("n_words"), *empty)
    schema = frame.schema
    for i in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == i)
        shared = docs.sparkSession.sparkContext.broadcast(_block(rows, own))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text"):
                yield _mark(batch, shared.value)

        frame = frame.mapInArrow(run, schema)
        if i + 1 < blocks:
            frame = frame.checkpoint()
    return frame.withColumn("items", F.array_distinct("items")).drop("text")
