"""Alignment of two tokenizers: which tokens of one cover the same text as which tokens of the other.

Both tokenizers must be lossless: one over bytes (a ``tokenizers`` file), one over
pieces that mark spaces (a ``sentencepiece`` file).  Neither joins text across a single
space between two other characters, so texts are cut there, and each distinct
segment is aligned once in a process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.token_ids import white_space
from tillscope.llm.words import HashIndex, distinct, gather, hash_ranges, mix, per_text, pieces, text_bytes

_PIECE = 3 << 20
_REMEMBERED = 400_000
#: Links whose totals every task holds; the totals of all others are joined.
FREQUENT = 1 << 18
_TALLIED = 1 << 20
_AT_ONCE = 1 << 15
_SPACE = "▁"


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, reversed."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return gather(self._data, self._starts[ids], self.sizes[ids])


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x in lists], np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


class _Aligner:
    """Alignments of segments; the first ``_REMEMBERED`` are kept."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self._a.encode_special_tokens = True  # their strings are ordinary text
        alphabet = _byte_alphabet()
        names = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        special = self._a.get_added_tokens_decoder()
        plain = [name.encode() if i in special else bytes(alphabet[c] for c in name) for i, name in enumerate(names)]
        n = self._b.get_piece_size()
        spelled = [self._b.id_to_piece(i) for i in range(n)]
        spelled = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(spelled)]
        self._spell_a, self._spell_b, self.width = _Spelling(plain), _Spelling(spelled), n
        self._most = max(len(names), n)
        self._shown = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self._most)], object)
        self._known: dict[int, int] = {}
        #: One row a segment: whether it is lossless, tokens of A and of B, groups, links.
        self.counts = np.zeros((0, 5), np.int64)
        self.texts: list[str] = []
        #: The links of all segments, one after the other, as ``a * width + b``.
        self.links = np.zeros(0, np.int64)

    def rows(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The row of each segment ``data[starts[i]:ends[i]]`` (hashes distinct), valid until the next call."""
        kept, names = len(self._known), hashes.tolist()
        self.counts, self.texts, self.links = self.counts[:kept], self.texts[:kept], self.links[: int(self.counts[:kept, 4].sum())]
        rows = np.array([self._known.get(name, -1) for name in names], np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            rows[new] = kept + np.arange(len(new))
            self._known.update((names[i], kept + k) for k, i in enumerate(new[: _REMEMBERED - kept].tolist()))
            for lo in range(0, len(new), _AT_ONCE):
                some = new[lo : lo + _AT_ONCE]
                self._align([data[s:e].tobytes() for s, e in zip(starts[some].tolist(), ends[some].tolist(), strict=True)])
        return rows

    def _align(self, segments: list[bytes]) -> None:
        """Add one row for each segment; all begin with a space."""
        plain = [segment.decode() for segment in segments]
        a, size_a = _flat([x.ids for x in self._a.encode_batch_fast(plain, add_special_tokens=False)])
        b, size_b = _flat(self._b.encode([text[1:] for text in plain], num_threads=1))
        whole = self._lossless(segments, self._spell_a, a, size_a) & self._lossless(segments, self._spell_b, b, size_b)
        a, b = a[np.repeat(whole, size_a)], b[np.repeat(whole, size_b)]
        size_a, size_b = size_a * whole, size_b * whole
        end_a, end_b = np.cumsum(self._spell_a.sizes[a]), np.cumsum(self._spell_b.sizes[b])
        start_a, start_b = end_a - self._spell_a.sizes[a], end_b - self._spell_b.sizes[b]

        start, end, side = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b]), np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(2 * start + side, kind="stable")  # by start, A before B
        reach = np.maximum.accumulate(end[order])
        opens = np.ones(len(order), bool)
        opens[1:] = start[order[1:]] >= reach[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens)

        # within a group, each token of A meets the tokens of B that it overlaps; links are those that end with it
        low, high = np.searchsorted(end_b, start_a, side="right"), np.searchsorted(start_b, end_a)
        left = np.repeat(np.arange(len(a)), high - low)
        right = gather(np.arange(len(b)), low, high - low)
        together = end_a[left] == end_b[right]
        left, right = left[together], right[together]

        of_a, of_b = np.repeat(np.arange(len(plain)), size_a), np.repeat(np.arange(len(plain)), size_b)
        part = 2 * group + side  # first A's tokens of a group, then B's
        shown = np.argsort(part, kind="stable")
        closes = np.diff(part[shown], append=-1) != 0
        tokens = self._shown[np.concatenate([a, b])[shown] + self._most * closes * (1 + side[shown])].tolist()
        bounds = np.append(0, np.cumsum(size_a + size_b)).tolist()
        self.texts += ["".join(tokens[lo:hi])[:-1] for lo, hi in pairwise(bounds)]
        groups = np.bincount(np.concatenate([of_a, of_b])[order[opens]], minlength=len(plain))
        counts = [whole, size_a, size_b, groups, np.bincount(of_a[left], minlength=len(plain))]
        self.counts = np.concatenate([self.counts, np.stack(counts, axis=1)])
        self.links = np.concatenate([self.links, a[left] * self.width + b[right]])

    @staticmethod
    def _lossless(segments: list[bytes], spelling: _Spelling, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the tokens of each segment spell it."""
        data, upto = spelling.spell(ids).tobytes(), np.append(0, np.cumsum(spelling.sizes[ids]))
        bounds = upto[np.append(0, np.cumsum(sizes))].tolist()
        if bounds[1:] == list(accumulate(map(len, segments))) and data == b"".join(segments):
            return np.ones(len(segments), bool)
        return np.array([data[lo:hi] == segment for segment, (lo, hi) in zip(segments, pairwise(bounds), strict=True)], bool)

    def own_links(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(links, sizes): the links of these rows, one row after the other."""
        sizes = self.counts[:, 4]
        return gather(self.links, (np.cumsum(sizes) - sizes)[rows], sizes[rows]), sizes[rows]


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> _Aligner:
    return _Aligner(byte_file, piece_file)


def _segments(column: pa.Array, aligner: _Aligner) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(rows, which, first, whole): the aligner's row of each distinct segment, the segments of all texts, and which texts are lossless.

    Text ``i`` has the segments ``rows[which[first[i]:first[i + 1]]]``.
    """
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    column = pc.binary_join_element_wise(nothing, column.cast(pa.large_string()).fill_null(nothing), space)
    data, offsets = text_bytes(column)
    _, white = white_space(data)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = (data[1:-1] == 0x20) & ~white[:-2] & ~white[2:]
    cut[offsets[1:] - 1] = False  # the last byte of a text has nothing after it
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    ends = np.append(starts[1:], len(data))
    hashes = hash_ranges(data, starts, ends)
    which, sample = distinct(hashes)
    first = np.searchsorted(starts, offsets)
    rows = aligner.rows(hashes[sample], data, starts[sample], ends[sample])
    return rows, which, first, per_text(aligner.counts[rows[which], 0] == 0, first) == 0


def _sum_equal(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their values."""
    found, which = np.unique(keys, return_inverse=True)
    return found, np.bincount(which, weights=sums, minlength=len(found)).astype(np.int64)


def count_links(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """(link, n, best): how often each pair of ids is linked in all texts, and whether no other A id is linked with its B id more often.

    ``link`` is ``a * (size of B's vocabulary) + b``.  Texts count as in :func:`align`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(links), pa.array(sums), pa.array(links % aligner.width)], ["link", "n", "b"])

        aligner = _aligner(byte_file, piece_file)
        links, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in pieces(batches, "text", _PIECE):
            rows, which, first, whole = _segments(batch.column("text"), aligner)
            times = np.bincount(which[np.repeat(whole, np.diff(first))], minlength=len(rows))
            own, sizes = aligner.own_links(rows)
            links, sums = _sum_equal(np.append(links, own), np.append(sums, np.repeat(times, sizes)))
            if len(links) > _TALLIED:
                yield packed()
                links, sums = links[:0], sums[:0]
        yield packed()

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "link long, n long, b long")
    totals = found.groupBy("link", "b").agg(F.sum("n").alias("n")).where("n > 0").checkpoint()
    highest = totals.groupBy("b").agg(F.max("n").alias("highest"))
    return totals.join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def _frequent(links: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(link, n, best) of the most frequent links, at most ``FREQUENT`` of them, in the order of a :class:`HashIndex`."""
    power = F.floor(F.log2("n")).cast("int")
    least, room = 64, FREQUENT
    for row in sorted(links.groupBy(power.alias("power")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["power"]
    found = links.where(power >= least).toArrow()
    link, n, best = (found.column(name).to_numpy() for name in ("link", "n", "best"))
    order = np.argsort(mix(link))
    return link[order], np.append(n[order], 0), np.append(best[order], False)


def align(docs: DataFrame, links: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups, rare): the aligned tokens of every row.

    A encodes a space and the text; B adds the space itself.  The bytes where a
    token of A and one of B both end cut the tokens into groups: ``groups`` has them as
    ``a1,a2|b1;a3|b2,b3``.  Tokens that end together are linked.  ``count_sum`` adds up how
    often ``links`` (see :func:`count_links`) counts the links of the text, ``n_best`` counts
    the best ones; both leave out the links in ``rare``, which :func:`add_rare_links` adds.

    Texts that are null, empty or not spelled exactly by both tokenizers have no tokens: their
    counts are zero and ``groups`` is empty.  Repeated rows stay repeated; other columns
    are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(links))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (known, n, best) = _aligner(byte_file, piece_file), frequent.value
        index = HashIndex(mix(known))
        for batch in pieces(batches, "text", _PIECE):
            rows, which, first, whole = _segments(batch.column("text"), aligner)
            own, sizes = aligner.own_links(rows)
            at = index.find(mix(own))
            segment = np.repeat(np.arange(len(rows)), sizes)
            sums = [np.bincount(segment, weights=x[at], minlength=len(rows)).astype(np.int64) for x in (best, n)]
            counts = [*aligner.counts[rows, 1:].T, *sums]
            columns = [pa.array(per_text(x[which], first) * whole) for x in counts]
            texts = [aligner.texts[row] for row in rows.tolist()]
            spans = [which[lo:hi].tolist() if fits else [] for (lo, hi), fits in zip(pairwise(first.tolist()), whole, strict=True)]
            groups = pa.array([";".join([texts[i] for i in span]) for span in spans], pa.large_string())

            rare = np.bincount(segment[at < 0], minlength=len(rows))
            place = np.flatnonzero((rare[which] > 0) & np.repeat(whole, np.diff(first)))
            begin = np.cumsum(rare) - rare
            many = rare[which[place]]
            left = gather(own[at < 0], begin[which[place]], many)
            upto = np.append(0, np.cumsum(many))[np.searchsorted(place, first)]
            lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(left))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, groups.cast(pa.string()), lists], ["doc_id", *names, "groups", "rare"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, {', '.join(f'{name} long' for name in names)}, groups string, rare array<long>")


def add_rare_links(aligned: DataFrame, links: DataFrame) -> DataFrame:
    """``aligned`` with the links in ``rare`` added to ``n_best`` and ``count_sum``; it must be stored, as it is read twice.

    ``row`` must name each row.
    """
    rare = aligned.select("row", F.explode("rare").alias("link")).join(links, "link")
    more = rare.groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_sum"))
    whole = {
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
        "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
    }
    return aligned.join(more, "row", "left").withColumns(whole).drop("row", "rare", "more_best", "more_sum")
