"""A hierarchical Pitman-Yor language model over characters, and word-count baselines."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.llm.words import LOWER, NOT_SPACE, HashIndex, distinct, mix, per_text, pieces, text_bytes, word_hashes

#: The longest context, in symbols; a symbol is a byte of a word, a space after a word, or the end of a text.
DEPTH = 6
_SPACE, _END = 0x20, 0x0A
_PIECE = 2 << 20
_DISCOUNTS = (0.2, 0.5, 0.6, 0.7, 0.75, 0.8, 0.8)
_STRENGTH = 1.0
_SWEEPS, _AVERAGED = 8, 4
#: Contexts shorter than this are sampled in one place, in turns with the longer ones.
_HEAD, _TURNS = 3, 2
#: Bytes of text that are scored together, and for which there is one bucket of contexts.
_PART, _BUCKET = 64 << 20, 8 << 20


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, scored, first): the last eight symbols at each place, which places are scored, where texts begin.

    A text is its lower-cased words, a space after each, and an end; before it
    stand further ends, so that no context reaches into the text before.
    """
    data, offsets = text_bytes(column)
    data = np.where(NOT_SPACE[data], LOWER[data], np.uint8(_SPACE))
    tail = np.array([_SPACE] + [_END] * (DEPTH + 1), np.uint8)
    data = np.insert(data, np.repeat(offsets[1:], len(tail)), np.tile(tail, len(offsets) - 1))
    data = np.concatenate([np.full(DEPTH, _END, np.uint8), data])
    before = np.append(np.uint8(_END), data[:-1])
    data = data[(data != _SPACE) | ((before != _SPACE) & (before != _END))]
    codes = data.astype(np.uint64)
    for width in (1, 2, 4):
        codes[width:] |= codes[:-width] << np.uint64(8 * width)
    scored = np.append(_END, data[:-1]) != _END
    starts = np.flatnonzero((data[DEPTH:] != _END) & (data[DEPTH - 1 : -1] == _END)) + DEPTH
    scored[starts] = True
    ends = np.flatnonzero(data == _END)[DEPTH:].reshape(-1, DEPTH + 1)
    scored[ends[:, 0]] = True
    return codes, scored, np.append(0, ends[:, 0] + 1)


def _part(codes: np.ndarray, symbols: int) -> np.ndarray:
    return codes & np.uint64((1 << (8 * symbols)) - 1)


def _seat(customers: np.ndarray, new: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables at which each dish's customers sit when they are seated again, one after the other.

    The next customer takes a new table with weight ``new`` against the customers
    already seated, less the discount of each table.  After the 16th customer,
    blocks of doubling size are seated at once.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    for seated in range(1, 16):
        open_ = np.flatnonzero(customers > seated)
        weight = new[open_]
        tables[open_] += random.random(len(open_)) * (weight + seated - discount * tables[open_]) < weight
    seated = 16
    while len(open_ := np.flatnonzero(customers > seated)):
        until = np.minimum(customers[open_], 2 * seated)
        tables[open_] += random.poisson(new[open_] * np.log((until + new[open_]) / (seated + new[open_])))
        seated *= 2
    return np.minimum(tables, customers)


@dataclass
class _Level:
    """Restaurants of one context length: a dish is a context with the symbol that follows it."""

    dishes: np.ndarray
    context: np.ndarray  # number of each dish's restaurant
    size: int  # restaurants
    parent: np.ndarray  # of each dish, in the level above


def _levels(dishes: np.ndarray, shortest: int, longest: int) -> list[_Level]:
    levels = []
    for depth in range(longest, shortest - 1, -1):
        names, context = np.unique(dishes >> np.uint64(8), return_inverse=True)
        above, parent = np.unique(_part(dishes, depth), return_inverse=True)
        levels.append(_Level(dishes, context, len(names), parent))
        dishes = above
    return levels[::-1]


def _sample(dishes: np.ndarray, direct: np.ndarray, shortest: int, longest: int, base: Callable) -> tuple[np.ndarray, ...]:
    """(chances, parents, passed): Gibbs sampling of the restaurants with ``shortest`` to ``longest`` symbols of context.

    ``direct`` are the customers of the sorted ``dishes`` of the longest contexts; a
    dish may have none.  ``base`` gives the probability of dishes above the shortest
    contexts.  ``chances`` are averaged predictive probabilities of ``dishes``;
    ``passed`` are the tables that the shortest contexts leave to each of ``parents``.
    """
    levels, random = _levels(dishes, shortest, longest), np.random.default_rng(0)
    parents = np.unique(_part(levels[0].dishes, shortest))
    chances = [base(parents), *(np.full(len(level.dishes), 1 / 256) for level in levels)]
    tables = [np.zeros(len(level.dishes)) for level in levels]
    tables[-1] = np.minimum(direct, 1)
    customers, average = [direct] * len(levels), np.zeros(len(dishes))
    for sweep in range(_SWEEPS):
        passed = direct
        for i in range(len(levels) - 1, -1, -1):
            level, discount, customers[i] = levels[i], _DISCOUNTS[shortest + i], passed
            used = np.bincount(level.context, weights=tables[i], minlength=level.size)
            new = (_STRENGTH + discount * used[level.context]) * chances[i][level.parent]
            tables[i] = _seat(customers[i], new, discount, random)
            passed = np.bincount(level.parent, weights=tables[i], minlength=len(chances[i]))
        for i, level in enumerate(levels):
            discount = _DISCOUNTS[shortest + i]
            total, used = (np.bincount(level.context, weights=x, minlength=level.size) for x in (customers[i], tables[i]))
            own = customers[i] - discount * tables[i] + (_STRENGTH + discount * used)[level.context] * chances[i][level.parent]
            chances[i + 1] = own / (_STRENGTH + total)[level.context]
        average += chances[-1] * (sweep >= _SWEEPS - _AVERAGED)
    return average / _AVERAGED, parents, passed


def _merge(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in ascending order, with the sums of their counts."""
    order = np.argsort(grams)
    grams = grams[order]
    new = np.flatnonzero(np.diff(grams, prepend=np.uint64(0xFFFFFFFFFFFFFFFF)))
    return grams[new], np.add.reduceat(counts[order], new) if len(new) else counts


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))


def _flat(batches: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([b.column(name).flatten().to_numpy(zero_copy_only=False) for b in batches])


def _read_grams(rows: DataFrame, buckets: int) -> DataFrame:
    """(part, bucket, grams, counts): the distinct runs of ``DEPTH + 1`` symbols in the texts of each part.

    ``counts`` are occurrences in training; runs of held-out texts only have 0.  All
    runs whose contexts end in the same ``_HEAD`` symbols are in one bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, part = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
        for batch in pieces(batches, "text", 2 * _PIECE):
            part = batch.column("part")[0].as_py()
            for held_out in (False, True):
                codes, scored, _ = _symbols(batch.filter(pc.equal(batch.column("held_out"), held_out)).column("text"))
                ordered = np.sort(_part(codes[scored], DEPTH + 1))
                new = np.flatnonzero(np.diff(ordered, prepend=np.uint64(0xFFFFFFFFFFFFFFFF)))
                times = np.diff(np.append(new, len(ordered))) * (not held_out)
                if len(new):
                    grams, counts = _merge(np.concatenate([grams, ordered[new]]), np.concatenate([counts, times]))
        if part is not None:
            bucket = (mix(_part(grams >> np.uint64(8), _HEAD)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            names, sizes = np.unique(bucket, return_counts=True)
            lists = [_lists(x[order], np.cumsum(sizes)) for x in (grams.view(np.int64), counts)]
            columns = [pa.array(np.full(len(names), part, np.int32)), pa.array(names), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["part", "bucket", "grams", "counts"])

    return rows.select("part", "held_out", "text").mapInArrow(run, "part int, bucket int, grams array<long>, counts array<long>")


def _body(bucket: pa.RecordBatch, head: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """(grams, chances, parents, passed) of the restaurants with ``_HEAD`` or more symbols of context in one bucket."""
    grams, counts = _flat([bucket], "grams").view(np.uint64), _flat([bucket], "counts")
    known, chance = head

    def base(dishes: np.ndarray) -> np.ndarray:
        return chance[np.searchsorted(known, dishes)] if len(known) else np.full(len(dishes), 1 / 256)

    return grams, *_sample(grams, counts.astype(np.float64), _HEAD, DEPTH, base)


def _fit_head(merged: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(dishes, chances) of the contexts shorter than ``_HEAD``, of which an alphabet has a bounded number.

    The longer contexts and these are sampled in turns, each given the other's state.
    """
    head = np.zeros(0, np.uint64), np.zeros(0)
    for _ in range(_TURNS):

        def run(batches: Iterator[pa.RecordBatch], head: tuple = head) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    _, _, parents, passed = _body(batch.slice(i, 1), head)
                    yield pa.RecordBatch.from_arrays([pa.array(parents.view(np.int64)), pa.array(passed)], ["dish", "n"])

        passed = merged.mapInArrow(run, "dish long, n double").groupBy("dish").agg(F.sum("n").alias("n")).toPandas().sort_values("dish")
        dishes = passed["dish"].to_numpy(np.int64).view(np.uint64)
        if len(dishes):
            head = dishes, _sample(dishes, passed["n"].to_numpy(np.float64), 0, _HEAD - 1, lambda x: np.full(len(x), 1 / 256))[0]
    return head


def _chances(rows: DataFrame, buckets: int) -> DataFrame:
    """(part, grams, chances): log10 probabilities, learned from all training texts, of the runs of symbols in each part.

    A restaurant needs only the longer contexts that end in its own, so each bucket
    is seated in one task; what it leaves to shorter contexts is summed over buckets.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if own := [b for b in batches if b.num_rows]:
            every = _flat(own, "grams").view(np.uint64)
            grams, counts = _merge(every, _flat(own, "counts"))
            parts = np.concatenate([b.column("part").to_numpy() for b in own])
            sizes = np.concatenate([pc.list_value_length(b.column("grams")).to_numpy() for b in own]).astype(np.int64)
            steps = np.diff(np.searchsorted(grams, every), prepend=0).astype(np.int32)
            columns = [_lists(x, np.array([len(x)])) for x in (grams.view(np.int64), counts, parts, sizes, steps)]
            yield pa.RecordBatch.from_arrays(columns, ["grams", "counts", "parts", "sizes", "steps"])

    # One row per bucket; ``steps`` lead from gram to gram through those of its first part, then of the next.
    schema = "grams array<long>, counts array<long>, parts array<int>, sizes array<long>, steps array<int>"
    merged = materialize(_read_grams(rows, buckets).repartitionById(buckets, F.col("bucket")).mapInArrow(merge, schema))
    head = rows.sparkSession.sparkContext.broadcast(_fit_head(merged.select("grams", "counts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                bucket = batch.slice(i, 1)
                grams, chances, *_ = _body(bucket, head.value)
                at, ends = np.cumsum(_flat([bucket], "steps"), dtype=np.int64), np.cumsum(_flat([bucket], "sizes"))
                lists = [_lists(x[at], ends) for x in (grams.view(np.int64), np.log10(chances).astype(np.float32))]
                yield pa.RecordBatch.from_arrays([pa.array(_flat([bucket], "parts")), *lists], ["part", "grams", "chances"])

    return merged.mapInArrow(run, "part int, grams array<long>, chances array<float>")


def _score(column: pa.Array, index: HashIndex, chances: np.ndarray) -> np.ndarray:
    """log10 probability of each text; ``chances`` are in the order of the index."""
    codes, scored, first = _symbols(column)
    places = np.flatnonzero(scored)
    found = chances[index.find(mix(_part(codes[places], DEPTH + 1)))].astype(np.float64)
    return per_text(found, np.searchsorted(places, first))


def _frequent(counted: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the highest counts, ``most`` at most; rows with one count are taken together or not at all."""
    by_count = counted.groupBy(count).agg(F.count(F.lit(1)).alias("rows")).toPandas().sort_values(count, ascending=False)
    fitting = by_count[by_count["rows"].cumsum() <= most][count]
    return counted.where(F.col(count) >= (int(fitting.min()) if len(fitting) else (1 << 62)))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): occurrences of each word (a hash) in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4 * _PIECE):
            hashes, _ = word_hashes(batch.column("text"), NOT_SPACE)
            which, sample = distinct(hashes)
            words = hashes[sample].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.bincount(which, minlength=len(words)))], ["word", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(
    docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", common_words: int = 200_000
) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score): one row per document.

    Everything is learned from the rows where ``held_out`` is false or null.  Tokens
    are the lower-cased (A-Z) words between white space and one end per text; a null
    text is empty and has the end only.  ``base_score`` is the log10 probability by
    token counts with one added, ``n_known`` the tokens that occur in training, and
    ``score`` the log10 probability of the same words and end, letter by letter, by
    the Pitman-Yor model.  Repeated rows stay repeated.

    Every context of up to ``DEPTH`` symbols has a restaurant, so the model grows with
    the corpus.  Texts are dealt into parts, and each part is scored with the
    probabilities of the runs of symbols that occur in it.

    Counts of the at most ``common_words`` most frequent words are looked up while
    texts are read; the other words are joined with the table of counts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    training = rows.where("not held_out")
    words = count_words(training).checkpoint()
    n_texts, n_bytes = rows.agg(F.count_if(~F.col("held_out")), F.sum(F.octet_length("text"))).first()
    n_words, n_kinds = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    tokens, kinds = (n_words or 0) + n_texts, n_kinds + (n_texts > 0)
    common = _frequent(words, "n", common_words).toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    known = (HashIndex(hashes), np.log10(common["n"].to_numpy(np.float64)[np.argsort(hashes)] + 1))
    shared = spark.sparkContext.broadcast(known)
    parts, buckets = (max(8, (n_bytes or 0) // size) for size in (_PART, _BUCKET))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    chances = _chances(rows.repartitionById(parts, F.col("part")), buckets)
    rows = rows.unionByName(chances, allowMissingColumns=True).repartitionById(parts, F.col("part"))
    rows = rows.sortWithinPartitions(F.col("grams").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None

        def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The rows with texts; the model is read from those before them."""
            nonlocal model
            learned = []
            for batch in batches:
                is_text = pc.is_null(batch.column("grams"))
                if model is None:
                    learned.append(batch.filter(pc.invert(is_text)).select(["grams", "chances"]))
                if (batch := batch.filter(is_text)).num_rows:
                    if model is None:
                        hashes = mix(_flat(learned, "grams").view(np.uint64))
                        model = HashIndex(hashes), _flat(learned, "chances")[np.argsort(hashes)]
                        learned.clear()
                    yield batch

        index, logs = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in pieces(texts(batches), "text", _PIECE):
            own, first = word_hashes(batch.column("text"), NOT_SPACE)
            at = index.find(own)
            found = at >= 0
            base = per_text(np.where(found, np.append(logs, 0.0)[at], 0.0), first)
            rare = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(~found))[first], pa.int32()), pa.array(own[~found].view(np.int64))
            )
            columns = [np.arange(row, row + batch.num_rows), np.diff(first) + 1, per_text(found.astype(np.int64), first), base]
            row += batch.num_rows
            columns = [*(pa.array(c) for c in columns), pa.array(_score(batch.column("text"), *model)), rare]
            names = ["row", "n_tokens", "n_known", "base", "score", "rare"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], ["doc_id", "held_out", *names])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, row long, n_tokens long, n_known long, base double, score double, rare array<long>"
    read = rows.mapInArrow(run, schema).checkpoint()
    rare = read.select("row", F.explode("rare").alias("word")).join(words, "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    ends = F.lit(float(np.log10(n_texts + 1)))
    return read.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + F.lit(int(n_texts > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) + ends - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        "score",
    )
