"""SimHash fingerprints, and near-duplicate groups of documents by their Hamming distance."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.components import components
from tillscope.llm.words import LOWER, mix, pieces, text_bytes

SEED = 42
#: Fingerprints that differ in this many bits or fewer are near duplicates.
MAX_BITS = 2
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Fingerprints of texts whose shingle hashes are ``hashes[first[i]:first[i + 1]]`` (0 for none).

    Eight bits are counted at a time in the bytes of a 64-bit word; blocks of at
    most 255 hashes keep those counts from overflowing.
    """
    sizes = np.diff(first)
    blocks = -(-sizes // 255)
    owner = np.repeat(np.arange(len(sizes)), blocks)
    if not len(owner):
        return np.zeros(len(sizes), np.uint64)
    before = np.cumsum(blocks) - blocks
    starts = first[owner] + 255 * (np.arange(len(owner)) - before[owner])
    filled = np.flatnonzero(sizes)
    counts = np.zeros((len(sizes), 8, 8), np.int64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        by_block = lanes.view(np.uint8).reshape(-1, 8).astype(np.int64)
        counts[filled, :, shift] = np.add.reduceat(by_block, before[filled])
    bits = 2 * counts.reshape(-1, 64) > sizes[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint_texts(column: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text of a column: each bit is the majority of its word shingles' XXH64 bits."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes, sizes = [], [0]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        words = _WORD.findall(data[start:end])
        runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words] if words else []
        before = len(hashes)
        hashes.extend([digest(join(run), SEED) for run in runs])
        sizes.append(len(hashes) - before)
    return _majority(np.array(hashes, np.uint64), np.cumsum(sizes))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every row; a null text counts as empty and has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = fingerprint_texts(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _distances(fingerprint: Column, references: list[int]) -> Column:
    """The fingerprint's row of the distance table: its Hamming distance to each reference."""
    return F.array(*[F.bit_count(fingerprint.bitwiseXOR(F.lit(r))).cast("byte") for r in references])


def close_fingerprints(found: DataFrame, references: int = 16, crowded: int = 64) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at two or fewer differing bits.

    References tell fingerprints apart by the triangle inequality: distances of
    two close fingerprints to any reference differ by at most two.

    * One reference per bit position (the fingerprint with only that bit set)
      says whether the bit is set.  Close fingerprints agree on all such
      references of at least two of four groups of positions, so each pair of
      groups is a join key: its agreed distances.
    * ``references`` further fingerprints, spread at random, form the distance
      table.  A pair is discarded if any coordinate differs by more than two;
      survivors are verified bit by bit.
    * Where more than ``crowded`` fingerprints share a key, pairs would grow with
      its square.  There the inequality's other side is used: fingerprints that
      are both within one bit of a shared reference are within two bits of each
      other, and any two such fingerprints have such a reference one bit away.
      Each fingerprint names these references, and each reference links the few
      fingerprints that named it.
    """
    groups = [0xFFFF << at for at in (0, 16, 32, 48)]
    agreed = [_signed(a | b) for a, b in combinations(groups, 2)]
    pivots = mix(np.arange(1, references + 1)).view(np.int64).tolist()

    one = found.select("fingerprint").distinct()
    table = one.withColumn("distances", _distances(F.col("fingerprint"), pivots))
    keyed = table.withColumn("mask", F.explode(F.array(*[F.lit(m) for m in agreed]))).withColumn(
        "agreed", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    key = ["mask", "agreed"]
    shared = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("sharing")).where("sharing > 1")
    keyed = keyed.join(shared, key).checkpoint()

    few = keyed.where(F.col("sharing") <= crowded)
    a, b = few.alias("a"), few.alias("b")
    near = F.forall(
        F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x.cast("int") - y.cast("int"))),
        lambda gap: gap <= MAX_BITS,
    )
    verified = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= MAX_BITS
    pairs = (
        a.join(b, key)
        .where(F.col("a.fingerprint") < F.col("b.fingerprint"))
        .where(near)
        .where(verified)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    )

    flips = F.array(F.lit(0), *[F.lit(_signed(1 << i)) for i in range(64)])
    free = F.filter(flips, lambda flip: flip.bitwiseAND(F.col("mask")) == 0)
    named = keyed.where(F.col("sharing") > crowded).select(
        "fingerprint", F.explode(F.transform(free, lambda flip: flip.bitwiseXOR(F.col("fingerprint")))).alias("reference")
    )
    around = named.groupBy("reference").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    starred = around.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b")
    return pairs.unionByName(starred)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row per document, with the group of near duplicates it is in.

    Groups hold what links of two or fewer differing bits connect;
    ``component_id`` is the smallest doc_id of the group (null ids are passed
    over, so it is null only where all ids are).  ``fingerprint`` is 16
    lowercase hex digits.  Documents without words share fingerprint zero and
    so are one group.  Repeated rows stay repeated; other columns are not read.
    """
    found = fingerprints(docs, doc_id, text, shingle).checkpoint()
    by_print = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = components(close_fingerprints(by_print)).withColumnsRenamed({"node": "fingerprint"})
    placed = by_print.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
