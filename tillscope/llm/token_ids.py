"""Token ids of a corpus in files of independent compressed frames.

A file holds, in this order:

* zstandard frames, each the ids of some whole documents as little-endian
  unsigned 32-bit integers; plain ``zstd -d`` turns the file into all its ids;
* a skippable frame with the index of documents, an Arrow stream of
  (doc_id, frame, start, n_tokens), ``start`` counting ids within the frame;
* a skippable frame with the seek table of the zstandard seekable format: each
  frame's compressed size, size and checksum (low 32 bits of its XXH64).

A reader takes the seek table from the end of the file, then the index, and
decompresses only the frames of the documents it wants.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.words import HashIndex, distinct, gather, hash_ranges, pieces, text_bytes

_INDEX_MAGIC, _TABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_MANIFEST = "part int, path string, n_documents long, n_ids long"
_PIECE = 4 << 20
_JOINED = 1 << 19
_REMEMBERED = 400_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """A tokenizer file, loaded once in each process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def white_space(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(single, any): bytes that are a white-space character alone, and all bytes of white-space characters."""
    single = ((data >= 0x09) & (data <= 0x0D)) | (data == 0x20)
    every = single | ((data >= 0x1C) & (data <= 0x1F))
    padded = np.append(data, np.zeros(2, np.uint8))
    for lead, seconds in ((0xC2, (0x85, 0xA0)), (0xE1, (0x9A,)), (0xE2, (0x80, 0x81)), (0xE3, (0x80,))):
        at = np.flatnonzero(data == lead)
        at = at[np.isin(padded[at + 1], seconds)]
        for k in range(2 if lead == 0xC2 else 3):
            every[at[at + k < len(data)] + k] = True
    return single, every


def encode(column: pa.Array, tokenizer_file: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(ids, first): the ids of all texts by a byte-level BPE tokenizer, and where each text's ids begin.

    Such a tokenizer never joins text across a single white-space character
    between two others, and the character goes with what follows.  Texts are cut
    there, and each distinct segment is encoded once.
    """
    data, offsets = text_bytes(column)
    single, every = white_space(data)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = single[1:-1] & ~every[:-2] & ~every[2:]
    cut[offsets[1:-1] - 1] = False  # the last byte of a text has nothing after it
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    ends = np.append(starts[1:], len(data))
    hashes = hash_ranges(data, starts, ends)
    which, sample = distinct(hashes)
    ids, begin, sizes = _segments(tokenizer_file).encode(hashes[sample], data, starts[sample], ends[sample])
    first = np.searchsorted(starts, offsets)
    first[offsets == len(data)] = len(starts)
    if end_id is not None:
        begin, sizes = np.append(begin, len(ids)), np.append(sizes, 1)
        ids = np.append(ids, np.uint32(end_id))
        which = np.insert(which, first[1:], len(sizes) - 1)
        first = first + np.arange(len(first))
    upto = np.append(0, np.cumsum(sizes[which]))
    return gather(ids, begin[which], sizes[which]), upto[first]


class _Segments:
    """The ids of segments that this process has met before, up to a bounded number."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self._known: list[tuple[HashIndex, np.ndarray, np.ndarray, np.ndarray]] = []

    def encode(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, begin, sizes): segment ``i`` (hashes distinct and ascending) has ``ids[begin[i]:begin[i] + sizes[i]]``."""
        begin, sizes, left, upto = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64), np.arange(len(hashes)), 0
        for index, ids, own_begin, own_sizes in self._known:
            at = index.find(hashes[left])
            hit, at = left[at >= 0], at[at >= 0]
            begin[hit], sizes[hit] = own_begin[at] + upto, own_sizes[at]
            upto += len(ids)
            left = np.setdiff1d(left, hit, assume_unique=True)
        new, many = _encode_segments(self._tokenizer, [data[s:e].tobytes() for s, e in zip(starts[left], ends[left], strict=True)])
        own = np.cumsum(many) - many
        begin[left], sizes[left] = own + upto, many
        ids = np.concatenate([*(x[1] for x in self._known), new])
        if sum(len(x[2]) for x in self._known) + len(left) <= _REMEMBERED:
            self._known.append((HashIndex(hashes[left]), new, own, many))
        return ids, begin, sizes


@lru_cache(maxsize=2)
def _segments(tokenizer_file: str) -> _Segments:
    return _Segments(load_tokenizer(tokenizer_file))


def _encode_segments(tokenizer, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(ids, sizes) of the segments; many are encoded in one call, with a special token between them."""
    special = next((t for t in tokenizer.get_added_tokens_decoder().items() if t[1].special and not (t[1].lstrip or t[1].rstrip or t[1].single_word)), None)
    if special is None:
        found = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast([s.decode() for s in segments], add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)
    number, mark = special[0], special[1].content.encode()
    lengths = np.array([len(s) + len(mark) for s in segments], np.int64)
    group = np.cumsum(lengths) // _JOINED
    bounds = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(segments))
    ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        joined = mark.join(segments[lo:hi])
        found = np.array(tokenizer.encode_batch_fast([joined.decode()], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(found == number)
        if len(marks) != hi - lo - 1:  # a segment has the special token itself
            own = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast([s.decode() for s in segments[lo:hi]], add_special_tokens=False)]
            ids.extend(own)
            sizes.append(np.array([len(x) for x in own], np.int64))
            continue
        ids.append(np.delete(found, marks))
        sizes.append(np.diff(np.concatenate([[-1], marks, [len(found)]])) - 1)
    return np.concatenate(ids), np.concatenate(sizes)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class TokenWriter:
    """Writes documents to one file; a frame is closed once it has ``frame_ids`` ids."""

    def __init__(self, out, frame_ids: int = 1 << 16, level: int = 3):
        self._out, self._frame_ids = out, frame_ids
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._open: list[np.ndarray] = []
        self._entries: list[tuple[int, int, int]] = []
        self._index: list[pa.RecordBatch] = []
        self._filled = 0
        self.n_documents = self.n_ids = 0

    def write(self, doc_ids: pa.Array, ids: np.ndarray, first: np.ndarray) -> None:
        """Add documents; document ``i`` has ``ids[first[i]:first[i + 1]]``."""
        lo = 0
        while lo < len(doc_ids):
            hi = int(np.searchsorted(first, first[lo] + self._frame_ids - self._filled)) + 1
            hi = min(max(hi - 1, lo + 1), len(doc_ids))
            sizes = np.diff(first[lo : hi + 1])
            columns = [doc_ids[lo:hi], pa.array(np.full(hi - lo, len(self._entries))), pa.array(self._filled + first[lo:hi] - first[lo]), pa.array(sizes)]
            self._index.append(pa.RecordBatch.from_arrays(columns, ["doc_id", "frame", "start", "n_tokens"]))
            self._open.append(ids[first[lo] : first[hi]].astype("<u4"))
            self._filled += int(sizes.sum())
            self.n_documents += hi - lo
            self.n_ids += int(sizes.sum())
            if self._filled >= self._frame_ids:
                self._close_frame()
            lo = hi

    def _close_frame(self) -> None:
        if self._open:
            content = np.concatenate(self._open).tobytes()
            packed = self._compress(content)
            self._out.write(packed)
            self._entries.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
            self._open, self._filled = [], 0

    def close(self) -> None:
        self._close_frame()
        sink = pa.BufferOutputStream()
        index = pa.Table.from_batches(self._index).combine_chunks()
        with pa.ipc.new_stream(sink, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(index)
        packed = _skippable(_INDEX_MAGIC, sink.getvalue().to_pybytes())
        self._out.write(packed)
        self._entries.append((len(packed), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        footer = struct.pack("<IBI", len(self._entries), _CHECKSUMS, _SEEKABLE_MAGIC)
        self._out.write(_skippable(_TABLE_MAGIC, np.array(self._entries, _ENTRY).tobytes() + footer))


class TokenFile:
    """Reads documents of one file; only the frames they are in are read and decompressed."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        entries, flags, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _SEEKABLE_MAGIC or flags != _CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        self._table = np.frombuffer(self._file.read_at(entries * _ENTRY.itemsize, size - 9 - entries * _ENTRY.itemsize), _ENTRY)
        self._at = np.append(0, np.cumsum(self._table["packed"], dtype=np.int64))
        index = self._file.read_at(int(self._table["packed"][-1]), int(self._at[-2]))
        self.index = pa.ipc.open_stream(pa.py_buffer(index[8:])).read_all().combine_chunks()

    def frame(self, i: int) -> np.ndarray:
        """All ids of frame ``i``; raises if they don't match their checksum."""
        packed, size, checksum = (int(x) for x in self._table[i])
        content = zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, int(self._at[i])), max_output_size=size)
        if len(content) != size or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return np.frombuffer(content, "<u4")

    def documents(self, doc_ids: set | None = None) -> Iterator[tuple[object, np.ndarray]]:
        """(doc_id, ids) of the requested documents, or of all, in file order."""
        current, ids = -1, np.zeros(0, "<u4")
        for name, frame, start, size in zip(*(c.to_pylist() for c in self.index.columns), strict=True):
            if doc_ids is None or name in doc_ids:
                if frame != current:
                    current, ids = frame, self.frame(frame)
                yield name, ids[start : start + size]


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text", **writer) -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending order of doc_id; returns the manifest.

    ``folder`` must be reachable from all executors.  The manifest has one row
    per file: part (files in order), path, n_documents, n_ids.  A task that is
    repeated writes a file of its own, and the manifest names those of the
    attempts that counted.  A null text counts as empty and gives the end id
    only; null ids come first; rows with one id stand in the order of a hash of
    their texts.  Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    order = ["id", F.xxhash64("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = fs.FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.ids.zst"
        out = sink = None
        for batch in pieces(batches, "text", _PIECE):
            if out is None:
                system.create_dir(root, recursive=True)
                sink = system.open_output_stream(f"{root}/{name}", compression=None)
                out = TokenWriter(sink, **writer)
            out.write(batch.column("id"), *encode(batch.column("text"), tokenizer_file, end_id))
        if out is not None:
            out.close()
            sink.close()
            values = [task.partitionId(), f"{folder}/{name}", out.n_documents, out.n_ids]
            types = [pa.int32(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], ["part", "path", "n_documents", "n_ids"])

    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, _MANIFEST).checkpoint()


def read_tokens(manifest: DataFrame, id_type: str = "long") -> DataFrame:
    """(doc_id, start, ids) of all documents in the files of a manifest.

    ``ids`` are little-endian unsigned 32-bit integers, ``start`` counts the ids
    of all documents before.  Every frame's checksum is verified.
    """
    before = F.sum("n_ids").over(Window.partitionBy().orderBy("part")) - F.col("n_ids")
    files = manifest.select("path", before.alias("before")).repartition(max(1, manifest.count()), "path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(path)
                frames = file.index.column("frame").to_numpy()
                for i in np.unique(frames):
                    lo, hi = np.searchsorted(frames, [i, i + 1])
                    own, ids = file.index.slice(lo, hi - lo).combine_chunks(), file.frame(int(i))
                    ends = np.append(0, np.cumsum(own.column("n_tokens").to_numpy()))
                    content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), hi - lo, [None, pa.py_buffer(4 * ends), pa.py_buffer(ids.tobytes())])
                    columns = [own.column("doc_id").combine_chunks(), pa.array(start + ends[:-1]), content.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
                    start += int(ends[-1])

    return files.mapInArrow(run, f"doc_id {id_type}, start long, ids binary")
