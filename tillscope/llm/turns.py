"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of turn."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Costs of the edits Keep, Rerole, Delete and Insert, and of a cut-off turn that stays.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
CUT_OFF = 1
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
#: What was said last: nothing, the system, the user, the assistant.  A conversation may end in the first and the last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}


class _Histories:
    """Strings of edits that share their beginnings: each node is one edit after those of its parent.

    A node knows the hash of its whole string and an ancestor further up, chosen by
    its depth alone, so nodes of one depth climb in step and the place where two
    strings part is found in a number of steps that grows with the logarithm of
    their length.  A node takes 21 bytes.
    """

    def __init__(self, prime: int = _PRIME):
        self._prime = prime
        self._parent, self._jump, self._depth = array("i", [0]), array("i", [0]), array("i", [0])
        self._hash, self._edit = array("Q", [0]), bytearray(b" ")

    def add(self, parent: int, edit: str) -> int:
        jump, depth = self._jump[parent], self._depth
        equal = depth[parent] - depth[jump] == depth[jump] - depth[self._jump[jump]]
        self._jump.append(self._jump[jump] if equal else parent)
        self._parent.append(parent)
        self._depth.append(depth[parent] + 1)
        self._hash.append((self._hash[parent] * _BASE + ord(edit)) % self._prime)
        self._edit.append(ord(edit))
        return len(self._edit) - 1

    def _drop_last(self) -> None:
        for column in (self._parent, self._jump, self._depth, self._hash, self._edit):
            column.pop()

    def text(self, node: int) -> str:
        found = bytearray()
        while node:
            found.append(self._edit[node])
            node = self._parent[node]
        return found[::-1].decode()

    def split(self, node: int) -> tuple[int, str]:
        """The parent of a node and its own edit."""
        return self._parent[node], chr(self._edit[node])

    def _up_to(self, node: int, depth: int) -> int:
        while self._depth[node] > depth:
            node = self._jump[node] if self._depth[self._jump[node]] >= depth else self._parent[node]
        return node

    def _same(self, a: int, b: int) -> bool:
        """Whether two nodes of one depth have equal strings, edit by edit up to the node they share."""
        while a != b:
            if self._edit[a] != self._edit[b]:
                return False
            a, b = self._parent[a], self._parent[b]
        return True

    def less(self, one: tuple[int, str], other: tuple[int, str]) -> bool:
        """Whether the string of ``one``, a node and an edit after it, comes before that of ``other``."""
        if one[0] == other[0]:
            return one[1] < other[1]
        a, b = self.add(*one), self.add(*other)
        shorter = self._depth[a] < self._depth[b]
        depth = min(self._depth[a], self._depth[b])
        found = self._compare(self._up_to(a, depth), self._up_to(b, depth))
        self._drop_last()
        self._drop_last()
        return found < 0 or found == 0 and shorter

    def _compare(self, a: int, b: int) -> int:
        whole = a, b
        if self._hash[a] == self._hash[b]:
            if self._same(a, b):
                return 0
        else:
            while self._hash[self._parent[a]] != self._hash[self._parent[b]]:
                jumps = self._jump[a], self._jump[b]
                apart = self._hash[jumps[0]] != self._hash[jumps[1]]
                a, b = jumps if apart else (self._parent[a], self._parent[b])
            above = self._parent[a], self._parent[b]
            if self._same(*above):
                self._parent[b] = above[0]  # the same string: the next check ends here
                return self._edit[a] - self._edit[b]
        texts = [self.text(node) for node in whole]  # two strings with one hash
        return (texts[0] > texts[1]) - (texts[0] < texts[1])


class Audit:
    """The cheapest edits that give a conversation its form; turns are added one by one.

    After the edits, the roles are nothing, or user and assistant in turn from the first
    to the last, perhaps after one system turn.  Of equally cheap edits, those whose
    initials come first in the alphabet are taken.
    """

    def __init__(self, prime: int = _PRIME):
        self._histories = _Histories(prime)
        self._best: dict[int, tuple[int, int]] = {_START: (0, 0)}  # cost and node of each state
        self._insert()

    def _choose(self, found: dict[int, tuple[int, int, str]], state: int, cost: int, node: int, edit: str) -> None:
        known = found.get(state)
        if known is None or cost < known[0] or cost == known[0] and self._histories.less((node, edit), known[1:]):
            found[state] = cost, node, edit

    def _insert(self) -> None:
        """Let empty turns follow what was said, the cheapest state first."""
        waiting = dict(self._best)
        while waiting:
            state = min(waiting, key=lambda s: waiting[s][0])
            cost, node = waiting.pop(state)
            if self._best[state] != (cost, node):
                continue
            after, more = _NEXT[state], cost + COSTS["I"]
            known = self._best.get(after)
            if known is None or more < known[0] or more == known[0] and self._is_before(node, known[1]):
                self._best[after] = waiting[after] = more, self._histories.add(node, "I")

    def _is_before(self, node: int, known: int) -> bool:
        parent, edit = self._histories.split(known)
        return self._histories.less((node, "I"), (parent, edit))

    def add(self, role: str, fault: str) -> None:
        """Add a turn by the initial of its role and its first fault."""
        found: dict[int, tuple[int, int, str]] = {}
        extra = CUT_OFF if fault == "truncated" else 0
        for state, (cost, node) in self._best.items():
            self._choose(found, state, cost + COSTS["D"], node, "D")
            if fault in ("blank", "duplicate"):
                continue
            after = _NEXT[state]
            if role == ("a" if after == _ASSISTANT else "u"):
                self._choose(found, after, cost + COSTS["K"] + extra, node, "K")
            elif role == "s" and state == _START:
                self._choose(found, _SYSTEM, cost + COSTS["K"] + extra, node, "K")
            self._choose(found, after, cost + COSTS["R"] + extra, node, "R")
        self._best = {state: (cost, self._histories.add(node, edit)) for state, (cost, node, edit) in found.items()}
        self._insert()

    def result(self) -> tuple[int, str]:
        """(cost, initials of the edits)"""
        ends = [self._best[state] for state in (_START, _ASSISTANT) if state in self._best]
        cost = min(end[0] for end in ends)
        return cost, min(self._histories.text(node) for own, node in ends if own == cost)


def find_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, fault, gap, illegal): the turns of each conversation in order, with their first fault.

    ``blank``: nothing but white space; ``duplicate``: role and text occurred before in the
    conversation; ``truncated``: the last character is no full stop, exclamation or question
    mark.  Turns without a number come first; equal numbers are ordered by role and text.
    ``gap`` counts the turn numbers missing before the turn, ``illegal`` says that its role
    cannot follow the one before.
    """
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "copy")
    said = F.coalesce(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(""))
    fault = F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    place = F.row_number().over(order)
    pair = F.concat(F.lag(initial).over(order), initial)
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .withColumn("copy", copy)
        .select(
            "conv_id",
            place.alias("place"),
            "turn",
            "role",
            "text",
            F.coalesce(fault, F.lit("")).alias("fault"),
            F.greatest(F.coalesce(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)), F.lit(0)).alias("gap"),
            F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        )
    )


def _by_conversation(rows: DataFrame) -> DataFrame:
    """Whole conversations in one partition each, their rows in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")


def audit(faults: DataFrame) -> DataFrame:
    """(conv_id, cost, audit): the cheapest edits of each conversation (see :class:`Audit`) from :func:`find_faults`.

    Conversations pass through their task turn by turn; only shared edits are held.
    """
    kind = faults.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, current = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 1:
                    done += [(name, *current.result())] if current else []
                    name, current = conv_id, Audit()
                current.add(role, fault)
            yield _batch(done, batch.schema.types[0])
            kept = batch.schema.types[0]
        if current:
            yield _batch([(name, *current.result())], kept)

    def _batch(done: list[tuple], name: pa.DataType) -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (name, pa.int64(), pa.string()), strict=True)], ["conv_id", "cost", "audit"])

    initial = F.coalesce(F.left("role", F.lit(1)), F.lit("")).alias("role")
    return _by_conversation(faults.select("conv_id", "place", initial, "fault")).mapInArrow(run, f"conv_id {kind}, cost long, audit string")


def apply_edits(faults: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): every edit of each conversation, in order; deleted turns keep their old role.

    ``place`` numbers the edits; without those named ``D`` the rows are the repaired conversation.
    """
    kind = faults.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "place", "edit", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, at, last = None, "", 0, ""
        for batch in batches:
            done = []

            def inserted() -> None:
                nonlocal at, last
                while edits[at : at + 1] == "I":
                    last = "assistant" if last[:1] == "u" else "user"
                    at += 1
                    done.append((conversation, at, "I", last, ""))

            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 0:
                    conversation, edits, at, last = conv_id, text, 0, ""
                else:
                    edit = edits[at]
                    at += 1
                    if edit == "R":
                        role = "assistant" if last[:1] == "u" else "user"
                    if edit != "D":
                        last = role
                    done.append((conv_id, at, edit, role, text))
                inserted()
            columns = zip(*done, strict=True) if done else [[]] * 5
            types = [batch.schema.types[0], pa.int32(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    first = audits.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = first.unionByName(faults.select("conv_id", "place", "role", "text"))
    return _by_conversation(rows).mapInArrow(run, f"conv_id {kind}, place int, edit string, role string, text string")


def digest(edited: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the rows of :func:`apply_edits`, read as they come: ``role:text`` of each turn, one a line."""
    kind = edited.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, current, begun, kept = None, None, False, None
        for batch in batches:
            done, kept = [], batch.schema.types[0]
            for conv_id, place, edit, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 1:
                    done += [(name, current.hexdigest())] if current else []
                    name, current, begun = conv_id, hashlib.sha256(), False
                if edit != "D":
                    current.update(f"{chr(10) * begun}{role}:{text}".encode())
                    begun = True
            yield _pairs(done, kept)
        if current:
            yield _pairs([(name, current.hexdigest())], kept)

    def _pairs(done: list[tuple], name: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], name), pa.array([x[1] for x in done], pa.string())], ["conv_id", "repaired_sha256"])

    return edited.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256): one row per conversation.

    Counts the turns by first fault, the missing turn numbers and the roles that cannot follow the one
    before; ``audit`` has the initials of the cheapest edits, the digest is that of the repaired turns.  Null
    conversation ids are one conversation.
    """
    faults = materialize(find_faults(turns))
    audits = materialize(audit(faults))
    of_kind = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    counts = faults.groupBy("conv_id").agg(F.sum("gap").alias("gaps"), *of_kind, F.count_if("illegal").alias("illegal"))
    parts = [counts, audits, digest(apply_edits(faults, audits))]
    named = [part.withColumn("key", F.struct("conv_id")) for part in parts]
    joined = named[0].join(named[1].drop("conv_id"), "key").join(named[2].drop("conv_id"), "key")
    return joined.drop("key")
