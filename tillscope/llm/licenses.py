"""License notices in documents: phrases at word level, and ordered signature rules."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.license_rules import LICENSES, SHORT_FORMS
from tillscope.llm.words import LETTERS_DIGITS, pieces, word_hashes

#: Phrases that name a family of licenses, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: How much each kind of evidence counts: an SPDX tag, a sentence of the license, its name, a phrase.
SPDX, SENTENCE, NAME, PHRASE = 1.0, 0.95, 0.8, 0.5


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]  # each match holds one of them
    pattern: re.Pattern
    score: float


def _pattern(text: str) -> re.Pattern:
    spaced = text.replace("[- ]", "\0").replace(" ", r"[\s*#/]+").replace("\0", r"[-\s]+")
    return re.compile(rf"\b(?:{spaced})", re.IGNORECASE)


def _lines(table: str) -> list[list[str]]:
    return [[field.strip() for field in line.split(" | ")] for line in table.strip().splitlines()]


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All signature rules in order of priority: texts and notices first, then names, then short forms.

    The texts of the GNU licenses end with a sample notice for "any later version", so they come before such notices.
    """
    rows = _lines(LICENSES)
    texts = sorted(rows, key=lambda row: not row[0].endswith("-only"))
    sentences = [Rule(name.lower(), tuple(keywords.split("/")), _pattern(text), SENTENCE) for name, _, _, keywords, text in texts]
    names = [(name, keywords, text) for name, keywords, text, _, _ in rows] + _lines(SHORT_FORMS)
    return sentences + [Rule(name.lower(), tuple(keywords.split("/")), _pattern(f"(?:{text})" + r"(?!\w)"), NAME) for name, keywords, text in names]


@lru_cache(maxsize=1)
def _keywords() -> list[str]:
    return sorted({keyword for rule in rules() for keyword in rule.keywords})


@lru_cache(maxsize=1)
def _tag_labels() -> dict[str, str]:
    """Labels by lower-case SPDX id; ids of the GNU licenses also in their old forms, with and without a plus."""
    labels = {rule.label: rule.label for rule in rules()}
    for label in list(labels):
        for ending, old in (("-only", ""), ("-or-later", "+")):
            if label.endswith(ending):
                labels[label.removesuffix(ending) + old] = label
    return labels


_ID = r"\(*[\w.+-]+\)*"
_TAG = re.compile(rf"spdx-license-identifier:\s*({_ID}(?:[ \t]+(?:and|or|with)[ \t]+{_ID})*)", re.IGNORECASE)


def _tags(text: str) -> list[tuple[int, int, str, float]]:
    """Every known license that an SPDX tag names, each with the interval of the whole tag."""
    found = []
    for tag in _TAG.finditer(text):
        ids = (name.rstrip(".") for name in re.findall(r"[\w.+-]+", tag[1].lower()))
        labels = {_tag_labels().get(name) or _tag_labels().get(name.rstrip("+")) for name in ids} - {None}
        found += [(tag.start(), tag.end(), label, SPDX) for label in sorted(labels)]
    return found


def detect(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, label, score) of the detections in a text.

    SPDX tags come first, then the rules in their order, each only where one of its
    keywords occurs, also inside a longer word.  A detection is dropped if one of a rule
    with higher priority covers its whole interval: among those that start no later,
    the farthest end tells.
    """
    lowered = text.lower()
    present = {keyword for keyword in _keywords() if keyword in lowered}
    found = _tags(text) if "spdx" in lowered else []
    starts, reach = [x[0] for x in found], list(accumulate((x[1] for x in found), max))
    for rule in rules():
        if present.isdisjoint(rule.keywords):
            continue
        own = []
        for m in rule.pattern.finditer(text):
            before = bisect_right(starts, m.start())
            if not before or reach[before - 1] < m.end():
                own.append((m.start(), m.end(), rule.label, rule.score))
        if own:
            found = sorted(found + own)
            starts, reach = [x[0] for x in found], list(accumulate((x[1] for x in found), max))
    return found


def _hash(words: list[str]) -> np.ndarray:
    return word_hashes(pa.array([" ".join(words)]), LETTERS_DIGITS)[0]


_FOUND = (
    "n_words long, places array<struct<word:long,label:string>>, detections array<struct<start:long,end:long,label:string,score:double>>"
)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, places, detections) of every row.

    ``places`` are the words (from 0) at which a phrase of :data:`PHRASES` starts,
    with its label; ``detections`` the character intervals, labels and scores of
    the signature rules.  A null or empty text has neither; repeated rows stay
    repeated; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [(_hash([phrase]), label) for phrase, label in PHRASES.items()]
        for batch in pieces(batches, "text"):
            hashes, first = word_hashes(batch.column("text"), LETTERS_DIGITS)
            places: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for words, label in phrases:
                at = np.flatnonzero(hashes[: max(len(hashes) - len(words) + 1, 0)] == words[0])
                for k in range(1, len(words)):
                    at = at[hashes[at + k] == words[k]]
                owner = np.searchsorted(first, at, side="right") - 1
                fits = at + len(words) <= first[owner + 1]
                for i, word in zip(owner[fits].tolist(), (at - first[owner])[fits].tolist(), strict=True):
                    places[i].append({"word": word, "label": label})
            fields = ("start", "end", "label", "score")
            detections = [[dict(zip(fields, x, strict=True)) for x in detect(text or "")] for text in batch.column("text").to_pylist()]
            types = [pa.struct([("word", pa.int64()), ("label", pa.string())])]
            types.append(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("score", pa.float64())]))
            found = [pa.array(x, pa.list_(t)) for x, t in zip((places, detections), types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(first)), *found], ["doc_id", "n_words", "places", "detections"]
            )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['id'].dataType.simpleString()}, {_FOUND}")
