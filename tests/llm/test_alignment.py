"""Tokenizer alignment against a plain version, on small texts made up for the test."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillscope.llm import alignment

TEXTS = [None, "", " ", "one", "It's  <|endoftext|> <s> ok", "é  b \nc", "日本 語　x", "aaaaaaa aaa", "x\ty\r\n ", "a▁b", "the cat, the dog " * 40, "x\x00y"]


def _plain(text, a, b):
    """(A tokens, B tokens, groups, links) of one text, from the places where tokens of both end."""
    if not text:
        return [], [], [], []
    raw = f" {text}".encode()
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
    if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
        return [], [], [], []
    groups, links, i, j = [], [], 0, 0
    while i < len(ids_a):
        own_a, own_b = [i], [j]
        while (x := sum(map(len, bytes_a[: own_a[-1] + 1]))) != (y := sum(map(len, bytes_b[: own_b[-1] + 1]))):
            own = own_a if x < y else own_b
            own.append(own[-1] + 1)
        groups.append(",".join(str(ids_a[k]) for k in own_a) + "|" + ",".join(str(ids_b[k]) for k in own_b))
        i, j = own_a[-1] + 1, own_b[-1] + 1
        links.append((ids_a[i - 1], ids_b[j - 1]))
    return ids_a, ids_b, groups, links


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 4])
def test_equals_a_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)  # with few, most links are joined
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, "one")], "doc_id long, text string").withColumn("links", F.lit(1))
    links = alignment.count_links(docs, *files)
    found = alignment.align(docs, links, *files).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rows = {r["doc_id"]: r for r in alignment.add_rare_links(found, links).collect()}
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    plain = {i: _plain(text, a, b) for i, text in enumerate(TEXTS)}
    counts = Counter(link for i, x in plain.items() for link in x[3] * (2 if i == 3 else 1))
    most = {link[1]: max(n for other, n in counts.items() if other[1] == link[1]) for link in counts}
    assert found.count() == len(TEXTS) + 1
    for i, (ids_a, ids_b, groups, own) in plain.items():
        want = (len(ids_a), len(ids_b), len(groups), len(own), sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own), ";".join(groups))
        assert tuple(rows[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) == want, TEXTS[i]
