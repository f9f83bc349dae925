"""Corpus operators against plain versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import time

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.functions.materialize import brief_shuffles
from tillscope.llm import jobs, language, lm, token_ids
from tillscope.llm.embeddings import close_vectors
from tillscope.llm.licenses import detect, rules, scan
from tillscope.llm.mixing import mix_sources
from tillscope.llm.overlap import find_overlaps
from tillscope.llm.simhash import close_fingerprints, near_duplicates
from tillscope.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = ["", None, " ", "One", "it's  <|endoftext|> ok", "é  b \nc", "日本 語　x", "aaaaaaa aaa", "x\ty\r\n", "the the the the"]


def _texts():
    rng = random.Random(1)
    words = {"en": ["the", "house", "was", "with", "river", "of", "stone"], "de": ["der", "und", "haus", "straße", "nicht", "fluß"]}
    made = [(" ".join(rng.choice(words[lang]) + rng.choice(["", "s", "."]) for _ in range(rng.randint(60, 160))), lang) for lang in ("en", "de") * 20]
    passage = " ".join(f"w{i}" for i in range(60))
    made += [(f"{made[0][0]} {passage} {made[1][0]}", "en"), (f"{made[2][0]} {passage}", "en"), (made[3][0], "de"), (made[3][0] + " x", "de")]
    return [*made, *((text, "en") for text in ODD)]


@pytest.fixture(scope="module")
def rows():
    made = [(i, text, lang, f"s{i % 3}" if i % 7 else None, 0) for i, (text, lang) in enumerate(_texts())]
    return [*made, made[0], (None, "no id here", "en", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    items = [(1, _texts()[5][0]), (2, "w3 w4 w5"), (3, None), (None, "w50 w51")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _split(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]


def _fingerprint(text):
    words = _split(text)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, rows):
    found = near_duplicates(docs.withColumn("fingerprint", F.lit(1)).withColumn("component", F.lit(2))).collect()
    assert len(found) == len(rows)
    prints = {_fingerprint(text) for _, text, *_ in rows}
    by_id = {r["doc_id"]: r for r in found if r["doc_id"] is not None}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            own, reached, edge = _fingerprint(text), {_fingerprint(text)}, [_fingerprint(text)]
            while edge:
                x = edge.pop()
                new = {y for y in prints - reached if (x ^ y).bit_count() <= 2}
                reached |= new
                edge += new
            assert by_id[doc_id]["fingerprint"] == f"{own:016x}"
            assert by_id[doc_id]["component_id"] == min(i for i, t, *_ in rows if i is not None and _fingerprint(t) in reached)


def test_crowded_keys_give_the_same_groups(spark):
    rng = random.Random(2)
    made = {0x1234567890ABCDEF ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for _ in range(200)}
    frame = spark.createDataFrame([(x,) for x in made], "fingerprint long")
    for crowded in (3, 10_000):
        pairs = close_fingerprints(frame, crowded=crowded).collect()
        assert all((a ^ b).bit_count() <= 2 for a, b in pairs)
        assert {x for pair in pairs for x in pair} == {x for x in made if any(0 < (x ^ y).bit_count() <= 2 for y in made)}


def test_token_files_round_trip(docs, rows, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_ids.write_tokens(docs, scratch, path, 2, frame_ids=100)
    read = token_ids.read_tokens(files).orderBy("start").collect()
    encode = Tokenizer.from_file(path).encode
    ids = {(i, tuple(encode(text or "", add_special_tokens=False).ids + [2])) for i, text, *_ in rows}
    assert len(read) == len(rows) and {(r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in read} == ids
    named = [r["doc_id"] for r in read]
    assert named == sorted(named, key=lambda i: (i is not None, i or 0))
    assert [r["start"] for r in read] == np.cumsum([0, *(len(r["ids"]) // 4 for r in read)])[:-1].tolist()
    file = token_ids.TokenFile(files.first()["path"])
    wanted = file.index.column("doc_id").to_pylist()[-1]
    assert [name for name, _ in file.documents({wanted})] == [wanted]


def test_token_counts_equal_the_tokenizer(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    expected = sorted((i or -1, len((text or "").encode()), len(encode(text or "", add_special_tokens=False).ids)) for i, text, *_ in rows)
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, path).collect()) == expected


def test_overlaps_of_short_null_and_long_items(spark, docs, rows, tables):
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    for blocks in (500_000, 20):
        found = {r["doc_id"]: r for r in find_overlaps(docs, items, block_windows=blocks).collect()}
        assert found[5]["items"] == ["1"] and found[5]["spans"][0]["start"] == 0
        assert set(found[40]["items"]) == {"2", None} and len(found[40]["spans"]) == 2
        assert all(not found[i]["items"] for i in (0, 3, 44, 45))


def test_mix_meets_targets(docs, rows):
    mixed = mix_sources(docs).select("doc_id", "mix.*").collect()
    assert len(mixed) == len(rows) and {r["copies"] for r in mixed} <= {0, 1, 2}
    for name in {r["source"] for r in mixed}:
        own = [r for r in mixed if r["source"] == name]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs).select("doc_id", "mix.*").collect()))


def test_mix_takes_some_of_many_repeated_rows(spark):
    repeated = [(1, "a b c d e f g h i j", "s")] * 200
    others = [(i, " ".join(f"w{i}" for _ in range(25)), source) for i, source in enumerate(["s"] * 10 + ["t"] * 10 + [None] * 10, start=2)]
    docs = spark.createDataFrame(repeated + others, "doc_id long, text string, source string").repartition(5)
    for share in (0.3, 1.1, 1.5):
        mixed = mix_sources(docs, share=share).select("doc_id", "mix.*").collect()
        assert len(mixed) == 230
        for name in ("s", "t", None):
            own = [r for r in mixed if r["source"] == name]
            assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 25 / 2
            assert max(r["copies"] for r in own) - min(r["copies"] for r in own) <= 1


def _targets(sizes):
    """Share 150% of all sizes by weight, then hand on what exceeds twice a source's size, until nothing does."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    full, left = set(), 1.5 * sum(sizes.values())
    while True:
        free = sum(weight[n] for n in names if n not in full)
        over = {n for n in names if n not in full and left * weight[n] / free > 2 * sizes[n]}
        if not over:
            return {n: 2.0 * sizes[n] if n in full else left * weight[n] / free for n in names}
        full |= over
        left -= sum(2 * sizes[n] for n in over)


def test_source_mix_job_against_a_plain_version(spark, rows, tables):
    found = jobs.source_mix(spark, tables).collect()
    sizes = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(_split(text))
    expected = _targets(sizes)
    assert sorted((r["doc_id"] or -1, r["size"]) for r in found) == sorted((i or -1, len(_split(text))) for i, text, *_ in rows)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
        assert r["taken"] <= 2 * r["size"]


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_job_against_a_plain_version(spark, rows, tables):
    items = [(str(r["item_id"]), _words(r["text"])) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect() if r["item_id"] is not None]
    expected = []
    for doc_id, text, *_ in rows:
        own, hit, occurring = _words(text), set(), set()
        for name, item in items:
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for at in range(len(own) - size + 1 if size else 0):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    occurring.add(name)
        digest = hashlib.sha256(",".join(sorted(occurring)).encode()).hexdigest()
        expected.append((doc_id or -1, len(own), len(hit), len(occurring), digest, bool(hit)))
    # The item without an id can't be named in the digest, so documents that hold it are left out.
    nameless = {i or -1 for i, text, *_ in rows if "w50 w51" in (text or "")}
    found = [(r["doc_id"] or -1, *r[1:]) for r in jobs.benchmark_contamination(spark, tables).collect()]
    assert sorted(r for r in found if r[0] not in nameless) == sorted(r for r in expected if r[0] not in nameless)
    assert any(r[2] for r in expected if r[0] not in nameless)


def test_language_of_unseen_texts(spark, docs):
    model = language.fit(docs)
    new = spark.createDataFrame([(1, "die straßen und das haus"), (2, "stones with rivers"), (3, "123 !"), (4, None), (5, "— …")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(new, model).collect()} == {1: "de", 2: "en", 3: "und", 4: "und", 5: "und"}


def test_shuffles_are_brief_only_inside_the_block(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    with pytest.raises(KeyError), brief_shuffles(spark):
        assert spark.conf.get(name) == "true"
        raise KeyError
    assert spark.conf.get(name) == before


def test_licenses(spark):
    texts = [(1, "See the MIT License. MIT license"), (2, "SPDX-License-Identifier: Apache-2.0"), (3, None), (4, "mit\nlicenses")]
    found = {r["doc_id"]: r for r in scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [p["word"] for p in found[1]["places"]] == [2, 4] and {d["label"] for d in found[1]["detections"]} == {"mit"}
    assert found[2]["detections"][0]["label"] == "apache-2.0" and not found[3]["places"] and not found[4]["places"]


def _matches(parsed):
    """Texts that match a parsed pattern: every alternative, with and without its optional parts."""
    texts = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            own = [chr(value)]
        elif name == "BRANCH":
            own = [text for branch in value[1] for text in _matches(branch)]
        elif name == "SUBPATTERN":
            own = _matches(value[3])
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            own = [""] * (value[0] == 0) + _matches(value[2]) * (value[0] > 0 or value[1] == 1)
        elif name == "IN":
            own = [" "] if any(str(part) == "CATEGORY" for part, _ in value) else [chr(code) for _, code in value]
        else:
            own = [""]
        texts = [text + more for text in texts for more in own]
    return texts


def test_every_alternative_of_a_license_rule_holds_a_keyword():
    for rule in rules():
        made = [text for text in _matches(re._parser.parse(rule.pattern.pattern, re.IGNORECASE)) if rule.pattern.search(text)]
        assert made and all(any(keyword in text.lower() for keyword in rule.keywords) for text in made), rule.label


def test_licenses_by_full_name_or_acronym(spark):
    names = {
        "SIL Open Font License 1.1": "ofl-1.1",
        "European Union Public Licence 1.2": "eupl-1.2",
        "Open Software License 3.0": "osl-3.0",
        "PSF License 2": "psf-2.0",
        "FreeBSD License": "bsd-2-clause",
        "\u201cISC License\u201d": "isc",
    }
    found = scan(spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [d["label"] for d in r["detections"]] for r in found} == {i: [x] for i, x in enumerate(names.values())}


_BSD = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice."""
_ENDORSE = " may be used to endorse or promote products derived from this software without specific prior written permission."
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files, to deal in the Software without restriction, and to permit persons to whom the Software is furnished to do so"""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_GPL = "the GNU General Public License as published by the Free Software Foundation, either version {0} of the License, or (at your option) any later version."


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (_BSD, "bsd-2-clause"),
        (f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors{_ENDORSE}", "bsd-3-clause"),
        (f"{_BSD} All advertising materials mentioning features or use of this software must display this. The name{_ENDORSE}", "bsd-4-clause"),
        (f"{_MIT}, subject to the following conditions:", "mit"),
        (f"{_MIT}.", "mit-0"),
        (f"{_MIT}, subject to this: Neither the names of the group, University of Illinois, nor others{_ENDORSE}", "ncsa"),
        (f"{_MIT}, subject to this. The name of the X Consortium shall not be used in advertising", "x11"),
        (f"{_ISC}, provided that the above copyright notice appears.", "isc"),
        (f"{_ISC}.", "0bsd"),
        (_GPL.format(3), "gpl-3.0-or-later"),
        (_GPL.format(2), "gpl-2.0-or-later"),
        (f"GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007 ... {_GPL.format(3)} See philosophy/why-not-lgpl.html", "gpl-3.0-only"),
        ("Apache License\n  Version 2.0, January 2004", "apache-2.0"),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0)", "apache-2.0,mit"),
        ("// SPDX-License-Identifier: GPL-2.0+", "gpl-2.0-or-later"),
        ("SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note", "gpl-2.0-only"),
        ("SPDX-License-Identifier: MIT.\nSee below", "mit"),
        ("under GPLv3, not later", "gpl-3.0-only"),
        ("LGPLv2.1+ applies", "lgpl-2.1-or-later"),
        ("CC BY 4.0", "cc-by-4.0"),
        ("CC-BY-SA 4.0", "cc-by-sa-4.0"),
        ("a permit for the river house", ""),
    ],
)
def test_license_texts_have_their_own_label_only(text, labels):
    assert ",".join(sorted({label for _, _, label, _ in detect(text)})) == labels


def test_many_notices_in_one_text_take_seconds():
    text = f"{_BSD} See the MIT License. SPDX-License-Identifier: ISC\n" * 30_000
    start = time.monotonic()
    assert len(detect(text)) == 90_000 and time.monotonic() - start < 60


def test_licenses_job_against_a_plain_version(spark, tmp_path):
    texts = ["MIT license, MIT  License!", "the GNU general\nPublic license. apache License", "mit licenses", None, "", "general public mit license", "MIT\u00e9 license"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in jobs.document_licenses(spark, str(tmp_path)).collect():
        own = _words(texts[r["doc_id"]])
        places = [(i, label) for i in range(len(own)) for words, label in phrases.items() if tuple(own[i : i + len(words)]) == words]
        assert (r["n_words"], r["n_base"]) == (len(own), len(places))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 8))
    made = np.concatenate([base, base[:10] + rng.normal(scale=0.2, size=(10, 8)), base[:3]])
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None], [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate([*made.tolist(), *odd])), "vec_id long, embedding array<double>")
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = {r["vec_id"]: r for r in close_vectors(frame).collect()}
    reach = np.linalg.matrix_power(linked.astype(float), 16) > 0
    for i in range(len(made)):
        assert found[i]["n_links"] == linked[i].sum() - 1 and found[i]["component_id"] == reach[i].argmax()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(len(made), len(found)))


def test_language_model_is_a_distribution_and_learns(spark, docs):
    unseen = ["the house was with the river", "eht esuoh saw htiw eht revir", "", *map(chr, range(0x21, 0x7F))]
    asked = spark.createDataFrame([(1000 + i, text, True) for i, text in enumerate(unseen)], "doc_id long, text string, held boolean")
    both = docs.select("doc_id", "text", F.lit(False).alias("held")).unionByName(asked)
    scores = {r["doc_id"]: r["score"] for r in lm.score_documents(both, F.col("held")).where("held_out").collect()}
    assert scores[1000] > scores[1001]
    one_symbol = np.array([scores[1002 + i] for i in range(len(unseen) - 2)])
    assert (10.0**one_symbol).sum() <= 1 and np.isfinite(one_symbol).all()
    held = lm.score_documents(docs, F.col("doc_id") % 5 == 0)
    assert held.count() == docs.count() and held.where("score is null or base_score is null or n_known > n_tokens").count() == 0


def test_language_model_keeps_every_context(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(30_000)]
    texts = [(i, " ".join(rng.sample(words, 3000))) for i in range(41)]
    scored = lm.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") == 40)
    # A word is one of 30,000 (4.5 digits); without its own contexts, seven letters take 9.9.
    assert scored.where("held_out").first()["score"] / 3000 > -7


def test_stages_keep_columns_and_survive_odd_and_empty_tables(spark, docs, tables):
    clashing = ["text_hash", "score", "document_key", "row", "mix", "mix_plan", "mix_copy", "copies", "col", "id", "doc", "spans", "number", "part"]
    for start in (docs.select("*", *[F.lit(name).alias(name) for name in clashing]), docs.limit(0)):
        kept = start
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            result = stage(spark, kept, tables)
            if i < len(corpus_pipeline.STAGES) - 1:
                assert result.schema.simpleString() == start.schema.simpleString()
                assert result.where(" or ".join(f"{name} != '{name}'" for name in start.columns[5:]) or "false").count() == 0
            kept = result.checkpoint()
        assert (kept.count() > 0) == (start.limit(1).count() > 0)


@pytest.mark.parametrize("operator", [near_duplicates, scan, lambda d: lm.score_documents(d, F.lit(False)), close_vectors])
def test_empty_tables(spark, docs, operator):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>") if operator is close_vectors else docs.limit(0)
    assert operator(empty).count() == 0
