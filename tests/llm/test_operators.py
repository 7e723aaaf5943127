"""Operators against brute force over small rows, odd ones included."""

import os
import random
import re

import numpy as np
import pytest

from forumlens.llm import (
    decontamination, embedding_links, language, licenses, packing, pii, quality, secrets,
    sharding, simhash,
)
from forumlens.llm.components import component_labels, connected_components
from forumlens.llm.queries import read_vocabulary

ODD = [None, "", " \n\t", "word", "two words", "ß é 漢字", "z" * 5000, "copy of this text " * 9,
       "copy of this text " * 9]


def text_of(rng, words, vocabulary=200):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (50, 50)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}
    empty = spark.createDataFrame([], "a long, b long")
    assert connected_components(empty).collect() == []


def test_close_groups_equal_all_pairs():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 300, dtype=np.uint64)
    prints = np.concatenate([seeds ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
                             for _ in range(9)])
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    assert (simhash.close_groups(prints, 2) == component_labels(len(prints), *np.nonzero(near))).all()


def test_upper_tree_brings_close_pairs_together():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 2000, dtype=np.uint64)
    other = prints ^ np.uint64(0b101)
    tree, leaves = simhash.build_tree(prints[:500], 2, 60)
    both = [set() for _ in range(4000)]
    for leaf, at in simhash.route(tree, np.concatenate([prints, other]), 2):
        for i in at:
            both[i].add(leaf)
    assert leaves > 4 and all(both[i] & both[i + 2000] for i in range(2000))


def test_near_duplicates(spark, documents):
    rng = random.Random(3)
    texts = ODD + [text_of(rng, 60) for _ in range(20)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = [simhash.fingerprint(t.encode() if t else None) for t in texts]
    bits = np.array(prints).view(np.uint64)
    labels = component_labels(
        len(bits), *np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None]) <= 2))
    assert [got[i + 1]["component_id"] - 1 for i in range(len(texts))] == labels.tolist()
    assert got[1]["fingerprint"] == got[2]["fingerprint"] == 0
    assert simhash.near_duplicates(documents([])).count() == 0


def test_packing_is_a_round_trip(spark, documents):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = ODD + [text_of(rng, rng.randrange(1, 120)) for _ in range(150)] + [
        "one text <|endoftext|> and<|endoftext|><|endoftext|>another"]
    rows = packing.pack_documents(documents(texts), read_vocabulary(), capacity=64).collect()
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for at, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == at + 1), key=lambda r: r["piece"])
        ids = [i for r in pieces for i in r["ids"]]
        assert ids == reader.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r["length"] == 64 for r in pieces[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) * 1.03 + 1
    assert packing.pack_documents(documents([]), read_vocabulary()).count() == 0


def test_contamination_equals_brute_force(spark, documents):
    rng = random.Random(5)
    items = [text_of(rng, n) for n in (30, 13, 14, 5)] + ["", None, "W1 w2, W3"]
    words = items[0].split()
    texts = ODD + [text_of(rng, 40) for _ in range(5)] + [
        " ".join(words[3:16]).upper(), text_of(rng, 400) + " " + " ".join(words[:13]),
        " ".join(words[:12]), items[1] + ". " + items[1], items[3], "w1 w2 w3 w1 w2 w3"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in enumerate(items):
        w = split(text)
        for i in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    got = {r["doc_id"]: r for r in decontamination.contamination(documents(texts), benchmark).collect()}
    for at, text in enumerate(texts):
        w, hit, found = split(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        r = got[at + 1]
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == (
            len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)), text


# The addresses, numbers and tokens below are made up for the tests.
@pytest.mark.parametrize("text, found", [
    ("write to ann.lee@mail.example.com.", ["email:ann.lee@mail.example.com"]),
    ("ann dot lee at example dot com", ["email:ann dot lee at example dot com"]),
    ("x ann [at] example [dot] com y", ["email:ann [at] example [dot] com"]),
    ("to jane@example[.]com", ["email:jane@example[.]com"]),
    ("to jane [at] [dot] x", []),
    ("to jane[chez]example.com, jo [bei] example.com", [
        "email:jane[chez]example.com", "email:jo [bei] example.com"]),
    ("to jane{ at }example(.)com", ["email:jane{ at }example(.)com"]),
    ("on 10[.]0[.]0[.]1", ["ip:10[.]0[.]0[.]1"]),
    ("card 4111 1111-1111 1111, not 4111 1111 1111 1112", ["card:4111 1111-1111 1111"]),
    ("at 10.0.0.1 and 999.0.0.1", ["ip:10.0.0.1"]),
    ("call plus four nine five five five one two three four", [
        "phone:plus four nine five five five one two three four"]),
    ("at one two seven dot zero dot zero dot one now", [
        "ip:one two seven dot zero dot zero dot one"]),
    ("call +1 555 one two 3 4567 now", ["phone:+1 555 one two 3 4567"]),
    ("call plus one 555 123 four five 67", ["phone:plus one 555 123 four five 67"]),
    ("one or two of the 3 shops, plus one more", []),
    ("we looked at example shops and the dot on the map", []), (None, []), ("", []),
])
def test_personal_data(text, found):
    assert [f"{s.kind}:{text[s.start:s.end]}" for s in pii.find_spans(text)] == found
    assert text is None or all(f.split(":")[1] not in pii.redact(text) for f in found)


@pytest.mark.parametrize("address", ["j\u043ehn@example.com", "john@example.c\u043em"])
def test_fragments_of_a_disguised_address(address):
    text = f"to {address} now"  # made up, with a Cyrillic letter
    spans = pii.find_spans(text)
    assert pii.Span("email", 3, 3 + len(address), True) in spans
    assert [s.disguised for s in spans].count(False) == 1
    assert pii.redact(text) == "to [EMAIL] now"


def test_secrets(spark, documents):
    texts = ODD + ["é password = 'abcdef12' x", "token=abc secret: zzzzzz1", "AKIA" + "Q7" * 8,
                   "id 0123456789abcdef01234567 end", "key Zk3vQ9xLr7TbN2mYp8WdHs5J here"]
    got = {(r["doc_id"], r["kind"], texts[r["doc_id"] - 1][r["start"]:r["end"]])
           for r in secrets.find_secrets(documents(texts)).collect()}
    assert got == {(10, "assign", "password = 'abcdef12"), (11, "assign", "secret: zzzzzz1"),
                   (12, "access", "AKIA" + "Q7" * 8), (13, "hex", "0123456789abcdef01234567"),
                   (14, "random", "Zk3vQ9xLr7TbN2mYp8WdHs5J")}


def test_licenses(spark, documents):
    rng = random.Random(6)
    texts = ODD + [text_of(rng, 100) + " " + notice.upper() + " " + text_of(rng, 100)
                   for _, notice in licenses.NOTICES] + ["a licensed version of the software"]
    got = {(r["doc_id"], r["license"], r["start_word"])
           for r in licenses.find_licenses(documents(texts)).collect()}
    for at, (name, _) in enumerate(licenses.NOTICES):
        assert any(g[:2] == (len(ODD) + 1 + at, name) and 97 <= g[2] <= 101 for g in got), name
    assert {g[0] for g in got} == set(range(len(ODD) + 1, len(ODD) + 1 + len(licenses.NOTICES)))


def test_licenses_by_usual_headers(spark, documents):
    gnu = ("This program is free software: you can redistribute it and/or modify\n# it under the terms "
           "of the GNU {}General Public License as published by\n# the Free Software Foundation, "
           "either version {} of the License, or\n# (at your option) any later version.")
    texts = {
        "Licensed under the MIT License. See LICENSE for details.": "MIT",
        gnu.format("", "3"): "GPL-3.0", gnu.format("", "2"): "GPL-2.0",
        gnu.format("Lesser ", "3"): "LGPL-3.0", gnu.format("Lesser ", "2.1"): "LGPL-2.1",
        gnu.format("Affero ", "3"): "AGPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "LGPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\n"
        " * License, v. 2.0. If a copy of the MPL was not distributed": "MPL-2.0",
        "made available under the terms of the Eclipse Public License 2.0 which": "EPL-2.0",
        "Dedicated to the public under CC0 1.0 Universal.": "CC0-1.0",
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1"}
    got = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(documents(list(texts))).collect()}
    assert got == set(enumerate(texts.values(), 1))


def test_language_on_held_out_texts(spark):
    rng = random.Random(7)
    words = {"en": "the and that with from this have which".split(),
             "de": "der und dass mit von diese haben welche".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang)
            for i in range(80) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows + [(99, None, "en"), (100, "12 !", None)],
                                 "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 40"))
    found = docs.select("doc_id", "lang", language.language_of(docs, model).alias("f")).collect()
    assert all(r["f"]["lang"] == r["lang"] and not r["f"]["rejected"]
               for r in found if 40 <= r["doc_id"] < 99)
    assert all(r["f"]["lang"] == "und" and r["f"]["rejected"] for r in found if r["doc_id"] >= 99)


def test_language_samples_are_the_lowest_draws(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLES", 50)
    docs = spark.range(4000).selectExpr(
        "id as doc_id", "translate(cast(id as string), '0123456789', 'abcdefghij') as text",
        "if(id % 40 = 0, 'rare', 'common') as lang")
    few = language.learn_languages(docs)
    monkeypatch.setattr(language, "_draw_limit", lambda count: 2**63 - 1)  # ranks every row
    assert language.learn_languages(docs) == few
    assert few.languages == ["common", "rare"] and len(few.dictionaries[0].split()) == 50
    assert language.learn_languages(docs.limit(0)) == language.LanguageModel([], [])


def test_quality_learns_from_document_labels(spark, documents):
    rng = random.Random(8)
    good = [text_of(rng, 150, 5000) for _ in range(60)]
    bad = [text_of(rng, 100, 5000) + " spam!!" * 60 for _ in range(60)]
    docs = documents(good + bad + [None, ""])
    labels = spark.createDataFrame(
        [(i + 1, int(i < 60)) for i in range(120) if i % 3] + [(121, None)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    score = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_of(docs, model)).collect()}
    held_out = [i for i in range(120) if i % 3 == 0]
    assert np.mean([(score[i + 1] >= 0.5) == (i < 60) for i in held_out]) > 0.95
    assert all(0 <= score[i] <= 1 for i in (121, 122))


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 8)  # crowded caps are dealt into blocks
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 32))
    units = np.concatenate([centres + 0.15 * rng.normal(size=centres.shape) for _ in range(8)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(units)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 32, 0), (903, rows[0][1], None),
             (904, [float("nan")] * 32, 0), (905, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embedding_links.link_embeddings(table).collect()}
    all_units = np.array([v for _, v, _ in rows[:241]])
    all_units /= np.linalg.norm(all_units, axis=1)[:, None]
    label = np.array([row[2] for row in rows[:241]])
    near = (all_units @ all_units.T >= 0.93) & (label[:, None] == label[None])
    np.fill_diagonal(near, False)
    found = sum(got[row[0]]["n_links"] for row in rows[:241])
    assert 0.95 * near.sum() <= found <= near.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(901, 906))


@pytest.mark.parametrize("dimension, vectors", [
    (64, 200), (64, 250_000), (64, 2_500_000), (63, 4000), (1, 1000), (2, 100_000)])
def test_close_vectors_share_a_cap_at_every_size(dimension, vectors):
    rng = np.random.default_rng(11)
    one, other = rng.normal(size=(2, 1000, dimension))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(axis=1)[:, None] * one
    other /= np.maximum(np.linalg.norm(other, axis=1), 1e-12)[:, None]
    other = 0.93 * one + (1 - 0.93 ** 2) ** 0.5 * other
    codes = embedding_links.ProductCodes(dimension, vectors, 0.93)
    caps = list(zip(codes.decode(one), codes.decode(other)))
    assert np.mean([np.intersect1d(a, b).size > 0 for a, b in caps]) >= 0.995
    assert np.mean([len(a) for a, _ in caps]) < 1000


def test_shards(spark, documents):
    rng = random.Random(10)
    texts = ODD + [text_of(rng, rng.randrange(1, 60)) for _ in range(400)] + ["same words"] * 50
    rows = sharding.assign_shards(documents(texts), shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1, len(texts) + 1))
    homes, sizes = {}, [0] * 4
    for r in rows:
        homes.setdefault(texts[r["doc_id"] - 1] or "", set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
        assert r["size"] == len((texts[r["doc_id"] - 1] or "").encode()) + 1
    assert all(len(h) == 1 for h in homes.values()) and max(sizes) - min(sizes) < 0.02 * sum(sizes)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
