"""The corpus operators on small tables built here, odd rows included; all texts are made up for the tests."""

import hashlib
import os
import re
import zlib
from base64 import b32encode
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchlens.llm import fingerprints, language_model, licenses, near_duplicates, packing, quality_classifier, quality_rules, queries, sentencepiece_codec, url_filter, warc
from batchlens.llm.components import connected_components
from batchlens.session import scratch_path

SENTENCE = "the quick brown fox jumps over a lazy dog while seven other animals watch it from behind some very old trees "
LONG = " ".join("word" + str(i).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(3_000))
TEXTS = [None, "", " \n\t ", "one", "two words", SENTENCE * 2, SENTENCE * 2, SENTENCE + LONG, LONG, "é日本 🙂 don't\r\n\r\nstop", "no " * 200]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts under columns that clash with the operators' own names; the last row is repeated."""
    rows = [(i, text, "x", "y", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, measures string, component_id string, words long")


@pytest.fixture(scope="module")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


def test_packing_places_every_token_once(docs, tokenizer_folder):
    spec = (tokenizer_folder / "byte_bpe_50k.json").read_text()
    pieces = packing.pack_documents(docs, spec).toPandas()
    tokenizer = Tokenizer.from_str(spec)
    for i, text in enumerate(TEXTS[:-1]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 2048).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length, strict=True)]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_packing_keeps_every_capacity(rule):
    counts = {900: 7, 500: 11, 30: 40, 1: 25}
    plan = packing.plan_sequences(counts, packing.Capacity(2048, documents=4, attention=1_700_000), (1, 1, 1), rule)
    held = {}
    for row in plan.itertuples():
        for n in range(row.pieces):
            held.setdefault(row.sequence + n // row.each, []).append((row.offset + n % row.each * row.length, row.length))
    assert sum(map(len, held.values())) == sum(counts.values())
    for placed in held.values():
        lengths = [length for _, length in sorted(placed)]
        assert len(lengths) <= 4 and sum(lengths) <= 2048 and sum(n * n for n in lengths) <= 1_700_000
        assert [at for at, _ in sorted(placed)] == np.cumsum([0, *lengths[:-1]]).tolist()


def test_quality_rules_measure_and_reject(docs):
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert (found[0].n_words, found[3].n_words, found[10].n_words) == (0, 1, 200)
    assert found[5].n_repeat_words == 42 and found[10].n_repeat_words == 200 and found[8].n_repeat_words == 0
    assert [i for i, r in found.items() if r.kept] == [7, 8]
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [7, 8]


def test_classifier_learns_an_interaction_and_scores_any_text(spark, docs):
    rng = np.random.default_rng(1)
    values = rng.random((4_000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality_classifier.fit(values[:3_000], labels[:3_000])
    assert ((model.score(values[3_000:]) >= 0.5) == labels[3_000:]).mean() > 0.9
    trained = quality_classifier.train(docs, spark.createDataFrame([(5, 1), (8, 1), (10, 0), (99, 1), (3, None)], "doc_id long, quality int"))
    scores = [r[0] for r in docs.select(quality_classifier.quality(F.col("text"), trained)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    untrained = quality_classifier.train(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert untrained.score(np.zeros((1, len(quality_classifier.MEASURES)))).tolist() == [0.5]


def test_near_duplicates_group_edited_copies(spark):
    base = LONG.split()
    edited = base[:1_000] + ["changed"] + base[1_001:]
    rows = [(1, None), (2, ""), (3, LONG), (4, LONG.upper()), (5, " ".join(edited)), (6, " ".join(base[:1_500])), (7, "two words"), (8, "Two  words"), (8, "Two  words")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 7}
    assert len(found) == len(rows)


def test_large_groups_are_confirmed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_DOCUMENTS", 8)
    base = LONG.split()[:300]
    rows = [(i, " ".join([*base[:i], f"other{i}", *base[i + 1 :]])) for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_all_documents_of_a_large_node_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 8)
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    signatures = np.random.default_rng(1).integers(0, 256, (30, near_duplicates.TOKENS), np.uint8)
    classes = spark.createDataFrame([(i, bytearray(signatures[i % 30].tobytes()), [5]) for i in range(60)], "doc_id long, signature binary, nodes array<long>")
    spark.conf.set(batch_rows, 4)
    try:
        found = near_duplicates.candidate_links(classes, 0.8).collect()
    finally:
        spark.conf.set(batch_rows, before)
    assert {tuple(sorted(link)) for link in found} == {(i, i + 30) for i in range(30)}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_fingerprints_equal_a_plain_count_of_votes(docs):
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs, ["doc_id"]).collect()}
    votes = docs.where("doc_id = 7").select(F.explode(quality_rules.words_of(F.col("text"))).alias("w")).select(F.xxhash64("w"), fingerprints.word_weight(F.col("w"))).collect()
    want = sum(1 << b for b in range(64) if 2 * sum(w for h, w in votes if h >> b & 1) > sum(w for _, w in votes))
    assert found[7] & (2**64 - 1) == want and found[5] == found[6] and found[0] == found[1] == 0


def test_radius_search_misses_no_fingerprint(spark):
    rng = np.random.default_rng(5)
    start = rng.integers(-(2**63), 2**63, 20)
    near = [int(np.bitwise_xor.reduce([x, *(np.int64(np.uint64(1) << np.uint64(b)) if b < 63 else np.int64(-(2**63)) for b in rng.choice(64, n, replace=False))])) for x in start for n in range(6)]
    table = spark.createDataFrame([(x,) for x in {*map(int, start), *near}], "fingerprint long")
    every = [r.fingerprint for r in table.collect()]
    want = {(a, b) for a in every for b in every if bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
    assert {(r["query"], r.fingerprint) for r in fingerprints.within_radius(table, table, 3).collect()} == want


def test_license_rules_take_the_full_text_first(spark):
    mit = 'Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software. The above copyright notice and this permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
    rows = [(1, mit), (2, "Text.\nLicensed under the Apache License, Version 2.0."), (3, None), (4, "A driving licence."), (5, "Licensed under CC BY-NC 4.0. Released under the MIT License."), (6, "All rights reserved under this license.")]
    found = {r.doc_id: r.licenses for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: ["CC-BY-NC-4.0", "MIT"], 6: ["unknown"]}


GNU_HEADER = "This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version."
BSD_TEXT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n* Redistributions of source code must retain the above copyright notice.\n* Redistributions in binary form must reproduce the above copyright notice.\n"
NOTICES = {
    "All rights reserved.": ["unknown"],
    "Text: CC BY 4.0": ["CC-BY-4.0"],
    "CC BY-SA 4.0": ["CC-BY-SA-4.0"],
    "CC BY-ND 4.0": ["CC-BY-ND-4.0"],
    "CC BY-NC 4.0": ["CC-BY-NC-4.0"],
    "CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
    "CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
    "CC0 1.0": ["CC0-1.0"],
    "Released under MIT": ["MIT"],
    "License: MIT": ["MIT"],
    "// SPDX-License-Identifier: MIT\n\nint main() calls the GNU General Public License": ["GPL", "MIT"],
    "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
    "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "SPDX-License-Identifier: BSD-2-Clause": ["BSD-2-Clause"],
    "SPDX-License-Identifier: ISC": ["ISC"],
    "SPDX-License-Identifier: Zlib": ["unknown"],
    "This file is under the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "A BSD-style license.": ["BSD"],
    "See the GNU General Public License.": ["GPL"],
    "GNU General Public License v. 3": ["GPL-3.0"],
    "See the GNU Lesser General Public License.": ["LGPL"],
    "See the GNU Affero General Public License.": ["AGPL"],
    GNU_HEADER.format("", 3): ["GPL-3.0"],
    GNU_HEADER.format("", 2): ["GPL-2.0"],
    GNU_HEADER.format("Affero ", 3): ["AGPL-3.0"],
    GNU_HEADER.format("Lesser ", 3): ["LGPL-3.0"],
    GNU_HEADER.format("Lesser ", 2.1): ["LGPL-2.1"],
    BSD_TEXT: ["BSD-2-Clause"],
    BSD_TEXT + "* Neither the name of the author nor the names of contributors may be used to endorse or promote products.": ["BSD-3-Clause"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose is hereby granted.": ["ISC"],
    "Two words: none; version 3 of a plain text.": [],
    "The film was released under a new title": [],
    "Tickets are released MIT students first": [],
    "The software is provided as is.": ["unknown"],
    "SPDX-License-Identifier: MIT OR " + "Zlib OR " * 60 + "ISC": ["MIT", "ISC", "unknown"],
}


@pytest.mark.parametrize("filler", ["\u5b57", " ", "*", ": ", "\n", ". ", "GNU General Public License. ", "SPDX-License-Identifier: x\n"])
def test_licenses_of_very_long_texts(spark, filler):
    text = "Under the MIT license. " + filler * (1_000_000 // len(filler)) + ". Licensed under CC BY 4.0."
    found = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().licenses
    assert {"MIT", "CC-BY-4.0"} <= set(found)


def test_every_license_is_found_by_a_usual_notice(spark):
    found = {r.doc_id: r.licenses for r in licenses.scan(spark.createDataFrame([(t, t) for t in NOTICES], "doc_id string, text string")).collect()}
    assert found == NOTICES
    assert {name for names in NOTICES.values() for name in names} == {name for name, _ in licenses.RULES}


@given(st.data())
def test_every_license_sentence_has_a_keyword(data):
    pattern = data.draw(st.sampled_from([*licenses.SENTENCES.values()]))
    assert re.search(licenses.KEYWORDS, data.draw(st.from_regex(pattern)))


def test_url_rules_by_longest_match(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, verdict string")
    urls = ["http://A.Example.NET/en/1?x", "http://example.net/de", "https://net", "http://planet/", "no url", None, "x://org/en/"]
    found = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert [(r.rule, r.verdict) for r in sorted(found)] == [("example.net/en/", "allow"), ("net/", "block"), *[(None, "allow")] * 5]


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.build_cascade(keys.where("key % 7 = 0"), keys)
    rows = keys.select("key", *url_filter._hashes(F.col("key"))).toPandas()
    held = cascade.holds(rows.iloc[:, 1].to_numpy(), rows.iloc[:, 2].to_numpy())
    assert len(cascade.levels) > 1 and (held == (rows.key.astype(int) % 7 == 0)).all()


def test_archives_give_back_every_payload(spark):
    payloads = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", "", None, "same", "same", "x" * 200_000]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a/{i} \n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    path = scratch_path(spark, "warc-test")
    warc.write_archives(pages, path)
    found = {int(r.record_id.split(":")[-1]): r for r in warc.read_records(warc.index_archives(spark, path)).collect()}
    for i, text in enumerate(payloads):
        data = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), b32encode(hashlib.sha1(data).digest()).decode())
        assert found[i].payload == (None if i in (2, 4) else data)
    assert found[4].refers_to == "urn:page:3" and found[4].record_type == "revisit"


def test_sentencepiece_round_trip_and_known_words(docs, tokenizer_folder):
    model = (tokenizer_folder / "piece_bpe_32k.model").read_bytes()
    vocabulary = sentencepiece_codec.Vocabulary.load(model)
    back = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.text for r in back} == {i: text or "" for i, text in enumerate(TEXTS)}
    text = "The committee announced international agreements"
    assert sentencepiece_codec.Codec(vocabulary).encode([text])[0].tolist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)


def test_viterbi_equals_an_exhaustive_search():
    vocabulary = sentencepiece_codec.Vocabulary(["<unk>", "▁", "a", "b", "ab", "▁a", "ba", "aba"], [0, -2.5, -2.0, -2.25, -3.0, -3.5, -3.25, -5.5], "unnnnnnn")
    scores = dict(zip(vocabulary.pieces, vocabulary.scores, strict=True))

    def best(word):
        return max((scores[word[:n]] + best(word[n:]) for n in range(1, 4) if word[:n] in scores and n <= len(word)), default=-99.0) if word else 0.0

    codec = sentencepiece_codec.Codec(vocabulary)
    for word in ("abab", "babab", "aabba", "bbbb"):
        ids = codec.encode([word])[0]
        assert sum(vocabulary.scores[i] for i in ids) == pytest.approx(best("▁" + word))


def test_language_model_counts_and_learns_order(spark):
    rows = [(i, " ".join(["red blue", "green gold"][i % 2] for _ in range(30))) for i in range(60)]
    table = spark.createDataFrame([*rows, (98, None), (99, "unseen")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score(table, table.where("doc_id < 50")).collect()}
    assert found[0].train_tokens == 50 * 61 and (found[98].n_tokens, found[98].n_known) == (1, 1) and found[99].n_known == 1
    assert found[98].base_score == pytest.approx(np.log10(51 / (50 * 61 + 6)))
    assert found[55].score > found[55].base_score / 3


def test_network_learns_from_every_document(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TASK_TOKENS", 500)
    texts = spark.createDataFrame([(i, f"word{i} " * 30) for i in range(100)], "doc_id long, text string").repartition(5)
    classes = language_model.Classes.build(language_model.count_words(texts.select("text")), 100)
    network, new = language_model.fit_network(texts, classes), language_model.GatedNetwork.new(len(classes.shares))
    changed = (network.inputs != new.inputs).any(axis=1)
    assert changed[1:101].all()  # class 0 is the end token, after which the network starts anew


def test_network_gradients_are_right(monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_CLASSES", 2)
    network = language_model.GatedNetwork.new(5, 3)
    for name in ("inputs", "recurrent", "groups", "group_bias", "output", "bias"):
        setattr(network, name, getattr(network, name).astype(float) * 5)
    reads, nexts = np.array([[0, 2], [1, 3], [4, 1]]), np.array([[1, 3], [4, 1], [2, 0]])
    start = np.full((2, 3), 0.3)

    def loss():
        state, total = start, 0.0
        for read, after in zip(reads, nexts, strict=True):
            state = network.step(state, read) * (read != 0)[:, None]
            for own, wanted in zip(state, after, strict=True):
                group = own @ network.groups + network.group_bias
                inside = own @ network.output[wanted // 2] + network.bias[wanted // 2]
                total += np.log(np.exp(group).sum()) - group[wanted // 2] + np.log(np.exp(inside).sum()) - inside[wanted % 2]
        return total / nexts.size

    gradients, _ = network._gradients(start, reads, nexts)
    for weights, gradient in zip(network.weights(), gradients, strict=True):
        for at in np.ndindex(weights.shape):
            weights[at] += 1e-5
            above = loss()
            weights[at] -= 2e-5
            slope = (above - loss()) / 2e-5
            weights[at] += 1e-5
            assert gradient[at] == pytest.approx(slope, abs=1e-6)


@pytest.mark.parametrize("name", ["packing", "rules", "duplicates", "fingerprints", "licences", "pieces", "scores"])
def test_empty_tables_give_empty_results(docs, tokenizer_folder, name):
    none = docs.limit(0)
    model = (tokenizer_folder / "piece_bpe_32k.model").read_bytes
    run = {
        "packing": lambda: packing.pack_documents(none, (tokenizer_folder / "byte_bpe_50k.json").read_text()),
        "rules": lambda: quality_rules.judge(none),
        "duplicates": lambda: near_duplicates.near_duplicates(none),
        "fingerprints": lambda: fingerprints.fingerprints(none, ["doc_id"]),
        "licences": lambda: licenses.scan(none),
        "pieces": lambda: sentencepiece_codec.encode(none, sentencepiece_codec.Vocabulary.load(model())),
        "scores": lambda: language_model.score(none, none),
    }
    assert run[name]().count() == 0


def test_pages_without_an_id_are_archived(spark, tmp_path):
    # made-up pages for the test
    pages = spark.createDataFrame([(None, "http://a/", "x"), (2, None, "y"), (3, "http://a/", "y")], "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in found), key=str) == [(2, "response", None), (3, "revisit", 2), (None, "response", None)]


def test_costly_rules_that_reject_as_much_go_last(spark):
    docs = spark.createDataFrame([("word " * 2000,)] * 40, "text string")
    slow = quality_rules.Rule("slow", lambda text, m: F.length(F.regexp_replace(text, "(w|o|r|d)", "")) > 0)
    fast = quality_rules.Rule("fast", lambda text, m: m["n_words"] > 0)
    assert [rule.name for rule in quality_rules.order_rules(docs, [slow, fast])] == ["fast", "slow"]
