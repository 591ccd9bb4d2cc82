"""Corpus operators on small made-up texts, odd rows included, against plain Python."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripstream.llm import (
    benchmark_leaks,
    blocks,
    chunk_dedup,
    language_model,
    license_scan,
    mixing,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    url_lists,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Anna Berg bought 12 apples for 30 cents and gave 5 of them to Carl before the market closed at noon"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    shared, made = prose(1, 60), []
    for i in range(60):
        text = prose(100 + i, 120)
        if i % 6 == 0:
            text = f"{text[:150]} {shared} {text[150:]}"
        made.append((i, text, "en", f"src{i % 3}", len(text)))
    made += [made[7], made[7], (70, made[3][1], "en", "src0", 1), (71, made[3][1] + " coda", "en", None, 1)]
    made += [(72, None, None, None, None), (73, "", "en", "src1", 0), (74, " \n\t ", "en", "src1", 4), (None, prose(5, 80), "de", "src2", 1)]
    made += [(75, "word " * 300, "en", "src0", 1), (76, prose(9, 20_000), "en", "src0", 1), (77, "a\x00b é ß 你好 " * 20, None, "src0", 1)]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    clashing = {c: F.lit(1) for c in ("size", "shard", "row", "key", "block", "copies")}
    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns(clashing)


def check_suffix_dedup(docs, rows):
    texts = sorted(((1 << 62 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows), key=lambda r: r[0])
    first, expected = {}, []
    for doc, text in texts:
        for s in range(len(text) - 49):
            first.setdefault(text[s : s + 50], doc)
    for doc, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - 49):
            if first[text[s : s + 50]] < doc:
                gone[s : s + 50] = b"\1" * 50
        expected.append((doc, hashlib.md5(bytes(b for b, g in zip(text, gone, strict=True) if not g)).hexdigest(), sum(gone)))
    got = [(1 << 62 if r[0] is None else r[0], hashlib.md5(r["kept"]).hexdigest(), sum(s["end"] - s["start"] for s in r["spans"])) for r in suffix_dedup.without_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_suffix_dedup_matches_brute_force(docs, rows):
    check_suffix_dedup(docs, rows)


def test_suffix_dedup_splits_text_around_a_common_line(spark, monkeypatch):
    most, compare = 20_000, suffix_dedup.repeated_starts

    def bounded(texts, ids):
        assert sum(map(len, texts)) < 3 * most
        return compare(texts, ids)

    monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", most)
    monkeypatch.setattr(suffix_dedup, "repeated_starts", bounded)
    rows = [(i, f"{prose(i, 8)} {prose(1, 20)} {prose(5000 + i % 1900, 12)}") for i in range(2000)]
    check_suffix_dedup(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), rows)


def test_sorted_suffixes_are_in_order():
    rng = np.random.default_rng(4)
    text = np.append(rng.integers(97, 100, 3000).astype(np.uint8), np.zeros(60, np.uint8))
    order = suffix_dedup.sort_suffixes(text, np.arange(len(text)) < 3000)
    found = [text[i : i + 50].tobytes() for i in order]
    assert sorted(order.tolist()) == list(range(3000)) and found == sorted(found)


def test_chunks_find_shifted_passages(docs):
    found = {r["doc_id"] for r in chunk_dedup.repeated_passages(docs).collect()}
    assert {6, 12, 18, 24, 30, 36, 42, 48, 54, 70, 71} <= found <= {6, 7, 12, 18, 24, 30, 36, 42, 48, 54, 70, 71}


def test_corpus_totals_exceed_32_bits(spark):
    texts = spark.createDataFrame([(i, i, "x") for i in range(2)], "doc long, part int, text string")

    def keys(docs, ends, text):
        return np.array([5, 1 << 50], np.uint64), np.array([[3_000_000_000, 1], [docs[0], 2]])

    replies = blocks.ask(blocks.pack(texts), keys).toArrow()
    for block in replies["block"].unique():
        own = replies.filter(pc.equal(replies["block"], block))
        assert blocks.answers(own, 2).tolist() == [[6_000_000_000, 2], [1, 4]]


def test_language_model_beats_plain_counts_on_held_out_text(spark):
    rng = random.Random(3)
    follows = {w: rng.sample(range(200), 3) for w in range(200)}

    def walk():
        at = rng.randrange(200)
        for _ in range(80):
            yield f"w{at}"
            at = rng.choice(follows[at])

    texts = [(i, " ".join(walk())) for i in range(400)] + [(400, None), (401, "")]
    got = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    held = [r for r in got if r["held_out"]]
    assert len(got) == 402 and len(held) > 20 and sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)
    assert {r["n_tokens"] for r in got if r["doc_id"] >= 400} == {1}


def test_quality_statistics_and_junk(spark, docs, rows):
    words = re.compile(r"[^\x20\x09-\x0D]+").findall

    def plain(text):
        own = words(text or "")
        windows = list(zip(own, own[1:], own[2:], strict=False))
        seen = Counter(windows)
        return len(own), sum(map(len, own)), len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})

    got = quality.judge_quality(docs).select("text", "n_words", "word_chars", "n_repeat_words", "kept").collect()
    assert sorted((r["text"] or "", *r[1:4]) for r in got) == sorted((r[1] or "", *plain(r[1])) for r in rows)
    junk = [(i, prose(i, 100) if i % 10 else prose(i, 100).replace(" ", "### "), "en", "a", 1) for i in range(200)]
    kept = quality.judge_quality(spark.createDataFrame(junk, SCHEMA)).where("kept").collect()
    assert sorted(r["doc_id"] for r in kept) == [i for i in range(200) if i % 10]


def test_each_quality_statistic_can_reject_a_text(spark):
    """Made-up texts with one flaw each, all within the fixed limits."""
    clean = [prose(i, 200) for i in range(200)]
    words = prose(900, 200).split()
    flawed = {
        "symbols": " ".join(w + "#" * (i % 8 == 0) for i, w in enumerate(words)),
        "repeated lines": " ".join(words) + "\nmenu" * 30,
        "repeated words": " ".join(words + words[:50]),
        "long words": " ".join(w + w for w in words),
    }
    texts = dict(enumerate([*clean, *flawed.values()]))
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in texts.items()], SCHEMA)
    got = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert [i for i in texts if got[i]["kept"]] == list(range(200))


def test_quality_stage_leaves_columns_with_clashing_names_alone(spark, odd, docs):
    clashing = docs.withColumn("distance", F.lit("own")).withColumn("kept", F.lit("own"))
    kept = corpus_pipeline.keep_good(spark, clashing, odd)
    assert kept.columns == clashing.columns
    assert kept.select("distance", "kept").distinct().collect() == [("own", "own")]


def test_near_copies_match_all_pairs(docs):
    got = simhash.group_near_copies(docs, F.col("doc_id"), ["doc_id"]).collect()
    prints = np.array([r["fingerprint"] for r in got], np.int64).view(np.uint64)
    labels = np.arange(len(got))
    for _ in range(len(got)):
        near = np.bitwise_count(prints[:, None] ^ prints[None]) <= simhash.MOST_BITS
        labels = np.where(near, labels[None], len(got)).min(axis=1)
    groups = {}
    for label, row in zip(labels, got, strict=True):
        groups.setdefault(label, []).append(row)
    for members in groups.values():
        ids = [r["doc_id"] for r in members if r["doc_id"] is not None]
        assert {r["component_id"] for r in members} == {min(ids, default=None)}


def test_reparameterised_question_is_a_leak(spark):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short")], "item_id long, text string")
    changed = ITEM.replace("12", "40").replace("Anna Berg", "Lena Wolf").replace("30 cents", "75 cents").replace("Carl", "Otto")
    texts = [(1, f"{prose(1, 50)}. {ITEM}. {prose(2, 50)}"), (2, f"{prose(3, 50)}. {changed}"), (3, prose(4, 100)), (4, None), (5, "")]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items, F.struct("doc_id"))
    assert sorted((r["key"][0], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 1)]


def test_one_value_in_every_slot_is_no_leak(spark):
    question = "a box holds {} red pens and {} blue pens while a bag holds {} red pens with {} green ones and {} caps for {} pupils"
    items = spark.createDataFrame([(1, question.format(3, 14, 25, 36, 47, 58))], "item_id long, text string")
    texts = [(1, question.format(*[7] * 6)), (2, question.format(9, 8, 27, 6, 5, 44)), (3, question.format(3, 14, 25, 36, 47, 58))]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items, F.struct("doc_id"))
    assert sorted(r["key"][0] for r in found.collect()) == [2, 3]


def test_copied_question_is_a_leak_in_any_letter_case(spark):
    items = spark.createDataFrame([(1, ITEM), (2, prose(7, 20).upper())], "item_id long, text string")
    copies = [ITEM.upper(), ITEM.lower(), ITEM.title(), ITEM.upper().replace("12", "40"), prose(7, 20)]
    texts = [(i, f"{prose(i, 50)}. {copy}. {prose(i + 10, 50)}") for i, copy in enumerate(copies)] + [(9, prose(9, 90).upper())]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items, F.struct("doc_id"))
    assert sorted((r["key"][0], r["item_id"]) for r in found.collect()) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 2)]


def test_shards_are_even_and_gapless(docs, rows):
    got = sharding.shard_records(docs.where("doc_id <> 76"), F.col("text"), F.octet_length(F.coalesce("text", F.lit(""))) + 1, shards=4).collect()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(rows) - 2 and max(sizes.values()) - min(sizes.values()) <= 2 * 1501
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    cases = {
        "http://a.Example.com/en/1": "example.com/en/", "https://www.example.com/en/x?q": "www.example.com/en/",
        "http://example.com/de/": "com/", "http://example.com": None, "http://x.net/es/#a": "net/es/", "http://x.net/en/": None,
        "notexample.com/en/": None, None: None, "": None, "http://badexample.com/en/": "com/",
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)] * 2, "page_id long, url string")
    got = url_lists.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        rule = cases[r["url"]]
        assert (r["rule"], r["verdict"]) == (rule, rules.get(rule, "allow"))


def test_mix_takes_targets(spark):
    texts = [(i, prose(i, 20), "en", "abc"[min(i % 10, 2)], 1) for i in range(3000)] + [(9999, None, None, None, None)]
    sized = spark.createDataFrame(texts, SCHEMA)
    taken = mixing.mixed(sized, mixing.word_count(F.col("text")), [F.col("doc_id")])
    got = {r[0]: r[1:] for r in taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")), F.max("target"), F.max("source_size")).collect()}
    assert got["a"][1] == 3 * got["a"][2] and got[None][1] == 0
    assert sum(t for _, t, _ in got.values()) == pytest.approx(60_000)
    assert all(words == pytest.approx(target, rel=0.1) for words, target, _ in got.values())


def test_licenses_have_spans(spark):
    notice = "Licensed under the Apache License,\n  Version 2.0"
    texts = [(1, f"é {prose(1, 30)} {notice} {prose(2, 30)}"), (2, prose(3, 60)), (3, None), (4, "")]
    found = license_scan.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"], r["covered"]) for r in found] == [(1, "Apache-2.0", 1.0)]
    assert texts[0][1].encode()[found[0]["start"] : found[0]["end"]].decode() == notice


def test_every_license_notice_in_a_list_is_found():
    line = "Licensed under the MIT License"
    full = license_scan.TEMPLATES["GPL-3.0"][1]
    scanner = license_scan.Scanner(license_scan.TEMPLATES)
    for text, license, notice, count in (
        ("\n".join([line] * 4), "MIT", line, 4),
        ("\n".join(f"{name}: {line}." for name in ("left-pad", "right pad", "é", "x")), "MIT", line, 4),
        (f"{full[:60]} {'a b c d e f g h i j k l m n'} {full}", "GPL-3.0", full, 1),
    ):
        found = [text.encode()[a:b].decode() for name, _, a, b in scanner.search(text.encode()) if name == license]
        assert found == [notice] * count


GNU_HEADER = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
    "as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
)
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""
NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.
"""
NOTICES = {
    "GPL-2.0": [GNU_HEADER.format("program", "", "2"), "SPDX-License-Identifier: GPL-2.0-or-later"],
    "GPL-3.0": [GNU_HEADER.format("program", "", "3")],
    "LGPL-2.1": [GNU_HEADER.format("library", "Lesser ", "2.1")],
    "LGPL-3.0": [GNU_HEADER.format("library", "Lesser ", "3")],
    "AGPL-3.0": [GNU_HEADER.format("program", "Affero ", "3")],
    "BSD-2-Clause": [BSD_TEXT.format("")],
    "BSD-3-Clause": [BSD_TEXT.format("3. " + NO_ENDORSEMENT), BSD_TEXT.replace("1. ", "* ").replace("2. ", "* ").format("* " + NO_ENDORSEMENT)],
    "BSD-4-Clause": [BSD_TEXT.format(
        "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        "This product includes software developed by the university and its contributors.\n4. " + NO_ENDORSEMENT
    )],
    "ISC": ["Licensed under the ISC license", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\""
    )],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"
    ],
    "MIT": ["SPDX-License-Identifier: MIT", "released under the MIT license."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\")"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")"],
    "EPL-1.0": ["made available: This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to this work."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-3.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
}


@pytest.mark.parametrize("license", NOTICES)
def test_license_notice_gets_its_own_name_only(license):
    scanner = license_scan.Scanner(license_scan.TEMPLATES)
    for notice in NOTICES[license]:
        assert [found[0] for found in scanner.search(f"{prose(1, 40)}\n{notice}\n{prose(2, 40)}".encode())] == [license], notice


def test_every_template_names_its_license():
    scanner = license_scan.Scanner(license_scan.TEMPLATES)
    for license, texts in license_scan.TEMPLATES.items():
        for text in texts:
            assert [found[:2] for found in scanner.search(text.encode())] == [(license, 1.0)], text


def test_unknown_version_gives_no_license():
    scanner = license_scan.Scanner(license_scan.TEMPLATES)
    assert scanner.search(GNU_HEADER.format("program", "", "1").encode()) == []
    assert scanner.search(b"Licensed under the Example License") == []


def test_short_license_notice_is_found_wherever_it_stands():
    scanner = license_scan.Scanner(license_scan.TEMPLATES)
    for i in range(50):
        text = f"{prose(i, i)} ALL rights\nreserved. {prose(i + 50, 9)}; small rights reserved".encode()
        assert [(name, text[a:b]) for name, _, a, b in scanner.search(text)] == [("All-Rights-Reserved", b"ALL rights\nreserved")]


def test_pipeline_keeps_columns_and_copes_with_odd_and_empty_input(spark, odd, docs):
    for start in (docs.select(*[c.split()[0] for c in SCHEMA.split(", ")]), docs.limit(0)):
        current = start
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, current, odd)
            if name != "sharding":
                assert result.columns == start.columns
            current = corpus_pipeline.stored(result, "test-stage")
        assert (current.count() > 0) == (start is not docs and start.count() > 0)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.without_repeats(none).count() == chunk_dedup.repeated_passages(none).count() == 0
    assert language_model.score_texts(none).count() == license_scan.find_licenses(none).count() == 0


def test_chunk_dedup_finds_planted_passages_and_short_copies(spark):
    texts, kinds = [], []

    def add(kind, *parts):
        texts.append((len(texts), " ".join(parts)))
        kinds.append(kind)

    for i in range(400):
        n, passage = (20, 25, 30, 51)[i % 4], prose(10_000 + i, (20, 25, 30, 51)[i % 4])
        add("", prose(20_000 + i, 40), passage, prose(30_000 + i, 40))
        add(f"{n} words", prose(40_000 + i, 23), passage, prose(50_000 + i, 31))
    for i in range(60):
        add("", prose(60_000 + i, 3 + i % 9))
        add("short copy", prose(60_000 + i, 3 + i % 9))
        add("", prose(61_000 + i, 20), *["word%d" % i] * 300, prose(62_000 + i, 9))
        add("one word", prose(63_000 + i, 13), *["word%d" % i] * 300, prose(64_000 + i, 20))
    found = chunk_dedup.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    ids = {r["doc_id"] for r in found}
    caught = {k: np.mean([i in ids for i, own in enumerate(kinds) if own == k]) for k in set(kinds)}
    assert caught.pop("") == 0
    assert min(caught.values()) >= 0.9, caught
    # The first cut within a passage comes after 16 bytes on average, but may come at any later place.
    lost = []
    for r in found:
        if kinds[r["doc_id"]] == "51 words":
            before, after = len(prose(40_000 + r["doc_id"] // 2, 23)), len(prose(50_000 + r["doc_id"] // 2, 31))
            lost += [abs(r["start"] - before), abs(len(texts[r["doc_id"]][1]) - after - r["end"])]
        if kinds[r["doc_id"]] == "short copy":
            assert (r["start"], r["end"]) == (0, len(texts[r["doc_id"]][1])) or r["end"] > chunk_dedup.LEAST_PASSAGE
    assert len(lost) >= 200
    assert np.quantile(lost, 0.5) < 40
    assert np.quantile(lost, 0.95) < 90
