"""The text operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests: random words, with planted copies, repeats,
benchmark passages and insults that stand in for toxic speech.
"""

import collections
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from promolens.llm import (
    decontaminate, licenses, line_dedup, mixture, packing, quality_model, quality_rules, simhash, suffix_dedup,
    toxicity,
)
from promolens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size int"
WORDS = ["the", "of", "and", "to", "in", "a"] + ["".join(random.Random(i).choices("abcdeéghilmnorstu", k=6)) for i in range(400)]


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def passage():
    return sentence(random.Random(99), 60)


@pytest.fixture(scope="module")
def texts(passage):
    rng = random.Random(3)
    out = ["\n".join(sentence(rng, rng.randint(3, 30)) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    out += [out[0], out[0], out[1].replace(" ", "  ", 3), out[2] + " more", f"{out[3]}\n{passage}", f"{passage}\n{out[4]}"]
    out += [None, None, "", " \t\n", "one", "Two words", "ab " * 400, "x" * 900, out[5] * 40, "ΟΔΟΣ'one two three four five six seven eight nine", "ÉCOLE école 日本語 " * 30]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"src{i % 3}", None if t is None else len(t), "clash", 1) for i, t in enumerate(texts)]
    rows += [rows[7], (None, texts[8], None, None, None, None, None)]  # a repeated row and one without an id
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_quality_measures(docs, rows):
    expected = collections.Counter()
    for doc, text in rows:
        words = words_of(text)
        grams = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        expected[doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                 len(lines) - len(set(lines)), len(covered)] += 1
    found = quality_rules.score_quality(docs).collect()
    assert collections.Counter(tuple(r[:6]) for r in found) == expected
    assert not any(r.kept for r in found if r.base_failed)
    assert quality_rules.keep_quality(docs).count() == sum(r.kept for r in found) > 0


def test_quality_rules_suit_the_language(spark):
    rng = random.Random(5)
    made_up = lambda letters, n, gap=" ": gap.join("".join(rng.choices(letters, k=6)) for _ in range(n))
    data = [("russian", made_up("абвгдежзиклмнопрст", 90), "ru"), ("polish", made_up("aąbcćdeęłńoóśźż", 90), "pl"),
            ("chinese", made_up("的一是不了人我在有他这中大来上国", 90, "，"), "zh-CN"), ("capitals", made_up("BCDFGHKLM", 90, " THE "), "en"),
            ("no stop words", made_up("bcdfghklm", 90), "en"), ("no language", made_up("bcdfghklm", 90), None),
            ("short chinese", made_up("的一是不了人我在有他", 9, ""), "zh")]
    docs = spark.createDataFrame(data, "doc_id string, text string, lang string")
    kept = {r.doc_id for r in quality_rules.keep_quality(docs).collect()}
    assert kept == {"russian", "polish", "chinese", "capitals"}
    assert quality_rules.keep_quality(docs.drop("lang")).where("doc_id = 'capitals'").count() == 1


def brute_fingerprint(text):
    words = words_of(ascii_lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, rows):
    prints = [brute_fingerprint(t) for _, t in rows]
    component = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 4 and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    smallest = {c: min((rows[i][0] for i in range(len(rows)) if component[i] == c and rows[i][0] is not None), default=None)
                for c in component}
    expected = collections.Counter((d, f"{p:016x}", smallest[c]) for (d, _), p, c in zip(rows, prints, component))
    assert collections.Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    kept = [r.doc_id for r in simhash.keep_representatives(docs).collect() if r.doc_id is not None]
    assert sorted(kept) == sorted({smallest[c] for c in component} - {None})


def test_near_duplicates_without_ids_and_with_shared_ids(spark):
    rng = random.Random(6)
    a, b, c = (sentence(rng, 80) for _ in range(3))
    docs = spark.createDataFrame([(None, a), (None, a), (None, a.replace(" ", "  ")), (1, b), (1, c), (1, c), (None, c), (2, b)], "doc_id long, text string")
    kept = [(r.doc_id, " ".join(r.text.split())) for r in simhash.keep_representatives(docs).collect()]
    assert collections.Counter(kept) == collections.Counter([(None, a), (1, b), (1, c)])


def test_every_pair_within_the_distance_shares_an_anchor():
    rng = np.random.default_rng(1)
    left = rng.integers(-2**63, 2**63 - 1, 500)
    right = left.copy()
    for i in range(len(right)):
        for bit in rng.choice(64, 4, replace=False):
            right[i] ^= np.array(1 << int(bit), np.uint64).astype(np.int64)
    anchors = [collections.defaultdict(set), collections.defaultdict(set)]
    for own, fps in zip(anchors, (left, right)):
        for row, key in zip(*simhash.anchors(fps)):
            own[row].add(key)
    assert all(anchors[0][i] & anchors[1][i] for i in range(len(left)))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(31)} | {(100 + i, 100) for i in range(40)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("items", [["long"], ["long", "short"], []])
def test_decontamination(spark, docs, rows, passage, items):
    bench = [(1, passage), (2, "Ends: " + " ".join(passage.split()[20:45]))] if "long" in items else []
    bench += [(6, "ΟΔΟΣ one two three four five six seven eight nine")] if "long" in items else []
    bench += [(3, "two WORDS"), (4, None), (5, "...")] if "short" in items else []
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = collections.defaultdict(set)
    for item, text in bench:
        words = split(ascii_lower(text or ""))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(item)
    expected = collections.Counter()
    for doc, text in rows:
        words, hit, found = split(ascii_lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        expected[doc, len(words), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected
    assert decontaminate.remove_contaminated(docs, benchmark).count() == sum(n for k, n in expected.items() if not k[2])


def expected_repeats(rows, length=200):
    seen = collections.Counter()
    raw = [(d, t.encode()) for d, t in rows]
    for _, b in raw:
        seen.update(b[i:i + length] for i in range(len(b) - length + 1))
    expected = collections.Counter()
    for doc, b in raw:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        starts = int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if len(b) else 0
        expected[doc, len(b), starts, bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])] += 1
    return expected


def found_repeats(docs):
    return collections.Counter((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept))
                               for r in suffix_dedup.remove_repeats(docs).collect())


@pytest.mark.parametrize("stretches", [5000, 2])  # with 2, nearly every anchor counts as too frequent for a shard
def test_repeated_substrings(docs, rows, stretches):
    suffix_dedup.repeated_spans.__defaults__, saved = (200, stretches), suffix_dedup.repeated_spans.__defaults__
    try:
        found = found_repeats(docs)
    finally:
        suffix_dedup.repeated_spans.__defaults__ = saved
    assert found == expected_repeats(rows)


def test_repeated_substrings_of_short_periodic_texts(spark):
    rng, rows = random.Random(8), []
    for i in range(400):
        period = "".join(rng.choices("abcdefgh", k=rng.randint(1, 90)))
        inner = (period * 300)[:rng.randint(100, 300)]
        size = max(len(inner), rng.randint(200, 310))
        before = rng.randint(0, size - len(inner))
        noise = "".join(rng.choices("ijklmnop", k=size))
        rows.append((i, noise[:before] + inner + noise[before + len(inner):]))
    rows += [rows[0], (400, rows[1][1])]  # a repeated row and a copy
    assert found_repeats(spark.createDataFrame(rows, "doc_id long, text string")) == expected_repeats(rows)


def test_repeated_lines(docs, texts, passage):
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert passage in found[64].text and passage not in found[65].text
    cut = found[65].removed[0]
    assert (texts[65][cut.start:cut.end], cut.kept_in) == (passage, 64)
    assert found[66].text is None and found[10].text == texts[10]


def test_repeated_lines_of_any_length(spark):
    data = [(1, "Contents\nfirst text\n\nContents"), (2, "contents\nsecond  text\n\nFirst text"), (3, "Second text")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "Contents\nfirst text\n\n", 2: "second  text\n\n", 3: ""}


def test_mixture_meets_weights_and_passes_shortages_to_siblings(spark):
    rng = random.Random(1)
    sizes = {("web", "en", "a"): 400, ("web", "en", "b"): 20, ("web", "fr", "c"): 200, ("books", "en", "d"): 30}
    data = [(i, sentence(rng, 20), *k) for i, k in enumerate(k for k, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(data, "doc_id long, text string, domain string, lang string, source string")
    weights = {("web",): 0.5, ("books",): 0.5, ("web", "en"): 0.5, ("web", "fr"): 0.5,
               ("web", "en", "a"): 0.5, ("web", "en", "b"): 0.5}
    got = mixture.mix(docs, budget=6000, weights=weights).groupBy("source").sum("n_tokens").collect()
    # Books supply 1,200 in two passes and source b 800; what they lack falls to their siblings.
    for source, tokens in {"d": 1200, "b": 800, "a": 1600, "c": 2400}.items():
        assert tokens - 20 <= dict(map(tuple, got))[source] <= tokens
    assert mixture.mix(docs.limit(0)).count() == 0


def test_mixture_without_its_largest_source(spark):
    rng = random.Random(1)
    sizes = {("web", "en", "a"): 300, ("web", "en", "b"): 50, ("books", "en", "c"): 100}
    data = [(i, sentence(rng, 20), *k) for i, k in enumerate(k for k, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(data, "doc_id long, text string, domain string, lang string, source string")
    weights = {("web",): 0.8, ("books",): 0.2, ("web", "en", "a"): 0.0}
    got = dict(map(tuple, mixture.mix(docs, budget=4000, weights=weights).groupBy("source").sum("n_tokens").collect()))
    # Source b supplies 2,000 in two passes; what it lacks of its family's share falls to the books.
    assert set(got) == {"b", "c"} and got["b"] == 2000 and 1980 <= got["c"] <= 2000


def test_packing_round_trip(docs, rows):
    vocabulary = packing.read_vocabulary()
    packed = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary, capacity=256).toPandas()
    encoder = packing.Encoder(vocabulary)
    ids = packing.unpack(packed)
    for doc, text in rows:
        if doc is not None:
            assert ids[doc].tolist() == encoder.encoding.encode_ordinary(text) + [encoder.separator]
    assert packed["n_tokens"].max() <= 256
    matrix = np.array(packed["input_ids"].tolist())
    assert matrix.shape == (len(packed), 256)
    assert all((row[n:] == encoder.separator).all() and c[-1] == n for row, n, c in zip(matrix, packed["n_tokens"], packed["cu_seqlens"]))
    assert all(list(c[:-1]) == list(r) for c, r in zip(packed["cu_seqlens"], packed["position_resets"]))


def test_best_fit_takes_the_fullest_bin_with_room():
    bins = packing.best_fit_decreasing(np.array([60, 50, 40, 45, 5]), 100)
    assert sorted(map(sorted, bins)) == [[0, 2], [1, 3, 4]]


def held_out(i):
    return zlib.crc32(str(i).encode()) % 3 == 1


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    data = [(i, sentence(rng, 60) + (" you zorgish blick zorgly" if i % 3 == 0 else ""), "en") for i in range(900)]
    docs = spark.createDataFrame(data + [(900, None, None), (901, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    right = [(found[i] >= 0.7) == (i % 3 == 0) for i in range(900) if held_out(i)]
    assert np.mean(right) > 0.97 and found[900] == found[901] < 0.7


def test_toxicity_learns_from_every_labelled_text(spark):
    """More texts than a block holds, one of them very long, and few toxic ones, with a made-up insult."""
    rng = random.Random(6)
    data = [(i, sentence(rng, 40) + (" you zorgish blick" if i % 9 == 0 else ""), "en") for i in range(1500)]
    data[1] = (1, "word " * 30_000, "en")
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    known = spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(1500)], "doc_id long, label int")
    texts, blocks = toxicity.dealt(docs, known, 1500)
    seen = toxicity.summed(texts, toxicity.texts_with)
    assert blocks == 1 and list(seen.reshape(2, -1)[:, toxicity.PAD]) == [1333, 167]
    model = toxicity.fit(docs, known.withColumnRenamed("label", "toxic"), block_texts=400)
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(found[i] >= 0.7) == (i % 9 == 0) for i in range(1500) if held_out(i)]) > 0.97


def test_labels_are_not_held_whole_to_find_their_texts(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (2, "b", "en"), (3, None, "en")], "doc_id long, text string, lang string")
    found = toxicity.labelled_texts(docs, spark.createDataFrame([(2, 1), (3, 0)], "doc_id long, label int"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(2, "b", "en", 1)]


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(4)
    junk = lambda t: t.replace(" ", "*** ") if rng.random() < 0.5 else t.upper()
    data = [(i, (junk if i % 4 == 0 else str)(sentence(rng, rng.randint(30, 200)))) for i in range(900)] + [(900, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(900)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality_model.score_quality(docs, labels).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 != 0) for i in range(900) if held_out(i)]) > 0.97
    assert 0 <= found[900] <= 1


def test_license_rules_need_their_sentences_in_order(spark):
    grant, condition = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-condition"]
    data = [(1, f"Some text.\n{grant}\n\n{condition}."), (2, "Licensed under the Apache License, Version 2.0."), (3, None), (4, "free words")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert found[1].sentence_ids == ["mit-grant", "mit-condition"] and found[1].licenses == ["MIT"]
    assert [found[i].licenses for i in (2, 3, 4)] == [["Apache-2.0"], [], []]


# The usual headers of the licences; names and years are made up for the test.
HEADERS = {
    "MIT": """Copyright (c) 2020 Ada Example

Permission is hereby granted, free of charge, to any person obtaining a copy of this
Software and associated documentation files (the "Software"), to deal in the
Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to
the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "Apache-2.0": """# Copyright 2020 Ada Example
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at""",
    "GPL-3.0-or-later": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of""",
    "GPL-3.0-only": """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation, version 3.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-4.0": "Example Atlas (c) 2020 by Ada Example is licensed under CC BY 4.0. To view a copy, visit",
    "CC-BY-SA-4.0": "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC0-1.0": "To the extent possible under law, Ada Example has waived all copyright and related or neighboring rights to Atlas.",
    "proprietary": "Copyright 2020 Ada Example, all rights reserved.",
    "GPL-2.0-or-later": """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.""",
    "LGPL-2.1-or-later": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "AGPL-3.0-or-later": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at""",
    "ISC": """Copyright (c) 2020, Ada Example
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def test_licenses_of_their_usual_headers_and_of_every_rule(spark):
    assert set(HEADERS) == {name for name, _ in licenses.RULES}
    data = [*HEADERS.items(), *[(f"{i} {name}", ".\n".join(licenses.SENTENCES[x] for x in ids))
                                for i, (name, ids) in enumerate(licenses.RULES)]]
    data += [("none", "Published under version 9 of a license by the Free Software Foundation."), ("empty", ""), ("null", None),
             ("two", HEADERS["MIT"] + "\n\n" + HEADERS["BSD-3-Clause"] + "\nCopyright 2020 Ada Example. All rights reserved."),
             ("both", HEADERS["BSD-3-Clause"] + "\n" + HEADERS["MIT"] + HEADERS["BSD-2-Clause"]), ("long", "free words " * 50000 + HEADERS["ISC"])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in data + data[:3]], "doc_id string, text string, licenses string")
    found = licenses.scan_licenses(docs).collect()
    assert len(found) == len(data) + 3
    found = {r.doc_id: r.licenses for r in found}
    assert [found.pop(x) for x in ("none", "empty", "null")] == [[], [], []]
    assert found.pop("two") == ["MIT", "BSD-3-Clause"] and found.pop("long") == ["ISC"]
    assert found.pop("both") == ["MIT", "BSD-3-Clause", "BSD-2-Clause"]
    assert found == {k: [k.split()[-1]] for k in found}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_quality_counts_are_the_same_in_every_language(spark):
    text = "的一是不了人我在有他这中大来上国 一二三 " * 30 + "ภาษาไทย"
    docs = spark.createDataFrame([(lang, text) for lang in ("zh", "ja", "th", "en", None)], "lang string, text string").withColumn("doc_id", F.col("lang"))
    found = {tuple(r[1:7]) for r in quality_rules.score_quality(docs).collect()}
    assert found == {(61, sum(map(len, text.split())), 0, 0, 60, True)}


def test_mixture_of_documents_with_clashing_columns_nulls_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 20), "web", "en", rng.choice("ab"), 1, 2, 3) for i in range(100)]
    rows += rows[:5] + [(None, None, None, None, None, 1, 2, 3), (200, "", "web", None, "a", 1, 2, 3), (201, "long words " * 60000, "web", "en", "c", 1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, last int, whole int, rest int")
    found = mixture.mix(docs)
    assert found.columns == [*docs.columns, "n_tokens", "epoch"]
    assert found.where("last = 1 and whole = 2 and rest = 3").count() == found.count() > 50


def test_toxicity_learns_from_few_labels():
    """Thirty texts with insults, each a made-up word that only some of them hold."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abdeghilmnorstu"), 6)) for _ in range(400)]

    def texts(n, toxic):
        rows = [list(rng.choice(words, 80)) for _ in range(n)]
        for row in rows[:n if toxic else 0]:
            row[int(rng.integers(80))] = f"insult{'wxyz'[int(rng.integers(4))]}"
        return [toxicity.padded_ids([" ".join(row).encode()])[0] for row in rows]

    labels = np.repeat([1.0, 0.0], [30, 200])
    learned = texts(30, True) + texts(200, False)
    model = toxicity.train(learned, labels)
    found = toxicity._sample_scores(model, texts(50, True) + texts(100, False))
    assert found[:50].min() > 0.7 > 0.5 > np.quantile(found[50:], 0.95)
    unseen = toxicity.scores_by_other_half(learned, labels)
    assert unseen[:30].mean() > 0.7 > 0.3 > unseen[30:].mean()
