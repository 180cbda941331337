"""Tokenizer alignment against plain loops over whole texts. All texts are made up for the tests."""

import collections
import hashlib
import random

import numpy as np
import pytest

from promolens.llm import alignment

SCHEMA = "doc_id long, text string, row string, pairs int"
PIECES = ["the ", "of", " ", "  ", "\n", "\t", " ", "é", "日本", "<|endoftext|>", "</s>", "<0x0A>", "▁", "'s", "12", "　", "😀", "and ", "Über", "\x85"]


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.read_vocabularies()


def test_documents_and_corpus_counts(spark, vocabularies):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "a", "x" * 700, "tokenization of words " * 3000, texts[0]]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(3, texts[3], None, None), (None, "no id here", None, None)]
    aligner = alignment.Aligner(*vocabularies)
    links, documents = collections.Counter(), []
    for doc, text, *_ in rows:
        raw = (" " + (text or "")).encode()
        a, b = (aligner.left.encode(" " + (text or ""), add_special_tokens=False).ids, aligner.right.encode(text or ""))
        a_spans, b_spans = [], []
        for ids, table, spans in ((a, aligner.left_bytes, a_spans), (b, aligner.right_bytes, b_spans)):
            at = 0
            for i in ids:
                spans.append((i, at, at + len(table[i])))
                at += len(table[i])
        if not text or any(b"".join(t[i] for i in ids) != raw for ids, t in ((a, aligner.left_bytes), (b, aligner.right_bytes))):
            documents.append((doc, 0, 0, 0, "", []))
            continue
        cuts = sorted({e for *_, e in a_spans} & {e for *_, e in b_spans})
        group = lambda spans, lo, hi: ",".join(str(i) for i, s, e in spans if lo <= s and e <= hi)
        spelled = ";".join(f"{group(a_spans, lo, hi)}|{group(b_spans, lo, hi)}" for lo, hi in zip([0, *cuts], cuts)) if len(text) < 5000 else None
        own, first = [], 0
        for i, s, e in a_spans:
            while b_spans[first][2] <= s:
                first += 1
            k = first
            while k < len(b_spans) and b_spans[k][1] < e:
                own.append((i, b_spans[k][0]))
                k += 1
        links.update(own)
        documents.append((doc, len(a), len(b), len(cuts), spelled and hashlib.sha256(spelled.encode()).hexdigest(), own))
    most = collections.Counter()
    for (_, right), n in links.items():
        most[right] = max(most[right], n)
    expected = collections.Counter((*d[:4], d[4] or "long", len(d[5]), sum(links[x] == most[x[1]] for x in d[5]), sum(links[x] for x in d[5]))
                                   if d[1] else (*d[:5], 0, 0, 0) for d in documents)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    digests_of_long = {d[0] for d in documents if d[4] is None}
    for frequent in (alignment.FREQUENT_PAIRS, 20, 0):  # with few frequent pairs, most are joined by id
        found = alignment.align_tokenizers(docs, vocabularies, frequent)
        assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
        assert collections.Counter((*r[:4], "long" if r.doc_id in digests_of_long else r[4], *r[5:]) for r in found.collect()) == expected
    assert sum(d[1] == 0 for d in documents) > 3
    assert alignment.align_tokenizers(docs.limit(0), vocabularies).count() == 0


def test_groups_by_pointer_jumping():
    left, right = alignment.np.array([2, 3, 7, 9]), alignment.np.array([1, 3, 4, 8, 9])
    of_left, of_right = alignment.group_ends(left, right)
    assert (of_left.tolist(), of_right.tolist()) == ([1, 1, 4, 4], [1, 1, 4, 4, 4])
    a, b = alignment.overlaps(left, right)
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3), (3, 3), (3, 4)]


def test_words_that_tokens_do_not_spell_are_found_among_others():
    spelled = [b" a", b"b", b" c", b"xy"]
    words = [([0, 1], b" ab"), ([2], b" d"), ([0], b" ab"), ([], b" "), ([0, 3], b" axy"), ([0, 3], b" ayx")]
    ids, counts = np.array([i for own, _ in words for i in own]), np.array([len(own) for own, _ in words])
    fits = alignment.spelled_back(ids, counts, spelled, np.array([len(s) for s in spelled]), [raw for _, raw in words])
    assert fits.tolist() == [True, False, False, False, True, False]
