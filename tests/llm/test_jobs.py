"""The text jobs over a small data folder, each reported column against plain Python. All texts are made up."""

import collections
import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from promolens.llm import jobs, line_dedup, packing

WORDS = ["the", "of", "and", "to", "in"] + ["".join(random.Random(i).choices("abcdeghilmnorstu", k=6)) for i in range(600)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, [30] * 5 + [1] * 600, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    passage = sentence(rng, 70)
    texts = [" ".join(sentence(rng, 12) for _ in range(rng.randint(8, 20))) for _ in range(120)]
    texts[5:7] = [texts[4], texts[4].replace(".", "!", 1)]       # an exact and a near copy
    texts[7:9] = [f"{texts[7]} {passage}", f"{passage} {texts[8]}"]
    texts += [None, "", "short text", " ".join(["again and again"] * 60)]
    return passage, [(i, t, "en", f"src{i % 4}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    out, (passage, documents) = str(tmp_path_factory.mktemp("texts")), rows
    tables = {"documents": (documents, SCHEMA),
              "benchmark": ([("b2", passage), ("b1", " ".join(passage.split()[:30])), ("b3", "Nowhere to be found in any text of ours at all, ever.")], "item_id string, text string"),
              "labels": ([(i, int(i % 5 > 0), int(i % 7 == 0)) for i in range(100)], "doc_id long, quality int, toxic int")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def test_benchmark_overlap(spark, folder, rows):
    digest = lambda items: hashlib.sha256(",".join(items).encode()).hexdigest()
    found = {r.doc_id: r for r in jobs.benchmark_overlap(spark, folder).collect()}
    assert len(found) == len(rows[1])
    for doc, r in found.items():
        hit = doc in (7, 8)
        assert (r.n_hit, r.n_items, r.items_sha256, r.contaminated) == ((70, 2, digest(["b1", "b2"]), True) if hit else (0, 0, digest([]), False))


def test_substring_duplicates(spark, folder, rows):
    raw = {doc: (text or "").encode() for doc, text, *_ in rows[1]}
    seen = collections.Counter(b[i:i + 200] for b in raw.values() for i in range(len(b) - 199))
    for r in jobs.substring_duplicates(spark, folder).collect():
        b, gone = raw[r.doc_id], set()
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        kept = bytes(x for i, x in enumerate(b) if i not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(b), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("job,limit", [(jobs.toxicity_scores, 0.7), (jobs.quality_scores, 0.5)])
def test_scores(spark, folder, rows, job, limit):
    found = job(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == [d for d, *_ in rows[1]]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= limit) for r in found)


def test_document_shards(spark, folder, rows):
    texts, slots = {d: (t or "").encode() for d, t, *_ in rows[1]}, collections.defaultdict(list)
    for r in jobs.document_shards(spark, folder).collect():
        assert (r.size, r.text_crc32, r.law) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]), "key")
        assert 0 <= r.shard < jobs.SHARDS and r.grown_shard in (r.shard, jobs.SHARDS)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline_keeps_clean_documents_once(spark, folder, rows):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-2]:
        docs = stage(spark, docs, folder)
        left.append({r.doc_id for r in docs.collect()})
    good = set(range(120))
    assert left[0] == good                                     # null, empty, short and repetitive texts go
    assert left[1] < good and good - left[1] < {4, 5, 6} and len(left[1]) == 118
    assert left[2] == left[1] - {7, 8}
    # The mixture takes each source group's share: web pages in part twice, curated texts in part not at all.
    kept = packing.unpack(corpus_pipeline.run(spark, folder).toPandas())
    web = {d for d in left[2] if d % 4 in (0, 2)}
    assert web <= set(kept) <= left[2]
    words = lambda ids: sum(len(rows[1][d][1].split()) for d in ids)
    assert abs(words(set(kept) - web) - 0.39 * words(left[2])) < 0.05 * words(left[2])
    encoder = packing.Encoder(packing.read_vocabulary())
    for doc, ids in kept.items():  # a document in two passes has its tokens twice
        own = encoder.encoding.encode_ordinary(rows[1][doc][1]) + [encoder.separator]
        assert sorted(ids.tolist()) == sorted(own * (len(ids) // len(own)))


def test_text_ids(spark):
    docs = spark.createDataFrame([("a", "First line\nsecond line"), ("b", "second  line\nthird"), (None, None)], "doc_id string, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {"a": "First line\nsecond line", "b": "third", None: None}
    packed = packing.pack_documents(docs, packing.read_vocabulary()).collect()
    assert sorted(str(d) for r in packed for d in r.doc_ids) == ["None", "a", "b"]
    assert packing.pack_documents(docs.limit(0), packing.read_vocabulary()).count() == 0
    assert re.fullmatch("array<string>", packing.pack_documents(docs, packing.read_vocabulary()).schema["doc_ids"].dataType.simpleString())
