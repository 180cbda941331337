"""Substring de-duplication by lines: of equal lines anywhere, only the earliest stays.

Lines are normalised (lower case, single spaces, no outer spaces) and hashed to 128
bits. Digests are grouped over all documents; the occurrence with the smallest
document id, then the smallest offset, is kept and every other one is cut from its
text. Lines of any length count; only blank ones, which hold nothing to repeat, do not.

Only digests are shuffled to find repeats, and a line that is in every document is
one partial count per task, never one list.

Defined results: null texts stay null and are never cut; repeated rows of one id count
as one occurrence; documents without an id rank last. Extra columns are not read.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import same, stored

_LINES = re.compile(r"[^\n]+")


def _units(docs: DataFrame) -> DataFrame:
    def of(batches):
        for batch in batches:
            rows = []
            for doc, key, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
                for line in _LINES.finditer(text or ""):
                    words = line[0].lower().split()
                    if words:
                        digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))
                        rows.append((doc, key, line.start(), line.end(), digest))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "start", "end", "digest"])

    cast = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return cast.mapInPandas(of, "doc_id string, text_hash long, start int, end int, digest binary").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text_hash", "start", "end", "digest")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end, kept_in): every line to cut and the document that keeps its text."""
    units = stored(_units(docs), "line-dedup")
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "start")
    first = units.groupBy("digest").agg(F.min(rank).alias("first"), F.max(rank).alias("final")).where(
        "first != final").select("digest", "first")
    return units.join(first, "digest").where(rank != F.col("first")).select(
        "doc_id", "text_hash", "start", "end", F.col("first.doc_id").alias("kept_in")).distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the text that stays, n_removed (characters) and the removed spans.

    Spans are offsets in the original text, each with the document that keeps the line.
    """
    cuts = repeated_lines(docs).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "kept_in"))).alias("removed"))
    cuts = stored(cuts, "line-dedup").withColumnsRenamed({"doc_id": "d", "text_hash": "t"})
    own = docs.select("doc_id", "text")
    joined = own.join(cuts, same(own["doc_id"], F.col("d")) & (F.xxhash64(own["text"]) == F.col("t")), "left").select(
        "doc_id", "text", F.coalesce("removed", F.array().cast(cuts.schema["removed"].dataType)).alias("removed"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for text, i, j in zip(texts, starts, ends):
            if len(i):  # a removed line takes its line break along
                text = "".join(text[a:b] for a, b in zip([0, *(e + 1 for e in j)], [*i, len(text)]))
            out.append(text)
        return pd.Series(out, dtype=object)

    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return joined.select("doc_id", cut("text", "removed.start", "removed.end").alias("text"),
                         length.alias("n_removed"), "removed")
