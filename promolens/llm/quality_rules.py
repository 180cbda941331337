"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a built-in expression over the whole text, so the filter runs
inside the scan stage: no shuffle, no Python workers, and one task never holds
more than one document.

Defined results: a null or empty text has no words, fails the base rule and is
rejected. Repeated rows get equal results. The ``lang`` column, if there is one, tells which
rules suit a text: stop words are only asked of languages that the list covers, and the length of
words is not judged in languages written without spaces, whose texts the filter counts in pairs of
characters. A text without a language is taken for a covered one. Other extra columns are never
read, and an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import let, spaced_words


class Rule(NamedTuple):
    """Keep a document only while ``low <= measure <= high``."""

    measure: str
    low: float
    high: float


# Function words of these languages.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the of and to in a is that was for on are with as be this at by from or an it not "
    "le la les de des et un une est que qui en du pour dans pas sur au "
    "der die das und zu den von mit ist ein eine nicht auf im für sich dem des "
    "el los las y por con es lo una del se su al"
).split()

UNSPACED_LANGUAGES = ("zh", "ja", "th", "lo", "km", "my")
UNSPACED_PAIRS = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{1,2})"

DEFAULT_RULES = (
    Rule("mean_word_length", 2.0, 14.0),
    Rule("symbol_ratio", 0.0, 0.08),
    Rule("stop_word_ratio", 0.03, 1.0),
    Rule("dup_line_ratio", 0.0, 0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Up to so many different repeated windows are looked up one by one; only speed depends on it.
LOOKUP_WINDOWS = 32


def _repeat_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice in the text.

    Sorting the window hashes makes equal ones neighbours (n log n, never pairs).
    The usual text repeats few windows, whose positions a lookup finds; a text that
    repeats many gets its (hash, position) pairs sorted instead. The 3-word spans
    are then added up without counting an overlap twice.
    """
    def windows(h: Column) -> Column:
        mixed = F.transform(h, lambda x, i: x.bitwiseXOR(F.shiftleft(F.get(h, i + 1), 1))
                            .bitwiseXOR(F.shiftleft(F.get(h, i + 2), 2)))
        return F.slice(mixed, 1, F.size(h) - 2)

    def positions(w: Column) -> Column:
        repeated = let(F.sort_array(w), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i + 1))))
        by_lookup = lambda r: F.filter(F.transform(w, lambda x, i: F.when(F.array_contains(r, x), i)),
                                       lambda i: i.isNotNull())
        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        by_sorting = let(pairs, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]).eqNullSafe(True)
                     | (F.get(p, k + 1)["h"] == x["h"]).eqNullSafe(True)),
            lambda x: x["i"])))
        return let(repeated, lambda r: F.when(F.size(r) == 0, F.array().cast("array<int>"))
                   .when(F.size(r) <= LOOKUP_WINDOWS, by_lookup(r)).otherwise(by_sorting))

    def span(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                           lambda s, i: F.struct((i + 3).alias("end"),
                                                 (s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n")),
                           lambda s: s["n"])

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda w: let(positions(w), span)))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.struct(F.size(x).alias("lines"),
                                         (F.size(x) - F.size(F.array_distinct(x))).alias("dups")))


def _language(docs: DataFrame) -> Column:
    """Language code without region, in lower case; empty if unknown."""
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return F.lower(F.regexp_extract(F.coalesce(lang, F.lit("")), "^[A-Za-z]+", 0))


def measures(text: Column, lang: Column, pairs: bool = False) -> Column:
    """All counts and ratios of a text as one struct, each computed once; null where one does not suit the language.

    With ``pairs``, text written without spaces is counted in pairs of characters instead of words between spaces.
    """
    full = F.coalesce(text, F.lit(""))
    unspaced = lang.isin(*UNSPACED_LANGUAGES)

    def build(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(full, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _duplicate_lines(full).alias("line_counts"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).alias("n_stop"))

    def ratios(m: Column) -> Column:
        over = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
        return F.struct(
            m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
            m["line_counts"]["dups"].cast("long").alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
            F.when(~unspaced, over(m["word_chars"], m["n_words"])).alias("mean_word_length"),
            over(m["n_symbols"], m["word_chars"]).alias("symbol_ratio"),
            F.when(lang.isin("", *STOP_WORD_LANGUAGES), over(m["n_stop"], m["n_words"])).alias("stop_word_ratio"),
            over(m["line_counts"]["dups"], m["line_counts"]["lines"]).alias("dup_line_ratio"))

    spaced = F.when(unspaced, F.regexp_replace(full, UNSPACED_PAIRS, " $1 ")).otherwise(full) if pairs else full
    return let(let(spaced_words(spaced), build), ratios)


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated 3-word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def compile_rules(m: Column, rules=DEFAULT_RULES) -> Column:
    """The threshold table as one boolean expression over the measures; a null measure passes."""
    passed = ~base_failed(m)
    for rule in rules:
        passed = passed & F.coalesce(m[rule.measure].between(rule.low, rule.high), F.lit(True))
    return passed


def score_quality(docs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row per document: doc_id, the measures over words between spaces, ``base_failed`` and ``kept``."""
    m = F.col("m")
    return docs.select("doc_id", measures(F.col("text"), _language(docs)).alias("m")).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        base_failed(m).alias("base_failed"), compile_rules(m, rules).alias("kept"),
        "m.mean_word_length", "m.symbol_ratio", "m.stop_word_ratio", "m.dup_line_ratio")


def keep_quality(docs: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns; good text without spaces is kept as well."""
    return docs.where(let(measures(F.col("text"), _language(docs), pairs=True), lambda m: compile_rules(m, rules)))
