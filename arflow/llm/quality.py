"""Quality rules for text documents, applied as a short-circuit cascade.

Every document gets a few base measures of its whole text. Documents that pass the base check go through
a list of further rules; the first one that rejects ends the cascade, so the order decides how much work is
done but never the verdict. The order comes from a small sample: each rule is timed on it and its rejections
are counted, and rules that reject most per second run first.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.session import cut_lineage

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a SQL condition over ``body`` (the text) and the base measures."""

    name: str
    rejects: str


RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > size(split(body, '\\n'))"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("shouting", "6 * regexp_count(body, '\\\\p{Lu}{3}') > word_chars"),
    Rule("few_letters", "2 * regexp_count(body, '[^\\\\p{L}\\\\p{M}\\\\s]') > word_chars"),
)

#: Positions of 3-word windows are packed into the low ``bits`` bits below their hash, so that sorting plain
#: longs brings equal windows together. That leaves 64 - ``bits`` bits of hash, enough for up to ``packed_words`` words.
PACKED_WORDS = 50_000
WINDOW_KEYS = """
if(n_words < 3 OR n_words > {packed_words}, cast(array() as array<bigint>), sort_array(transform(sequence(0, n_words - 3),
   i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)))
"""
#: Longer texts keep the full hash beside the position, which takes more time and memory.
LONG_WINDOW_KEYS = """
if(n_words < 3 OR n_words <= {packed_words}, cast(array() as array<struct<hash: bigint, place: bigint>>),
   sort_array(transform(sequence(0, n_words - 3),
   i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS place))))
"""
#: A packed key and the next one in order differ in their low bits only where both windows are equal.
REPEATED_STARTS = """
CASE WHEN size(window_keys) > 1 THEN sort_array(array_distinct(flatten(transform(
  filter(sequence(0, size(window_keys) - 2), i -> (window_keys[i] ^ window_keys[i + 1]) BETWEEN 0 AND low),
  i -> array(window_keys[i] & low, window_keys[i + 1] & low)))))
WHEN size(long_keys) > 1 THEN sort_array(array_distinct(flatten(transform(
  filter(sequence(0, size(long_keys) - 2), i -> long_keys[i].hash = long_keys[i + 1].hash),
  i -> array(long_keys[i].place, long_keys[i + 1].place)))))
ELSE cast(array() as array<bigint>) END
"""
COVERED_WORDS = """
aggregate(transform(starts, (p, i) -> least(3L, coalesce(get(starts, i + 1) - p, 3L))), 0L, (a, x) -> a + x)
"""


def swap(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of the characters replaced; a few plain searches cost less than ``translate``."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def measure(docs: DataFrame, text: str = "text", packed_words: int = PACKED_WORDS) -> DataFrame:
    """The columns ``doc`` (the whole input row), ``body`` (the text, '' for null) and the base measures.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed describe the whole text;
    words are runs without ASCII white space. A repeated line has a word and equals an earlier line; repeated
    words lie in a 3-word window that the text holds twice or more, however long the text is.
    """
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
                    F.coalesce(docs[text].cast("string"), F.lit("")).alias("body"))
        .withColumn("words", F.array_remove(F.split(swap(F.col("body"), SPACES[1:], " "), " "), ""))
        .withColumn("packed", F.array_join("words", ""))
        .withColumn("lines", lines)
        .select("doc", "body", "words",
                F.size("words").cast("long").alias("n_words"),
                F.length("packed").cast("long").alias("word_chars"),
                (F.length("packed") - F.length(swap(F.col("packed"), SYMBOLS, ""))).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
        .withColumn("bits", F.length(F.bin("n_words")))
        .withColumn("window_keys", F.expr(WINDOW_KEYS.format(packed_words=packed_words)))
        .withColumn("long_keys", F.expr(LONG_WINDOW_KEYS.format(packed_words=packed_words))).drop("words")
        .withColumn("low", F.expr("shiftleft(1L, bits) - 1"))
        .withColumn("starts", F.expr(REPEATED_STARTS)).drop("window_keys", "long_keys", "bits", "low")
        .withColumn("n_repeat_words", F.expr(COVERED_WORDS)).drop("starts")
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    )


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                  sample_rows: int = 2000) -> list[Rule]:
    """The rules, most rejections per second first, judged on about ``sample_rows`` documents.

    The sample only sets the order. Ties and empty tables keep the given order.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = cut_lineage(measure(docs.sample(min(1.0, sample_rows / total), seed=7), text).drop("doc"))
    sample.count()
    rate = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = sample.where(rule.rejects).count()
        rate[rule.name] = rejected / (time.perf_counter() - start)
    return sorted(rules, key=lambda r: -rate[r.name])


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects, else null; later rules are then not evaluated."""
    found = F.when(F.col("base_failed"), F.lit("base"))
    for rule in rules:
        found = found.when(F.expr(rule.rejects), F.lit(rule.name))
    return found


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``measure`` plus ``rejected_by`` (null for kept documents) and ``kept``.

    Null and empty texts have no words and fail the base check. Repeated rows are judged alike.
    """
    return (measure(docs, text).withColumn("rejected_by", first_rejection(cascade_order(docs, rules, text)))
            .withColumn("kept", F.col("rejected_by").isNull()))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that every rule keeps, with their own columns.

    An explode drops the others: the optimizer would move a filter below the measures and work them out anew
    for every word.
    """
    kept = F.when(F.col("kept"), F.array("doc"))
    return judge(docs, rules, text).select(F.explode(kept).alias("doc")).select("doc.*")
