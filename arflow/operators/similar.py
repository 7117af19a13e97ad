"""Exact joins of similar texts."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.session import cut_lineage


@cache
def accented_letters() -> tuple[str, str]:
    """All characters that are a plain letter with accents, and these letters."""
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0x80, 0x3000)}
    found = {c: d[0] for c, d in parts.items() if d != c and d[0].isascii() and d[0].isalpha()}
    return "".join(found), "".join(found.values())


def plain_words(text: Column | str) -> Column:
    """Lower-case letters a-z and digits without accents; one space stands for anything between them."""
    c = F.col(text) if isinstance(text, str) else text
    plain = F.regexp_replace(F.translate(c, *accented_letters()), r"\p{Mn}", "")
    return F.trim(F.regexp_replace(F.lower(plain), "[^a-z0-9]+", " "))


def trigrams(text: Column) -> Column:
    """The distinct substrings of three characters; none for shorter texts."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.when(F.length(text) >= 3, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))).otherwise(
        F.array().cast("array<string>"))


SIGNATURE_WORDS = 4
TEXTS_PER_PART = 20_000


def _signature(gram: str) -> list[Column]:
    """Numbers of 64 bits in which each trigram of a group flips one bit."""
    bit = F.pmod(F.xxhash64(gram), F.lit(64 * SIGNATURE_WORDS)).cast("int")
    own = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    return [F.bit_xor(F.when(F.floor(bit / 64) == i, own).otherwise(F.lit(0).cast("long"))).alias(f"bits{i}") for i in range(SIGNATURE_WORDS)]


def similar_texts(texts: DataFrame, text: str, least: float = 0.5) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct texts that share at least ``least`` of their trigrams, with their ``similarity``.

    Each text's trigrams are put in one order for all texts, rarest first. Two texts can only reach the
    similarity if they share one of their first few trigrams, of which the shorter text needs fewer, so only these are
    joined. Words that all texts have come last and join nothing. A joined pair is dropped at once if too few trigrams
    are left in either text, or if the signatures differ in more bits than the texts may differ in trigrams. Only the
    few pairs that remain are compared in full.
    """
    grams = cut_lineage(
        texts.select(F.col(text).alias("text")).distinct().select("text", F.explode(trigrams(F.col("text"))).alias("gram")))
    counts = grams.groupBy("gram").agg(F.count("*").alias("texts"))
    ordered = grams.join(counts, "gram").groupBy("text").agg(
        F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("grams"), F.count("*").cast("int").alias("size"), *_signature("gram"))
    near = F.slice("grams", 1, (F.col("size") - F.ceil(F.col("size") * least) + 1).cast("int"))
    prefixes = cut_lineage(ordered.select("text", "size", *(f"bits{i}" for i in range(SIGNATURE_WORDS)), F.posexplode(near).alias("place", "g")).select(
        "*", (F.col("size") - F.col("place")).alias("rest"), "g.gram", F.ceil(F.col("g.texts") / TEXTS_PER_PART).cast("int").alias("parts")).drop("g", "place"))
    # Frequent trigrams are dealt out in parts. Work grows with pairs, not bytes, so the number of partitions is fixed.
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short = prefixes.where(F.col("rest") >= F.col("size") * (2 * least / (1 + least)) - 1e-6).withColumn(
        "part", F.pmod(F.xxhash64("text"), "parts").cast("int")).repartition(partitions, "gram", "part").alias("a")
    long = prefixes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).repartition(partitions, "gram", "part").alias("b")
    sizes = F.col("a.size") + F.col("b.size")
    enough = sizes * (least / (1 + least)) - 1e-6
    differing = sum((F.bit_count(F.col(f"a.bits{i}").bitwiseXOR(F.col(f"b.bits{i}"))) for i in range(SIGNATURE_WORDS)), F.lit(0))
    joined = short.join(long, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.part") == F.col("b.part"))
                        & (F.col("a.size") <= F.col("b.size")) & (F.col("a.rest") >= enough) & (F.col("b.rest") >= enough)
                        & (differing <= sizes * ((1 - least) / (1 + least)) + 1e-6)
                        & ((F.col("a.size") < F.col("b.size")) | (F.col("a.text") < F.col("b.text"))))
    pairs = cut_lineage(  # else Spark would compare all joined pairs in full, as part of the join
        joined.select(F.least("a.text", "b.text").alias("a"), F.greatest("a.text", "b.text").alias("b"), sizes.alias("sizes")).distinct())
    shared = F.size(F.array_intersect(trigrams(F.col("a")), trigrams(F.col("b"))))
    return pairs.withColumn("shared", shared).select(
        "a", "b", (F.col("shared") / (F.col("sizes") - F.col("shared"))).cast("double").alias("similarity")).where(F.col("similarity") >= least)
