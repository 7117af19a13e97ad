"""Remove passages that an earlier document already holds, by Rabin-Karp hashes of word windows.

A rolling hash stands for every window of a fixed number of words. Spark counts in which documents each one
starts, and windows that also start in a document with a smaller id merge into maximal intervals that are
cut out. Most windows occur once, and shuffling them all would cost several times the corpus. So each window
first names a mark: the smallest hash of the short word groups in it. Equal windows have equal marks, so only
windows whose mark occurs in different texts are counted; no repeat is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.session import cut_lineage

#: An odd multiplier, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
GROUP = 16


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2^64, of each run of ``width`` hashes; differences of one running sum."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, dtype=np.uint64)
    powers = np.cumprod(np.full(n, BASE, dtype=np.uint64))
    inverse = np.cumprod(np.full(n - width + 1, pow(BASE, -1, 1 << 64), dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers)])
    found = (sums[width:] - sums[:-width]) * inverse
    found ^= found >> np.uint64(32)
    return found * np.uint64(0xD6E8FEB86659FD93)


def window_marks(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window, the smallest hash of the word groups in it."""
    group = min(GROUP, width)
    groups = rolling(hashes, group)
    span = width - group + 1
    if len(groups) < span:
        return np.zeros(0, dtype=np.uint64)
    reach = 1
    while reach < span:  # a minimum over twice the length, or what is missing, from two that overlap
        step = min(reach, span - reach)
        groups = np.minimum(groups[:-step], groups[step:])
        reach += step
    return groups


def kept_words(words: list[bytes], hashes: np.ndarray, repeated: np.ndarray, width: int) -> list[bytes]:
    """The words outside every window whose hash is in ``repeated``."""
    starts = np.flatnonzero(np.isin(rolling(hashes, width), repeated))
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def remove_repeats(docs: DataFrame, width: int = 50, doc_id: str = "doc_id", text: str = "text",
                   summary: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``kept``.

    A word goes if a window over it also starts in a document with a smaller id, judged on the texts as they
    come. ``kept`` is what ``summary`` makes of the remaining words, joined by single spaces; the default keeps the
    text. Null texts have no words. Rows that share an id take nothing from each other, and rows without an id
    stay whole. Windows are told apart by 64-bit hashes.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    rows = rows.withColumn("body", F.xxhash64("text"))
    firsts = cut_lineage(rows.groupBy("body").agg(F.min("doc_id").alias("first")))

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(window_marks(word_hashes(t.encode().split()), width)) for t in batch.pop("text")]
            n = [len(x) for x in found]
            if sum(n):
                yield pd.DataFrame({"doc_id": batch["doc_id"].repeat(n), "body": batch["body"].repeat(n),
                                    "mark": np.concatenate(found).view(np.int64)})

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                hashes = word_hashes(row.text.encode().split())
                shared = np.isin(window_marks(hashes, width), np.asarray(row.marks, dtype=np.int64).view(np.uint64))
                found = np.unique(rolling(hashes, width)[shared]).view(np.int64)
                yield pd.DataFrame({"doc_id": row.doc_id, "body": row.body, "window": found})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left = []
            for t, repeated in zip(batch.pop("text"), batch.pop("windows"), strict=True):
                words = t.encode().split()
                kept = kept_words(words, word_hashes(words), np.asarray(repeated, dtype=np.int64).view(np.uint64), width)
                left.append((len(words) - len(kept), b" ".join(kept).decode()))
            yield batch.assign(n_removed=[n for n, _ in left], kept=[k for _, k in left])

    # Of equal texts only the first is looked at further; the others go whole or not at all.
    named = rows.where("doc_id is not null")
    marked = named.mapInPandas(marks, "doc_id long, body long, mark long")
    shared = marked.groupBy("mark").agg(F.min("body").alias("low"), F.max("body").alias("high")).where("low <> high")
    hints = marked.join(shared, "mark").groupBy("doc_id", "body").agg(F.collect_set("mark").alias("marks"))
    hints = hints.join(firsts, "body").where("doc_id = first").select("doc_id", "body", "marks")
    hinted = cut_lineage(named.join(hints, ["doc_id", "body"]))
    found = cut_lineage(hinted.mapInPandas(windows, "doc_id long, body long, window long"))
    earliest = found.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    repeats = found.join(earliest.where("earliest < latest"), "window").where("earliest < doc_id")
    repeats = repeats.groupBy("doc_id", "body").agg(F.collect_list("window").alias("windows"))
    changed = hinted.select("doc_id", "body", "text").dropDuplicates(["doc_id", "body"]).join(repeats, ["doc_id", "body"]).mapInPandas(
        cut, "doc_id long, body long, n_removed long, kept string")
    changed = changed.select("doc_id", "body", "n_removed", summary(F.col("kept")).alias("changed"))

    spaces = "\t\n\x0b\f\r"
    words = F.array_remove(F.split(F.translate("text", spaces, " " * len(spaces)), " "), "")
    whole = rows.withColumn("words", words).select(
        "doc_id", "body", F.size("words").cast("long").alias("n_words"), summary(F.array_join("words", " ")).alias("whole"))
    gone = (F.col("first") < F.col("doc_id")) & (F.col("n_words") >= width)
    return whole.join(firsts, "body").join(changed, ["doc_id", "body"], "left").select(
        "doc_id", "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, summary(F.lit(""))).otherwise(F.coalesce("changed", "whole")).alias("kept"))
