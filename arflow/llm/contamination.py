"""Find and remove documents that quote benchmark items, with suffix arrays of the documents.

Each task sorts the suffixes of its documents' words and looks up every suffix of every benchmark item in
them by binary search. Hits that follow one another in both texts make up the longest verbatim matches.
Words that no item uses can't be part of a match, so only stretches of known words enter the arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.session import cut_lineage

#: Lower-cases A-Z and turns the other ASCII characters but digits and letters into spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
MATCHES = "array<struct<item_id:string,item_start:int,doc_start:int,n_words:int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes, sorted by their first ``depth`` words at least."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while step < depth:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 2) + after, return_inverse=True)[1].astype(np.int64)
        step *= 2
    return np.argsort(rank, kind="stable")


@dataclass(frozen=True)
class Benchmark:
    """Items as word numbers from 1 on; a window of an item is ``width`` words, or the whole of a shorter item.

    ``ids`` names all items of each text, so that thousands of answers "yes" are searched and found as one.
    """

    width: int
    ids: list[list[str]]
    vocabulary: dict[bytes, int]
    texts: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    depths: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[list[str], str | None]], width: int) -> Benchmark:
        """``starts`` names the suffixes in ``texts`` that have a window left, ``depths`` its words."""
        vocabulary: dict[bytes, int] = {}
        coded = [[vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(t)] for _, t in items]
        n = np.array([len(c) for c in coded], dtype=np.int64)
        item = np.repeat(np.arange(len(items)), n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        depth = np.minimum(n, width)[item]
        whole = np.flatnonzero(offset + depth <= n[item])
        return cls(width, [i for i, _ in items], vocabulary, np.array([w for c in coded for w in c], dtype=np.int64),
                   item, offset, whole, depth[whole])

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place in ``text`` where a window starts, as the window's suffix number and the place."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.starts):
            return none, none
        edge = np.flatnonzero(np.diff(np.concatenate([[0], text > 0, [0]]).astype(np.int8)))
        first, last = edge[::2], edge[1::2]
        long = last - first >= self.depths.min()
        size = (last - first)[long] + 1  # a 0 stays behind each stretch
        if not len(size):
            return none, none
        place = np.repeat(first[long], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        part = np.append(text, 0)[place]
        order = suffix_array(part, self.width)
        padded = np.concatenate([part, np.zeros(self.width, dtype=part.dtype)])
        low, high = np.zeros(len(self.starts), dtype=np.int64), np.full(len(self.starts), len(order))

        def search(lo: np.ndarray, hi: np.ndarray, at: int, word: np.ndarray, right: bool) -> np.ndarray:
            """The first suffix of each range whose word ``at`` is no longer smaller (or, right, no longer equal)."""
            while (open_ := lo < hi).any():
                mid = (lo + hi) // 2
                found = padded[order[np.minimum(mid, len(order) - 1)] + at]
                up = open_ & ((found <= word) if right else (found < word))
                lo, hi = np.where(up, mid + 1, lo), np.where(open_ & ~up, mid, hi)
            return lo

        for at in range(int(self.depths.max())):
            on = np.flatnonzero((self.depths > at) & (low < high))
            word = self.texts[self.starts[on] + at]
            left = search(low[on], high[on], at, word, False)
            high[on] = search(left, high[on], at, word, True)
            low[on] = left
        n = np.maximum(high - low, 0)
        hits = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(np.arange(len(n)), n), place[order[hits]]

    def matches(self, texts: list[list[bytes]]) -> tuple[list[list[dict]], list[set[str]]]:
        """The longest verbatim matches of each text, and the ids of all items found in it."""
        get = self.vocabulary.get
        sizes = np.array([len(t) + 1 for t in texts])
        begins = np.cumsum(sizes) - sizes
        line = np.fromiter((get(w, 0) for t in texts for w in (*t, b"")), dtype=np.int64, count=int(sizes.sum()))
        suffix, place = self.occurrences(line)
        found: list[list[dict]] = [[] for _ in texts]
        names: list[set[str]] = [set() for _ in texts]
        if len(place):
            start = self.starts[suffix]
            item, offset = self.items[start], self.offsets[start]
            order = np.lexsort((place, place - offset, item))
            item, offset, place, depth = item[order], offset[order], place[order], self.depths[suffix[order]]
            cut = (np.diff(item) != 0) | (np.diff(place) != 1) | (np.diff(offset) != 1)
            heads = np.flatnonzero(np.concatenate([[True], cut]))
            tails = np.append(heads[1:], len(place)) - 1
            doc = np.searchsorted(begins, place[heads], side="right") - 1
            length = place[tails] + depth[tails] - place[heads]
            for d, i, o, p, n in zip(doc, item[heads], offset[heads], place[heads] - begins[doc], length, strict=True):
                first = self.ids[i][0] if self.ids[i] else None
                found[d].append({"item_id": first, "item_start": int(o), "doc_start": int(p), "n_words": int(n)})
            for d, i in set(zip(doc.tolist(), item[heads].tolist(), strict=True)):
                names[d].update(self.ids[i])
        return found, names


def covered(matches: list[dict]) -> int:
    """The number of words inside any of the matches."""
    total = end = 0
    for start, n in sorted((m["doc_start"], m["n_words"]) for m in matches):
        total += max(0, start + n - max(start, end))
        end = max(end, start + n)
    return total


def find_quotes(docs: DataFrame, benchmark: DataFrame, width: int = 13, max_block: int = 32_000_000,
                keep: tuple[str, ...] = ("doc_id",), text: str = "text", item_id: str = "item_id",
                item_text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with n_words, n_hit, items and ``matches``.

    A hit word lies in an occurrence of a window of an item; ``items`` are the ids of the items found, as sorted
    text. Items travel to the tasks in blocks of at most about ``max_block`` bytes; a larger benchmark takes
    one pass over the documents for each block. Null and empty texts have no words; an item without an id counts
    for n_hit alone. Of items with the same text, ``items`` holds all and ``matches`` the first.
    """
    items = benchmark.select(benchmark[item_id].cast("string").alias("id"), benchmark[item_text].alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / max_block))
    rows = docs.select(*(docs[c] for c in keep), docs[text].alias("_text"), F.array().cast(MATCHES).alias("_found"),
                       F.array().cast("array<string>").alias("_names"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-3])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).groupBy("text").agg(
            F.sort_array(F.collect_set("id")).alias("ids")).select("ids", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part])

        def search(batches: Iterator[pd.DataFrame], shared=shared, last=block == blocks - 1) -> Iterator[pd.DataFrame]:
            block = Benchmark.build(shared.value, width)
            for batch in batches:
                ends = np.cumsum([len(t or "") for t in batch["_text"]]) // 4_000_000
                for _, some in batch.groupby(ends, sort=False):
                    texts = [words_of(t) for t in some["_text"]]
                    new, names = block.matches(texts)
                    found = [[m if isinstance(m, dict) else m.asDict() for m in old] + x
                             for old, x in zip(some["_found"], new, strict=True)]
                    names = [sorted(x.union(old)) for old, x in zip(some["_names"], names, strict=True)]
                    out = some.drop(columns=["_text", "_found", "_names"])
                    if not last:
                        yield out.assign(_text=some["_text"], _found=found, _names=names)
                        continue
                    yield out.assign(n_words=[len(t) for t in texts], n_hit=[covered(x) for x in found],
                                     items=names, matches=found)

        added = (f"n_words long, n_hit long, items array<string>, matches {MATCHES}" if block == blocks - 1
                 else f"_text string, _found {MATCHES}, _names array<string>")
        rows = rows.mapInPandas(search, f"{fields}, {added}")
    return rows


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13, words_per_hit: int = 20,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` but those with a hit word for every ``words_per_hit`` words or fewer."""
    row = F.xxhash64(docs[doc_id], docs[text])
    found = find_quotes(docs.select(row.alias("row"), docs[text].alias("text")), benchmark, width, keep=("row",))
    hit = cut_lineage(found.where((F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words")))
                      .select(F.col("row").alias("_row")).distinct())
    return docs.join(hit, row == hit["_row"], "left_anti")
