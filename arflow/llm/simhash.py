"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents whose fingerprints differ in few bits are linked; the groups are the connected components. Equal
fingerprints are one node, so exact copies cost nothing further. The 64 bits are cut into blocks: two
fingerprints within the radius agree on all blocks but ``radius``, so those that agree on the other blocks
form a shard, and each shard has its BK-tree. Shards travel to the tasks by a shuffle and not as one
broadcast, as all trees together grow with the corpus. A shard over a set size is dealt out to pairs of
parts, which together hold every pair of its fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arflow.llm.bktree import Forest
from arflow.llm.components import connected_components
from arflow.session import cut_lineage


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The majority, bit by bit, of the XXH64 hashes of all word shingles; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space parts words. A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, n if words else 0, 100_000):
        end = min(start + 100_000, n)
        part = words[start: end + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), seed) for g in grams], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([simhash(t, shingle) for t in batch.pop("text")], dtype=np.int64)
            yield batch.assign(bits=bits)

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInPandas(read, "doc_id long, bits long")


def block_masks(radius: int) -> list[int]:
    """Masks of which two 64-bit numbers within the radius agree on at least one: all ways to keep two blocks."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(prints: DataFrame, radius: int, most: int = 50_000) -> DataFrame:
    """Links ``a``, ``b`` that join the same fingerprints as all pairs within the radius; ``bits`` must be distinct.

    ``most`` bounds the fingerprints in one tree, not those compared.
    """
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                               for i, m in enumerate(block_masks(radius)))))
    shards = prints.select("bits", keys.alias("shard")).select("bits", "shard.mask", "shard.key")
    size = F.count("*").over(Window.partitionBy("mask", "key"))
    shards = shards.withColumn("size", size).where("size > 1")
    parts = F.ceil(F.col("size") * 2 / most).cast("int")
    own = F.pmod(F.xxhash64("bits"), parts).cast("int")
    shards = shards.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    tree = F.xxhash64("mask", "key", F.least("own", "other"), F.greatest("own", "other"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            last = rows["tree"].to_numpy() == rows["tree"].iloc[-1]  # its shard may go on in the next batch
            rest = rows[last]
            yield linked(rows[~last])
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        bits = rows["bits"].to_numpy()
        a, b = Forest.plant(bits.view(np.uint64), rows["tree"].to_numpy()).links(radius)
        label = np.arange(len(bits))
        while len(a):  # one link for each fingerprint is enough to keep a shard's groups together
            before = label.copy()
            np.minimum.at(label, a, label[b])
            np.minimum.at(label, b, label[a])
            label = label[label]
            if (label == before).all():
                break
        moved = label != np.arange(len(bits))
        return pd.DataFrame({"a": bits[label[moved]], "b": bits[moved]})

    dealt = shards.select("bits", tree.alias("tree")).repartition("tree").sortWithinPartitions("tree")
    return dealt.mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id that links of at most ``radius`` differing bits reach. Texts without
    words have fingerprint 0 and are linked like others. Null ids take part, but never name a group that has
    another id. Repeated rows come out repeated.
    """
    prints = cut_lineage(fingerprints(docs, shingle, doc_id, text))
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_pairs(nodes, radius))
    grouped = nodes.join(groups, nodes["bits"] == groups["node"])
    firsts = grouped.groupBy("component").agg(F.min("first").alias("least"))
    moved = cut_lineage(grouped.join(firsts, "component").select(F.col("bits").alias("node"), "least"))
    named = nodes.join(moved, nodes["bits"] == moved["node"], "left").select(
        F.col("bits").alias("node"), F.coalesce("least", "first").alias("component_id"))
    return prints.join(named, prints["bits"] == named["node"]).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose group has a smaller id.

    Rows that share an id count as one document and stay together; rows without an id stay.
    """
    found = near_duplicates(docs, shingle, radius, doc_id, text)
    copies = found.where("component_id < doc_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs[doc_id] == copies["_copy"], "left_anti")
