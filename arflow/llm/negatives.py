"""Hard negatives for contrastive training: rows of other labels that score somewhat below an anchor's positives.

Scores are inner products of whole-numbered vectors, so they are exact and alike in every task. Each block of
candidates gets a cover tree; its bounds skip the parts of the block that lie outside an anchor's score window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arflow.llm.covertree import CoverTree
from arflow.llm.vectors import finite_vectors, search_blocks
from arflow.session import cut_lineage


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``anchors`` is a condition on ``vec_id`` that chooses the rows to mine for. An anchor's positives are the
    ``positives`` highest other rows of its label; each gets the ``negatives`` highest rows of other labels whose
    score lies between ``low`` and ``high`` percent of the positive's. Entries are rounded down to whole ``scale``-ths;
    scores must fit in 64 bits. Ties go to the smaller id. Rows with a null id, label or vector, or with null or non-finite
    entries, take no part; of rows that share an id the one with the smallest vector counts. Anchors without a
    positive, positives without a negative in the window, and empty tables give no rows.
    """
    kept = finite_vectors(rows.where(rows[vec_id].isNotNull() & rows[label].isNotNull()), vector, (vec_id, label))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector")
    kept = cut_lineage(
        kept.groupBy(F.col(vec_id).cast("long").alias("vec_id"))
        .agg(F.min(F.struct(whole, F.col(label).cast("string").alias("label"))).alias("row"))
        .select("vec_id", "row.vector", "row.label"))
    chosen = kept.where(anchors).withColumnRenamed("vec_id", "anchor_id")

    def find_positives(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        tree, found = CoverTree.grow(np.stack(held["vector"])), []
        for anchor, query, own in asked[["anchor_id", "vector", "label"]].itertuples(index=False):
            [(places, scores)] = tree.highest(query, positives, (labels == own) & (ids != anchor), ids)
            found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": ids[places], "positive_score": scores}))
        return pd.concat(found)

    near = search_blocks(chosen, kept, "anchor_id long, positive_id long, positive_score long", find_positives, "anchor_id")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    pairs = near.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"),
                                          F.collect_list("positive_score").alias("positive_scores"))

    def find_negatives(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        tree, found = CoverTree.grow(np.stack(held["vector"])), []
        for row in asked.itertuples(index=False):
            windows = tuple((-(-low * int(s) // 100), high * int(s) // 100) for s in row.positive_scores)
            results = tree.highest(row.vector, negatives, labels != row.label, ids, windows)
            for positive, score, (places, scores) in zip(row.positive_ids, row.positive_scores, results, strict=True):
                found.append(pd.DataFrame({"anchor_id": row.anchor_id, "positive_id": positive, "negative_id": ids[places],
                                           "positive_score": score, "negative_score": scores}))
        return pd.concat(found)

    found = search_blocks(
        cut_lineage(chosen.join(pairs, "anchor_id")), kept,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long", find_negatives,
        "anchor_id")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
