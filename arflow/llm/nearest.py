"""Nearest neighbours by largest inner product, found through randomly rotated one-bit codes.

A vector is stored as its difference from the mean vector: a random rotation spreads the difference over
``bits`` directions, of which only the signs are kept. With two correction scalars (the difference's length and
its cosine with the signs) the signs give an unbiased estimate of the inner product with any query, and a bound
of its error. A search estimates all candidates of a block from their codes and computes the most promising ones
exactly; their k-th best score then rules out every other candidate whose bound doesn't reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arflow.llm.vectors import finite_vectors, search_blocks
from arflow.session import cut_lineage


def rotation(dims: int, bits: int, seed: int) -> np.ndarray:
    """``bits`` rows that turn a vector of ``dims`` entries at random and keep its length."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dims)))[0]


def encode(vectors: np.ndarray, center: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of each vector's turned difference from the center, the difference's length, and its cosine with the signs."""
    turned = (vectors - center) @ turn.T
    length = np.linalg.norm(turned, axis=1)
    cosine = np.abs(turned).sum(1) / np.where(length > 0, length, 1) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, cosine, 1)


def index(rows: DataFrame, bits_per_entry: int = 4, seed: int = 11) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Codes of all ``rows`` (vec_id, vector), with the mean vector and the rotation that they were made with."""
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    mean = rows.agg(*(F.avg(F.get("vector", F.lit(i))) for i in range(dims))).first()
    center = np.array([x or 0.0 for x in mean])
    turn = rotation(dims, -(-dims * bits_per_entry // 8) * 8, seed)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes, length, cosine = encode(np.stack(batch["vector"]), center, turn)
                yield batch.assign(code=[c.tobytes() for c in codes], length=length, cosine=cosine)

    return rows.mapInPandas(read, "vec_id long, vector array<double>, code binary, length double, cosine double"), center, turn


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, deviations: float = 2.5, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` rows with the largest inner product with each query's vector.

    Both tables name their columns alike. A row isn't its own neighbour, told by its id; ties go to the smaller id.
    ``deviations`` is how many standard errors an estimate may be off: more find more and cost more. Rows take no
    part if the id is null or the vector is null, all zero, or holds null or non-finite entries. Of rows that
    share an id the one with the smallest vector counts. Empty tables give no rows.
    """

    def usable(table: DataFrame, length: int | None = None) -> DataFrame:
        found = finite_vectors(table.where(table[vec_id].isNotNull()), vector, (vec_id,), length).where(
            F.exists("vector", lambda x: x != 0))
        return found.groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(F.min("vector").alias("vector"))

    codes, center, turn = index(cut_lineage(usable(rows)))
    bits, dims = turn.shape

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = held["vec_id"].to_numpy(), np.stack(held["vector"])
        packed = np.frombuffer(b"".join(held["code"]), dtype=np.uint8).reshape(len(held), -1)
        signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        length, cosine = held["length"].to_numpy(), held["cosine"].to_numpy()
        scale = length / cosine / np.sqrt(bits)
        spread = deviations * length * np.sqrt(np.maximum(1 - cosine**2, 0)) / cosine / np.sqrt(max(bits - 1, 1))
        spread += 1e-5 * (length + np.linalg.norm(center))  # rounding of the estimates
        found = []
        query = np.stack(asked["vector"])
        for start in range(0, len(query), 512):
            part = query[start: start + 512]
            estimates = ((part @ turn.T).astype(np.float32) @ signs.T) * scale + (part @ center)[:, None]
            for name, q, estimate in zip(asked["query_id"][start: start + 512], part, estimates, strict=True):
                estimate[ids == name] = -np.inf
                least = -np.inf
                if len(ids) > 8 * k:
                    first = np.argpartition(-estimate, 8 * k)[:8 * k]
                    least = np.partition((vectors[first] * q).sum(1), -k)[-k]
                near = np.flatnonzero((estimate + spread * np.linalg.norm(q) >= least) & (ids != name))
                score = (vectors[near] * q).sum(1)
                top = best(score, ids[near], k)
                found.append(pd.DataFrame({"query_id": name, "vec_id": ids[near[top]], "score": score[top]}))
        return pd.concat(found)

    asked = usable(queries, dims).withColumnRenamed("vec_id", "query_id")
    pairs = search_blocks(asked, cut_lineage(codes), "query_id long, vec_id long, score double", search)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
