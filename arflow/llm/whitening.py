"""Whitening of vectors by the exact principal components of their whole-numbered form.

Entries are rounded down to whole parts, so sums and products over all vectors are exact and don't depend on how
Spark splits the work. The scatter matrix then has a characteristic polynomial with whole coefficients, whose roots
are the variances; see ``charpoly``.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.llm import charpoly
from arflow.llm.vectors import finite_vectors
from arflow.session import cut_lineage

EXACT = "decimal(38,0)"


def scatter_matrix(fit: DataFrame, center: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of each two entries of ``whole`` - ``center``, exact."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(center), len(center)), dtype=object)
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = np.stack(batch["whole"][start: start + 4096]) - center
                exact = len(part) * float(np.abs(part).max(initial=0)) ** 2 < 2**53  # then doubles hold every sum
                part = part.astype(float if exact else object)
                product = part.T @ part
                total += product.astype(np.int64) if exact else product
        i, j = np.triu_indices(len(center))
        yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(int(x)) for x in total[i, j]]})

    sums = fit.select("whole").mapInPandas(products, f"i int, j int, total {EXACT}").groupBy("i", "j").agg(F.sum("total"))
    found = np.zeros((len(center), len(center)), dtype=object)
    for i, j, total in sums.collect():
        found[i, j] = found[j, i] = int(total)
    return found


def principal_components(fit: DataFrame, matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal columns and eigenvalues, as shares of the trace, of the ``count`` largest positive eigenvalues."""
    spark, size, trace = fit.sparkSession, len(matrix), int(np.trace(matrix))
    if trace == 0:
        return np.zeros((size, 0)), np.zeros(0)
    # No coefficient exceeds the product of all 1 + eigenvalue, which is largest if these are equal.
    primes = charpoly.large_primes(size * (2 + trace // size).bit_length() + 1)
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(rest=[charpoly.polynomial_modulo(matrix, int(p)) for p in batch["prime"]])

    given = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    rests = given.mapInPandas(reduce, "prime long, rest array<long>").collect()
    polynomial = charpoly.combine({r["prime"]: r["rest"] for r in rests})
    shift, roots = charpoly.largest_roots(polynomial, trace, count)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spaces = [charpoly.eigenvectors(matrix, shift, *roots[place]) for place in batch["place"]]
            yield batch.assign(columns=[list(space.T) for space in spaces])

    given = spark.createDataFrame([(i,) for i in range(len(roots))], "place int").repartition(len(roots))
    spaces = sorted(given.mapInPandas(solve, "place int, columns array<array<double>>").collect())
    shares = [root / (trace << shift) for root, number in roots for _ in range(number)]
    return np.array([c for _, columns in spaces for c in columns]).T[:, :count], np.array(shares[:count])


def whiten(rows: DataFrame, components: int = 16, scale: int = 64, vector: str = "embedding",
           keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns and each vector's coordinates on the principal components, with variance 1 each.

    Entries are rounded down to whole ``scale``-ths. The components fit each distinct vector once. One row per vector
    and component: ``component`` from 1 by falling variance, ``n`` distinct vectors, ``deviation`` (the squared distance
    from the mean, times n^2, in whole parts), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``: how far the covariance of the fitted vectors' coordinates is from the identity at most.

    Vectors that are null or hold null or non-finite entries are left out; repeated rows come out repeated. There are as
    many components as directions with variance, so equal vectors alone, and empty tables, give no rows.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("whole")
    kept = cut_lineage(finite_vectors(rows, vector, keep).select(*keep, whole))
    fit = cut_lineage(kept.select("whole").distinct())
    size = fit.agg(F.max(F.size("whole"))).first()[0] or 0
    n, *sums = fit.agg(F.count("*"), *(F.sum(F.get("whole", F.lit(i)).cast(EXACT)) for i in range(size))).first()
    center = np.array([round(int(s) / n) for s in sums], dtype=np.int64)
    rest = np.array([int(s) - n * int(c) for s, c in zip(sums, center, strict=True)], dtype=object)
    matrix = n * scatter_matrix(fit, center) - np.outer(rest, rest)
    axes, shares = principal_components(fit, matrix, components)
    turn = axes / np.sqrt(shares * float(np.trace(matrix)) / max(n, 1) ** 2)

    def coordinates(whole: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        centred = np.stack(whole) - center
        return centred, (centred - (rest / n).astype(float)) @ turn

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                centred, turned = coordinates(batch.pop("whole"))
                exact = centred if len(center) * float(np.abs(centred).max(initial=0)) ** 2 < 2**63 else centred.astype(object)
                squares, cross = (exact**2).sum(1).astype(object), (exact @ rest).astype(object)
                deviation = n * n * squares - 2 * n * cross + rest @ rest
                yield batch.assign(deviation=[Decimal(int(x)) for x in deviation], turned=list(turned))

    def covariance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                _, turned = coordinates(batch["whole"])
                yield pd.DataFrame({"products": [(turned.T @ turned).ravel()]})

    entries = fit.mapInPandas(covariance, "products array<double>").select(F.posexplode("products").alias("at", "product"))
    sums = entries.groupBy("at").agg(F.sum("product") / n).collect()
    error = max((abs(v - (at % (len(shares) + 1) == 0)) for at, v in sums), default=0.0)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "whole")
    found = kept.mapInPandas(project, f"{fields}, deviation {EXACT}, turned array<double>")
    explained = F.get(F.array(*(F.lit(float(s)) for s in shares)).cast("array<double>"), F.col("place"))
    return found.select(*keep, "deviation", F.posexplode("turned").alias("place", "whitened")).select(
        *keep, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(float(error)).alias("identity_error"))
