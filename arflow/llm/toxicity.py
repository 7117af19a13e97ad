"""Toxicity scores from non-negative positive-unlabelled learning.

Only toxic examples are confirmed; all other text is unlabelled and holds some toxic documents too. With the
share of toxic documents, the class prior, the risk of a classifier on clean text follows from its risk on
unlabelled text less that on the toxic examples. That estimate is kept from going below zero, where a
classifier would merely remember its examples. Several linear numpy classifiers are trained in parallel, each
on its own part of a bounded sample, and their margins averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.llm.mixing import uniform
from arflow.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")


def marks(text: str | None) -> set[str]:
    """The distinct lower-case words of a whole text, and the first five letters of longer ones.

    The letters catch the many forms of one abusive stem.
    """
    found = set(WORD.findall((text or "").lower()))
    return found | {w[:5] + "*" for w in found if len(w) > 5}


@dataclass(frozen=True)
class ToxicityModel:
    """A text's margin is ``bias`` plus the weights of its marks; above 0 it is toxic."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        margin = self.bias + sum(self.weights[w] for w in self.weights.keys() & marks(text))
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -30.0, 30.0))))


def fit_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], size: int, prior: float, steps: int = 300,
             rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights of a linear classifier over ``size`` binary features, the bias last.

    Each text is the array of its features. The risk is
    prior * E+[l(f)] + max(0, Eu[l(-f)] - prior * E+[l(-f)]) with the logistic loss l; where the second part is
    negative, the step goes back up on that part alone. Steps are Adam's, each over all texts.
    """
    def flat(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        return np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts), len(texts)

    def margins(texts: tuple) -> np.ndarray:
        return np.clip(np.bincount(texts[0], w[texts[1]], texts[2]) + w[-1], -30, 30)

    def gradient(texts: tuple, slopes: np.ndarray) -> np.ndarray:
        g = np.bincount(texts[1], slopes[texts[0]], size + 1)
        g[-1] += slopes.sum()
        return g / texts[2]

    toxic, rest = flat(positive), flat(unlabelled)
    w = np.append(np.zeros(size), np.log(prior / (1 - prior)))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        fp, fu = margins(toxic), margins(rest)
        sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        clean_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        clean = gradient(rest, su) - prior * gradient(toxic, sp)
        g = clean - prior * gradient(toxic, 1 - sp) if clean_risk >= 0 else -clean
        g[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic", prior: float | None = None, models: int = 4,
          max_positive: int = 4000, max_unlabelled: int = 12_000, max_features: int = 5000,
          least_excess: float = 5.0) -> ToxicityModel:
    """Fit ``models`` classifiers on about ``max_positive`` toxic texts (``toxic`` = 1) and other rows as unlabelled.

    Rows are chosen by a hash of their text, copies of a text counting once, and every row, toxic ones included,
    may serve as unlabelled text.
    Without ``prior``, the share of toxic rows among those with a label is used. The features are the marks that
    toxic texts hold more often than unlabelled ones by at least ``least_excess`` standard errors. Without a toxic
    example every text gets a score near 0.
    """
    rows = labelled.select(F.coalesce(labelled[text], F.lit("")).alias("text"), labelled[toxic].alias("toxic"))
    total, known, positives = rows.agg(F.count("*"), F.count("toxic"), F.count_if(F.col("toxic") == 1)).first()
    if not positives:
        return ToxicityModel({}, -30.0)
    prior = float(np.clip(prior or positives / known, 1e-4, 0.9))
    draw = uniform(F.col("text"))
    part = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(models)).cast("int").alias("part")
    picked = (rows.where((F.col("toxic") == 1) & (draw < max_positive / positives))
              .select(F.lit(True).alias("positive"), part, "text")
              .unionAll(rows.where(draw >= 1 - max_unlabelled / total).select(F.lit(False).alias("positive"), part, "text"))
              .distinct())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(marks=[list(marks(t)) for t in batch.pop("text")])

    picked = cut_lineage(picked.mapInPandas(read, "positive boolean, part int, marks array<string>"))
    sizes = {r["positive"]: r["count"] for r in picked.groupBy("positive").count().collect()}
    n, u = sizes.get(True, 0), sizes.get(False, 0)
    if not n or not u:
        return ToxicityModel({}, -30.0)
    counts = picked.select("positive", F.explode("marks").alias("mark")).groupBy("mark").agg(
        F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u"))
    both = (F.col("p") + F.col("u")) / (n + u)
    excess = (F.col("p") / n - F.col("u") / u) / F.sqrt(both * (1 - both) * (1 / n + 1 / u) + 1e-12)
    top = counts.where("p > 2").select("mark", excess.alias("excess")).where(F.col("excess") >= least_excess)
    top = [r["mark"] for r in top.orderBy(F.desc("excess"), "mark").limit(max_features).collect()]
    index = {mark: i for i, mark in enumerate(top)}

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        texts = [np.array([index[w] for w in found if w in index], dtype=int) for found in part["marks"]]
        positive = [t for t, p in zip(texts, part["positive"], strict=True) if p]
        unlabelled = [t for t, p in zip(texts, part["positive"], strict=True) if not p]
        if not positive or not unlabelled:
            return pd.DataFrame({"weights": pd.Series(dtype=object)})
        return pd.DataFrame({"weights": [fit_nnpu(positive, unlabelled, len(index), prior)]})

    fitted = [r["weights"] for r in picked.groupBy("part").applyInPandas(fit, "weights array<double>").collect()]
    mean = np.mean(fitted, axis=0) if fitted else np.append(np.zeros(len(top)), -30.0)
    return ToxicityModel(dict(zip(top, mean[:-1].tolist(), strict=True)), float(mean[-1]))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts have no words and get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = ToxicityModel(*shared.value)
        for batch in batches:
            scores = np.array([model.score(t) for t in batch.pop("_text")], dtype=float)
            yield batch.assign(score=scores, predicted=(scores >= 0.5).astype("int32"))

    rows = docs.select(*(docs[c] for c in keep), docs[text].alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInPandas(rate, f"{schema}, score double, predicted int")
