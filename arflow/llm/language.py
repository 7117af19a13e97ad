"""Language identification of whole texts by words first, then by ever shorter character n-grams.

A model holds, per language, log frequencies of frequent words and of character n-grams. A known word is
scored by its own frequencies; an unseen one by its longest n-grams that the model knows. Both tables are
counted by Spark on a bounded sample of labelled texts and are small enough to travel with each task.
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

#: Runs of letters; digits, signs and white space part words. Numerals such as ½ pass for letters here.
WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, in small letters."""
    found = WORD.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word with its ends marked; a shorter word has none."""
    marked = f"<{word}>"
    return [marked[i: i + n] for i in range(len(marked) - n + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """``words`` and ``ngrams[n]`` name the rows of ``logs``: log frequencies, a column for each language."""

    languages: tuple[str, ...]
    prior: np.ndarray
    words: dict[str, int]
    ngrams: dict[int, dict[str, int]]
    logs: np.ndarray

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequencies of a word, or the mean over its known n-grams of the greatest length that has any."""
        if (known := self.words.get(word)) is not None:
            return self.logs[known]
        for n in sorted(self.ngrams, reverse=True):
            table = self.ngrams[n]
            if found := [table[g] for g in grams(word, n) if g in table]:
                return self.logs[found].sum(0) / len(found)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None, seen: dict[str, np.ndarray]) -> tuple[str, float]:
        """The likeliest language and its probability; ``seen`` remembers words between calls."""
        found = words_of(text or "")
        if not found or not self.languages:
            return UNDETERMINED, 0.0
        for word in set(found).difference(seen):
            seen[word] = self.word_scores(word)
        total = self.prior + np.array([seen[w] for w in found]).sum(0)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 5000,
          max_words: int = 50_000, max_ngrams: int = 20_000, lengths: tuple[int, ...] = (1, 2, 3, 4)) -> LanguageModel:
    """Fit a model on about ``max_texts`` different labelled texts of each language, or all where it has fewer.

    A hash of the text chooses them. Copies of a text count once, so that one which fills a third of the corpus
    can't fill the sample. The prior is each language's share of all different texts, not of the sample.
    The model keeps ``max_words`` words and as many n-grams of each length as ``max_ngrams`` says, the most
    frequent by their shares in each language, so its size doesn't depend on the corpus. Rows without text or
    language are left out; no rows give a model that answers ``und``.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang")).dropna()
    different = rows.select("lang", F.xxhash64("text")).distinct()
    # Saved first: the planner then knows the size of these few rows and need not shuffle the corpus for them.
    sizes = cut_lineage(different.groupBy("lang").agg(F.count("*").alias("n")))
    texts = {r["lang"]: r["n"] for r in sizes.collect()}
    drawn = rows.join(sizes, "lang").where(uniform(F.col("text")) * F.col("n") < max_texts)
    rows = cut_lineage(drawn.select("text", "lang").distinct())
    languages = tuple(sorted(texts))
    if not languages:
        return LanguageModel((), np.zeros(0), {}, {}, np.zeros((0, 0)))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    number = (F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1).cast("string").alias("number")
    words = cut_lineage(rows.select(number, word).groupBy("number", "word").agg(F.count("*").alias("n")))
    logs: list[np.ndarray] = []

    def table(counts: DataFrame, key: str, most: int) -> dict[str, int]:
        """Add smoothed log frequencies of the ``most`` keys with the highest shares; returns the rows of the keys."""
        numbers = [str(i) for i in range(len(languages))]  # names could clash with the key
        wide = counts.groupBy(key).pivot("number", numbers).agg(F.sum("n")).na.fill(0)
        values = [F.col(x) for x in numbers]
        sums = np.nan_to_num(np.array(wide.agg(*(F.sum(v) for v in values)).first(), dtype=float))
        shares = [v / float(max(n, 1)) for v, n in zip(values, sums, strict=True)]
        top = wide.orderBy(sum(shares[1:], shares[0]).desc(), key).limit(most).toPandas()
        counts_of = top[numbers].to_numpy(dtype=float)
        first = sum(map(len, logs))
        logs.append(np.log((counts_of + 0.5) / (sums + 0.5 * max(len(top), 1))))
        return {k: first + i for i, k in enumerate(top[key])}

    known = table(words, "word", max_words)
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    ngrams = {}
    for n in lengths:
        starts = F.sequence(F.lit(1), F.length(marked) - n + 1)
        gram = F.explode(F.transform(starts, lambda i, n=n: F.substring(marked, i, F.lit(n)))).alias("gram")
        pieces = words.where(F.length(marked) >= n).select("number", "n", gram)
        ngrams[n] = table(pieces, "gram", max_ngrams)
    prior = np.log(np.array([texts[x] for x in languages], dtype=float) / sum(texts.values()))
    return LanguageModel(languages, prior, known, ngrams, np.concatenate(logs))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred`` and ``score``, its probability.

    Null texts and texts without a letter are ``und`` with score 0. Equal scores go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, seen = LanguageModel(*shared.value), {}
        for batch in batches:
            found = []
            for body in batch.pop("_text"):
                if len(seen) > 300_000:
                    seen.clear()
                found.append(model.predict(body, seen))
            yield batch.assign(lang_pred=[x for x, _ in found], score=[p for _, p in found])

    rows = docs.select(*(docs[c] for c in keep), docs[text].alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInPandas(label, f"{schema}, lang_pred string, score double")
