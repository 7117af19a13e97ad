"""Mix the sources of a corpus to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the output over its share of the input. A document
is repeated as often as a Poisson variable with that mean says; the variable is the inverse of the
distribution function at a uniform number hashed from the document's id and a seed, so that a retried task
or a second run draws the same counts. The copies are then dealt out at random over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.session import cut_lineage


def uniform(*columns: Column) -> Column:
    """A number in (0, 1) that depends only on the columns' values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") + 0.5) / float(1 << 53)


def poisson(rate: Column, seed: int, *keys: Column) -> Column:
    """A Poisson count with mean ``rate`` for each row, fixed by the keys and the seed.

    It is the smallest k whose distribution function exceeds u, found by adding up e^-m m^k / k!. Rates above
    16 are drawn as a sum of equal parts, each with its own u, so that e^-m stays exact.
    """
    parts = F.greatest(F.lit(1), F.ceil(rate / 16)).cast("int")

    def draw(total: Column, part: Column) -> Column:
        mean, u = rate / parts, uniform(F.lit(seed), part, *keys)
        steps = F.sequence(F.lit(0), (F.ceil(mean) + 12 * F.sqrt(F.ceil(mean)) + 12).cast("int"))
        first = F.exp(-mean)
        start = F.struct(F.lit(0).alias("k"), first.alias("p"), first.alias("f"), u.alias("u"))

        def step(s: Column, _: Column) -> Column:
            p = s["p"] * mean / (s["k"] + 1)
            return F.when(s["f"] > s["u"], s).otherwise(
                F.struct((s["k"] + 1).alias("k"), p.alias("p"), (s["f"] + p).alias("f"), s["u"].alias("u")))

        return total + F.aggregate(steps, start, step, lambda s: s["k"])

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), draw)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                     size: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """One row per source: its characters and ``rate``, the mean number of copies of its documents.

    With ``weights`` the output holds the sources in these proportions and drops others. Without them a
    source's weight is its characters to the power ``temperature``, which lifts small sources. The expected
    output is ``size`` times the input. Rows without a source form a source of their own.
    """
    chars = F.sum(F.length(F.coalesce(docs[text], F.lit(""))) + 1).cast("double")
    sizes = docs.groupBy(docs[source].alias("source")).agg(chars.alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(float(temperature)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        sizes = sizes.join(given, sizes["source"].eqNullSafe(given["source"]), "left").select(sizes["*"], "weight")
        weight = F.coalesce("weight", F.lit(0.0))
    # Saved first: the planner then knows the size of these few rows and need not shuffle the corpus for them.
    sizes = cut_lineage(sizes.withColumn("weight", weight))
    total = sizes.agg(F.sum("chars").alias("c"), F.sum("weight").alias("w")).first()
    rate = F.lit(size * (total["c"] or 0.0)) * F.col("weight") / F.lit(total["w"] or 1.0) / F.col("chars")
    return sizes.withColumn("rate", rate)


def mix(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, size: float = 1.0,
        seed: int = 17, doc_id: str = "doc_id", source: str = "source", text: str = "text",
        place: str | None = None) -> DataFrame:
    """Rows of ``docs``, each repeated by its source's rate and shuffled; the columns stay as they are.

    ``place`` names a further column that holds each row's place in the random order, for steps that sort again.
    Repeated rows with one id are drawn alike. Null ids are drawn by their text. Empty tables stay empty.
    """
    rates = repetition_rates(docs, weights, temperature, size, source, text)
    rates = rates.select(F.col("source").alias("rate_source"), "rate")
    key = (F.coalesce(docs[doc_id].cast("string"), docs[text]), docs[source])
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.xxhash64(*key).alias("draw"),
                       docs[source].alias("row_source"))
    copies = (
        rows.join(rates, F.col("row_source").eqNullSafe(F.col("rate_source")))
        .select("doc", "draw", F.posexplode(F.array_repeat(F.lit(0), poisson(F.col("rate"), seed, F.col("draw"))))
                .alias("copy", "none"))
        .withColumn("place", F.xxhash64(F.lit(seed), "copy", "draw"))
    )
    return copies.repartition("place").sortWithinPartitions("place").select(
        "doc.*", *([F.col("place").alias(place)] if place else []))
