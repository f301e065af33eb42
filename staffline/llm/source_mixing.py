"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the corpus over the
share it has now.  A document is then repeated as often as a Poisson draw with
that mean says; the draw inverts the distribution at a hash of the document, so
that a retried task or a second run repeats the same documents.  The copies are
spread over all partitions in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.frames import store, unused

SEED = 20240101
#: Exponent that flattens source sizes into target weights; 1 keeps them, 0 makes all sources equal.
FLATTEN = 0.7
#: Rate tables up to so many sources are broadcast, larger ones are joined by shuffle.
BROADCAST_SOURCES = 100_000
#: Largest mean of a single draw; larger rates are sums of several.
LARGEST_MEAN = 16.0


def source_sizes(documents: DataFrame, source: str = "source", size: Column | None = None) -> DataFrame:
    """``(source, size)``: how much each source holds, in documents unless ``size`` says otherwise."""
    amount = F.lit(1) if size is None else F.coalesce(size, F.lit(0))
    return documents.groupBy(F.col(f"`{source}`").alias("source")).agg(F.sum(amount).cast("double").alias("size"))


def flattened(sizes: DataFrame, exponent: float = FLATTEN) -> DataFrame:
    """Target weights ``(source, weight)`` that lift small sources: size to the power ``exponent``."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, targets: DataFrame, total: float = 1.0) -> DataFrame:
    """``(source, rate)``: mean copies that give the target weights at ``total`` times the corpus size.

    Weights need not sum to one.  A source without a target, or with a null or
    negative weight, has rate 0; an empty source has none.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    known = targets.select(F.col("source").alias("named"), weight.alias("weight"))
    joined = store(sizes.where("size > 0").join(known, F.col("source").eqNullSafe(F.col("named")), "left")
                   .select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "mix_targets")
    sums = joined.agg(F.sum("size"), F.sum("weight")).first()
    if not sums[1]:
        return joined.select("source", F.lit(0.0).alias("rate"))
    return joined.select("source", (F.lit(total * sums[0] / sums[1]) * F.col("weight") / F.col("size")).alias("rate"))


def _distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2 ... up to where doubles no longer change."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 16).cast("int")

    def step(state: Column, k: Column) -> Column:
        chance = state["chance"] * mean / k
        below = state["below"] + chance
        return F.struct(chance.alias("chance"), below.alias("below"), F.array_append(state["all"], below).alias("all"))

    none = F.exp(-mean)
    return F.aggregate(F.sequence(F.lit(1), last), F.struct(none.alias("chance"), none.alias("below"),
                                                            F.array(none).alias("all")), step)["all"]


def mix(documents: DataFrame, rates: DataFrame, source: str = "source", identity: tuple[str, ...] = ("doc_id", "text"),
        copy: str = "copy", seed: int = SEED) -> DataFrame:
    """Every document as often as its draw says, numbered from 1 in ``copy``, in random order.

    Draws depend on the seed and the ``identity`` columns only: repeated rows
    are repeated alike, nulls count as values.  Sources without a rate are left
    out.  An existing column called ``copy`` is replaced.
    """
    named, cdf, parts, times, place = (unused(documents, c) for c in ("rate_of", "cdf", "parts", "times", "place"))
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    table = store(rates.where("rate > 0").withColumn("parts", draws)
                  .select(F.col("source").alias(named), F.col("parts").alias(parts),
                          _distribution(F.col("rate") / F.col("parts")).alias(cdf)), "mix_rates")
    small = table.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    known = documents.join(F.broadcast(table) if small else table, F.col(f"`{source}`").eqNullSafe(F.col(named)))

    keys = [F.col(f"`{c}`") for c in identity]

    def uniform(i: Column) -> Column:
        return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), i, *keys), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)

    def one(i: Column) -> Column:
        return F.aggregate(cdf, F.struct(uniform(i).alias("u"), F.lit(0).alias("k")),
                           lambda state, p: F.struct(state["u"].alias("u"),
                                                     (state["k"] + (state["u"] > p).cast("int")).alias("k")))["k"]

    count = F.aggregate(F.sequence(F.lit(1), F.col(parts)), F.lit(0), lambda sum_, i: sum_ + one(i))
    copies = (known.withColumn(times, count).where(F.col(times) > 0)
              .select(*[f"`{c}`" for c in documents.columns if c != copy],
                      F.explode(F.sequence(F.lit(1), F.col(times))).alias(copy)))
    spread = copies.withColumn(place, F.xxhash64(F.lit(seed + 1), F.col(copy), *keys))
    return spread.repartition(F.col(place)).sortWithinPartitions(place).drop(place)


def mixed_corpus(documents: DataFrame) -> DataFrame:
    """The corpus with its small sources lifted, at its present size."""
    sizes = store(source_sizes(documents), "mix_sizes")
    return mix(documents, repetition_rates(sizes, flattened(sizes)))
