"""Mixing sources to target weights by repeating and leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitflow.llm.tables import free_name, saved, small_side

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: The weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
SEEDS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One row for each source: ``source``, ``source_size`` and ``target``.

    sizes: ``source`` and ``size`` for each document. All sources together get ``share`` times all
    sizes, split by weight; a source gets at most ``most`` times its size, and what it can't take
    goes to the others by weight. Then target = min(most * size, level * weight) for one level:
    with the sources in the order in which they fill up, it is the largest of the levels at
    which the remaining budget meets the remaining weights. The windows run over one row for
    each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.row_number().over(by_name) - 1) % len(weights) + 1,
    )
    budget = F.sum("source_size").over(every) * share
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        totals.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.expr("least(cap, level * weight)").alias("target"))
    )


def _drawn(seed: int | Column) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 52)) / float(1 << 52)


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the words of the text (null: 0), written once."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return saved(docs.select("doc_id", "source", words.alias("size")), "document-sizes")


def source_rates(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``rate`` and ``seed`` for each source.

    A source's rate is its target over its size (0 for a source without words): how often the
    mix takes each of its documents on average. Of SEEDS draws, a source uses the one
    whose words come nearest its target, so that sources of few or very uneven documents are near
    it too. A null source is a source, the last in order.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = saved(source_targets(sizes, weights, share, most).withColumn("rate", rate), "targets")
    rated = sizes.join(
        small_side(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))
    )
    fraction = F.col("rate") - F.floor("rate")
    drawn = [F.when(_drawn(k) < fraction, F.col("size")).otherwise(0) for k in range(SEEDS)]
    sums = rated.groupBy("source").agg(
        *(F.first(name).alias(name) for name in ("source_size", "target", "rate")),
        *(F.sum(size).alias(f"drawn{k}") for k, size in enumerate(drawn)),
    )
    sure = F.floor("rate") * F.col("source_size")
    misses = [
        F.struct(F.abs(sure + F.col(f"drawn{k}") - F.col("target")).alias("miss"), F.lit(k).alias("k"))
        for k in range(SEEDS)
    ]
    seed = F.least(*misses).getField("k").alias("seed")
    return saved(sums.select("source", "source_size", "target", "rate", seed), "source-rates")


def with_copies(docs: DataFrame, rates: DataFrame, into: str = "mix") -> DataFrame:
    """``docs`` and a new column ``into``: source_size, target and copies, how often to take the row.

    A document is taken floor(rate) times, and once more if a hash of its doc_id and its source's
    seed falls under the fraction. Equal inputs give equal mixes.
    """
    rate = F.col(f"{into}.rate")
    copies = F.floor(rate) + F.when(
        _drawn(F.col(f"{into}.seed")) < rate - F.floor(rate), 1
    ).otherwise(0)
    rated = docs.join(
        small_side(rates.select(F.struct(*rates.columns).alias(into))),
        F.col("source").eqNullSafe(F.col(f"{into}.source")),
    )
    mix = F.struct(f"{into}.source_size", f"{into}.target", copies.alias("copies"))
    return rated.withColumn(into, mix)


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns unchanged.

    docs: doc_id, text and source, and any other columns. Rows with one doc_id are drawn alike.
    options: weights, share and most, as in :func:`source_rates`.
    """
    mix = free_name(docs, "mix")
    taken = with_copies(docs, source_rates(document_sizes(docs), **options), mix)
    again = F.explode(F.expr(f"sequence(1, int({mix}.copies))"))
    return taken.where(f"{mix}.copies > 0").withColumn(mix, again).drop(mix)
