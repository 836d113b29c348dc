"""Mixing sources of documents to target weights.

Each source gets a share of the mix by its weight, but never more than a fixed
number of its own sizes; what it can't take goes to the others. A source's
documents are then taken as often as its share holds it whole, and the rest is a Pareto
sample: documents ranked by random odds divided by the odds of their inclusion,
taken from the top until the rest is filled. Longer documents are likelier to be included, as they
teach more about long contexts; a source's chances still add up to what it has left to give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.tables import WORD, running_total
from trendspark.workspace import materialize

# Blocks of the ranking in which sizes are summed on their own.
_BLOCKS = 4096
# Further goes through the ranking for documents that fit what is left.
_FILLS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, max_times: float = 2.0) -> DataFrame:
    """The amount that each source gives to the mix.

    ``sizes`` holds one row per ``source`` with its ``source_size``. In the order of their
    names by code point, null last, sources get the weights in turn. They share
    ``share`` times all sizes; none gives more than ``max_times`` its size, and the
    excess goes to the others by weight. Adds ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(by_room), F.lit(0.0))
    # With the sources of least room filled up, the rest shares by weight; the highest such level is the final one.
    level = (share * F.sum("source_size").over(everything) - before("most")) / (F.sum("weight").over(everything) - before("weight"))
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))
        .withColumn("most", max_times * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .drop("weight", "most", "level")
    )


def pareto_rank(chance: Column, key: Column, seed: int) -> Column:
    """Random odds over the odds of inclusion, scaled to below 1; least first is a Pareto sample."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (uniform / (1 - uniform)) / (chance / (1 - chance))
    return odds / (1 + odds)


def inclusion_chance(size: Column, usual: Column, share: Column, usual_lift: Column) -> Column:
    """A document's chance: its source's ``share``, more for long documents and less for short ones.

    The lift goes from 0 for no words to 1 for very many, by half at the ``usual`` size. ``usual_lift`` is the source's mean
    over all its words, so that sizes times chances add up to ``share`` of the source. Chances lie between 0 and 1.
    """
    return share + F.least(share, 1 - share) * (size / (size + usual) - usual_lift)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, max_times: float = 2.0, seed: int = 17) -> DataFrame:
    """Say how often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``; a document's size is its number of words,
    0 for null and empty texts. Returns ``doc_id``, ``size``, ``source_size``, ``target`` (see
    ``source_targets``), ``copies`` and ``taken`` (size times copies). Choices hang on the
    doc_id and ``seed`` alone, so reruns agree and repeated rows fare alike.
    """
    sized = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg(F.nullif("size", F.lit(0))).alias("usual"))
    times = F.col("target") / F.greatest("source_size", F.lit(1))
    targets = materialize(source_targets(sizes, weights, share, max_times).withColumn("whole", F.floor(times)).withColumn("share", times - F.floor(times)))
    of = targets.withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))

    lift = F.sum(F.col("size") * F.col("size") / (F.col("size") + F.col("usual"))) / F.sum("size")
    usual = sized.filter("size > 0").join(of.select("of", "usual"), same).groupBy(F.col("of").alias("lifted")).agg(lift.alias("usual_lift"))
    sampled = of.filter("share > 0").join(usual, F.col("of").eqNullSafe(F.col("lifted")))
    sampled = sampled.select("of", "usual", "share", "usual_lift", (F.col("share") * F.col("source_size")).alias("room"))
    ranked = sized.filter("size > 0").join(sampled, same)
    chance = inclusion_chance(F.col("size"), F.col("usual"), F.col("share"), F.col("usual_lift"))
    ranked = ranked.select("doc_id", "source", "size", "room", pareto_rank(chance, F.col("doc_id"), seed).alias("rank"))
    chosen = None
    for _ in range(1 + _FILLS):
        fitting = running_total(ranked.filter("size <= room"), ["source"], F.floor(F.col("rank") * _BLOCKS), ["rank", "doc_id"], "size", "before")
        found = materialize(fitting.filter("before + size <= room").select("doc_id", "source", "size"))
        chosen = found if chosen is None else chosen.union(found)
        filled = found.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("filled"))
        ranked = ranked.join(found.select("doc_id"), "doc_id", "left_anti").join(filled, same, "left").withColumn("room", F.col("room") - F.coalesce("filled", F.lit(0))).drop("of", "filled")
    extra = chosen.select(F.col("doc_id").alias("id")).distinct()
    copies = (F.col("whole") + F.col("id").isNotNull().cast("long")).alias("copies")
    return (
        sized.join(of, same)
        .join(extra, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "size", "source_size", "target", copies)
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, all columns as given."""
    times = mix_sources(docs, **options).filter("copies > 0").groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(times, F.col("doc.doc_id") == F.col("of"))
    return rows.select("doc", F.explode(F.array_repeat("of", F.col("copies")))).select("doc.*")
