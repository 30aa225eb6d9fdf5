"""Mixing the sources of a corpus to target weights.

The words to take are shared among the sources by weight.  No source may be
repeated more than ``max_epochs`` times: where a share exceeds that, the source
is clamped and the excess is shared among the others by weight, until no share
exceeds its limit.  Each document is then taken a whole number of times, and
the fractional rest of an epoch goes to documents chosen in a seeded order.
Everything is DataFrame aggregation, windows over small groups and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import read_corpus_table, stored

#: Ranges of the seeded order in which a source's words are summed; documents
#: are put in order one by one only within the range where the sum is reached.
RANGE_BITS = 10


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than ASCII white space; 0 without text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Adds each source's target size, found by capped water-filling.

    ``sizes`` has one row per source, with ``source`` and ``source_size``.
    Sources take the weights in turn, by code point with a missing source last.
    All targets add up to ``share`` times all sizes, unless every source stands
    at its limit of ``max_epochs`` times its size.

    A source reaches its limit when the level (words per unit of weight) comes
    to limit / weight.  In that order the clamped sources come first, and the
    first one that the remaining words no longer fill sets the level.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_limit = Window.orderBy("full_at", "turn")
    clamped = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    others = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") % len(weights))
    wanted = F.sum("source_size").over(everything) * share
    return (
        sizes
        .withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", (wanted - F.coalesce(F.sum("limit").over(clamped), F.lit(0.0)))
                    / F.sum("weight").over(others))
        .withColumn("level", F.min_by(
            "level", F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "turn")))
            .over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("weight") * F.col("level")),
                                         F.col("limit")))
        .select(*sizes.columns, "target"))


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["for_source"])


def mixing_plan(sized: DataFrame, **weighting) -> DataFrame:
    """How often to take each source's documents: one row per source.

    ``sized`` has ``source``, ``size`` and ``place`` (see ``with_place``).
    Every document is taken ``epochs`` times.  One more time go those placed
    before ``cut``, which is where their words reach the rest of the target, and
    the one placed at ``filler``, whose size comes closest to what then lacks.
    """
    sized = sized.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), **weighting)
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "for_source"))

    running = Window.partitionBy("source").orderBy("range")
    through = F.sum("range_size").over(running)
    reached = (ranges.withColumn("through", through)
               .join(targets, _same_source(ranges, targets))
               .filter(F.col("through") > F.col("rest"))
               .groupBy("for_source")
               .agg(F.min_by(F.struct("range", (F.col("through") - F.col("range_size"))
                                      .alias("before"), "rest"), "range").alias("at"))
               .select("for_source", F.col("at.range").alias("cut_range"), "at.before", "at.rest"))
    in_range = Window.partitionBy("for_source").orderBy("place")
    cuts = (sized.join(reached, _same_source(sized, reached)
                       & (sized["range"] == reached["cut_range"]))
            .withColumn("through", F.col("before") + F.sum("size").over(in_range))
            .withColumn("over", F.col("through") > F.col("rest"))
            .groupBy("for_source")
            .agg(F.min(F.when(F.col("over"), F.col("place"))).alias("cut"),
                 F.min(F.col("rest") - F.when(F.col("over"), F.col("before"))
                       .otherwise(F.col("through"))).alias("lacking")))
    off = F.abs(F.col("size") - F.col("lacking"))
    fillers = (sized.join(cuts, _same_source(sized, cuts))
               .filter((F.col("place") >= F.col("cut")) & (off < F.col("lacking")))
               .groupBy(F.col("for_source").alias("fill_source"))
            .agg(F.min_by("place", F.struct(off, "place")).alias("filler")))
    cuts = cuts.select(F.col("for_source").alias("cut_source"), "cut")
    return (targets
            .join(cuts, F.col("for_source").eqNullSafe(F.col("cut_source")), "left")
            .join(fillers, F.col("for_source").eqNullSafe(F.col("fill_source")), "left")
            .select("for_source", "source_size", "target", "epochs", "cut", "filler"))


def with_place(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Adds ``size``, the words of the text, and ``place``, a seeded order of the ids."""
    return (documents.withColumn("size", word_count(F.col("text")))
            .withColumn("place", F.xxhash64(F.lit(seed), F.col("doc_id"))))


def take_by_plan(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``times``, how often each document is taken, and its source's sizes."""
    once_more = ((F.col("place") < F.col("cut")) | (F.col("place") == F.col("filler")))
    return (placed.join(plan, _same_source(placed, plan))
            .withColumn("times", F.col("epochs") + F.coalesce(once_more, F.lit(False)).cast("long")))


def mix_sources(documents: DataFrame, seed: int = 0, **weighting) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it.

    Columns stay as they are.  A missing text counts no words; documents
    without words follow the epochs of their source.  Rows that repeat an id
    within a source are taken alike.  Reruns give the same rows.
    """
    names = documents.columns
    kept = documents.select("doc_id", "source", "text", F.struct(*names).alias("row"))
    plan = stored(mixing_plan(with_place(kept, seed).select("source", "size", "place"),
                              **weighting), "mixing-plan")
    taken = take_by_plan(with_place(kept, seed), plan).filter("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def mix_report(documents: DataFrame, seed: int = 0, **weighting) -> DataFrame:
    """For each document its size, its source's size and target, and the words taken.

    One row per input row; an empty table gives an empty result.
    """
    placed = stored(with_place(documents.select("doc_id", "source", "text"), seed)
                    .select("doc_id", "source", "size", "place"), "document-sizes")
    plan = stored(mixing_plan(placed, **weighting), "mixing-plan")
    return take_by_plan(placed, plan).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to 150% of their words, sources weighing 5, 2, 1 in turn."""
    return mix_report(read_corpus_table(spark, data_dir, "documents"))
