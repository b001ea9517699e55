"""Mix sources to target weights by Pareto order sampling.

Every document of a source should appear ``target / source size`` times on
average. The whole part of that number is given to each document outright.
For the fraction that is left, documents are ranked by their random odds
``u / (1 - u)`` divided by their inclusion odds ``p / (1 - p)``, and the first
ones are taken until the source's words are used up. The random number comes
from a hash of the id, so reruns agree. Inclusion odds differ from document to
document: unless they are given, they grow with the logarithm of a document's
length, as fragments of a few words are worth less than whole texts.

No source is ever sorted as a whole: ranks are cut into slices, the slices'
words are summed, and only the slice in which the source runs full is ordered
document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.frames import staged

#: Rank slices per source. A source with ``n`` documents sorts about
#: ``n / SLICES`` of them.
SLICES = 4096
#: Rounds of filling: a later round offers what is still free to documents
#: small enough to fit, so one long document does not leave a source short.
FILL_ROUNDS = 4


def word_count(text: str) -> Column:
    """Number of blank-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeat: float = 3.0, cycle: int = 3) -> DataFrame:
    """The number of words that each source should contribute.

    ``sizes`` has (source, source_size), one row per source. Sources in
    code-point order, null last, weigh 1, 2, ... ``cycle`` and again; together
    they contribute as many words as they hold. No target exceeds
    ``max_repeat`` times its source's size: what a source cannot take is
    shared by weight among the others, which fixes one level ``t`` with
    ``target = min(max_repeat * size, t * weight)``. Sources are put in the
    order in which a rising level fills them, so running sums give ``t``.
    One row per source passes through the window, never a document.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighed = (sizes
               .withColumn("weight", ((F.row_number().over(in_order) - 1) % cycle + 1).cast("double"))
               .withColumn("most", F.col("source_size") * F.lit(float(max_repeat)))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return (weighed.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least("most", F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target")))


def _reached(open_docs: DataFrame) -> DataFrame:
    """How far each source gets when documents are taken in rank order while they fit.

    ``open_docs``: (source, size, rank in [0, 1), room), one row per document
    that is no longer than the room. Returns (source, upto, used): the last
    rank taken and the words used. Documents of equal rank stay together.
    """
    sliced = open_docs.withColumn("slice", F.floor(F.col("rank") * SLICES).cast("int"))
    by_source = Window.partitionBy("source").orderBy("slice")
    ends = (sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.max("rank").alias("last"),
                                                  F.first("room").alias("room"))
            .withColumn("end", F.sum("words").over(by_source)))
    whole = ends.filter("end <= room").select("source", F.col("last").alias("upto"), F.col("end").alias("used"))
    # The one slice per source in which it runs full.
    full = ends.filter("end > room and end - words < room").select(
        F.col("source").alias("at"), F.col("slice").alias("in"), (F.col("end") - F.col("words")).alias("before"))
    in_order = Window.partitionBy("source").orderBy("rank")
    part = (sliced.join(full, F.col("source").eqNullSafe(F.col("at")) & (F.col("slice") == F.col("in")))
            .withColumn("used", F.col("before") + F.sum("size").over(in_order)).filter("used <= room")
            .select("source", F.col("rank").alias("upto"), "used"))
    return whole.unionByName(part).groupBy("source").agg(F.max("upto").alias("upto"), F.max("used").alias("used"))


def _rank(row_key: Column, mean_copies: Column, prefer: Column) -> Column:
    """Random odds over inclusion odds, mapped to [0, 1)."""
    fraction = F.least(F.greatest(mean_copies - F.floor(mean_copies), F.lit(1e-9)), F.lit(1 - 1e-9))
    uniform = (F.shiftrightunsigned(F.xxhash64(row_key), 11) + 0.5) / float(2**53)
    ratio = uniform / (1 - uniform) / (fraction / (1 - fraction) * prefer)
    return ratio / (1 + ratio)


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             max_repeat: float = 3.0, weight_cycle: int = 3, seed: int = 7,
             preference_col: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``row`` (the input columns), ``size``
    (words), ``source_size``, ``target`` (words wanted from its source) and
    ``copies``; it contributes ``copies * size`` words. ``preference_col``
    holds positive factors on a document's inclusion odds; null or non-positive
    ones count as 1. Without it the factor is ``ln(1 + size)``.

    Null or empty texts have size 0 and no copies. A null source is a source
    of its own; a null id is an id like any other. Rows equal in id, text and
    source share one fate.

    What is decided about a source fits into one row: up to which rank, and up
    to which size, documents are taken. Each document then reads its copies
    off that row, so texts are never shuffled.
    """
    size = word_count(text_col)
    prefer = F.log1p(F.greatest(size, F.lit(1))) if preference_col is None else F.when(
        F.col(preference_col) > 0, F.col(preference_col).cast("double")).otherwise(1.0)
    marked = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        F.col(source_col).cast("string").alias("source"), size.alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col), F.col(source_col)).alias("row_key"),
        prefer.alias("prefer"))
    slim = staged(marked.drop("row"), "mix-sizes")
    rules = staged(source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")),
                                  max_repeat, weight_cycle)
                   .withColumn("mean_copies", F.col("target") / F.greatest("source_size", F.lit(1)))
                   .withColumn("room", F.col("target") - F.floor("mean_copies") * F.col("source_size"))
                   .withColumn("limits", F.array().cast("array<struct<room: double, upto: double>>")), "mix-rules")

    def placed(rows: DataFrame) -> DataFrame:
        of_source = rules.withColumnRenamed("source", "of")
        joined = rows.join(of_source, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        ranked = joined.withColumn("rank", _rank(F.col("row_key"), F.col("mean_copies"), F.col("prefer")))
        return ranked.withColumn("taken", F.exists("limits", lambda x: (F.col("size") <= x["room"]) & (
            F.col("rank") <= x["upto"])))

    for _ in range(FILL_ROUNDS):
        fitting = placed(slim).filter(f"size > 0 and size <= room and not taken and mean_copies < {float(max_repeat)}")
        now = _reached(fitting.select("source", "size", "rank", "room")).withColumnRenamed("source", "of")
        rules = staged(rules.join(now, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "mean_copies",
            (F.col("room") - F.coalesce("used", F.lit(0))).alias("room"),
            F.when(F.col("upto").isNotNull(), F.array_append("limits", F.struct("room", "upto"))).otherwise(
                F.col("limits")).alias("limits")), "mix-rules")
    copies = F.floor("mean_copies").cast("int") + F.col("taken").cast("int")
    return placed(marked).select("row", "size", "source_size", "target",
                                 F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as ``plan_mix`` says, with all its columns."""
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return plan_mix(docs, **options).select("row", repeated).select("row.*")
