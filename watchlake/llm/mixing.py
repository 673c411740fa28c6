"""Mixing sources to target weights with Pareto order sampling.

Every source has a target in words. A document first gets the whole copies that its
expected number of copies holds; what is left of that number is its inclusion probability
for one more. Documents are then ranked by random odds divided by inclusion odds, and taken
in that order; those that exceed what is still missing of the source's target are passed over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from watchlake.functions.ranking import with_global_rank
from watchlake.session import stage
from watchlake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
#: Sources in code point order weigh 1, 2, 3, 1, 2, 3, ...
WEIGHTS = 3
SEED = 17
#: Ranks are first summed in so many classes, so that only one class needs an exact order.
RANK_CLASSES = 4096
#: Documents that are tried one by one at a time, on average, where only some still fit.
TRIED = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The targets share the sum of all sizes by weight; what a source would get beyond
    ``max_copies`` times its own size goes to the others, again by weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_global_rank(sizes, [F.col("source").asc_nulls_last()], "place")
    weighed = stage(ranked.withColumn("weight", (F.col("place") - 1) % WEIGHTS + 1), "sources")
    most = F.col("source_size") * max_copies
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        full = F.col("weight") * level >= most
        taken, weight = weighed.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        level, before = (total - (taken or 0)) / weight if weight else level, level
    return weighed.select("source", "source_size",
                          F.least(F.col("weight") * F.lit(level), most.cast("double")).alias("target"))


def _random(*columns: str) -> Column:
    """A number in (0, 1) that depends on the columns' values only."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(SEED)), 12) + 0.5) / 2.0 ** 52


def _gaps(chosen: DataFrame) -> DataFrame:
    """(g, gap): the words that each source still misses."""
    missing = F.max("room") - F.sum(F.col("size") * F.col("extra"))
    return stage(chosen.groupBy("of").agg(missing).toDF("g", "gap"), "gaps")


def _take(chosen: DataFrame, rows: DataFrame) -> DataFrame:
    """``chosen`` with one more copy of the documents whose ``row`` is in ``rows``."""
    extra = F.greatest("extra", F.col("r").isNotNull().cast("int"))
    return stage(chosen.join(rows.toDF("r"), F.col("row") == F.col("r"), "left").withColumn("extra", extra).drop("r"), "chosen")


def _take_fitting(chosen: DataFrame) -> DataFrame:
    """Go on in order after the first document that exceeds what is missing: take each one that
    fits, pass over the others, until none fits.

    Sums over classes of ranks show how far all documents fit. Only in the class where that ends
    are they tried one by one; then the next pass begins with what still fits after it. What is
    known of each source is staged, so that its small size shows and no join moves a source's
    documents into one task.
    """
    rest = (chosen.where("extra = 0 AND size > 0").join(_gaps(chosen), F.col("of").eqNullSafe(F.col("g")))
            .where("size <= gap").select("of", "place", "id", "size", "row", "gap"))
    taken = []
    while True:
        spans = stage(rest.groupBy("of").agg(F.min("place"), F.max("place"), F.count("*")).toDF("s", "low", "high", "docs"), "spans")
        if spans.isEmpty():
            break
        classes = F.least(F.ceil(F.col("docs") / TRIED), F.lit(RANK_CLASSES))
        part = F.try_divide(F.col("place") - F.col("low"), F.col("high") - F.col("low")) * classes
        rest = stage(rest.join(spans, F.col("of").eqNullSafe(F.col("s")))
                     .withColumn("class", F.coalesce(F.floor(F.least(part, classes - 1)), F.lit(0)))
                     .drop("s", "low", "high", "docs"), "rest")
        upto = F.sum("words").over(W.partitionBy("of").orderBy("class"))
        edges = (rest.groupBy("of", "gap", "class").agg(F.sum("size").alias("words")).withColumn("upto", upto).where("upto > gap")
                 .groupBy("of").agg(F.min(F.struct("class", (F.col("gap") - F.col("upto") + F.col("words")).alias("left"))).alias("edge"))
                 .select(F.col("of").alias("e"), F.col("edge.class").alias("last"), "edge.left"))
        edges = stage(edges, "edges")
        tried = F.aggregate(
            F.sort_array(F.collect_list(F.struct("place", "id", "row", "size"))),
            F.struct(F.max("left").alias("left"), F.array().cast("array<bigint>").alias("rows")),
            lambda so_far, doc: F.when(doc["size"] <= so_far["left"], F.struct(
                (so_far["left"] - doc["size"]).alias("left"), F.array_append(so_far["rows"], doc["row"]).alias("rows"))).otherwise(so_far))
        ends = stage(rest.join(edges, F.col("of").eqNullSafe(F.col("e")) & (F.col("class") == F.col("last")))
                     .groupBy("of", "last").agg(tried.alias("tried")).select(F.col("of").alias("e"), "last", "tried.*"), "ends")
        rest = rest.join(ends, F.col("of").eqNullSafe(F.col("e")), "left")
        taken += [rest.where("last IS NULL OR class < last").select("row"), ends.select(F.explode("rows"))]
        rest = rest.where("class > last AND size <= left").select("of", "place", "id", "size", "row", F.col("left").alias("gap"))
    return _take(chosen, reduce(DataFrame.union, taken)) if taken else chosen


def _take_nearest(chosen: DataFrame) -> DataFrame:
    """Take one more document of each source if that leaves it nearer to its target: the one whose
    size is nearest to what is missing."""
    miss = F.abs(F.col("size") - F.col("gap"))
    return _take(chosen, chosen.where("extra = 0 AND size > 0").join(_gaps(chosen), F.col("of").eqNullSafe(F.col("g")))
                 .where("size < 2 * gap").groupBy("of").agg(F.min_by("row", F.struct(miss, "place", "id", "row")).alias("r")).select("r"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        max_copies: int = MAX_COPIES, preference: str | None = None) -> DataFrame:
    """(key, source, size, source_size, target, copies) for every row of ``docs``.

    ``size`` counts words, ``copies`` says how often the mix takes the document, 0 to
    ``max_copies`` times. ``preference`` may name a positive column by which documents of a
    source are to be taken more or less often; without it, all are alike. Copies differ from
    their expected number by less than one; within that, no further document would bring a
    source nearer to its target. NULL texts have size 0, a NULL source is a source of its own,
    and the same input gives the same mix. Empty tables stay empty.
    """
    liking = F.col(preference).cast("double") if preference else F.lit(1.0)
    sized = stage(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size"), liking.alias("liking")), "sizes")
    targets = source_targets(sized, max_copies).join(
        sized.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("size") * F.col("liking")).alias("liked")),
        F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = stage(targets.withColumnRenamed("source", "of"), "targets")

    expected = F.least(F.col("target") * F.col("liking") / F.col("liked"), F.lit(float(max_copies)))
    left = F.col("expected") - F.col("whole")
    random = _random("id", "source", "size")
    odds = random / (1 - random) * (1 - left) / left
    ranked = (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("expected", F.when(F.col("liked") > 0, expected).otherwise(0.0))
              .withColumn("whole", F.floor("expected"))
              .withColumn("place", F.when(left > 0, odds / (1 + odds)).otherwise(1 + random))
              .withColumn("class", F.floor(F.col("place") * RANK_CLASSES)))
    # numbers tell repeated rows apart
    ranked = stage(ranked.drop("expected", "liking", "liked").withColumn("row", F.monotonically_increasing_id()), "ranked")

    # what whole copies leave of the target, and the class of ranks in which it is used up
    whole = ranked.groupBy("of").agg(F.sum(F.col("size") * F.col("whole")).alias("given"))
    classes = ranked.where(F.col("whole") < max_copies).groupBy("of", "target", "class").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(W.partitionBy("of").orderBy("class"))
    cuts = (classes.withColumn("upto", running).join(whole.withColumnRenamed("of", "o"), F.col("of").eqNullSafe(F.col("o")))
            .withColumn("room", F.col("target") - F.col("given")).where("upto > room")
            .groupBy("of").agg(F.min(F.struct("class", (F.col("upto") - F.col("words")).alias("words"), "room")).alias("cut")))
    cuts = stage(cuts.select(F.col("of").alias("o"), "cut.*").withColumnRenamed("class", "last"), "cuts")
    open_ = (ranked.where(F.col("whole") < max_copies)
             .join(cuts, F.col("of").eqNullSafe(F.col("o")), "left"))
    early = open_.where("last IS NULL OR class < last").withColumn("extra", F.lit(1))
    order = W.partitionBy("of").orderBy("place", "id", "row")
    edge = open_.where("class = last").withColumn(
        "extra", (F.col("words") + F.sum("size").over(order) <= F.col("room")).cast("int"))
    late = open_.where("class > last").withColumn("extra", F.lit(0))
    chosen = stage(early.unionByName(edge).unionByName(late).drop("o", "last", "words", "class"), "chosen")
    chosen = _take_nearest(_take_fitting(chosen))
    added = chosen.select("id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))
    full = ranked.where(F.col("whole") >= max_copies).select("id", "source", "size", "source_size", "target",
                                                             F.col("whole").alias("copies"))
    return added.unionByName(full).select(F.col("id").alias(key), F.col("source").alias(source), "size",
                                          "source_size", "target", F.col("copies").cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of each row of ``documents``, in words."""
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
