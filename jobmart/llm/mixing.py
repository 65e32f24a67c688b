"""Mixing sources to target weights by entropy balancing, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.rows import number_rows
from jobmart.session import checkpoint_dir

MAX_COPIES = 2
NEWTON_STEPS = 40
SETTLING_ROUNDS = 3
TOLERANCE = 1e-6
# Sources up to which their figures are sent to every task.
MOST_SENT = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than white space in a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Add `target` to (source, source_size): words that each source gives to the mix.

    Sources in code point order, null last, take the weights in turn and share
    `share` times all words by weight.  None gives more than twice its own words;
    the excess goes to the others by weight.  There is one row per source here.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(MAX_COPIES)
    rows = sources.withColumn("number", place).withColumn("_weight", weight)
    before = Window.orderBy(most / F.col("_weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    full_before, weight_before = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in (most, F.col("_weight")))
    rows = rows.withColumn("_goal", F.sum("source_size").over(everything) * float(share))
    # The level is what a weight of 1 gives once all sources before have given their most.
    level = (F.col("_goal") - full_before) / (F.sum("_weight").over(everything) - weight_before)
    rows = rows.withColumn("_full", most <= level * F.col("_weight") * (1 + 1e-12))
    given, open_weight = (F.sum(F.when(F.col("_full") == flag, c).otherwise(0.0)).over(everything) for flag, c in ((True, most), (False, F.col("_weight"))))
    target = F.when(F.col("_full"), most).otherwise((F.col("_goal") - given) / open_weight * F.col("_weight"))
    return rows.withColumn("target", target).drop("_weight", "_goal", "_full")


def _size_class(size: Column) -> Column:
    """Equal sizes up to 128 words, then ranges one per cent wide: a few thousand classes at most."""
    return F.when(size <= 128, size).otherwise(129 + F.floor(F.log(size / 128.0) / F.log(F.lit(1.01)))).cast("int")


def balanced_rates(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """Copies per document of each class so that every source gives its target.

    `classes` (number, class, prior, n, words) counts documents alike in source, size
    and prior rate.  Of all rates between 0 and 2 that meet the targets, those nearest
    to the priors in relative entropy are the priors with odds tilted by one factor
    exp(tilt) per source.  The tilts solve a convex dual problem by Newton steps, each
    a distributed sum over the classes.
    """
    odds = F.log(F.col("prior") / (MAX_COPIES - F.col("prior")))
    chance = 1 / (1 + F.exp(-(odds + F.col("tilt"))))
    tilts = targets.select("number", "target", F.lit(0.0).alias("tilt"), (F.col("target") >= F.col("source_size") * MAX_COPIES * (1 - 1e-9)).alias("full")).checkpoint()
    for _ in range(NEWTON_STEPS):
        given = F.sum(MAX_COPIES * chance * F.col("words"))
        slope = F.sum(MAX_COPIES * chance * (1 - chance) * F.col("words"))
        sums = classes.join(tilts.where("not full"), "number").groupBy("number").agg(given.alias("given"), slope.alias("slope"))
        step = F.greatest(F.lit(-3.0), F.least(F.lit(3.0), (F.col("target") - F.col("given")) / F.greatest("slope", F.lit(1e-9))))
        error = F.abs(F.col("given") - F.col("target")) / F.greatest("target", F.lit(1.0))
        tilts = tilts.join(sums, "number", "left").select("number", "target", F.coalesce(F.col("tilt") + step, "tilt").alias("tilt"), "full", error.alias("error")).checkpoint()
        if (tilts.agg(F.max("error")).first()[0] or 0.0) < TOLERANCE:
            break
        tilts = tilts.drop("error")
    rate = F.when(F.col("full"), float(MAX_COPIES)).otherwise(MAX_COPIES * chance)
    return classes.join(tilts, "number").select("number", "class", "prior", "n", rate.alias("rate"))


def _per_source(rows: DataFrame, sources: int) -> DataFrame:
    """`rows`, one for each source, sent to every task if that is few enough, so that a large source stays spread."""
    return F.broadcast(rows) if sources <= MOST_SENT else rows


def _settle(mixed: DataFrame, sources: int) -> DataFrame:
    """Give one document of each source a copy more or less, the one that best closes the gap to the target."""
    gaps = mixed.groupBy("number").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    left = F.abs(F.abs("gap") - F.col("size"))
    open_rows = F.when(F.col("gap") > 0, F.col("copies") < MAX_COPIES).otherwise(F.col("copies") > 0) & (left < F.abs("gap"))
    # Of documents alike in size and copies one will do, so that few rows of a source meet.
    alike = mixed.groupBy("number", "size", "copies").agg(F.min("id").alias("id"))
    chosen = alike.join(_per_source(gaps, sources), "number").where(open_rows).groupBy("number").agg(F.min_by("id", F.struct(left, "id")).alias("chosen"), F.first(F.signum("gap")).alias("step"))
    changed = F.when(F.col("id") == F.col("chosen"), F.col("copies") + F.col("step").cast("int")).otherwise(F.col("copies"))
    return mixed.join(_per_source(chosen, sources), "number", "left").withColumn("copies", changed).drop("chosen", "step")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", prior: Column | None = None
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns the id, `size` (words), `source_size`, `target` (both of its source) and
    `copies` (0, 1 or 2).  `prior`, a number of copies between 0 and 2 (1 if not
    given), makes a document likelier than others of its source; it counts in steps
    of a sixteenth.  Documents without words take no part in the sums.  Rates become
    copies by counting them up along each source, sizes in order, which misses a
    target by less than the longest document; a few single copies then close most of
    that gap.  The order within a size follows a hash of the id, so reruns agree.
    A null source is a source.
    """
    checkpoint_dir(docs.sparkSession)
    steps = F.lit(16) if prior is None else F.greatest(F.lit(1), F.least(F.lit(31), F.round(prior * 16)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), (steps / 16.0).cast("double").alias("prior")).checkpoint()
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share).checkpoint()
    count = sources.count()
    placed = rows.join(_per_source(sources, count), rows["source"].eqNullSafe(sources["source"])).select("id", "size", "prior", "number", "source_size", "target", _size_class(F.col("size")).alias("class")).checkpoint()
    classes = placed.groupBy("number", "class", "prior").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")).checkpoint()
    before = Window.partitionBy("number").orderBy("class", "prior").rowsBetween(Window.unboundedPreceding, -1)
    rates = balanced_rates(classes, sources).withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(before), F.lit(0.0))).drop("n")
    ranked = number_rows(placed, ["number", "class", "prior"], "id", rows.count()).join(rates, ["number", "class", "prior"])
    so_far = F.col("before") + F.col("position") * F.col("rate") + 0.5
    copies = F.least(F.lit(MAX_COPIES), F.floor(so_far + F.col("rate")) - F.floor(so_far)).cast("int")
    mixed = ranked.select("id", "number", "size", "source_size", "target", copies.alias("copies")).checkpoint()
    for _ in range(SETTLING_ROUNDS):
        mixed = _settle(mixed, count).checkpoint()
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies")
