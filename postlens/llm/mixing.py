"""Mixing of sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.runtime import materialize
from postlens.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
SEED = 7

# Steps in which a source's ranks are first summed. One task then orders one
# step of a source's documents, or as many as hold this many documents that may
# fit, as numbers only.
STEPS = 4096
BLOCK = 4096

PASSES = "array<struct<most: double, rank: double, place: bigint>>"


def word_count(text: Column | str) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn. They
    divide ``share`` times all words by weight. A target stops at ``most``
    times its source's size, and the others divide the excess. With sources in
    order of size over weight, those that stop come first, so running sums over
    one row per source give the level at which the rest are filled.
    """
    in_turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int"))
    ordered = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = (
        sources.withColumn("weight", in_turn)
        .withColumn("full", F.col("source_size") * F.lit(float(most)))
        .withColumn("before", F.coalesce(F.sum("full").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("ahead", F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(share) - F.col("before")) / F.col("ahead"))
        .withColumn("level", F.min(F.when(F.col("full") / F.col("weight") >= F.col("level"), F.struct(F.col("full") / F.col("weight"), "level"))).over(everything)["level"])
    )
    return filled.select("source", "source_size", F.coalesce(F.least("full", F.col("level") * F.col("weight")), "full").alias("target"))


def _measured(docs: DataFrame, preference: str | None) -> DataFrame:
    """Every row as ``doc``, with its source, size, preference and a fixed random number.

    Rows of one id and size differ only in ``place``, which settles their order.
    """
    size = word_count("text")
    chance = (F.pmod(F.xxhash64("doc_id", size, F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    liking = F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0)) if preference else F.lit(1.0)
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col("source"), size.alias("size"), liking.alias("liking"), chance.alias("chance"), F.monotonically_increasing_id().alias("place"))


def _ranked(rows: DataFrame, plan: DataFrame, most: int) -> DataFrame:
    """Add the certain copies of each document and its Pareto rank, from 0 to 1.

    A document's expected copies follow its source's target and its preference.
    Their whole part is certain; the rest is the chance p of one more. The rank
    is odds(random) / odds(p), kept below 1 as q / (1 + q).
    """
    joined = rows.join(plan, rows["source"].eqNullSafe(plan["of"])).drop("of")
    expected = F.least(F.col("rate") * F.col("liking"), F.lit(float(most)))
    chance = F.col("chance")
    return (
        joined.withColumn("whole", F.floor(expected))
        .withColumn("more", expected - F.col("whole"))
        .withColumn("rank", F.when(F.col("more") > 0, chance * (1 - F.col("more")) / (chance * (1 - F.col("more")) + (1 - chance) * F.col("more"))))
    )


def _go_on(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Take further documents in order of rank, and pass over those larger than the words left.

    ``state`` has for each source (``at``) the words left, the next step to look
    at, and ``passes``: a document is taken if one of them ends after it and
    allows its size. Steps that fit as a whole are taken by their sums. From the
    first that doesn't, a block of documents is gone through one by one.
    """
    step = F.floor(F.col("rank") * STEPS)
    order = Window.partitionBy("at").orderBy("step")
    open_still = ranked.join(state.drop("passes"), F.col("source").eqNullSafe(F.col("at"))).where((F.col("size") > 0) & (F.col("size") <= F.col("left")) & (step >= F.col("next")))
    steps = open_still.groupBy("at", step.alias("step")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"), F.first("left").alias("left"))
    summed = steps.withColumn("before", F.sum("words").over(order) - F.col("words")).withColumn("beyond", F.col("before") + F.col("words") > F.col("left"))
    counted = summed.withColumn("seen", F.sum(F.when(F.col("beyond"), F.col("docs")).otherwise(0)).over(order) - F.col("docs"))
    spans = counted.groupBy(F.col("at").alias("of_source")).agg(
        F.min(F.when(F.col("beyond"), F.col("step"))).alias("start"),
        F.max(F.when(F.col("beyond") & (F.col("seen") < BLOCK), F.col("step"))).alias("through"),
        F.sum(F.when(~F.col("beyond"), F.col("words")).otherwise(0)).alias("whole_steps"),
    )
    spans = materialize(
        state.join(spans, F.col("at").eqNullSafe(F.col("of_source")), "left").select(
            "at",
            "left",
            "passes",
            (F.col("left") - F.coalesce("whole_steps", F.lit(0))).alias("room"),
            F.coalesce("start", F.lit(STEPS + 1)).alias("start"),
            (F.coalesce("through", F.lit(STEPS)) + 1).alias("end"),
        ),
        "mix-spans",
    )
    block = (
        ranked.join(spans.select("at", "room", "start", "end"), F.col("source").eqNullSafe(F.col("at")))
        .where((F.col("size") > 0) & (F.col("size") <= F.col("room")) & (step >= F.col("start")) & (step < F.col("end")))
        .groupBy(F.col("at").alias("of_source"))
        .agg(F.sort_array(F.collect_list(F.struct("rank", "place", "size"))).alias("block"))
    )

    def state_of(left: Column, most: Column, passes: Column) -> Column:
        return F.struct(left.alias("left"), most.alias("most"), passes.cast(PASSES).alias("passes"))

    def take(so_far: Column, doc: Column) -> Column:
        ended = F.array(_pass(so_far["most"], doc["rank"], doc["place"]))
        return (
            F.when(doc["size"] <= so_far["left"], state_of(so_far["left"] - doc["size"], so_far["most"], so_far["passes"]))
            .when(doc["size"] <= so_far["most"], state_of(so_far["left"], so_far["left"], F.concat(so_far["passes"], ended)))
            .otherwise(so_far)
        )

    def before_step(most: Column, number: str) -> Column:
        return F.array(_pass(most, F.col(number) / STEPS, F.lit(-1)))

    first = state_of(F.col("room"), F.col("room"), F.concat("passes", before_step(F.col("left"), "start")))
    gone = spans.join(block, F.col("at").eqNullSafe(F.col("of_source")), "left").withColumn("gone", F.coalesce(F.aggregate("block", first, take), first))
    return gone.select("at", F.col("gone.left").alias("left"), F.col("end").alias("next"), F.concat("gone.passes", before_step(F.col("gone.most"), "end")).cast(PASSES).alias("passes"))


def _pass(most: Column, rank: Column, place: Column) -> Column:
    return F.struct(most.cast("double").alias("most"), rank.cast("double").alias("rank"), place.cast("long").alias("place"))


def _passes_with_it() -> Column:
    """For each pass, whether it takes a document, or an earlier one did and it still fits."""
    return F.transform("passes", lambda p: (F.col("size") <= p["most"]) & (F.struct("rank", "place") < F.struct(p["rank"], p["place"])))


def _cuts(rows: DataFrame, plan: DataFrame, most: int) -> DataFrame:
    """For each source, the passes in which documents get one more copy, and a last document.

    Smaller and smaller documents fill the words left, and few are small enough
    to fill the last of them. So the end may be taken back to where some pass
    began, if one other document fills the words left there better.
    """
    ranked = _ranked(rows, plan, most)
    left = F.first("target") - F.sum(F.col("whole") * F.col("size"))
    state = ranked.groupBy(F.col("source").alias("at")).agg(left.alias("left")).select("at", "left", F.lit(0).cast("long").alias("next"), F.array().cast(PASSES).alias("passes"))
    ranked, state = ranked.where("rank is not null"), materialize(state, "mix-left")
    while not state.where((F.col("next") <= STEPS) & (F.col("left") >= 1)).isEmpty():
        state = materialize(_go_on(ranked, state), "mix-left")
    state = state.withColumn("passes", F.concat("passes", F.array(_pass(F.col("left"), F.lit(-1), F.lit(-1)))))
    # A document can come last after the passes before the one that takes it.
    free = F.col("taken_in") == 0
    ends = F.transform("passes", lambda p, i: F.struct(F.abs(F.col("size") - p["most"]).alias("miss"), (-i).alias("back"), "rank", "place"))
    ends = F.filter(ends, lambda e: (e["back"] < 0) & (e["miss"] < F.col("left")) & (free | (F.col("taken_in") > -e["back"])))
    fits = (
        ranked.join(state.where("left > 0"), F.col("source").eqNullSafe(F.col("at")))
        .where("size > 0")
        .withColumn("taken_in", F.array_position(_passes_with_it(), True))
        .groupBy("source")
        .agg(F.min(F.array_min(ends)).alias("fit"))
        .select(F.col("source").alias("fit_at"), "fit")
    )
    cuts = state.join(fits, F.col("at").eqNullSafe(F.col("fit_at")), "left").withColumn("passes", F.when(F.col("fit").isNull(), F.col("passes")).otherwise(F.slice("passes", 1, -F.col("fit.back"))))
    cuts = cuts.select("at", "passes", F.col("fit.rank").alias("fit_rank"), F.col("fit.place").alias("fit_place"))
    return plan.join(cuts, F.col("of").eqNullSafe(F.col("at")), "left").select(*plan.columns, "passes", "fit_rank", "fit_place")


def _mixed(docs: DataFrame, weights: Sequence[float], share: float, most: int, preference: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    measured = _measured(docs, preference)
    sizes = materialize(measured.select("doc.doc_id", "source", "size", "liking", "chance", "place"), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most).withColumnRenamed("source", "of")
    liked = sources.select(F.col("source").alias("by"), "liked")
    rate = F.when(F.col("liked") > 0, F.col("target") / F.col("liked")).otherwise(0.0)
    plan = materialize(targets.join(liked, F.col("of").eqNullSafe(F.col("by"))).select("of", "source_size", "target", rate.alias("rate")), "mix-targets")
    return measured, sizes, materialize(_cuts(sizes, plan, most), "mix-cuts")


def _copies(rows: DataFrame, cuts: DataFrame, most: int) -> DataFrame:
    ranked = _ranked(rows, cuts, most)
    last = F.coalesce(F.struct("rank", "place") == F.struct("fit_rank", "fit_place"), F.lit(False))
    # A document without words takes no room, so its own chance decides.
    chosen = F.col("rank").isNotNull() & F.when(F.col("size") > 0, F.array_contains(_passes_with_it(), True) | last).otherwise(F.col("rank") <= 0.5)
    return ranked.withColumn("copies", (F.col("whole") + F.when(chosen, 1).otherwise(0)).cast("int"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, preference: str | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    wanted of the source) and ``taken`` for every row. Documents are taken
    whole, some of them repeatedly, never more than ``most`` times.
    ``preference`` names a column that makes a document likelier; null counts
    as 0. Documents without words take no room; rows of one id count as
    documents of their own; a null source is a source.
    """
    _, sizes, cuts = _mixed(docs, weights, share, most, preference)
    return _copies(sizes, cuts, most).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, preference: str | None = None) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    measured, _, cuts = _mixed(docs, weights, share, most, preference)
    taken = _copies(measured, cuts, most).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*")


def run_mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each of the ``documents``."""
    return mixing_plan(read_table(spark, folder, "documents"))
