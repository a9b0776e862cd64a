"""Mixing sources to target token counts by entropy balancing.

Each source should contribute a given number of words. Among all document rates that meet
those totals, entropy balancing takes the ones closest to "every document once" in relative
entropy, counted over words. The solution is an exponential tilt, rate = exp(lambda), with one
multiplier per constraint; Newton steps on the convex dual find the multipliers from sums that
Spark aggregates over all documents. The rates are then rounded into whole copies.

Rounding works through each source from its longest documents to its shortest. What one
group of documents takes too much or too little is carried over to the next, so the total
ends within about half a short document of the target wherever whole copies allow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Sub-groups per size class. They bound the rows that one task ranks in a very large source.
PARTS = 64
NEWTON_STEPS = 60


def word_count(text) -> F.Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Word targets per source from ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share the sum of all
    sizes. No target exceeds ``max_copies`` times its source; the excess goes to the others by
    weight. That is a water level L with target = min(cap, L * weight): filling the sources in
    the order in which they reach their caps gives L in one pass.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(max_copies))
    filled = Window.orderBy((F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    later = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
        .withColumn("cap", cap)
        .withColumn("own_level", level)
        # levels rise while sources reach their caps and fall after that, so the highest is right
        .withColumn("level", F.max(F.when(F.col("own_level") * F.col("weight") <= F.col("cap"), F.col("own_level"))).over(whole))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def tilted_rates(targets: DataFrame) -> DataFrame:
    """Add ``rate`` = exp(lambda) by Newton's method on the dual of each source's constraint.

    The dual's gradient is target - size * exp(lambda) and its curvature size * exp(lambda).
    Steps are held to a factor of e per step, which keeps the iteration monotone from any start.
    A source without words gets rate 0.
    """
    size, target = F.col("source_size").cast("double"), F.col("target")
    solved = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)),
        F.lit(0.0),
        lambda dual, _: dual + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (target - size * F.exp(dual)) / (size * F.exp(dual)))),
    )
    return targets.withColumn("rate", F.when((size > 0) & (target > 0), F.exp(solved)).otherwise(F.lit(0.0)))


def _copies_per_cell(cells: DataFrame, rates: DataFrame, max_copies: int) -> DataFrame:
    """Whole copies for each cell of a source, longest documents first, carrying the rest on."""
    per_source = cells.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("size_class", "part", "n", "words")), asc=False).alias("cells")
    )
    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<struct<size_class:int,part:int,n:bigint,copies:bigint>>").alias("done"))

    def step(state, cell):
        mean = cell["words"] / cell["n"]
        want = F.col("rate") * cell["words"] + state["carry"]
        copies = F.when(mean > 0, F.least(cell["n"] * F.lit(max_copies), F.greatest(F.lit(0), F.round(want / F.greatest(mean, F.lit(1e-9)))))).otherwise(F.lit(0))
        copies = copies.cast("bigint")
        return F.struct(
            (want - copies * mean).alias("carry"),
            F.concat(state["done"], F.array(F.struct(cell["size_class"].alias("size_class"), cell["part"].alias("part"), cell["n"].alias("n"), copies.alias("copies")))).alias("done"),
        )

    rated = per_source.join(rates, per_source["source"].eqNullSafe(rates["source"])).drop(per_source["source"])
    return rated.select("source", "source_size", "target", F.explode(F.aggregate("cells", start, step)["done"]).alias("cell")).select("source", "source_size", "target", "cell.*")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns every row with its own columns in the struct ``doc`` beside ``size`` (words),
    ``source_size``, ``target`` (its source's) and ``copies`` (0 to ``max_copies``). Null and
    empty texts have size 0 and are not taken; a null source is a source of its own. Reruns
    agree: rows are ranked by hashes of id and text, and rows equal in both are
    interchangeable. An empty table gives an empty result.
    """
    text = F.col(text_column).cast("string")
    sized = docs.select(
        # flat until the end, so that columns the caller does not use are never shuffled
        *(F.col(f"`{c}`").alias(f"doc {c}") for c in docs.columns),
        F.col(source_column).cast("string").alias("source"),
        word_count(text).alias("size"),
        F.xxhash64(F.col(id_column).cast("string"), text).alias("order"),
    ).withColumns({
        # classes about a tenth apart; documents within one are exchangeable for the total
        "size_class": F.floor(F.log1p(F.col("size").cast("double")) * 10).cast("int"),
        "part": F.pmod(F.shiftright("order", 8), F.lit(PARTS)).cast("int"),
    })
    cells = sized.groupBy("source", "size_class", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = _copies_per_cell(cells, tilted_rates(source_targets(sizes, weights, max_copies)), max_copies)
    # ranking and join use the same keys, none of them null, so one shuffle of the documents serves both
    named = {"no_source": F.col("source").isNull(), "source": F.coalesce("source", F.lit(""))}
    cell = ["no_source", "source", "size_class", "part"]
    ranked = sized.withColumns(named).withColumn("rank", F.row_number().over(Window.partitionBy(*cell).orderBy("order")))
    upto = lambda rank: F.floor(rank * F.col("copies") / F.col("n"))
    return ranked.join(plan.withColumns(named), cell).select(
        F.struct(*(F.col(f"`doc {c}`").alias(c) for c in docs.columns)).alias("doc"),
        "size", "source_size", "target", (upto(F.col("rank")) - upto(F.col("rank") - 1)).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
