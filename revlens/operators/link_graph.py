"""Using the related-product lists as a graph: product importance and recommendations.

Each catalogue product is one row with the array of products it links to, so the graph stays
as compact as the lists it came from; edges are only unfolded inside an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.links import related_edges
from revlens.operators.skew import HOT_KEY_ROWS, lookup_join
from revlens.sources.sinks import write_table

DAMPING = 0.85
#: Sweeps between two looks at the convergence; each look writes the ranks reached so far.
SWEEPS = 6


def catalog_links(products: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(asin, targets) per catalogue id: the other catalogue products it lists, each once.

    Null elements, unknown ids and links to the product itself are left out; a product without
    links has an empty array.
    """
    ids = products.select("asin").where(F.col("asin").isNotNull()).distinct()
    listed = related_edges(products).where(F.col("target") != F.col("asin")).select("asin", "target")
    known = lookup_join(listed, ids.select(F.col("asin").alias("target"), F.lit(True).alias("_known")), "target", hot_rows)
    edges = known.where("_known").select("asin", "target")
    # a link listed twice becomes one in the set; rows without a target keep products that link nowhere
    return edges.unionByName(ids.withColumn("target", F.lit(None).cast("string"))).groupBy("asin").agg(F.collect_set("target").alias("targets"))


def _sweep(state: DataFrame, damping: float) -> DataFrame:
    """Pass every product's latest gain on along its links, in one aggregation."""
    nothing = F.lit(0.0)
    own = F.struct("asin", "targets", "total", "before", "earlier", nothing.alias("gain"))
    share = F.try_divide(damping * F.col("gain"), F.size("targets"))
    no_links = F.lit(None).cast("array<string>")
    unchanged = [nothing.alias(c) for c in ("total", "before", "earlier")]
    passed = F.transform("targets", lambda t: F.struct(t.alias("asin"), no_links.alias("targets"), *unchanged, share.alias("gain")))
    rows = state.select(F.inline(F.concat(F.array(own), passed)))
    gain = F.sum("gain")
    return rows.groupBy("asin").agg(F.first("targets", ignorenulls=True).alias("targets"), (F.sum("total") + gain).alias("total"), F.sum("before").alias("before"), F.sum("earlier").alias("earlier"), gain.alias("gain"))


def link_rank(products: DataFrame, output: str, damping: float = DAMPING, tolerance: float = 1e-4) -> DataFrame:
    """(asin, in_links, link_rank): PageRank over the related-product graph.

    A product without links spreads its weight evenly over the catalogue, and so does the random
    jump. Both add the same amount to every product, so the ranks are proportional to the total
    of all gains that start as 1 per product and shrink along the links.

    Totals are looked at after every few sweeps. If these sweeps together brought each product
    between ``low`` and ``high`` times as much as the sweeps before them, all later ones will do the same,
    and what is still to come lies between two geometric series. The work ends when they are close
    enough, or when all weight still moving is too small to matter; then no rank is off by more than
    ``tolerance``, relative to its value. Ranks sum to 1. ``output`` holds the totals between sweeps.
    """
    start = catalog_links(products).withColumns({"total": F.lit(1.0), "before": F.lit(0.0), "gain": F.lit(1.0)})
    state, looks, to_come = write_table(start, f"{output}/totals-0"), 0, None
    while to_come is None:
        looks += 1
        # the total at the start of this stretch tells later what the stretch has brought
        state = state.withColumns({"earlier": F.col("total") - F.col("before"), "before": F.col("total")})
        for _ in range(SWEEPS):
            state = _sweep(state, damping)
        state = write_table(state, f"{output}/totals-{looks}")
        brought = F.col("total") - F.col("before")
        factor = F.when(F.col("earlier") > 0, brought / F.col("earlier"))
        low, high, most, moving = state.agg(F.min(factor), F.max(factor), F.max(brought / F.col("total")), F.sum("gain")).first()
        if (moving or 0.0) * damping / (1 - damping) <= tolerance / 2:
            to_come = 0.0
        elif looks > 1 and high < 1 and most * (high / (1 - high) - low / (1 - low)) <= tolerance:
            to_come = (high / (1 - high) + low / (1 - low)) / 2
    weighed = state.select("asin", (F.col("total") + to_come * (F.col("total") - F.col("before"))).alias("weight"))
    in_links = state.select(F.explode("targets").alias("asin")).groupBy("asin").agg(F.count(F.lit(1)).alias("in_links"))
    return weighed.join(in_links, "asin", "left").select(
        "asin", F.coalesce("in_links", F.lit(0)).alias("in_links"), (F.col("weight") / weighed.select(F.sum("weight")).scalar()).alias("link_rank")
    )


def recommend_products(reviews: DataFrame, products: DataFrame, k: int = 10, liked_from: float = 4.0, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(reviewerID, rank, asin, score): the ``k`` products most often linked from those a reviewer liked.

    score counts the liked products that list the candidate; what the reviewer has reviewed is
    left out, whatever the rating. Ties go to the smaller id. Candidates and reviewed products meet
    in one aggregation per (reviewer, product), so neither a popular product nor a busy reviewer
    fills a task, and only each partition's best ``k`` per reviewer are sorted together.
    """
    liked = F.max(F.coalesce(F.nanvl("overall", F.lit(None).cast("double")) >= liked_from, F.lit(False)))
    pairs = reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()).groupBy("reviewerID", "asin").agg(liked.alias("liked"))
    linked = lookup_join(pairs.where("liked").select("reviewerID", "asin"), catalog_links(products, hot_rows), "asin", hot_rows)
    # liked stays null for what the reviewer never reviewed; with it, both uses of pairs read the same shuffle
    candidates = linked.select("reviewerID", F.explode("targets").alias("asin"), F.lit(1).alias("score"), F.lit(None).cast("boolean").alias("liked"))
    reviewed = pairs.select("reviewerID", "asin", F.lit(0).alias("score"), "liked")
    scored = candidates.unionByName(reviewed).groupBy("reviewerID", "asin").agg(F.sum("score").alias("score"), F.max("liked").alias("liked"))
    best_first = Window.partitionBy("reviewerID").orderBy(F.desc("score"), "asin")
    ranked = scored.where("liked IS NULL").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("reviewerID", "rank", "asin", "score")
