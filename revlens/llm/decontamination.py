"""Finding benchmark items inside training documents.

A window as long as the item that reaches the similarity consists mostly of the item's own
five-word shingles, and moving it on to the first of them loses none. So the windows to look at
are those that begin with a shingle of the item and hold enough others, and the last one of a
text. Each gets a 64-bit SimHash. Fingerprints within the radius agree in at least one of
radius + 1 blocks of bits, so an equality join on blocks finds all of them; the exact similarity
of the weighted shingles then decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.grams import gram_hashes, word_array
from revlens.llm.storage import saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

FINGERPRINT_BITS = 64
#: Weighted similarity 0.8 puts fingerprints about 10 bits apart; 20 leaves a wide margin.
RADIUS = 20

#: Benchmark shingles matched in one pass; their hash table is broadcast and stays below 100 MB.
SHINGLES_PER_PASS = 1_000_000


def simhash(grams: Column) -> Column:
    """64-bit SimHash: each bit is the majority of that bit over all shingles, repeats counted."""
    half = F.size(grams) / 2.0
    bit = lambda b: F.call_function("shiftleft", F.lit(1).cast("bigint"), b)
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)),
        F.lit(0).cast("bigint"),
        lambda print_, b: print_.bitwiseOR(F.when(F.size(F.filter(grams, lambda g: g.bitwiseAND(bit(b)) != 0)) > half, bit(b)).otherwise(F.lit(0).cast("bigint"))),
    )


def hamming_blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """The fingerprint cut into radius + 1 blocks of nearly equal width: an array of (block, bits)."""
    edges = [FINGERPRINT_BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1).cast("bigint")).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists: shared over joint weight, repeats counted."""
    times = lambda grams, g: F.size(F.filter(grams, lambda x: x == g))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, g: total + F.least(times(a, g), times(b, g)))
    return F.try_divide(shared, F.size(a) + F.size(b) - shared)


def _shingles(words: str) -> Column:
    """Five-word shingles; a shorter text has itself as its only shingle, an empty one has none."""
    short = F.when(F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " "), F.size(words)))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(words) >= SHINGLE_WORDS, gram_hashes(words, SHINGLE_WORDS)).otherwise(short)


def benchmark_items(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Shingles and fingerprint of every item that has words."""
    worded = benchmark.select(F.col(id_column).alias("item_id"), word_array(F.col(text_column)).alias("item_words"))
    items = worded.select("item_id", F.size("item_words").alias("item_length"), _shingles("item_words").alias("item_grams"))
    return items.where(F.size("item_grams") > 0).withColumn("item_print", simhash(F.col("item_grams")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Benchmark items that stand in a document with a weighted shingle similarity of 0.8 or more.

    Returns ``id``, ``item_id``, ``similarity`` and the best window's ``start`` and ``length`` in
    words, once per pair. Case and punctuation do not count. An item shorter than five words
    matches only a document that consists of it. Null and empty texts match nothing; either
    table may be empty.
    """
    items = saved(benchmark_items(benchmark, item_id_column, item_text_column), "benchmark-items")
    passes = -(-max(1, items.agg(F.sum(F.size("item_grams"))).first()[0] or 0) // SHINGLES_PER_PASS)

    worded = docs.select(F.col(id_column).alias("id"), word_array(F.col(text_column)).alias("words"))
    shingled = worded.select("id", _shingles("words").alias("grams"))
    # the outer form keeps Spark from deriving a filter that would hash every text twice
    exploded = shingled.select("id", "grams", F.posexplode_outer("grams").alias("place", "gram"))

    def seeds(k: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        openings = part.select(F.col("item_id").alias("opened"), F.explode(F.array_distinct("item_grams")).alias("gram"))
        hits = exploded.join(F.broadcast(openings), "gram").join(F.broadcast(part.select("item_id", "item_grams")), F.col("opened") == F.col("item_id"))
        n, of_item = F.size("item_grams"), lambda gram: F.array_contains("item_grams", gram)
        last = F.greatest(F.size("grams") - n, F.lit(0))
        # the last window stands for all later places; one place of each run of them is enough
        opens = (F.col("place") <= last) | ~of_item(F.get("grams", F.col("place") - 1)) | (F.col("place") == last + 1)
        start = F.least("place", last)
        found = hits.where(opens).select("id", "item_id", "item_grams", start.alias("start"), F.get("grams", start - 1).alias("before"), F.slice("grams", start + 1, n).alias("window"))
        # where the shingle before is the item's and new to the window, beginning there is no worse
        found = found.where(F.col("before").isNull() | ~of_item(F.col("before")) | F.array_contains("window", F.col("before")))
        # shared / (window + item - shared) reaches the minimum only from this share of both on
        enough = MIN_SIMILARITY / (1 + MIN_SIMILARITY) * (F.size("window") + F.size("item_grams"))
        return found.where(F.size(F.filter("window", of_item)) >= enough - 1e-6).select("id", "item_id", "start", "window")

    # few windows are left, so they are kept apart from the pass over all texts
    windows = saved(reduce(DataFrame.unionByName, (seeds(k) for k in range(passes))), "benchmark-windows")
    windows = windows.withColumn("print", simhash(F.col("window")))
    blocks = items.select("item_id", "item_length", "item_grams", "item_print", F.explode(hamming_blocks(F.col("item_print"))).alias("key"))
    near = windows.withColumn("key", F.explode(hamming_blocks(F.col("print")))).join(blocks, ["item_id", "key"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    scored = near.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item_grams"))).where(F.col("similarity") >= MIN_SIMILARITY)
    best = F.max(F.struct("similarity", F.negative("start").alias("start"), F.col("item_length").alias("length"))).alias("best")
    return scored.groupBy("id", "item_id").agg(best).select("id", "item_id", "best.similarity", F.negative("best.start").alias("start"), "best.length")


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns. Rows with a null id stay."""
    leaked = find_leaks(docs, benchmark, id_column, **options).select("id").distinct()
    return docs.join(leaked, docs[id_column] == leaked["id"], "left_anti")
