"""Mix the sources of a corpus to target weights.

The mix is a schedule of slots, each filled with an equal number of words from
one source.  Golden-ratio points, which spread evenly over any range of slots,
pick the slots' sources through the cumulative weights, so every stretch of the
mix has nearly the target shares.  Slots that a source still lacks after the last
point follow at the end.  The n-th slot of a source takes the n-th block of its
shuffled documents and starts over when they run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlayers.llm.storage import corpus_table, row_key, staged

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a slot: this many at most, fewer in a small corpus so that its
#: sources still get many slots each.
BLOCK_WORDS, LEAST_BLOCK_WORDS, LEAST_SLOTS = 2048, 8, 1 << 20
#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Golden-ratio points are multiples of this number modulo 2**31.
GOLDEN, POINTS = 1_327_217_885, 1 << 31
SLOTS_TOGETHER, ROWS_TOGETHER = 1 << 16, 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that the mix should take of each source.

    ``sizes`` has source and size.  Sources in order of code points, null last,
    weigh 1, 2, 3, 1, 2, 3 ...  They share all words by weight, but none gets
    over ``MAX_REPEATS`` times its own words; the others share the excess.
    Windows here run over one row a source.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    filled = everything.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order).cast("long"))
        .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
        .withColumn("cap", F.col("source_size") * MAX_REPEATS)
    )
    # If the sources with the smallest caps per weight are full, the rest stand
    # at this level per weight; the first source below its cap has the final one.
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(filled), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return (
        sources.withColumn("level", rest / open_weight)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce(level * F.col("weight"), F.col("cap"))))
        .select("source", "source_no", "source_size", "target")
    )


def _draws(sources: DataFrame, block: int) -> DataFrame:
    """How many words each slot takes of which block: (source_no, block, words, slot)."""
    spark = sources.sparkSession
    whole = Window.partitionBy(F.lit(0)).orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    sources = (
        sources.where("source_size > 0")
        .withColumn("goal", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / block))
        .withColumn("rest", F.col("goal") % F.col("source_size"))
        .withColumn("quota", F.expr("goal div source_size") * F.col("blocks") + F.ceil(F.col("rest") / block))
        .withColumn("low", F.coalesce(F.sum("quota").over(whole), F.lit(0)))
    )
    total, n, last = sources.agg(F.coalesce(F.sum("quota"), F.lit(0)), F.count(F.lit(1)), F.max("source_no")).first()
    if not total:
        return spark.createDataFrame([], "source_no long, block long, words long, slot long")
    # Points meet the sources' ranges by cells, each with a few sources.
    cells = 4 * n
    cell = lambda x: F.floor(x * F.lit(cells / total))
    ranges = sources.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("low") + F.col("quota")))))
    point = (F.col("id") % POINTS * GOLDEN % POINTS) * F.lit(total / POINTS)
    points = total + total // 50 + 64
    picked = (
        spark.range(points).select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", cell(F.col("point")))
        .join(ranges, "cell").where("point >= low and point < low + quota")
        .select("slot", F.expr(f"slot div {SLOTS_TOGETHER}").alias("part"), "source_no")
    )
    inside = Window.partitionBy("source_no", "part").orderBy("slot")
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged(
        picked.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n"))
        .select("source_no", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "draws")
    drawn = (
        picked.withColumn("nth", F.row_number().over(inside) - 1)
        .join(offsets.drop("n"), ["source_no", "part"])
        .select("source_no", "slot", (F.col("nth") + F.col("offset")).alias("nth"))
    )
    # The points can miss a small source's narrow range.  Its missing slots take
    # turns with those of other sources.
    missing = (
        sources.join(offsets.groupBy("source_no").agg(F.sum("n").alias("had")), "source_no", "left")
        .withColumn("had", F.coalesce("had", F.lit(0))).where("had < quota")
        .select("source_no", F.posexplode(F.expr("sequence(had, greatest(had, quota - 1))")).alias("turn", "nth"))
        .select("source_no", (F.lit(points) + F.col("turn") * F.lit(last + 1) + F.col("source_no")).alias("slot"), "nth")
    )
    return (
        drawn.unionByName(missing)
        .join(sources.select("source_no", "source_size", "goal", "blocks", "quota"), "source_no")
        .where("nth < quota")
        .withColumn("block", F.col("nth") % F.col("blocks"))
        .withColumn("taken", F.expr("nth div blocks") * F.col("source_size") + F.col("block") * block)
        .select("source_no", "block", F.least(F.lit(block), F.col("goal") - F.col("taken")).alias("words"), "slot")
    )


def mixing_schedule(docs: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """The slots that every document fills.

    ``docs`` has ``key``, source and text.  Returns for each document and slot
    the document's row number (``row``), ``key``, size, source_size, target,
    ``slot`` and the words taken (``words``); a document in no slot has one row
    with null and 0.  Null texts have size 0, null sources are one source,
    repeated rows count as documents of their own, and the same rows and seed
    give the same schedule.
    """
    sized = staged(docs.select(F.col(key).alias("doc"), "source", word_count(F.col("text")).alias("size")), "sizes")
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    block = max(LEAST_BLOCK_WORDS, min(BLOCK_WORDS, total // LEAST_SLOTS))
    sources = staged(source_targets(sized), "targets")

    # Documents lie in the order of a hash; large sources are summed in parts.
    parts = rows // ROWS_TOGETHER + 1
    inside = Window.partitionBy("source_no", "part").orderBy("shuffled", "doc", "size")
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
        .select("doc", "size", "source_no", "source_size", "target", F.xxhash64(F.lit(seed), "doc", "size").alias("shuffled"))
        .withColumn("part", F.pmod("shuffled", F.lit(parts)))
    )
    offsets = (
        placed.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
        .select("source_no", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    pieces = (
        placed.withColumn("row", F.row_number().over(inside))
        .withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(offsets, ["source_no", "part"])
        .withColumn("start", F.col("start") + F.col("offset"))
        .withColumn("end", F.col("start") + F.col("size"))
        .withColumn("block", F.explode(F.expr(
            f"sequence(start div {block}, greatest(start, end - 1) div {block})")))
    )
    from_block = F.greatest(F.col("start") - F.col("block") * block, F.lit(0))
    to_block = F.least(F.col("end") - F.col("block") * block, F.coalesce("words", F.lit(0)))
    return (
        pieces.join(_draws(sources, block), ["source_no", "block"], "left")
        .select(F.struct("source_no", "part", "row").alias("row"), F.col("doc").alias(key), "size", "source_size",
                "target", "slot", F.greatest(to_block - from_block, F.lit(0)).alias("words"))
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """One row a document: ``key``, size, source_size, target and the words
    that the mix takes of it, repeats counted (taken)."""
    return (
        mixing_schedule(docs, key, seed).groupBy("row", key, "size", "source_size", "target")
        .agg(F.sum("words").alias("taken")).drop("row")
    )


def mixed_corpus(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its words are
    taken, to the nearest whole document, and not at all if that is nought."""
    keyed = docs.withColumn("_row", row_key())
    taken = mixed_documents(keyed, "_row", seed).where("size > 0").groupBy("_row").agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times")).where("_times > 0")
    return (
        keyed.join(taken, "_row").withColumn("_nth", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(*docs.columns)
    )


def mixing_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix of all stored documents."""
    return mixed_documents(corpus_table(spark, source_dir, "documents"))
