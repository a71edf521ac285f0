"""Mix sources to target weights by apportioning equal blocks of words.

Each source's words lie on one line, documents in a seeded order, and the line
is cut into equal blocks. The words of all targets together are fixed. A source
holds the whole blocks of its target from the start, and the words still open go
by Sainte-Laguë quotients: with s blocks in hand a source bids target / (2s + 1)
for one more, and the highest bids win. The last winner's block is cut to the
words still open. So the mix has exactly its total and every source is within one
block of its target, however many small sources there are. Each output shard has a quota of whole blocks from each
source. Sources hand out their blocks in line order from the start, again from
the start when the line ends. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import keep, parts_for, running_start

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SHARDS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Target words of each source: its weight's share of all words, at most `repeats` times its own.

    `sizes` has source and source_size. Sources are ranked by code point, null
    last, and take the weights in turn. What a source cannot use goes to the
    others by weight. Sources reach their limit in order of limit / weight, so
    the first rank at which the rest can share what is left settles all of them.
    """
    ranked = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    by_limit = Window.orderBy("_ratio", "_rank")
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    table = (
        sizes.withColumn("_rank", F.row_number().over(ranked))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") - 1) % len(weights) + 1))
        .withColumn("_limit", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("_ratio", F.col("_limit") / F.col("weight"))
        .withColumn("_level", (F.sum("source_size").over(everything)
                               - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything))
    )
    target = F.least("_limit", F.coalesce(F.col("_level") * F.col("weight"), F.col("_limit")))
    return table.select("source", "source_size", "weight", target.alias("target"))


def award_blocks(targets: DataFrame, block: int, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add blocks and words that each source gives to the mix; all words together are those of all targets.

    A source's last block is short where `repeats` copies of its words end, and
    the last block awarded is short where the total is reached.
    Equal bids go to the source with fewer blocks, then by code point.
    """
    everything = Window.partitionBy()
    limit = F.col("source_size") * repeats
    bids = Window.orderBy((F.col("target") / (2 * F.col("_sure") + 1)).desc(), "_sure", F.col("source").cast("binary").asc_nulls_last())
    before = F.coalesce(F.sum("_bid").over(bids.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        targets.withColumn("_sure", F.floor(F.col("target") / block))
        .withColumn("_bid", F.greatest(F.lit(0), F.least(F.lit(block), limit - F.col("_sure") * block)))
        .withColumn("_open", F.round(F.sum("target").over(everything)).cast("long") - F.sum(F.col("_sure") * block).over(everything))
        .withColumn("_won", F.greatest(F.lit(0), F.least("_bid", F.col("_open") - before)))
        .withColumn("blocks", F.col("_sure") + F.signum("_won").cast("long"))
        .withColumn("words", F.col("_sure") * block + F.col("_won"))
        .drop("_sure", "_bid", "_open", "_won")
    )


def shard_quotas(awards: DataFrame, shards: int) -> DataFrame:
    """Add `quotas`: for each output shard, the number of its first block and its blocks from the source.

    A source's blocks are spread evenly over the shards. Sources start at
    different points between two blocks, so single blocks of small sources do
    not all fall into one shard.
    """
    order = Window.orderBy("blocks", F.col("source").cast("binary").asc_nulls_last())
    before = lambda shard: F.floor(F.col("blocks") * shard / F.lit(shards) + F.col("_offset"))
    quota = lambda k: F.struct(k.alias("shard"), before(k).alias("first_block"), (before(k + 1) - before(k)).alias("blocks"))
    return (
        awards.withColumn("_offset", F.row_number().over(order) * F.lit(0.6180339887) % 1)
        .withColumn("quotas", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), quota)).drop("_offset")
    )


def _mixed_lines(docs: DataFrame, block: int, shards: int, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS,
                 seed: int = 17, rows_in_window: int = 20_000) -> DataFrame:
    """Every document with its place on its source's line, what the mix takes of it, and its source's quotas."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = keep(docs.select("doc_id", "source", size.alias("size")))
    named = {"_null": F.col("source").isNull(), "_source": F.coalesce(F.col("source"), F.lit(""))}
    sizes = keep(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")))
    most = sizes.agg(F.max("_rows")).first()[0] or 0
    awards = shard_quotas(award_blocks(source_targets(sizes.drop("_rows"), weights, repeats), block, repeats), shards)
    line = running_start(rows.withColumns(named), ["_null", "_source"], "doc_id", F.col("size"), "_start",
                         parts_for(most, rows_in_window), seed)
    words = F.col("words")
    rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    awards = awards.withColumns(named).withColumns({"_rounds": rounds, "_rest": words - rounds * F.col("source_size")})
    part: Column = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - F.col("_start")))
    return (
        line.join(awards.drop("source", "words"), ["_null", "_source"])
        .withColumn("part_words", part.cast("long"))
        .withColumn("whole_copies", F.col("_rounds").cast("int"))
    )


def _given_to(quota: Column, block: int) -> Column:
    """Words of a document, repeats counted, that lie in the blocks of one shard's quota."""
    first = quota["first_block"] * block
    last = first + quota["blocks"] * block

    def add(total: Column, copy: Column) -> Column:
        start = copy * F.col("source_size") + F.col("_start")
        end = start + F.when(copy < F.col("whole_copies"), F.col("size")).otherwise(F.col("part_words"))
        return total + F.greatest(F.lit(0), F.least(end, last) - F.greatest(start, first)).cast("long")

    return F.aggregate(F.sequence(F.lit(0), F.col("whole_copies")), F.lit(0).cast("long"), add)


def mix_sources(docs: DataFrame, block: int = 64, shards: int = SHARDS, **settings) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns doc_id, source, size, source_size, target, taken, whole_copies,
    part_words and shard_words; other columns of `docs` are ignored. Each of `shards` output
    shards draws its quota of blocks from every source, and shard_words has what each
    draws from the document (shard, words); taken is their sum. All in all the document enters whole
    whole_copies times and then once more with its first part_words words. A null text has
    size 0 and is never taken. No document exceeds `repeats` times its size.
    A rerun gives the same mix. Sources are expected to be few enough for one
    task to rank them; their documents never meet in one task. `settings` are
    weights, repeats, seed and rows_in_window.
    """
    drawn = F.transform("quotas", lambda q: F.struct(q["shard"].alias("shard"), _given_to(q, block).alias("words")))
    return (
        _mixed_lines(docs, block, shards, **settings)
        .withColumn("shard_words", F.filter(drawn, lambda x: x["words"] > 0))
        .withColumn("taken", F.aggregate("shard_words", F.lit(0).cast("long"), lambda total, x: total + x["words"]))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "whole_copies", "part_words", "shard_words")
    )


def mix_shards(docs: DataFrame, shards: int, block: int = 64, **settings) -> DataFrame:
    """The mix of `mix_sources` dealt to output shards, each with its quota of blocks from every source.

    Returns doc_id, source, shard, copy (from 0), first_word and words: the run
    of the document's words that this copy gives to the shard.
    """
    words = F.when(F.col("copy") < F.col("whole_copies"), F.col("size")).otherwise(F.col("part_words"))
    start, end = F.col("_from"), F.col("_from") + F.col("_words")
    first, last = (lambda q: q["first_block"] * block), (lambda q: (q["first_block"] + q["blocks"]) * block)
    meets = lambda q: (q["blocks"] > 0) & (first(q) < end) & (last(q) > start)
    quota = F.col("_quota")
    return (
        _mixed_lines(docs, block, shards, **settings).where("size > 0 and (whole_copies > 0 or part_words > 0)")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("whole_copies"))))
        .withColumn("_words", words).where("_words > 0")
        .withColumn("_from", F.col("copy") * F.col("source_size") + F.col("_start"))
        .withColumn("_quota", F.explode(F.filter("quotas", meets)))
        .withColumn("first_word", F.greatest(start, first(quota)) - start)
        .withColumn("words", F.least(end, last(quota)) - start - F.col("first_word"))
        .select("doc_id", "source", quota["shard"].alias("shard"), "copy", "first_word", "words")
    )


def first_words(text: Column, count: Column) -> Column:
    """The start of a text up to and with its count-th word, white space kept."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    blank_start = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, 1, (count + blank_start).cast("int")), "")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often, and as far, as it is taken. Columns as in `docs`."""
    part = F.when(F.col("part_words") > 0, F.array("part_words")).otherwise(F.array().cast("array<long>"))
    copies = F.concat(F.array_repeat("size", F.col("whole_copies")), part)
    taken = mix_sources(docs, **settings).where("size > 0 and (whole_copies > 0 or part_words > 0)").dropDuplicates(["doc_id"])
    taken = taken.select("doc_id", F.col("size").alias("_mix_size"), copies.alias("_mix_copies"))
    cut = F.when(F.col("_mix_words") < F.col("_mix_size"), first_words(F.col("text"), F.col("_mix_words"))).otherwise(F.col("text"))
    return (
        docs.join(taken, "doc_id").withColumn("_mix_words", F.explode("_mix_copies"))
        .withColumn("text", cut).select(*docs.columns)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    mix = mix_sources(docs)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "whole_copies", "part_words", "shard_words")
