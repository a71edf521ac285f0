"""Near-duplicate texts: an exact Jaccard join on word n-grams.

Two texts link when their sets of 5-word runs have a Jaccard similarity of 0.8
or more. The global order of all n-grams is cut into fragments, so that no task
needs a whole posting list or a whole corpus:

1. Equal sets are one node from here on.
2. Fragments of the lower half of the key order find which n-grams are shared.
   A text that shares too few of them cannot link and leaves the search.
3. The others put their n-grams in order of frequency, rare ones first. Linked
   texts share one of the first fifth, so a chain of such matches holds every
   link. These chains are groups of a few texts, or of all versions of one.
4. In a group, overlaps are counted one fragment of n-grams at a time and summed
   for each pair. A large group is split into blocks: all are compared with one
   pivot block, and then only texts outside the group's main component with the
   rest. Pairs that are connected already need no test.

The result is exact. Only links of a spanning forest are ever written as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import components
from .shared_keys import FRAGMENT_BYTES, shared_keys, text_bytes
from .staging import keep, parts_for
from .text_arrays import TextBlock, mix, slices, window_keys

WORDS = 5
PERCENT = 80
FRAGMENT = 4096
BLOCK_TEXTS = 800
BLOCK_NGRAMS = 1_000_000


def ngram_sets(block: TextBlock, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and key of every distinct n-gram, texts in turn and keys ascending.

    A text with fewer words than `width` has its whole word sequence as one
    n-gram, and none without words.
    """
    starts, ends, owners = block.words()
    words = block.keys(starts, ends)
    keys = window_keys(words, width)
    whole = owners[: len(keys)] == owners[width - 1 :][: len(keys)]
    keys, texts = keys[whole], owners[: len(keys)][whole]
    counts = np.bincount(owners, minlength=len(block.starts))
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        extra = [mix(window_keys(words[first[i] : first[i] + counts[i]], counts[i]) + np.uint64(counts[i])) for i in short]
        keys, texts = np.concatenate([keys, *extra]), np.concatenate([texts, short])
    order = np.argsort(keys)
    small = texts.astype(np.uint16) if len(counts) < 1 << 16 else texts
    order = order[np.argsort(small[order], kind="stable")]
    keys, texts = keys[order], texts[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    return texts[new], keys[new]


def lower_half(texts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams in the lower half of the key order, stretched to the whole range."""
    low = keys < np.uint64(1 << 63)
    return texts[low], keys[low] << np.uint64(1)


def _sizes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("text").to_pylist()
            for a, b in slices(values):
                block = TextBlock(values[a:b], fold=True)
                texts, keys = ngram_sets(block, width)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys))])
                bounds = np.searchsorted(texts, np.arange(b - a + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.array(np.diff(bounds)),
                        pa.array(np.bincount(lower_half(texts, keys)[0], minlength=b - a)),
                        pa.array(np.diff(sums[bounds]).view(np.int64)),
                    ],
                    names=["doc_id", "n_shingles", "low", "set_key"],
                )

    return run


def _packed_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("text").to_pylist()
            for a, b in slices(values):
                texts, keys = ngram_sets(TextBlock(values[a:b], fold=True), width)
                bounds = np.searchsorted(texts, np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.ListArray.from_arrays(bounds, pa.array(keys.view(np.int64)))],
                    names=["doc_id", "ngrams"],
                )

    return run


def overlaps(owners: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """Size of the intersection of every two sets, summed over fragments of the n-gram order."""
    _, same, times = np.unique(keys, return_inverse=True, return_counts=True)
    shared = times[same] > 1
    column = (np.cumsum(times > 1) - 1)[same[shared]]
    rows = owners[shared]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total = np.zeros((count, count), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        a, b = np.searchsorted(column, [start, start + FRAGMENT])
        part = np.zeros((count, FRAGMENT), dtype=np.float32)
        part[rows[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def spanning_links(linked: np.ndarray, labels: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the rows of a symmetric 0/1 matrix as far as it does; equal labels count as joined."""
    _, labels = np.unique(labels, return_inverse=True)
    found = []
    for i in range(len(linked)):
        for j in np.flatnonzero(linked[i]):
            if labels[i] != labels[j]:
                found.append((i, int(j)))
                labels[labels == labels[j]] = labels[i]
    return found


def _link_group(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        ids, first = np.unique(ids, return_index=True)
        table = table.take(first)
        lists = table["ngrams"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        total = overlaps(np.repeat(np.arange(len(ids)), sizes), lists.flatten().to_numpy(), len(ids))
        union = sizes[:, None] + sizes[None, :] - total
        linked = 100 * total.astype(np.float64) >= percent * union.astype(np.float64)
        pairs = spanning_links(linked, table["label"].to_numpy())
        return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()), "b": pa.array([ids[j] for _, j in pairs], pa.int64())})

    return run


def _links_in_groups(groups: DataFrame, percent: int) -> DataFrame:
    """Exact links between the texts (doc_id, ngrams) of each group."""
    sized = groups.groupBy("group").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum(F.size("ngrams")) / BLOCK_NGRAMS)).alias("blocks"))
    groups = keep(groups.join(sized.where("blocks > 0"), "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))
    with_pivot = groups.withColumn("part", F.explode(F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))))
    link = _link_group(percent)
    links = keep(with_pivot.withColumn("label", F.col("doc_id")).select("group", "part", "doc_id", "label", "ngrams")
                 .groupBy("group", "part").applyInArrow(link, "a long, b long"))
    large = groups.where("blocks > 1")
    if large.isEmpty():
        return links
    known = components(links)
    large = large.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id"))
    counts = large.groupBy("group", "label").count()
    main = counts.groupBy("group").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    large = keep(large.join(main, "group").select("group", "doc_id", "ngrams", "blocks", "block", "label", (F.col("label") != F.col("main")).alias("apart")))
    apart = large.where("apart")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    apart_blocks = apart.select("group", F.col("block").alias("part")).distinct()
    left = apart.withColumnRenamed("block", "part").withColumn("other", each)
    right = large.withColumnRenamed("block", "other").join(apart_blocks, "group")
    both = left.select("group", "part", "other", "doc_id", "label", "ngrams").union(right.select("group", "part", "other", "doc_id", "label", "ngrams"))
    return links.union(both.groupBy("group", "part", "other").applyInArrow(link, "a long, b long"))


def similar_texts(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Near-duplicate component of every document: doc_id, n_shingles, component_id.

    The component is the smallest doc_id that links reach, the document's own
    included. Null and empty texts have no n-grams and link with nothing. Rows
    without doc_id are left out. Other columns of `docs` are ignored. An empty
    table gives an empty result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    fragments = parts_for(text_bytes(docs), FRAGMENT_BYTES // 4)
    sizes = docs.mapInArrow(_sizes(width), "doc_id long, n_shingles long, low long, set_key long")
    sizes = keep(sizes.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")).otherwise(F.xxhash64("doc_id"))))
    classes = sizes.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first_id"))
    sizes = keep(sizes.join(classes, ["n_shingles", "set_key"]).drop("set_key"))

    shared = shared_keys(docs, lambda texts: lower_half(*ngram_sets(TextBlock(texts, fold=True), width)), fragments, only_count=True)
    most_alone = F.expr(f"n_shingles * {100 - percent} div 100")
    possible = (
        sizes.where("doc_id = first_id and n_shingles > 0").join(shared, "doc_id", "left")
        .where(F.col("low") - F.coalesce("shared", F.lit(0)) <= most_alone).select("doc_id")
    )
    sets = keep(docs.join(possible, "doc_id").mapInArrow(_packed_sets(width), "doc_id long, ngrams array<long>"))

    ngrams = sets.select("doc_id", F.size("ngrams").alias("n"), F.explode("ngrams").alias("ngram"))
    common = ngrams.groupBy("ngram").agg(F.count("*").alias("times")).where("times > 1")
    own = Window.partitionBy("doc_id")
    place = F.row_number().over(own.orderBy("times", "ngram")) + F.col("n") - F.count("*").over(own)
    rare = keep(ngrams.join(common, "ngram").withColumn("place", place).where(f"place <= n * {100 - percent} div 100 + 1").select("ngram", "doc_id"))
    hubs = rare.groupBy("ngram").agg(F.min("doc_id").alias("hub"))
    groups = components(rare.join(hubs, "ngram").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    links = _links_in_groups(sets.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "doc_id"), percent)
    found = components(links).select(F.col("node").alias("first_id"), "component")
    return sizes.join(found, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """Documents without near duplicates: the smallest doc_id of each component stays."""
    first = similar_texts(docs, **settings).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
