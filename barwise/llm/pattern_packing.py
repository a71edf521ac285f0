"""Pack tokenised documents into sequences of fixed length by length patterns.

A pattern is a way to fill one sequence with up to three pieces, such as
1200 + 500 + 348. Non-negative least squares finds how often to use each
pattern so that together they use up the histogram of piece lengths. The counts
are rounded, and what they leave is packed best fit, longest first, on the
histogram as well. The histogram has one count for each length up to the
sequence length, so this step is the same size for any corpus. Spark then
numbers the pieces of each length and every piece looks up its place.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import keep, parts_for, running_start
from .text_arrays import TextBlock, return_memory, slices

PIECES = "row long, piece int, start long, length long, ids_crc32 long"
CACHED_WORDS = 1_000_000
SLICE_BYTES = 4 << 20
# Stands between words that are encoded together; that many make one call.
MARK = "\x01"
WORDS_TOGETHER = 256


class WordTokenizer:
    """Token ids of whole texts, each distinct word encoded once.

    Right for tokenizers that never join characters across white space. It
    forgets its words when it holds CACHED_WORDS of them, to bound memory.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.first, self.count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
        self.ids = array("I")

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=count.sum()), count

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in turn, and the number of ids of each word.

        Most of the cost of a short call is not in the word, so many words are encoded
        in one, with marks between them. Where the marks can't be told from the words,
        each word has a call of its own.
        """
        groups = [words[i : i + WORDS_TOGETHER] for i in range(0, len(words), WORDS_TOGETHER)]
        texts = [f" {MARK} ".join([*group, ""]) for group in groups]
        if len(self.mark) != 1 or sum(text.count(MARK) for text in texts) != len(words):
            return self._one_by_one(words)
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=sum(map(len, found)))
        marks = ids == self.mark[0]
        ends = np.flatnonzero(marks)
        if len(ends) != len(words):
            return self._one_by_one(words)
        return ids[~marks], (np.diff(ends, prepend=-1) - 1).astype(np.int32)

    def learn(self, words: list[str], keys: np.ndarray) -> None:
        """Encode new words; their keys ascend."""
        ids, count = self._together(words)
        first = len(self.ids) + np.cumsum(count, dtype=np.int64) - count
        self.ids.frombytes(ids.tobytes())
        at = np.searchsorted(self.known, keys)
        self.known = np.insert(self.known, at, keys)
        self.first, self.count = np.insert(self.first, at, first), np.insert(self.count, at, count)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in turn, and the number of ids of each text."""
        starts, ends, owners = block.words()
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(block.starts), dtype=np.int64)
        keys, at, same = np.unique(block.keys(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.clear()
        new = np.append(self.known, ~keys[-1])[np.searchsorted(self.known, keys)] != keys
        if new.any():
            data = block.data.tobytes()
            bounds = zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)
            self.learn([data[a:b].decode("utf-8", "replace") for a, b in bounds], keys[new])
        rows = np.searchsorted(self.known, keys)
        counts, first = self.count[rows][same], self.first[rows][same]
        before = np.cumsum(counts, dtype=np.int64) - counts
        ids = np.frombuffer(self.ids or b"", dtype=np.uint32)[np.repeat(first - before, counts) + np.arange(counts.sum())]
        return ids, np.bincount(owners, weights=counts, minlength=len(block.starts)).astype(np.int64)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so later tasks find most words encoded."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end: int = 0) -> DataFrame:
    """Pieces of at most `length` ids: row, piece, start, length, ids_crc32.

    `docs` has row (a long) and text. Each text's ids are followed by the id
    `end`, so an empty or null text is one piece of length 1.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(definition.value)
        for batch in batches:
            texts, rows = batch.column("text").to_pylist(), batch.column("row").to_pylist()
            for a, b in slices(texts, SLICE_BYTES):
                ids, counts = words.encode(TextBlock(texts[a:b]))
                found, at = [], 0
                for row, count in zip(rows[a:b], counts.tolist(), strict=True):
                    own = np.append(ids[at : at + count], np.uint32(end)).astype("<u4")
                    at += count
                    for piece, start in enumerate(range(0, count + 1, length)):
                        part = own[start : start + length]
                        found.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
                names = ["row", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(zip(*found, strict=True), kinds, strict=True)], names=names)
        if len(words.known) > CACHED_WORDS:
            words.clear()
        return_memory()

    return docs.select("row", F.col("text").cast("binary").alias("text")).mapInArrow(cut, PIECES)


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill `capacity` exactly with two or three of the lengths; 0 fills a missing third place."""
    there = np.zeros(capacity + 1, dtype=bool)
    there[lengths] = True
    there[0] = True
    lengths = np.unique(lengths)
    found = []
    for a in lengths[lengths < capacity]:
        b = lengths[(lengths <= a) & (2 * lengths >= capacity - a) & (lengths <= capacity - a)]
        b = b[there[capacity - a - b]]
        found.append(np.stack([np.full(len(b), a), b, capacity - a - b], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)


def fit_repeats(ways: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """Repeat count of each pattern by non-negative least squares against the histogram.

    Accelerated projected gradient. A pattern touches three lengths, so one
    step costs a gather and a count.
    """
    used = ways > 0
    touched = np.bincount(ways[used], minlength=len(histogram))
    rate = 1.0 / max(1.0, 3.0 * touched.max(initial=1))
    x = y = np.zeros(len(ways))
    momentum = 1.0
    for _ in range(steps):
        made = np.bincount(ways.ravel(), weights=np.repeat(y, 3), minlength=len(histogram))
        gap = histogram - made
        gap[0] = 0
        new = np.maximum(0, y + rate * gap[ways].sum(axis=1))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def pack_histogram(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how many sequences each fills, using up histogram[length] pieces of every length."""
    left = histogram.astype(np.int64).copy()
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    ways = patterns(np.flatnonzero(left), capacity)
    if len(ways):
        total = np.floor(np.cumsum(fit_repeats(ways, left.astype(float))) + 0.5).astype(np.int64)
        repeats = np.diff(total, prepend=0)
        for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            way = tuple(int(x) for x in ways[i] if x)
            fits = min([int(repeats[i]), *(int(left[x]) // way.count(x) for x in way)])
            if fits > 0:
                plan.append((way, fits))
                for x in way:
                    left[x] -= fits
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for gap in sorted(g for g in open_bins if g >= length):
            while count and open_bins[gap]:
                way, bins = open_bins[gap].pop()
                most = gap // length
                full = min(bins, count // most)
                if full:
                    open_bins[gap - most * length].append((way + (length,) * most, full))
                    count -= full * most
                if full < bins:
                    if count and count < most:
                        open_bins[gap - count * length].append((way + (length,) * count, 1))
                        full, count = full + 1, 0
                    if full < bins:
                        open_bins[gap].append((way, bins - full))
        most = capacity // length
        if count // most:
            open_bins[capacity - most * length].append(((length,) * most, count // most))
        if count % most:
            open_bins[capacity - count % most * length].append(((length,) * (count % most), 1))
    return plan + [x for bins in open_bins.values() for x in bins]


def places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first rank, first sequence and offset, sorted."""
    taken: dict[int, int] = defaultdict(int)
    found, sequence = [], 0
    for way, bins in plan:
        offset = 0
        for length in way:
            found.append((length, taken[length], sequence, offset))
            taken[length] += bins
            offset += length
        sequence += bins
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, rows_in_window: int = 20_000) -> DataFrame:
    """Place every document's tokens in sequences of at most `length` ids.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. Other columns of `docs` are ignored. Documents longer than a sequence are cut
    into full pieces and a last shorter one; others stay whole. A null text is
    empty and takes one place for its end id. Repeated rows are packed one by
    one. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("row"), "text")
    pieces = keep(token_pieces(rows, tokenizer, length).withColumnRenamed("row", "doc_id").withColumn("_row", F.monotonically_increasing_id()))
    histogram = np.zeros(length + 1, dtype=np.int64)
    for size, count in pieces.groupBy("length").count().collect():
        histogram[size] = count
    table = docs.sparkSession.sparkContext.broadcast(places(pack_histogram(histogram, length)))
    ranked = running_start(pieces, ["length"], "_row", F.lit(1), "_rank",
                           parts_for(histogram.max(), rows_in_window)).drop("_row")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, ranks, sequences, offsets = table.value.T if len(table.value) else np.zeros((4, 1), dtype=np.int64)
        first = np.searchsorted(sizes, np.arange(length + 2))
        for batch in batches:
            size, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            at = np.empty(len(size), dtype=np.int64)
            for one in np.unique(size):
                own = size == one
                a, b = first[one], first[one + 1]
                at[own] = a + np.searchsorted(ranks[a:b], rank[own], side="right") - 1
            names = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                names=[*names, "sequence_id", "offset"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    packed = ranked.mapInArrow(place, f"{kept}, sequence_id long, offset long")
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 word-piece ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, path)
