"""Passages that occur in several documents, found with suffix arrays.

A string of 50 bytes or more that two documents share has the same anchors in
both: in every window of 50 bytes, the 20-byte run with the smallest key is an
anchor. So only suffixes that start at an anchor are needed, about one in
sixteen, and those of one anchor can be sorted without looking at the rest.

For each anchor found in two documents, its suffixes are sorted and the lengths
of common prefixes between neighbours are scanned with a stack. That gives the
tree of all common-prefix intervals. The same scan over the text to the left
splits each interval where the left neighbours differ. What is left are maximal
repeats: no occurrence set can be extended by a byte on either side without
losing a member, up to the bytes that the 50-byte windows around the anchor can
reach. Longer passages appear as overlapping repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_keys import FRAGMENT_BYTES, SLICE_BYTES, shared_keys, short_keys, text_bytes
from .staging import keep, parts_for
from .text_arrays import TextBlock, mix, slices

LEAST = 50
ANCHOR = 20
BUCKET_BYTES = 4 << 20


def anchors(block: TextBlock, least: int = LEAST, width: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and key of every anchor: the leftmost smallest run of each window.

    Smallest runs have small keys, so these are mixed once more. Else nearly half
    of all anchors would fall into the first of many fragments of the key range.
    """
    n = len(block.data)
    if n < least:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),)
    starts = np.arange(n - width + 1)
    keys = block.keys(starts, starts + width)
    low = np.uint64((1 << n.bit_length()) - 1)
    best = keys & ~low | starts.astype(np.uint64)
    span, reach = least - width + 1, 1
    while 2 * reach <= span:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < span:
        best = np.minimum(best[: len(best) - (span - reach)], best[span - reach :])
    inside = np.zeros(n + 1, dtype=np.int64)
    long = block.ends - block.starts >= least
    inside[block.starts[long]] += 1
    inside[block.ends[long] - least + 1] -= 1
    places = best[np.cumsum(inside)[: len(best)] > 0] & low
    if len(places):
        places = places[np.concatenate([[True], places[1:] != places[:-1]])]
    places = places.astype(np.int64)
    return np.searchsorted(block.ends, places), places, mix(keys[places])


def _distinct_anchors(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    owners, _, keys = anchors(TextBlock(texts))
    _, first = np.unique(mix(keys + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return owners[first], keys[first]


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def prefix_intervals(strings: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals of sorted strings with a common prefix of `least` bytes or more: length, first, end.

    Each is as long as its prefix allows. Read from a stack in one scan of the
    neighbours' common prefixes.
    """
    stack: list[tuple[int, int]] = []
    for i in range(1, len(strings) + 1):
        shared = common_prefix(strings[i - 1], strings[i]) if i < len(strings) else -1
        first = i - 1
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            yield length, first, i
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def maximal_repeats(found: list[tuple[bytes, bytes, int, int]], least: int = LEAST) -> Iterator[tuple[int, int, list[int]]]:
    """Maximal repeats among the occurrences of an anchor: bytes to the left, bytes to the right, members.

    `found` holds, sorted, the text right of the anchor's start, the reversed
    text left of it, and two more fields that are not read.
    """
    right, left = [x[0] for x in found], [x[1] for x in found]
    if right[0] == right[-1] and min(left) == max(left):
        if len(right[0]) + len(left[0]) >= least:
            yield len(left[0]), len(right[0]), list(range(len(found)))
        return
    for length, first, end in prefix_intervals(right, 0):
        members = sorted(range(first, end), key=left.__getitem__)
        for before, a, b in prefix_intervals([left[i] for i in members], max(0, least - length)):
            own = members[a:b]
            if common_prefix(right[min(own)], right[max(own)]) == length:
                yield before, length, own


OCCURRENCES = "repeat long, doc_id long, start long, length long, first_doc long"


def repeated_passages(docs: DataFrame, least: int = LEAST, later_only: bool = False,
                      total_bytes: int | None = None) -> DataFrame:
    """All occurrences of maximal repeats that two or more documents share.

    `docs` has doc_id (a long, never null) and text (binary). Returns repeat (a
    key of the repeated bytes), doc_id, start and length in bytes, and first_doc,
    the smallest doc_id with that repeat. Contexts that are equal in one batch
    are settled there, and only the smallest document's go on, once, so a passage
    that a third of all documents hold is no burden to its task.

    With `later_only`, the repeats around one anchor come as one row for each
    document that is not the first to have them, and repeat is 0. `total_bytes`
    saves counting the texts where their size is known.
    """
    size = text_bytes(docs) if total_bytes is None else total_bytes
    fragments, buckets = parts_for(size, FRAGMENT_BYTES), parts_for(size, BUCKET_BYTES)
    reach = least - ANCHOR
    shared = shared_keys(docs, _distinct_anchors, fragments)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_numpy()
            keys_of = batch.column("keys").to_pylist()
            for a, b in slices(texts, SLICE_BYTES):
                block = TextBlock(texts[a:b])
                owners, places, keys = anchors(block, least)
                known = [np.frombuffer(x, dtype=np.uint64) for x in keys_of[a:b]]
                in_text = lambda k, o: mix(k + o.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                wanted = in_text(np.concatenate(known), np.repeat(np.arange(b - a), [len(x) for x in known]))
                taken = np.isin(in_text(short_keys(keys, fragments), owners), wanted)
                owners, places, keys = owners[taken], places[taken], keys[taken]
                low = np.maximum(places - reach, block.starts[owners])
                high = np.minimum(places + least, block.ends[owners])
                documents = ids[a:b][owners]
                whole = mix(block.keys(low, high) + (places - low).astype(np.uint64))
                order = np.lexsort((documents, whole))
                new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])[: len(order)]
                smallest = np.empty_like(documents)
                smallest[order] = documents[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else 0
                ahead = smallest == documents
                data = block.data.tobytes()
                starts = (np.where(ahead, places, low) - block.starts[owners])[order]
                one = np.flatnonzero(new | ~ahead[order])
                starts = pa.ListArray.from_arrays(np.append(one, len(order)).astype(np.int32), pa.array(starts))
                owners, places, keys, low, high, documents, whole, smallest, ahead = (
                    x[order][one] for x in (owners, places, keys, low, high, documents, whole, smallest, ahead))
                bounds = zip(low.tolist(), places.tolist(), high.tolist(), ahead.tolist(), strict=True)
                around = [(data[x:y][::-1], data[y:z]) if go else (None, None) for x, y, z, go in bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)),
                        pa.array(np.where(ahead, keys, whole).view(np.int64)),
                        pa.array(documents),
                        starts,
                        pa.array([x for _, x in around], pa.binary()),
                        pa.array([x for x, _ in around], pa.binary()),
                        pa.array(high - low, mask=ahead),
                        pa.array(smallest, mask=ahead),
                    ],
                    names=["bucket", "key", "doc_id", "starts", "right", "left", "length", "first_doc"],
                )

    def scan(table: pa.Table) -> pa.Table:
        names = ["repeat", "doc_id", "start", "length", "first_doc"]
        settled = table.filter(table["right"].is_null())
        start = settled["starts"].combine_chunks().flatten()
        settled = pa.table([settled["key"], settled["doc_id"], start, settled["length"], settled["first_doc"]], names=names)
        table = table.filter(table["right"].is_valid())
        order = np.argsort(table["key"].to_numpy(), kind="stable")
        columns = [table[c].take(pa.array(order)).to_pylist() for c in ("key", "right", "left", "doc_id", "starts")]
        rows: list[tuple[int, int, int, int, int]] = []
        for _, group in groupby(zip(*columns, strict=True), key=itemgetter(0)):
            found = sorted(x[1:] for x in group)
            if len(found) < 2 or min(x[2] for x in found) == max(x[2] for x in found):
                continue
            widest: dict[int, tuple[int, int, int]] = {}
            for before, after, members in maximal_repeats(found, least):
                first = min(found[i][2] for i in members)
                if later_only:
                    for i in members:
                        if found[i][2] > first:
                            left, right, owner = widest.get(i, (0, 0, first))
                            widest[i] = max(left, before), max(right, after), min(owner, first)
                elif any(found[i][2] != first for i in members):
                    right, left, _, _ = found[members[0]]
                    repeat = xxhash.xxh64_intdigest(left[:before][::-1] + right[:after]) - (1 << 63)
                    rows.extend((repeat, found[i][2], start - before, before + after, first) for i in members for start in found[i][3])
            rows.extend((0, found[i][2], start - x, x + y, first) for i, (x, y, first) in widest.items() for start in found[i][3])
        made = pa.table([pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else [[]] * 5)], names=names)
        return pa.concat_tables([settled.cast(made.schema), made])

    sent = docs.join(shared, "doc_id").mapInArrow(
        send, "bucket int, key long, doc_id long, starts array<long>, right binary, left binary, length long, first_doc long")
    return sent.groupBy("bucket").applyInArrow(scan, OCCURRENCES)


def _whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span widened to the bounds of the UTF-8 characters that it touches."""
    while 0 < start < len(text) and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _cut(batches: Iterator[pa.RecordBatch], characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            text, kept, removed, runs, at = text or b"", [], 0, 0, 0
            bounds = [(x["start"], x["end"]) for x in spans or ()]
            if characters:
                bounds = [_whole_characters(text, *x) for x in bounds]
            for start, end in sorted(bounds):
                if start > at or not runs:
                    kept.append(text[at:start])
                    runs += 1
                    at = start
                removed += max(0, end - at)
                at = max(at, end)
            kept.append(text[at:])
            found.append((len(text), removed, runs, b"".join(kept)))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, k) for x, k in zip(zip(*found, strict=True) if found else [[]] * 4, kinds, strict=True))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, least: int = LEAST, characters: bool = False) -> DataFrame:
    """What is left of every text once passages of earlier documents are removed.

    A byte goes if a string of `least` bytes around it also starts in a document
    with a smaller doc_id. Returns doc_id, n_bytes, n_removed, n_spans (removed
    runs) and kept (the bytes that stay, joined). A null text is empty. Rows
    without doc_id are left out; other columns are ignored. Rows that share a
    doc_id count as one document and are not held against each other. Exact
    copies of a whole text are found by digest and stay out of the search. With
    `characters`, a character of which some bytes go is removed as a whole.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    digests = keep(docs.select("doc_id", F.md5("text").alias("digest"), size.alias("size")).where(f"size >= {least}"))
    total = digests.agg(F.sum("size")).first()[0] or 0
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_doc"))
    first_only = docs.join(first.select(F.col("first_doc").alias("doc_id")).distinct(), "doc_id")
    copies = digests.join(first, "digest").where("doc_id > first_doc").select("doc_id", F.lit(0).cast("long").alias("start"), "size")
    spans = (
        repeated_passages(first_only, least, later_only=True, total_bytes=total).where("doc_id > first_doc").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
        .union(copies).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return docs.join(spans, "doc_id", "left").mapInArrow(
        lambda batches: _cut(batches, characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def texts_without_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Documents with repeated passages cut out; those with no word left go. Columns as in `docs`.

    A character of which a cut removed some bytes goes as a whole. Texts from
    which nothing is cut stay as they are.
    """
    kept = without_repeats(docs, least, characters=True).select("doc_id", F.col("kept").cast("string").alias("_kept"))
    return (
        docs.join(kept, "doc_id").withColumn("text", F.col("_kept"))
        .where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
    )


def document_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    left = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
