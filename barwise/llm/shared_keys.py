"""Find which keys of a document also occur in another document.

Documents have many 64-bit keys (of word runs or byte runs) and nearly all of
them are unique. The key range is cut into fragments and each fragment is
checked on its own, on packed arrays. Only keys that are shared come back.

Keys are cut to 32 bits within a fragment on the way, so a few unshared keys
may come back too. Callers treat the result as a filter and test what is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import mix, slices

SLICE_BYTES = 2 << 20
FRAGMENT_BYTES = 16 << 20
HELD_COUNTS = 2_000_000
BLOCK_FRAGMENTS = 2
KeysOf = Callable[[list[bytes | None]], tuple[np.ndarray, np.ndarray]]


def short_keys(keys: np.ndarray, fragments: int) -> np.ndarray:
    """The fragment number above the low 32 bits of each key."""
    fragment = (keys >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
    return fragment << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _by_document(documents: np.ndarray, keys: np.ndarray, only_count: bool) -> tuple[np.ndarray, list[bytes]]:
    """Each document once, with its keys packed, or only their number."""
    if only_count:
        ids, times = np.unique(documents, return_counts=True)
        return ids, [x.tobytes() for x in times]
    order = np.argsort(documents, kind="stable")
    ids, first = np.unique(documents[order], return_index=True)
    packed = keys[order]
    return ids, [x.tobytes() for x in np.split(packed, first[1:])] if len(ids) else []


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each fragment, from batches sorted by fragment."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cuts = np.flatnonzero(np.diff(batch.column("fragment").to_numpy())) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(batch)]):
            part = batch.slice(a, b - a)
            if held and held[0].column("fragment")[0] != part.column("fragment")[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _added(documents: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document once, with its counts added up."""
    ids, same = np.unique(documents, return_inverse=True)
    return ids, np.bincount(same, weights=shared, minlength=len(ids)).astype(np.int64)


def _in_blocks(counts: list[pa.Table], blocks: int) -> pa.RecordBatch:
    """The summed counts of some fragments, packed by block of documents."""
    table = pa.concat_tables(counts)
    ids, shared = _added(table["doc_id"].to_numpy(), table["shared"].to_numpy())
    return pa.RecordBatch.from_arrays(_packed(ids, shared, blocks), names=["block", "documents", "shared"])


def _packed(documents: np.ndarray, values: np.ndarray, blocks: int) -> list[pa.Array]:
    """Block numbers, and for each the packed documents and values that belong to it."""
    block = (mix(documents.view(np.uint64)) % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    there, first = np.unique(block[order], return_index=True)
    parts = lambda x: [p.tobytes() for p in np.split(x[order], first[1:])] if len(there) else []
    return [pa.array(there), pa.array(parts(documents), pa.binary()), pa.array(parts(values), pa.binary())]


def _sum_block(table: pa.Table) -> pa.Table:
    ids, shared = _added(*(np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("documents", "shared")))
    return pa.table({"doc_id": ids, "shared": shared})


def _keys_of_block(table: pa.Table) -> pa.Table:
    """Each document of a block once, with all its keys."""
    documents = np.frombuffer(b"".join(table["documents"].to_pylist()), np.int64)
    ids, packed = _by_document(documents, np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64), False)
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "keys": pa.array(packed, pa.binary())})


def shared_keys(docs: DataFrame, keys_of: KeysOf, fragments: int, only_count: bool = False) -> DataFrame:
    """Per document: doc_id, and in `keys` packed short keys that another document has as well.

    `docs` has doc_id (a long) and text (binary). `keys_of` gives the text
    numbers and keys of some texts, without repeats in a text. Each document with
    shared keys has one row.
    Keys found twice in one batch are settled there and leave it once, so a key
    that a third of all documents hold sends one entry for each batch. With
    `only_count`, `shared` has their number instead. What a fragment finds is sent
    packed by block of documents, where the finds of all fragments come together.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_numpy(zero_copy_only=False)
            for a, b in slices(texts, SLICE_BYTES):
                owners, keys = keys_of(texts[a:b])
                keys = short_keys(keys, fragments)
                order = np.argsort(keys, kind="stable")
                keys, documents = keys[order], ids[a:b][owners[order]]
                twice = np.zeros(len(keys) + 1, dtype=bool)
                twice[1:-1] = keys[1:] == keys[:-1]
                settled = twice[1:] | twice[:-1]
                known, packed = _by_document(documents[settled], keys[settled], only_count)
                single = ~twice[:-1]
                keys, documents, settled = keys[single], documents[single], settled[single]
                bounds = np.searchsorted(keys >> np.uint64(32), np.arange(fragments + 1, dtype=np.uint64))
                there = np.flatnonzero(np.diff(bounds)).tolist()
                parts = [slice(bounds[k], bounds[k + 1]) for k in there]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([*there, *(int(x) % fragments for x in known)], pa.int32()),
                        pa.array([*([None] * len(there)), *known.tolist()], pa.int64()),
                        pa.array([*(keys[p].astype(np.uint32).tobytes() for p in parts), *packed], pa.binary()),
                        pa.array([*(np.packbits(settled[p]).tobytes() for p in parts), *([None] * len(known))], pa.binary()),
                        pa.array([*(documents[p][~settled[p]].tobytes() for p in parts), *([None] * len(known))], pa.binary()),
                    ],
                    names=["fragment", "doc_id", "keys", "settled", "documents"],
                )

    def meet(fragment: int, table: pa.Table) -> pa.Table:
        known = table.filter(table["doc_id"].is_valid())
        found: list[tuple] = []
        keys, documents = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        alone = [np.zeros(0, bool)]
        for row in table.filter(table["doc_id"].is_null()).select(["keys", "settled", "documents"]).to_pylist():
            own = np.frombuffer(row["keys"], dtype=np.uint32)
            single = np.unpackbits(np.frombuffer(row["settled"], np.uint8), count=len(own)) == 0
            owner = np.zeros(len(own), dtype=np.int64)
            owner[single] = np.frombuffer(row["documents"], dtype=np.int64)
            keys.append(own), documents.append(owner), alone.append(single)
        keys, documents, alone = np.concatenate(keys), np.concatenate(documents), np.concatenate(alone)
        order = np.argsort(keys, kind="stable")
        keys, documents, alone = keys[order], documents[order], alone[order]
        same = np.zeros(len(keys) + 1, dtype=bool)
        same[1:-1] = keys[1:] == keys[:-1]
        shared = (same[1:] | same[:-1]) & alone
        before, settled = known["doc_id"].to_numpy(), known["keys"].to_pylist()
        if only_count:
            ids, times = np.unique(documents[shared], return_counts=True)
            ids, times = _added(np.concatenate([ids, before]), np.concatenate([times, np.frombuffer(b"".join(settled), np.int64)]))
            return pa.table({"doc_id": pa.array(ids, pa.int64()), "shared": pa.array(times)})
        documents = np.concatenate([documents[shared], np.repeat(before, [len(x) // 8 for x in settled])])
        keys = np.concatenate([keys[shared].astype(np.uint64) | np.uint64(fragment << 32), np.frombuffer(b"".join(settled), np.uint64)])
        return pa.Table.from_arrays(_packed(documents, keys, blocks), names=["block", "documents", "keys"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for table in _fragments(batches):
            held.append(meet(table["fragment"][0].as_py(), table))
            if sum(map(len, held)) > HELD_COUNTS:
                yield _in_blocks(held, blocks)
                held = []
        if held:
            yield _in_blocks(held, blocks)

    blocks = fragments * BLOCK_FRAGMENTS
    sent = docs.mapInArrow(send, "fragment int, doc_id long, keys binary, settled binary, documents binary")
    if only_count:
        counts = sent.repartition("fragment").sortWithinPartitions("fragment").mapInArrow(tally, "block int, documents binary, shared binary")
        return counts.groupBy("block").applyInArrow(_sum_block, "doc_id long, shared long")
    found = sent.groupBy("fragment").applyInArrow(
        lambda key, table: meet(key[0].as_py(), table), "block int, documents binary, keys binary")
    return found.groupBy("block").applyInArrow(_keys_of_block, "doc_id long, keys binary")


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
