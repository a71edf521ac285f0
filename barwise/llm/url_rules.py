"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule is a host and the start of a path, like `example.com/en/`. It fits that
host and its subdomains. The rules are written once to a file of sorted 64-bit
xxhash keys followed by the full strings. Spark hands the file to every
executor, tasks memory-map it, and each batch of URLs is answered by one binary
search. A hit counts only if the stored string is equal, so two strings with
the same digest cannot be confused.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERDICTS = ("allow", "block")
HOST_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
_HOST_END = re.compile(rb"[/?#]")
_PATH_END = re.compile(rb"[?#]")


def split_url(url: bytes | None) -> tuple[bytes, bytes]:
    """Host with A to Z lower-cased, and path. Both are empty without a `://`."""
    _, found, rest = (url or b"").partition(b"://")
    if not found:
        return b"", b""
    end = _HOST_END.search(rest)
    host, rest = (rest[: end.start()], rest[end.start() :]) if end else (rest, b"")
    return host.lower(), _PATH_END.split(rest, maxsplit=1)[0]


def write_index(rules: Iterable[tuple[str, str]], path: str) -> None:
    """Write (verdict, rule) pairs as sorted digests, string bounds, verdicts and strings.

    Of equal rules with different verdicts, `block` holds.
    """
    known: dict[bytes, int] = {}
    for verdict, rule in rules:
        host, slash, rest = rule.encode().partition(b"/")
        text = host.lower() + slash + rest
        known[text] = max(known.get(text, 0), VERDICTS.index(verdict))
    found = sorted((xxhash.xxh64_intdigest(text), text, verdict) for text, verdict in known.items())
    bounds = np.cumsum([0, *(len(text) for _, text, _ in found)], dtype=np.uint64)
    lengths = sorted({len(text) - text.index(b"/") if b"/" in text else 0 for _, text, _ in found})
    with open(path, "wb") as out:
        np.array([len(found), len(lengths)], dtype=np.uint64).tofile(out)
        np.array(lengths, dtype=np.uint64).tofile(out)
        np.array([key for key, _, _ in found], dtype=np.uint64).tofile(out)
        bounds.tofile(out)
        np.array([verdict for _, _, verdict in found], dtype=np.uint8).tofile(out)
        out.write(b"".join(text for _, text, _ in found))


class DigestIndex:
    """A memory-mapped file of `write_index`."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        n, lengths = (int(x) for x in data[:16].view(np.uint64))
        numbers = data[16 : 16 + 8 * (lengths + 2 * n + 1)].view(np.uint64)
        self.path_lengths = [int(x) for x in numbers[:lengths]]
        self.keys, self.bounds = numbers[lengths : lengths + n], numbers[lengths + n :]
        rest = data[16 + 8 * len(numbers) :]
        self.verdicts, self.strings = rest[:n], rest[n:]

    def find(self, texts: list[bytes]) -> list[int]:
        """Number of the rule equal to each text, or -1."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, texts), dtype=np.uint64, count=len(texts))
        at = np.searchsorted(self.keys, keys)
        hit = at < len(self.keys)
        hit[hit] = self.keys[at[hit]] == keys[hit]
        found = [-1] * len(texts)
        for i in np.flatnonzero(hit):
            k = int(at[i])
            while k < len(self.keys) and self.keys[k] == keys[i]:
                if self.string(k) == texts[i]:
                    found[i] = k
                    break
                k += 1
        return found

    def string(self, k: int) -> bytes:
        return self.strings[int(self.bounds[k]) : int(self.bounds[k + 1])].tobytes()

    def judge(self, pages: list[tuple[bytes, bytes]]) -> list[int]:
        """Number of the longest rule that fits each (host, path), or -1."""
        texts: list[bytes] = []
        owners: list[int] = []
        for i, (host, path) in enumerate(pages):
            while host:
                for length in self.path_lengths:
                    if length <= len(path):
                        texts.append(host + path[:length])
                        owners.append(i)
                host = host.partition(b".")[2]
        best = [(0, -1)] * len(pages)
        for i, text, k in zip(owners, texts, self.find(texts), strict=True):
            if k >= 0:
                best[i] = max(best[i], (len(text), k))
        return [k for _, k in best]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", otherwise: str = "allow",
               keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Host, path, deciding rule and verdict of every row, beside the columns in `keep`.

    A rule fits if the URL's host is the rule's or a subdomain of it and the path
    starts with the rule's. The longest rule decides; without one the rule is
    null and `otherwise` is the verdict. A null URL or one without `://` has an
    empty host and path and no rule. Repeated rows are answered one by one.
    """
    spark: SparkSession = pages.sparkSession
    name = f"url-rules-{uuid.uuid4().hex}"
    local = os.path.join(tempfile.mkdtemp(), name)
    write_index(rules, local)
    spark.sparkContext.addFile(local)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(x) for x in batch.column("_url").to_pylist()]
            found = index.judge(parts)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in keep),
                    pa.array([host for host, _ in parts], pa.binary()),
                    pa.array([path for _, path in parts], pa.binary()),
                    pa.array([index.string(k) if k >= 0 else None for k in found], pa.binary()),
                    pa.array([VERDICTS[index.verdicts[k]] if k >= 0 else otherwise for k in found], pa.string()),
                ],
                names=[*keep, "host", "path", "rule", "verdict"],
            )

    taken = pages.select(*keep, F.col(url).cast("binary").alias("_url"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in taken.schema if f.name != "_url")
    return taken.mapInArrow(answer, f"{kept}, host binary, path binary, rule binary, verdict string").withColumns(
        {c: F.col(c).cast("string") for c in ("host", "path", "rule")}
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page judged by the host rules; pages without a rule are allowed."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), HOST_RULES)
