"""Which licences a text names or carries.

Two kinds of findings come together. A licence is named where its name stands
word for word. A notice, such as the first paragraph of a licence, is found
through its rare words:

1. One pass counts in how many documents each word of the notices occurs.
2. The rarest words of every notice go into an index of their places in it.
3. Rare words of a text are looked up there. A word's place in the text less its
   place in the notice is where the notice would start; words that agree on that,
   give or take a few added or dropped words, make a candidate.
4. A candidate counts if the notice's key phrases stand within its reach.

The index has one entry for each rare word of the notices, so it never grows
with the corpus, and a text without any of these words costs one lookup a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .license_notices import NAMED, NOTICES, Notice
from .text_arrays import TextBlock, slices

RARE_WORDS = 8
SLACK = 12
LEAST_SHARE = 0.5
NAMED_SCORE = 0.5

# Words are runs of a-z, 0-9 and non-ASCII characters, after case folding.
BETWEEN_WORDS = np.ones(256, dtype=bool)
BETWEEN_WORDS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def word_keys(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Key of every word, and the number of its text."""
    block = TextBlock(list(texts), fold=True)
    starts, ends, owners = block.words(BETWEEN_WORDS)
    return block.keys(starts, ends), owners


def phrase_key(phrase: str) -> np.ndarray:
    return word_keys([phrase.encode()])[0]


def places(keys: np.ndarray, owners: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand one after another in one text."""
    last = len(keys) - len(phrase) + 1
    if last <= 0:
        return np.zeros(0, dtype=np.int64)
    found = np.flatnonzero(keys[:last] == phrase[0])
    for i in range(1, len(phrase)):
        found = found[keys[found + i] == phrase[i]]
    return found[owners[found] == owners[found + len(phrase) - 1]]


class NoticeIndex:
    """Places of the notices' rarest words, and the keys of their phrases.

    `documents_with` gives the number of documents that hold a word's key.
    """

    def __init__(self, notices: Sequence[Notice], documents: int, documents_with: dict[int, int]):
        self.labels = [n.label for n in notices]
        self.phrases = [[phrase_key(p) for p in n.phrases] for n in notices]
        self.lengths = []
        postings = []
        for number, notice in enumerate(notices):
            words = phrase_key(notice.text)
            self.lengths.append(len(words))
            weight = {int(w): np.log((documents + 1) / (documents_with.get(int(w), 0) + 1)) + 1e-6 for w in words}
            rare = sorted(weight, key=lambda w: (-weight[w], w))[:RARE_WORDS]
            whole = sum(weight[w] for w in rare)
            postings += [(int(w), number, place, weight[int(w)] / whole) for place, w in enumerate(words) if int(w) in rare]
        postings.sort()
        self.words = np.array([p[0] for p in postings], dtype=np.uint64)
        self.notice = np.array([p[1] for p in postings], dtype=np.int64)
        self.place = np.array([p[2] for p in postings], dtype=np.int64)
        self.share = np.array([p[3] for p in postings])

    def candidates(self, keys: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Text number, notice, first and last possible start (places among all words), and share of its rare words found."""
        first, end = np.searchsorted(self.words, keys), np.searchsorted(self.words, keys, side="right")
        hits = np.flatnonzero(end > first)
        times = (end - first)[hits]
        word = np.repeat(hits, times)
        entry = np.repeat(first[hits] - np.cumsum(times) + times, times) + np.arange(len(word))
        start = word - self.place[entry]
        order = np.lexsort((start, self.notice[entry], owners[word]))
        word, entry, start = word[order], entry[order], start[order]
        text, notice = owners[word], self.notice[entry]
        new = np.ones(len(word), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (notice[1:] != notice[:-1]) | (start[1:] - start[:-1] > SLACK)
        group = np.cumsum(new) - 1
        # A rare word counts once for each candidate, however often it stands there.
        _, once = np.unique(group * len(self.words) + first[word], return_index=True)
        shares = np.bincount(group[once], weights=self.share[entry[once]], minlength=int(new.sum()))
        firsts = np.flatnonzero(new)
        lasts = np.append(firsts[1:], len(word)) - 1
        for g in np.flatnonzero(shares >= LEAST_SHARE):
            yield int(text[firsts[g]]), int(notice[firsts[g]]), int(start[firsts[g]]), int(start[lasts[g]]), min(1.0, float(shares[g]))

    def notices_in(self, keys: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """Text number, label and share of every candidate whose key phrases are all in reach."""
        found: dict[tuple[int, int], np.ndarray] = {}
        for text, notice, low, high, share in self.candidates(keys, owners):
            for i, phrase in enumerate(self.phrases[notice]):
                if (notice, i) not in found:
                    found[notice, i] = places(keys, owners, phrase)
                there = found[notice, i]
                a, b = np.searchsorted(there, [low - SLACK, high + self.lengths[notice] + SLACK])
                if not (owners[there[a:b]] == text).any():
                    break
            else:
                yield text, self.labels[notice], share


def documents_with_words(docs: DataFrame, words: np.ndarray) -> tuple[int, dict[int, int]]:
    """Number of documents, and for each of some words (ascending keys) in how many of them it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, dtype=np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            total[-1] += len(texts)
            for a, b in slices(texts):
                keys, owners = word_keys(texts[a:b])
                place = np.minimum(np.searchsorted(words, keys), len(words) - 1)
                there = words[place] == keys
                seen = np.unique(owners[there] * len(words) + place[there])
                total[:-1] += np.bincount(seen % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    rows = docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    return counts.get(len(words), 0), {int(w): counts.get(i, 0) for i, w in enumerate(words)}


def scan_licenses(docs: DataFrame, named: dict[str, str] = NAMED, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licences named in, or carried by, every text.

    `docs` has doc_id and text; other columns are ignored. Words are runs of
    letters A to Z in either case, digits and non-ASCII characters. Returns
    doc_id, n_words, n_base (places where a licence is named), first_word and
    last_word (the first and last such place, counted in words from 0),
    base_labels (of named licences), labels (those and the notices'), both
    sorted and joined by commas, and score: the largest share of a notice's rare
    words found in place, 0.5 at least if a licence is named, else 0.

    A null or empty text has no words, no labels and null places. Every row has
    its own result, repeated ones and those without doc_id included. An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    vocabulary = np.unique(word_keys([n.text.encode() for n in notices])[0])
    index = NoticeIndex(notices, *documents_with_words(docs.select("text"), vocabulary))
    names = [(phrase_key(phrase), label) for phrase, label in named.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                keys, owners = word_keys(texts[a:b])
                first = np.searchsorted(owners, np.arange(b - a + 1))
                base: list[set[str]] = [set() for _ in range(b - a)]
                stands: list[list[int]] = [[] for _ in range(b - a)]
                for phrase, label in names:
                    for place in places(keys, owners, phrase).tolist():
                        base[owners[place]].add(label)
                        stands[owners[place]].append(place - int(first[owners[place]]))
                labels = [set(x) for x in base]
                score = [NAMED_SCORE if x else 0.0 for x in base]
                for text, label, share in index.notices_in(keys, owners):
                    labels[text].add(label)
                    score[text] = max(score[text], share)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.array(np.diff(first)),
                        pa.array([len(x) for x in stands], pa.int64()),
                        pa.array([min(x, default=None) for x in stands], pa.int64()),
                        pa.array([max(x, default=None) for x in stands], pa.int64()),
                        pa.array([",".join(sorted(x)) for x in base], pa.string()),
                        pa.array([",".join(sorted(x)) for x in labels], pa.string()),
                        pa.array(score, pa.float64()),
                    ],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    return docs.mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
