"""Text quality learned from overlapping heuristics instead of hand-made labels.

A few labellers look at each text from one side (capitals, symbols, repeats,
punctuation, ...) and vote poor, good or nothing. Expectation-maximisation
estimates how accurate each labeller is from how they agree, and gives each
vote pattern a probability of being good. These soft labels train a linear
scorer on hashed features of words and word shapes, which then also judges
texts on which the labellers are silent or at odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import keep
from .text_arrays import TextBlock, slices, window_keys
from .text_stats import text_counts

FEATURE_BITS = 16
TRAINING_TEXTS = 5_000

_CAPITAL, _SMALL, _DIGIT, _OTHER = 1, 2, 3, 4
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[ord("A") : ord("Z") + 1] = _CAPITAL
_KIND[ord("a") : ord("z") + 1] = _SMALL
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[0x80:] = _SMALL
#: Letters become one of two signs, digits 0; punctuation stays.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[_KIND == _CAPITAL] = ord("A")
_SHAPE[_KIND == _SMALL] = ord("a")
_SHAPE[_KIND == _DIGIT] = ord("0")

#: Each labeller: the share it looks at, up to where it votes good, and from where it votes poor.
LABELLERS = {
    "capitals": (0.15, 0.5),
    "symbols": (0.02, 0.15),
    "repeated_words": (0.3, 0.8),
    "repeated_lines": (0.3, 0.8),
    "exclamations": (0.05, 0.3),
    "bare_signs": (0.05, 0.2),
    "stutter": (0.02, 0.08),
}


def labeller_votes(block: TextBlock) -> np.ndarray:
    """Votes of every labeller on every text: 1 good, 0 poor, 2 nothing; texts without words get poor votes."""
    counts = text_counts(block)
    words = np.maximum(counts["n_words"], 1)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.append(block.starts, len(flags))])
    starts, ends, owners = block.words()
    keys = block.keys(starts, ends)
    capitals, small = per_text(_KIND[block.data] == _CAPITAL), per_text(_KIND[block.data] == _SMALL)
    letters = np.concatenate([[0], np.cumsum(_KIND[block.data] != _OTHER)])
    bare = np.bincount(owners[letters[ends] == letters[starts]], minlength=len(words))
    lines = np.maximum(per_text(block.data == 10), 1)
    shares = {
        "capitals": capitals / np.maximum(capitals + small, 1),
        "symbols": counts["n_symbols"] / words,
        "repeated_words": counts["n_repeat_words"] / words,
        "repeated_lines": counts["n_dup_lines"] / lines,
        "exclamations": per_text(block.data == ord("!")) / words,
        "bare_signs": bare / words,
        "stutter": np.bincount(owners[1:][(keys[1:] == keys[:-1]) & (owners[1:] == owners[:-1])], minlength=len(words)) / words,
    }
    votes = np.stack([np.select([shares[name] <= good, shares[name] >= poor], [1, 0], 2) for name, (good, poor) in LABELLERS.items()], axis=1)
    votes[counts["n_words"] == 0] = 0
    return votes


def fit_labellers(votes: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Probability that each vote pattern means a good text, by expectation-maximisation.

    Poor texts come in kinds that hardly overlap, so there is one hidden class
    for good texts and one for each labeller's kind of poor text. In each class
    every labeller has its own chance to vote poor, good or nothing; votes are
    independent given the class. The start takes poor votes at their word.
    """
    cast = np.stack([votes == v for v in (0, 1, 2)], axis=2).astype(float)
    belongs = np.concatenate([~(votes == 0).any(axis=1, keepdims=True), votes == 0], axis=1) + 1e-3
    belongs /= belongs.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weight = belongs * counts[:, None]
        rates = (np.einsum("pc,plv->clv", weight, cast) + 0.1) / (weight.sum(axis=0)[:, None, None] + 0.3)
        share = (weight.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * weight.shape[1])
        odds = np.log(share) + np.einsum("plv,clv->pc", cast, np.log(rates))
        new = np.exp(odds - odds.max(axis=1, keepdims=True))
        new /= new.sum(axis=1, keepdims=True)
        done = np.abs(new - belongs).max() < 1e-9
        belongs = new
        if done:
            break
    return belongs[:, 0]


def hashed_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hashed feature and its share of the text's tokens, for words, word shapes and pairs of shapes."""
    starts, ends, owners = block.words()
    words = block.keys(starts, ends)
    shape = _SHAPE[block.data]
    first = np.concatenate([[True], shape[1:] != shape[:-1]])
    at = np.concatenate([[0], np.cumsum(first)])
    short = TextBlock([])
    short.data, short._sums = shape[first], None
    shapes = short.keys(at[starts + 1] - 1, at[ends])
    pairs = window_keys(shapes, 2)
    same = owners[: len(pairs)] == owners[1:][: len(pairs)]
    keys = np.concatenate([words, shapes, pairs[same]]) >> np.uint64(64 - FEATURE_BITS)
    texts = np.concatenate([owners, owners, owners[: len(pairs)][same]])
    found, times = np.unique(texts << FEATURE_BITS | keys.astype(np.int64), return_counts=True)
    texts = found >> FEATURE_BITS
    size = np.bincount(owners, minlength=len(block.starts))
    return texts, found & (1 << FEATURE_BITS) - 1, np.sqrt(times / np.maximum(size, 1)[texts])


def fit_scorer(texts: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights of a logistic scorer on soft labels; the last one is the intercept. Both classes weigh the same."""
    weights, past = np.zeros((1 << FEATURE_BITS) + 1), np.full((1 << FEATURE_BITS) + 1, 1e-8)
    balance = labels / max(labels.sum(), 1e-9) + (1 - labels) / max((1 - labels).sum(), 1e-9)
    for _ in range(steps):
        score = np.bincount(texts, weights=values * weights[features], minlength=len(labels)) + weights[-1]
        miss = balance * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels)
        slope = np.append(np.bincount(features, weights=values * miss[texts], minlength=len(weights) - 1), miss.sum())
        slope[:-1] += 1e-6 * weights[:-1]
        past += slope**2
        weights -= 0.3 * slope / np.sqrt(past)
    return weights


def quality_scores(docs: DataFrame, least: float = 0.5, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Quality of every text: doc_id, score (the scorer's probability) and good (it reaches `least`).

    Votes of all texts are counted; the scorer learns from the `training_texts` texts with the smallest
    hashed ids (all, if fewer), which bounds what reaches the driver. A null,
    empty or blank text is never good. Repeated rows are judged one by one. An
    empty table gives an empty result.
    """
    kind = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    powers = 3 ** np.arange(len(LABELLERS))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                yield pa.RecordBatch.from_arrays([pa.array(labeller_votes(TextBlock(texts[a:b])) @ powers)], names=["pattern"])

    patterns = docs.select("text").mapInArrow(vote, "pattern long").groupBy("pattern").count().collect()
    good = np.full(3 ** len(LABELLERS), 0.5)
    if patterns:
        numbers, counts = np.array([tuple(x) for x in patterns]).T
        good[numbers] = fit_labellers(numbers[:, None] // powers % 3, counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                block = TextBlock(texts[a:b])
                owners, features, values = hashed_features(block)
                bounds = np.searchsorted(owners, np.arange(b - a + 1))
                parts = [slice(x, y) for x, y in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(good[labeller_votes(block) @ powers]),
                     pa.array([features[p].astype(np.uint32).tobytes() for p in parts], pa.binary()),
                     pa.array([values[p].astype(np.float32).tobytes() for p in parts], pa.binary())],
                    names=["label", "features", "shares"])

    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)
    sample = docs.join(F.broadcast(ids.distinct()), "doc_id").select("text")
    rows = sample.mapInArrow(describe, "label double, features binary, shares binary").toArrow()
    features = [np.frombuffer(x, np.uint32) for x in rows["features"].to_pylist()]
    weights = fit_scorer(
        np.repeat(np.arange(len(features)), [len(x) for x in features]),
        np.concatenate([np.zeros(0, np.uint32), *features]).astype(np.int64),
        np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float32).astype(float), rows["label"].to_numpy())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                block = TextBlock(texts[a:b])
                owners, features, values = hashed_features(block)
                score = np.bincount(owners, weights=values * weights[features], minlength=b - a) + weights[-1]
                score = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
                score[np.bincount(owners, minlength=b - a) == 0] = 0.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(score), pa.array(score >= least)],
                    names=["doc_id", "score", "good"])

    return docs.mapInArrow(judge, f"doc_id {kind}, score double, good boolean")


def good_documents(docs: DataFrame, **settings) -> DataFrame:
    """Documents that the scorer calls good. Columns as in `docs`."""
    good = keep(quality_scores(docs, **settings).where("good").select("doc_id").distinct())
    return docs.join(good, "doc_id", "left_semi")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))
