"""Brown's class-based language model: P(word | previous) = P(class | previous class) P(word | class).

Exchange clustering puts words into classes: a word moves to the class that makes
the counts of neighbouring words most likely. The most frequent words are
exchanged one after the other until none moves. Then every other word of the
training texts is exchanged, in parallel over the whole vocabulary, by the
classes of its nearest frequent neighbours. The number of classes grows with the
corpus.

The vocabulary never sits in one place. Texts are dealt into chunks of bounded
size. Each chunk asks for its own words, fragments of the vocabulary add up what
all chunks counted, and each chunk gets back counts and classes of its words.
Words travel as 64-bit keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_keys import SLICE_BYTES, short_keys, text_bytes
from .staging import keep, parts_for
from .text_arrays import TextBlock, slices

END = np.uint64(1)
MOST_CLASSES = 250
WORDS_AT_ONCE = 20_000
FAR_WEIGHT = 0.1
COMMON_SHARE = 2_000
_LISTED_SHARE = 20_000


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text number and key of every token: the words of a text, then its end."""
    starts, ends, owners = block.words()
    count = len(block.starts)
    owners = np.concatenate([owners, np.arange(count)])
    keys = np.concatenate([block.keys(starts, ends), np.full(count, END)])
    order = np.argsort(owners.astype(np.uint16) if count < 1 << 16 else owners, kind="stable")
    return owners[order], keys[order]


def _place(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Index of each key in the sorted array `known`, or -1."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def exchange_classes(pairs: np.ndarray, count: int, rounds: int = 20) -> np.ndarray:
    """Class of each word from a matrix of neighbour counts, by exchange clustering.

    Words start in classes dealt by frequency and move, most frequent first, to
    the class with the highest likelihood of all neighbour pairs, until none moves.
    """
    pairs = pairs.astype(np.float64)
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    label = np.empty(len(pairs), dtype=np.int64)
    label[order] = np.arange(len(pairs)) % count
    member = np.eye(count)[label]
    between = member.T @ pairs @ member
    weigh = lambda x: x * np.log(np.maximum(x, 1.0))
    diagonal = np.arange(count)
    for _ in range(rounds):
        moved = 0
        for word in order:
            own, itself = label[word], pairs[word, word]
            after = np.bincount(label, weights=pairs[word], minlength=count)
            before = np.bincount(label, weights=pairs[:, word], minlength=count)
            after[own] -= itself
            before[own] -= itself
            between[own] -= after
            between[:, own] -= before
            between[own, own] -= itself
            gain = (weigh(between + after) - weigh(between)).sum(1) + (weigh(between + before[:, None]) - weigh(between)).sum(0)
            alone = between[diagonal, diagonal]
            gain += weigh(alone + after + before + itself) + weigh(alone) - weigh(alone + after) - weigh(alone + before)
            following, leading = between.sum(1) + before, between.sum(0) + after
            gain -= weigh(following + after.sum() + itself) - weigh(following)
            gain -= weigh(leading + before.sum() + itself) - weigh(leading)
            best = int(np.argmax(gain))
            if gain[best] <= gain[own] + 1e-6:
                best = own
            between[best] += after
            between[:, best] += before
            between[best, best] += itself
            label[word] = best
            moved += best != own
        if not moved:
            break
    return label


def classes_for(tokens_seen: int) -> int:
    """Number of classes for a corpus; a pair of them always fits 16 bits."""
    return min(MOST_CLASSES, max(4, round(2 * tokens_seen**0.2)))


def class_weights(pairs: np.ndarray, classes: np.ndarray, count: int) -> np.ndarray:
    """What a neighbour of each class adds to the likelihood if a word joins each class.

    The first `count` rows stand for the class of the word before, the next for
    that of the word after, and the rest for the same with other words between.
    These are the slopes of the exchange gain, so they hold for words that are
    rare against a class.
    """
    member = np.eye(count)[classes]
    between = member.T @ pairs @ member + 0.1
    before = np.log(between / between.sum(axis=0))
    after = np.log(between / between.sum(axis=1, keepdims=True)).T
    return np.concatenate([before, after, FAR_WEIGHT * before, FAR_WEIGHT * after])


def common_words(training: DataFrame) -> tuple[np.ndarray, int]:
    """Sorted keys of the words that make up at least 1 in COMMON_SHARE tokens, and the end; and the number of tokens.

    Batches list the words that make up 1 in 20,000 of their own tokens, so the
    lists are short and a common word is missed only where it is rare.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts, SLICE_BYTES):
                _, keys = tokens(TextBlock(texts[a:b], fold=True))
                found, times = np.unique(keys, return_counts=True)
                often = times * _LISTED_SHARE >= len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(found[often].view(np.int64), 0)), pa.array(np.append(times[often], len(keys)))],
                    names=["word", "times"])

    totals = keep(training.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")))
    everything = totals.where("word = 0").agg(F.max("times")).first()[0] or 0
    often = totals.where((F.col("word") != 0) & (F.col("times") * COMMON_SHARE >= everything)).select("word").collect()
    return np.unique(np.array([int(END), *(x.word for x in often)], dtype=np.int64).view(np.uint64)), everything


def neighbour_counts(training: DataFrame, common: np.ndarray) -> np.ndarray:
    """How often each common word directly follows each other one in a text."""
    size = len(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts, SLICE_BYTES):
                owners, keys = tokens(TextBlock(texts[a:b], fold=True))
                at = _place(keys, common)
                same = (owners[1:] == owners[:-1]) & (at[1:] >= 0) & (at[:-1] >= 0)
                total += np.bincount(at[:-1][same] * size + at[1:][same], minlength=size * size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["pair", "times"])

    pairs = np.zeros(size * size, dtype=np.int64)
    for pair, times in training.mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times")).collect():
        pairs[pair] = times
    return pairs.reshape(size, size)


def _neighbours(owners: np.ndarray, at: np.ndarray, classes: np.ndarray, count: int) -> np.ndarray:
    """Row of `class_weights` for the nearest common word before and after each token in its text, or -1."""
    places, here = np.flatnonzero(at >= 0), np.arange(len(at))
    found = np.full((2, len(at)), -1, dtype=np.int16)
    if not len(places):
        return found
    before = np.searchsorted(places, here) - 1
    for side, index in enumerate((before, before + 1 + (at >= 0))):
        inside = (index >= 0) & (index < len(places))
        place = places[np.clip(index, 0, len(places) - 1)]
        row = classes[at[place]] + count * (side + 2 * (abs(place - here) > 1))
        found[side] = np.where(inside & (owners[place] == owners), row, -1)
    return found


def _ask(common: np.ndarray, classes: np.ndarray, count: int, fragments: int):
    """Words of a chunk by vocabulary fragment, with counts from its training texts and the classes next to them.

    `sides` numbers a word and the row of `class_weights` for a neighbour, in steps
    from one to the next; `times` says how often they met. Fragments without a word of the chunk get no row.
    """
    width = 4 * count

    def run(table: pa.Table) -> pa.Table:
        texts, chunk = table["text"].to_pylist(), table["chunk"][0].as_py()
        held_out = table["held_out"].to_numpy()
        words, learned, beside = [], [], []
        for a, b in slices(texts, SLICE_BYTES):
            owners, keys = tokens(TextBlock(texts[a:b], fold=True))
            words.append(keys)
            learned.append(~held_out[a:b][owners])
            beside.append(_neighbours(owners, _place(keys, common), classes, count))
        words, learned, beside = np.concatenate(words), np.concatenate(learned), np.concatenate(beside, axis=1)
        keys, same = np.unique(words, return_inverse=True)
        del words
        counts = np.bincount(same[learned], minlength=len(keys)).astype(np.uint32)
        rare = learned & (_place(keys, common) < 0)[same]
        met = [np.unique(same[use] * width + side[use], return_counts=True) for side in beside for use in [rare & (side >= 0)]]
        sides, times = (np.concatenate(x) for x in zip(*met, strict=True))
        order = np.argsort(sides)
        sides, times = sides[order], times[order].astype(np.uint32)
        bounds = np.searchsorted(short_keys(keys, fragments) >> np.uint64(32), np.arange(fragments + 1, dtype=np.uint64))
        there = np.flatnonzero(np.diff(bounds))
        first, end = bounds[there], bounds[there + 1]
        parts = [slice(x, y) for x, y in zip(first, end, strict=True)]
        met = [slice(x, y) for x, y in zip(*np.searchsorted(sides, [first * width, end * width]), strict=True)]
        return pa.table({
            "fragment": pa.array(there, pa.int32()),
            "chunk": pa.array([chunk] * len(there), pa.int32()),
            "words": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
            "counts": pa.array([counts[p].tobytes() for p in parts], pa.binary()),
            "sides": pa.array([np.diff(sides[m], prepend=x * width).astype(np.uint32).tobytes() for m, x in zip(met, first, strict=True)], pa.binary()),
            "times": pa.array([times[m].tobytes() for m in met], pa.binary()),
        })

    return run


def _best_classes(words: np.ndarray, sides: np.ndarray, times: np.ndarray, size: int, weights: np.ndarray) -> np.ndarray:
    """Class with the highest likelihood for each of `size` words; one past the last class for words without neighbours."""
    width, count = weights.shape
    order = np.argsort(words, kind="stable")
    words, sides, times = words[order], sides[order], times[order]
    label = np.full(size, count)
    for start in range(0, size, WORDS_AT_ONCE):
        end = min(size, start + WORDS_AT_ONCE)
        a, b = np.searchsorted(words, [start, end])
        met = np.bincount((words[a:b] - start) * width + sides[a:b], weights=times[a:b], minlength=(end - start) * width)
        met = met.reshape(-1, width)
        label[start:end] = np.where(met.any(axis=1), (met @ weights).argmax(axis=1), count)
    return label


ANSWER = "chunk int, fragment int, counts binary, classes binary, class int, tokens long, types long, once long, twice long"


def _answer(common: np.ndarray, classes: np.ndarray, weights: np.ndarray):
    """Add up a fragment's words over all chunks, class them, and answer every chunk; also each class's size.

    Answers follow the order of the chunk's sorted words, so the words need not be sent back.
    """
    width, count = weights.shape

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, dtype=np.uint64) for x in table["words"].to_pylist()]
        words, same = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(same, weights=np.frombuffer(b"".join(table["counts"].to_pylist()), dtype=np.uint32), minlength=len(words))
        counts = counts.astype(np.uint64)
        first = np.cumsum([0, *map(len, parts)])[:-1]
        sides = [np.cumsum(np.frombuffer(x, dtype=np.uint32), dtype=np.int64) for x in table["sides"].to_pylist()]
        owners = same[np.concatenate([x // width + at for x, at in zip(sides, first, strict=True)])]
        times = np.frombuffer(b"".join(table["times"].to_pylist()), dtype=np.uint32)
        label = _best_classes(owners, np.concatenate(sides) % width, times, len(words), weights)
        at = _place(words, common)
        label = np.where(at >= 0, classes[at], label).astype(np.uint8)
        seen, kinds = counts > 0, count + 1
        bounds = np.cumsum([0, *map(len, parts)])
        own = [same[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        sums = [np.bincount(label[seen], weights=w, minlength=kinds).astype(np.int64) for w in
                (counts[seen], np.ones(seen.sum()), counts[seen] == 1, counts[seen] == 2)]
        nothing = [None] * kinds
        return pa.table({
            "chunk": pa.array([*table["chunk"].to_pylist(), *nothing], pa.int32()),
            "fragment": pa.array([*table["fragment"].to_pylist(), *nothing], pa.int32()),
            "counts": pa.array([*(counts[x].tobytes() for x in own), *nothing], pa.binary()),
            "classes": pa.array([*(label[x].tobytes() for x in own), *nothing], pa.binary()),
            "class": pa.array([*([None] * len(own)), *range(kinds)], pa.int32()),
            **{c: pa.array([*([None] * len(own)), *x.tolist()], pa.int64()) for c, x in zip(("tokens", "types", "once", "twice"), sums, strict=True)},
        })

    return run


MEASURED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, word_score double, steps binary, times binary"


def _measure(sizes: np.ndarray, types: int, end_class: int):
    """Per text: base score, probability of its words given their classes, and how often each class follows each."""
    total, kinds = int(sizes.sum()), len(sizes)

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("fragment")
        column = lambda c, kind: np.frombuffer(b"".join(answers[c].to_pylist()), dtype=kind)
        counts, classes = column("counts", np.uint64).astype(np.float64), column("classes", np.uint8).astype(np.int64)
        texts, rows = docs["text"].to_pylist(), []
        words = np.unique(np.concatenate([np.unique(tokens(TextBlock(texts[a:b], fold=True))[1]) for a, b in slices(texts, SLICE_BYTES)]))
        for a, b in slices(texts, SLICE_BYTES):
            owners, keys = tokens(TextBlock(texts[a:b], fold=True))
            at = np.searchsorted(words, keys)
            times, label = counts[at], classes[at]
            known = times > 0
            base = np.log10((times + 1) / (total + types + 1))
            given = np.log10(times[known] / sizes[label[known]])
            first = np.concatenate([[True], owners[1:] != owners[:-1]])
            last = np.maximum.accumulate(np.where(known | first, np.arange(len(keys)), 0))
            state = np.where(known[last], label[last], end_class)
            before = np.where(first, end_class, np.concatenate([[end_class], state[:-1]]))
            sums = lambda w, o=owners, n=b - a: np.bincount(o, weights=w, minlength=n)
            steps, often = np.unique(owners[known] * kinds**2 + before[known] * kinds + label[known], return_counts=True)
            bounds = np.searchsorted(steps, np.arange(b - a + 1) * kinds**2)
            steps, often = (steps % kinds**2).astype(np.uint16), often.astype(np.uint32)
            rows.append((
                np.bincount(owners, minlength=b - a), sums(known).astype(np.int64), sums(base),
                np.bincount(owners[known], weights=given, minlength=b - a),
                [steps[x:y].tobytes() for x, y in zip(bounds, bounds[1:], strict=False)],
                [often[x:y].tobytes() for x, y in zip(bounds, bounds[1:], strict=False)],
            ))
        names = ["n_tokens", "n_known", "base_score", "word_score", "steps", "times"]
        return pa.table([docs["doc_id"], docs["held_out"],
                         *(pa.chunked_array([pa.array(x) for x in column]) for column in zip(*rows, strict=True))],
                        names=["doc_id", "held_out", *names])

    return run


def unseen_words(once: int, twice: int) -> float:
    """Estimate of how many words exist beside those seen, from the numbers seen once and twice (Chao); 1 at least."""
    return max(1.0, once * (once - 1) / (2 * (twice + 1)))


def class_scores(docs: DataFrame, held_out: Column, chunk_bytes: int = 24 << 20,
                 classes: int | None = None) -> DataFrame:
    """log10 probability of every text under a class model learned from the rows not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score and perplexity. Each text ends with an end token. base_score is the
    add-one unigram score. Words the model never saw have the share of training
    words seen once (Good-Turing), divided evenly among as many words as are
    estimated to be unseen. The model smooths class transitions towards the class
    sizes. `classes` sets their number, which else follows from the size of the
    corpus; with 1 the order of words has no weight. A null text counts as empty. Rows without doc_id are left out. Without training rows every word
    is unseen. An empty table gives an empty result.
    """
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = parts_for(text_bytes(docs), chunk_bytes)
    training = docs.where("not held_out").select("text")
    common, everything = common_words(training)
    pairs = neighbour_counts(training, common)
    count = classes or classes_for(everything)
    label = exchange_classes(pairs, count)

    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
    asked = dealt.groupBy("chunk").applyInArrow(
        _ask(common, label, count, chunks), "fragment int, chunk int, words binary, counts binary, sides binary, times binary")
    answers = keep(asked.groupBy("fragment").applyInArrow(_answer(common, label, class_weights(pairs, label, count)), ANSWER))
    kinds = count + 1
    table = np.zeros((kinds, 4), dtype=np.int64)
    for row in answers.where("class is not null").groupBy("class").agg(F.sum("tokens"), F.sum("types"), F.sum("once"), F.sum("twice")).collect():
        table[row[0]] = row[1:]
    sizes, types, once, twice = table.T
    total = int(sizes.sum())
    end_class = int(label[np.searchsorted(common, END)])

    replies = answers.where("chunk is not null").select("chunk", "fragment", "counts", "classes")
    measured = keep(dealt.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(_measure(sizes, int(types.sum()), end_class), MEASURED))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(kinds * kinds)
        for batch in batches:
            steps, times = (b"".join(batch.column(c).to_pylist()) for c in ("steps", "times"))
            sums += np.bincount(np.frombuffer(steps, np.uint16), weights=np.frombuffer(times, np.uint32), minlength=len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums.astype(np.int64))], names=["step", "times"])

    steps = np.zeros(kinds * kinds)
    for step, times in measured.where("not held_out").select("steps", "times").mapInArrow(add, "step int, times long").groupBy("step").agg(F.sum("times")).collect():
        steps[step] = times
    steps = steps.reshape(kinds, kinds)
    prior = (sizes + 1) / (total + kinds)
    chance = np.log10((steps + 100 * prior) / (steps.sum(axis=1, keepdims=True) + 100)).ravel()
    unseen = (int(once.sum()) + 1) / (total + 2)
    each_unseen = unseen / unseen_words(int(once.sum()), int(twice.sum()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, count = (batch.column(c).to_numpy() for c in ("n_known", "n_tokens"))
            path = [float(chance[np.frombuffer(s, np.uint16)] @ np.frombuffer(t, np.uint32))
                    for s, t in zip(batch.column("steps").to_pylist(), batch.column("times").to_pylist(), strict=True)]
            result = batch.column("word_score").to_numpy() + path + known * np.log10(1 - unseen) + (count - known) * np.log10(each_unseen)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known")), pa.array(np.full(len(known), total)),
                 batch.column("base_score"), pa.array(result), pa.array(10 ** (-result / count))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    return measured.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored; one in seven, by a checksum of its id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return class_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out)
