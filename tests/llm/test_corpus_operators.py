"""Corpus operators against plain models of their definitions, on small made-up texts."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwise.llm import (class_model, curve_shards, host_rules, near_vectors, ngram_join, pattern_packing,
                         repeated_passages, source_mix, url_rules, weak_quality)
from barwise.llm.text_arrays import TextBlock

SCHEMA = "doc_id long, text string, lang string, source string, size string, length int, kept int"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    """Random words, with copies, near copies, a shared passage and odd rows, all made up for the test."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", ". "]) for _ in range(n))
    texts = {i: text(rng.randint(1, 160)) for i in range(60)}
    passage = text(25)
    for i in range(60, 75):
        texts[i] = text(30) + passage + text(30)
    for i in range(75, 95):
        copy = texts[i % 7].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts[i] = " ".join(copy)
    texts |= {95: texts[3], 96: texts[3], 97: None, 98: "", 99: " \n\t ", 100: "One two", 101: "one TWO", 102: "x " * 400,
              103: "x " * 380, 104: text(9000), 105: "- | # é\x1fb" * 20}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", i, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def test_components_equal_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = set(zip(*(w[k:] for k in range(5)), strict=False)) if len(w) > 4 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_texts(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_large_groups_are_split_and_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 7)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:i % 50] + [f"new{i}"] + base[i % 50 + 1:])) for i in range(40)]
    found = ngram_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_removed_bytes_equal_a_scan_of_all_windows(docs, texts):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        own = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {q for p, w in enumerate(own) if w in seen for q in range(p, p + 50)}
        seen.update(own)
        rest = bytes(b for q, b in enumerate(data) if q not in gone)
        expected[i] = (len(data), len(gone), sum(q - 1 not in gone for q in gone), hashlib.sha256(rest).hexdigest())
    found = repeated_passages.without_repeats(docs).withColumn("digest", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.digest) for r in found} == expected


def test_cuts_take_only_characters_they_touch(spark):
    passage = "".join(random.Random(4).choices("abcdefgh", k=70))
    # Replacement characters made up for the test, as badly decoded texts have them.
    texts = {1: "é" + passage, 2: "one ĩ" + passage + " two \ufffd", 3: "nothing \ufffd is cut"}
    made_up = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in repeated_passages.texts_without_repeats(made_up).collect()}
    assert found == texts | {2: "one  two \ufffd"}


def test_maximal_repeats_list_every_occurrence():
    found = sorted([(b"abcdX", b"zy", 1, [0]), (b"abcdY", b"zy", 2, [0]), (b"abcdY", b"qy", 3, [0]), (b"aQ", b"zy", 4, [0])])
    groups = {(before, after, tuple(sorted(found[i][2] for i in own))) for before, after, own in repeated_passages.maximal_repeats(found, 5)}
    assert groups == {(2, 4, (1, 2)), (0, 5, (2, 3))}


def test_unigram_base_of_the_class_model_is_exact(docs, texts):
    held_out = F.col("doc_id") % 7 == 2
    tokens = {i: [*words(t), None] for i, t in texts.items()}
    seen = Counter(w for i, own in tokens.items() if i % 7 != 2 for w in own)
    total = sum(seen.values())
    rows = class_model.class_scores(docs, held_out).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(base)


def test_classes_predict_held_out_texts_better_than_word_counts_alone(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    total = lambda **settings: class_model.class_scores(docs, held_out, **settings).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    (score, base), (one_class, _) = total(), total(classes=1)
    assert score > 0.99 * one_class and score > base


def test_scores_do_not_depend_on_the_chunks(docs):
    score = lambda **settings: {r.doc_id: r.score for r in class_model.class_scores(docs, F.col("doc_id") % 7 == 2, **settings).collect()}
    assert score(chunk_bytes=5_000) == pytest.approx(score())


def test_score_with_one_class_equals_a_plain_model(docs, texts):
    tokens = {i: [*words(t), None] for i, t in texts.items()}
    seen = Counter(w for i, own in tokens.items() if i % 7 != 2 for w in own)
    total = sum(seen.values())
    once, twice = (sum(n == k for n in seen.values()) for k in (1, 2))
    unseen = (once + 1) / (total + 2)
    each = unseen / max(1, once * (once - 1) / (2 * (twice + 1)))
    stay = (total + 100 * (total + 1) / (total + 2)) / (total + 100)
    for r in class_model.class_scores(docs, F.col("doc_id") % 7 == 2, classes=1).collect():
        plain = sum(math.log10(seen[w] / total * stay * (1 - unseen) if w in seen else each) for w in tokens[r.doc_id])
        assert r.score == pytest.approx(plain, rel=1e-6)


def test_rare_words_join_the_class_of_words_in_their_place(spark):
    rng = random.Random(6)
    # Made-up words of two kinds that take turns; most of them are rare.
    kinds = [["".join(rng.choices(letters, k=7)) for _ in range(1500)] for letters in ("abcdefgh", "qrstuvwx")]
    weights = [1 / (i + 1) for i in range(1500)]
    text = lambda: " ".join(w for pair in zip(*(rng.choices(k, weights, k=60) for k in kinds), strict=True) for w in pair)
    made_up = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string")
    score = lambda n: class_model.class_scores(made_up, F.col("doc_id") >= 250, classes=n).where("held_out").agg(
        F.sum("score") / F.sum("n_known")).first()[0]
    # Taking turns is worth log10(2) a word if every class is known.
    assert score(4) - score(1) > 0.7 * math.log10(2)


def test_invented_words_score_worse_than_prose(spark):
    rng = random.Random(8)
    known, invented = (["".join(rng.choices(letters, k=8)) for _ in range(3000)] for letters in ("abcdefgh", "qrstuvwx"))
    prose = lambda: " ".join(rng.choices(known, weights=[1 / (i + 1) for i in range(3000)], k=100))
    rows = [(i, prose()) for i in range(101)] + [(101, " ".join(invented[:100]))]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in class_model.class_scores(made_up, F.col("doc_id") >= 100).where("held_out").collect()}
    assert found[101] < found[100]


def test_neighbours_of_a_very_frequent_word_are_all_counted():
    text = b"left word " * 70_000 + b"right word " * 80_000
    _, (left, right, word, _) = class_model.tokens(TextBlock([b"left right word"]))
    common = np.sort(np.array([left, right, class_model.END]))
    classes = np.where(common == left, 0, np.where(common == right, 1, 2))
    weights = np.concatenate([np.eye(3), np.zeros((9, 3))])
    table = pa.table({"text": [text], "chunk": pa.array([0], pa.int32()), "held_out": [False]})
    answer = class_model._answer(common, classes, weights)(class_model._ask(common, classes, 3, 1)(table))
    label = np.frombuffer(answer["classes"][0].as_py(), np.uint8)
    assert label[np.sort([left, right, word, class_model.END]) == word] == 1


def test_exchange_moves_no_word_that_would_gain():
    pairs = np.random.default_rng(3).integers(0, 30, (12, 12)).astype(float)
    weigh = lambda x: float((x * np.log(np.maximum(x, 1.0))).sum())

    def likelihood(label):
        member = np.eye(3)[label]
        between = member.T @ pairs @ member
        return weigh(between) - weigh(between.sum(0)) - weigh(between.sum(1))

    label = class_model.exchange_classes(pairs, 3)
    moved = [np.where(np.arange(12) == w, c, label) for w in range(12) for c in range(3)]
    assert max(map(likelihood, moved)) <= likelihood(label) + 1e-6


def test_exchange_finds_classes_that_follow_each_other():
    pairs = np.zeros((8, 8))
    pairs[:4, 4:] = pairs[4:, :4] = 10
    label = class_model.exchange_classes(pairs, 2)
    assert len(set(label[:4])) == len(set(label[4:])) == 1 and label[0] != label[4]


def test_counts_behind_the_host_rules(docs, texts):
    found = {r.doc_id: r for r in host_rules.judge_by_host(docs).collect()}
    for i, t in texts.items():
        w, r = re.findall(r"[^\x20\x09-\x0D]+", t or ""), found[i]
        windows = list(zip(w, w[1:], w[2:], strict=False))
        often = Counter(windows)
        repeated = {p + k for p, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t or ""))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert not (r.base_failed and r.kept)


def test_host_share_is_shrunk_towards_all_hosts(spark):
    rows = [("big", int(i % 2 == 0)) for i in range(1000)] + [("good", 0)] * 1000 + [("tiny", 1)]
    shares = {r.host: r.share for r in host_rules.host_shares(spark.createDataFrame(rows, "host string, bad int"), ("bad",)).collect()}
    assert shares["big"] == pytest.approx(0.5, abs=0.01) and shares["good"] < 0.01 and 0.25 < shares["tiny"] < 0.9


def test_soft_rules_weigh_the_breach_with_the_host(spark):
    rng = random.Random(2)
    text = lambda symbols: " ".join([*("".join(rng.choices("abcdefgh", k=5)) for _ in range(100)), *["#"] * symbols])
    rows = [(f"host{i % 10}", 0) for i in range(400)] + [("host1", 60), ("host2", 14), (None, 60)] + [("noisy", 14)] * 30 + [("noisy", 0)] * 10
    made_up = spark.createDataFrame([(i, h, text(n)) for i, (h, n) in enumerate(rows)], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in host_rules.judge_by_host(made_up).collect()}
    assert not any(r.base_failed for r in found.values())
    dropped = {i for i, r in found.items() if not r.kept}
    assert dropped == {400, 402, *range(403, 433)}


def test_host_verdicts_equal_a_plain_model(spark):
    rng = random.Random(3)
    text = lambda symbols: " ".join([*("".join(rng.choices("abcdefgh", k=5)) for _ in range(100)), *["#"] * symbols])
    # Made-up hosts: texts that break the symbol rule slightly, and all texts.
    hosts = {"farm": (195, 200), "mixed": (60, 100), "one": (1, 1), None: (0, 50)} | {f"good{i}": (0, 100) for i in range(12)}
    rows = [(h, 14 if i < bad else 0) for h, (bad, n) in hosts.items() for i in range(n)]
    made_up = spark.createDataFrame([(i, h, text(n)) for i, (h, n) in enumerate(rows)], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in host_rules.judge_by_host(made_up).collect()}

    total, broken = len(rows), sum(bad for bad, _ in hosts.values())
    mean = broken / total
    variance = sum(n * (bad / n - mean) ** 2 for bad, n in hosts.values()) / total
    chance = mean * (1 - mean)
    weight = max(1.0, chance / max(variance - chance * len(hosts) / total, chance * 1e-9) - 1)
    for i, (host, symbols) in enumerate(rows):
        bad, n = hosts[host]
        share = (bad + mean * weight) / (n + weight)
        odds = max(1.0, share * (1 - mean) / (mean * (1 - share)))
        barred = share - 2 * math.sqrt(share * (1 - share) / (n + weight + 1)) > 0.9
        breach = symbols / (0.1 * (100 + symbols))
        assert found[i].host_verdict == ("barred" if barred else "watched" if odds > 1 else "sound")
        assert found[i].kept == (not barred and not (breach > 1 and breach * odds >= 2))
    assert {r.host for r in found.values() if r.host_verdict == "barred"} == {"farm"}


def test_mix_meets_targets(docs):
    rows = source_mix.mix_sources(docs, block=8).collect()
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 3 * own[0].source_size + 1e-6 and sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - target) <= 4
        assert all(r.taken <= 3 * r.size for r in own)
    mixed = source_mix.mixed_documents(docs, block=8)
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r.doc_id] += len(WORD.findall(r.text.encode()))
    assert taken == Counter({r.doc_id: r.taken for r in rows if r.taken})


def test_mix_of_many_small_sources_keeps_its_total(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('s', id) as source", "repeat('word ', 60) as text")
    rows = source_mix.mix_sources(docs).collect()
    assert sum(r.taken for r in rows) == 180_000
    assert all(abs(r.taken - r.target) <= 64 for r in rows) and sum(r.taken == 0 for r in rows) < 200


def test_shards_of_the_mix_share_its_blocks(docs):
    taken = {r.doc_id: r.taken for r in source_mix.mix_sources(docs, block=8).collect() if r.taken}
    drawn = {(r.doc_id, x.shard): x.words for r in source_mix.mix_sources(docs, block=8, shards=5).collect() for x in r.shard_words}
    by_doc, by_shard, by_both = Counter(), Counter(), Counter()
    for r in source_mix.mix_shards(docs, 5, block=8).collect():
        by_doc[r.doc_id] += r.words
        by_shard[r.source, r.shard] += r.words
        by_both[r.doc_id, r.shard] += r.words
    assert by_doc == taken and by_both == drawn
    for source in {s for s, _ in by_shard}:
        own = [by_shard[source, k] for k in range(5)]
        assert max(own) - min(own) <= 8 + 7


def test_shards_are_even_and_slots_gapless(docs, texts):
    rows = curve_shards.curve_shards(docs, shards=7, rows_in_window=10).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    sizes = [len(x) for x in by_shard.values()]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in by_shard.values())


def test_shards_tell_long_sources_with_a_common_start_apart(spark):
    rows = [(i, "text", "en", f"https://archive.example.org/{i % 16:02}") for i in range(1600)] + [(1600, None, None, None)]
    made_up = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = curve_shards.curve_shards(made_up, shards=16).join(made_up, "doc_id")
    spans = found.groupBy("shard").agg(F.countDistinct("source").alias("sources")).collect()
    assert len(spans) == 16 and max(r.sources for r in spans) <= 3


def test_curve_visits_neighbouring_cells():
    cells = sorted((curve_shards.hilbert_index((x, y, z), 3), (x, y, z)) for x in range(8) for y in range(8) for z in range(8))
    assert [i for i, _ in cells] == list(range(512))
    assert all(sum(abs(p - q) for p, q in zip(a, b, strict=True)) == 1 for (_, a), (_, b) in zip(cells, cells[1:], strict=False))


def test_packing_is_a_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pattern_packing.pack_documents(docs, path, length=512, rows_in_window=10).collect()
    for i, t in texts.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (s, len(ids[s : s + 512]), zlib.crc32(ids[s : s + 512].tobytes())) for s in range(0, len(ids), 512)]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    bins: list[int] = []
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, used in enumerate(bins) if used + length <= 512), len(bins))
        bins[at:at + 1] = [(bins[at] if at < len(bins) else 0) + length]
    assert max(ends.values()) <= 512 and len(ends) <= 1.02 * len(bins) + 1


def test_neighbours_equal_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(400, 12)).round(3)
    points[50:60] = points[100]
    odd = [(900, None), (901, [0.0] * 12), (902, [math.nan] * 12), (903, [1.0, None] * 6), (904, []), (None, [1.0] * 12)]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    found = near_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0", block_rows=150)
    hits, found = 0, found.collect()
    for q in range(0, 400, 50):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(400), distance)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r.score == pytest.approx(distance[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 76


def test_quality_scorer_on_held_out_labels(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scored = weak_quality.quality_scores(spark.read.parquet(f"{mid_dir}/documents.parquet"))
    rows = scored.join(labels, "doc_id").collect()
    good, poor = [r.good for r in rows if r.quality == 1], [r.good for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(poor) < 0.15


def test_longest_url_rule_decides(spark):
    urls = {"http://a.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
            "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "x://b.net/es/#": ("b.net", "/es/", "net/es/", "block"), "x://notcom/": ("notcom", "/", None, "allow"),
            "http://example.com": ("example.com", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = url_rules.judge_urls(pages, url_rules.HOST_RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (ngram_join.one_of_each(none), repeated_passages.texts_without_repeats(none), source_mix.mixed_documents(none),
                   curve_shards.curve_shards(none), pattern_packing.pack_documents(none, path), host_rules.judge_by_host(none),
                   weak_quality.good_documents(none), class_model.class_scores(none, F.lit(False)),
                   near_vectors.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true")):
        assert result.collect() == []
