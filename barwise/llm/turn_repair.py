"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

1. Turns are marked without moving their texts: a blank one, one that repeats an
   earlier one, one that is cut off. Sorted by conversation and turn over the
   whole cluster, the marks of neighbouring turns are joined to strings, so a
   conversation of any length is spread over tasks.
2. Frequent pairs of letters in all these strings become rules of a grammar, one
   round of counting each, with one table of cheapest edits per rule
   (see `edit_grammar`). The rules are few, however many conversations there are.
3. The turns are read once more in order, each conversation's marks before its
   texts. The tables of its marks give the edits, which are applied as the texts
   pass by. A task holds one text, the edits and a running digest at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .edit_grammar import FIRST_RULE, LAST_RULE, EditGrammar, cheapest_edits
from .staging import keep

SPACE = " \t\n\x0b\f\r"
PIECE = 4096
ROUNDS = 24
RULES_A_ROUND = 8
RARE_PAIR = 0.002
ORDER = ["turn", "role", "text_key"]
LEGAL = {"su", "ua", "au"}


def _marks(turns: DataFrame) -> DataFrame:
    """Each distinct turn once, with its number of copies and whether it is blank, repeated or cut off."""
    end = F.rtrim("text", F.lit(SPACE))
    marks = turns.select(
        "conv_id", *ORDER, F.substring("role", 1, 1).alias("initial"), (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))
    marks = marks.groupBy(*marks.columns).agg(F.count("*").alias("copies"))
    said = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    return marks.withColumn("repeated", F.row_number().over(said) > 1)


def _letter(initial: Column) -> Column:
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(F.col("blank") | F.col("repeated"), "x").when(F.col("cut_off"), F.upper(known)).otherwise(known)


PIECES = "conv_id long, turn long, role string, text_key binary, letters string, blank long, duplicate long, truncated long"


def _join_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of up to `PIECE` letters of neighbouring turns in one conversation, under their first turn's place."""
    rows: list[list] = []
    for batch in batches:
        for conv, turn, role, key, letter, copies, blank in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not rows or rows[-1][0] != conv or len(rows[-1][4]) >= PIECE:
                if len(rows) > 1000:
                    yield _batch(rows)
                    rows = []
                rows.append([conv, turn, role, key, "", 0, 0, 0])
            row = rows[-1]
            row[4] += letter + "x" * (copies - 1)
            if blank:
                row[5] += copies
            else:
                row[6] += copies - (letter != "x")
                row[7] += letter.isupper()
    yield _batch(rows)


def _batch(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["conv_id", *ORDER, "letters", "blank", "duplicate", "truncated"])


def learn_grammar(pieces: DataFrame, rounds: int = ROUNDS) -> EditGrammar:
    """Re-Pair rules from the strings `letters` of all conversations.

    Each round counts neighbouring letters, over distinct strings weighted by how
    often they occur, and makes rules of the most frequent pairs that have no
    letter in common. Only these pairs reach the driver. Pairs that make up less
    than `RARE_PAIR` of all letters save nothing and get no rule.
    """
    grammar = EditGrammar()
    strings = keep(pieces.where(F.length("letters") > 1).groupBy("letters").agg(F.count("*").alias("times")))
    all_letters = strings.agg(F.sum(F.length("letters") * F.col("times"))).first()[0] or 0
    for _ in range(rounds):
        pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("letters") - 1), lambda i: F.substring("letters", i, F.lit(2))))
        counts = strings.where(F.length("letters") > 1).select(pair.alias("pair"), "times").groupBy("pair").agg(F.sum("times").alias("times"))
        best = counts.where(F.col("times") > max(1, RARE_PAIR * all_letters)).orderBy(F.desc("times"), "pair").limit(4 * RULES_A_ROUND).collect()
        taken: set[str] = set()
        for pair in (r["pair"] for r in best):
            if taken.isdisjoint(pair) and len(taken) < 2 * RULES_A_ROUND and FIRST_RULE + len(grammar.pairs) <= LAST_RULE:
                taken.update(pair)
                strings = strings.withColumn("letters", F.replace("letters", F.lit(pair), F.lit(grammar.add(pair))))
        if not taken:
            break
    return grammar


REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired_sha256 string")


class _Conversation:
    """One conversation as its marks and then its turns pass by."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.tables: list = []
        self.counts = [0, 0, 0]
        self.cost, self.audit, self.at = 0, None, 0
        self.expected, self.digest, self.joined = "user", hashlib.sha256(), ""
        self.turns, self.first, self.last = 0, None, None
        self.initial, self.illegal = None, 0

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{self.joined}{role}:{text}".encode())
        self.joined = "\n"
        self.expected = "assistant" if role[:1] == "u" else "user"

    def insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self.write(self.expected, "")
            self.at += 1

    def settle(self) -> None:
        """Choose the edits once all marks are known."""
        if self.audit is None:
            self.cost, self.audit = cheapest_edits(self.tables)
            self.tables = []

    def turn(self, number: int | None, role: str, text: str) -> None:
        self.settle()
        if number is not None and number != self.last:
            self.turns += 1
            self.first = number if self.first is None else self.first
            self.last = number
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in LEGAL
        self.initial = role[:1]
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.write(role if edit == "K" else self.expected, text)

    def result(self) -> tuple:
        self.settle()
        self.insert()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.counts, self.illegal, self.cost, self.audit, self.digest.hexdigest()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Cheapest repair of every conversation, with the faults found.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns of
    a conversation follow their number, null ones first, and equal numbers their
    role and then the digest of their text. A null role or text is one space. A
    turn's first fault counts: blank (no text but white space), duplicate (an
    earlier turn has the same role and text), truncated (the text ends without
    `.`, `!` or `?`).

    The repaired conversation is empty, or a system turn or none followed by
    pairs of user and assistant turns, judged by the first letter of the role.
    Keeping a turn costs 0, giving it the role of user or assistant 2, deleting
    it 3, inserting an empty one 2; a truncated turn that stays costs 1 more.
    Blank turns and duplicates must go.

    One row per conversation: conv_id, gaps (missing turn numbers), blank,
    duplicate, truncated, illegal (neighbours whose roles may not follow each
    other), cost, audit (K, R, D and I for the edits in order; the first in
    ASCII order among the cheapest) and repaired_sha256, the digest of the
    repaired `role:text` lines. `conversations` lists further conv_ids, which
    may have lost all their turns: they get zeros and no edits. Rows without
    conv_id are left out. An empty table gives an empty result.
    """
    space = lambda c: F.coalesce(F.col(c), F.lit(" "))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), space("role").alias("role"), space("text").alias("text"))
    turns = turns.withColumn("text_key", F.unhex(F.md5(F.col("text").cast("binary"))))
    first_nulls = [F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "text_key"]
    marks = _marks(turns).select("conv_id", *ORDER, _letter(F.col("initial")).alias("letter"), "copies", "blank")
    pieces = keep(marks.repartitionByRange(*first_nulls).sortWithinPartitions(*first_nulls).mapInArrow(_join_letters, PIECES))
    pairs = [pair for pair, _ in learn_grammar(pieces).pairs]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = EditGrammar(pairs)
        table = lru_cache(10_000)(grammar.table)
        now, done = None, []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "letters", "blank", "duplicate", "truncated"))
            for conv, turn, role, text, letters, *counts in zip(*columns, strict=True):
                if now is None or now.conv_id != conv:
                    if now is not None:
                        done.append(now.result())
                    now = _Conversation(conv)
                if text is not None:
                    now.turn(turn, role, text)
                elif letters is not None:
                    now.tables.append(table(letters))
                    now.counts = [x + y for x, y in zip(now.counts, counts, strict=True)]
            if done:
                yield _results(done)
                done = []
        if now is not None:
            yield _results([now.result()])

    stream = pieces.select("*", F.lit(None).cast("string").alias("text")).unionByName(turns, allowMissingColumns=True)
    if conversations is not None:
        stream = stream.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = ["conv_id", F.col("text").isNotNull(), F.col("turn").asc_nulls_first(), "role", "text_key"]
    return stream.repartition("conv_id").sortWithinPartitions(*ordered).mapInArrow(read, REPAIRED)


def _results(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    names = [x.split()[0] for x in REPAIRED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
