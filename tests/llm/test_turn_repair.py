"""Conversation repair against a search over all lists of edits."""

import hashlib
import random
from collections import defaultdict

import pytest

from barwise.llm import turn_repair
from barwise.llm.edit_grammar import EditGrammar, cheapest_edits
from barwise.llm.turn_repair import repair_conversations


def search(turns):
    """All repairs of (initial, must go, cut off) turns, one state and one turn after the other."""
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}
    # Lists of edits for every state, kept whole, so that ties are compared at the end only.
    lists = {("", "", 0)}
    for number in range(len(turns) + 1):
        for _ in range(2):
            lists |= {(allowed[s][-1], e + "I", c + 2) for s, e, c in lists}
        if number == len(turns):
            break
        initial, gone, cut = turns[number]
        after = {(s, e + "D", c + 3) for s, e, c in lists}
        if not gone:
            after |= {(allowed[s][-1], e + "R", c + 2 + cut) for s, e, c in lists}
            after |= {(initial, e + "K", c + cut) for s, e, c in lists if initial and initial in allowed[s]}
        least = defaultdict(lambda: 10**9)
        for s, _, c in after:
            least[s] = min(least[s], c)
        lists = {(s, e, c) for s, e, c in after if c == least[s]}
    return min((c, e) for s, e, c in lists if s in ("", "a"))


def letters(turns):
    return "".join("x" if gone else (initial if initial in ("s", "u", "a") else "o").upper() if cut else
                   (initial if initial in ("s", "u", "a") else "o") for initial, gone, cut in turns)


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(3)
    plain = EditGrammar()
    rules = EditGrammar(["ua", "", "Ux", "u", "ax"])
    for _ in range(400):
        turns = [(draw.choice("suauauo"), draw.random() < 0.2, draw.random() < 0.2) for _ in range(draw.randrange(8))]
        want = search(turns)
        assert cheapest_edits([plain.table(letters(turns))]) == want
        assert cheapest_edits([rules.table(letters(turns))]) == want
        cut = draw.randrange(len(turns) + 1)
        assert cheapest_edits([rules.table(letters(turns[:cut])), rules.table(letters(turns[cut:]))]) == want


def model(rows):
    """The same report from plain Python, for rows of one conversation."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, marks, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        marks.append((role[:1], fault in (0, 1), fault == 2))
    cost, edits = search(marks)
    left, lines, expected = list(rows), [], "user"
    for edit in edits:
        row = None if edit == "I" else left.pop(0)
        if edit != "D":
            role = row[1] if edit == "K" else expected
            lines.append(f"{role}:{row[2] if row else ''}")
            expected = "assistant" if role[0] == "u" else "user"
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


# Invented chat turns with faults of every kind.
TEXTS = ["Yes.", "No!", "Why?", "And then", "", " \n", None, "Ça va.", "…"]
ROLES = ["user", "assistant", "system", "user", "assistant", None, "tool", ""]


@pytest.mark.parametrize("piece", [4096, 2])
def test_repair_equals_the_model(spark, monkeypatch, piece):
    monkeypatch.setattr(turn_repair, "PIECE", piece)
    draw = random.Random(piece)
    rows = [(c, draw.choice([None, *range(6)]), draw.choice(ROLES), draw.choice(TEXTS)) for c in range(60) for _ in range(draw.randrange(9))]
    rows += [(100, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.") for t in range(500)]
    rows += [(None, 1, "user", "Nobody's."), *[(101, 0, "user", "Same.")] * 50]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, letters int")
    ids = spark.createDataFrame([(c,) for c in [*range(60), 100, 101, 102]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}
    groups = {c: [] for c in [*range(60), 100, 101, 102]}
    for c, *row in rows:
        if c is not None:
            groups[c].append(row)
    assert got == {c: model(g) for c, g in groups.items()}
    assert got[102] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
