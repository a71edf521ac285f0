"""Cheapest edits that turn a sequence of conversation turns into alternating ones.

Each turn is one letter: the initial of its role (`s`, `u`, `a`, or `o` for any
other), in upper case if its text is cut off, or `x` if it must go. Turns may be
kept (K), given the role of user or assistant (R), deleted (D), and empty turns
inserted (I). What is left must be nothing, or an optional system turn followed
by pairs of a user and an assistant turn.

A sequence acts on the state of the dialogue: from each state before it, to each
state after it, there is a cheapest list of edits. These tables multiply like
matrices, with the sum of costs for a product and the cheapest for a sum. So the
table of a pair of letters that many conversations share is worked out once.
Frequent pairs are found by Re-Pair: the most frequent one becomes a letter of
its own, again and again, until none occurs often.
"""

from __future__ import annotations

from collections.abc import Iterable

KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1

# States: nothing so far, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)

# A list of edits is a rope: a string, or two ropes joined. Joining copies nothing.
Rope = str | tuple
Cell = tuple[int, Rope] | None
Table = tuple[tuple[Cell, ...], ...]

FIRST_RULE = 0xE000
LAST_RULE = 0xF8FF


def written(rope: Rope) -> str:
    """The text of a rope."""
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            left += (part[1], part[0])
        else:
            parts.append(part)
    return "".join(parts)


def cheaper(a: Cell, b: Cell) -> Cell:
    """The one of lower cost; of equal ones, the one that comes first as text."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda x: x[0])
    return a if written(a[1]) <= written(b[1]) else b


def _inserted() -> Table:
    """Edits that only insert turns."""
    table: list[list[Cell]] = [[None] * 4 for _ in range(4)]
    for state in range(4):
        table[state][state] = (0, "")
        at, edits = state, ""
        for _ in range(2):
            at, edits = NEXT.get((at, "u")) or NEXT[at, "a"], edits + "I"
            table[state][at] = cheaper(table[state][at], (INSERT * len(edits), edits))
    return tuple(map(tuple, table))


def product(first: Table, second: Table) -> Table:
    """What two sequences do one after the other."""
    table = []
    for row in first:
        cells: list[Cell] = [None] * 4
        for middle, way in enumerate(row):
            if way is None:
                continue
            for to, rest in enumerate(second[middle]):
                if rest is not None and (cells[to] is None or way[0] + rest[0] <= cells[to][0]):
                    cells[to] = cheaper(cells[to], (way[0] + rest[0], (way[1], rest[1])))
        table.append(tuple(cells))
    return tuple(table)


INSERTED = _inserted()


def letter_table(letter: str) -> Table:
    """What one turn does, with any turns inserted before it."""
    table: list[list[Cell]] = [[None] * 4 for _ in range(4)]
    extra = CUT_OFF if letter.isupper() else 0
    for state in range(4):
        table[state][state] = (DELETE, "D")
        if letter != "x":
            for role in "ua":
                if (state, role) in NEXT:
                    to = NEXT[state, role]
                    table[state][to] = cheaper(table[state][to], (RENAME + extra, "R"))
            if (state, letter.lower()) in NEXT:
                to = NEXT[state, letter.lower()]
                table[state][to] = cheaper(table[state][to], (KEEP + extra, "K"))
    return product(INSERTED, tuple(map(tuple, table)))


class EditGrammar:
    """Rules for frequent pairs of letters, and the edit table of every letter and rule."""

    def __init__(self, pairs: Iterable[str] = ()):
        self.tables = {letter: letter_table(letter) for letter in "suaoxSUAO"}
        self.pairs: list[tuple[str, str]] = []
        for pair in pairs:
            self.add(pair)

    def add(self, pair: str) -> str:
        """A rule for two neighbouring letters; returns the letter that stands for them."""
        letter = chr(FIRST_RULE + len(self.pairs))
        self.pairs.append((pair, letter))
        # Rules hold plain text, so that comparing ties never walks a deep rope twice.
        self.tables[letter] = tuple(
            tuple(cell and (cell[0], written(cell[1])) for cell in row)
            for row in product(self.tables[pair[0]], self.tables[pair[1]]))
        return letter

    def table(self, letters: str) -> Table:
        """What a whole sequence does."""
        for pair, letter in self.pairs:
            letters = letters.replace(pair, letter)
        tables = [self.tables[x] for x in letters] or [tuple(tuple((0, "") if i == j else None for j in range(4)) for i in range(4))]
        while len(tables) > 1:
            tables = [product(*tables[i : i + 2]) if i + 1 < len(tables) else tables[i] for i in range(0, len(tables), 2)]
        return tables[0]


def cheapest_edits(tables: Iterable[Table]) -> tuple[int, str]:
    """Cost and edits of a whole conversation, given the tables of its parts in order."""
    whole = None
    for table in tables:
        whole = table if whole is None else product(whole, table)
    if whole is None:
        return 0, ""
    ends = product(whole, INSERTED)[START]
    cost, edits = cheaper(*(ends[state] for state in COMPLETE))
    return cost, written(edits)
