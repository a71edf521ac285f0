"""Licence scan against plain searches of small texts, all made up for the test."""

import random
import re

import pytest

from barwise.llm.license_notices import NAMED, NOTICES
from barwise.llm.license_scan import scan_licenses

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT = next(n for n in NOTICES if n.label == "mit" and len(n.text) > 100).text


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    prose = lambda n: " ".join(draw.choice("the of software is to river copy été 4 a1 under work free by".split()) for _ in range(n))
    texts = {i: prose(draw.randrange(200)) for i in range(80)}
    texts |= {100 + i: f"{prose(30)}\n{n.text}.\n{prose(40)}" for i, n in enumerate(NOTICES)}
    words = MIT.split()
    texts |= {
        200: None, 201: "", 202: " -- ", 203: "GNU General Public\nLicense; apache license. Apacheé license CC-BY cc by",
        204: "mit license" * 3, 205: " ".join([*words[:9], "very", "kindly", *words[9:]]).upper(),
        206: " ".join(sorted(words)), 207: " ".join(words[:8]), 208: prose(60_000) + " " + MIT + " CC BY-NC 4.0",
        209: "general public license gnu", 210: "licence du MIT License",
    }
    return texts


def test_scan(spark, texts):
    rows = [(i, t, "label", 3) for i, t in texts.items()] + [(None, "MIT License", "", 0), (204, texts[204], "", 0)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string, score int").repartition(4)).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r for r in found}
    assert got[None].base_labels == "mit"
    for i, text in texts.items():
        words = WORD.findall((text or "").encode().lower())
        stands = [(at, label) for name, label in NAMED.items() for at in range(len(words))
                  if words[at : at + len(name.split())] == name.encode().split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(stands)), i
        assert (r.first_word, r.last_word) == (min(stands)[0] if stands else None, max(stands)[0] if stands else None)
        assert r.base_labels == ",".join(sorted({label for _, label in stands}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
        assert 0 <= r.score <= 1 and bool(r.labels) == (r.score > 0)
    for i in range(80):
        assert not set(got[i].labels.split(",")) - {"", "cc-by"}, texts[i]
    for i, notice in enumerate(NOTICES):
        assert notice.label in got[100 + i].labels.split(","), notice
        assert got[100 + i].score > 0.99
    assert got[205].labels == "mit" and got[208].labels == "cc-by,cc-by-nc-4.0,mit"
    assert got[206].labels == got[207].labels == got[209].labels == ""


def test_no_texts(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
