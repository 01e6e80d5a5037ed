"""Recurring lines among near copies, and against a plain Python version."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from logscope.llm import line_templates
from logscope.session import work_root

SCHEMA = "doc_id long, text string, in_doc string, in_text int, line_no long, nos string, family long"


def cleaned(spark, texts: list) -> dict:
    docs = spark.createDataFrame([(k, text, "a", 1, 2, "b", 3) for k, text in enumerate(texts)], SCHEMA)
    found = line_templates.drop_recurring_lines(docs)
    assert found.columns == docs.columns
    return {row.doc_id: row.text for row in found.collect()}


def prose(rng: np.random.Generator, lines: int, words: int = 9) -> list[str]:
    return [" ".join("".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9))) for _ in range(words)) for _ in range(lines)]


def edited(rng: np.random.Generator, line: str, share: float) -> str:
    return " ".join(f"x{rng.integers(1 << 40)}y" if rng.random() < share else word for word in line.split(" "))


@pytest.mark.parametrize("copies,share", [(60, 0.03), (60, 0.1), (150, 0.05)])
def test_near_copies_keep_every_line_and_lose_boilerplate(spark, copies, share):
    rng = np.random.default_rng(copies)
    base = prose(rng, 50)
    near = ["\n".join(edited(rng, line, share) for line in base) for _ in range(copies)]
    assert cleaned(spark, near) == dict(enumerate(near))
    others = ["\n".join([*prose(rng, 12), "All rights reserved by the editors"]) for _ in range(9)]
    found = cleaned(spark, [text + "\nAll rights reserved by the editors" for text in near] + others)
    assert [found[k] for k in range(copies)] == near
    assert all("reserved" not in text for text in found.values())


def test_near_copies_without_blanks_keep_their_lines(spark):
    rng = np.random.default_rng(1)
    base = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 30))) for _ in range(10)]
    near = ["\n".join([*base, "".join(map(chr, rng.integers(0x4E00, 0x9000, 20)))]) for _ in range(12)]
    assert cleaned(spark, near) == dict(enumerate(near))


def test_dropped_lines_equal_a_plain_version(spark):
    rng = np.random.default_rng(7)
    shared = [*prose(rng, 12, 3), *(f"Page {{}} {line}" for line in prose(rng, 4, 2))]
    texts = []
    for k in range(60):
        some = rng.choice(len(shared), 4, replace=False)
        texts.append("\n".join([*prose(rng, 8), *(shared[n].replace("{}", str(rng.integers(99))) for n in some), "", " \t"]))
        texts += [texts[-1]] * (k % 4)
    texts += ["\n".join([texts[0], *prose(rng, 1)]) for _ in range(15)]
    texts += [None, "", "\n"]

    def template(line: str) -> str:
        return re.sub(r"[^ ]*[0-9][^ ]*", "<*>", line.replace("\t", " ").strip(" "))

    def pairs(text: str) -> set:
        words = text.split(" ")
        return set(zip(words, words[1:], strict=False))

    families: list[str] = []
    where = defaultdict(set)
    for text in dict.fromkeys(filter(None, texts)):
        same = [k for k, first in enumerate(families) if 2 * len(pairs(text) & pairs(first)) > len(pairs(text))]
        family = same[0] if same else len(families)
        families += [] if same else [text]
        for line in text.split("\n"):
            where[template(line)].add(family)
    expected = {k: text and "\n".join(line for line in text.split("\n") if not template(line) or len(where[template(line)]) < 10) for k, text in enumerate(texts)}
    assert expected != dict(enumerate(texts))
    assert cleaned(spark, texts) == expected


def test_working_files_are_much_smaller_than_the_texts(spark):
    rng = np.random.default_rng(3)
    texts = ["\n".join("".join(rng.choice(list("abcdefghijklmno "), 500)) for _ in range(200)) for _ in range(40)]

    def stored() -> int:
        return sum(file.stat().st_size for file in Path(work_root(spark).removeprefix("file:")).rglob("*.parquet"))

    before = stored()
    assert cleaned(spark, texts) == dict(enumerate(texts))
    assert stored() - before < 0.5 * sum(map(len, texts))


def test_families_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(40):
        words = list(rng.choice(list("abcdefgh"), 14))
        for _ in range(5):
            words[rng.integers(14)] = str(rng.choice(list("abcdefgh")))
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(k, text, "a", 1, 2, "b", 3) for k, text in enumerate(texts)], SCHEMA)
    sketches = defaultdict(set)
    for row in line_templates._sketches(docs).collect():
        sketches[row.in_text].add(row.hash)

    expected, rounds, left = {}, 0, dict(sketches)
    while True:
        first = {}
        for text in sorted(left, reverse=True):
            first |= dict.fromkeys(left[text], text)
        joined = {}
        for text, hashes in left.items():
            met = [first[one] for one in hashes if first[one] != text]
            common, family = max(((met.count(other), other) for other in met), default=(0, None))
            if family is not None and 2 * common >= len(hashes):
                joined[text] = family
        if not joined:
            break
        expected, rounds = expected | joined, rounds + 1
        left = {text: hashes for text, hashes in left.items() if text not in joined and text not in joined.values()}
    assert rounds > 2
    found = line_templates.related_texts(docs).collect()
    assert sorted((row.in_text, row.family) for row in found) == sorted(expected.items())
