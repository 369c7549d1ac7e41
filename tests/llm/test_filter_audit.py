"""The audit of filter orders against a plain replay of every order."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from tickprep.llm.filter_audit import filter_report

DOCUMENTS = "doc_id long, text string, lang string, source string, part string, mask int, good int"
LONG = " ".join(f"w{i}" for i in range(210))
TEXTS = [LONG, LONG, LONG + " #", "word " * 250, "word " * 250, "SHOUT " * 300, "short", "short", None, "", "a | b",
         LONG.upper(), LONG, "one two", " \n ", "é" * 40 + " AB"]


def replay(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    fails, lost = {}, {}
    for at, (doc, text, lang, *_) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[at] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and d < doc for d, t, *_ in rows)}
        quality, toxic = labels.get(doc, (None, None))
        lost[at] = (quality == 1, toxic == 1)
    out, shapley = {}, {}
    for part in {r[2] or "" for r in rows}:
        own = [at for at, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = list(own)
            for step, letter in enumerate(order, 1):
                gone = [at for at in left if fails[at][letter]]
                left = [at for at in left if not fails[at][letter]]
                failing = sum(fails[at][letter] for at in own)
                already = failing - len(gone)
                unique = sum(fails[at][letter] and sum(fails[at].values()) == 1 for at in own)
                out[part, order, step] = (len(left), len(gone), already, unique,
                                          sum(lost[at][0] for at in gone), sum(lost[at][1] for at in gone))
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_all_orders_match_a_replay(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], "s", "x", 7, 9) for i, t in enumerate(TEXTS)]
    rows.append(rows[6])  # a repeated row is no earlier document
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 6: (None, 1), 8: (1, None)}
    found = filter_report(
        spark.createDataFrame(rows, DOCUMENTS).repartition(3),
        spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == replay(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert filter_report(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("text", ["x" * 300_000, "x " * 200_000])
def test_very_long_text(spark, text):
    rows = spark.createDataFrame([(1, text, "en", "s", "x", 7, 9)], DOCUMENTS)
    found = filter_report(rows, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert found.count() == 600
