"""The Merkle manifest against trees built row by row, and copies with altered texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tickprep.llm import merkle

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, root string, leaf int, copied string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc, text, lang, source, n_chars) -> str:
    values = [None if v is None else str(v) for v in (doc, source, lang, n_chars, text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of nodes, and for each the siblings before and after it, level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for proof, at in zip(proofs, places, strict=True):
            run = runs[at // 3]
            proof.append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
        nodes, places = [h(*run) for run in runs], [at // 3 for at in places]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append((row[0], leaf(*row[:5]), leaf(row[0], row[7], *row[2:5])))
    ordered = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([own for _, own, _ in sorted(groups[s])]) for s in ordered]
    root, upper = climb([subroot for subroot, _ in trees])
    out = []
    for source, (subroot, proofs), above in zip(ordered, trees, upper, strict=True):
        for (doc, own, copy), proof in zip(sorted(groups[source]), proofs, strict=True):
            for before, after in proof + above:
                copy = h(before, copy, after)
            siblings = h(*[a + b for a, b in proof + above])
            out.append((doc, own, subroot, root, siblings, copy, copy == root))
    return sorted(out)


def rows_of(sizes: dict, seed: int = 3) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "a\nb", "plain é", "x\n" * rng.randint(1, 5), str(rng.random())])
            copied = text.replace("\n", "") if text and rng.random() < 0.5 else text
            rows.append((len(rows), text, rng.choice([None, "en"]), source, rng.choice([None, 7]), "r", 1, copied))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [
    {"b": 1}, {"b": 4}, {"a": 1, None: 1, "é": 1, "Z": 1}, {None: 10, "": 1, "z": 2, "a": 3, "aa": 27, "B": 28}, {"big": 2200, "s": 729, "t": 730},
], ids=["one row", "one group", "single leaves", "small groups", "several blocks"])
def test_manifest_matches_trees_built_row_by_row(spark, sizes):
    rows = rows_of(sizes)
    found = merkle.check_copy(spark.createDataFrame(rows, DOCUMENTS).repartition(5), "copied")
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    rows = rows_of({"a": 5, "b": 2})
    rows += [rows[0], rows[0], (rows[1][0], "other text", *rows[1][2:7], "other text")]
    found = merkle.check_copy(spark.createDataFrame(rows, DOCUMENTS), "text")
    assert found.count() == len(rows) and found.where(~F.col("verified")).count() == 0
    assert merkle.check_copy(spark.createDataFrame([], DOCUMENTS), "text").count() == 0
