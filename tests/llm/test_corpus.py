"""Corpus operators on small made-up rows: against brute force, exact round trips, odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import time
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickprep.llm import (
    impact_search,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    pitman_yor,
    sharding,
    toxicity,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score int, spans string, shard int, ids int"
WORDS = [f"w{i}" for i in range(400)]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Documents with copies, near copies, NULL, empty and long texts, and clashing columns."""
    rng = random.Random(5)
    texts = [_text(rng, rng.randint(1, 120)) for _ in range(60)]
    long = _text(rng, 3000)
    texts += [texts[0], texts[0].upper(), long, long + " extra words", long.replace("w7 ", "changed "), None, "", " \n\t ", "one", "é ß"]
    return [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", 0, 1, "x", 2, 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def _shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_match_all_pairs(documents, rows, empty):
    sets = {r[0]: _shingles(r[1], 3) for r in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(documents, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.drop_near_duplicates(documents, 3, 85)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, g in group.items() if i == g)


def test_packing_round_trip(documents, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents, path, 256).orderBy("doc_id", "start").collect()
    for doc_id, text, *_ in rows:
        own = [p for p in pieces if p.doc_id == doc_id]
        ids = np.concatenate([np.frombuffer(bytes(p.ids), "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= 256
    assert packing.pack_documents(empty, path).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    assert packing.first_fit([7, 5, 3, 3, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 7, 5, 8])


def test_shards_move_rows_only_into_the_new_one(documents, rows, empty):
    found = sharding.shard_documents(documents).collect()
    assert len(found) == len(rows) and all(r.grown_shard in (r.shard, 8) for r in found)
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty).count() == 0


def test_shards_follow_their_weights(spark):
    counts = dict(spark.range(20000).groupBy(sharding.rendezvous(F.col("id"), [1.0, 3.0])).count().collect())
    assert abs(counts[1] / 20000 - 0.75) < 0.02


def test_mix_reaches_targets_without_overusing_documents(spark, empty):
    docs = spark.createDataFrame([(i, "w " * (5 + i % 7), s) for i, s in enumerate(["a"] * 400 + ["b"] * 100 + ["c"] * 100)],
                                 "doc_id long, text string, source string")
    sums = mixing.mix_report(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    total = sum(r.source_size for r in sums)
    assert math.isclose(sum(r.target for r in sums), total)
    assert all(r.target <= 3 * r.source_size and abs(r.taken - r.target) <= 0.02 * r.target for r in sums)
    assert mixing.mix_report(docs).where("taken > 3 * size").isEmpty()
    assert mixing.mix_report(empty).count() == 0 and mixing.apply_mix(docs).columns == docs.columns


def test_personal_data_spans_and_masks(spark, documents, empty):
    # Invented contact data for the test.
    text = "é write a.b@mail.example.com or _x@c.de, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, iban GB82 WEST 1234 5698 7654 32, +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text), (2, "9" * 50000), (3, "a" * 50000), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    cut = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in found[1].spans.split(","))]
    assert cut == [("email", "a.b@mail.example.com"), ("email", "_x@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                   ("iban", "GB82 WEST 1234 5698 7654 32"), ("phone", "+1 (555) 010-9999")]
    assert all(found[i].spans == "" for i in (2, 3, 4))
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1].startswith("é write <email> or <email>, host <ip> not 10.0.0.256, card <card>") and masked[4] is None
    assert personal_data.mask_personal_data(documents).columns == documents.columns
    assert personal_data.personal_data_report(empty).count() == 0


def test_context_words_count_across_earlier_matches(spark):
    # Invented phone numbers for the test.
    numbers = [f"212-555-01{i}" for i in range(10, 18)]
    texts = ["Call 212-555-0134 or 212-555-0187", "Tel: " + ", ".join(numbers), "212-555-0100 tel 212-555-0101", "212-555-0134 or 212-555-0187",
             "order 212-555-0134, phone 212-555-0187 (office) 212-555-0188"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "Call <local_phone> or <local_phone>"
    assert masked[1] == "Tel: " + ", ".join(["<local_phone>"] * 8)
    assert masked[2] == "212-555-0100 tel <local_phone>" and masked[3] == texts[3]
    assert masked[4] == "order 212-555-0134, phone <local_phone> (office) <local_phone>"


def test_toxicity_on_held_out_texts(spark, documents, empty):
    # Made-up insults for the test.
    rng = random.Random(9)
    rows = [(i, _text(rng, 40) + (" grumblefool " + _text(rng, 5) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.toxicity_report(docs, docs.select("doc_id", "toxic")).join(docs, "doc_id").where("held_out").collect()
    assert found and all(r.predicted == r.toxic for r in found)
    none = toxicity.learn_toxicity(documents, docs.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(documents, none).where("score >= 0.3").isEmpty()
    assert toxicity.drop_toxic(empty, none).count() == 0


def test_learning_toxicity_holds_distinct_sequences_not_all_letters():
    words = [f"{i:017b}" for i in range(1 << 17)]
    counts = np.ones(len(words))
    tracemalloc.start()
    model = toxicity.LetterModel.fit(words, counts, counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 0 < len(model.keys) < 2000
    assert peak < 8 * 8 * sum(len(word) + 1 for word in words)


def test_toxicity_is_learnt_in_a_task_from_batches_of_bounded_size(spark, monkeypatch):
    # Made-up texts; workers import the class anew, so only the driver sees the patch.
    monkeypatch.setattr(toxicity.LetterModel, "fit", lambda *_: 1 / 0)
    docs = spark.createDataFrame([(i, f"{'vile' if i % 2 else 'kind'} words {i}", i % 2) for i in range(80)], "doc_id long, text string, toxic int")
    assert len(toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic")).keys)
    sizes = spark.range(2000).select(F.repeat(F.lit("long "), F.lit(4000)).alias("text")).coalesce(1).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")
    assert max(r.size for r in sizes.collect()) < 10_000_000


def test_toxicity_reads_whole_runs_without_spaces(spark):
    # Made-up insults, one in a script without spaces.
    rng, signs = random.Random(1), [chr(0x4E00 + i) for i in range(60)]
    rows = []
    for i in range(800):
        line = "".join(rng.choices(signs, k=60))
        insult = "犢犣犤犥" if i % 8 == 0 else " grumblefool " if i % 8 == 4 else ""
        rows.append((i, f"{_text(rng, 20)} {line[:40]}{insult}{line[40:]}", int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic"))
    plain, long = "w1 w2 w3 " * 4, "w17/w250/" * 2
    texts = [plain + "grumblefool", plain + long + "grumblefool", plain + "".join(signs) + "犢犣犤犥" + "".join(signs), plain + long, plain + "".join(signs)]
    scores = model.score(pa.array(texts))
    assert (scores[:3] >= toxicity.THRESHOLD).all() and (scores[3:] < toxicity.THRESHOLD).all()


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies, many of them, really.</div>
    <article><h1>A &amp; B</h1><p><b>First,<br>line<p>Second   one &lt;x&gt;.</p><form>Sign up</form></article>
    <div id="comments"><p>Great article, thanks, all!</p></div><footer>&copy; us</footer>"""
    assert main_text.extract_main_text(page) == "A & B\nFirst, line\nSecond one <x>."
    assert main_text.extract_main_text("") == "" and main_text.extract_main_text("<nav>x</nav>") == ""
    assert main_text.extract_main_text("<p>unclosed <a href='x") == "unclosed <a href='x"


def test_main_text_keeps_what_stands_beside_the_longest_part():
    long, body = "An introduction that is long enough to count. " * 3, "<p>" + "Some words, and more of them. " * 8 + "</p>"
    inner = f"<h1>Title</h1><p>{long}</p><div>{body * 10}</div><div><p>Short end.</p></div>"
    lines = ["Title", long.strip(), *["Some words, and more of them. " * 7 + "Some words, and more of them."] * 10]
    for page in (f"<article>{inner}</article>", f"<main>{inner}</main>", f"<article><div>{inner}</div></article>"):
        assert main_text.extract_main_text(page).split("\n") == [*lines, "Short end."]
    links = "<ul>" + "<li><a href='/'>Another page of this site</a></li>" * 9 + "</ul><h3>More</h3>"
    assert main_text.extract_main_text(f"<body><div>{inner}{links}</div></body>").split("\n") == lines


def test_main_text_keeps_articles_in_unusual_frames(spark):
    prose = "<p>" + "A sentence of the article, long enough to count. " * 5 + "</p>"
    article = f"""<div id="content"><h1>Title</h1>{prose * 4}</div>"""
    for page in (f"<body><form action='/'>{article}<input type=hidden></form></body>",
                 f"<form id=aspnet><article>{article}<form>Your address</form></article></form>"):
        lines = main_text.extract_main_text(page).split("\n")
        assert lines[0] == "Title" and len(lines) == 5
    page = f"""<article><section id="related-work"><h2 id="social-history">Before</h2>{prose}</section>{prose}
    <section id="comments">{prose}</section><div class="related posts">More</div></article>"""
    assert len(main_text.extract_main_text(page).split("\n")) == 3
    deep = "<div>" * 100_000 + "deep text, deep down" + "</div>" * 100_000
    started = time.perf_counter()
    assert main_text.extract_main_text(deep) == "deep text, deep down"
    assert time.perf_counter() - started < 5
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "v", prose)], "page_id long, url string, html string")
    assert [r.n_chars > 0 for r in main_text.main_texts(pages).orderBy("page_id").collect()] == [False, False, True]
    assert main_text.main_texts(pages.limit(0)).count() == 0


def test_language_model_beats_word_counts_on_held_out_texts(spark, documents, empty):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, " ".join(rng.choices(WORDS[i % 4 * 100 : i % 4 * 100 + 100], k=200))) for i in range(400)],
                                 "doc_id long, text string")
    held = pitman_yor.language_report(docs).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert held[2] > 10 and held[0] > held[1]
    assert pitman_yor.language_report(documents).where("score < 0 and n_tokens >= 1").count() == documents.count()
    assert pitman_yor.language_report(empty).count() == 0


def test_language_model_knows_word_order(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        at = rng.randrange(100)
        rows.append((i, " ".join(WORDS[(at + k) % 100] for k in range(60)), True))
    shuffled = rows[0][1].split()
    rng.shuffle(shuffled)
    docs = spark.createDataFrame([*rows, (1000, rows[0][1], False), (1001, " ".join(shuffled), False)],
                                 "doc_id long, text string, learn boolean")
    score = {r.doc_id: r.score for r in pitman_yor.score_language(docs, F.col("learn")).where("doc_id >= 1000").collect()}
    assert score[1000] > score[1001] + 30


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(900, 16))]
    vectors += [vectors[0]] * 60 + [[0.0] * 16, [float("nan")] * 16, None, [1.0, None]]
    return vectors, spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")


def _usable(vectors: list) -> dict:
    return {i: np.array(v) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}


def test_top_products_are_exact(embeddings):
    vectors, table = embeddings
    whole = {i: np.floor(v * 256).astype(int) for i, v in _usable(vectors).items()}
    expected = {(q, r + 1, i, -s) for q in whole if q % 50 == 0
                for r, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])}
    assert {tuple(r) for r in impact_search.top_products(table).collect()} == expected
    assert impact_search.top_products(table.limit(0)).count() == 0


def test_top_products_of_large_components_are_exact():
    draw = np.random.default_rng(6)
    for size in (300, 100_000):
        centre = draw.integers(-size, size, 32)
        vectors = centre + draw.integers(-3, 4, (3000, 32))  # alike, so that scores nearly tie
        at, entry, scores = impact_search.search_postings(impact_search.build_postings(vectors), vectors[:40], 5)
        for q in range(40):
            exact = vectors @ vectors[q]
            last = np.sort(exact)[-5]
            assert set(entry[at == q]) == set(np.flatnonzero(exact >= last)) and (scores[at == q] == exact[entry[at == q]]).all()


def test_neighbours_recall(embeddings):
    vectors, table = embeddings
    points = {i: v for i, v in _usable(vectors).items() if v.any()}
    expected = {(q, i) for q in points if q % 100 == 0
                for _, i in sorted((float(np.linalg.norm(points[q] - v)), i) for i, v in points.items() if i != q)[:10]}
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table).collect()}
    assert len(found & expected) >= 0.9 * len(expected) and len(found) == len(expected)
    assert neighbours.nearest_neighbours(table.limit(0)).count() == 0
