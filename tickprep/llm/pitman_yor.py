"""Perplexity of documents under a hierarchical Pitman-Yor language model.

Every document is a restaurant that seats its words.  Each of its tables sends one customer
to the restaurant of the word before, so word order counts.  These context restaurants fall
back on the restaurant of the whole corpus, which in turn falls back on a uniform choice of
word.  Seating is sampled by Gibbs sweeps, and the probabilities of the later sweeps are
averaged.

The corpus restaurant seats the tables of the documents, whatever word stood before.
Document restaurants have discount 0, so the tables of a word depend only on how often its
document holds it and on the word's probability in the parent.  For each word it is thus
enough to know how many documents hold it more than 0, 1, 2, ... times.  These counts are
kept in buckets of words, in which a sweep runs on its own; only totals are shared.  The
restaurant of a context lies in the bucket of its word and shares nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickprep.llm.tables import written
from tickprep.llm.words import hash_words, split_words

SWEEPS, BURN_IN = 5, 2
DOCUMENT_STRENGTH = 1000.0  # weight of the parent in a document's restaurant
CORPUS_STRENGTH = 1.0
CONTEXT_STRENGTH = 1.0
BLOCK_DOCUMENTS = 4096  # documents whose words are counted together
BUCKET_DOCUMENTS = 2000  # documents per bucket of words
EXACT_TABLES = 64  # customers up to which a word's tables are drawn exactly
FRESH_STEPS = 4  # steps per doubling in which context restaurants tell the odds of a new table apart
BASE_PRIOR = 0.1

_BINARY = ("ends", "text", "keys", "depths", "holders", "widths", "followers", "places", "earlier", "seen")
_BLOCKS = "block long, bucket int, doc_ids array<long>, " + ", ".join(f"{n} binary" for n in _BINARY)


@dataclass(frozen=True)
class Totals:
    """Sums over all words after a sweep: customers and tables in the corpus restaurant, and
    words with one and two customers."""

    customers: float
    tables: float
    once: float
    twice: float

    @property
    def discount(self) -> float:
        return min(0.95, max(0.05, self.once / (self.once + 2 * self.twice + 1)))


def _blocked(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn each block of documents into one row of its texts and rows of words by bucket.

    A row per bucket lists the block's words by hash, for how many depths each is held
    (``depths``), and by how many documents to learn from at each depth (``holders``).  It also
    lists how many words follow each (``widths``) and which, by the difference of half their
    hashes (``followers``).  Such a pair has ``places`` entries: how often the document held the
    follower ``earlier``, and how often that was ``seen``.
    """
    schema = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        *[(n, pa.binary()) for n in _BINARY]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(at, BLOCK_DOCUMENTS) for b in batches for at in range(0, len(b), BLOCK_DOCUMENTS))
        for number, batch in enumerate(parts):
            block = (TaskContext.get().partitionId() << 32) + number
            offsets, codes, known = split_words(batch["text"])
            hashes = np.append(hash_words(known), np.uint64(0))  # 0 stands for the end of a document
            order = np.argsort(hashes)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            keys = hashes[order]
            text = np.insert(place[codes], offsets[1:], place[-1])
            ends = np.cumsum(np.diff(offsets) + 1)
            yield pa.RecordBatch.from_pylist([{
                "block": block, "bucket": -1, "doc_ids": batch["doc_id"].to_pylist(),
                "ends": _packed(ends), "text": _packed(text.astype(np.int32))}], schema)

            doc, word, pair, pairs = _by_word(ends, text, len(order))
            depth = _earlier(doc, word)
            learn = batch["learn"].to_numpy(zero_copy_only=False)[doc]
            deepest = int(depth.max()) + 1
            held, holders = np.unique(word[learn] * deepest + depth[learn], return_counts=True)
            depths = np.bincount(held // deepest, minlength=len(order))
            entries, seen = np.unique(pair[learn] * deepest + depth[learn], return_counts=True)
            places = np.bincount(entries // deepest, minlength=len(pairs))
            widths = np.bincount(pairs // len(order), minlength=len(order))
            followers = (keys >> np.uint64(32)).astype(np.uint32)[pairs % len(order)]
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])).tolist() + [len(keys)]
            held_to, pairs_to, places_to = (np.append(0, np.cumsum(x)) for x in (depths, widths, places))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                words, own = slice(a, b), slice(pairs_to[a], pairs_to[b])
                at = slice(places_to[own.start], places_to[own.stop])
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "bucket": int(bucket[a]), "keys": _packed(keys[words]),
                    "depths": _packed(depths[words].astype(np.int32)), "holders": _packed(holders[held_to[a]:held_to[b]]),
                    "widths": _packed(widths[words].astype(np.int32)), "followers": _packed(np.diff(followers[own], prepend=np.uint32(0))),
                    "places": _packed(places[own].astype(np.int32)), "earlier": _packed((entries[at] % deepest).astype(np.int32)),
                    "seen": _packed(seen[at].astype(np.int32))}], schema)
    return run


def _by_word(ends: np.ndarray, text: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, word and pair of every place, sorted by document and word, and the distinct pairs.

    A pair is a word and the one before; the first of a document follows the end of another.
    """
    text = text.astype(np.int64)
    doc = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
    pairs, pair = np.unique(np.roll(text, 1) * words + text, return_inverse=True)
    order = np.argsort(doc * words + text, kind="stable")
    return doc, text[order], pair[order], pairs


def _earlier(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """How often each place's word came before in its document; places are sorted by both."""
    first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (doc[1:] != doc[:-1])]))
    return np.arange(len(word)) - np.repeat(first, np.diff(np.append(first, len(word))))


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes, so that shuffles stay small.  Bytes of equal weight stand together, as
    the upper ones of small numbers are alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return values.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _array(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    width = np.dtype(kind).itemsize
    planes = (np.frombuffer(pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd"), np.uint8) for x in column.to_pylist())
    return [np.ascontiguousarray(p.reshape(width, -1).T).view(kind).ravel() for p in planes]


def _coded(chances: np.ndarray) -> np.ndarray:
    """Probabilities in 16 bits on a logarithmic scale, to within 0.02 percent; 0 stays 0."""
    with np.errstate(divide="ignore"):
        return np.where(chances > 0, np.clip(np.round(65535 + 2047 * np.log2(chances)), 1, 65535), 0).astype(np.uint16)


def _decoded(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 2.0 ** ((codes.astype(np.float64) - 65535) / 2047), 0.0)


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The words of a bucket over all blocks: keys, depths and holders, and the blocks' keys."""
    by_block = _array(table["keys"], np.uint64)
    keys, place = np.unique(np.concatenate(by_block), return_inverse=True)
    depths = np.concatenate(_array(table["depths"], np.int32)).astype(np.int64)
    holders = np.concatenate(_array(table["holders"], np.int64))
    depth = np.arange(len(holders)) - np.repeat(np.cumsum(depths) - depths, depths)
    deepest = int(depths.max(initial=0)) + 1
    held, at = np.unique(np.repeat(place, depths) * deepest + depth, return_inverse=True)
    sums = np.zeros(len(held), np.int64)
    np.add.at(sums, at, holders)
    return keys, np.bincount(held // deepest, minlength=len(keys)), sums, by_block


def _table_odds(discount: float, fresh: float) -> np.ndarray:
    """Cumulative odds of 1, 2, ... tables for a word with 1 to ``EXACT_TABLES`` customers.

    ``fresh`` is the weight of opening a table.  The next row follows from the last by
    seating one more customer in every arrangement.
    """
    rows = np.zeros((EXACT_TABLES + 1, EXACT_TABLES + 1))
    rows[1, 1] = 1
    tables = np.arange(EXACT_TABLES + 1)
    for n in range(1, EXACT_TABLES):
        rows[n + 1] = np.maximum(n - discount * tables, 0) * rows[n]
        rows[n + 1, 1:] += fresh * rows[n, :-1]
        rows[n + 1] /= rows[n + 1].sum()
    return np.cumsum(rows, axis=1)


def sample_words(depths: np.ndarray, holders: np.ndarray, words: int, tokens: int, totals: list[Totals],
                 seed: int) -> tuple[np.ndarray, Totals]:
    """Run one Gibbs sweep per entry of ``totals``, plus one, over the words of a bucket.

    ``totals`` holds the sums over all buckets after each earlier sweep; draws repeat exactly
    for the same seed.  Returns the words' averaged predictive probabilities and the sums of
    the last sweep.
    """
    draw = np.random.default_rng(seed)
    word = np.repeat(np.arange(len(depths)), depths)
    depth = np.arange(len(holders)) - np.repeat(np.cumsum(depths) - depths, depths)
    chance = np.bincount(word, weights=holders, minlength=len(depths)) / max(tokens, 1)
    mean, kept, last = np.zeros(len(depths)), 0, Totals(0, 0, 0, 0)
    for sweep in range(len(totals) + 1):
        # Seat every document's words: the customer after j others opens a table with odds a / (a + j).
        a = DOCUMENT_STRENGTH * chance[word]
        sent = draw.binomial(holders, np.where(depth == 0, 1.0, a / (a + depth)))
        customers = np.bincount(word, weights=sent, minlength=len(depths)).astype(np.int64)
        # Seat the customers they send to the corpus restaurant.
        before = totals[sweep - 1] if sweep else Totals(tokens, words, words / 2, words / 4)
        fresh = (CORPUS_STRENGTH + before.discount * before.tables) / (words + 1)
        odds = _table_odds(before.discount, fresh)[np.minimum(customers, EXACT_TABLES)]
        tables = (draw.random(len(customers))[:, None] > odds).sum(1) if len(customers) else customers
        tables = np.where(customers > 0, np.maximum(tables, 1), 0)
        tables += draw.poisson(fresh * np.log(np.maximum(customers, EXACT_TABLES) / EXACT_TABLES))
        last = Totals(float(customers.sum()), float(tables.sum()), float((customers == 1).sum()), float((customers == 2).sum()))
        if sweep < len(totals):
            now = totals[sweep]
            back = (CORPUS_STRENGTH + now.discount * now.tables) / (words + 1)
            chance = (np.maximum(customers - now.discount * tables, 0) + back) / (CORPUS_STRENGTH + now.customers)
            if sweep >= BURN_IN:
                mean, kept = mean + chance, kept + 1
    return mean / max(kept, 1), last


def sample_contexts(context: np.ndarray, word: np.ndarray, place: np.ndarray, earlier: np.ndarray, holders: np.ndarray,
                    seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Seat the words that follow each context.

    ``context`` and ``word`` number the pairs; ``place`` is the pair of every entry of
    ``earlier`` and ``holders``.  Returns each pair's own probability and, per context, the
    weight of the corpus restaurant, averaged over the later sweeps.  While seating, the words'
    shares in the bucket stand for their probabilities in the corpus.
    """
    draw = np.random.default_rng(seed)
    share = np.bincount(word[place], weights=holders, minlength=int(word.max()) + 1)[word] / max(holders.sum(), 1)
    chance, tables_in, discount = share, np.zeros(int(context.max()) + 1), 0.5
    own_sum, back_sum = np.zeros(len(word)), np.zeros(len(tables_in))
    for sweep in range(SWEEPS):
        a = DOCUMENT_STRENGTH * chance[place]
        sent = draw.binomial(holders, np.where(earlier == 0, 1.0, a / np.maximum(a + earlier, 1e-300)))
        customers = np.bincount(place, weights=sent, minlength=len(word)).astype(np.int64)
        tables = np.minimum(customers, 1)
        many = np.flatnonzero(customers > 1)
        fresh = (CONTEXT_STRENGTH + discount * tables_in[context[many]]) * share[many]
        steps = np.round(np.log2(fresh) * FRESH_STEPS).astype(np.int64)
        for step in np.unique(steps):
            own = many[steps == step]
            odds = _table_odds(discount, 2.0 ** (step / FRESH_STEPS))
            counts, which = np.unique(np.minimum(customers[own], EXACT_TABLES), return_inverse=True)
            chosen = draw.random(len(own))
            for i, n in enumerate(counts):
                at = which == i
                tables[own[at]] = np.maximum(np.searchsorted(odds[n], chosen[at]), 1)
        tables[many] += draw.poisson(fresh * np.log(np.maximum(customers[many], EXACT_TABLES) / EXACT_TABLES))
        tables = np.minimum(tables, customers)
        tables_in = np.bincount(context, weights=tables)
        guests = CONTEXT_STRENGTH + np.bincount(context, weights=customers)
        once, twice = (customers == 1).sum(), (customers == 2).sum()
        discount = min(0.95, max(0.05, once / (once + 2 * twice + 1)))
        own = np.maximum(customers - discount * tables, 0) / guests[context]
        back = 1 - np.bincount(context, weights=own)
        chance = own + back[context] * share
        if sweep >= BURN_IN:
            own_sum, back_sum = own_sum + own, back_sum + back
    return own_sum / (SWEEPS - BURN_IN), back_sum / (SWEEPS - BURN_IN)


def _followed(table: pa.Table, place: np.ndarray, seed: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For the words of a bucket as contexts: the own probability (coded) of every block's pairs, and the
    weight of the corpus restaurant per context.  ``place`` numbers the words of all blocks."""
    by_block = [np.cumsum(x, dtype=np.uint32) for x in _array(table["followers"], np.uint32)]
    context = np.repeat(place, np.concatenate(_array(table["widths"], np.int32)))
    words, word = np.unique(np.concatenate(by_block), return_inverse=True)
    pairs, at = np.unique(context * len(words) + word, return_inverse=True)
    entry = np.repeat(at, np.concatenate(_array(table["places"], np.int32)))
    earlier, seen = (np.concatenate(_array(table[n], np.int32)) for n in ("earlier", "seen"))
    own, back = sample_contexts(pairs // len(words), pairs % len(words), entry, earlier, seen, seed)
    return np.split(_coded(own)[at], np.cumsum([len(x) for x in by_block])[:-1]), back


def _scored(tokens: int, words: int) -> Callable[..., pa.Table]:
    """Score the documents of a block from the chances and counts of its words and pairs."""
    def run(key: tuple[pa.Scalar, ...], block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("bucket")
        chance, back = (_decoded(np.concatenate(_array(found[n], np.uint16))) for n in ("chances", "backs"))
        count = np.concatenate(_array(found["counts"], np.int64))
        own = _decoded(np.concatenate(_array(found["own"], np.uint16)))
        ends, text = _array(block["ends"], np.int64)[0], _array(block["text"], np.int32)[0]
        length = np.diff(np.append(0, ends))
        doc, word, pair, pairs = _by_word(ends, text, len(chance))

        def per_doc(weights: np.ndarray) -> np.ndarray:
            return np.bincount(doc, weights=weights, minlength=len(ends))

        weight = DOCUMENT_STRENGTH * (own + back[pairs // len(chance)] * chance[pairs % len(chance)])
        seats = np.append(0, np.cumsum(np.log10(np.arange(length.max()) + DOCUMENT_STRENGTH)))
        base = np.log10((count + BASE_PRIOR) / (tokens + BASE_PRIOR * (words + 1)))
        return pa.table({
            "doc_id": pa.array(block["doc_ids"][0].as_py(), pa.int64()), "n_tokens": length,
            "n_known": per_doc(count[word] > 0).astype(np.int64), "base_score": per_doc(base[word]),
            "score": per_doc(np.log10(_earlier(doc, word) + weight[pair])) - seats[length]})
    return run


def score_language(documents: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every whole text under a model of the documents where ``learn`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are words
    (A-Z lower-cased) and one end per document.  ``base_score`` uses smoothed word counts
    alone.  A document's perplexity is ``10 ** (-score / n_tokens)``.

    Empty and NULL texts are the end alone; repeated rows are scored one by one; an empty
    table gives an empty result.  Without documents to learn from, all words are equally likely.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            F.coalesce(learn, F.lit(False)).alias("learn"))
    buckets = max(1, -(-docs.count() // BUCKET_DOCUMENTS))
    blocks = written(docs.mapInArrow(_blocked(buckets), _BLOCKS), "word-blocks", "zstd")
    by_word = blocks.where("bucket >= 0").drop("doc_ids", "ends", "text")

    def spectrum(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, depths, holders, _ = _merged(table)
        return pa.table({"bucket": [key[0]], "tokens": [int(holders.sum())], "words": [int((depths > 0).sum())],
                         "depths": [depths[depths > 0].astype(np.int64).tobytes()], "holders": [holders.tobytes()]})

    merged = written(by_word.select("bucket", "keys", "depths", "holders").groupBy("bucket").applyInArrow(
        spectrum, "bucket int, tokens long, words long, depths binary, holders binary"), "word-counts")
    tokens, words = merged.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    totals: list[Totals] = []
    for _ in range(SWEEPS):
        def sweep(batches: Iterator[pa.RecordBatch], known: tuple[Totals, ...] = tuple(totals)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    _, t = sample_words(np.frombuffer(row["depths"], np.int64), np.frombuffer(row["holders"], np.int64),
                                        words, tokens, list(known), row["bucket"])
                    yield pa.RecordBatch.from_pylist([vars(t)])
        sums = merged.select("bucket", "depths", "holders").mapInArrow(
            sweep, "customers double, tables double, once double, twice double")
        totals.append(Totals(*(x or 0.0 for x in sums.agg(*[F.sum(c) for c in sums.columns]).first())))

    def looked_up(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, depths, holders, by_block = _merged(table)
        known = depths > 0
        chance, _ = sample_words(depths[known], holders, words, tokens, totals, key[0].as_py())
        end = totals[-1]
        unseen = (CORPUS_STRENGTH + end.discount * end.tables) / (words + 1) / (CORPUS_STRENGTH + end.customers)
        chances, counts = np.full(len(keys), unseen), np.zeros(len(keys), np.int64)
        chances[known] = chance
        np.add.at(counts, np.repeat(np.arange(len(keys)), depths), holders)
        at = [np.searchsorted(keys, own) for own in by_block]
        own, back = _followed(table, np.searchsorted(keys, np.concatenate(by_block)), key[0].as_py())
        return pa.table({"block": table["block"], "bucket": table["bucket"], "own": [_packed(x) for x in own]} | {
            name: [_packed(values[i]) for i in at] for name, values in (("chances", _coded(chances)), ("counts", counts), ("backs", _coded(back)))})

    found = by_word.groupBy("bucket").applyInArrow(
        looked_up, "block long, bucket int, own binary, chances binary, counts binary, backs binary")
    texts = blocks.where("bucket = -1").select("block", "doc_ids", "ends", "text")
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _scored(tokens, words), "doc_id long, n_tokens long, n_known long, base_score double, score double").withColumn(
        "train_tokens", F.lit(tokens).cast("long"))


def language_report(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Score all documents, holding one in ``folds`` back from learning by a checksum of its doc_id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    return score_language(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
