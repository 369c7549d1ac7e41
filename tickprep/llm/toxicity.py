"""Toxicity from class-conditional Kneser-Ney models of letters.

Two models, one of toxic and one of ordinary texts, predict every letter of a text from at most
the seven before it in the same word.  They learn from continuation counts: a word counts once
per distinct word before it, so repeated lines and copies add nothing.  What a class has rarely
seen falls back on counts shared by both, which cancels in the comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickprep.llm.tables import written
from tickprep.llm.words import hash_words, split_words
from tickprep.session import bound_arrow_batches

ORDER = 8  # letters that the models look at together
TRAINING_DOCUMENTS = 8000  # labelled documents to learn from, at most
CALIBRATION = 4  # one in so many of them sets the edge instead
DISCOUNT = 0.98  # taken from each count of a class in favour of the shared ones
THRESHOLD = 0.3
SLOPE = 2.5
LONG = 24
SLICE = 2000  # texts scored at once
WORDS_AT_ONCE = 50_000
ROWS_AT_ONCE = 100_000  # of a model on its way to the driver

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_APART = 1e5
_END = 10  # a line feed, which no word holds, stands before and after every word


def _letters(words: list[str] | np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words, the word that each belongs to, and its place there.

    Ends count as letters.  The end before the first word belongs to none (-1).
    """
    letters = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(letters == _END)
    word = np.append(-1, np.repeat(np.arange(len(ends) - 1), np.diff(ends)))
    place = np.arange(len(letters)) - ends[np.maximum(word, 0)]
    return letters, word, place


def _grams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the last 1 to ``ORDER`` letters at every letter."""
    h = np.zeros(len(letters), np.uint64)
    for k in range(1, ORDER + 1):
        x = letters + np.uint64(k)
        if k > 1:
            x[1:] += h[:-1]
        x *= _MIX[0]
        x ^= x >> np.uint64(29)
        x *= _MIX[1]
        x ^= x >> np.uint64(31)
        h = x
        yield h


def _gram_counts(words: list[str] | pa.Array, toxic: np.ndarray, ordinary: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The hashes of all distinct sequences of ``k`` letters, those of the sequences without their
    last letter, and the counts in both classes.

    Words are counted a part at a time, so memory is taken by distinct sequences, not by all letters.
    """
    parts = []
    for start in range(0, len(words), WORDS_AT_ONCE):
        part = slice(start, start + WORDS_AT_ONCE)
        letters, word, place = _letters(np.asarray(words[part], object))
        before = h = np.zeros(len(letters), np.uint64)
        for longer in islice(_grams(letters), k):
            before, h = h, longer
        at = np.flatnonzero((place + 1 >= k) & (place > 0))  # the end before the first word follows nothing
        known, first, which = np.unique(h[at], return_index=True, return_inverse=True)
        counts = [np.bincount(which, c[part][word[at]], len(known)) for c in (toxic, ordinary)]
        parts.append((known, before[at[first] - 1], *counts))
    grams, before, *counts = map(np.concatenate, zip(*parts, strict=True))
    known, first, which = np.unique(grams, return_index=True, return_inverse=True)
    return known, before[first], [np.bincount(which, c, len(known)) for c in counts]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """As ``split_words``, with signs between letters as words of their own."""
    return split_words(pc.replace_substring_regex(texts.fill_null(""), r"([^\pL\pM\pN\s'*]+)", r" \1 "))


@dataclass
class LetterModel:
    """Log likelihood ratios (toxic to ordinary) of letters after the letters before them.

    Letter sequences are found by their hashes, sorted in ``keys``; ``starts`` says where each
    range of hashes begins.  ``ratio`` belongs to a sequence's last letter; ``unseen`` is the
    ratio of any letter that neither class has seen after the whole sequence.  ``edge`` is the
    ratio of a text at which its score reaches the threshold.
    """

    keys: np.ndarray
    starts: np.ndarray
    ratio: np.ndarray
    unseen: np.ndarray
    edge: float = 1.0

    @classmethod
    def of(cls, keys: np.ndarray, ratio: np.ndarray, unseen: np.ndarray) -> LetterModel:
        """The model whose ``keys`` are sorted already."""
        bits = max(1, len(keys).bit_length())
        return cls(keys, np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)), ratio, unseen)

    @classmethod
    def fit(cls, words: list[str] | pa.Array, toxic: np.ndarray, ordinary: np.ndarray) -> LetterModel:
        """Learn from continuation counts per word and class."""
        if not len(words) or not toxic.sum() or not ordinary.sum():
            return cls.of(np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros(0, np.float32))
        keys, ratios, unseen = [], [], []
        for k in range(1, ORDER + 1):
            known, before, own = _gram_counts(words, toxic, ordinary, k)
            # The end before a word is the end of the word before, so it is looked up as a single letter.
            context = np.searchsorted(keys[-1], before) if k > 1 else np.zeros(len(known), np.int64)
            contexts = len(keys[-1]) if k > 1 else 1
            totals = [np.bincount(context, c, contexts) for c in own]
            shared = (own[0] + own[1] + 0.5) / (totals[0] + totals[1] + 0.5 * np.bincount(context, minlength=contexts))[context]
            log_p, log_back = [], []
            for count, total in zip(own, totals, strict=True):
                taken = np.bincount(context, np.minimum(count, DISCOUNT), contexts)
                back = np.where(total > 0, taken / np.maximum(total, 1), 1.0)
                log_p.append(np.log(np.maximum(count - DISCOUNT, 0) / np.maximum(total[context], 1) + back[context] * shared))
                log_back.append(np.log(back))
            if k > 1:
                unseen.append((log_back[0] - log_back[1]).astype(np.float32))
            ratios.append((log_p[0] - log_p[1]).astype(np.float32))
            keys.append(known)
        unseen.append(np.zeros(len(keys[-1]), np.float32))
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        return cls.of(keys[order], np.concatenate(ratios)[order], np.concatenate(unseen)[order])

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Where each hash is in ``keys``, or -1."""
        shift = np.uint64(64 - (len(self.starts) - 1).bit_length() + 1)
        part = (grams >> shift).astype(np.int64)
        at, stop = self.starts[part], self.starts[part + 1]
        found, left = np.full(len(grams), -1), np.flatnonzero(at < stop)
        while len(left):
            hit = self.keys[at[left]] == grams[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < stop[left]]
        return found

    def word_ratios(self, words: list[str]) -> np.ndarray:
        """The log likelihood ratio of each word, end included.

        Words of more than ``LONG`` letters, such as whole lines of scripts without spaces, have
        that of their most telling stretch, so that what surrounds an expression can't outweigh it.
        """
        if not len(self.keys) or not words:
            return np.zeros(len(words))
        letters, word, place = _letters(words)
        grams = list(_grams(letters))
        length, at, left = np.zeros(len(letters), np.int64), np.zeros(len(letters), np.int64), np.arange(len(letters))
        for k in range(ORDER, 0, -1):  # the longest known sequence that ends at each letter
            able = (place[left] + 1 >= k) | (k == 1)
            found = np.full(len(left), -1)
            found[able] = self.find(grams[k - 1][left[able]])
            hit = found >= 0
            length[left[hit]], at[left[hit]] = k, found[hit]
            left = left[~hit]
        known, context = np.append(0, length[:-1]), np.append(0, at[:-1])
        first, full = np.flatnonzero(place == 1), np.flatnonzero((known == ORDER) & (place != 1))
        known[first], context[first] = 1, self.find(grams[0][:1])[0]
        known[full], context[full] = ORDER - 1, self.find(grams[ORDER - 2][full - 1])
        own = np.where(length > 0, self.ratio[at], 0.0)
        value = np.where((length == known + 1) | (known == 0), own, own + self.unseen[context])
        value[0] = 0
        # Sums up to each letter, a level lower for each word, so that the lowest so far is the word's own.
        sums = np.cumsum(value) - word * _APART
        lowest = np.minimum.accumulate(np.append(sums[0], sums[:-1] - (place[1:] == 1) * _APART))
        best = np.maximum.reduceat(sums - lowest, np.flatnonzero(place == 1))
        return np.where(np.bincount(word[1:], minlength=len(words)) > LONG, best, np.bincount(word[1:], value[1:], len(words)))

    def text_ratios(self, texts: pa.Array) -> np.ndarray:
        """The log of the likelihood ratio averaged over a text's words, so that length alone
        adds nothing; minus infinity without words."""
        out = []
        for start in range(0, len(texts), SLICE):
            offsets, codes, known = _words(texts.slice(start, SLICE))
            parts = [self.word_ratios(known.slice(i, WORDS_AT_ONCE).to_pylist()) for i in range(0, len(known), WORDS_AT_ONCE)]
            ratio = np.exp(np.minimum(np.concatenate([np.zeros(0), *parts]), 50))[codes]
            sums = np.append(0.0, np.cumsum(ratio))
            with np.errstate(divide="ignore", invalid="ignore"):
                mean = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.diff(offsets)
                out.append(np.log(np.where(np.diff(offsets) > 0, np.maximum(mean, 1e-9), 0.0)))
            pa.default_memory_pool().release_unused()  # Arrow else keeps what the split took
        return np.concatenate([np.zeros(0), *out])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Toxicity from 0 to 1."""
        x = SLOPE * (np.maximum(self.text_ratios(texts), -20) - self.edge) + math.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-x))


def best_edge(ratios: np.ndarray, toxic: np.ndarray) -> float:
    """The ratio that parts toxic from ordinary texts with the best F0.5 score, which counts a
    clean text rejected for more than a toxic one missed."""
    if not toxic.any():
        return 1.0
    order = np.argsort(-ratios, kind="stable")
    hits = np.cumsum(toxic[order])
    best = int(np.argmax(hits / (np.arange(1, len(order) + 1) + 0.25 * hits[-1])))
    following = ratios[order[best + 1]] if best + 1 < len(order) else ratios[order[best]]
    return float((ratios[order[best]] + max(following, ratios[order[best]] - 2)) / 2)


def _continuations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (class, previous word, word) of a batch."""
    for batch in batches:
        offsets, codes, known = _words(batch["text"])
        before = np.concatenate([[0], hash_words(known)[codes[:-1]]]).astype(np.uint64) if len(codes) else codes
        before[offsets[:-1][np.diff(offsets) > 0]] = 0
        toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), np.diff(offsets))
        rows = pa.table({"toxic": pa.array(toxic, pa.int32()), "before": pa.array(before.view(np.int64), pa.int64()),
                         "word": known.take(pa.array(codes))})
        yield from rows.group_by(["toxic", "before", "word"]).aggregate([]).to_batches()


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all words and their counts, as rows in the order of its keys."""
    batches = list(batches)
    if not batches:
        return
    counts = pa.Table.from_batches(batches)
    model = LetterModel.fit(counts["word"].combine_chunks(), counts["toxic"].to_numpy().astype(float), counts["ordinary"].to_numpy().astype(float))
    rows = pa.table({"key": model.keys.view(np.int64), "ratio": model.ratio, "unseen": model.unseen})
    yield from rows.to_batches(max_chunksize=ROWS_AT_ONCE)


def learn_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LetterModel:
    """Fit the models on at most ``limit`` labelled documents, picked by a hash of doc_id.

    A part of them isn't learnt from but sets the edge between the classes.  One task
    learns from the words of the others and the driver holds the model, so ``limit`` bounds both.  Labels and documents without a
    doc_id, and NULL labels, are left out.  Without examples of both classes every text gets the
    same low score.
    """
    bound_arrow_batches(documents.sparkSession)
    picked = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("_id"), "_id").limit(limit)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
    part = F.pmod(F.xxhash64(F.lit("edge"), "_id"), F.lit(CALIBRATION)) == 0
    texts = written(texts.select(F.col("text").cast("string").alias("text"), "toxic", part.alias("edge")), "labelled-texts")
    seen = texts.where("not edge").select("text", "toxic").mapInArrow(_continuations, "toxic int, before long, word string").distinct()
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    rows = counts.coalesce(1).mapInArrow(_fitted, "key long, ratio float, unseen float").toArrow()
    model = LetterModel.of(rows["key"].to_numpy().view(np.uint64), rows["ratio"].to_numpy(), rows["unseen"].to_numpy())
    del rows
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.text_ratios(batch["text"])), batch["toxic"]], ["ratio", "toxic"])

    found = texts.where("edge").select("text", "toxic").mapInArrow(ratios, "ratio double, toxic int").toArrow()
    model.edge = best_edge(found["ratio"].to_numpy(), found["toxic"].to_numpy() == 1)
    shared.destroy()
    return model


def score_toxicity(documents: DataFrame, model: LetterModel) -> DataFrame:
    """``documents`` with ``score``, from the text alone; an existing ``score`` is replaced.

    Empty and NULL texts score low.
    """
    kept = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample learnt from

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(shared.value.score(batch["text"].cast(pa.string()))))

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def drop_toxic(documents: DataFrame, model: LetterModel) -> DataFrame:
    """The documents below the threshold, all columns unchanged.

    The score is used inside the task only, so columns of any name pass through.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(batch["text"].cast(pa.string())) < THRESHOLD))

    return documents.mapInArrow(run, documents.schema)


def held_out(folds: int = 4, fold: int = 2):
    """Whether a document is kept from learning, by a checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from the labels that are not held out."""
    model = learn_toxicity(documents, labels.where(~held_out()))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
