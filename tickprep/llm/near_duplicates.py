"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles is reduced to the minima of 240 hash functions.  Groups
of minima (bands) bring similar documents together; the low four bits of minima, packed into
words, estimate a pair's similarity by counting equal bits.  A parity map of each set (which
of 1024 hash buckets hold an odd number of shingles) bounds how alike two sets can be: every
bucket that differs takes a shingle only one of them has.  What passes both is confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickprep.llm.components import components
from tickprep.llm.tables import roughly_in, written
from tickprep.llm.words import mixed, shingle_sets
from tickprep.session import bound_arrow_batches

HASHES = 240
MISSED = 1e-4  # most that a pair right at the threshold may fail to share any band
BITS = 4  # low bits kept of each minimum
LANES = HASHES * BITS // 64
PARITY_WORDS = 16  # 64 buckets each
SLACK = 0.1  # estimates this far below the threshold still go on; about four standard errors
BLOCK = 256  # documents compared with one copy of the text they may repeat
SLICE = 512  # texts hashed at once

_draw = np.random.default_rng(20240229)
_FACTORS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def band_rows(similarity: float) -> int:
    """Minima per band: as many as the allowed misses permit, since longer bands bring fewer
    dissimilar documents together."""
    return max(r for r in range(1, 17) if r == 1 or (1 - similarity**r) ** (HASHES // r) <= MISSED)


def _minima(ends: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over each (non-empty) set."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(_FACTORS), len(ends) - 1), np.uint32)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        out[k] = np.minimum.reduceat(high * factor + shift, ends[:-1])
    return out


def _parity(counts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """For each set, a bit per hash bucket that holds an odd number of its shingles."""
    buckets = 64 * PARITY_WORDS
    place = np.repeat(np.arange(len(counts)) * buckets, counts) + (shingles % np.uint64(buckets)).astype(np.int64)
    odd = (np.bincount(place, minlength=len(counts) * buckets) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64).reshape(len(counts), PARITY_WORDS)


def _signatures(size: int, rows: int):
    n_bands = HASHES // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                ends, shingles = shingle_sets(part["text"], size)
                counts = np.diff(ends)
                full = np.flatnonzero(counts)
                keys = [None] * len(part)
                bands = np.zeros((len(part), n_bands), np.int64)
                lanes = np.zeros((len(part), LANES), np.int64)
                parity = _parity(counts, shingles)
                for i in full:
                    keys[i] = xxhash.xxh3_128_digest(shingles[ends[i] : ends[i + 1]].tobytes())
                if len(full):
                    low = _minima(np.append(ends[:-1][full], ends[-1]), shingles)
                    band = np.repeat(np.arange(n_bands, dtype=np.uint64)[:, None], len(full), 1)
                    for r in range(rows):
                        band = mixed(band * np.uint64(31) + low[r : n_bands * rows : rows].astype(np.uint64) + np.uint64(1))
                    bands[full] = band.T.view(np.int64)
                    packed = np.zeros((LANES, len(full)), np.uint64)
                    for k, row in enumerate(low & np.uint32((1 << BITS) - 1)):
                        packed[k * BITS // 64] |= row.astype(np.uint64) << np.uint64(k * BITS % 64)
                    lanes[full] = packed.T.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                     _lists(bands), _lists(lanes), _lists(parity)],
                    ["doc_id", "n_shingles", "set_key", "bands", "lanes", "parity"])
    return run


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def estimate(a: Column, b: Column) -> Column:
    """Similarity from packed low bits: the share of equal values, less those equal by chance."""
    equal = F.lit(0)
    for i in range(1, LANES + 1):
        x = F.element_at(a, i).bitwiseXOR(F.element_at(b, i))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        equal = equal + (F.lit(64 // BITS) - F.bit_count(x))
    chance = 1.0 / (1 << BITS)
    return (equal / F.lit(float(HASHES)) - chance) / (1 - chance)


def least_difference(a: Column, b: Column) -> Column:
    """A lower bound, from parity maps, of the number of shingles that only one of two sets has."""
    return sum((F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(PARITY_WORDS)), F.lit(0))


def _confirm(size: int, percent: int):
    """Compare each text with the one that leads its block; rows come sorted by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = np.empty(0, np.uint64)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                ends, shingles = shingle_sets(part["text"], size)
                other, linked = part["other"].to_numpy(zero_copy_only=False), np.zeros(len(part), bool)
                for i in range(len(part)):
                    own = shingles[ends[i] : ends[i + 1]]
                    if not other[i]:
                        lead = own
                        continue
                    common = len(own) + len(lead) - len(np.union1d(own, lead))
                    linked[i] = 100 * common >= percent * (len(own) + len(lead) - common)
                keep = pa.array(linked)
                yield pa.RecordBatch.from_arrays([part["doc"].filter(keep), part["lead"].filter(keep)], ["a", "b"])
    return run


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough.

    Pairs are grouped by ``b`` in blocks of bounded size, so a text with very many partners
    is compared in many tasks.
    """
    partners = pairs.groupBy(F.col("b").alias("lead")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocked = pairs.join(partners, F.col("b") == F.col("lead")).select(
        "lead", F.pmod(F.xxhash64("a"), F.col("blocks")).alias("block"), F.col("a").alias("doc"), F.lit(True).alias("other"))
    leads = partners.select("lead", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                            F.col("lead").alias("doc"), F.lit(False).alias("other"))
    rows = blocked.union(leads)
    rows = rows.join(roughly_in(texts, "doc_id", rows.select("doc")), F.col("doc") == F.col("doc_id"))
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select("lead", "block", "doc", "other", "text").repartition(parts, "lead", "block")
    return written(rows.sortWithinPartitions("lead", "block", "other").mapInArrow(
        _confirm(size, percent), "a long, b long"), "near-links")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``percent``; a component is everything reachable over links, named after its smallest
    doc_id, which is the document kept.

    Equal sets count as one from the start.  In each band the document with the smallest id
    is compared with all others, which ties large groups together with few comparisons.
    Where a band then still holds several components, every pair across them is compared,
    leaving out those inside the largest.  So no candidate link between components is lost,
    and the work does not grow with the square of a group of copies.

    A document without words, or with a NULL text, is its own component.  Rows repeating a
    doc_id are judged alike.  An empty table gives an empty result.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bound_arrow_batches(documents.sparkSession)
    signed = written(docs.mapInArrow(
        _signatures(size, band_rows(percent / 100)), "doc_id long, n_shingles long, set_key binary, bands array<long>, lanes array<long>, parity array<long>"),
        "signatures")
    sets = signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("lanes").alias("lanes"), F.first("parity").alias("parity"))
    sets = written(sets, "shingle-sets")
    sketches = sets.select("id", "n", "lanes", "parity")
    members = sets.select("id", F.explode("bands").alias("band"))

    def near(a: str, b: str) -> Column:
        n_a, n_b = F.col(f"{a}_n"), F.col(f"{b}_n")
        differing = least_difference(F.col(f"{a}_parity"), F.col(f"{b}_parity"))
        return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent) & (
            differing * (100 + percent) <= (n_a + n_b) * (100 - percent)) & (
            estimate(F.col(f"{a}_lanes"), F.col(f"{b}_lanes")) >= percent / 100 - SLACK)

    first = written(members.groupBy(F.col("band").alias("of")).agg(F.min("id").alias("b"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "shared-bands")
    members = written(roughly_in(members, "band", first.select("of")).join(first, F.col("band") == F.col("of")).drop("of"),
                      "band-members")
    pairs = members.where("id > b").select(F.col("id").alias("a"), "b").distinct()
    pairs = written(pairs.join(sketches.toDF("a_id", "a_n", "a_lanes", "a_parity"), F.col("a") == F.col("a_id"))
                    .join(sketches.toDF("b_id", "b_n", "b_lanes", "b_parity"), (F.col("b") == F.col("b_id")) & near("a", "b"))
                    .select("a", "b"), "near-pairs")
    links = _links(pairs, docs, size, percent)
    found = written(components(links), "components")

    joined = members.join(found, F.col("id") == F.col("node"), "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    per_band = joined.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed_bands = per_band.groupBy(F.col("band").alias("of")).agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    open_members = written(joined.join(mixed_bands, F.col("band") == F.col("of")).drop("of", "parts")
                           .join(sketches.toDF("a_id", "a_n", "a_lanes", "a_parity"), F.col("id") == F.col("a_id")).drop("a_id"), "open-bands")
    small = open_members.where("component != largest").select(
        F.col("band").alias("of"), F.col("id").alias("small"), F.col("component").alias("small_component"),
        F.col("a_n").alias("b_n"), F.col("a_lanes").alias("b_lanes"), F.col("a_parity").alias("b_parity"))
    across = open_members.join(small, (F.col("band") == F.col("of")) & (F.col("component") != F.col("small_component")) & (
        (F.col("component") == F.col("largest")) | (F.col("id") < F.col("small"))) & near("a", "b"))
    rest = across.select(F.greatest("id", "small").alias("a"), F.least("id", "small").alias("b")).distinct()
    rest = written(rest.join(pairs, ["a", "b"], "left_anti"), "near-pairs")
    if not rest.isEmpty():
        found = written(components(links.union(_links(rest, docs, size, percent))), "components")

    named = sets.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("set_key").alias("key"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(named, F.col("set_key") == F.col("key"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that nearly repeat one with a smaller doc_id.

    Of rows that repeat both doc_id and text one stays; documents without words all stay,
    and so do rows without a doc_id.  All columns are kept.
    """
    judged = near_duplicates(documents, size, percent)
    dropped = judged.where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    kept = documents.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
    repeated = judged.where("n_shingles > 0 and doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    again = repeated.select(F.col("doc_id").alias("_again"))
    return kept.join(again, F.col("doc_id") == F.col("_again"), "left_anti").union(
        kept.join(again, F.col("doc_id") == F.col("_again"), "left_semi").dropDuplicates(["doc_id", "text"]))
