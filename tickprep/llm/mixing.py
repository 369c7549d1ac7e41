"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickprep.llm.numbering import numbered
from tickprep.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (1, 2, 3)
OFFSET_DRAWS = 16  # random offsets tried per source


def source_targets(sized: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """One row per source: ``_source``, ``source_size`` and ``target``.

    Sources take ``weights`` in turn by code point, NULL last.  The targets add up to the
    size of all documents; one that would exceed ``max_repeats`` times its source stops
    there and the rest is shared anew.  The level up to which the others rise is found from
    sums over all sources, so only single rows reach the driver.
    """
    sources = sized.groupBy(F.col("source").alias("_source")).agg(F.sum("size").alias("source_size"))
    ranked = numbered(written(sources.withColumn("_all", F.lit(0)), "sources"), "_all",
                      [F.col("_source").asc_nulls_last()], "_rank")
    turn = F.pmod(F.col("_rank"), F.lit(len(weights))).cast("int")
    ranked = written(ranked.select(
        "_source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("_weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("_most")), "source-weights")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        over = F.col("_most") < F.lit(level) * F.col("_weight")
        capped, taken, free = ranked.agg(
            F.count(F.when(over, 1)), F.coalesce(F.sum(F.when(over, F.col("_most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~over, F.col("_weight"))), F.lit(0.0))).first()
        if capped == full or not free:
            break
        full, level = capped, (total - taken) / free
    return ranked.select("_source", "source_size",
                         F.least(F.col("_most"), F.lit(level) * F.col("_weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    Size is the number of words.  Within a source every document is due ``target /
    source_size`` copies.  Documents are lined up by size, their due copies are summed, one
    random offset per source is added, and a document is taken once per whole number that
    its stretch crosses.  Lining up by size keeps the words taken close to the target; of a
    few offsets drawn, each source uses the one that comes closest.

    A NULL or empty text has size 0; a NULL source is a source of its own; rows repeating a
    doc_id are separate documents; an empty table gives an empty result.
    """
    sized = written(documents.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes")
    targets = source_targets(sized, weights, max_repeats)
    lined = numbered(sized, "source", [F.col("size").asc(), F.col("doc_id").asc_nulls_last()], "_nth")
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    drawn = written(lined.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_due", due), "due")

    def copies(draw: int) -> Column:
        offset = F.shiftrightunsigned(F.xxhash64(F.col("source"), F.lit(seed + draw)), 11) / F.lit(float(1 << 53))
        return (F.floor((F.col("_nth") + 1) * F.col("_due") + offset)
                - F.floor(F.col("_nth") * F.col("_due") + offset)).cast("int")

    misses = drawn.groupBy("_source").agg(F.array_min(F.array(*[
        F.struct(F.abs(F.sum(F.col("size") * copies(i)) - F.first("target")), F.lit(i)) for i in range(OFFSET_DRAWS)
    ])).alias("_best"))
    chosen = misses.select(F.col("_source").alias("_of"), F.col("_best.col2").alias("_draw"))
    taken = F.element_at(F.array(*[copies(i) for i in range(OFFSET_DRAWS)]), F.col("_draw") + 1)
    return (drawn.join(chosen, F.col("_source").eqNullSafe(F.col("_of")))
            .select("doc_id", "source", "size", "source_size", "target", taken.alias("copies")))


def apply_mix(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """``documents`` with each row repeated as often as the mix takes it, maybe never.

    Rows that repeat a doc_id within a source are all taken as often as
    the luckiest of them.  Documents without words carry no weight and all stay.
    """
    copies = mix_sources(documents, weights, max_repeats).groupBy("doc_id", "source").agg(
        F.max(F.when(F.col("size") == 0, 1).otherwise(F.col("copies"))).alias("_copies"))
    copies = copies.where("_copies > 0").select(F.col("doc_id").alias("_doc"), F.col("source").alias("_from"), "_copies")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").cast("string").eqNullSafe(F.col("_from"))
    return (documents.join(copies, same)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))


def mix_report(documents: DataFrame) -> DataFrame:
    """Per document, the words that the mix takes from it, repeats counted."""
    return mix_sources(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
