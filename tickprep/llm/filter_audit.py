"""How filters of a corpus interact: what each removes in every order of applying them.

Every document becomes a mask with one bit per filter that it fails, and masks are counted.
A recursive query then spells out all orders: each recursion level extends every prefix by an
unused letter and carries the bits applied so far, which tell for each mask what the new filter
does to it.  No document is read again for another order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickprep.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 200
REPEATED = "E"  # the filter for texts that an earlier document has too

ORDERS = """
WITH RECURSIVE steps (prefix, letter, step, bit, before, mask) AS (
    SELECT CAST('' AS STRING), CAST('' AS STRING), 0, 0, 0, mask FROM {cells}
    UNION ALL
    SELECT CONCAT(prefix, next.letter), next.letter, step + 1, next.bit, before | steps.bit, mask
    FROM steps LATERAL VIEW INLINE(ARRAY(@filters@)) next AS letter, bit
    WHERE ((before | steps.bit) & next.bit) = 0
)
SELECT prefix, letter, step, mask,
       (mask & (before | bit)) = 0 AS kept,
       (mask & bit) <> 0 AND (mask & before) = 0 AS removed,
       (mask & bit) <> 0 AND (mask & before) <> 0 AS redundant,
       mask = bit AS only_this
FROM steps WHERE step > 0
"""


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text is short (A), repeats its words (B), shouts (C) or holds markup signs (D)."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id, part, mask``: the language of each document and the filters that it fails.

    Filter letters are bits from A on.  A document fails E if a smaller doc_id anywhere in the
    table has the same text.  The first document of each text is found by an aggregate and
    joined back by text and doc_id, so copies never meet in one task.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    fails = text_filters(text)
    mask = reduce(Column.bitwiseOR, [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(fails.values())])
    read = written(documents.select(
        "doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), mask.alias("_mask"),
        F.unhex(F.sha2(text, 256)).alias("_text")), "failed-filters")
    firsts = read.groupBy("_text").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    repeated = F.when(F.col("_first").isNull(), 1 << len(fails)).otherwise(0)
    return (read.join(firsts, ["_text", "doc_id"], "left")
            .select("doc_id", "part", F.col("_mask").bitwiseOR(repeated).alias("mask")))


def audit_filters(marked: DataFrame, letters: str, counts: list[str]) -> DataFrame:
    """What each filter does at each step of every order, per ``part``.

    ``marked`` has ``part``, ``mask`` (bit i is set where the filter ``letters[i]`` fails) and the
    columns ``counts``, which hold 1 for rows to be counted apart when they are removed, else 0.
    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails``, a
    ``<count>_lost`` for each of ``counts``, and ``shapley``: what the step's filter removes,
    summed over all orders.  The orders are as many as the factorial of the number of filters.
    An empty table gives an empty result.
    """
    spark = marked.sparkSession
    cells = written(marked.groupBy("part", "mask").agg(
        F.count("*").alias("_all"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]), "filter-cells")
    filters = ", ".join(f"NAMED_STRUCT('letter', '{x}', 'bit', {1 << i})" for i, x in enumerate(letters))
    steps = written(spark.sql(ORDERS.replace("@filters@", filters), cells=cells.select("mask").distinct()), "filter-steps")

    def total(flag: str, column: str = "_all") -> Column:
        return F.sum(F.when(F.col(flag), F.col(column)).otherwise(0))

    lost = [total("removed", c).alias(f"{c}_lost") for c in counts]
    by_prefix = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "letter", "step").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("only_this").alias("unique_fails"), *lost)
    orders = steps.where(F.col("step") == len(letters)).select(
        F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("_upto")).distinct()
    orders = orders.select("filter_order", F.substring("filter_order", F.lit(1), F.col("_upto")).alias("prefix"))
    whole = written(by_prefix.join(F.broadcast(orders), "prefix"), "filter-orders")
    shares = whole.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return whole.join(shares, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        *[f"{c}_lost" for c in counts], "shapley")


def filter_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five text filters per language, counting good and toxic documents lost.

    NULL texts are empty; documents without a label count as neither good nor toxic, and one
    labelled more than once as what any of its labels says; a NULL language is the empty string.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = failed_filters(documents).join(marks, "doc_id", "left")
    return audit_filters(marked, "ABCD" + REPEATED, ["good", "toxic"])
