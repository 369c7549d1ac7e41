"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each of them.

The rows of each group form a tree: three neighbours in key order are hashed into their parent,
and so on up to the group's own root; the groups' roots form one more tree.  A parent's children
are spread into slot columns by conditional aggregates.  All slots together hash to the parent,
and all but a node's own slot are what its proof needs.

Six levels are climbed within blocks of 729 neighbouring nodes, so a group of any size spreads
over the cluster and each block of levels needs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickprep.llm.numbering import numbered
from tickprep.llm.tables import written

FANOUT = 3
LEVELS = 6  # levels climbed with one shuffle
BLOCK = FANOUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(fields: list[Column]) -> Column:
    """The hash of a row: each field as its length in bytes, a colon and its text; NULL as ``-``."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(F.concat(*[part(f) for f in fields]))


def _climbed(nodes: DataFrame) -> DataFrame:
    """Add ``_steps``, the proof of each of the ``nodes (_tree, _nth, _node)`` up to its block's
    top, ``_top`` (that node's hash) and ``_block`` (its place).

    Every level groups by a shorter prefix of the same columns, so the first sort serves all.
    """
    at = [f"_at{k}" for k in range(LEVELS + 1)]
    rows = nodes.withColumns({name: F.floor(F.col("_nth") / F.lit(FANOUT**k)) for k, name in enumerate(at)})
    rows = rows.repartition("_tree", at[LEVELS]).withColumn("_top", F.col("_node"))
    for k in range(LEVELS):
        siblings = Window.partitionBy("_tree", *reversed(at[k + 1:]))
        own = F.pmod(F.col(at[k]), F.lit(FANOUT))
        slots = [f"_slot{i}" for i in range(FANOUT)]
        rows = rows.withColumns({s: F.coalesce(F.max(F.when(own == i, F.col("_top"))).over(siblings), F.lit(""))
                                 for i, s in enumerate(slots)})
        # A tree ends at the level where its first run holds a single node.
        ended = (F.col(at[k + 1]) == 0) & (F.col("_slot1") == "")
        left = F.concat(*[F.when(own > i, F.col(s)).otherwise("") for i, s in enumerate(slots)])
        right = F.concat(*[F.when(own < i, F.col(s)).otherwise("") for i, s in enumerate(slots)])
        rows = rows.withColumns({
            f"_step{k}": F.when(~ended, F.struct(left.alias("left"), right.alias("right"))),
            "_top": F.when(ended, F.col("_top")).otherwise(digest(F.concat(*slots)))}).drop(*slots)
    steps = F.filter(F.array(*[f"_step{k}" for k in range(LEVELS)]), lambda s: s.isNotNull())
    return (rows.withColumns({"_steps": steps, "_block": F.col(at[LEVELS])})
            .drop(*at, *[f"_step{k}" for k in range(LEVELS)]))


def _trees(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Climb from ``nodes`` to one node per tree; ``most`` is the size of the largest tree.

    Returns the climbed nodes of each stretch of levels, lowest first, and the roots.
    """
    stretches = []
    while most > 1:
        stretches.append(_climbed(nodes))
        first = stretches[-1].where(F.col("_nth") == F.col("_block") * BLOCK)
        nodes = written(first.select("_tree", F.col("_block").alias("_nth"), F.col("_top").alias("_node")), "tree-tops")
        most = -(-most // BLOCK)
    return stretches, nodes


def _descended(stretches: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """Hand the proofs of ``tops (_tree, _nth, _steps, carried)`` down to the lowest nodes."""
    for low in reversed(stretches):
        above = tops.select("_tree", F.col("_nth").alias("_block"), F.col("_steps").alias("_above"), *carried)
        tops = (low.join(above, ["_tree", "_block"])
                .withColumn("_steps", F.concat("_steps", "_above")).drop("_above", "_block", "_top"))
    return tops


def _placed(nodes: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Number the nodes within their trees; also the size of the largest tree."""
    placed = written(nodes, name)
    return placed, (placed.agg(F.max("_nth")).first()[0] or 0) + 1


def manifest(leaves: DataFrame, key: str, group: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their own hash in ``leaf``.

    Within a ``group`` the leaves stand in order of ``key``; the groups' own roots (``subroot``)
    in order of the group's text, NULL first.  Rows repeating a key are leaves of their own, in
    order of their hash.  ``proof`` lists, from the leaf to the root, the siblings left and right
    of each node on the way, so ``folded(leaf, proof)`` is ``root``.  Columns of ``leaves`` named
    like the new ones are replaced.  An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # NULL comes first
    nodes = written(leaves.drop("subroot", "root", "proof").withColumns({"_tree": tree, "_node": F.col(leaf)}), "leaves")
    order = [F.col(key).asc_nulls_first(), F.col("_node").asc()]
    nodes, most = _placed(numbered(nodes, "_tree", order, "_nth"), "placed-leaves")
    stretches, subroots = _trees(nodes, most)

    groups = subroots.select(F.lit("").alias("_tree"), F.col("_tree").alias("_named"), "_node")
    groups, most = _placed(numbered(written(groups, "subroots"), "_tree", [F.col("_named").asc()], "_nth"), "groups")
    higher, root = _trees(groups, most)
    root = root.withColumns({"_steps": F.array().cast(STEPS), "root": F.col("_node")})
    tops = written(_descended(higher, root, ["root"]).select(
        F.col("_named").alias("_tree"), F.lit(0).cast("long").alias("_nth"), "_steps", "root",
        F.col("_node").alias("subroot")), "group-proofs")
    if not stretches:  # every group is a single leaf
        return nodes.join(tops.drop("_nth"), "_tree").withColumnRenamed("_steps", "proof").drop("_tree", "_nth", "_node")
    return (_descended(stretches, tops, ["root", "subroot"])
            .withColumnRenamed("_steps", "proof").drop("_tree", "_nth", "_node"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def proof_digest(proof: Column) -> Column:
    """One hash of all siblings of a proof."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))


def check_copy(documents: DataFrame, copied_text: str) -> DataFrame:
    """Prove each document, and check a copy of it against the root of the originals.

    ``copied_text`` names the column with the text as the copy has it.  Returns ``doc_id, leaf,
    subroot, root, proof_sha256``, and ``folded_root``, to which the copy's leaf leads by the
    original's proof; ``verified`` says whether that is the root.
    """
    fields = [F.col(c) for c in FIELDS]
    leaves = documents.select(
        "doc_id", F.col("source").alias("group"), row_digest(fields).alias("leaf"),
        row_digest([F.col(copied_text) if c == "text" else F.col(c) for c in FIELDS]).alias("copied_leaf"))
    return manifest(leaves, "doc_id", "group").select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("copied_leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
