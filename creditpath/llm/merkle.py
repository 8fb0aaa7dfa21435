"""A Merkle manifest of a dataset: one hash for all of it, and for each document a proof that it belongs.

Every document is a leaf. The leaves of one language, in order of doc_id, form a tree in
which eight neighbours share a parent; the roots of the languages form a last tree in the
same way. A hash is lowercase hex SHA-256 and always 64 characters long, so one string can
hold a whole level of a tree, and fixed-width substrings of it are runs of siblings.

A block of 512 neighbouring nodes is one row with the three levels above it. The tops of
all blocks are the nodes of the next, 512 times smaller, table. No row holds more than one
block, however many documents a language has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpath.llm.storage import stored

HEX, FAN, DEPTH = 64, 8, 3
BLOCK = FAN**DEPTH
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(**changed: Column) -> Column:
    """The hash of a document's fields, each led by its length; ``changed`` replaces some of them."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    marked = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v), F.lit(":"), v)) for v in values]
    return F.sha2(F.concat(*marked), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place in their own tree, from 0, and the number of nodes of the tree.

    They are sorted over the whole cluster; then only the number of nodes of each tree in each
    partition is summed up.
    """
    # stored, so that places stay the same when a lost task runs again
    nodes = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    counts = nodes.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("at").alias("first_at"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "part", (before - F.col("first_at")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return nodes.withColumn("part", part).join(counts, ["tree", "part"]).select("tree", "size", (F.col("at") + F.col("shift")).alias("place"), "hash", "item")


def _next_level(level: Column) -> Column:
    """The parents of a level, both as bytes of hex digits."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (HEX * FAN)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * HEX * FAN + 1, F.lit(HEX * FAN)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of nodes: its levels, from the nodes up to the last one below its top, and the top."""
    rows = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(F.struct("place", "hash", "item"))).alias("nodes"))
    depth = sum(((F.col("size") > FAN**k).cast("int") for k in range(DEPTH)), F.lit(0))
    lowest = F.array(F.array_join("nodes.hash", "").cast("binary"))
    levels = F.aggregate(F.array_repeat(F.lit(0), depth), lowest, lambda done, _: F.concat(done, F.array(_next_level(F.element_at(done, -1)))))
    return rows.select("tree", "size", "block", F.transform("nodes", lambda n: F.struct(n["place"], n["hash"], n["item"])).alias("nodes"), levels.alias("levels"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All blocks of the trees, lowest first, and the root of each tree as (tree, hash)."""
    steps = []
    while True:
        steps.append(stored(_blocks(nodes)))
        top = F.element_at("levels", -1).cast("string").alias("hash")
        nodes = steps[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), top, F.lit(None).cast("int").alias("item"))
        if not nodes.where("size > 1").head(1):
            return steps, nodes.select("tree", "hash")


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node and of its ancestors, in their runs of siblings."""

    def flanks(level: Column, k: Column) -> Column:
        own = F.floor(place % BLOCK / F.pow(F.lit(FAN), k)).cast("int")
        first = own - own % FAN
        left = F.substring(level, first * HEX + 1, (own - first) * HEX)
        right = F.substring(level, (own + 1) * HEX + 1, (first + FAN - 1 - own) * HEX)
        return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _descend(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every lowest node with its path to the root. ``above`` has, for each tree, the path and the roots over it."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for step in reversed(steps):
        node = F.transform("nodes", lambda n: F.struct(n["place"].alias("place"), n["hash"].alias("hash"), n["item"].alias("item"), F.concat(_siblings(F.col("levels"), n["place"]), F.col("path")).alias("path")))
        found = step.join(above, ["tree", "block"]).select("tree", "roots", F.explode(node).alias("node"))
        above = found.select("tree", "roots", F.col("node.place").alias("block"), "node.hash", "node.item", "node.path")
        rows, above = above, above.drop("hash", "item")
    return rows


def manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """Each document's proof that it belongs to the dataset: (doc_id, leaf, received_leaf, subroot, root, path).

    ``docs`` needs doc_id, source, lang, n_chars and text; other columns are ignored. ``path``
    holds the siblings on the way from the leaf over the root of its language, ``subroot``,
    to the root of all. ``received`` names a column with the texts as someone else holds
    them; ``received_leaf`` is the leaf that they give.

    Nulls are values of their own, also as a language, which comes first. Empty texts differ
    from null ones. Repeated rows are leaves of their own; documents with the same id go by
    their hash. An empty table gives an empty manifest.
    """
    # the mark puts a null language first and keeps it apart from all others
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree")
    leaves = docs.select(tree, "doc_id", leaf().alias("hash"), leaf(text=F.col(received)).alias("received_leaf"))
    leaves = stored(leaves).select("tree", "doc_id", "hash", F.struct("doc_id", "received_leaf").alias("item"))
    languages, subroots = _grow(_placed(leaves, "doc_id", "hash"))
    last, root = _grow(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "hash"), "item"))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    over = _descend(last, root.select("tree", F.struct(F.col("hash").alias("root")).alias("roots"), nothing.alias("path")))
    over = over.select(F.col("item").alias("tree"), F.struct("roots.root", F.col("hash").alias("subroot")).alias("roots"), "path")
    return _descend(languages, over).select("item.doc_id", F.col("hash").alias("leaf"), "item.received_leaf", "roots.subroot", "roots.root", "path")


def folded(start: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, start, lambda own, side: F.sha2(F.concat(side["left"], own, side["right"]), 256))


def verify(docs: DataFrame, received: str = "text") -> DataFrame:
    """Whether each document, as received, still belongs to the dataset; proofs are given as their hashes.

    Takes what ``manifest`` takes and treats odd rows like it.
    """
    proofs = manifest(docs, received).withColumn("folded_root", folded(F.col("received_leaf"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda side: F.concat(side["left"], side["right"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
