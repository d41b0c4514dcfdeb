"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a source are the leaves of a tree in which every three consecutive
nodes have one parent; the roots of the sources are in turn the leaves of the
dataset's tree. A row's proof lists what its ancestors hash besides it, so a copy
of the row can be checked against the dataset's root without any other row.

Parents are built several levels at a time, in groups of bounded size. Proofs
are then found by pointer jumping: each node knows the step to its parent, and
each self-join of the nodes appends the steps of the ancestor that it has
reached, which doubles the distance. Only nodes that a later jump starts from
or lands on are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import join_stored
from tillroll.sources.staging import stored

CHILDREN = 3
# Levels built at a time: a group has at most CHILDREN ** LEVELS nodes.
LEVELS = 5
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (hex) of the columns' values, each led by its length in bytes; ``-`` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest (hex) and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(_hex(step["before"]), node, _hex(step["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) of all digests in a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), ""), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``index``, their place in their ``tree`` in the given order, and ``size``, the tree's rows.

    Sorted ranges count their own rows, so that no task sees a whole tree.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("place", 33)
    ranges = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = stored(ranges.select(F.col("tree").alias("of"), "part", "first", F.coalesce(before, F.lit(0)).alias("before"),
                                  F.sum("n").over(tree).alias("size")), "manifest-ranges")
    found = join_stored(placed, ranges, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part")), "inner", F.octet_length("of"))
    return found.select(*rows.columns, (F.col("place") - F.col("first") + F.col("before")).alias("index"), "size")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), ((F.size(nodes) - 1) / CHILDREN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * CHILDREN + 1, CHILDREN), ""), 256))


def _steps(nodes: Column, level: int, rows: Column) -> Column:
    """For each node of one level: its place, what its parent hashes before and after it, and its row."""
    def step(node, i):
        beside = lambda start, n: F.unhex(F.array_join(F.slice(nodes, start + 1, n), ""))
        first = i - i % CHILDREN
        row = F.get(rows, i)["row"] if level == 0 else F.lit(None)
        return F.struct(F.lit(level).alias("level"), i.alias("index"), F.struct(
            beside(first, i - first).alias("before"), beside(i + 1, first + CHILDREN - 1 - i).alias("after")).alias("step"), row.alias("row"))
    return F.transform(nodes, step)


def _climb(nodes: DataFrame) -> DataFrame:
    """For each group of nodes: the digest ``top`` above them, and ``steps`` of all nodes below it.

    ``nodes`` has ``tree``, ``index``, ``size`` (of the tree at this level), ``digest`` and ``row``.
    """
    group = F.expr(f"index div {CHILDREN ** LEVELS}")
    found = (nodes.groupBy("tree", "size", group.alias("group"))
             .agg(F.sort_array(F.collect_list(F.struct("index", "digest", "row"))).alias("rows"))
             .withColumn("level0", F.transform("rows", lambda r: r["digest"])))
    for level in range(LEVELS):
        found = found.withColumn(f"level{level + 1}", _parents(F.col(f"level{level}")))
    # A tree ends at the first level with a single node.
    tops = [F.when(F.col("size") <= CHILDREN ** k, F.col(f"level{k}")[0]) for k in range(LEVELS)]
    steps = [F.when(F.col("size") > CHILDREN ** k, _steps(F.col(f"level{k}"), k, F.col("rows"))) for k in range(LEVELS)]
    return found.select("tree", "size", "group", F.coalesce(*tops, F.col(f"level{LEVELS}")[0]).alias("top"),
                        F.flatten(F.filter(F.array(*steps), lambda s: s.isNotNull())).alias("steps"),
                        F.when(F.col("size") == 1, F.col("rows")[0]["row"]).alias("alone"))


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``tree``, ``row`` and ``proof`` of every leaf, and the ``tree`` and ``root`` of every tree."""
    bottom, nodes, roots = 0, [], []
    level, largest = leaves, leaves.agg(F.max("size")).first()[0] or 0
    height = next(k for k in range(99) if CHILDREN ** k >= largest)
    while True:
        built = stored(_climb(level), "manifest-nodes")
        placed = built.select("tree", "group", F.explode("steps").alias("n"))
        nodes.append(placed.select("tree", (F.col("n.level") + bottom).alias("level"),
                                   (F.col("group") * F.expr(f"cast(power({CHILDREN}, {LEVELS} - n.level) as long)") + F.col("n.index")).alias("index"),
                                   F.array("n.step").alias("proof"), "n.row"))
        if bottom == 0:
            # The only leaf of its tree is the root, and needs no proof.
            nodes.append(built.filter("size = 1").select("tree", F.lit(0).alias("level"), F.lit(0).cast("long").alias("index"),
                                                         F.slice(F.col("steps.step"), 1, 0).alias("proof"), F.col("alone").alias("row")))
        roots.append(built.filter(F.col("size") <= CHILDREN ** LEVELS).select("tree", F.col("top").alias("root")))
        bottom += LEVELS
        if bottom >= height:
            break
        above = F.expr(f"(size + {CHILDREN ** LEVELS - 1}) div {CHILDREN ** LEVELS}")
        level = (built.filter(F.col("size") > CHILDREN ** LEVELS)
                 .select("tree", F.col("group").alias("index"), above.alias("size"), F.col("top").alias("digest"), F.col("alone").alias("row")))
    paths, reach = reduce(DataFrame.union, nodes), 1
    while reach < height:
        higher = paths.filter(F.col("level") % (2 * reach) == reach).select(
            F.col("tree").alias("of"), F.col("level").alias("at"), F.col("index").alias("ancestor"), F.col("proof").alias("rest"))
        starts = paths.filter(F.col("level") % (2 * reach) == 0)
        on = (F.col("tree").eqNullSafe(F.col("of")) & (F.col("level") + reach == F.col("at"))
              & (F.expr(f"index div {CHILDREN ** reach}") == F.col("ancestor")))
        longer = F.concat("proof", F.coalesce("rest", F.slice("proof", 1, 0)))
        joined = join_stored(starts, higher, on, "left", F.lit(80 * reach)).select("tree", "level", "index", longer.alias("proof"), "row")
        reach *= 2
        paths = stored(joined, "manifest-paths") if reach < height else joined
    return paths.filter("level = 0").select("tree", "row", "proof"), reduce(DataFrame.union, roots)


def prove_rows(rows: DataFrame, digest: str = "leaf", source: str = "source", key: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot`` (of their source), ``root`` (of all) and ``proof``.

    ``digest`` names the column with each row's own digest. Rows are leaves in
    the order of ``key`` within ``source``, nulls first, equal keys in the order
    of their digests; repeated rows are a leaf each. ``proof`` has a step for each
    ancestor, with the digests to hash before and after what was reached; see
    ``fold``. No rows give no rows. Columns of ``rows`` with the names of the new
    ones are replaced; all columns must be of types that Spark can sort.
    """
    leaves = _numbered(rows.select(F.col(source).cast("string").alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                   F.struct("*").alias("row")), ["key", "digest"])
    proofs, subroots = _prove(leaves)
    subroots = stored(subroots, "manifest-subroots")
    tops = subroots.select(F.lit(None).cast("string").alias("tree"), F.col("root").alias("digest"),
                           F.struct(F.col("tree").alias("source"), F.col("root").alias("subroot")).alias("row"), F.col("tree").alias("source"))
    above, roots = _prove(_numbered(tops, ["source"]).drop("source"))
    # One row: the dataset's root.
    root = roots.agg(F.max("root")).first()[0]
    sources = stored(above.select(F.col("row.source").alias("of"), "row.subroot", F.col("proof").alias("above")), "manifest-sources")
    found = join_stored(proofs, sources, F.col("tree").eqNullSafe(F.col("of")), "inner", F.octet_length("of") + 80 * F.size("above"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return found.select(*kept, "subroot", F.lit(root).cast("string").alias("root"), F.concat("proof", "above").alias("proof"))
