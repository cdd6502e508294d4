"""Merkle manifest of a dataset: one hash for the whole table, and for every row the proof that it belongs to it.

Rows are hashed into leaves. Within a group, each ``FAN`` consecutive nodes become one parent until a single node, the group's
subroot, remains; the subroots are joined likewise into the root. A row's proof is what it takes to compute the root
from its leaf: the siblings at every level.

Proofs are built by pointer jumping. Each node starts with a pointer to its parent and the siblings it needs on that step.
Joining the nodes with themselves doubles the distance that pointers span and appends the siblings on the way, so all
reach the root after the logarithm of the height. Leaves of one run of siblings travel together, as their ways
differ in the first step alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import documents, stored
from strata.operators.numbering import number_rows

FAN = 8
STEP_BYTES = 64 * (FAN - 1) + 50  # what the siblings of one step take, about
BROADCAST_BYTES = 32 << 20  # ancestors that take more are shuffled to the nodes below them
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_hash(*values: Column) -> Column:
    """SHA-256 of some values. Each is preceded by its length in bytes, and null is ``-``, so no two rows read the same."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All hashes of a proof as one text, level by level and left to right."""
    return _joined(F.transform(proof, lambda step: F.concat(step["before"], step["after"])))


def _step(hashes: Column, at: Column, inner: Column) -> Column:
    """The siblings around place ``at`` (from 0); ``inner`` tells steps below a subroot from those above."""
    before, after = F.slice(hashes, F.lit(1), at), F.slice(hashes, at + 2, F.lit(FAN))
    return F.struct(_joined(before).alias("before"), _joined(after).alias("after"), inner.alias("inner"))


def _placed(leaves: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """(tree, at, size, row): rows with their number within their group and how many rows that has.

    ``tree`` numbers the groups in order. Rows are sorted in ranges, so that a group with a large share of all rows is spread over
    many tasks; each range then only needs to know how many rows of its groups lie before it.
    """
    keys = [F.col(f"row.{name}").asc_nulls_first() for name in (group, *order, leaf)]
    ranges = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = leaves.select(F.struct(*leaves.columns).alias("row")).repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    rows = rows.select(F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at"), "row")
    rows = stored(rows.withColumn("group", F.col(f"row.{group}")), "placed-leaves")
    pieces = rows.groupBy("range", "group").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        F.struct("range", "group").alias("piece"), "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("size"), F.min("first").over(whole).alias("tree"),
    )
    found = rows.withColumn("piece", F.struct("range", "group")).join(pieces, "piece")
    return found.select("tree", (F.col("at") - F.col("first") + F.col("before")).alias("at"), "size", "row")


def _climb(nodes: DataFrame, level: int, largest: int, inner: bool) -> tuple[list[DataFrame], DataFrame, int]:
    """Links from each node to its parent, the node that remains of each tree, and the level reached.

    ``nodes`` (tree, at, size, node, hash) are the lowest ones, ``size`` says how many the tree has and ``largest`` is the
    greatest size. Each level is stored, an eighth of the one before.
    """
    links, tops = [], [nodes.where("size = 1")]
    while largest > 1:
        level, largest = level + 1, -(-largest // FAN)
        members = F.sort_array(F.collect_list(F.struct("at", "node", "hash"))).alias("members")
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("at") / FAN).alias("at")).agg(members, F.max("size").alias("size"))
        runs = runs.select(
            "tree", "at", F.ceil(F.col("size") / FAN).alias("size"), F.struct("tree", F.lit(level).alias("level"), "at").alias("node"), "members"
        )
        runs = stored(runs, "manifest-level")
        nodes = runs.select("tree", "at", "size", "node", F.sha2(_joined(F.col("members.hash")), 256).alias("hash"))
        child = runs.select(F.col("node").alias("up"), "size", "members", F.posexplode("members").alias("place", "member"))
        step = _step(F.col("members.hash"), F.col("place"), F.lit(inner))
        links.append(child.select("member.node", "up", (F.col("size") == 1).alias("at_top"), F.array(step).alias("path")))
        tops.append(nodes.where("size = 1"))
    remaining = tops[0]
    for top in tops[1:]:
        remaining = remaining.union(top)
    return links, remaining, level


def _jump(links: DataFrame, height: int) -> DataFrame:
    """(node, path): the siblings from each node up to the root, by pointer jumping over ``links`` (node, up, arrived, path)."""
    reach = 1
    while reach < height:
        # Only nodes above level ``reach`` can be where a pointer ends. If they are too many to broadcast, each has a small share of the rest.
        above = links.where(F.col("node.level") > reach).toDF("up", "next_up", "next_arrived", "next_path")
        small = above.count() * STEP_BYTES * reach <= BROADCAST_BYTES
        moved = links.where("NOT arrived").join(F.broadcast(above) if small else above, "up")
        moved = moved.select("node", F.col("next_up").alias("up"), F.col("next_arrived").alias("arrived"), F.concat("path", "next_path").alias("path"))
        links = stored(links.where("arrived").union(moved), "jumps")
        reach *= 2
    return links.select("node", "path")


def prove(leaves: DataFrame, group: str, order: list[str], leaf: str, result: str) -> DataFrame:
    """``leaves`` with a struct column ``result`` (subroot, root, proof): the hashes above each row and its proof.

    ``leaf`` names the column with the rows' hashes. Within a value of ``group``, rows are ordered by the columns ``order``, then by hash;
    groups follow their own order, null first. Rows may repeat, each is a leaf. A group of one row has that row's hash as
    its subroot, and a table of one group has that group's subroot as its root. An empty table gives no rows. Other
    columns stay, except one already called ``result``. Columns must be of types that Spark can sort.
    """
    spark, columns = leaves.sparkSession, [name for name in leaves.columns if name != result]
    placed = _placed(leaves.select(columns), group, order, leaf)
    runs = placed.groupBy("tree", F.floor(F.col("at") / FAN).alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("at", "row"))).alias("members"), F.max("size").alias("size")
    )
    node = F.struct("tree", F.lit(1).alias("level"), "at").alias("node")
    hashes = F.col(f"members.row.{leaf}")
    own = F.when(F.col("size") == 1, hashes[0]).otherwise(F.sha2(_joined(hashes), 256))
    runs = stored(runs.select("tree", "at", "size", node, F.col("members.row").alias("rows"), own.alias("hash")), "leaf-runs")
    largest = runs.agg(F.max("size")).first()[0]
    if largest is None:
        return leaves.select(columns).withColumn(result, F.lit(None).cast("struct<subroot:string,root:string,proof:array<struct<before:string,after:string,inner:boolean>>>"))

    lowest = runs.select("tree", "at", F.ceil(F.col("size") / FAN).alias("size"), "node", "hash")
    links, subroots, level = _climb(lowest, 1, -(-largest // FAN), True)
    subroots = number_rows(subroots.select("tree", "node", "hash"), ["tree"], "at")
    groups = subroots.count()
    first = subroots.select(F.lit(-1).cast("long").alias("tree"), "at", F.lit(groups).cast("long").alias("size"), "node", "hash")
    upper, top, level = _climb(first, level, groups, False)
    root = top.first()["hash"]

    # The way ends at the top of the upper tree; with a single group, at the top of the group's own.
    ends = [(links, F.lit(groups == 1)), (upper, F.lit(True))]
    steps = [link.select("node", "up", (F.col("at_top") & last).alias("arrived"), "path") for some, last in ends for link in some]
    inner = F.lit(True)
    rows = runs.withColumn("path", F.array().cast("array<struct<before:string,after:string,inner:boolean>>"))
    if steps:
        every = steps[0]
        for step in steps[1:]:
            every = every.union(step)
        ways = _jump(stored(every, "jumps"), len(steps)).where(F.col("node.level") == 1)
        rows = runs.join(ways, "node")
    subroot = fold(F.col("hash"), F.filter("path", lambda step: step["inner"]))
    each = rows.select("size", "path", subroot.alias("subroot"), "rows", F.posexplode("rows").alias("place", "row"))
    first_step = _step(F.col(f"rows.{leaf}"), F.col("place"), inner)
    proof = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(first_step), "path"))
    return each.select("row.*", F.struct("subroot", F.lit(root).alias("root"), proof.alias("proof")).alias(result))


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document, checked against a copy of the table in which a third of the texts were lower-cased.

    ``folded_root`` is what the copy's row and the original proof lead to; it differs from ``root`` where the copy's text does.
    """
    docs = documents(spark, tables_dir, *FIELDS)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copied = F.when(changed, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    leaf = row_hash(*[F.col(name) for name in FIELDS])
    copy = F.when(changed, row_hash(*[copied if name == "text" else F.col(name) for name in FIELDS])).otherwise(leaf)
    leaves = stored(docs.select("doc_id", "lang", leaf.alias("leaf"), copy.alias("copied_leaf")), "leaves")
    found = prove(leaves, "lang", ["doc_id"], "leaf", "found")
    folded = found.withColumn("folded_root", fold(F.col("copied_leaf"), F.col("found.proof")))
    return folded.select(
        "doc_id", "leaf", "found.subroot", "found.root", F.sha2(siblings(F.col("found.proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("found.root")).alias("verified"),
    )
