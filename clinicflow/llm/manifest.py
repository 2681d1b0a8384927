"""A hash tree over a collection: one root that stands for all rows, and a proof for each of them.

Each source has a tree over its documents, and one more tree joins the roots
of the sources. A node's hash covers up to ``FAN_OUT`` consecutive nodes below
it. A row's proof is what its path to the root needs besides its own hash, so
anyone who knows the root can tell whether a row was changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.tables import keyed, read_table, with_running_totals
from clinicflow.sources.checkpoints import saved

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = ""  # name of the tree over the sources' roots; those of the sources start with a digit
STEP = "struct<left:string,right:string>"  # hashes beside a node in its run: those before it and those after


def leaf_hash(fields: dict[str, Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    values = [c.cast("string") for c in fields.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _beside(run: Column, at: Column) -> Column:
    """The step from one node of a run: the hashes of the others."""
    hashes = F.transform(run, lambda node: node["hash"])
    left = F.array_join(F.slice(hashes, 1, at), "")
    return F.struct(left.alias("left"), F.array_join(F.slice(hashes, at + 2, FAN_OUT), "").alias("right"))


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """Bring each run of consecutive nodes together: ``tree``, ``at``, ``total``, ``run`` and their common ``hash``.

    A node that is alone in its tree is its root and is not hashed again.
    """
    member = F.struct(F.expr(f"int(at % {FAN_OUT})").alias("at"), "hash", *carried)
    runs = nodes.groupBy("tree", F.expr(f"at div {FAN_OUT}").alias("at"), "total").agg(F.sort_array(F.collect_list(member)).alias("run"))
    joined = F.sha2(F.array_join(F.transform("run", lambda node: node["hash"]), ""), 256)
    return runs.withColumn("hash", F.when(F.col("total") == 1, F.col("run")[0]["hash"]).otherwise(joined))


def _above(runs: DataFrame, level: int) -> DataFrame:
    """The runs as nodes of the next level."""
    node = F.concat_ws("/", F.lit(level), "at", "tree").alias("node")
    return runs.select(node, "tree", "at", F.expr(f"(total + {FAN_OUT - 1}) div {FAN_OUT}").alias("total"), "hash", F.lit(level).alias("level"))


def _grown(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Build the levels above ``nodes``: links from node to parent, the trees' roots, and the last level."""
    links, roots = [], []
    while True:
        roots.append(nodes.where("total = 1"))
        nodes = nodes.where("total > 1")
        if nodes.isEmpty():
            return links, reduce(DataFrame.unionByName, roots), level
        runs = saved(_runs(nodes, "node", "level"))
        level += 1
        parent = F.concat_ws("/", F.lit(level), "at", "tree").alias("up")
        members = runs.select(parent, "run", F.explode("run").alias("member"))
        links.append(members.select("member.node", "member.level", "up", F.array(_beside(F.col("run"), F.col("member.at"))).alias("path")))
        nodes = saved(_above(runs, level))


def _paths(links: DataFrame, depth: int) -> DataFrame:
    """The steps from every node to the root, beside its source's root and the root.

    Every node starts with the step to its parent. Joining the table with
    itself appends to each path the one that starts where it ends, which
    doubles its length, so a tree of ``depth`` levels takes about as many joins
    as the logarithm of ``depth``. Only nodes above the length so far can be
    where a path ends, and these grow fewer with each join.
    """
    paths, length = saved(links), 1
    while length <= depth:
        ends = paths.where(F.col("level") > length).select(
            F.col("node").alias("up"), F.col("up").alias("next"), *[F.col(c).alias(f"_{c}") for c in ("path", "subroot", "root")]
        )
        joined = paths.join(ends, "up", "left")
        path = F.concat("path", F.coalesce("_path", F.array().cast(f"array<{STEP}>")))
        found = [F.coalesce(c, f"_{c}").alias(c) for c in ("subroot", "root")]
        paths, length = saved(joined.select("node", "level", F.col("next").alias("up"), path.alias("path"), *found)), 2 * length
    return paths.select("node", "path", "subroot", "root")


def proofs(leaves: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``hash``, ``subroot``, ``root`` and ``proof`` (the steps to the root) of every leaf, beside the ``carried`` columns.

    ``leaves`` has ``source``, ``order`` (unique within a source, nulls
    first) and ``hash``. Sources are in byte order, null first. Leaves join the
    paths of the run that they belong to, so a run's common path is moved once.
    An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0")).alias("tree")
    rows = saved(leaves.select(tree, "order", "hash", F.lit(1).alias("one"), *carried))
    ranked = with_running_totals(rows, ["tree"], ["order"], "one").withColumnsRenamed({"rank": "at", "group_rows": "total"})
    bottom = saved(_runs(ranked, *carried))
    links, subroots, level = _grown(saved(_above(bottom, 1)), 1)
    subroots = saved(subroots.withColumn("one", F.lit(1)))
    tops = with_running_totals(subroots.drop("at", "total"), [], ["tree"], "one")
    top = saved(tops.select("node", F.lit(TOP).alias("tree"), F.col("rank").alias("at"), F.col("group_rows").alias("total"), "hash", "level"))
    further, roots, level = _grown(top, level)
    root = roots.select("node", "level", F.lit(None).cast("string").alias("up"), F.array().cast(f"array<{STEP}>").alias("path"), F.col("hash").alias("root"))
    known = subroots.select("node", F.col("hash").alias("subroot"))
    all_links = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [root, *links, *further])
    paths = _paths(all_links.join(known, "node", "left"), level)
    node = F.concat_ws("/", F.lit(1), "at", "tree")
    met = bottom.withColumn("node", node).select("node", "run", F.col("total").alias("_total")).join(paths, "node")
    leaf = met.select("run", "_total", "path", "subroot", "root", F.explode("run").alias("leaf"))
    own = F.when(F.col("_total") == 1, F.array().cast(f"array<{STEP}>")).otherwise(F.array(_beside(F.col("run"), F.col("leaf.at"))))
    return leaf.select("leaf.hash", "subroot", "root", F.concat(own, "path").alias("proof"), *[f"leaf.{c}" for c in carried])


def siblings_hash(proof: Column) -> Column:
    """One hash over all hashes of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash and a proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def manifest(documents: DataFrame, presented: Column | None = None) -> DataFrame:
    """Leaf, roots and proof of every document, and whether the ``presented`` text passes the proof.

    Takes rows as :func:`~clinicflow.llm.tables.keyed` gives them. The tree
    covers the columns in ``FIELDS``, null being a value; others are ignored.
    ``presented`` is the text to verify, by default the document's own.
    Repeated rows each have a leaf. An empty table gives an empty result.
    """
    fields = {name: F.col(f"row.{name}") for name in FIELDS}
    shown = leaf_hash(fields | {"text": fields["text"] if presented is None else presented})
    leaves = documents.select("row.doc_id", "row.source", "key", leaf_hash(fields).alias("hash"), shown.alias("presented"))
    leaves = leaves.withColumn("order", F.struct("doc_id", "hash", "key"))
    proven = proofs(leaves, ("key", "doc_id", "presented"))
    return proven.withColumn("folded_root", folded(F.col("presented"), F.col("proof")))


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, tried on a fifth of them with their capital letters changed."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    chosen = F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.col("row.text")
    tried = F.when(chosen, F.translate(text, capitals, capitals.lower())).otherwise(text)
    return manifest(keyed(read_table(spark, source_dir, "documents")), tried).select(
        "doc_id",
        F.col("hash").alias("leaf"),
        "subroot",
        "root",
        siblings_hash(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
