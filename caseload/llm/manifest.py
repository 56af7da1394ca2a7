"""A Merkle manifest of a dataset: one root hash, and a proof for every row that it belongs to it.

Rows are the leaves of one tree for each value of a column (say, the
language); the roots of these trees are the leaves of a last tree, whose root
stands for the whole dataset.  A node is the SHA-256, in lowercase hex, of its
one or two children's hex digests, in order.

Leaves are dealt to blocks of neighbours.  Proofs are made for a block at a
time: it asks once for the few nodes that its own leaves do not give, computes
all others on the way to the root itself, and then writes each leaf's proof.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.llm.common import read_table, stored

# Leaves of a block are at most two to this power; a tree grows by as many levels at a time.
BLOCK_LEVELS = 13

# Leaves that are ordered in one task.
RANGE_ROWS = 500_000

# Tree that joins the roots of all others; theirs are named "-" for NULL, else "=" and the value.
TOP = ""

# Columns that leaves get.
ADDED = {"tree", "range", "within", "start", "place", "size", "top_place", "top_size", "block", "claimed", "subroot", "root", "proof",
         "proof_sha256", "folded_root"}

NODES = "tree string, size long, level int, place long, digest string"


def leaf_digest(*columns) -> F.Column:
    """SHA-256 of a row's fields, each "-" if NULL, else its UTF-8 length, ":" and its text."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _joined(digests: Iterable[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves``, stored, with their ``place`` in their ``tree`` by ``order`` and the tree's ``size``.

    Rows are cut into ranges by tree and order, so that a large tree is
    ordered by many tasks; only the sizes of ranges are added up per tree.
    """
    ranges = leaves.count() // RANGE_ROWS + 1
    cut = stored(leaves.repartitionByRange(ranges, "tree", *order).withColumn("range", F.spark_partition_id()),
                 "manifest-ranges")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (cut.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("rows"))
             .select("tree", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
                     F.sum("rows").over(Window.partitionBy("tree")).alias("size")))
    within = Window.partitionBy("tree", "range").orderBy(*order)
    return (cut.withColumn("within", F.row_number().over(within) - 1).join(sizes, ["tree", "range"])
            .select(*leaves.columns, (F.col("start") + F.col("within")).alias("place"), "size"))


def _height(size: int) -> int:
    return int(size - 1).bit_length()


def _grown(levels: int):
    """All nodes above one block of neighbouring nodes, up to so many levels or the root."""
    def grow(key: tuple, block: pa.Table) -> pa.Table:
        tree, level, size = (block[c][0].as_py() for c in ("tree", "level", "size"))
        block = block.sort_by("place")
        place, digests = block["place"][0].as_py(), block["digest"].to_pylist()
        rows = {"level": [], "place": [], "digest": []}
        for up in range(level + 1, min(level + levels, _height(size)) + 1):
            place >>= 1
            digests = [_joined(digests[i:i + 2]) for i in range(0, len(digests), 2)]
            rows["level"] += [up] * len(digests)
            rows["place"] += range(place, place + len(digests))
            rows["digest"] += digests
        n = len(rows["level"])
        return pa.table([pa.array([tree] * n, pa.string()), pa.array([size] * n, pa.int64()), pa.array(rows["level"], pa.int32()),
                         pa.array(rows["place"], pa.int64()), pa.array(rows["digest"], pa.string())],
                        ["tree", "size", "level", "place", "digest"])
    return grow


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """Every node of every tree (tree, size, level, place, digest), level 0 being the leaves.

    ``leaves`` has tree, place, size and digest, as ``_placed`` gives them.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 1
    nodes = level = leaves.select("tree", "size", F.lit(0).alias("level"), "place", "digest")
    for start in range(0, _height(largest), BLOCK_LEVELS):
        grown = stored(level.where(F.col("size") > 2 ** start).groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block"))
                       .applyInArrow(_grown(BLOCK_LEVELS), NODES), "manifest-nodes")
        nodes = nodes.unionByName(grown)
        level = grown.where(F.col("level") == start + BLOCK_LEVELS)
    return nodes


def missing_nodes(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, place) that, with the leaves at ``places``, give the root of ``size`` leaves."""
    missing, known = [], np.unique(places)
    for level in range(_height(size)):
        beside = known ^ 1
        beside = beside[beside <= (size - 1) >> level]
        missing += [(level, int(p)) for p in np.setdiff1d(beside, known, assume_unique=True)]
        known = np.unique(known >> 1)
    return missing


def _asked(key: tuple, block: pa.Table) -> pa.Table:
    """Nodes that a block needs from elsewhere, of its own tree and of the top one."""
    tree, number, size, top_place, top_size = (block[c][0].as_py() for c in ("tree", "block", "size", "top_place", "top_size"))
    own = missing_nodes(block["place"].to_numpy(), size)
    top = missing_nodes(np.array([top_place]), top_size)
    wanted = [(tree, *n) for n in own] + [(TOP, *n) for n in top]
    columns = zip(*wanted) if wanted else [[]] * 3
    kinds = [pa.string(), pa.int32(), pa.int64()]
    return pa.table([pa.array([tree] * len(wanted), pa.string()), pa.array([number] * len(wanted), pa.int64()),
                     *[pa.array(c, k) for c, k in zip(columns, kinds)]], ["of_tree", "block", "tree", "level", "place"])


def _levels(leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> list[dict[int, str]]:
    """Known nodes of each level, from some leaves and the fetched nodes up to the root."""
    levels = [leaves]
    for level in range(_height(size)):
        nodes = levels[-1]
        nodes |= {p: d for (at, p), d in fetched.items() if at == level}
        last = (size - 1) >> level
        levels.append({p: _joined([nodes[2 * p]] if 2 * p == last else [nodes[2 * p], nodes[2 * p + 1]])
                       for p in {q >> 1 for q in nodes}})
    return levels


def _path(levels: list[dict[int, str]], place: int) -> list[tuple[int, str | None]]:
    """For each level below the root: whether the node there is a right one, and its sibling if it has one."""
    return [(place >> i & 1, nodes.get(place >> i ^ 1)) for i, nodes in enumerate(levels[:-1])]


def _fold(digest: str, path: list[tuple[int, str | None]]) -> str:
    for right, sibling in path:
        digest = _joined([digest] if sibling is None else [sibling, digest] if right else [digest, sibling])
    return digest


PROVED = "subroot string, root string, proof array<string>, proof_sha256 string, folded_root string"


def _proved(with_proofs: bool, names: list[str]):
    def prove(block: pa.Table, fetched: pa.Table) -> pa.Table:
        size, top_place, top_size, subroot = (block[c][0].as_py() for c in ("size", "top_place", "top_size", "subroot"))
        given: dict[bool, dict] = {True: {}, False: {}}
        for row in fetched.to_pylist():
            given[row["tree"] == TOP][row["level"], row["place"]] = row["digest"]
        places = block["place"].to_pylist()
        levels = _levels(dict(zip(places, block["digest"].to_pylist())), size, given[False])
        if levels[-1][0] != subroot:
            raise ValueError("stored nodes and leaves of a tree do not agree")
        top = _levels({top_place: subroot}, top_size, given[True])
        above, root = _path(top, top_place), top[-1][0]
        proofs, hashes, folded = [], [], []
        for place, claimed in zip(places, block["claimed"].to_pylist()):
            path = _path(levels, place) + above
            siblings = [s for _, s in path if s is not None]
            proofs.append(siblings if with_proofs else None)
            hashes.append(_joined(siblings))
            folded.append(_fold(claimed, path))
        n = len(places)
        found = [pa.array([subroot] * n, pa.string()), pa.array([root] * n, pa.string()),
                 pa.array(proofs, pa.list_(pa.string())), pa.array(hashes, pa.string()), pa.array(folded, pa.string())]
        return pa.table([*[block[c] for c in names], *found],
                        [*names, "subroot", "root", "proof", "proof_sha256", "folded_root"])
    return prove


def manifest(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The placed leaves and all nodes of a dataset, both stored.

    ``leaves`` has ``key`` (which tree; NULL is a value of its own), ``digest``
    and the columns of ``order``, by which leaves follow each other, NULL
    first; rows that are equal in it are ordered by digest.  Other columns are
    kept; a name that the result adds is an error.  An empty dataset has no
    nodes.
    """
    taken = sorted(ADDED & set(leaves.columns))
    if taken:
        raise ValueError(f"rename the columns {taken}: the manifest adds its own")
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("key").cast("string")), F.lit("-")))
    placed = stored(_placed(stored(named, "manifest-leaves"), [*order, "digest"]), "manifest-placed")
    nodes = tree_nodes(placed)
    roots = nodes.where("place = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("subroot"))
    top = stored(_placed(roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("of_tree"), F.col("subroot").alias("digest")),
                         ["of_tree"]), "manifest-subroots")
    above = top.select(F.col("of_tree").alias("tree"), F.col("digest").alias("subroot"),
                       F.col("place").alias("top_place"), F.col("size").alias("top_size"))
    return placed.join(above, "tree"), nodes.unionByName(tree_nodes(top))


def prove(leaves: DataFrame, nodes: DataFrame, with_proofs: bool = True) -> DataFrame:
    """Prove that leaves belong to the dataset, or show that they do not.

    ``leaves`` are all or some of those that ``manifest`` placed, with
    ``claimed``, the digest of the row as it is now.  Adds subroot, root,
    ``proof`` (the siblings' digests from the leaf to the root; NULL unless
    ``with_proofs``), proof_sha256, the hash of these joined, and folded_root,
    what the claimed digest and the siblings give: the root if nothing changed.
    """
    kept = [c for c in leaves.columns if c not in ("tree", "place", "size", "top_place", "top_size", "subroot")]
    # Dealt by block, whatever the leaves were dealt by before: one tree may hold most of them.
    blocks = leaves.withColumn("block", F.shiftright("place", BLOCK_LEVELS)).repartition("tree", "block")
    asked = (blocks.select("tree", "block", "place", "size", "top_place", "top_size").groupBy("tree", "block")
             .applyInArrow(_asked, "of_tree string, block long, tree string, level int, place long"))
    fetched = asked.join(nodes.drop("size"), ["tree", "level", "place"])
    schema = ", ".join(f"`{c}` {blocks.schema[c].dataType.simpleString()}" for c in kept)
    return (blocks.groupBy("tree", "block").cogroup(fetched.groupBy("of_tree", "block"))
            .applyInArrow(_proved(with_proofs, kept), f"{schema}, {PROVED}"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of ``documents`` by language, and a check of each row against it.

    To show that changes are found, one more is added to n_chars of the rows
    whose id has a CRC-32 that 7 divides.  Returns doc_id, leaf, subroot, root,
    proof_sha256, folded_root (of the changed rows where changed) and verified.
    Rows are taken as they are: NULL fields, empty texts and repeated rows have
    leaves of their own.
    """
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    now = [F.col("n_chars").cast("long") + 1 if c == "n_chars" else F.col(c) for c in fields]
    leaves = docs.select("doc_id", F.col("lang").alias("key"), leaf_digest(*fields).alias("digest"),
                         F.when(changed & F.col("n_chars").isNotNull(), leaf_digest(*now)).alias("other"))
    placed, nodes = manifest(leaves, ["doc_id"])
    proved = prove(placed.withColumn("claimed", F.coalesce("other", "digest")).drop("other", "key"), nodes, with_proofs=False)
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
