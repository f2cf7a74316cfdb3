"""Merkle manifest of a dataset: one digest that vouches for every row, and proofs for each.

Rows are leaves. Within each group (a source) the leaves stand in key order; every run
of three nodes becomes one node above them until one is left, and the groups' last nodes
form one more tree in the same way. Each node is labelled with the interval of leaves that it
covers. Six levels make a band: a block is a node at the top of a band together with all
below it, at most 729 nodes wide, so a group of any size is worked on by many tasks. A block
finds the ancestors above its band by one join: that of the block of the next band whose
interval contains its own. Within a parent, what its interval holds besides a child's own
are the siblings to the left and to the right: the proof.

Nulls are part of what is vouched for. Rows equal in all values get equal leaves and places
next to each other. An empty table gives an empty manifest. Columns that are not named in
``fields`` or ``keep`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.files import saved
from martforge.operators.windows import number_rows

FANOUT = 3
BAND = 6
WIDTH = FANOUT ** BAND
SIBLINGS = "array<struct<left:string,right:string>>"
#: What the leaf of a document vouches for.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values, each with its length before it, so that no two rows read alike."""
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in (v.cast("string") for v in values))), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _runs_joined(level: Column) -> Column:
    """The digests of the runs of three in ``level``: the level above."""
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(_joined(F.slice(level, i * FANOUT + 1, FANOUT)), 256))


def _blocks(nodes: DataFrame, *keep: str) -> DataFrame:
    """Nodes (tree, size of their level, place there, first and last leaf, digest) as blocks of a band.

    ``level0`` to ``level6`` hold the digests of the block's levels; above the top of a tree they repeat it."""
    blocks = (nodes.groupBy("tree", "size", F.floor(F.col("place") / WIDTH).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "first", "last", *keep))).alias("members"),
                   F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("level0", F.col("members.digest")))
    for k in range(BAND):
        below = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("size") > FANOUT ** k, _runs_joined(below)).otherwise(below))
    return saved(blocks, "manifest-blocks")


def _siblings(place: Column) -> Column:
    """What stands left and right of a block's member and of its ancestors, level by level: (left, right) texts."""
    steps = []
    for k in range(BAND):
        at = F.floor(place / FANOUT ** k).cast("int")
        inside = at % FANOUT
        level = F.col(f"level{k}")
        left = F.slice(level, at - inside + 1, inside)
        right = F.slice(level, at + 2, F.lit(FANOUT - 1) - inside)
        steps.append(F.when(F.col("size") > FANOUT ** k, F.struct(_joined(left).alias("left"), _joined(right).alias("right"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _grown(nodes: DataFrame, *keep: str) -> tuple[list[DataFrame], DataFrame]:
    """The bands of blocks over ``nodes``, lowest first, and the top node of each tree."""
    widest, bands = nodes.agg(F.max("size")).first()[0] or 0, []
    while not bands or widest > 1:
        bands.append(_blocks(nodes, *keep))
        nodes = bands[-1].select("tree", F.ceil(F.col("size") / WIDTH).alias("size"), F.col("block").alias("place"),
                                 "first", "last", F.col(f"level{BAND}")[0].alias("digest"))
        widest, keep = -(-widest // WIDTH), ()
    return bands, nodes


def _proofs(bands: list[DataFrame], *keep: str) -> DataFrame:
    """Members of the lowest band with all their siblings up to the tops of their trees."""
    above = None
    for blocks in reversed(bands):
        if above is None:
            blocks = blocks.withColumn("higher", F.array().cast(SIBLINGS))
        else:
            inside = (F.col("first") >= F.col("above_first")) & (F.col("last") <= F.col("above_last"))
            blocks = blocks.join(above, ["tree", "block"]).where(inside)
        member = F.transform("members", lambda m, i: F.struct(m.alias("m"), _siblings(i).alias("own")))
        members = blocks.select("tree", "higher", F.explode(member).alias("x")).select("tree", "x.m.*", F.concat("x.own", "higher").alias("siblings"))
        above = members.select("tree", F.col("place").alias("block"), F.col("first").alias("above_first"),
                               F.col("last").alias("above_last"), F.col("siblings").alias("higher"))
    return members.select("tree", "place", "digest", "siblings", *keep)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to by its siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def build_manifest(docs: DataFrame, key: str = "doc_id", group: str = "source", fields: tuple[str, ...] = FIELDS,
                   keep: dict[str, Column] | None = None) -> DataFrame:
    """A row for each row of ``docs``: key, leaf, subroot of its group, root of all, and siblings.

    ``keep`` adds columns computed from ``docs``."""
    keep = keep or {}
    leaves = saved(docs.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf_digest(*(F.col(c) for c in fields)).alias("digest"),
                               *(c.alias(name) for name, c in keep.items())), "manifest-leaves")
    leaves = number_rows(leaves, "at", [F.col(c).asc_nulls_first() for c in ("group", "key", "digest")])
    groups = leaves.groupBy("group").agg(F.min("at").alias("start"), F.count("*").alias("size"))
    groups = saved(number_rows(groups, "rank", [F.col("start")]), "manifest-groups")
    nodes = (leaves.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
             .select(F.col("rank").alias("tree"), "size", (F.col("at") - F.col("start")).alias("place"),
                     F.col("at").alias("first"), F.col("at").alias("last"), "digest", "key", *keep))
    bands, tops = _grown(nodes, "key", *keep)
    tops = tops.select(F.lit(0).alias("tree"), F.lit(groups.count()).alias("size"), F.col("tree").alias("place"), "first", "last", "digest")
    upper, top = _grown(tops)
    root = top.first()
    high = _proofs(upper).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("siblings").alias("upper"))
    return (_proofs(bands, "key", *keep).join(high, "tree")
            .select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
                    F.concat("siblings", "upper").alias("siblings"), *keep))


def verify_copies(docs: DataFrame, received: dict[str, str], key: str = "doc_id", group: str = "source",
                  fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check received copies of rows against the manifest of the originals.

    ``received`` names, for fields that travelled, the column with the received value. Adds to the
    manifest ``proof_sha256`` (of all siblings), ``folded_root`` and ``verified``."""
    copy = leaf_digest(*(F.col(received.get(c, c)) for c in fields))
    proofs = build_manifest(docs, key, group, fields, {"copy": copy})
    hashes = F.transform("siblings", lambda s: F.concat(s["left"], s["right"]))
    return (proofs.withColumn("folded_root", folded(F.col("copy"), F.col("siblings")))
            .select(key, "leaf", "subroot", "root", F.sha2(_joined(hashes), 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
