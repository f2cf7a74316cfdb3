"""Groups of near-duplicate documents: an exact Jaccard join through a token-group matrix.

1. Texts become sets of word shingles; equal sets form one class.
2. Two sets that are similar enough share some of their rarest shingles, so each
   class keeps only those (its prefix), ordered by a count over all documents.
3. Classes are linked to the purest holder of each shared prefix shingle.  That
   partitions similar classes into groups with a few links each.
   Classes that no link holds are grouped by the class they share most with, and by size.
4. A matrix holds, per group, the union of its members' prefix shingles.  A class
   counts its own shingles in the unions of the groups; only groups that can still
   hold a similar set are opened, and their members are compared one by one.

Classes already connected are never compared again, so thousands of copies cost
about as much as thousands of other documents.  Texts are never shuffled: bitmaps of
fixed size tell the tasks which documents and shingles later steps can need, and
whatever they let through in excess is sorted out by exact joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.files import saved, small_batches
from martforge.llm.shingles import mix, shingle_set
from martforge.operators.components import connected_components

#: The count over all documents is kept per hash bucket, in blocks of bounded size.
BUCKET_BITS = 20
BLOCK_BITS = 12
#: Tasks whose counts are added in one place before all are.
TASKS_ADDED = 64
#: How many shingles two similar sets share in their prefixes at the least.
LEAST_SHARED = 3
GROUP_SIZE = 64
#: Bits of the bitmaps for documents and for shingles, as powers of two.
DOCUMENT_BITS = 22
SHINGLE_BITS = 26


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each hash bucket are, on a logarithmic scale of bytes.

    Every shingle of every document counts; the result has ``2**BUCKET_BITS`` bytes
    whatever the input.
    """
    width = 1 << BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for t in batch.column(0):
                np.add.at(total, shingle_set(t.as_py(), size) >> np.uint64(64 - BUCKET_BITS), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total) // width), pa.int32()),
                                          pa.array([x.tobytes() for x in total.reshape(-1, width)], pa.binary())], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype=np.int64) for x in table["counts"])
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    # Summed in two steps, so that no task holds a block from every other task.
    blocks = docs.select("text").mapInArrow(count, "block int, counts binary").withColumn("tasks", F.floor(F.spark_partition_id() / TASKS_ADDED))
    for keys in (["block", "tasks"], ["block"]):
        blocks = blocks.groupBy(*keys).applyInArrow(add, "block int, counts binary")
    levels = np.zeros((1 << BUCKET_BITS) // width * width, dtype=np.uint8).reshape(-1, width)
    for block, counts in blocks.collect():
        levels[block] = np.log2(np.frombuffer(counts, dtype=np.int64) + 1) * 5
    return levels.ravel()


class Bitmap:
    """Which residues of a column occur: never misses a value, may let others through."""

    def __init__(self, values: DataFrame, bits: int) -> None:
        """``values`` has one column of whole numbers."""
        residue = F.pmod(F.col(values.columns[0]), F.lit(1 << bits)) + 1
        blocks = values.groupBy(F.bitmap_bucket_number(residue).alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(residue)).alias("bits"))
        self.size, self.blocks = 1 << bits, np.zeros((1 << bits) // 8, dtype=np.uint8)
        for block, content in blocks.toLocalIterator():
            self.blocks[(block - 1) * len(content):block * len(content)] = np.frombuffer(bytes(content), dtype=np.uint8)

    def holds(self, values: np.ndarray) -> np.ndarray:
        place = values & np.int64(self.size - 1)
        return (self.blocks[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _digests(texts: DataFrame, size: int) -> DataFrame:
    """Per document the size of its set and two digests that tell sets apart."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), size) for t in batch.column(2)]
            total = lambda salt: _signed(np.array([np.sum(mix(s ^ np.uint64(salt)), dtype=np.uint64) for s in sets], dtype=np.uint64))
            yield _batch(doc=batch.column(0), content=batch.column(1), n=pa.array(map(len, sets), pa.int64()),
                         one=pa.array(total(0xA5A5)), two=pa.array(total(0x5EED)))

    return texts.mapInArrow(digest, "doc long, content long, n long, one long, two long")


def _selected(texts: DataFrame, wanted: Bitmap) -> DataFrame:
    """The documents a bitmap lets through, filtered before anything else is done with them."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(wanted.holds(docs) & ~np.asarray(batch.column(0).is_null()), pa.bool_()))

    return texts.select("doc", "text").mapInArrow(select, "doc long, text string")


def _prefixes(texts: DataFrame, levels: np.ndarray, percent: int, size: int) -> DataFrame:
    """Per document the rarest shingles of its set, rarest first."""
    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), size) for t in batch.column(1)]
            kept = [_signed(s[np.lexsort((s, levels[s >> np.uint64(64 - BUCKET_BITS)]))[:_prefix_size(len(s), percent)]]) for s in sets]
            yield _batch(node=batch.column(0), n=pa.array(map(len, sets), pa.int64()), prefix=pa.array(kept, pa.list_(pa.int64())))

    return texts.mapInArrow(prefix, "node long, n long, prefix array<long>")


def _prefix_size(n: int, percent: int) -> int:
    """So many shingles that two similar sets share ``LEAST_SHARED`` of them, if they share as many at all."""
    return n - -(-percent * n // 100) + LEAST_SHARED


def _tokens(prefixes: DataFrame, wanted: Bitmap) -> DataFrame:
    """One row per prefix shingle that the bitmap lets through."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            token, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            keep = np.flatnonzero(wanted.holds(token))
            owner = np.repeat(np.arange(len(lists)), lengths)[keep]
            first = np.cumsum(lengths) - lengths
            yield _batch(token=pa.array(token[keep]), place=pa.array(keep - first[owner]),
                         node=batch.column(0).take(pa.array(owner)), n=batch.column(1).take(pa.array(owner)))

    return prefixes.mapInArrow(explode, "token long, place long, node long, n long")


def _can_be_similar(shared: Column, one: Column, two: Column, percent: int) -> Column:
    """Whether sets of these sizes that share so many prefix shingles can reach the similarity.

    Beyond the prefixes they share at most what is left of the longer one.
    """
    left = F.floor(percent * F.greatest(one, two) / 100) - LEAST_SHARED + 1
    return (_enough(shared + F.greatest(left, F.lit(0)), one, two, percent)
            & (100 * F.least(one, two) >= percent * F.greatest(one, two)))


def _some_can_be_similar(shared: Column, n: Column, least: Column, most: Column, percent: int) -> Column:
    """Whether a set of ``least`` to ``most`` shingles can be similar to one of ``n`` if they share so many prefix shingles.

    The overlap asked for beyond the prefixes is smallest at one end of the possible sizes.
    """
    ends = F.greatest(least, F.floor(percent * n / 100)), F.least(most, F.ceil(100 * n / percent))
    low, high = (_enough(shared + F.greatest(F.floor(percent * F.greatest(n, end) / 100) - LEAST_SHARED + 2, F.lit(0)), n, end, percent)
                 for end in ends)
    return low | high


def _enough(overlap: Column, one: Column, two: Column, percent: int) -> Column:
    """Whether sets of these sizes are similar if they share ``overlap`` shingles."""
    return (100 + percent) * overlap >= percent * (one + two)


def _similar(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Those pairs (a, b) of documents whose whole sets reach the similarity."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(node=batch.column(0), shingles=pa.array([shingle_set(t.as_py(), size).tobytes() for t in batch.column(1)], pa.binary()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                both = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y)]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield _batch(a=batch.column(0), b=batch.column(1)).filter(pa.array(keep, pa.bool_()))

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    store = saved(_selected(texts, Bitmap(nodes, DOCUMENT_BITS)).mapInArrow(build, "node long, shingles binary"), "shingle-sets")
    one, two = (store.select(F.col("node").alias(k), F.col("shingles").alias(f"set_{k}")) for k in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, size: int = 5) -> DataFrame:
    """Return ``key, content, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest key reachable by links.
    ``content`` is a hash of the text that tells apart rows with one key.  Texts of
    fewer words than a shingle are one shingle; null, empty and blank texts have none,
    link with nothing and are their own component.  Rows with one key count as one
    document.  Rows without a key take the component of a keyed copy, else null.  An
    empty table gives an empty result; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    sets = saved(_digests(texts, size), "sets")
    classes = sets.where("n > 0").groupBy("one", "two").agg(F.min("doc").alias("node"))
    # One document of each class stands for it.
    chosen = _selected(texts, Bitmap(classes.select("node").where("node is not null"), DOCUMENT_BITS))
    prefixes = saved(_prefixes(chosen, shingle_levels(texts, size), percent, size), "prefixes")
    holders = prefixes.select("node", F.explode("prefix").alias("token")).groupBy("token").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
    shared = saved(holders.where("lo < hi").select("token"), "shared-shingles")
    marked = saved(_tokens(prefixes, Bitmap(shared, SHINGLE_BITS)).join(shared, "token"), "holders")

    # The holder in which a shingle comes first has the fewest rarer ones of its own.
    leaders = marked.groupBy("token").agg(F.min(F.struct("place", "node", "n")).alias("l")).select("token", "l.node", "l.n")
    shares = (marked.alias("m").join(leaders.alias("l"), "token").where(F.col("m.node") != F.col("l.node"))
            .groupBy(F.greatest("m.node", "l.node").alias("a"), F.least("m.node", "l.node").alias("b"))
            .agg(F.count("*").alias("shared"), F.max(F.greatest("m.n", "l.n")).alias("most"), F.min(F.least("m.n", "l.n")).alias("least")))
    shares = saved(shares, "shares")
    star = (shares
            .where(_can_be_similar(F.col("shared"), F.col("most"), F.col("least"), percent)))
    pairs = saved(star.select("a", "b"), "pairs")
    links = saved(_similar(pairs, texts, percent, size), "links")

    rest = saved(_open_groups(_in_groups(marked, connected_components(links), shares), percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    found = connected_components(links.unionByName(_similar(rest, texts, percent, size)))
    return (sets.join(classes, ["one", "two"], "left").join(found, "node", "left")
            .select(F.col("doc").alias(key), "content", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node", "doc").alias("component_id")))


def _in_groups(marked: DataFrame, groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Give every class its component, and its group in parts of about ``GROUP_SIZE``.

    A component of linked classes is a group. Classes without a link join those that share most with the
    same class and are about as large: many texts around one common passage then stand in few groups."""
    linked = groups.select("node", "component", F.col("component").alias("group"), F.lit(0).alias("band"))
    partners = shares.select(F.col("a").alias("node"), F.col("b").alias("other"), "shared").unionByName(
        shares.select(F.col("b").alias("node"), F.col("a").alias("other"), "shared"))
    nearest = partners.groupBy("node").agg(F.max(F.struct("shared", -F.col("other"))).alias("best"))
    # Sizes of similar sets are at most one band apart.
    band = F.floor(F.log(F.col("n")) / F.log(F.lit(1.25)))
    sizes = marked.groupBy("node").agg(F.first("n").alias("n"))
    loose = (sizes.join(groups, "node", "left_anti").join(nearest, "node", "left")
             .select("node", F.col("node").alias("component"), F.coalesce(F.col("best.col2"), -F.col("node")).alias("group"), band.alias("band")))
    members = linked.withColumn("linked", F.lit(True)).unionByName(loose.withColumn("linked", F.lit(False)))
    counts = members.groupBy("linked", "group", "band").agg(F.count("*").alias("size"))
    placed = (members.join(counts, ["linked", "group", "band"])
              .select("node", "component", F.when(F.col("linked"), F.col("size")).otherwise(1).alias("members"),
                      F.struct("linked", "group", "band", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / GROUP_SIZE)).alias("part")).alias("group")))
    return marked.join(saved(placed, "groups"), "node").select("token", "node", "n", "component", "group", "members")


def _open_groups(labelled: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes from different components that only a full comparison can settle."""
    # Shingles held by a single component have nothing left to join.
    between = (labelled.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
               .where("lo < hi").select("token"))
    classes = (labelled.join(between, "token").groupBy("node", "n", "component", "group", "members")
               .agg(F.collect_list("token").alias("tokens")))
    # Of two sets, the one whose prefix ends first finds every shared shingle of it in the
    # other's prefix too.  Those that no other component's prefix holds are then unshared,
    # and what is left of that set bounds the overlap.  The other set may share more than
    # its own rest, so the larger rest of the two is the bound.
    alone = F.least("n", F.col("n") - F.ceil(percent * F.col("n") / 100) + LEAST_SHARED) - F.size("tokens")
    classes = saved(classes.withColumn("reach", F.col("n") - alone), "open-classes")
    rows = classes.select("node", "n", "component", "group", "members", "reach", F.explode("tokens").alias("token"))
    matrix = rows.groupBy("token", "group", "members").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("reach").alias("reach"), F.min("component").alias("component"), F.count("*").alias("holders"))
    # A pair is found from its smaller component, so that thousands of connected copies ask nothing.
    # Classes without a link are compared inside their own group too, by what another member shares.
    q, g = F.struct("q.members", "q.group"), F.struct("g.members", "g.group")
    other = F.when(F.col("q.members") == 1, (q < g) | (q == g) & (F.col("g.holders") > 1)).otherwise(
        F.struct("q.members", "q.component") < F.struct("g.members", "g.component"))
    opened = (rows.alias("q").join(matrix.alias("g"), "token")
              .where(other & _enough(F.greatest("q.reach", "g.reach"), F.col("q.n"), F.col("g.least"), percent)
                     & (100 * F.col("g.most") >= percent * F.col("q.n")) & (100 * F.col("q.n") >= percent * F.col("g.least")))
              .groupBy("q.node", "q.n", F.col("g.group").alias("opens"))
              .agg(F.count("*").alias("shared"), F.min("g.least").alias("least"), F.max("g.most").alias("most"))
              .where(_some_can_be_similar(F.col("shared"), F.col("n"), F.col("least"), F.col("most"), percent)))
    # Inside an opened group the members are told apart by their own shared shingles.
    asked = opened.select("node", "opens").join(classes.select("node", "n", "reach", "tokens", "group"), "node")
    return (asked.alias("q").join(classes.alias("m"), F.col("opens") == F.col("m.group"))
            .where((F.col("q.group") != F.col("m.group")) | (F.col("q.node") > F.col("m.node")))
            .where(_enough(F.greatest("q.reach", "m.reach"), F.col("q.n"), F.col("m.n"), percent))
            .where(_can_be_similar(F.size(F.array_intersect("q.tokens", "m.tokens")), F.col("q.n"), F.col("m.n"), percent))
            .select(F.greatest("q.node", "m.node").alias("a"), F.least("q.node", "m.node").alias("b")))
