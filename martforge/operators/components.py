"""Connected components of large graphs, by alternating stars.

Each pass links every node to the smallest neighbour it knows, first from the
larger side, then from the smaller (the large-star / small-star scheme of Kiveris
et al., 2014), so long chains shrink quickly.  A pass is two grouped minimums and
two joins over plain id pairs; a node with very many links is split between tasks
like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import new_run_dir


def _stored(links: DataFrame) -> DataFrame:
    """The links as written to the shared folder, which cuts their lineage."""
    path = new_run_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _to_smallest(links: DataFrame) -> DataFrame:
    """Rows (a, b) with the smallest node among a and all of its b."""
    least = links.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: (node, component).

    ``links`` has the columns a and b.  Nodes without a link to another node have no row."""
    state = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large)
        state = _stored(small.select("a", F.col("m").alias("b"))
                        .unionByName(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
