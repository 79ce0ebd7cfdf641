"""Groups of near-duplicate vectors, found with small-world graphs.

Equal vectors count once. The others of a label are dealt into shards of bounded size; each shard
gets a navigable small-world graph, and the vectors of every shard are looked up in the graphs of
all. A lookup is audited against brute force on a few vectors and repeated with a wider beam until
it finds their nearest ones, however far those are: close ones may be too rare to be in the sample.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.components import connected_components, saved
from flowtally.llm.segment_search import is_usable
from flowtally.llm.small_world import LINKS, SmallWorld

SIMILARITY = 0.93
SHARD_VECTORS = 2048
AUDITED = 64
AUDITED_NEAREST = 4
LEAST_RECALL = 0.99
_FIRST_BEAM = 16
_INDEX_SCHEMA = "label long, length int, shard int, shards int, graph binary"
_INDEX_TYPES = pa.schema([("label", pa.int64()), ("length", pa.int32()), ("shard", pa.int32()), ("shards", pa.int32()), ("graph", pa.binary())])


def _index_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
    vectors = shard["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(shard.num_rows, -1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = pickle.dumps((shard["first_id"].to_numpy(), shard["copies"].to_numpy(), SmallWorld(vectors)))
    names = ["label", "length", "shard", "shards", "graph"]
    return pa.table([*(pa.array([k.as_py()]) for k in key), shard["shards"][:1], pa.array([graph])], names=names).cast(_INDEX_TYPES)


def close_pairs(queries: np.ndarray, graph: SmallWorld, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) of the pairs at least that similar.

    At least LEAST_RECALL of them are found in the audited sample, and of its AUDITED_NEAREST vectors.
    """
    sample = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(np.int64)
    similar = queries[sample] @ graph.vectors.T
    wanted = (similar >= least).sum()
    beam = _FIRST_BEAM
    while beam * LINKS < len(graph.vectors):  # a wider beam meets about as many vectors as there are
        nearest = np.argpartition(-similar, AUDITED_NEAREST, axis=1)[:, :AUDITED_NEAREST]
        met, _ = graph.search(queries[sample], beam)
        if (nearest[:, :, None] == met[:, None, :]).any(axis=2).mean() >= LEAST_RECALL:
            rows, near = graph.within(queries, least, beam)
            if np.isin(rows, sample).sum() >= LEAST_RECALL * wanted:
                return rows, near
        beam *= 2
    return np.nonzero(queries @ graph.vectors.T >= least)


def _least_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `size` nodes the least one that links lead to."""
    least = np.arange(size)
    while True:
        before = least.copy()
        np.minimum.at(least, left, before[right])
        np.minimum.at(least, right, before[left])
        least = least[least]
        if (least == before).all():
            return least


def _link_shards(least: float):
    def link(one: pa.Table, other: pa.Table) -> pa.Table:
        (ids, copies, queries), (other_ids, other_copies, graph) = (pickle.loads(t["graph"][0].as_py()) for t in (one, other))
        rows, near = close_pairs(queries.vectors, graph, least)
        same = ids[0] == other_ids[0]
        if same:  # each pair once, in whichever direction it was found
            pairs = np.unique(np.minimum(rows, near) * len(ids) + np.maximum(rows, near))
            rows, near = pairs // len(ids), pairs % len(ids)
            rows, near = rows[rows != near], near[rows != near]
        nodes = np.concatenate([ids, other_ids])
        links = np.concatenate([np.bincount(rows, other_copies[near], len(ids)), np.bincount(near, copies[rows], len(other_ids))])
        order = np.argsort(nodes, kind="stable")  # so that the least position is the least id
        position = np.empty_like(order)
        position[order] = np.arange(len(order))
        root = nodes[order][_least_reachable(len(nodes), position[rows], position[near + len(ids)])[position]]
        if same:
            root[: len(ids)] = np.minimum(root[: len(ids)], root[len(ids) :])
        linked = links > 0
        return pa.table({"node": nodes[linked], "links": links[linked].astype(np.int64), "root": root[linked]})

    return link


def near_duplicate_vectors(embeddings: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row; `kept` marks the first of each group.

    Rows of one label are linked at a cosine of `least` or more. A row without a label or with a
    null, zero or non-finite vector links with nothing. Vectors of different lengths don't meet.
    """
    rows = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    points = rows.where("label is not null").where(is_usable("embedding")).where("exists(embedding, x -> x <> 0)")
    distinct = points.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = saved(distinct.withColumn("length", F.size("embedding")), "distinct-vectors")
    kinds = ["label", "length"]
    shards = distinct.groupBy(*kinds).agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    dealt = distinct.join(shards, kinds).withColumn("shard", F.pmod(F.xxhash64("first_id"), "shards").cast("int"))
    index = saved(dealt.groupBy(*kinds, "shard").applyInArrow(_index_shard, _INDEX_SCHEMA), "vector-graphs")
    # Every shard meets itself and the later ones of its label.
    one = index.select(*kinds, F.col("shard").alias("i"), F.explode(F.sequence("shard", F.col("shards") - 1)).alias("j"), "graph")
    other = index.select(*kinds, F.explode(F.sequence(F.lit(0), "shard")).alias("i"), F.col("shard").alias("j"), "graph")
    pairs = one.groupBy(*kinds, "i", "j").cogroup(other.groupBy(*kinds, "i", "j"))
    links = saved(pairs.applyInArrow(_link_shards(least), "node long, links long, root long"), "vector-links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.join(counts, F.col("first_id") == F.col("node"), "left").drop("node").join(groups, F.col("first_id") == F.col("node"), "left")
    found = found.select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all rows of `embeddings`."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
