"""Near-duplicate vectors of one label, found with small-world graphs.

Equal vectors are one node. The nodes of a label are dealt out to shards of
bounded size, each with a graph of its own, and every node queries every
shard of its label. Beams widen for queries whose whole beam is similar, and
for all queries of a shard until a sample compared with every vector shows
that enough links are found. A pair of shards gives one row for each vector
that has links, however many links there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from marketlens.llm.components import components
from marketlens.llm.small_world import SmallWorld
from marketlens.llm.tables import stored
from marketlens.llm.vectors import matrix, usable

MIN_COSINE = 0.98
SHARD_VECTORS = 8192
BEAM, QUERIES = 24, 1024
#: Queries and turned copies of the recall audit, and the part of their links that must be found.
AUDITED, AIM = 64, 0.99


def _units(numbers: pa.Array, n: int) -> np.ndarray:
    vectors = matrix(numbers, len(numbers) // n)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_links(graph: SmallWorld, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Which vectors each query is linked with, as a table of booleans.

    Beside some of the queries, lightly turned copies of the graph's own
    vectors are audited, so that links are always among what must be found.
    """
    rng, asked = np.random.default_rng(4), len(queries)
    own = vectors[rng.permutation(len(vectors))[:AUDITED]]
    turn = rng.standard_normal(own.shape)
    turn -= np.einsum("ij,ij->i", turn, own)[:, None] * own
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-9)
    near = (1 + MIN_COSINE) / 2
    queries = np.concatenate([queries, near * own + np.sqrt(1 - near * near) * turn])
    linked = np.zeros((len(queries), len(vectors)), bool)
    audit = np.concatenate([rng.permutation(asked)[:AUDITED], np.arange(asked, len(queries))])
    truth = queries[audit] @ vectors.T >= MIN_COSINE
    waiting, beam = np.arange(len(queries)), BEAM
    while len(waiting):
        if 8 * beam >= len(vectors):  # a beam this wide visits nearly all nodes
            for i in range(0, len(waiting), QUERIES):
                rows = waiting[i:i + QUERIES]
                linked[rows] = queries[rows] @ vectors.T >= MIN_COSINE
            break
        full = []
        for i in range(0, len(waiting), QUERIES):
            rows = waiting[i:i + QUERIES]
            ids, alike = graph.search(queries[rows], beam)
            at, place = np.nonzero(alike >= MIN_COSINE - 1e-4)
            a, b = rows[at], ids[at, place]
            sure = np.einsum("ij,ij->i", queries[a], vectors[b]) >= MIN_COSINE
            linked[a[sure], b[sure]] = True
            full.append(rows[alike.min(axis=1) >= MIN_COSINE - 1e-4])
        full = np.concatenate(full)
        complete = ~np.isin(audit, full)
        wanted = truth[complete].sum()
        missed = wanted and (linked[audit[complete]] & truth[complete]).sum() < AIM * wanted
        waiting, beam = (np.arange(len(queries)), 2 * beam) if missed else (full, 4 * beam)
    return linked[:asked]


def _groups(linked: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column with a link, the number of its group, else -1."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for first in np.flatnonzero(linked.any(axis=1)):
        if rows[first] >= 0:
            continue
        new = np.array([first])
        while len(new):
            rows[new] = first
            reached = linked[new].any(axis=0) & (columns < 0)
            columns[reached] = first
            new = np.flatnonzero((reached if same else linked[:, reached].any(axis=1)) & (rows < 0))
    return rows, columns


def vector_duplicate_groups(vectors: DataFrame) -> DataFrame:
    """Group vectors of equal label whose cosine is at least 0.98.

    Reads vec_id, embedding and label; other columns are ignored. Returns a
    row per input row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable) and kept (true for that
    vector). Vectors with a null label, and those that are null, zero or hold
    null or non-finite components, link with nothing, as do vectors of
    different lengths. A null vec_id links with nothing and is kept.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable_rows = vectors.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    copies = stored(usable_rows.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("length", F.size("embedding")), "distinct_vectors")
    shards = (copies.groupBy("label", "length").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards")))
    dealt = (copies.join(shards, ["label", "length"])
             .withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))
             .groupBy("label", "length", "shards", "shard")
             .agg(F.collect_list(F.struct("node", "copies", "embedding")).alias("all"))
             .select("label", "length", "shards", "shard", F.col("all.node").alias("nodes"),
                     F.col("all.copies").alias("copies"), F.flatten("all.embedding").alias("data")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                graph = SmallWorld(_units(row.column("data")[0].values, len(row.column("nodes")[0])))
                links = pa.array([[layer.tobytes() for layer in graph.layers]], pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays([*row.columns, links, pa.array([graph.top.tolist()], pa.list_(pa.int64()))],
                                                 [*row.schema.names, "layers", "top"])

    schema = StructType([*dealt.schema, StructField("layers", ArrayType(BinaryType())), StructField("top", ArrayType(LongType()))])
    graphs = stored(dealt.mapInArrow(build, schema), "graphs")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                get = {name: batch.column(name)[i] for name in batch.schema.names}
                a, b = get["left_nodes"].values.to_numpy(), get["nodes"].values.to_numpy()
                same = get["left_shard"].as_py() == get["shard"].as_py()
                right = _units(get["data"].values, len(b))
                left = right if same else _units(get["left_data"].values, len(a))
                layers = [np.frombuffer(x.as_buffer(), np.int32).reshape(len(b), -1) for x in get["layers"].values]
                linked = find_links(SmallWorld(right, layers, get["top"].values.to_numpy()), left, right)
                if same:
                    linked |= linked.T
                    np.fill_diagonal(linked, False)
                rows, columns = _groups(linked, same)
                weight_a, weight_b = (get[c].values.to_numpy().astype(np.float64) for c in ("left_copies", "copies"))
                parts = [(a, rows, _sums(linked, weight_b))]
                if not same:
                    parts.append((b, columns, _sums(linked.T, weight_a)))
                for nodes, group, links in parts:
                    has = np.flatnonzero(group >= 0)
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[has]), pa.array(a[group[has]]),
                                                      pa.array(links[has].astype(np.int64))], ["node", "other", "links"])

    left = graphs.select("label", "length", *[F.col(c).alias(f"left_{c}") for c in ("shard", "nodes", "copies")],
                         F.when(F.col("shards") > 1, F.col("data")).alias("left_data"),
                         F.explode(F.sequence("shard", F.col("shards") - 1)).alias("shard"))
    found = stored(left.join(graphs, ["label", "length", "shard"]).drop("label", "length", "shards")
                   .mapInArrow(search, "node long, other long, links long"), "vector_links")
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    nodes = (copies.select("label", "embedding", "node", "copies")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "node").alias("component_id")))
    alone = vectors.join(usable_rows.select("vec_id").distinct(), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (usable_rows.join(nodes, ["label", "embedding"]).select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _sums(linked: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.concatenate([linked[i:i + QUERIES] @ weights for i in range(0, len(linked), QUERIES)])


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of the embeddings table in `folder`."""
    return vector_duplicate_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
