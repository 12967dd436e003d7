"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become binary codes by rotations learned from a sample (iterative
quantization). A code is cut into 16-bit substrings, and each block of the
table keeps an index for each substring. Codes within a Hamming radius of a
query must agree with it closely in at least one substring (pigeonhole), so
probing all near values of each substring finds every such code. These are
ranked by distance over the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.vectors import common_length, matrix, usable

NEIGHBOURS = 10
#: Bits of a code and of one of its substrings.
CODE_BITS, PART_BITS = 192, 16
#: Vectors to learn the rotations and the radius from, and queries among them.
SAMPLE, SAMPLE_QUERIES = 8000, 200
#: The radius finds at least this part of the sample's nearest neighbours.
AIM = 0.97
#: Vectors of an indexed block, and queries answered together.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 256
_PARTS = CODE_BITS // PART_BITS


class Codes:
    """Learned rotations that turn vectors into binary codes, and the radius to search."""

    def __init__(self, sample: np.ndarray):
        rng = np.random.default_rng(11)
        width = sample.shape[1]
        self.center = sample.mean(axis=0) if len(sample) else np.zeros(width)
        centred = sample - self.center
        self.rotations = []
        for _ in range(-(-CODE_BITS // width)):
            turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
            for _ in range(15 if len(sample) else 0):
                left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ turn))
                turn = left @ right
            self.rotations.append(turn)
        self.radius = self._learn_radius(sample)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The codes, as rows of 16-bit substrings."""
        bits = np.concatenate([(vectors - self.center) @ r > 0 for r in self.rotations], axis=1)[:, :CODE_BITS]
        return np.packbits(bits, axis=1).view(np.uint16)

    def _learn_radius(self, sample: np.ndarray) -> int:
        if len(sample) <= NEIGHBOURS:
            return CODE_BITS
        queries = sample[:SAMPLE_QUERIES]
        away = squared_distances(queries, sample)
        np.fill_diagonal(away, np.inf)
        near = np.argpartition(away, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
        codes = self.of(sample)
        return int(np.quantile(hamming(codes[:len(queries), None], codes[near]), AIM, method="higher"))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int32)


@cache
def _changes(bits: int) -> np.ndarray:
    """All substrings with at most `bits` ones, fewest first."""
    values = np.arange(1 << PART_BITS, dtype=np.uint16)
    ones = np.bitwise_count(values)
    return values[np.argsort(ones, kind="stable")][:int((ones <= bits).sum())]


class MultiIndex:
    """The codes of one block of vectors, indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            self.parts.append((order, *np.unique(part[order], return_index=True, return_counts=True)))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows of all codes at most `radius` bits from a code."""
        found = np.zeros(len(self.codes), bool)
        most, more = divmod(radius, _PARTS)
        for k, (order, values, starts, counts) in enumerate(self.parts):
            # The first `more` + 1 substrings may differ by one bit more than the rest.
            allowed = most if k <= more else most - 1
            if allowed < 0:
                continue
            near = _changes(min(allowed, PART_BITS))
            if len(near) < len(values):
                probes = near ^ code[k]
                at = np.minimum(np.searchsorted(values, probes), len(values) - 1)
                at = at[values[at] == probes]
            else:  # fewer substrings occur than there are probes
                at = np.flatnonzero(np.bitwise_count(values ^ code[k]) <= allowed)
            sizes = counts[at]
            ends = np.cumsum(sizes)
            if len(ends):
                found[order[np.repeat(starts[at] - ends + sizes, sizes) + np.arange(ends[-1])]] = True
        rows = np.flatnonzero(found)
        return rows[hamming(self.codes[rows], code) <= radius]


def _search(index: MultiIndex, codes: Codes, ids: np.ndarray, vectors: np.ndarray,
            query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for query_id, query, code in zip(query_ids, queries, codes.of(queries)):
        radius = codes.radius
        while True:
            rows = index.within(code, radius)
            rows = rows[ids[rows] != query_id]
            if len(rows) >= NEIGHBOURS or radius >= CODE_BITS:
                break
            radius += _PARTS
        away = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], away))[:NEIGHBOURS]
        yield np.full(len(best), query_id), ids[rows][best], away[best]


def nearest_neighbours(vectors: DataFrame, is_query) -> DataFrame:
    """The nearest other vectors of every query, by Euclidean distance.

    Reads vec_id and embedding; is_query is a condition on the rows. Returns
    query_id, rank (from 1), vec_id and score, the distance in double
    precision over the original vectors; of equal ones the smaller vec_id
    comes first. A query has NEIGHBOURS rows, or one for each candidate if
    there are fewer. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do those of another length than most.

    Every block of queries meets every block of the table; each answers with
    NEIGHBOURS rows a query at most, and the best of all blocks are kept.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    width = common_length(rows, "embedding")
    rows = rows.where(F.size("embedding") == width)
    total = rows.count()
    share = int(min(1.0, 1.05 * SAMPLE / max(total, 1)) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= share).select("vec_id", "embedding").limit(2 * SAMPLE)
    sample = sample.toArrow().sort_by("vec_id")
    codes = Codes(matrix(sample["embedding"].combine_chunks().flatten(), max(width, 1))[np.random.default_rng(2).permutation(len(sample))[:SAMPLE]])

    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        n = max(1, -(-total // size))
        return (df.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n)).alias(name))
                .agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("embedding")).alias(f"{name}_data")))

    table = stored(blocks(rows, BLOCK_VECTORS, "block"), "vector_blocks")
    asked = rows.where("asks")
    queries = blocks(asked, BLOCK_QUERIES * max(1, total // max(1, asked.count())), "question")
    queries = stored(queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-total // BLOCK_VECTORS)) - 1)))),
                     "query_blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple = (None, None, None, None)
        for batch in batches:
            for i in range(batch.num_rows):
                get = {name: batch.column(name)[i] for name in batch.schema.names}
                if known[0] != get["block"].as_py():
                    ids = get["block_ids"].values.to_numpy()
                    data = matrix(get["block_data"].values, width)
                    known = get["block"].as_py(), ids, data, MultiIndex(codes.of(data))
                _, ids, data, index = known
                asked_data = matrix(get["question_data"].values, width)
                parts = list(_search(index, codes, ids, data, get["question_ids"].values.to_numpy(), asked_data))
                yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*parts)], ["query_id", "vec_id", "score"])

    found = (queries.join(table, "block").select("block", "block_ids", "block_data", "question_ids", "question_data")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEIGHBOURS)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector of the embeddings table in `folder`."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
