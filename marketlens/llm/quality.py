"""Quality scores of documents from a small byte-level convolutional network in numpy.

Every text is read whole, in chunks of 512 bytes. Learned filters slide over
overlapping windows of eight bytes; each chunk keeps every filter's largest
answer, a dense layer turns these into chunk features, and the largest and
the mean chunk features give one probability. The network is trained on the
driver with a bounded sample of labelled documents and runs inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.tables import utf8

CHUNK, WIDTH, STRIDE = 512, 8, 4
DEPTH, FILTERS, HIDDEN = 6, 32, 16
#: The training sample: documents per label, and the longest text in it.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1500, 16_000
EPOCHS, BATCH, RATE = 12, 32, 0.003
#: Chunks scored in one go; it bounds the memory of a task.
GROUP_CHUNKS = 512
_WINDOWS = (CHUNK - WIDTH) // STRIDE + 1


def chunks(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into chunks that overlap by a filter's width, and each text's first chunk.

    The last chunk is filled up with zero bytes; an empty text has one chunk of them.
    """
    step = CHUNK - WIDTH + STRIDE
    sizes = np.diff(at)
    counts = np.maximum(1, -(-np.maximum(sizes - CHUNK, 0) // step) + 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    inside = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    starts = np.repeat(at[:-1], counts) + inside * step
    ends = np.minimum(np.repeat(at[1:], counts), starts + CHUNK)
    place = starts[:, None] + np.arange(CHUNK)
    real = place < ends[:, None]
    padded = data if len(data) else np.zeros(1, np.uint8)
    return np.where(real, padded[np.minimum(place, len(padded) - 1)], 0).astype(np.uint8), first


class ByteNetwork:
    """The network's weights, its forward pass and its training step."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        shapes = {"bytes": (256, DEPTH), "filters": (WIDTH * DEPTH, FILTERS), "filter_bias": (FILTERS,),
                  "dense": (FILTERS, HIDDEN), "dense_bias": (HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
        self.w = {k: (rng.standard_normal(s) * (1 if k == "bytes" else (2 / s[0]) ** 0.5)
                      * (not k.endswith("bias"))).astype(np.float32) for k, s in shapes.items()}
        self.w["dense_bias"] += np.float32(0.1)
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        self.steps = 0
        self.shift = 0.0

    def _windows(self, pieces: np.ndarray) -> np.ndarray:
        embedded = self.w["bytes"][pieces].reshape(len(pieces), CHUNK * DEPTH)
        return np.lib.stride_tricks.as_strided(
            embedded, (len(pieces), _WINDOWS, WIDTH * DEPTH),
            (embedded.strides[0], STRIDE * DEPTH * 4, 4))

    def _pooled(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        answers = self._windows(pieces).reshape(-1, WIDTH * DEPTH) @ self.w["filters"]
        answers = answers.reshape(len(pieces), _WINDOWS, FILTERS)
        return answers.max(axis=1) + self.w["filter_bias"], answers

    def features(self, pieces: np.ndarray) -> np.ndarray:
        """The features of each chunk."""
        pooled = np.maximum(self._pooled(pieces)[0], 0)
        return np.maximum(pooled @ self.w["dense"] + self.w["dense_bias"], 0)

    def probability(self, largest: np.ndarray, mean: np.ndarray) -> np.ndarray:
        logit = np.concatenate([largest, mean], axis=1) @ self.w["out"] + self.w["out_bias"] + self.shift
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))

    def learn(self, pieces: np.ndarray, first: np.ndarray, labels: np.ndarray) -> None:
        """One training step over a batch of texts."""
        w, counts = self.w, np.diff(first)
        raw, answers = self._pooled(pieces)
        pooled = np.maximum(raw, 0)
        hidden = np.maximum(pooled @ w["dense"] + w["dense_bias"], 0)
        largest = np.maximum.reduceat(hidden, first[:-1])
        mean = np.add.reduceat(hidden, first[:-1]) / counts[:, None]
        error = ((self.probability(largest, mean) - labels) / len(labels)).astype(np.float32)
        doc = np.concatenate([largest, mean], axis=1)
        g = {"out": doc.T @ error, "out_bias": error.sum(keepdims=True)}
        back = error[:, None] * w["out"]
        top = hidden == np.repeat(largest, counts, axis=0)
        shared = np.add.reduceat(top.astype(np.float32), first[:-1])
        d_hidden = (np.repeat(back[:, :HIDDEN] / shared, counts, axis=0) * top
                    + np.repeat(back[:, HIDDEN:] / counts[:, None], counts, axis=0)) * (hidden > 0)
        g["dense"], g["dense_bias"] = pooled.T @ d_hidden, d_hidden.sum(axis=0)
        d_pool = (d_hidden @ w["dense"].T) * (raw > 0)
        g["filter_bias"] = d_pool.sum(axis=0)
        # Only the window with a filter's largest answer passes the error on.
        best = answers.argmax(axis=1)
        row = np.arange(len(pieces))[:, None]
        chosen = self._windows(pieces)[row, best]
        g["filters"] = np.einsum("cf,cfx->xf", d_pool, chosen)
        seen = pieces[row[:, :, None], best[:, :, None] * STRIDE + np.arange(WIDTH)].ravel()
        by_place = w["filters"].reshape(WIDTH, DEPTH, FILTERS)
        g["bytes"] = np.stack([np.bincount(seen, (d_pool[:, :, None] * by_place[:, d].T).ravel(), 256)
                               for d in range(DEPTH)], axis=1)
        self.steps += 1
        for k, grad in g.items():
            m, v = self.moments[k]
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            w[k] -= (RATE * (m / (1 - 0.9 ** self.steps))
                     / (np.sqrt(v / (1 - 0.999 ** self.steps)) + 1e-7)).astype(np.float32)


def excerpt(text: str, rng: np.random.Generator) -> str:
    """A few successive words from anywhere in a text."""
    words = text.split(" ")
    size = int(rng.integers(3, 30))
    start = int(rng.integers(0, max(1, len(words) - size)))
    return " ".join(words[start:start + size])


def train(texts: list[str], labels: np.ndarray, share: float) -> ByteNetwork:
    """A network trained on whole texts; share is the part of label 1 among all labelled documents."""
    network = ByteNetwork()
    share = min(max(share, 0.001), 0.999)
    if len(set(labels.tolist())) < 2:
        network.w["out"][:] = 0
        network.shift = float(np.log(share / (1 - share))) if len(labels) else 0.0
        return network
    rng = np.random.default_rng(3)
    # Short texts are rare; excerpts of some documents teach the network how their label looks in few words.
    excerpts = rng.choice(len(texts), len(texts) * 2 // 5)
    texts = texts + [excerpt(texts[i], rng) for i in excerpts]
    labels = np.concatenate([labels, labels[excerpts]])
    data, at = utf8(pa.array(texts, pa.string()))
    pieces, first = chunks(data, at)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            network.learn(pieces[rows], np.concatenate([[0], np.cumsum(np.diff(first)[batch])]), labels[batch])
    seen = labels.mean()
    network.shift = float(np.log(share / (1 - share)) - np.log(seen / (1 - seen)))
    return network


def score_texts(network: ByteNetwork, column: pa.Array) -> np.ndarray:
    """The probability of label 1 for each text of a column."""
    out = []
    data, at = utf8(column)
    start = 0
    while start < len(column):
        # As many texts as fit a group; a longer text is read in groups of its own.
        end = max(start + 1, int(np.searchsorted(at, at[start] + GROUP_CHUNKS * CHUNK // 2, "right")) - 1)
        part = at[start:end + 1]
        if part[-1] - part[0] > GROUP_CHUNKS * CHUNK:
            step, high, total, n = GROUP_CHUNKS * (CHUNK - WIDTH + STRIDE), np.zeros(HIDDEN), np.zeros(HIDDEN), 0
            for a in range(part[0], part[-1], step):
                pieces, _ = chunks(data, np.array([a, min(a + step + WIDTH - STRIDE, part[-1])]))
                hidden = network.features(pieces)
                high, total, n = np.maximum(high, hidden.max(axis=0)), total + hidden.sum(axis=0), n + len(hidden)
            out.append(network.probability(high[None], total[None] / n))
        else:
            pieces, first = chunks(data, part)
            hidden = network.features(pieces)
            out.append(network.probability(np.maximum.reduceat(hidden, first[:-1]),
                                           np.add.reduceat(hidden, first[:-1]) / np.diff(first)[:, None]))
        start = end
    return np.concatenate(out) if out else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, trainable: Column) -> ByteNetwork:
    """Train on at most SAMPLE_DOCUMENTS documents of each label, of those whose doc_id is trainable.

    Rows with a null doc_id, quality or text are not used.
    """
    marked = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
              .where(trainable & F.col("quality").isin(0, 1)).dropDuplicates(["doc_id"]))
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    total = sum(counts.values())
    chosen = None
    for value, n in sorted(counts.items()):
        # About as many as wanted by a hash of the id; the limit only trims the last few.
        part = marked.where((F.col("quality") == value) & (
            F.pmod(F.xxhash64("doc_id", F.lit(value)), F.lit(1 << 20)) < int(1.1 * SAMPLE_DOCUMENTS / n * (1 << 20)) + 1))
        part = part.orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return train([], np.zeros(0), 0.5)
    rows = (docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS).join(chosen, "doc_id")
            .select("doc_id", "text", "quality").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))
    return train(rows["text"].to_pylist(), rows["quality"].to_numpy().astype(np.float64), counts.get(1, 0) / total)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add score, the probability that a document is of good quality, to doc_id and the other columns of docs.

    Reads text; null counts as empty. Columns named score or predicted are replaced.
    """
    docs = docs.drop("score", "predicted")
    network.moments = {}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score_texts(network, batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())],
                                             [*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document of the documents table in `folder`.

    A third of the ids, by checksum, is held out of training. Returns doc_id,
    held_out, score (0 to 1) and predicted (1 if the score is at least 0.5).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return (score_quality(docs.select("doc_id", "text"), network)
            .select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
