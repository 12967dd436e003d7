"""Probabilities of texts under a hidden Markov language model.

Hidden states choose each word. Baum-Welch passes over all training texts
count, in every partition, how often each state is expected to follow another
and to write each word; the sums give the next model. A text's probability is
exact: the forward recursion sums over all paths of states.

The model tells the commonest words apart. All others are one class, within
which a word has its own probability from the counts of the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.words import as_text, split_words, word_counts

STATES = 16
#: Words with probabilities of their own in every state, and the longest of them in characters.
OWN_WORDS, OWN_CHARS = 16384, 100
#: The first states come from this many passes over at most so many texts and words; then come passes over all texts.
SAMPLE_PASSES, SAMPLE_TEXTS, SAMPLE_WORDS, PASSES = 12, 2000, 300_000, 2
#: Texts are trained on in segments of so many words, a number of them at once.
SEGMENT, SEGMENTS = 128, 512
#: Texts are scored in pieces of so many words; each piece has a row, or one for each state it may start in.
PIECE, ROWS = 1024, 4096
#: Steps between two scalings of the forward recursion.
SCALED_EVERY = 8
#: Words that each state is taken to have written before any are counted, spread like all words.
PRIOR = 10.0
#: Ids of the end of a text and of all words without an id of their own.
END, OTHER = 0, 1


class Model(NamedTuple):
    """Probabilities of the first state, of the next state, and of each id (rows) in each state."""

    start: np.ndarray
    move: np.ndarray
    write: np.ndarray


def estimate(counts: np.ndarray, everyday: np.ndarray) -> Model:
    """The model for expected counts: a row per id, then one per state for its successors, then the first states."""
    k = counts.shape[1]
    write = counts[:-k - 1] + PRIOR * everyday[:, None]
    move, start = counts[-k - 1:-1] + 0.1, counts[-1] + 0.1
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), write / write.sum(axis=0))


def _segments(ids: np.ndarray, at: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's pieces of at most `longest` ids start, their sizes, and their number in the text."""
    sizes = np.diff(at)
    pieces = -(-sizes // longest)
    text = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = at[text] + nth * longest
    return start, np.minimum(longest, at[text + 1] - start), nth


def expected_counts(model: Model, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of texts, laid end to end, as `estimate` takes them."""
    k, words = len(model.start), len(model.write)
    total = np.zeros((words + k + 1, k))
    start, size, _ = _segments(ids, at, SEGMENT)
    order = np.argsort(-size, kind="stable")
    for first in range(0, len(order), SEGMENTS):
        some = order[first:first + SEGMENTS]
        begin, length = start[some], size[some]
        live = [int((length > t).sum()) for t in range(length[0])]
        tokens = [ids[begin[:n] + t] for t, n in enumerate(live)]
        written = [model.write[token] for token in tokens]
        ahead, scale = [], []
        for t, n in enumerate(live):
            x = written[t] * (ahead[-1][:n] @ model.move if t else model.start)
            scale.append(x.sum(axis=1, keepdims=True))
            ahead.append(x / scale[-1])
        behind = np.ones((len(some), k))
        moves = np.zeros((k, k))
        for t in range(len(live) - 1, 0, -1):
            n = live[t]
            after = written[t] * behind[:n] / scale[t]
            ahead[t] *= behind[:n]
            moves += ahead[t - 1][:n].T @ after
            behind[:n] = after @ model.move.T
        ahead[0] *= behind
        token, share = np.concatenate(tokens), np.concatenate(ahead)
        for state in range(k):
            total[:words, state] += np.bincount(token, weights=share[:, state], minlength=words)
        total[words:-1] += moves * model.move
        total[-1] += ahead[0].sum(axis=0)
    return total


def log_probabilities(model: Model, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The natural logarithm of each text's probability, by the forward recursion over the whole text."""
    k = len(model.start)
    start, size, nth = _segments(ids, at, PIECE)
    # A text's first piece has one row. A later one has a row for each state it may start in.
    rows = np.where(nth == 0, 1, k)
    piece = np.repeat(np.arange(len(start)), rows)
    row_of = np.cumsum(rows) - rows
    states = np.eye(k)[(np.arange(len(piece)) - row_of[piece]) % k]
    states[nth[piece] == 0] = model.start
    logs = np.zeros(len(piece))
    order = np.argsort(-size[piece], kind="stable")
    for first in range(0, len(order), ROWS):
        some = order[first:first + ROWS]
        begin, length = start[piece[some]], size[piece[some]]
        x, log = states[some], np.zeros(len(some))
        for t in range(length[0]):
            n = int(np.searchsorted(-length, -t))
            x[:n] = (x[:n] * model.write[ids[begin[:n] + t]]) @ model.move
            if t % SCALED_EVERY == SCALED_EVERY - 1 or t + 1 == length[0]:
                total = x.sum(axis=1)
                log += np.log(total)
                x /= total[:, None]
        log += np.log(x.sum(axis=1))
        states[some], logs[some] = x / x.sum(axis=1, keepdims=True), log
    firsts = np.flatnonzero(nth == 0)
    out = logs[row_of[firsts]]
    for text in np.flatnonzero(np.diff(np.append(firsts, len(nth))) > 1):
        x = states[row_of[firsts[text]]]
        for p in range(firsts[text] + 1, firsts[text + 1] if text + 1 < len(firsts) else len(nth)):
            part = slice(row_of[p], row_of[p] + k)
            most = logs[part].max()
            x = (x * np.exp(logs[part] - most)) @ states[part]
            out[text] += most + np.log(x.sum())
            x = x / x.sum()
    return out


class Vocabulary(NamedTuple):
    """Ids of the commonest words, how often each id occurs in training texts, and sums over these."""

    ids: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    distinct: int
    other_words: int


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The vocabulary of word counts (word, n) and a number of training texts. Only OWN_WORDS words reach the driver."""
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = (counts.where(F.length("word") <= OWN_CHARS).orderBy(F.desc("n"), "word").limit(OWN_WORDS).toArrow())
    own = top["n"].to_numpy()
    return Vocabulary({w.encode(): i + 2 for i, w in enumerate(top["word"].to_pylist())},
                      np.concatenate([[texts, words - own.sum()], own]).astype(np.int64),
                      words + texts, distinct + (texts > 0), distinct - len(own))


def _coded(texts: DataFrame, ids: dict[bytes, int]) -> DataFrame:
    """Each text as word ids and END, with the counts of its other words; all further columns are kept."""
    class Known(dict):
        def __missing__(self, word: bytes) -> int:
            return OTHER

    kept = [f for f in texts.schema if f.name != "text"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(ids)
        for batch in batches:
            found, others = [], []
            for text in batch.column("text"):
                words = split_words(text.as_py())
                found.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                others.append(Counter(words[i] for i in np.flatnonzero(found[-1] == OTHER)))
            ends = np.cumsum([0] + [len(f) + 1 for f in found]).astype(np.int32)
            tokens = np.zeros(ends[-1], np.int32)
            for f, a in zip(found, ends):
                tokens[a:a + len(f)] = f
            at = np.cumsum([0] + [len(o) for o in others]).astype(np.int32)
            words = pa.StructArray.from_arrays(
                [as_text([w for o in others for w in o]), pa.array([n for o in others for n in o.values()], pa.int64())], ["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.ListArray.from_arrays(ends, tokens), pa.ListArray.from_arrays(at, words)],
                [*(f.name for f in kept), "ids", "others"])

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in kept])
    return texts.mapInArrow(code, f"{schema}, ids array<int>, others array<struct<word: string, times: long>>")


def _laid_out(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    at = column.offsets.to_numpy()
    return column.flatten().to_numpy(), (at - at[0]).astype(np.int64)


def train(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """Baum-Welch over the ids of all texts, started from a bounded sample of them."""
    everyday = (vocabulary.counts + 1) / (vocabulary.counts + 1).sum()
    rng = np.random.default_rng(4)
    size = len(everyday) + STATES + 1
    model = estimate(np.vstack([1e4 * everyday[:, None] * rng.gamma(1.0, size=(len(everyday), STATES)),
                                np.ones((STATES, STATES)) + 20 * np.eye(STATES), np.ones((1, STATES))]), everyday)
    turn = F.pmod(F.xxhash64("row"), F.lit(1 << 30))
    part = min(1.0, 1.2 * SAMPLE_TEXTS / max(1, int(vocabulary.counts[END])))
    excerpt = F.slice("ids", 1, max(1, SAMPLE_WORDS // SAMPLE_TEXTS)).alias("ids")
    sample = texts.where(turn <= int(part * (1 << 30))).select(turn.alias("turn"), excerpt).orderBy("turn").limit(SAMPLE_TEXTS).toArrow()
    if not len(sample):
        return model
    ids, at = _laid_out(sample["ids"].combine_chunks())
    for _ in range(SAMPLE_PASSES):
        model = estimate(expected_counts(model, ids, at), everyday)

    columns = [f"s{i}" for i in range(STATES)]
    for _ in range(PASSES):
        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, STATES))
            for batch in batches:
                total += expected_counts(model, *_laid_out(batch.column("ids")))
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], ["id", *columns])

        found = (texts.select("ids").mapInArrow(count, "id long, " + ", ".join(f"{c} double" for c in columns))
                 .groupBy("id").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())
        total = np.zeros((size, STATES))
        total[found["id"].to_numpy()] = np.stack([found[c].to_numpy() for c in columns], axis=1)
        model = estimate(total, everyday)
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """The probability of every text, read whole, under a model of those that are not held out.

    Reads doc_id and text; other columns are ignored and a null or empty text
    has only its end. A-Z count as lower case; words are separated by ASCII
    white space. held_out is a condition on the rows; null counts as false.
    Rows that repeat count each time, in training too.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those
    that occur in training), train_tokens, base_score (log10 of the product of
    all tokens' add-one frequencies) and score (log10 of the model's
    probability of the text).
    """
    held = F.coalesce(held_out, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held.alias("held_out"), "text")
    training = docs.where("not held_out")
    counts = stored(word_counts(training.select(F.lit("").alias("grp"), "text")).select("word", "n"), "words")
    vocabulary = learn_vocabulary(counts, training.count())
    coded = stored(_coded(docs, vocabulary.ids), "coded_texts").withColumn("row", F.monotonically_increasing_id())
    model = train(coded.where("not held_out").select("row", "ids"), vocabulary)
    scale = vocabulary.tokens + vocabulary.distinct + 1
    frequency = np.log10((vocabulary.counts + 1) / scale)
    frequency[OTHER] = 0
    seen = vocabulary.counts > 0
    seen[OTHER] = False

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = _laid_out(batch.column("ids"))
            if not len(ids):
                continue
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(at)),
                 pa.array(np.add.reduceat(seen[ids].astype(np.int64), at[:-1])), pa.array(np.add.reduceat(frequency[ids], at[:-1])),
                 pa.array(log_probabilities(model, ids, at) / np.log(10))],
                ["row", "doc_id", "held_out", "n_tokens", "own_known", "own_base", "own_score"])

    scored = coded.select("row", "doc_id", "held_out", "ids").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, own_known long, own_base double, own_score double")
    n = F.coalesce("n", F.lit(0))
    within = int(vocabulary.counts[OTHER]) + vocabulary.other_words + 1
    others = (coded.select("row", F.explode("others").alias("o")).select("row", "o.*").join(counts, "word", "left").groupBy("row")
              .agg(F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known"),
                   F.sum(F.col("times") * F.log10((n + 1) / F.lit(scale))).alias("base"),
                   F.sum(F.col("times") * F.log10((n + 1) / F.lit(within))).alias("log")))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("own_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("own_base") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("own_score") + F.coalesce("log", F.lit(0.0))).alias("score"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document of the documents table in `folder`; a seventh of the ids is held out."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
