"""Counts of the words of texts, and the words' hashes as Spark computes them."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task hands on its counts after so many bytes of text, which bounds the words it holds.
FLUSH_BYTES = 24 << 20
_SEED = 42


def split_words(text: str | None) -> list[bytes]:
    """The runs of characters other than ASCII white space, A-Z in lower case; null has none."""
    return (text or "").encode("utf-8", "replace").lower().split()


def as_text(words: list[bytes]) -> pa.Array:
    return pa.array(words, pa.binary()).cast(pa.string())


def word_counts(docs: DataFrame, split=split_words) -> DataFrame:
    """How often each word occurs in each group of (grp, text): grp, word and n.

    `split` turns a text into its words. Tasks count the words of many texts
    before anything is shuffled, so a very common word is a few rows.
    """
    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for grp, words in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([grp] * len(words), pa.string()), as_text(list(words)),
                 pa.array(list(words.values()), pa.int64())], ["grp", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, read = defaultdict(Counter), 0
        for batch in batches:
            for grp, text in zip(batch.column("grp"), batch.column("text")):
                text = text.as_py()
                counts[grp.as_py()].update(split(text))
                read += len(text or "")
                if read >= FLUSH_BYTES:
                    yield from rows(counts)
                    counts, read = defaultdict(Counter), 0
        yield from rows(counts)

    found = docs.select("grp", "text").mapInArrow(count, "grp string, word string, n long")
    return found.groupBy("grp", "word").agg(F.sum("n").alias("n"))


def word_hash(grp: str) -> "Hashes":
    """The hashes of a group's words: what xxhash64(grp, word) gives in Spark, as signed numbers."""
    return Hashes(xxhash.xxh64_intdigest(grp.encode(), _SEED))


class Hashes(dict):
    """Word to hash, worked out when first asked for."""

    def __init__(self, seed: int):
        super().__init__()
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word, self.seed)
        self[word] = value = value - (1 << 64) if value >> 63 else value
        return value


_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turned(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What xxhash64(left, right) gives in Spark for two long columns."""
    out = np.uint64(_SEED)
    with np.errstate(over="ignore"):
        for value in (left, right):
            x = (out + _P5 + np.uint64(8)) ^ (_turned(value.astype(np.int64).view(np.uint64) * _P2, 31) * _P1)
            x = _turned(x, 27) * _P1 + _P4
            x = (x ^ (x >> np.uint64(33))) * _P2
            x = (x ^ (x >> np.uint64(29))) * _P3
            out = x ^ (x >> np.uint64(32))
    return out.view(np.int64)
