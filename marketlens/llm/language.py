"""Language identification by compression.

Each language has a raw-content zstandard dictionary made of sample texts. A
text is compressed whole, in pieces, once with every dictionary; the language
whose dictionary makes it smallest wins. A narrow margin between the best two
languages rejects the guess.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bytes of sample text in a language's dictionary, and of each compressed piece.
DICTIONARY_BYTES, PIECE_BYTES = 48 << 10, 4 << 10
#: Documents sampled per language, and the characters taken from each of them.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 400, 2000
#: The saving over the second best language, in parts of the size, below which a guess is rejected.
MARGIN = 0.02
LEVEL = 6
_LETTER = regex.compile(r"\p{L}")
_NOT_WORDS = re.compile(r"[^\w\s]+|[\d_]+|\s{2,}")


def letters_of(text: str) -> bytes:
    """The lower-case words of a text; digits and punctuation tell nothing about its language."""
    return f" {_NOT_WORDS.sub(' ', text.lower())} ".encode("utf-8", "replace")


def dictionaries(docs: DataFrame, trainable: Column) -> dict[str, bytes]:
    """Sample text of every language, from documents whose doc_id is trainable.

    Rows with a null doc_id, text or lang are not used. The sample of a
    language is bounded by SAMPLE_DOCUMENTS and DICTIONARY_BYTES; it is the
    same on every run. The commonest language comes first.
    """
    known = docs.where(trainable & F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    wanted = None
    for lang, n in sorted(counts.items()):
        part = (F.col("lang") == lang) & (turn < min(1 << 30, int(SAMPLE_DOCUMENTS / n * (1 << 30)) + 1))
        wanted = part if wanted is None else wanted | part
    # An excerpt from the middle of each sampled text: openings are often boilerplate.
    start = F.greatest(F.lit(1), (F.length("text") - SAMPLE_CHARS) / 2).cast("int")
    rows = (known.where(wanted).select("lang", turn.alias("turn"), F.substring("text", start, F.lit(SAMPLE_CHARS))
                                       .alias("text")).orderBy("lang", "turn").toArrow())
    out = {lang: bytearray() for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
        if len(out[lang]) < DICTIONARY_BYTES:
            out[lang] += letters_of(text)
    return {lang: bytes(text[:DICTIONARY_BYTES]) for lang, text in out.items() if len(text) >= 8}


class CompressionClassifier:
    """Names the language whose dictionary compresses a text best; of equals, the first."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = list(samples)
        self.compressors = []
        for lang in self.languages:
            made = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            made.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=made, write_checksum=False, write_content_size=False, write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, the margin as a score from 0 to 1, and whether the guess is rejected as too close."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        data = letters_of(text)
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in self.compressors], np.float64)
        if len(sizes) == 1:
            return self.languages[0], 1.0, False
        best = int(sizes.argmin())
        second = np.partition(sizes, 1)[1]
        margin = 1 - sizes[best] / second
        return self.languages[best], float(min(1.0, 0.5 + 2 * margin)), bool(margin < MARGIN)


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score and rejected.

    Reads doc_id and text; other columns are ignored. lang_pred is "und" if
    the text is null or has no letter. A rejected guess keeps its most likely
    language in lang_pred and has a score near 0.5.
    """
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = CompressionClassifier(samples)
        for batch in batches:
            found = [model.classify(t.as_py()) for t in batch.column("text")]
            columns = [list(c) for c in zip(*found)] or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(columns[0], pa.string()),
                 pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        classify, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the documents table in `folder`.

    A quarter of the ids, by checksum, is held out of the dictionaries.
    Returns doc_id, held_out, lang_pred, score and rejected.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return (identify_languages(docs, dictionaries(docs, ~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))
