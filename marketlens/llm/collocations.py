"""Phrases whose words occur together more often than their parts suggest.

Phrases grow by one word at a time. A frequent phrase starts with a frequent
shorter one and ends with a frequent word, so each step counts pairs of
these. The commonest of either side are ranked, and the square of their ranks
is cut into tiles: a well-filled tile is counted by direct addressing, one
counter a cell; the rest are sorted and counted as coordinates. The frequent
pairs are then ranked anew as the left side of the next step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.words import pair_hash, word_counts, word_hash

MAX_WORDS = 5
#: Occurrences that a phrase needs, and phrases reported per language.
MIN_COUNT, TOP = 100, 2000
#: A phrase goes if a longer one holds it in this many of 100 of its occurrences.
CONTAINED_PERCENT = 100
#: Ranked words and phrases of each length, the side of a tile, and the pairs for each of its cells that make it dense.
RANKED, SIDE, FILLED = 8192, 1024, 0.25
#: Words whose pairs are counted together, and hashes of words that a worker keeps.
GROUP_WORDS, KEPT_WORDS = 1 << 20, 200_000
#: Bits that tell frequent words and phrases from most others.
SIEVE_BITS = 1 << 25
_PIECE_BITS = 1 << 15
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)
_BREAK = b"."


def _tokens(text: str | None) -> list[bytes]:
    """The words of a text, and a mark wherever a piece ends."""
    return (text or "").encode("utf-8", "replace").lower().translate(_MARKS).replace(_BREAK, b" . ").split()


def _words(text: str | None) -> list[bytes]:
    return [w for w in _tokens(text) if w != _BREAK]


class Sieve(NamedTuple):
    """Which hashes are frequent: every frequent one passes, and few others."""

    bits: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & (SIEVE_BITS - 1)
        return (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


class Ranks(NamedTuple):
    """The commonest hashes: sorted, the rank of each, and in rank order."""

    known: np.ndarray
    rank: np.ndarray
    hashes: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Ranks from 0; -1 for a hash that has none."""
        if not len(self.known):
            return np.full(len(hashes), -1, np.int32)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.rank[at], np.int32(-1))


def sieve(frequent: DataFrame) -> Sieve:
    """The sieve of all hashes in `frequent`; it has SIEVE_BITS bits, however many there are."""
    slot = F.col("hash").bitwiseAND(SIEVE_BITS - 1)
    pieces = (frequent.groupBy((slot / _PIECE_BITS).cast("int").alias("piece"))
              .agg(F.bitmap_construct_agg(slot % _PIECE_BITS).alias("bits")).toArrow())
    bits = np.zeros((SIEVE_BITS // _PIECE_BITS, _PIECE_BITS // 8), np.uint8)
    for piece, marked in zip(pieces["piece"].to_pylist(), pieces["bits"].to_pylist()):
        bits[piece] = np.frombuffer(marked, np.uint8)
    return Sieve(bits.ravel())


def ranks(frequent: DataFrame) -> Ranks:
    """The RANKED commonest hashes of (hash, n)."""
    top = frequent.select("hash", "n").orderBy(F.desc("n"), "hash").limit(RANKED).toArrow()
    hashes = top["hash"].to_numpy()
    order = np.argsort(hashes)
    return Ranks(hashes[order], order.astype(np.int32), hashes)


def with_codes(frequent: DataFrame, top: Ranks) -> DataFrame:
    """Add code: the rank of a common word or phrase, else its hash. Short numbers make small shuffles of pairs."""
    ranked = frequent.sparkSession.createDataFrame(pa.table({"hash": top.hashes, "code": np.arange(len(top.hashes))}))
    return frequent.join(ranked, "hash", "left").withColumn("code", F.coalesce("code", "hash"))


def count_pairs(left: np.ndarray, right: np.ndarray, lefts: Ranks, rights: Ranks) -> list[np.ndarray]:
    """The distinct pairs and how often each occurs: left, right, n. A side is its rank if it has one, else its hash."""
    row, column = lefts.of(left), rights.of(right)
    tiles = -(-RANKED // SIDE)
    tile = np.where((row >= 0) & (column >= 0), row // SIDE * tiles + column // SIDE, -1).astype(np.int16)
    sizes = np.bincount(tile + 1, minlength=tiles * tiles + 1)[1:]
    out = []
    dense = sizes >= FILLED * SIDE * SIDE
    in_dense = np.append(dense, False)[tile]
    rest = ~in_dense
    cells, of_tile = (row % SIDE * SIDE + column % SIDE)[in_dense], tile[in_dense]
    for t in np.flatnonzero(dense):
        counts = np.bincount(cells[of_tile == t], minlength=SIDE * SIDE)
        used = np.flatnonzero(counts)
        out.append((t // tiles * SIDE + used // SIDE, t % tiles * SIDE + used % SIDE, counts[used]))
    left, right = (np.where(rank >= 0, rank, side)[rest] for side, rank in ((left, row), (right, column)))
    _, first, counts = np.unique(pair_hash(left, right), return_index=True, return_counts=True)
    out.append((left[first], right[first], counts))
    return [np.concatenate(column) for column in zip(*out)]


def _coded(docs: DataFrame, frequent_words: Sieve) -> DataFrame:
    """Each text of (grp, text) as the hashes of its frequent words; 0 stands where a piece ends or another word is."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = {}
        for batch in batches:
            parts = []
            for grp, text in zip(batch.column("grp").to_pylist(), batch.column("text")):
                if sum(map(len, hashes.values())) > KEPT_WORDS:
                    hashes.clear()
                if grp not in hashes:
                    hashes[grp] = word_hash(grp)
                    hashes[grp][_BREAK] = 0
                known = hashes[grp]
                tokens = _tokens(text.as_py())
                found = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
                found[~frequent_words.passes(found)] = 0
                parts.append(found[(found != 0) | (np.append(found[1:], 0) != 0)])
            ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            codes = np.concatenate(parts) if parts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, codes)], ["codes"])

    return docs.select("grp", "text").mapInArrow(code, "codes array<long>")


def _pairs(codes: DataFrame, sieves: list[Sieve], lefts: Ranks, rights: Ranks) -> DataFrame:
    """All phrases one word longer than the last sieve's, as the codes left (shorter phrase) and right (last word), and n.

    `sieves` holds one for each length from 2 on that is already counted.
    """
    def grown(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        phrases = words
        for size, known in enumerate([*sieves, None], start=1):
            last = words[size:]
            if not len(last):
                return words[:0], words[:0]
            # Both the phrase without its last word and that without its first must be frequent.
            whole = np.flatnonzero((phrases[:-1] != 0) & (phrases[1:] != 0) & (last != 0))
            if known is None:
                return phrases[whole], last[whole]
            longer = pair_hash(phrases[whole], last[whole])
            passed = known.passes(longer)
            phrases = np.zeros(len(last), np.int64)
            phrases[whole[passed]] = longer[passed]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.zeros(0, np.int64)
        overlap = len(sieves) + 1

        def counted(words: np.ndarray) -> pa.RecordBatch:
            columns = count_pairs(*grown(words), lefts, rights)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["left", "right", "n"])

        for batch in batches:
            column = batch.column("codes")
            ends = column.offsets.to_numpy()[1:] - column.offsets[0].as_py()
            waiting = np.concatenate([waiting, np.insert(column.flatten().to_numpy(), ends, 0)])
            # Phrases that start in a group may end in the next one.
            while len(waiting) >= GROUP_WORDS + overlap:
                yield counted(waiting[:GROUP_WORDS + overlap])
                waiting = waiting[GROUP_WORDS:]
        yield counted(waiting)

    found = codes.mapInArrow(count, "left long, right long, n long")
    return found.groupBy("left", "right").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of (grp, text) that occur often enough, and the number of words of each grp.

    The phrases have grp, phrase (words joined by a blank), size (words) and n.
    """
    words = stored(word_counts(texts, _words), "words")
    totals = words.groupBy("grp").agg(F.sum("n").alias("total"))
    common = words.where(F.col("n") >= min_count).select(
        F.xxhash64("grp", "word").alias("hash"), "grp", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    codes = stored(_coded(texts, sieve(common)), "codes")
    rights = ranks(common)
    levels, sieves, lefts = [stored(common, "phrases")], [], rights
    last_word = with_codes(levels[0], rights).select(
        F.col("code").alias("right"), F.col("hash").alias("word_hash"), F.col("phrase").alias("word"))
    for size in range(2, MAX_WORDS + 1):
        shorter = with_codes(levels[-1], lefts).select(
            F.col("code").alias("left"), F.col("hash").alias("start_hash"), "grp", F.col("phrase").alias("start"))
        pairs = _pairs(codes, sieves, lefts, rights).where(F.col("n") >= min_count)
        level = stored(pairs.join(shorter, "left").join(last_word, "right").select(
            F.xxhash64("start_hash", "word_hash").alias("hash"), "grp", F.concat_ws(" ", "start", "word").alias("phrase"),
            F.lit(size).alias("size"), "n"), "phrases")
        levels.append(level)
        lefts = ranks(level)
        if not len(lefts.known):
            break
        sieves.append(sieve(level))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases.drop("hash"), totals


def _big(column) -> F.Column:
    return F.col(column).cast("decimal(38,0)")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The strongest phrases of 2 to MAX_WORDS words in each language.

    Reads lang and text; other columns are ignored, a null lang is "und" and
    a null or empty text has no words. Texts are cut at .,;:!? and line
    breaks, then at blanks and tabs; A-Z count as lower case. Rows that repeat
    count each time.

    A phrase needs min_count occurrences. Cutting it in two parts with l and
    r occurrences scores floor(1000 * a * n / (l * r)), a being its own and n
    all words of its language; its lowest cut counts, of equals the first. A
    phrase that stands inside a longer one every time it occurs is dropped.

    Returns lang, rank (from 1, by score, then a, then phrase), phrase, a, l,
    r, n and score, at most `top` rows a language. Counts are exact but for
    two phrases that share a 64-bit hash.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("grp"), "text")
    phrases, totals = frequent_phrases(texts, min_count)
    part = phrases.select("grp", "phrase", "n")
    longer = phrases.where("size > 2")
    inside = (longer.select("grp", F.col("n").alias("outer"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
        .groupBy("grp", "phrase").agg(F.max("outer").alias("outer")))
    kept = (phrases.where("size > 1").join(inside, ["grp", "phrase"], "left")
            .where(F.col("outer").isNull() | (100 * F.col("outer") < CONTAINED_PERCENT * F.col("n"))))
    cuts = (kept.select("grp", "phrase", F.col("n").alias("a"), "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
            .join(part.select("grp", F.col("phrase").alias("first"), F.col("n").alias("l")), ["grp", "first"])
            .join(part.select("grp", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["grp", "rest"])
            .join(totals, "grp"))
    score = F.call_function("div", _big("a") * 1000 * _big("total"), _big("l") * _big("r"))
    lowest = (cuts.select("grp", "phrase", "a", "total", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
              .groupBy("grp", "phrase", "a", "total").agg(F.min("cut").alias("cut")))
    best = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select(F.col("grp").alias("lang"), "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents table of `folder`."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
