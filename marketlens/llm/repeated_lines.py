"""Removal of lines that repeat an earlier line exactly or with a few edits.

Segment-partition edit join in DataFrame functions only: a line is cut into
one segment more than the allowed edits, so a near copy holds at least one of
them unchanged, shifted by a bounded distance. Each line is filed under the
hashes of its own segments and looks up the substrings where such a segment
of a line of its length or slightly less could stand. Only lines that meet
under a hash are compared, by edit distance in a narrow band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

#: Edits (inserted, deleted or changed characters) between copies of a line.
MAX_EDITS = 2
#: Shorter lines may only repeat exactly: a few edits make another line of them.
MIN_CHARS = 20
#: A shorter line is taken as boilerplate, not as a short sentence or heading, from this many places on.
SHORT_PLACES = 10


def _lines(docs: DataFrame, shortest: int = MIN_CHARS) -> DataFrame:
    """The lines of every text, trimmed, with their place: (doc, text_hash, line_no)."""
    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                        F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .withColumn("line", F.btrim("line")).where(F.length("line") >= shortest)
            .withColumn("line_id", F.xxhash64("line")))


def _keys(line: Column) -> Column:
    """The hashes a line is filed under (own) and looks up."""
    keys = []
    parts = MAX_EDITS + 1
    for shorter in range(MAX_EDITS + 1):
        size = F.length(line) - shorter
        for part in range(parts):
            start, end = F.floor(size * part / parts), F.floor(size * (part + 1) / parts)
            # The edits before the segment bound its shift from the left, those after it from the right.
            low = max(-part, shorter - (parts - 1 - part))
            high = min(part, shorter + (parts - 1 - part))
            for shift in range(low, high + 1):
                text = F.substring(line, (start + 1 + shift).cast("int"), (end - start).cast("int"))
                keys.append(F.struct(F.xxhash64(size, F.lit(part), text).alias("key"),
                                     F.lit(not shorter and not shift).alias("own")))
    return F.array(*keys)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The places (doc, text_hash, line_no) of all lines that repeat an earlier line, with near (not an exact copy)."""
    every = _lines(docs, 1)
    places = every.select("doc", "text_hash", "line_no", "line_id")
    needed = F.when(F.length("line") < MIN_CHARS, SHORT_PLACES).otherwise(2)
    firsts = stored(every.groupBy("line_id").agg(F.min(F.struct("doc", "text_hash", "line_no")).alias("first"),
                                                 (F.count("*") >= F.max(needed)).alias("repeats")), "lines")
    entries = _lines(docs).select("line_id", F.explode(_keys(F.col("line"))).alias("e")).select("line_id", "e.*")
    mark = F.shiftright("line_id", 32).cast("int")  # half an id tells two lines apart well enough
    shared = stored(entries.groupBy("key").agg(F.min(mark).alias("a"), F.max(mark).alias("b"), F.max("own").alias("filed"))
                    .where("a <> b and filed").select("key"), "shared_keys")
    # Sort-merge joins at every size: these tables grow with the input, and a small run shows what a large one needs.
    shared = shared.hint("merge")
    meeting = entries.join(shared, "key", "left_semi").select("line_id").distinct()
    at = stored(firsts.join(meeting, "line_id").select("line_id", "first.*"), "meeting_lines").hint("merge")
    texts = _lines(docs).drop("line_id").join(at, ["doc", "text_hash", "line_no"]).dropDuplicates(["line_id"])
    members = stored(texts.select("line_id", F.struct("doc", "text_hash", "line_no").alias("first"), "line",
                                  F.explode(_keys(F.col("line"))).alias("e"))
                     .select("line_id", "first", "line", "e.*").join(shared, "key", "left_semi"), "members")
    later, earlier = members.alias("later"), members.alias("earlier")
    near = (later.join(earlier, (F.col("later.key") == F.col("earlier.key"))
                       & (F.col("earlier.first") < F.col("later.first")) & (F.col("earlier.own") | F.col("later.own"))
                       & (F.levenshtein(F.col("later.line"), F.col("earlier.line"), MAX_EDITS) >= 0), "left_semi")
            .select("line_id").distinct().withColumn("near", F.lit(True)))
    judged = (firsts.join(near, "line_id", "left").where("repeats or near")
              .select("line_id", F.coalesce("near", F.lit(False)).alias("near"), "first"))
    return (places.join(judged, "line_id")
            .where(F.col("near") | (F.struct("doc", "text_hash", "line_no") != F.col("first")))
            .select("doc", "text_hash", "line_no", "near"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from every text the lines that repeat an earlier one, and count them.

    Reads doc_id and text; other columns are carried along. Lines are compared
    without blanks at their ends; empty ones stay. Of equal lines the first
    by doc_id and line number stays; a line within MAX_EDITS edits of an
    earlier line goes too. Lines under MIN_CHARS characters go only as exact
    copies, of a line that stands in SHORT_PLACES places or more. Adds n_lines, n_repeated and
    n_near (repeated, but not exactly), replacing columns of these names. Rows
    with equal doc_id and text count as one document and keep the same lines;
    null texts stay null. Documents with a null doc_id come last in the order.
    """
    kept = docs.drop("n_lines", "n_repeated", "n_near")
    gone = (repeated_lines(docs).groupBy("doc", "text_hash")
            .agg(F.collect_set("line_no").alias("gone"), F.count_if("near").alias("near"))
            .withColumnsRenamed({"doc": "_doc", "text_hash": "_text_hash", "gone": "_gone", "near": "_near"}))
    joined = kept.join(gone, (F.coalesce(kept["doc_id"].cast("long"), F.lit((1 << 63) - 1)) == F.col("_doc"))
                       & (F.xxhash64(kept["text"]) == F.col("_text_hash")), "left")
    lines = F.split(kept["text"], "\n")
    rest = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("_gone", i)), "\n")
    return joined.select(
        *[F.when(F.col("_gone").isNull(), kept["text"]).otherwise(rest).alias("text") if c == "text" else kept[c]
          for c in kept.columns],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("_near", F.lit(0)).cast("long").alias("n_near"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the documents table in `folder` without the lines that repeat an earlier one."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
