"""License notices in texts: exact phrases and fuzzy short-notice search.

A notice that differs from its wording by at most k single-character edits
still holds one of its k + 1 parts unchanged. Those parts are searched for
as plain bytes; only around their places does the regex library look for the
whole notice with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: Phrases whose words must stand together exactly, and their labels.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Short notices that may hold errors: label, wording, and the words in it that tell the license, which may not.
NOTICES = [
    ("mit", "released under the mit license", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache"),
    ("gpl", "licensed under the gnu general public license", "gnu general public"),
    ("lgpl", "gnu lesser general public license", "lesser"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "binary"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla"),
    ("mpl", "released under the mpl license", "mpl"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd 4"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by", "licensed under a creative commons attribution 4 0", "attribution 4"),
    ("proprietary", "all rights reserved", "rights"),
]
#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 12
# Upper case to lower case; every other ASCII character that is no letter or digit becomes a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


class Notice:
    """A notice with its exact parts and its pattern with bounded errors, none of them in its telling words."""

    def __init__(self, label: str, wording: str, telling: str):
        self.label, self.text, self.telling = label, wording.encode(), f" {telling} ".encode()
        self.errors = max(1, len(wording) // CHARS_PER_ERROR)
        cuts = [len(wording) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?e)(?:%b){e<=%d}" % (regex.escape(self.text, literal_spaces=True), self.errors))

    def places(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and number of errors of each place, left to right, none overlapping."""
        if self.telling not in text:
            return
        windows = []
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                windows.append((max(0, at - offset - self.errors), at - offset + len(self.text) + self.errors))
                at = text.find(seed, at + 1)
        windows.sort()
        done = i = 0
        while i < len(windows):
            start, end = windows[i]
            while i < len(windows) and windows[i][0] <= end:
                end = max(end, windows[i][1])
                i += 1
            start = max(start, done)
            while found := self.pattern.search(text, start, end):
                if self.telling in text[max(0, found.start() - 1):found.end() + 1]:
                    yield found.start(), found.end(), sum(found.fuzzy_counts)
                start = done = max(found.end(), start + 1)


@cache
def _notices() -> list[Notice]:
    return [Notice(*x) for x in NOTICES]


def _word_at(text: bytes, places: list[int]) -> list[int]:
    """The number of the word that each place, in ascending order, lies in."""
    out, word, last = [], -1, 0
    for at in places:
        word += text.count(b" ", last, at + 1)
        last = at + 1
        out.append(max(0, word))
    return out


def scan(text: str | None) -> dict:
    """The exact phrases and the fuzzy notices of one text."""
    words = (text or "").encode("utf-8", "replace").translate(_PLAIN).split()
    plain = b" " + b" ".join(words) + b" "
    starts, labels = [], set()
    for label, phrase in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = plain.find(wanted)
        while at >= 0:
            starts.append(at)
            labels.add(label)
            at = plain.find(wanted, at + 1)
    found, score = [], float(bool(starts))
    for notice in _notices():
        for start, end, errors in notice.places(plain):
            found.append((start + (plain[start:start + 1] == b" "), end, notice.label, errors))
            score = max(score, 1 - errors / len(notice.text))
    found.sort()
    first = _word_at(plain, [f[0] for f in found])
    starts = _word_at(plain, sorted(starts))
    return {"n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(sorted(labels)),
            "labels": ",".join(sorted(labels | {f[2] for f in found})), "score": score,
            "notices": [{"label": label, "first_word": word, "errors": errors,
                         "text": plain[a:b].decode("utf-8", "replace").strip()}
                        for word, (a, b, label, errors) in zip(first, found)]}


_FIELDS = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("errors", pa.int64()),
                                    ("text", pa.string())])))])


def license_notices(docs: DataFrame) -> DataFrame:
    """The license phrases and notices of every text, read whole.

    Reads doc_id and text; other columns are ignored and a null text is
    empty. Returns a row per input row: doc_id, n_words, n_base (places of
    exact phrases), first_word and last_word (where the first and the last of
    them start, in words from 0, else null), base_labels (labels of exact
    phrases), labels (those and the labels of fuzzy notices), score (1 for an
    exact wording, less with errors, 0 without any) and notices (label, first
    word, errors and matched text of each fuzzy notice).
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc_id": i.as_py(), **scan(t.as_py())} for i, t in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, "
              "notices array<struct<label: string, first_word: long, errors: long, text: string>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of the documents table in `folder`."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
