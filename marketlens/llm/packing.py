"""Packing tokenized documents into sequences without padding or mixing.

Each document's tokens are cut into pieces whose lengths are powers of two:
as many pieces of the full length as fit, then one piece for each binary
digit of what is left. A piece is a sequence of its own, so no sequence
crosses documents and none is padded. Pieces of one length are stored
together, so that training can draw each batch from one length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: A task hands on its pieces after so many tokens.
GROUP_TOKENS = 1 << 20
#: How byte-level BPE tokenizers cut a text before merging bytes.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that stand for themselves in a tokenizer file; the others are written as the characters from 256 on, in order.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def _byte_of() -> dict[str, int]:
    hidden = [b for b in range(256) if b not in _VISIBLE]
    return {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """The function from a text to its token ids that a tokenizer file describes.

    Plain byte-level BPE, whose merges stand in the order of their tokens'
    ids, is encoded by tiktoken, which is several times as fast and gives the
    same ids; any other tokenizer by its own library.
    """
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    model, cut = made["model"], made["pre_tokenizer"] or {}
    vocabulary = model.get("vocab", {})
    if (model["type"] == "BPE" and not made["normalizer"] and not model.get("ignore_merges")
            and (cut.get("type"), cut.get("use_regex"), cut.get("add_prefix_space")) == ("ByteLevel", True, False)):
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if merged == sorted(merged):
            byte_of = _byte_of()
            encoding = tiktoken.Encoding(
                os.path.basename(path), pat_str=_SPLIT, mergeable_ranks={bytes(byte_of[c] for c in t): i for t, i in vocabulary.items()},
                special_tokens={t["content"]: t["id"] for t in made["added_tokens"]})
            return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def binary_lengths(total: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two, largest first, that sum to total; none above longest."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_tokens: bool = True) -> DataFrame:
    """Cut each document into single-document sequences of power-of-two lengths up to 2048 tokens.

    Reads doc_id and text; other columns are ignored. A document's tokens are
    those of the tokenizer file (default: byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names, on every executor) and a closing end token, so a null
    or empty text gives one piece with that token. Rows that repeat a doc_id
    are packed each on their own; a null doc_id stays null.

    Returns a row per piece: doc_id, start (tokens of the document before
    it), length, ids_crc32 (checksum of its ids as little-endian 32-bit
    numbers), doc_tokens, tokens (array of int, unless with_tokens is false),
    sequence_id (unique; the same on a rerun over the same files) and offset,
    its place in the sequence, always 0. Sequences of equal length stand
    together, for batches of one length.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(path)
        for batch in batches:
            rows, pieces, waiting = [], [], 0
            for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").cast(pa.int64()).to_pylist(), batch.column("text")), 1):
                tokens = np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT))
                start = 0
                for length in binary_lengths(len(tokens)):
                    piece = tokens[start:start + length]
                    rows.append((doc_id, start, length, zlib.crc32(piece.tobytes()), len(tokens)))
                    if with_tokens:
                        pieces.append(piece)
                    start += length
                waiting += len(tokens)
                if waiting >= GROUP_TOKENS or i == batch.num_rows:
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                    if with_tokens:
                        ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
                        columns.append(pa.ListArray.from_arrays(ends, np.concatenate(pieces).view(np.int32)))
                    yield pa.RecordBatch.from_arrays(columns, names)
                    rows, pieces, waiting = [], [], 0

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["tokens"] * with_tokens
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", tokens array<int>" * with_tokens
    pieces = (docs.select("doc_id", "text").mapInArrow(cut, schema)
              .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    # A length with many pieces is spread over several tasks, rare lengths share one.
    return pieces.hint("rebalance", F.col("length")).sortWithinPartitions("length", "sequence_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document in the documents table of `folder` lies, without the tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), with_tokens=False)
