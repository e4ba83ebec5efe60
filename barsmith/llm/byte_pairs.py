"""Byte-level BPE: texts to token ids and back, by the ranks of a vocabulary file.

A long text is cut into overlapping windows, each pre-tokenised by itself. A
window that starts inside a pre-token soon falls into step with the one before
it; at the first boundary both have, the text is cut, but never after white
space, whose split depends on what follows it. The pieces between cuts are
encoded one by one, and their ids are those of the whole text. Decoding
concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from barsmith.llm.tables import read

#: How this family of vocabularies splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points in a window, and by how many it overlaps the next one.
WINDOW, OVERLAP = 1 << 16, 1 << 10
#: Rows whose ids are sent on together.
ROWS = 256


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's bytes: lines of a base64 token and its id."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def _boundaries(text: str, start: int, stop: int) -> Iterator[int]:
    """Where pre-tokens begin if pre-tokenising starts at ``start``. The end of
    the window can't falsify them, as each follows a match that ended before it."""
    return (m.start() for m in regex.finditer(SPLIT_PATTERN, text[start:stop]))


def pieces(text: str, window: int = WINDOW, overlap: int = OVERLAP) -> Iterator[str]:
    """Cut a text at pre-token boundaries into pieces of about ``window``."""
    start = 0
    while len(text) - start > window + overlap:
        middle, reach = start + window, overlap
        while True:
            stop = middle + reach
            ours = {start + b for b in _boundaries(text, start, stop) if start + b > middle}
            cut = next((middle + b for b in _boundaries(text, middle, stop) if middle + b in ours and not text[middle + b - 1].isspace()), None)
            if cut or stop >= len(text):
                break
            reach *= 4  # one pre-token fills the overlap
        if not cut:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def encode(docs: DataFrame, ranks: bytes, column: str = "text") -> DataFrame:
    """Add ``ids`` (array of int): the token ids of each whole text.

    Strings of special tokens are ordinary text. Null and empty texts have no
    ids. All columns of ``docs`` stay, but for an earlier one named ids.
    """
    docs = docs.drop("ids")
    place = docs.columns.index(column)

    def run(batches):
        tokenizer = encoding(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                ids = [[i for piece in pieces(text or "") for i in tokenizer.encode_ordinary(piece)] if text and len(text) > WINDOW else tokenizer.encode_ordinary(text or "") for text in rows.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.list_(pa.int32()))], [*rows.schema.names, "ids"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("ids", ArrayType(IntegerType()))]))


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded`` (binary): the bytes that the ids stand for; null ids are none."""
    tokens = tokens.drop("decoded")
    place = tokens.columns.index("ids")

    def run(batches):
        tokenizer = encoding(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                texts = [tokenizer.decode_bytes(ids or []) for ids in rows.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], [*rows.schema.names, "decoded"])

    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField("decoded", BinaryType())]))


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file's bytes (under 1 MB), sent to the tasks with their code. The
    folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, as digests that prove both exact."""
    ranks = read_ranks()
    tokens = decode(encode(read(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text"), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
