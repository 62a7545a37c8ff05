"""Byte-level BPE encoding and decoding of whole texts.

Encoded ids are kept as one binary value per text, little-endian unsigned 32-bit numbers: four
bytes a token, readable with ``numpy.frombuffer(ids, "<u4")`` and hashable inside Spark.

Null and empty texts have no tokens and decode to zero bytes.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.sources.tables import read_table

# How the rank files' vocabularies split a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 65_536

# No match of the split pattern runs from a visible character into a following space, so a text
# may be cut there without changing its tokens.
SAFE_CUT = re.compile(r"\S(?= )")


@functools.lru_cache(maxsize=2)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens={})


# White space as the split pattern sees it, in runs that are too long for the pattern's matcher.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cuts a long text at safe places; the pieces' tokens in a row are the text's tokens."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(text: str | None, rank_file: str) -> bytes:
    codec, text = encoding(rank_file), text or ""
    ids, start = [], 0
    for space in LONG_SPACE.finditer(text):
        # The last character of white space goes with what follows, the others are one match.
        end = space.end() - (space.end() < len(text))
        ids += [codec.encode_ordinary(piece) for piece in safe_pieces(text[start:space.start()])]
        ids.append(codec._encode_single_piece(text[space.start():end]))
        start = end
    ids += [codec.encode_ordinary(piece) for piece in safe_pieces(text[start:])]
    return b"".join(np.asarray(piece, "<u4").tobytes() for piece in ids)


def decode_ids(ids: bytes | None, rank_file: str) -> bytes:
    return encoding(rank_file).decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of a text column. ``rank_file`` must be readable at this path on every node."""
    @F.pandas_udf("binary")
    def encode_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_text(t, rank_file) for t in texts], dtype=object)

    return encode_batch(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that a column of token ids stands for; they need not be valid UTF-8."""
    @F.pandas_udf("binary")
    def decode_batch(values: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(v, rank_file) for v in values], dtype=object)

    return decode_batch(ids)


def round_trip(text: Column, rank_file: str) -> Column:
    """Struct of the token ids of a text and the bytes that they decode to."""
    @F.pandas_udf("ids binary, bytes binary")
    def there_and_back(texts: pd.Series) -> pd.DataFrame:
        ids = [encode_text(t, rank_file) for t in texts]
        return pd.DataFrame({"ids": ids, "bytes": [decode_ids(v, rank_file) for v in ids]}, dtype=object)

    return there_and_back(text)


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of each document."""
    decoded = docs.select("doc_id", round_trip(F.col("text"), rank_file).alias("found")).select("doc_id", "found.*")
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, base_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every document; equal digests of text and decoded bytes show that no
    byte was lost."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, base_dir, "documents"), os.path.join(folder, RANK_FILE))
