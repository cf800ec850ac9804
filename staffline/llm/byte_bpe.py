"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

A text is split into pre-tokens by a pattern, and each is encoded by itself.
Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
The pattern never looks back, so once two neighbouring chunks both start a
pre-token at the same place, they agree from there on; the chunks are
stitched at that place and the pieces encoded.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import pretokens
from staffline.llm.text import kept, long_text_chunks

RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Texts whose ids are held as Python objects at a time.
TEXTS_AT_ONCE = 256
ARROW_TYPES = {"array<int>": pa.list_(pa.int32()), "long": pa.int64(), "string": pa.string()}
_MADE = "made from the text"


class ByteBPE:
    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.merge = tiktoken.Encoding("ranks", pat_str=pretokens.SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str, cuts: list[int] = ()) -> np.ndarray:
        """Token ids of ``text``, piece by piece between ``cuts``, which are starts of pre-tokens."""
        ends = zip([0, *cuts], [*cuts, len(text)])
        return np.fromiter(chain.from_iterable(self.merge.encode_ordinary(text[a:b]) for a, b in ends), dtype=np.int32)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


def stitch(text: str, starts: list, chunk: int, overlap: int) -> list[int]:
    """Where neighbouring chunks agree on a pre-token's start, from the starts that each found by itself.

    A chunk is trusted from the place where it agrees with the one before.
    Where they agree nowhere in the overlap, as in a very long run of letters,
    the earlier one is read on until they do.
    """
    # Near its cut end a chunk can't know what follows: a contraction may be cut in two.
    end = lambda k: (k + 1) * chunk + overlap - 3 if (k + 1) * chunk + overlap < len(text) else len(text)
    found = [[k * chunk + int(s) for s in own if k * chunk + s < end(k)] for k, own in enumerate(starts)]
    cuts, own = [], found[0]
    for following in found[1:]:
        # A cut after white space would join the pre-tokens that a run of it is split into.
        there = {s for s in following if not text[s - 1].isspace()}
        meet = next((s for s in own if s in there), None)
        if meet is None:
            meet = next((s for s in pretokens.starts(text, own[-1]) if s in there), None)
        if meet is None:  # the earlier chunk was read on to the end of the text
            break
        cuts.append(meet)
        own = following[bisect_left(following, meet):]
    return cuts


def _codec(rank_file: bytes) -> ByteBPE:
    return kept(("byte-bpe", hash(rank_file)), lambda: ByteBPE(rank_file))


def _with_tokens(docs: DataFrame, rank_file: bytes, text: str, chunk: int, overlap: int, schema: str, made) -> DataFrame:
    """``docs`` without ``text`` but with the columns of ``schema``, which ``made(codec, ids)`` returns for each text.

    Short texts stay in Arrow's memory but for a few at a time, as a batch can have thousands.
    """
    names, types = zip(*[c.split() for c in schema.split(", ")])
    fields = [pa.field(n, ARROW_TYPES[t]) for n, t in zip(names, types)]
    docs = docs.drop(*names)
    others = [c for c in docs.columns if c != text]

    @F.arrow_udf(schema)
    def whole(texts: pa.Array) -> pa.Array:
        codec, parts = _codec(rank_file), [pa.array([], pa.struct(fields))]
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            columns = zip(*[made(codec, codec.encode(t or "")) for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()])
            parts.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields))
        return pa.concat_arrays(parts)

    @F.pandas_udf("array<int>")
    def starts(parts: pd.Series) -> pd.Series:
        return pd.Series([np.fromiter(pretokens.starts(p), dtype=np.int32) for p in parts], dtype=object)

    @F.pandas_udf(schema)
    def stitched(parts: pd.Series, found: pd.Series) -> pd.DataFrame:
        codec, out = _codec(rank_file), []
        for p, f in zip(parts, found):
            t = "".join(p)
            out.append(made(codec, codec.encode(t, stitch(t, list(f), chunk, overlap))))
        return pd.DataFrame(out, columns=names)

    short = docs.filter(F.coalesce(F.length(text) <= chunk, F.lit(True))).select(*others, whole(F.col(text)).alias(_MADE))
    parts = long_text_chunks(docs, text, chunk, overlap).select(
        "row", "keep", F.struct("k", F.substr("part", F.lit(1), F.lit(chunk)).alias("own"), starts("part").alias("starts")).alias("c"))
    joined = parts.groupBy("row").agg(F.first("keep").alias("keep"), F.sort_array(F.collect_list("c")).alias("c"))
    long = joined.select(*[F.col("keep")[c].alias(c) for c in others], stitched("c.own", "c.starts").alias(_MADE))
    return short.unionByName(long).select(*others, f"{_MADE}.*")


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` without ``text`` but with ``token_ids``, an array of int; empty for a null or empty text.

    A column of ``docs`` that is named ``token_ids`` is replaced. Strings that
    look like special tokens are ordinary text.
    """
    return _with_tokens(docs, rank_file, text, chunk, overlap, "token_ids array<int>", lambda codec, ids: (ids,))


def round_trip_digests(docs: DataFrame, rank_file: bytes, text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` without ``text`` but with ``n_tokens`` and the SHA-256 of the ids, joined by commas, and of the bytes they decode to.

    Each text is encoded once and decoded in the same place, so neither ids nor bytes leave the task.
    """
    def digests(codec, ids):
        written = ",".join(map(str, ids.tolist())).encode()
        return len(ids), sha256(written).hexdigest(), sha256(codec.decode(ids)).hexdigest()

    return _with_tokens(docs, rank_file, text, chunk, overlap, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that token ids stand for; null for null."""
    @F.pandas_udf("binary")
    def of(all_ids: pd.Series) -> pd.Series:
        codec = _codec(rank_file)
        return pd.Series([None if i is None else codec.decode(i) for i in all_ids], dtype=object)

    return of(ids)


def read_ranks(tokenizer_dir: str | None = None, name: str = RANKS) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def run_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return round_trip_digests(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), read_ranks())


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with token ids in place of the text."""
    return encode(docs, read_ranks()).withColumn("n_tokens", F.size("token_ids").cast("long"))
