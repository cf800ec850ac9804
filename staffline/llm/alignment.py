"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut a text at some of the same places. Between two such places
lies a group: the tokens of one side that spell the same bytes as those of the
other. Two tokens that end together are linked, and the corpus tells how often
each pair of ids is.

Texts that occur often are aligned once: rows are shuffled by their whole text,
and each distinct text's pairs count as many times as the text does.
"""

from __future__ import annotations

import json
import os
from hashlib import sha256

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import pretokens
from staffline.llm.text import kept
from staffline.llm.word_bpe import byte_letters
from staffline.session import materialize, new_run_dir

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
MEASURES = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Aligner:
    """Tokens and links of texts, which both tokenizers read with a blank before them.

    ``pairs`` lists every pair of ids that can be linked. As such tokens end together,
    one is the end of the other, so their number depends on the vocabularies and not on the corpus.
    """

    def __init__(self, first: bytes, second: bytes):
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in json.loads(first)["model"]["vocab"].items()}
        self.a = tiktoken.Encoding("first", pat_str=pretokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.length_a, self.length_b = (np.array([*map(len, t)]) for t in (self.bytes_a, self.bytes_b))
        self.pairs = possible_pairs(self.bytes_a, self.bytes_b)
        # Ids as they are written in a group: before another of their side, and as their side's last one.
        self.side = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{i}{mark}" for mark in ",|,;" for i in range(self.side)]

    def align(self, text: str) -> tuple:
        """Number of tokens on each side, the groups in writing, and each link's place in ``pairs``.

        ``(0, 0, "", [])`` for an empty text and one that the second side can't spell; the first can spell any.
        """
        b = self.b.encode(text, num_threads=1)
        if not text or b"".join(map(self.bytes_b.__getitem__, b)) != b" " + text.encode():
            return 0, 0, "", np.empty(0, dtype=np.int32)
        a, b = np.array(self.a.encode_ordinary(" " + text)), np.array(b)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cut_a, cut_b = np.zeros((2, ends_a[-1] + 1), dtype=bool)
        cut_a[ends_a] = cut_b[ends_b] = True
        last_a, last_b = np.flatnonzero(cut_b[ends_a]), np.flatnonzero(cut_a[ends_b])  # of each group
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        # A group's ids of the first side follow those of the second side's earlier groups, and the other way round.
        codes[np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)] = a + cut_b[ends_a] * self.side
        codes[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = b + (2 + cut_a[ends_b]) * self.side
        pairs = np.searchsorted(self.pairs, _pair(a[last_a], b[last_b])).astype(np.int32)
        return len(a), len(b), "".join(map(self.written.__getitem__, codes.tolist()))[:-1], pairs


def _pair(a, b):
    return a << 32 | b


def possible_pairs(bytes_a: list[bytes], bytes_b: list[bytes]) -> np.ndarray:
    """Every ``a << 32 | b`` of ids of which one's bytes end with the other's, in order."""
    found = set()
    for one, other, turned in ((bytes_a, bytes_b, False), (bytes_b, bytes_a, True)):
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(other):
            ids.setdefault(token, []).append(i)
        for i, token in enumerate(one):
            for at in range(len(token)):
                found.update(_pair(j, i) if turned else _pair(i, j) for j in ids.get(token[at:], ()))
    return np.array(sorted(found), dtype=np.int64)


def _aligner(first: bytes, second: bytes) -> Aligner:
    return kept(("aligner", hash(first), hash(second)), lambda: Aligner(first, second))


def distinct_alignments(docs: DataFrame, first: bytes, second: bytes, text: str = "text") -> DataFrame:
    """Each distinct text once: ``text_id`` (its SHA-256), ``copies``, ``n_a``, ``n_b``, ``groups`` and ``pairs`` (numbers in ``Aligner.pairs``).

    Null counts as an empty text.
    """
    @F.pandas_udf("n_a long, n_b long, groups_sha256 string, pairs array<int>")
    def aligned(texts: pd.Series) -> pd.DataFrame:
        with_digest = lambda n_a, n_b, groups, pairs: (n_a, n_b, sha256(groups.encode()).hexdigest() if groups else "", pairs)
        al = _aligner(first, second)
        return pd.DataFrame([with_digest(*al.align(t)) for t in texts], columns=["n_a", "n_b", "groups_sha256", "pairs"])

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.groupBy(whole.alias("text")).agg(F.count("*").alias("copies")).select(
        F.sha2("text", 256).alias("text_id"), "copies", aligned("text").alias("found")).select("text_id", "copies", "found.*")


def pair_counts(alignments: DataFrame) -> DataFrame:
    """``pair`` and ``count``: how many links of the whole corpus join the two ids."""
    return alignments.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("count"))


def measure(docs: DataFrame, first: bytes, second: bytes, work_dir: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` in place of ``text``; columns with these names are replaced.

    ``n_best`` counts the links whose pair is the most frequent of its second id, ties included,
    and ``count_sum`` adds up the frequencies. Null and empty texts, and those that
    a tokenizer can't spell, have zeros and an empty ``groups_sha256``.
    """
    spark = docs.sparkSession
    alignments = materialize(distinct_alignments(docs, first, second, text), f"{work_dir}/alignments")
    # One row per possible pair at most, a number that the vocabularies limit.
    counted = pair_counts(alignments).toPandas()
    al = Aligner(first, second)
    counts = np.zeros(len(al.pairs), dtype=np.int64)
    counts[counted["pair"]] = counted["count"]
    second_ids = al.pairs & 0xFFFFFFFF
    highest = np.zeros(len(al.bytes_b), dtype=np.int64)
    np.maximum.at(highest, second_ids, counts)
    table = spark.sparkContext.broadcast((counts, counts == highest[second_ids]))

    @F.pandas_udf("n_best long, count_sum long")
    def scored(pairs: pd.Series) -> pd.DataFrame:
        count, best = table.value
        return pd.DataFrame([(int(best[p].sum()), int(count[p].sum())) for p in pairs], columns=["n_best", "count_sum"])

    links = F.size("pairs").cast("long")
    measures = alignments.select("text_id", "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), scored("pairs").alias("s"), "groups_sha256")
    names = [c.split()[0] for c in MEASURES.split(", ")]
    others = [c for c in docs.columns if c not in (text, *names)]
    key = "id of the text"
    found = materialize(measures.select(F.col("text_id").alias(key), "n_a", "n_b", "n_groups", "n_links", "s.*", "groups_sha256"), f"{work_dir}/measures")
    rows = docs.select(*others, F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias(key))
    return rows.join(found, key).select(*others, *names)


def read_tokenizers(tokenizer_dir: str | None = None) -> tuple[bytes, bytes]:
    folder, found = tokenizer_dir or os.environ["TOKENIZER_DIR"], []
    for name in (FIRST, SECOND):
        with open(os.path.join(folder, name), "rb") as f:
            found.append(f.read())
    return tuple(found)


def run_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual its links are in the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return measure(docs, *read_tokenizers(), new_run_dir(spark, "alignment"))
