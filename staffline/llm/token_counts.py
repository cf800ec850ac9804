"""Token counts without tokenizing: a tokenizer compiled to a finite-state transducer.

The transducer reads a pre-token byte by byte. Each transition carries by how
much the number of tokens changes, so a count is a sum along a path and no
token list is built. Long texts are cut into chunks; a chunk's map says how it
takes any state at its start to a count and a state at its end, and the maps
compose by an associative scan.
"""

from __future__ import annotations

import json
import os
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import pretokens
from staffline.llm.text import kept, long_text_chunks

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 1024
CHUNK = 1 << 16
#: Units of text and transitions that a Python process remembers before it starts afresh.
REMEMBERED = 600_000


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level tokenizer files write for the 256 bytes: printable ones stand
    for themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class CountingTransducer:
    """Transitions are compiled when a text first needs them.

    The last token of a prefix's encoding is the one token that ends there and
    goes with the last token before it: a sequence is the encoding of its
    bytes exactly if each two neighbours are. So a state needs, for every
    place where a longer token may still begin, the bytes since then, the last
    token before, and the count there relative to now.
    """

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.rank}
        self.prefixes = {t[:n] for t in self.tokens for n in range(1, len(t))}
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        self.states = [((b"", None, 0),)]
        self.number = {self.states[0]: 0}
        self.moves: dict[tuple[int, int], tuple[int, int]] = {}
        self.fits: dict[tuple, bool] = {}

    def _merged(self, data: bytes) -> list[bytes]:
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), len(self.rank)))
            pair = (parts[best], parts[best + 1])
            if pair not in self.rank:
                break
            parts[best:best + 2] = [pair[0] + pair[1]]
        return parts

    def _goes_with(self, last: bytes | None, token: bytes) -> bool:
        key = (last, token)
        if key not in self.fits:
            self.fits[key] = self._merged((last or b"") + token) == ([token] if last is None else [last, token])
        return self.fits[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        longer = [(since + bytes([byte]), last, count) for since, last, count in self.states[state]]
        token, change = next((s, n + 1) for s, last, n in longer if s in self.tokens and self._goes_with(last, s))
        after = (*((s, last, n - change) for s, last, n in longer if s in self.prefixes), (b"", token, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        self.moves[state, byte] = self.number[after], change
        return self.moves[state, byte]

    def _count_piece(self, piece: str) -> int:
        state = total = 0
        for byte in piece.encode():
            state, change = self.moves.get((state, byte)) or self._compile(state, byte)
            total += change
        return total

    def count(self, text: str) -> int:
        """Tokens of a text that starts and ends at pre-token boundaries."""
        if self.special and self.special.search(text):
            return len(self.special.findall(text)) + sum(map(self.count, self.special.split(text)))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.moves) > REMEMBERED:
            self._reset()
        units = pretokens.units(text)
        for u in set(units).difference(self.known):
            self.known[u] = sum(map(self._count_piece, pretokens.pieces(u)))
        return sum(map(self.known.__getitem__, units))

    def chunk_map(self, part: str) -> tuple:
        """``(head, count, tail)``: what depends on the state at the start, what doesn't, and the state at the end.

        A blank or line feed after another character always starts a
        pre-token, whatever came before. Without such a place the map is
        ``(part, None, None)``.
        """
        first = _BREAK.search(part)
        if not first:
            return part, None, None
        last = len(part)
        while not _BREAK.match(part, last):
            last = max(part.rfind(" ", 0, last), part.rfind("\n", 0, last))
        return part[:first.start()], self.count(part[first.start():last]), part[last:]

    def compose(self, a: tuple, b: tuple) -> tuple:
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.count(a[2] + b[0]) + b[1], b[2]

    def scan(self, maps: list[tuple]) -> int:
        """The count of a text from the maps of its chunks, composed in pairs."""
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self.count(head) + (count or 0) + self.count(tail or "")


_BREAK = re.compile(r"(?<=\S)(?=[ \n])")


def _transducer(tokenizer: bytes) -> CountingTransducer:
    return kept(("transducer", hash(tokenizer)), lambda: CountingTransducer(tokenizer))


def count_tokens(docs: DataFrame, tokenizer: bytes, text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """``docs`` without ``text`` but with ``n_bytes`` and ``n_tokens``; both are 0 for a null or empty text.

    Columns of ``docs`` with these names are replaced. A special token's
    string inside a text counts as that one token.
    """
    docs = docs.drop("n_bytes", "n_tokens")
    others = [c for c in docs.columns if c != text]
    size = lambda t: F.coalesce(F.octet_length(t), F.lit(0)).cast("long")

    @F.pandas_udf("long")
    def whole(texts: pd.Series) -> pd.Series:
        t = _transducer(tokenizer)
        return pd.Series([t.count(x or "") for x in texts], dtype="int64")

    @F.pandas_udf("head string, count long, tail string")
    def chunk_map(parts: pd.Series) -> pd.DataFrame:
        t = _transducer(tokenizer)
        return pd.DataFrame([t.chunk_map(p) for p in parts], columns=["head", "count", "tail"]).astype(
            {"head": object, "count": "Int64", "tail": object})

    @F.pandas_udf("long")
    def scan(maps: pd.Series) -> pd.Series:
        t = _transducer(tokenizer)
        return pd.Series([t.scan([(m["head"], m["count"], m["tail"]) for m in ms]) for ms in maps], dtype="int64")

    short = docs.filter(F.coalesce(F.length(text) <= chunk, F.lit(True))).select(
        *others, size(text).alias("n_bytes"), whole(text).alias("n_tokens"))
    mapped = long_text_chunks(docs, text, chunk, 0).select("row", "keep", "k", size("part").alias("size"), chunk_map("part").alias("map"))
    rows = mapped.groupBy("row").agg(F.first("keep").alias("keep"), F.sum("size").alias("n_bytes"),
                                     F.sort_array(F.collect_list(F.struct("k", "map"))).alias("c"))
    long = rows.select(*[F.col("keep")[c].alias(c) for c in others], "n_bytes", scan("c.map").alias("n_tokens"))
    return short.unionByName(long)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over ``MAX_TOKENS``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), "rb") as f:
        tokenizer = f.read()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, tokenizer).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
