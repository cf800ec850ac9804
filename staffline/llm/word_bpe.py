"""Streaming BPE for tokenizers that mark word ends: text in by parts, ids out as soon as they are final.

Merges look ahead, but only so far: how far follows from the merge list. A
token is passed on once all that could still change it has been read, so an
encoder holds a bounded piece of text however long the text or its words are.
Decoding reads the tokens' bytes through a state machine that keeps no more
than an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffline.llm.text import kept

TOKENIZER = "word_bpe_49k.json"
#: Characters of a text that are read at a time, and that may wait for a blank.
PART, HELD = 1 << 16, 1 << 12
#: Words that a Python process remembers before it starts afresh, and their longest length.
REMEMBERED, SHORT = 400_000, 40


#: How tokenizers of this kind split lower-cased plain text, where characters also stand for their own bytes.
_PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ a-z0-9]+")


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many letters before a change in a text its tokens may differ.

    A change reaches further left only when a merge takes place on one side of
    the comparison and not on the other. Its right part then either has grown
    from the token that the last such merge made, or is the left part which
    that merge would have used up. Each step leads back by the length of the last merge's left
    part, and to a merge further down the list. The result is the longest such way.
    """
    grown: dict[str, int] = {}
    used: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        reach = max(grown.get(right, 0), used.get(right, 0))
        longest = max(longest, reach)
        grown[left + right] = max(grown.get(left + right, 0), grown.get(left, 0), reach + len(left))
        used[left] = max(used.get(left, 0), reach + len(left))
    return longest


class Vocabulary:
    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        self.library = Tokenizer.from_str(tokenizer.decode())
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.lookahead = sufficient_lookahead([m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.entries = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]
        self.written = [str(i) for i in range(len(self.entries))]
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def normal(self, text: str) -> str:
        return self.library.normalizer.normalize_str(text)

    def words(self, text: str) -> list:
        """The words of a text in the letters that stand for their bytes, and the ids of special tokens."""
        if text.isascii() and text.isprintable() and not (self.split_special and self.split_special.search(text)):
            return _PLAIN_WORDS.findall(text.lower())
        found = []
        for s in self.split_special.split(text) if self.split_special else [text]:
            if s in self.special:
                found.append(self.special[s])
            elif s:
                found += [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.normal(s))]
        return found

    def merged(self, words: list) -> bytes:
        """The ids of whole words, packed as 32-bit integers."""
        known, found = self.known_words, []
        if len(known) > REMEMBERED:
            known.clear()
        for w in words:
            ids = known.get(w)
            if ids is None:
                ids = _packed([w] if isinstance(w, int) else [t.id for t in self.library.model.tokenize(w)])
                if isinstance(w, int) or len(w) <= SHORT:
                    known[w] = ids
            found.append(ids)
        return b"".join(found)

    def final(self, letters: str) -> tuple[bytes, str]:
        """The ids that an unfinished word has whatever follows, and the letters after them."""
        ids, at = [], 0
        for token in self.library.model.tokenize(letters):
            after = at + len(token.value.removesuffix(self.end))
            if after >= len(letters) - 1 - self.lookahead:
                break
            ids.append(token.id)
            at = after
        return _packed(ids), letters[at:]

    def of(self, units: list[str]) -> bytes:
        """Packed ids of texts that blanks separate."""
        known, long = self.known, {}
        if len(known) > REMEMBERED:
            known.clear()
        for u in set(units).difference(known):
            (known if len(u) <= SHORT else long)[u] = self.merged(self.words(u))
        if long:
            return b"".join([long[u] if u in long else known[u] for u in units])
        return b"".join(map(known.__getitem__, units))


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class Encoder:
    """Ids of one text, read part by part with :meth:`feed` and closed with :meth:`finish`.

    Both return 32-bit integers as bytes.
    """

    def __init__(self, vocabulary: Vocabulary, held: int = HELD):
        self.vocabulary, self.held = vocabulary, held
        self.raw = ""  # text not yet looked at
        self.open, self.last = "", ""  # letters of the unfinished word before it, and that word's last character

    def feed(self, part: str) -> bytes:
        self.raw += part.replace("\n", " ").replace("\t", " ")
        cut, ids = self.raw.rfind(" "), b""
        if cut >= 0:
            ids, self.raw = self._whole(self.raw[:cut]), self.raw[cut + 1:]
        if len(self.raw) > self.held and (cut := self._cut()):
            ids += self._continued(self.raw[:cut], False)
            self.raw = self.raw[cut:]
        return ids

    def finish(self) -> bytes:
        ids, self.raw = self._whole(self.raw), ""
        return ids

    def _whole(self, text: str) -> bytes:
        units = text.split(" ")
        first = self._continued(units.pop(0), True) if self.last else b""
        return first + self.vocabulary.of(units)

    def _cut(self) -> int | None:
        """A place in a long stretch without blanks where its two sides can be read one after the other."""
        raw, v = self.raw, self.vocabulary
        longest = max(map(len, v.special), default=0)
        for c in range(len(raw) - max(1, longest), 0, -1):
            joins = unicodedata.category(raw[c])[0] == "M" or "\u1100" <= raw[c] <= "\u11ff"
            contraction = "'" in raw[max(0, c - 3):c] and raw[c].isalpha()
            if joins or contraction or any(raw.startswith(s, c - k) for s in v.special for k in range(1, min(len(s), c + 1))):
                continue
            if v.normal(raw[c - 1:c + 1]) == v.normal(raw[c - 1]) + v.normal(raw[c]):
                return c
        return None

    def _continued(self, text: str, ended: bool) -> bytes:
        """Ids of what follows the unfinished word; the last word stays unfinished unless the text has ``ended``."""
        v = self.vocabulary
        words = v.words(self.last + text)
        if self.last:
            words[0] = self.open + words[0][len(self.last.encode()):]
        self.open = self.last = ""
        if not ended and isinstance(words[-1:] and words[-1], str):
            last = v.normal(text)[-1:]
            if len(v.words(last * 2)) == 1:  # letters or signs, which more of their kind continue
                final, self.open = v.final(words.pop())
                self.last = last
                return v.merged(words) + final
        return v.merged(words)


class Decoder:
    """Text of token ids, read part by part.

    As the tokenizer file asks, this is the tokens' own spelling with blanks
    between them. With ``readable``, the bytes that they stand for are put
    together again, with a blank after each word; what isn't UTF-8 becomes U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self.text_of = codecs.getincrementaldecoder("utf-8")("replace")
        self.between, self.begun = b"" if readable else b" ", False
        self.bytes_of = _bytes_of(vocabulary, readable)

    def feed(self, ids, last: bool = False) -> str:
        joined = self.between.join(map(self.bytes_of.__getitem__, ids))
        if self.begun and len(ids):
            joined = self.between + joined
        self.begun = self.begun or len(ids) > 0
        return self.text_of.decode(joined, last)


def _bytes_of(v: Vocabulary, readable: bool) -> list[bytes]:
    if not readable:
        return kept(("spelling", id(v)), lambda: [e.encode() for e in v.entries])

    def spelled():
        letters = byte_letters()
        special = set(v.special)
        return [e.encode() + b" " if e in special else
                bytes(letters[c] for c in e.removesuffix(v.end)) + (b" " if v.end and e.endswith(v.end) else b"") for e in v.entries]

    return kept(("bytes", id(v)), spelled)


def byte_letters() -> dict[str, int]:
    """The letters that tokenizer files write for bytes: printable ones stand for themselves, the others follow from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _vocabulary(tokenizer: bytes) -> Vocabulary:
    return kept(("word-bpe", hash(tokenizer)), lambda: Vocabulary(tokenizer))


def stream(vocabulary: Vocabulary, text: str, part: int = PART, held: int = HELD):
    """The ids of ``text``, array by array."""
    encoder = Encoder(vocabulary, held)
    for at in range(0, len(text), part):
        yield np.frombuffer(encoder.feed(text[at:at + part]), dtype=np.int32)
    yield np.frombuffer(encoder.finish(), dtype=np.int32)


def encode(docs: DataFrame, tokenizer: bytes, text: str = "text", part: int = PART, held: int = HELD) -> DataFrame:
    """``docs`` with ``token_ids``, an array of int, in place of ``text``; empty for a null or empty text.

    A column of ``docs`` that is named ``token_ids`` is replaced. A special
    token's string inside a text becomes that token.
    """
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        v = _vocabulary(tokenizer)
        return pd.Series([np.concatenate([*stream(v, t or "", part, held)]) for t in texts], dtype=object)

    return docs.select(*[c for c in docs.columns if c not in (text, "token_ids")], ids(F.col(text)).alias("token_ids"))


def decode(ids: Column, tokenizer: bytes, readable: bool = True) -> Column:
    """The text of token ids, see :class:`Decoder`; null for null."""
    @F.pandas_udf("string")
    def of(all_ids: pd.Series) -> pd.Series:
        v = _vocabulary(tokenizer)
        return pd.Series([None if i is None else Decoder(v, readable).feed(i, last=True) for i in all_ids], dtype=object)

    return of(ids)


def round_trip_digests(docs: DataFrame, tokenizer: bytes, text: str = "text", part: int = PART, held: int = HELD) -> DataFrame:
    """``docs`` with ``n_tokens`` and the SHA-256 of the ids, joined by blanks, and of the text they decode to, in place of ``text``.

    Each text runs through encoder, decoder and digests part by part. Columns with these names are replaced.
    """
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def digests(v: Vocabulary, t: str) -> tuple:
        decoder, n, written, decoded = Decoder(v), 0, sha256(), sha256()
        for ids in stream(v, t, part, held):
            ids = ids.tolist()
            if ids:
                written.update(((" " if n else "") + " ".join(map(v.written.__getitem__, ids))).encode())
                n += len(ids)
                decoded.update(decoder.feed(ids).encode())
        decoded.update(decoder.feed([], last=True).encode())
        return n, written.hexdigest(), decoded.hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of(texts: pd.Series) -> pd.DataFrame:
        v = _vocabulary(tokenizer)
        return pd.DataFrame([digests(v, t or "") for t in texts], columns=names)

    others = [c for c in docs.columns if c not in (text, *names)]
    made = "made from the text"
    return docs.select(*others, of(F.col(text)).alias(made)).select(*others, f"{made}.*")


def read_tokenizer(tokenizer_dir: str | None = None, name: str = TOKENIZER) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def run_word_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's word-level token ids and of the text they decode to."""
    return round_trip_digests(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), read_tokenizer())
