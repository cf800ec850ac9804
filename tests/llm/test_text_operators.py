"""Near duplicates, personal data, token counts and encoding against plain versions of the same."""

import hashlib
import os
import random
import re
import weakref

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffline.llm import byte_bpe, pii, pretokens, token_counts

ODD = [None, "", " \n\t ", "one", "two words", "A bé c  d", "x" * 5000, "the same line\n" * 40]
SCHEMA = "doc_id long, text string, fingerprint string, token_ids string, n_tokens string, row string, _ int"


def frame(spark, texts):
    """Rows with extra columns whose names clash with those that the operators make."""
    return spark.createDataFrame([(i, t, "f", "t", "n", "r", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def random_texts(n, seed):
    rng = random.Random(seed)
    letters = list("aaabcdeé  \n\t'slTRE019.,!-#ßあ漢  \x1c\x85") + ["'ll", "<|endoftext|>", "the ", "   ", "\r\n"]
    return ["".join(rng.choices(letters, k=rng.randint(0, 90))) for _ in range(n)]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints):
    root = list(range(len(fingerprints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(fingerprints):
        for j, b in enumerate(fingerprints[:i]):
            if (a ^ b).bit_count() <= 2:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(root))]


def test_fixed_spans():
    # Made-up identifiers.
    text = "a@b.com_x@foo.org 1.2.3.4.5.6.7.8 999.1.1.1 no 4111 1111 1111 1111 +1 (555) 010-9999 @no.pe x@y"
    found = [(pii.KINDS[k], text[a:b]) for a, k, b in pii.fixed_spans(text)]
    assert found == [("email", "a@b.com"), ("email", "_x@foo.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert pii.fixed_spans("0" * 5000 + ".1.0.255") == [(0, 1, 5008)]  # more digits than Python converts
    assert pii.fixed_spans("") == [] and pii.fixed_spans("7" * 50_000) == []


def test_candidates_in_groups():
    # Made-up numbers.
    text = ("call me: (555) 123-4567 or 555 123 4567, pay DE89 3704 0044 0532 0130 00 or GB29 NWBK 6016 1331 9268 19 "
            "in 2 days from 555 010 7777 10.0.0.1 on")
    found = [(pii._context(text, a), text[a:b].strip()) for a, b in pii._open_candidates(text, pii.fixed_spans(text))]
    assert found == [("call me:", "(555) 123-4567"), ("123-4567 or", "555 123 4567"), ("4567, pay", "DE89 3704 0044 0532 0130 00"),
                     ("00 or", "GB29 NWBK 6016 1331 9268 19"), ("days from", "555 010 7777")]


def learned(docs, tmp_path):
    return {r.pattern: r.kind for r in pii.learn_patterns(docs, str(tmp_path / "w")).collect()}


def test_patterns_learned_from_seeds_find_other_forms(spark, tmp_path):
    # Made-up phone numbers; the local ones have no fixed form.
    texts = [f"please call me: +1 555 010 {i:04d} today" for i in range(40)] + ["you can call me: 555-010-7777 now",
             "it was in version 555-010-7777 again", None, ""]
    docs = frame(spark, texts)
    assert learned(docs, tmp_path) == {"call me:": "phone"}
    out = {r.doc_id: r.text for r in pii.redact_documents(spark, docs).collect()}
    assert out[0] == "please call me: [PHONE] today"
    assert out[40] == "you can call me: [PHONE_CONTEXT] now"
    assert out[41] == texts[41] and out[42] is None and out[43] == ""


def test_rare_wordings_count_in_large_tables(spark, tmp_path):
    # Made-up addresses and phone numbers: 6 behind one wording, 70,000 mentions behind another.
    docs = frame(spark, [f"please call me: +1 555 010 {i:04d} today" for i in range(6)] + ["".join(f"please write to: u{i}@example.com " for i in range(7000))] * 10)
    assert learned(docs, tmp_path) == {"call me:": "phone", "write to:": "email"}


def test_found_identifiers_vouch_for_other_wordings(spark, tmp_path):
    # Made-up phone numbers: "my cell" never stands before one of fixed form.
    docs = frame(spark, [f"please call me: +1 555 010 {i:04d} today" for i in range(60)]
                 + [f"please call me: 555-010-{i:04d} or my cell 555-010-{i:04d} today" for i in range(6)]
                 + ["my cell 555-020-0000 today", "in version 555-030-0000 of it"])
    assert learned(docs, tmp_path) == {"call me:": "phone", "my cell": "phone"}


@pytest.mark.parametrize("chunk", [7, 1 << 16])
def test_token_counts_equal_the_tokenizer(spark, chunk):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER), "rb") as f:
        spec = f.read()
    library = Tokenizer.from_str(spec.decode())
    texts = ODD + random_texts(300, 2)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(frame(spark, texts), spec, chunk=chunk).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("chunk,overlap", [(8, 4), (20, 6), (1 << 16, 1 << 10)])
def test_encoding_equals_the_library_and_decodes_back(spark, chunk, overlap):
    ranks = byte_bpe.read_ranks()
    codec = byte_bpe.ByteBPE(ranks)
    library = tiktoken.Encoding("own", pat_str=pretokens.SPLIT, mergeable_ranks={t: i for i, t in codec.bytes_of.items()}, special_tokens={})
    texts = ODD + random_texts(300, 3)
    ids = byte_bpe.encode(frame(spark, texts), ranks, chunk=chunk, overlap=overlap)
    for r in ids.select("doc_id", "token_ids", byte_bpe.decode(ids.token_ids, ranks).alias("raw")).collect():
        assert r.token_ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.raw) == (texts[r.doc_id] or "").encode()
    hexed = lambda data: hashlib.sha256(data).hexdigest()
    for r in byte_bpe.round_trip_digests(frame(spark, texts), ranks, chunk=chunk, overlap=overlap).collect():
        want = library.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(want), hexed(",".join(map(str, want)).encode()), hexed((texts[r.doc_id] or "").encode()))


def test_few_texts_have_their_ids_as_objects_at_a_time(spark):
    """Ids of a whole batch of texts held as Python objects once took an executor's memory."""
    alive = []

    def count_alive(codec, ids):
        alive.append(weakref.ref(ids))
        return ids, sum(r() is not None for r in alive)

    docs = spark.range(3000).select("id", F.lit("some text").alias("text")).coalesce(1)
    made = byte_bpe._with_tokens(docs, byte_bpe.read_ranks(), "text", byte_bpe.CHUNK, byte_bpe.OVERLAP, "token_ids array<int>, held long", count_alive)
    rows, most = made.agg(F.count("token_ids"), F.max("held")).first()
    assert rows == 3000 and most <= 1000
