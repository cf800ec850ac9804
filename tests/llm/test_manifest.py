"""The Merkle manifest against a plain construction, list by list."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staffline.llm import manifest

from tests.llm.test_text_operators import random_texts

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, width):
    """The root, and each leaf's siblings as one (before, after) per level."""
    proofs, runs, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        above, members = [], []
        for at in range(0, len(nodes), width):
            run = nodes[at:at + width]
            for slot in range(len(run)):
                for i in runs[at + slot]:
                    proofs[i].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            above.append(H(*run))
            members.append([i for own in runs[at:at + width] for i in own])
        nodes, runs = above, members
    return nodes[0], proofs


@pytest.mark.parametrize("sizes,width", [([1], 2), ([2, 1, 5, 13, 1], 2), ([1, 1, 1], 2), ([4, 11, 1, 28], 3), ([300], 2)])
def test_proofs_of_trees_of_any_size(spark, tmp_path, sizes, width):
    rows = [(f"t{t}", i, H(str(t), str(i))) for t, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "tree string, i long, node string").withColumn("node", F.unhex("node")).repartition(5)
    got = manifest.build_manifest(docs, ["i"], str(tmp_path / "w"), width)
    got = got.withColumn("folded", manifest.fold(F.col("node"), F.col("proof"))).collect()
    trees = [plain_tree([n for t, _, n in rows if t == f"t{k}"], width) for k in range(len(sizes))]
    root, above = plain_tree([r for r, _ in trees], width)
    assert len(got) == len(rows)
    for r in got:
        k = int(r.tree[1:])
        assert (r.subroot.hex(), r.root.hex(), r.folded.hex()) == (trees[k][0], root, root)
        assert [(p.before.hex(), p.after.hex()) for p in r.proof] == trees[k][1][r.i] + above[k]


def test_documents_with_nulls_and_copies(spark, tmp_path):
    texts = [None, "", "é", "same", "same", *random_texts(40, 6)]
    langs = [None, "en", "de", "Zz", "é"]
    rows = [(i if i else None, t, langs[i % 5], None if i % 4 == 1 else f"s{i % 3}", None if i % 9 == 2 else i) for i, t in enumerate(texts)]
    rows += [(7, "again", "en", "s", 1)] * 3
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, text, lang, source, n: H(*map(field, (i, source, lang, n, text)))
    trees = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees[r[2]].append(r)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {lang: plain_tree([leaf(*r) for r in trees[lang]], 2) for lang in order}
    root, above = plain_tree([grown[lang][0] for lang in order], 2)
    want = []
    for k, lang in enumerate(order):
        for r, proof in zip(trees[lang], grown[lang][1]):
            proof = proof + above[k]
            false = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[4] is not None
            node = leaf(*r[:4], r[4] + 1) if false else leaf(*r)
            for before, after in proof:
                node = H(before, node, after)
            want.append((r[0], leaf(*r), grown[lang][0], root, H(*(b + a for b, a in proof)), node, not false))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, manifest.run_manifest(spark, str(tmp_path)).collect()), key=key) == sorted(want, key=key)
    assert any(not w[-1] for w in want)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert manifest.run_manifest(spark, str(tmp_path)).count() == 0
