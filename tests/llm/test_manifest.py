"""The Merkle manifest against a plain tree built in Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from hitflow.llm.jobs import document_manifest
from hitflow.llm.manifest import folded, merkle_proofs, row_digest, siblings

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(row) -> str:
    texts = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree_by_hand(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings up to it."""
    beside = [[] for _ in leaves]
    level, under = leaves, [[k] for k in range(len(leaves))]
    while len(level) > 1:
        for k, below in enumerate(under):
            start = k - k % 16
            others = [level[j] for j in range(start, min(start + 16, len(level))) if j != k]
            for leaf in below:
                beside[leaf] += others
        starts = range(0, len(level), 16)
        under = [sum(under[k : k + 16], []) for k in starts]
        level = [digest(*level[k : k + 16]) for k in starts]
    return level[0], beside


def manifest_by_hand(rows) -> dict:
    """(leaf, subroot, root, digest of the siblings) of each row, by doc_id."""
    sources = sorted({row.source for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r.source == source), key=lambda r: r.doc_id)
        trees.append((own, *tree_by_hand([leaf_by_hand(r) for r in own])))
    root, last = tree_by_hand([subroot for _, subroot, _ in trees])
    return {
        row.doc_id: (leaf_by_hand(row), subroot, root, digest(*beside, *above))
        for (own, subroot, paths), above in zip(trees, last)
        for row, beside in zip(own, paths)
    }


def proofs_of(docs) -> dict:
    found = merkle_proofs(docs.select("doc_id", "source", row_digest(*FIELDS).alias("leaf")))
    whole = folded(F.col("leaf"), F.col("proof.path")) == F.col("proof.root")
    beside = F.sha2(siblings(F.col("proof.path")), 256)
    rows = found.select("doc_id", "leaf", "proof.subroot", "proof.root", beside.alias("beside"), whole.alias("whole"))
    rows = rows.collect()
    assert all(row.whole for row in rows)
    return {row.doc_id: tuple(row[1:5]) for row in rows}


def test_odd_documents(docs, no_docs):
    assert proofs_of(docs) == manifest_by_hand(docs.collect())
    assert proofs_of(docs.where("doc_id = 3")) == manifest_by_hand(docs.where("doc_id = 3").collect())
    assert proofs_of(no_docs) == {}


@pytest.mark.parametrize("count", [16, 17, 256, 257, 5000])
def test_trees_of_many_heights(spark, count):
    """One tree holds most rows; others have one leaf, and one has no name."""
    source = F.expr("CASE WHEN id % 97 = 5 THEN 'é' WHEN id = 8 THEN NULL WHEN id = 9 THEN '' ELSE 'a' END")
    docs = spark.range(count, numPartitions=5).select(
        (F.col("id") * 7 % 10_007).alias("doc_id"),
        source.alias("source"),
        F.lit(None).cast("string").alias("lang"),
        F.lit(1).alias("n_chars"),
        F.lit("x").alias("text"),
    )
    assert proofs_of(docs) == manifest_by_hand(docs.collect())


def test_repeated_rows_are_leaves(docs):
    twice = docs.unionByName(docs).select("doc_id", "source", row_digest(*FIELDS).alias("leaf"))
    found = merkle_proofs(twice)
    assert found.count() == 2 * docs.count()
    assert found.where(folded(F.col("leaf"), F.col("proof.path")) != F.col("proof.root")).isEmpty()


def test_tampered_documents_fail(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = {row.doc_id: row for row in document_manifest(spark, data_dir).collect()}
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    expected = manifest_by_hand(docs)
    assert {k: (r.leaf, r.subroot, r.root, r.proof_sha256) for k, r in rows.items()} == expected
    for row in docs:
        changed = any("A" <= c <= "Z" for c in row.text or "")
        fifth = zlib.crc32(str(row.doc_id).encode()) % 5 == 0
        assert rows[row.doc_id].verified == (not (changed and fifth))
