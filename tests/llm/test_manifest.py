"""The Merkle manifest against a plain one; all texts are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from hydrorank.llm import manifest, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, version int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = (row[0], row[3], row[2], row[4], row[1])
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """Root of ``leaves`` and, for each, the digests beside its way to the root with its place among them."""
    nodes, ways, over = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(over):
            run = nodes[at - at % 16:at - at % 16 + 16]
            ways[i].append((run[:at % 16], run[at % 16 + 1:]))
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        over = [at // 16 for at in over]
    return nodes[0], ways


def plain_manifest(rows, lowered):
    first = (lambda v: (v is not None, v))
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (first(r[0]), leaf_of(r)))
        trees[source] = own, *plain_tree([leaf_of(r) for r in own])
    root, upper = plain_tree([trees[s][1] for s in sources])
    found = []
    for source, above in zip(sources, upper):
        own, subroot, ways = trees[source]
        for row, way in zip(own, ways):
            changed = row[1] is not None and lowered(row)
            text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row[1]) if changed else row[1]
            node = leaf_of((row[0], text, *row[2:]))
            for left, right in way + above:
                node = sha(*left, node, *right)
            found.append((row[0], leaf_of(row), subroot, root, sha(*[d for pair in way + above for side in pair for d in side]),
                          node, node == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("count", [1, 16, 17, 700])
def test_manifest_equals_a_plain_tree(spark, count):
    """One source holds most rows; extra columns are named like the operator's own."""
    rows = [(i, f"Text É {i}" * (i % 3), "xx", None if i % 50 == 7 else "é" if i % 50 == 8 else "s", i, "x", 1) for i in range(count)]
    if count > 17:
        rows += [rows[3], rows[3], (None, None, None, None, None, None, None), (None, "A" * 100_000, None, "z", 2, "y", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.audit_lowered(docs, F.coalesce(F.col("doc_id") % 3 == 0, F.lit(True))).collect()
    assert sorted(map(tuple, got), key=str) == plain_manifest(rows, lambda r: r[0] is None or r[0] % 3 == 0)


def test_versions_copy_only_their_path(spark):
    leaves = spark.createDataFrame([("s", i, sha(str(i)), sha("new") if i == 300 else None) for i in range(600)],
                                   "source string, key long, leaf string, changed string")
    got = {r.key: r for r in manifest.manifest(leaves).collect()}
    assert {len(r.version) for r in got.values()} == {4}  # a leaf and three ancestors
    assert got[299].version[1:] != got[300].version[1:] and got[299].version[-1] == got[299].root
    assert not set(got[300].version) & {node for r in got.values() if r.key != 300 for node in r.version}


def test_empty_manifest(spark):
    assert manifest.audit_lowered(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_manifest_of_a_folder(spark, odd):
    import zlib
    got = queries.tamper_audit(spark, odd).collect()
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars").collect()
    assert sorted(map(tuple, got), key=str) == plain_manifest([tuple(r) for r in docs], lambda r: zlib.crc32(str(r[0]).encode()) % 5 == 0)
