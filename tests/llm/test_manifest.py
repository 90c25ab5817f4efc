"""Manifests against trees built level by level here."""

from hashlib import sha256

import pytest

from carflow.llm.manifest import audit, fold, position, proofs, row_digest, subtree

SCHEMA = "tree string, id long, leaf string, claim string"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each leaf its siblings from below."""
    siblings, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k in range(0, len(nodes) - 1, 2):
            for a, b in ((k, k + 1), (k + 1, k)):
                for leaf in under[a]:
                    siblings[leaf].append(nodes[b])
        under = [sum(under[k:k + 2], []) for k in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], siblings


def test_logs_are_in_postorder_and_proofs_lead_to_the_root():
    for n in range(1, 40):
        leaves = [digest(str(k)).encode() for k in range(n)]
        height = (n - 1).bit_length()
        log = subtree(leaves, height)
        level, at = leaves, 0
        while True:
            assert [log[int(position(at, k, n))] for k in range(len(level))] == level
            if len(level) == 1:
                break
            level, at = [sha256(b"".join(level[k:k + 2])).hexdigest().encode() for k in range(0, len(level), 2)], at + 1
        assert log[-1] == level[0] and len(set(map(int, (position(0, k, n) for k in range(n))))) == n
        assert {fold(leaf, path) for leaf, path in zip(leaves, proofs(b"".join(log), n, height), strict=True)} == {log[-1]}


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_audit_equals_plain_trees(spark, levels):
    sizes = {None: 3, "": 1, "a": 37, "b": 2, "é": 8, "Z": 5}
    rows = [(tree, 10 * k, digest(str(tree), str(k)), digest("changed") if k % 4 == 1 else None)
            for tree, n in sizes.items() for k in range(n)]
    found = {(x.subroot, x.id): x for x in audit(spark.createDataFrame(rows[::-1], SCHEMA), levels).collect()}
    assert len(found) == len(rows)
    trees = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    parts = [plain_tree([x[2] for x in rows if x[0] == tree]) for tree in trees]
    root, above = plain_tree([subroot for subroot, _ in parts])
    for tree, (subroot, siblings), rest in zip(trees, parts, above, strict=True):
        for row, own in zip((x for x in rows if x[0] == tree), siblings, strict=True):
            x = found[subroot, row[1]]
            assert (x.leaf, x.root, x.proof) == (row[2], root, digest(*own, *rest))
            assert (x.folded == root) == (row[3] is None)


def test_odd_rows(spark):
    assert audit(spark.createDataFrame([], SCHEMA)).collect() == []
    one = audit(spark.createDataFrame([("a", 1, digest("x"), None)], SCHEMA)).first()
    assert one.root == one.subroot == one.leaf == one.folded == digest("x") and one.proof == digest()
    again = [("a", None, digest("x"), None), ("a", 1, digest("y"), None), ("a", 1, digest("y"), None)]
    assert {x.root for x in audit(spark.createDataFrame(again, SCHEMA)).collect()} == {
        digest(digest(digest("x"), digest("y")), digest(digest("y")))}


def test_row_digest_counts_bytes(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a int, b string, c string").select(row_digest(["a", "b", "c"])).first()
    assert row[0] == digest("1:7-3:é:")
