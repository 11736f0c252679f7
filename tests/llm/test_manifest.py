"""The dataset manifest against a plain recursive version, on documents made up for these tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from farebox.llm.manifest import FIELDS, Manifest

SIZES = {None: 17, "a": 1, "b": 300, "z": 2, "é": 16}  # in the order of the sources' UTF-8 bytes
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, arrived string, tree string, hash int"


def plain_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(*values) -> str:
    return plain_hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], k: int) -> tuple[str, list[str]]:
    """Root over ``nodes`` and all siblings of node ``k`` on its way there."""
    found = []
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        found += [h for i, h in enumerate(runs[k // 16]) if i != k % 16]
        nodes, k = ["".join(r) and plain_hash("".join(r)) for r in runs], k // 16
    return nodes[0], found


@pytest.fixture(scope="module")
def rows():
    out, k = [], 0
    for source, n in SIZES.items():
        for _ in range(n):
            text = None if k % 50 == 7 else "" if k % 50 == 8 else f"Text Ä {k}"
            out.append((k * 3 % 1009, source, None if k % 3 else "en", k, text, text and (text.lower() if k % 5 == 0 else text), "?", 1))
            k += 1
    return out


def test_proofs_equal_a_plain_version(spark, rows):
    manifest = Manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), received={"text": "arrived"})
    got = {r.doc_id: r for r in manifest.verify().collect()}
    trees = {s: sorted((r[0], plain_leaf(r[0], r[1], r[2], r[3], r[4])) for r in rows if r[1] == s) for s in SIZES}
    subroots = [climb([h for _, h in trees[s]], 0)[0] for s in SIZES]
    assert len(got) == len(rows) and manifest.root() == climb(subroots, 0)[0]
    for doc_id, source, lang, n_chars, text, arrived, *_ in rows:
        leaves = [h for _, h in trees[source]]
        k = leaves.index(plain_leaf(doc_id, source, lang, n_chars, text))
        subroot, lower = climb(leaves, k)
        root, upper = climb(subroots, list(SIZES).index(source))
        r = got[doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaves[k], subroot, root, plain_hash("".join(lower + upper)))
        assert r.verified == (text == arrived) == (r.folded_root == root)


def test_folded_root_is_that_of_the_altered_dataset(spark, rows):
    altered = [(*r[:5], r[4] + "!" if i == 40 else r[4], *r[6:]) for i, r in enumerate(rows)]
    folded = Manifest(spark.createDataFrame(altered, SCHEMA), received={"text": "arrived"}).verify().where("NOT verified").collect()
    whole = [(*r[:4], r[5], *r[5:]) for r in altered]
    assert [r.folded_root for r in folded] == [Manifest(spark.createDataFrame(whole, SCHEMA)).root()]


def test_stored_levels_skip_every_other_one(spark, rows):
    stored = Manifest(spark.createDataFrame(rows, SCHEMA)).stored()
    counts = {(r.part, r.level): r["count"] for r in stored.groupBy("part", "level").count().collect()}
    assert counts == {("sources", 0): len(rows), ("sources", 2): 6, ("sources", 4): 5, ("top", 0): 5, ("top", 2): 1}


def test_rows_without_id_repeated_ids_and_no_rows(spark):
    odd = [(None, None, None, None, None), (None, None, None, None, None), (1, "a", None, None, "x"), (1, "a", None, None, "y")]
    docs = spark.createDataFrame(odd, "doc_id long, source string, lang string, n_chars long, text string")
    assert docs.columns == ["doc_id", "source", "lang", "n_chars", "text"] and set(FIELDS) == set(docs.columns)
    assert Manifest(docs).verify().agg(F.count("*"), F.count_if("verified")).first()[:] == (4, 4)
    none = Manifest(docs.limit(0))
    assert none.root() is None and none.verify().count() == 0
