"""The Merkle manifest against a plain recursive version, on small rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lendscore.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, path string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(digests):
    """The root of a list of digests and each one's siblings, level by level."""
    nodes, paths, at = list(digests), [[] for _ in digests], list(range(len(digests)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for leaf, k in enumerate(at):
            run = runs[k // 3]
            paths[leaf].append(("".join(run[: k % 3]), "".join(run[k % 3 + 1 :])))
        nodes, at = [digest(*run) for run in runs], [k // 3 for k in at]
    return (nodes[0] if nodes else None), paths


def plain_manifest(rows):
    sources = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        leaf = digest(*map(field, (doc_id, source, lang, n_chars, text)))
        sources.setdefault(source, []).append(((doc_id is not None, doc_id or 0), leaf, doc_id))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf, _ in sorted(sources[s])]) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order])
    return [
        (doc_id, leaf, path + upper[k], trees[s][0], root)
        for k, s in enumerate(order)
        for (_, leaf, doc_id), path in zip(sorted(sources[s]), trees[s][1], strict=True)
    ]


def rows_of(sizes):
    rows, k = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            text = [f"line {k}\né", "", None, "one line"][k % 4]
            rows.append(((k * 7919) % 100_003, text, [None, "en"][k % 2], source, k if k % 3 else None, 1, "clash"))
            k += 1
    return rows


MIXED = {"hot": 95, "": 2, None: 3, "é": 9, "z": 10, "b": 28, "c": 27}


@pytest.mark.parametrize(("sizes", "levels"), [({"a": 1}, 7), ({"a": 4, None: 1}, 2), (MIXED, 2), (MIXED, 7)])
def test_manifest_equals_a_plain_tree(spark, sizes, levels):
    rows = rows_of(sizes)
    rows += [(None, "no id", None, "a", 5, 1, "clash"), rows[0], rows[0]]
    found = manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA), levels=levels).collect()
    found = [(r.doc_id, r.leaf, [tuple(p) for p in r.path], r.subroot, r.root) for r in found]
    assert sorted(found, key=str) == sorted(plain_manifest(rows), key=str)


def test_any_altered_row_fails(spark):
    docs = spark.createDataFrame(rows_of({"a": 30, "b": 5}), SCHEMA)
    checked = {"checked": manifest.leaf_digest(text=F.translate("text", "\n", ""))}
    found = manifest.dataset_manifest(docs, checked).withColumn("again", manifest.folded(F.col("path"), F.col("leaf")))
    found = found.withColumn("altered", manifest.folded(F.col("path"), F.col("checked"))).collect()
    assert all(r.again == r.root for r in found)
    assert all((r.altered == r.root) == (r.checked == r.leaf) for r in found)
    assert sum(r.altered != r.root for r in found) == 9


def test_empty_table(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
