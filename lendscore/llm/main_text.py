"""The main text of web pages, by gradient-boosted trees over the pages' blocks.

Blocks are described by their text and link density, depth, siblings and the
names that they and their ancestors carry; what a name says is learned first, as
its log-odds of standing for main text.  The trees score every block and text
run, and the choices of a page are made together, so that nothing inside a block
that is left out is kept.

The model learns from made-up layouts and from a bounded sample of the pages
that mark their article themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.llm.layouts import made_up_page
from lendscore.llm.page_tree import PageTree, features, main_blocks
from lendscore.llm.shared import stored, tidy

LAYOUTS, SAMPLE, NAMES = 2_000, 1_000, 20_000
#: Elements that a page marks its article with, and those that never belong to it.
_ARTICLE, _ASIDE = {"<article>"}, {"<nav>", "<aside>", "<footer>", "<header>", "<form>"}


def node_labels(tree: PageTree) -> list[bool] | None:
    """Whether each node holds main text; None if the page doesn't tell."""
    marked = [{"=1", "=0"} & set(words) for words in tree.words]
    if not any(marked):
        if sum(bool(_ARTICLE & set(words)) for words in tree.words) != 1:
            return None
        marked = [{"=1"} if _ARTICLE & set(w) else {"=0"} if _ASIDE & set(w) else set() for w in tree.words]
    inside = [False] * len(marked)
    for k in range(1, len(marked)):
        inside[k] = "=1" in marked[k] or ("=0" not in marked[k] and inside[tree.parents[k]])
    labels = [own and text is not None for own, text in zip(inside, tree.texts, strict=True)]
    for k in range(len(labels) - 1, 0, -1):
        labels[tree.parents[k]] |= labels[k]
    return labels


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled names: name, main."""
    for batch in batches:
        found = [(w, y) for html in batch.column(0).to_pylist() for tree in [PageTree(html)] for words, y in zip(tree.words, node_labels(tree) or []) for w in words if w[0] != "="]
        yield pa.RecordBatch.from_pydict({"name": pa.array([w for w, _ in found], pa.string()), "main": pa.array([float(y) for _, y in found], pa.float64())})


def _described(evidence: dict[str, float]):
    """Labelled nodes: features, label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for tree in map(PageTree, batch.column(0).to_pylist()):
                if (own := node_labels(tree)) is not None:
                    rows += features(tree, evidence)
                    labels += map(float, own)
            yield pa.RecordBatch.from_pydict({"features": pa.array(rows, pa.list_(pa.float64())), "label": pa.array(labels, pa.float64())})

    return run


def _made_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"html": pa.array([made_up_page(k) for k in batch.column(0).to_pylist()], pa.string())})


def fitted(pages: DataFrame) -> tuple[dict[str, float], GBTClassificationModel]:
    """What names say, and the trees; learned from ``LAYOUTS`` made-up pages and up to ``SAMPLE`` given ones."""
    spark = pages.sparkSession
    layouts = spark.range(LAYOUTS, numPartitions=8).mapInArrow(_made_up, "html string")
    sample = pages.where("html is not null").select("html").orderBy(F.xxhash64("html")).limit(SAMPLE)
    known = stored(layouts.unionByName(sample.repartition(8)), "known_pages")
    names = known.mapInArrow(_named, "name string, main double").groupBy("name").agg(F.sum("main").alias("main"), F.count("*").alias("n"))
    names = names.orderBy(F.desc("n"), "name").limit(NAMES).select("name", F.ln((F.col("main") + 0.5) / (F.col("n") - F.col("main") + 0.5)).alias("odds"))
    evidence = {row["name"]: row["odds"] for row in names.collect()}
    nodes = stored(known.mapInArrow(_described(evidence), "features array<double>, label double"), "page_nodes")
    trees = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=1)
    return evidence, trees.fit(nodes.select(array_to_vector("features").alias("features"), "label"))


def _nodes(evidence: dict[str, float]):
    """All nodes of all pages, in page order; each page starts with the node that has no parent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                trees = [PageTree(html or "") for html in part.column(2).to_pylist()]
                owners = pa.array([k for k, tree in enumerate(trees) for _ in tree.parents], pa.int64())
                columns = [part.column(0).take(owners), part.column(1).take(owners)]
                columns.append(pa.array([p for tree in trees for p in tree.parents], pa.int32()))
                columns.append(pa.array([t for tree in trees for t in tree.texts], pa.string()))
                columns.append(pa.array([row for tree in trees for row in features(tree, evidence)], pa.list_(pa.float64())))
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "parent", "text", "features"])

    return run


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page from its scored nodes, which follow each other."""

    def row(page: list[tuple]) -> tuple:
        kept = main_blocks([p[2] for p in page], [p[4] for p in page])
        return page[0][0], page[0][1], " ".join(p[3] for p, keep in zip(page, kept) if keep and p[3])

    page: list[tuple] = []
    for batch in batches:
        done = []
        for node in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node[2] < 0 and page:
                done.append(row(page))
                page = []
            page.append(node)
        yield _rows(done)
    yield _rows([row(page)] if page else [])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (its main text; empty if it has none), n_chars.

    White space within a block becomes one space, and blocks are joined by one
    space.  A null page has no text.  Repeated rows give repeated rows; other
    columns are ignored.
    """
    evidence, model = fitted(pages)
    schema = "page_id long, url string, parent int, text string, features array<double>"
    nodes = pages.select("page_id", "url", "html").mapInArrow(tidy(_nodes(evidence)), schema)
    scored = model.transform(nodes.withColumn("features", array_to_vector("features")))
    odds = vector_to_array("rawPrediction")[1].alias("odds")
    texts = scored.select("page_id", "url", "parent", "text", odds).mapInArrow(tidy(_decoded), "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
