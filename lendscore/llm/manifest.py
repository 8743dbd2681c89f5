"""A Merkle manifest of a document table: any row can be checked against one root digest.

Every document is a leaf.  Per source, leaves ascend by doc_id and every run of
three consecutive nodes has a parent, level by level, up to the source's root;
the sources' roots are joined to the table's root in the same way.

Levels are built with windows over blocks of consecutive nodes.  A node of level
k stands in the row of its first leaf, so its siblings stand a fixed number of
rows before or behind it: lag and lead fetch them, masked by the node's slot in
its run and the run's length, and the first child's row hashes the parent.  Runs
never cross blocks, so a source of any size is many windows; the blocks' top
nodes form the next, far smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore.llm.shared import stored

FAN = 3
#: Levels per block: 3 ** 7 = 2,187 nodes.
LEVELS = 7
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_PATH = "cast(array() as array<struct<before: string, behind: string>>)"


def leaf_digest(**changed: Column) -> Column:
    """A row's digest: each column as its length in bytes, a colon and its value, or ``-`` if null."""
    fields = []
    for name in LEAF_COLUMNS:
        value = changed.get(name, F.col(name)).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def folded(path: Column, leaf: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["behind"]), 256))


def path_digest(path: Column) -> Column:
    """A digest of all siblings on a path, from the leaf's to the root's children."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["behind"])), ""), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's position in its group (from 0) and the group's size.

    Nodes are dealt to tasks by ranges of the order, so one group may fill many
    tasks; only the number of nodes per group and task is added up.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("group", *order)]
    ranged = nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys, "tie")
    rows = stored(ranged.sortWithinPartitions(*keys, "tie").drop("tie").withColumn("row", F.monotonically_increasing_id()), "ranged")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    parts = rows.groupBy("group", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("task")) - F.col("n")
    parts = parts.select("group", "task", "first", before.alias("before"), F.sum("n").over(group).alias("size"))
    return rows.join(parts, ["group", "task"]).withColumn("position", F.expr("before + row - first")).drop("task", "row", "first", "before")


def _level(level: int) -> dict[str, str]:
    """SQL for a row's place on a level: step (rows between nodes), slot in its run, whether it holds a node and whether there are levels above."""
    step = FAN**level
    return {
        "step": step,
        "slot": f"(position div {step} % {FAN})",
        "last": f"((size - 1) div {step})",
        "here": f"position % {step} = 0",
        "open": f"size > {step}",
    }


def _beside(value: str, rows: int) -> str:
    """SQL for a value so many rows further on in the block, or behind if negative."""
    function = "lead" if rows > 0 else "lag"
    return f"{function}({value}, {abs(rows)}) over (partition by group, block order by position)"


def _climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """Add block, the digests d0, d1 ... of the row's nodes level by level, and their siblings s0, s1 ..."""
    rows = nodes.selectExpr("*", f"position div {FAN**levels} as block", "digest as d0")
    for level in range(levels):
        at, digest = _level(level), f"d{level}"
        before = [f"if({at['slot']} >= {k}, {_beside(digest, -k * at['step'])}, '')" for k in range(FAN - 1, 0, -1)]
        behind = [
            f"if({at['slot']} + {k} < {FAN} and position div {at['step']} + {k} <= {at['last']}, {_beside(digest, k * at['step'])}, '')"
            for k in range(1, FAN)
        ]
        siblings = f"struct(concat({', '.join(before)}) as before, concat({', '.join(behind)}) as behind)"
        rows = rows.selectExpr("*", f"if({at['here']} and {at['open']}, {siblings}, null) as s{level}")
        parent = f"if({at['open']}, sha2(concat({digest}, s{level}.behind), 256), {digest})"
        rows = rows.selectExpr("*", f"if({at['here']} and {at['slot']} = 0, {parent}, null) as d{level + 1}")
    return rows


def _with_paths(nodes: DataFrame, levels: int) -> DataFrame:
    """Add block and path: the siblings of the row's node and of its ancestors within the block."""
    rows = _climbed(nodes, levels).selectExpr("*", f"{_NO_PATH} as p{levels}")
    for level in reversed(range(levels)):
        at, above = _level(level), f"p{level + 1}"
        parents = " ".join(f"when {k} then {_beside(above, -k * at['step'])}" for k in range(1, FAN))
        own = f"if({at['open']}, array(s{level}), {_NO_PATH})"
        rows = rows.selectExpr("*", f"if({at['here']}, concat({own}, case {at['slot']} {parents} else {above} end), null) as p{level}")
    return rows.selectExpr(*nodes.drop("digest").columns, "block", "p0 as path")


def _floors(leaves: DataFrame, levels: int) -> list[tuple[DataFrame, int]]:
    """The leaves, the top nodes of their blocks, the top nodes of those blocks ... down to one node per group.

    Beside each floor stands the number of levels up to the next one.
    """
    floors, nodes = [], leaves
    while (largest := nodes.agg(F.max("size")).first()[0] or 1) > 1:
        climb = next(k for k in range(1, levels + 1) if FAN**k >= largest or k == levels)
        floors.append((nodes, climb))
        tops = _climbed(nodes, climb).where(F.col("position") % FAN**climb == 0)
        size = F.ceil(F.col("size") / FAN**climb).alias("size")
        nodes = stored(tops.select("group", F.col("block").alias("position"), size, F.col(f"d{climb}").alias("digest")), "tree")
    return [*floors, (nodes, 0)]


def _descended(floors: list[tuple[DataFrame, int]], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of their group's row in ``tops``, whose path theirs is put before."""
    if len(floors) == 1:
        return floors[0][0].drop("digest", "position", "size").join(tops, "group")
    rows = tops.withColumn("block", F.lit(0).cast("long")).withColumnRenamed("path", "upper")
    for nodes, levels in reversed(floors[:-1]):
        joined = _with_paths(nodes, levels).join(rows, ["group", "block"]).withColumn("path", F.concat("path", "upper"))
        rows = joined.drop("upper", "block", "size").withColumnsRenamed({"position": "block", "path": "upper"})
    return rows.drop("block").withColumnRenamed("upper", "path")


def dataset_manifest(docs: DataFrame, carried: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """One row per document: doc_id, leaf, path, subroot (its source's root), root and the ``carried`` columns.

    ``path`` lists, from the leaf's level to the root's, what stands ``before``
    and ``behind`` the node in its run.  The null source comes first, then the
    others bytewise.  Rows with equal doc_id are ordered by their leaf digest, a
    null doc_id comes first.  Other columns are ignored.
    """
    carried = carried or {}
    key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("group")
    rows = docs.select(key, "doc_id", leaf_digest().alias("digest"), *[c.alias(n) for n, c in carried.items()])
    rows = _numbered(stored(rows, "leaves"), "doc_id", "digest").withColumn("leaf", F.col("digest"))
    floors = _floors(rows, levels)
    subroots = floors[-1][0].select(F.lit("").alias("group"), F.col("group").alias("source_key"), "digest", F.col("digest").alias("subroot"))
    upper = _floors(_numbered(subroots, "source_key"), levels)
    root = upper[-1][0].select("group", F.col("digest").alias("root"), F.expr(_NO_PATH).alias("path"))
    tops = stored(_descended(upper, root).select(F.col("source_key").alias("group"), "subroot", "root", "path"), "subroots")
    return _descended(floors, tops).select("doc_id", "leaf", "path", "subroot", "root", *carried)
