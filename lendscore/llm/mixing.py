"""Mixing sources to target weights, with exact quotas for every output shard.

Each source's documents are permuted by a hash and cut into blocks.  A source's
quota is the number of block draws that come to its target: every block once per
whole pass, then a further run of blocks, the last one cut to the document.  Down
a splitting tree, a node's quotas are divided between its two halves by
multivariate hypergeometric draws, as if all draws had been shuffled.  Each shard
then takes its quota of every source's blocks; a document is in the mix once per
draw that covers its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore.llm.shared import stored

WEIGHTS = (5, 2, 1)
MOST = 3
WORD = r"[^\x20\x09-\x0D]+"
#: An output shard holds about this many words, but a small mix has ``LEAST_SHARDS``.
SHARD_WORDS = 100_000_000
LEAST_SHARDS = 64
#: Places of a document in its source's permutation; a block is a run of them.
PLACES = 1 << 40


def word_count(text: str = "text") -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(PLACES))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Add each source's target: its weight's share of all sizes, at most ``most`` times its own size.

    Sources take the weights in turn, ordered by code point, null last.  What
    a capped source leaves is shared among the others by weight, and again
    until none is above its cap.  ``sources`` has a row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.lit(list(weights)), (turn % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * most
    # In order of cap per weight, a source is capped if the level it would get is above that.
    before = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / weight_left)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everything)
    target = F.least(cap.cast("double"), F.coalesce(F.col("weight") * open_level, cap.cast("double")))
    return levels.withColumn("target", target).drop("level", "weight")


def _cut_offs(measured: DataFrame, targets: DataFrame, width: int) -> DataFrame:
    """Per source: passes (whole rounds of its documents taken) and cut_off (further documents have smaller places)."""
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    wanted = targets.withColumn("passes", passes).withColumn("extra", F.col("target") - F.col("passes") * F.col("source_size"))
    by_block = measured.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    so_far = F.sum("block_size").over(Window.partitionBy("source").orderBy("block"))
    same = F.col("b.source").eqNullSafe(F.col("w.source"))
    # The first block that reaches the extra words is taken in part.
    edge = (
        by_block.withColumn("so_far", so_far)
        .alias("b")
        .join(wanted.alias("w"), same)
        .where((F.col("so_far") >= F.col("extra")) & (F.col("so_far") - F.col("block_size") < F.col("extra")))
        .select("w.source", "block", "extra", (F.col("so_far") - F.col("block_size")).alias("before"))
    )
    inside = measured.alias("b").join(edge.alias("w"), same & (F.col("b.block") == F.col("w.block")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("b.source").orderBy("place"))
    cuts = inside.select("b.source", "b.block", "place", "before", "extra", reached.alias("reached"))
    start = F.col("block") * width
    fits = F.col("reached") <= F.col("extra")
    cuts = cuts.groupBy("source").agg(
        F.coalesce(F.max(F.when(fits, F.col("place") + 1)), F.first(start)).alias("cut_off"),
        (F.first("extra") - F.coalesce(F.max(F.when(fits, F.col("reached"))), F.first("before"))).alias("missing"),
    )
    # One further document, the one nearest in size to the words still missing, closes most of the gap.
    beyond = measured.alias("b").join(cuts.alias("w"), same).where("place >= cut_off and abs(size - missing) < missing")
    last = beyond.groupBy("w.source").agg(F.min_by("place", F.struct(F.abs(F.col("size") - F.col("missing")), "place")).alias("last_place"))
    found = wanted.alias("w").join(cuts.alias("b"), same, "left").select(
        "w.source", "source_size", "target", "passes", F.coalesce("cut_off", F.lit(0)).alias("cut_off")
    )
    return found.alias("w").join(last.alias("b"), same, "left").select("w.*", F.coalesce("last_place", F.lit(-1)).alias("last_place"))


#: Splits a node's quotas: each block in turn goes left with the chance that fills the left half exactly.
_LEFT_QUOTAS = """
aggregate(
  quotas,
  named_struct('room', left_room, 'blocks', blocks, 'taken', cast(array() as array<int>)),
  (node, quota) -> aggregate(
    sequence(0, quota),
    named_struct('room', node.room, 'blocks', node.blocks, 'taken', 0),
    (s, k) -> if(
      k > 0 and pmod(xxhash64({seed}, low, high, s.blocks), 1000000007) * s.blocks < s.room * 1000000007L,
      named_struct('room', s.room - 1, 'blocks', s.blocks - 1, 'taken', s.taken + 1),
      named_struct('room', s.room, 'blocks', s.blocks - if(k > 0, 1, 0), 'taken', s.taken)
    ),
    s -> named_struct('room', s.room, 'blocks', s.blocks, 'taken', array_append(node.taken, s.taken))
  ),
  node -> node.taken
)
"""


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide ``quotas`` (one row: array of draws per source) among output shards of equal size.

    Returns a row per shard: low (the shard), quotas, and any other columns given.
    """
    rest = [c for c in quotas.columns if c != "quotas"]
    blocks = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
    nodes = quotas.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas", *rest)
    for _ in range((shards - 1).bit_length()):
        middle = F.expr("low + (high - low + 1) div 2").cast("int")
        sized = nodes.withColumns({"middle": middle, "blocks": blocks})
        sized = sized.withColumn("left_room", F.expr("blocks * (middle - low) div (high - low)"))
        halves = sized.withColumn("left", F.expr(_LEFT_QUOTAS.format(seed=seed))).select(
            F.explode(
                F.expr(
                    "filter(array(named_struct('low', low, 'high', middle, 'quotas', left), named_struct('low', middle, "
                    "'high', high, 'quotas', zip_with(quotas, left, (q, l) -> q - l))), half -> half.low < half.high)"
                )
            ).alias("half"),
            *rest,
        )
        nodes = halves.select("half.*", *rest)
    return nodes.select("low", "quotas", *rest)


def _draws(cuts: DataFrame, blocks: int, shards: int, seed: int) -> DataFrame:
    """Per source and block: draws, an array of (shard, low, high), each taking the documents at places from low to below high."""
    width = PLACES // blocks
    whole = F.col("passes") * blocks + F.ceil(F.col("cut_off") / width).cast("int")
    # The one document beyond the cut-off is a draw of its own.
    listed = cuts.select("source", "passes", "cut_off", "last_place", whole.alias("whole"))
    listed = listed.withColumn("quota", F.col("whole") + (F.col("last_place") >= 0).cast("int"))
    fields = ["source", "quota", "passes", "cut_off", "last_place", "whole"]
    in_order = F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("last"), *fields)))
    quotas = listed.agg(in_order.alias("sources")).select(F.col("sources.quota").alias("quotas"), "sources")
    dealt = split_quotas(quotas, shards, seed).select(F.col("low").alias("shard"), F.explode(F.arrays_zip("sources", "quotas")).alias("x"))
    dealt = dealt.select("shard", F.col("x.quotas").alias("n"), "x.sources.*")
    # Shards take a source's blocks in turn, so no two take the same draw.
    end = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    drawn = dealt.withColumn("end", end).where("n > 0").withColumn("draw", F.explode(F.expr("sequence(end - n, end - 1)")))
    alone = F.col("draw") == F.col("whole")
    low = F.when(alone, F.col("last_place")).otherwise(F.col("draw") % blocks * width)
    high = F.when(alone, low + 1).when(F.col("draw") >= F.col("passes") * blocks, F.least(low + width, "cut_off")).otherwise(low + width)
    ranged = drawn.select("source", "draw", "shard", low.alias("low"), high.alias("high"))
    return ranged.groupBy("source", F.expr(f"low div {width}").alias("block")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("draw", "shard", "low", "high"))), lambda d: d.dropFields("draw")).alias("draws")
    )


def plan_mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 1, shard_words: int = SHARD_WORDS
) -> tuple[DataFrame, DataFrame, int]:
    """The mix's sources (source, source_size, target), its draws per source and block, and the number of blocks of a source."""
    measured = stored(docs.select("source", word_count().alias("size"), place(seed).alias("place")), "sizes")
    sources = stored(measured.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = max(LEAST_SHARDS, -(-words // shard_words))
    # Several blocks of each source for every shard; a power of two divides the places evenly.
    blocks = 1 << (4 * shards - 1).bit_length()
    width = PLACES // blocks
    blocked = measured.withColumn("block", F.expr(f"place div {width}"))
    cuts = stored(_cut_offs(blocked, source_targets(sources, weights, most), width), "cut_offs")
    return cuts.select("source", "source_size", "target"), stored(_draws(cuts, blocks, shards, seed), "draws"), blocks


def with_shards(docs: DataFrame, draws: DataFrame, blocks: int, seed: int = 1) -> DataFrame:
    """Add ``mix_shards`` to each document: the output shards of the draws that cover it, none if the mix leaves it out."""
    at = place(seed)
    same = F.col("docs.source").eqNullSafe(F.col("drawn.source")) & (F.expr(f"docs.mix_place div {PLACES // blocks}") == F.col("drawn.block"))
    covering = F.filter("drawn.draws", lambda d: (d.low <= F.col("docs.mix_place")) & (F.col("docs.mix_place") < d.high))
    shards = F.coalesce(F.transform(covering, lambda d: d.shard), F.array().cast("array<int>"))
    placed = docs.withColumn("mix_place", at).alias("docs")
    return placed.join(draws.alias("drawn"), same, "left").select("docs.*", shards.alias("mix_shards")).drop("mix_place")


def mix_report(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 1, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (its words in the mix, repeats counted), shards (where its copies go).

    Sizes are words.  A source's taken words differ from its target by less
    than a document.  Null texts have size 0; a null source is a source.  Rows
    that repeat a doc_id share their decision.  Other columns are ignored.
    """
    sources, draws, blocks = plan_mix(docs, weights, most, seed, shard_words)
    mixed = with_shards(docs.select("doc_id", "source", word_count().alias("size")), draws, blocks, seed)
    taken = F.col("size") * F.size("mix_shards")
    return mixed.alias("m").join(sources.alias("s"), F.col("m.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("mix_shards").alias("shards")
    )


def mixed_documents(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 1, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """The mix itself: each taken document's row, once per copy, dealt to its output shard and shuffled there."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    _, draws, blocks = plan_mix(docs, weights, most, seed, shard_words)
    copies = with_shards(rows, draws, blocks, seed).select("*", F.posexplode("mix_shards").alias("mix_copy", "mix_shard"))
    shuffled = copies.repartition("mix_shard").sortWithinPartitions("mix_shard", F.xxhash64(F.lit(seed), "doc_id", "mix_copy"))
    return shuffled.select("row.*")
