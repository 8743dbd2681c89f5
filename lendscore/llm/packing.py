"""Packing documents into training sequences of several context sizes.

Whole windows are cut from long documents first.  What is left is routed to a
tier by its length; each tier's sequences hold one of its own pieces, and the
gap behind it is filled with the largest shorter pieces that fit, the last of
them cut to size.  Every sequence is thus full at its tier's size, except one
at the end of each packing block.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.llm.shared import tidy
from lendscore.llm.tokens import text_encoder

WINDOW = 1024
TIERS = (1024, 512, 256)
SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context long, step_group long"
)
#: length, document's place in the block, first token, in that order, so that pieces sort by length
Piece = tuple[int, int, int]


def pack_lengths(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Cut documents of the given lengths into pieces and lay them out in sequences (context size, pieces).

    Sequences are exactly as long as their context size, a tier; only the last may be shorter.
    """
    window = tiers[0]
    sequences: list[tuple[int, list[Piece]]] = []
    short: list[Piece] = []
    for doc, n in enumerate(lengths):
        whole = n - n % window
        sequences += [(window, [(window, doc, at)]) for at in range(0, whole, window)]
        if n > whole:
            short.append((n - whole, doc, whole))
    short.sort()
    rest: list[Piece] = []
    for tier, below in zip(tiers, (*tiers[1:], 0), strict=True):
        while short and short[-1][0] > below:
            pieces, gap = [], tier
            while gap and short:
                fits = bisect_right(short, (gap, len(lengths), 0))
                size, doc, at = short.pop(max(fits - 1, 0))
                if size > gap:
                    insort(short, (size - gap, doc, at + gap))
                    size = gap
                pieces.append((size, doc, at))
                gap -= size
            if gap:
                rest += pieces
            else:
                sequences.append((tier, pieces))
    pieces, gap = [], window
    for size, doc, at in rest:
        while size:
            part = min(size, gap)
            pieces.append((part, doc, at))
            size, at, gap = size - part, at + part, gap - part
            if not gap:
                sequences.append((window, pieces))
                pieces, gap = [], window
    if pieces:
        sequences.append((window, pieces))
    return sequences


def step_groups(contexts: list[int], group_tokens: int) -> list[int]:
    """Deal sequences to groups of about equal tokens, each with its share of every context size."""
    groups = max(1, round(sum(contexts) / group_tokens))
    total = {c: contexts.count(c) for c in set(contexts)}
    seen = dict.fromkeys(total, 0)
    out = []
    for c in contexts:
        out.append(seen[c] * groups // total[c])
        seen[c] += 1
    return out


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, block_tokens: int = 1 << 20, group_tokens: int = 256 << 10
) -> DataFrame:
    """Tokenize whole documents and pack them; one row per piece, with its ids (little-endian, 32 bits each).

    A document's ids are its text's ids and then ``end_id``; a null or empty
    text is the end id alone.  Each id lies in exactly one piece.  Rows that
    repeat a doc_id are packed one by one.  Documents are packed where they
    are read, in blocks of about ``block_tokens`` ids, so nothing is shuffled
    and a task holds one block.  ``sequence_id`` is unique, not gapless.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 38
        block: list[tuple[int, bytes]] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = (encoder.ids(text) if text else b"") + end
                block.append((doc_id, ids))
                held += len(ids) // 4
                if held >= block_tokens:
                    yield from laid_out(block, next_id)
                    next_id, block, held = next_id + held, [], 0
        if block:
            yield from laid_out(block, next_id)

    def laid_out(block: list[tuple[int, bytes]], first_id: int) -> Iterator[pa.RecordBatch]:
        sequences = pack_lengths([len(ids) // 4 for _, ids in block])
        groups = step_groups([context for context, _ in sequences], group_tokens)
        columns: list[list] = [[] for _ in range(9)]
        for k, ((context, pieces), group) in enumerate(zip(sequences, groups, strict=True)):
            offset = 0
            for size, doc, at in pieces:
                doc_id, ids = block[doc]
                row = (doc_id, at, size, ids[4 * at : 4 * (at + size)], len(ids) // 4)
                for column, value in zip(columns, (*row, first_id + k, offset, context, first_id + group), strict=True):
                    column.append(value)
                offset += size
        kinds = [pa.binary() if k == 3 else pa.int64() for k in range(9)]
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(tidy(pack), SCHEMA)
