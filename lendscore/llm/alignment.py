"""Aligning the tokens of two tokenizers, and how often their ids meet in the corpus.

Both tokenizers write a text's bytes, cut differently.  Two tokens are linked
where their bytes overlap; a place where tokens of both end closes a group.
Neither tokenizer joins anything over a single space between two other
characters, so the stretches between such spaces are aligned one by one, and
each distinct one once for many texts.

A first pass counts the linked pairs of ids.  The distinct pairs get numbers by
minimal perfect hashing, so counts are dense vectors without keys, which are
summed in a tree.  A second pass aligns the documents again and looks up the
counts, checking the key that the table holds under a pair's number.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.llm.perfect_hash import PerfectHash
from lendscore.llm.shared import stored, tidy
from lendscore.llm.tokens import SINGLE_SPACE, byte_letters

#: Pairs per hash and vector, rows of counts per leaf of the summing tree and its fan-in, pairs held at once in the second pass.
PAIRS, ROWS, BRANCHES, HELD = 1 << 19, 1 << 22, 16, 1 << 23
#: Distinct stretches and their links remembered at a time, stretches encoded together, and texts handled at a time.
STRETCHES, LINKS, TOGETHER, TEXTS = 500_000, 1 << 21, 500, 256
_B = np.int64(32)


#: White space other than a space, next to a space.
_NOT_SINGLE = [x for c in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f " for x in (f" {c}", f"{c} ")]


def _cut(text: str) -> list[str]:
    """The text's stretches between single spaces."""
    if text.isascii() and text[:1] != " " != text[-1:] and not any(x in text for x in _NOT_SINGLE):
        return text.split(" ")
    return SINGLE_SPACE.split(text)


def _flat(parts: list) -> np.ndarray:
    return np.fromiter(chain.from_iterable(parts), np.int64)


class Aligner:
    """Aligns the tokens of a ``tokenizers`` file (a) and of a ``sentencepiece`` model (b)."""

    def __init__(self, path_a: str, path_b: str):
        # One thread each: tasks share the cores already, and every further thread holds memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b, num_threads=1)
        self._a.encode_special_tokens = True
        byte = {letter: k for k, letter in enumerate(byte_letters())}
        tokens = [self._a.id_to_token(k) or "" for k in range(self._a.get_vocab_size())]
        self._bytes_a = [bytes(byte.get(c, 0) for c in t) for t in tokens]
        pieces = enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(k) else p.replace("▁", " ").encode() for k, p in pieces]
        self._labels = np.array([[f"{k}{mark}" for k in range(max(len(tokens), len(self._bytes_b)))] for mark in ",|;"], object)
        self._sizes_a, self._sizes_b = np.array([*map(len, self._bytes_a)]), np.array([*map(len, self._bytes_b)])

    def _tokens(self, stretches: list[str], bounds: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both sides' ids, and which stretches' bytes differ; these have no ids.

        The stretches between two bounds are encoded as one text, unless their bytes differ.
        """
        parts = [" ".join(stretches[x:y]) for x, y in pairwise(bounds)]
        all_a = [e.ids for e in self._a.encode_batch_fast([" " + part for part in parts], add_special_tokens=False)]
        all_b, differs, mixed = self._b.encode(parts), np.zeros(len(stretches), bool), set()
        for k, part in enumerate(parts):
            own = b" " + part.encode()
            if any(b"".join(map(known.__getitem__, ids)) != own for known, ids in ((self._bytes_a, all_a[k]), (self._bytes_b, all_b[k]))):
                all_a[k] = all_b[k] = []
                differs[bounds[k]] = True
                mixed.update(range(bounds[k] + 1, bounds[k + 1]))
        if mixed:
            return self._tokens(stretches, sorted(mixed.union(bounds)))
        return _flat(all_a), _flat(all_b), differs

    def align(self, stretches: list[str], write: bool) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Per stretch n_a, n_b, n_groups, n_links and whether its bytes differ; all links, as b id << 32 | a id; and the groups as text.

        If asked to, each group is written ``a,a|b,b;``.  A stretch whose bytes differ has no tokens.
        """
        n = len(stretches)
        alone = [k for k, s in enumerate(stretches) if not s or s[0].isspace() or s[-1].isspace()]
        a, b, differs = self._tokens(stretches, sorted({*range(0, n, TOGETHER), n, *alone, *[k + 1 for k in alone]}))
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        ends = np.cumsum(np.where(differs, 0, [1 + len(s.encode()) for s in stretches]))
        n_a, n_b = [np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (ends_a, ends_b)]
        # A mark per byte shows where tokens of b end, so each token of a finds those it overlaps by counting.
        marks = np.zeros(int(ends_b[-1]) + 1 if len(b) else 1, np.int64)
        marks[ends_b] = 1
        before = np.cumsum(marks)
        first = before[ends_a - self._sizes_a[a]]
        closes_a = marks[ends_a] == 1
        n_links = before[ends_a] - first + ~closes_a
        linked_b = np.arange(n_links.sum()) + np.repeat(first - np.cumsum(n_links) + n_links, n_links)
        links = b[linked_b] << _B | np.repeat(a, n_links)
        owner = np.repeat(np.arange(len(stretches)), n_a)
        stats = [np.bincount(owner, weights=x, minlength=len(stretches)).astype(np.int64) for x in (closes_a, n_links)]
        stats = np.stack([n_a, n_b, *stats, differs], axis=1)
        return stats, links, self._written(a, b, ends_a, ends_b, closes_a, n_a + n_b) if write else []

    def _written(self, a, b, ends_a, ends_b, closes_a, sizes) -> list[str]:
        closes_b = np.isin(ends_b, ends_a, assume_unique=True)
        groups = np.concatenate([2 * (np.cumsum(closes_a) - closes_a), 2 * (np.cumsum(closes_b) - closes_b) + 1])
        order = np.argsort(groups, kind="stable")
        marks = np.concatenate([np.where(closes_a, 1, 0), np.where(closes_b, 2, 0)])[order]
        written = self._labels[marks, np.concatenate([a, b])[order]].tolist()
        bounds = [0, *np.cumsum(sizes).tolist()]
        return ["".join(written[x:y]) for x, y in zip(bounds, bounds[1:])]


class _Numbers(dict):
    """Numbers stretches as they come up, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, stretch: str) -> int:
        number = self[stretch] = len(self)
        self.new.append(stretch)
        return number


class _Stretches:
    """Aligned stretches by number; forgotten once there are too many of them, or of their links."""

    def __init__(self, aligner: Aligner, learn, write: bool):
        self._aligner, self._learn, self._write = aligner, learn, write
        self.forget()

    def forget(self) -> None:
        self._numbers, self._n_links = _Numbers(), 0
        self.stats, self.texts, self.links = [], [], []

    def full(self) -> bool:
        return len(self._numbers) > STRETCHES or self._n_links > LINKS

    def __len__(self) -> int:
        return len(self._numbers)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' stretches, and how many each text has."""
        cut = [*map(_cut, texts)]
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(cut)), np.int64)
        if new := self._numbers.new:
            self._numbers.new = []
            stats, links, written = self._aligner.align(new, self._write)
            self._n_links += len(links)
            self._learn(self, stats, links, written)
        return numbers, np.array([*map(len, cut)])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def _counter(path_a: str, path_b: str):
    """Counts a task's linked pairs: pair, n."""

    def keep(memory: _Stretches, stats, links, written) -> None:
        memory.stats = np.concatenate([memory.stats, stats[:, 4] > 0]) if len(memory.stats) else stats[:, 4] > 0
        pairs, places = np.unique(links, return_inverse=True)
        memory.links.append((pairs, places.astype(np.int32), stats[:, 3].astype(np.int32)))

    def counted(memory: _Stretches, seen: np.ndarray) -> pa.RecordBatch:
        """Sums each lot of stretches that were learnt together, then the sums."""
        found, sums, start = [np.empty(0, np.int64)], [np.empty(0)], 0
        for pairs, places, n_links in memory.links:
            times = np.repeat(seen[start : start + len(n_links)], n_links)
            found.append(pairs)
            sums.append(np.bincount(places, weights=times, minlength=len(pairs)))
            start += len(n_links)
        pairs, places = np.unique(np.concatenate(found), return_inverse=True)
        n = np.bincount(places, weights=np.concatenate(sums), minlength=len(pairs)).astype(np.int64)
        return pa.RecordBatch.from_pydict({"pair": pairs[n > 0], "n": n[n > 0]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, seen = _Stretches(Aligner(path_a, path_b), keep, False), np.empty(0, np.int64)
        for batch in _texts(batches):
            texts = [text for text in batch.column(0).to_pylist() if text]
            if not texts:
                continue
            numbers, sizes = memory.of(texts)
            owners = np.repeat(np.arange(len(texts)), sizes)
            differs = np.bincount(owners, weights=memory.stats[numbers]) > 0
            seen = np.concatenate([seen, np.zeros(len(memory) - len(seen), np.int64)])
            seen += np.bincount(numbers[~differs[owners]], minlength=len(memory))
            if memory.full():
                yield counted(memory, seen)
                memory.forget()
                seen = seen[:0]
        yield counted(memory, seen)

    return run


def _hash_of(group: tuple, rows: pa.Table) -> pa.Table:
    """A bucket's distinct pairs in the order of their numbers, and the hash that gives the numbers."""
    pairs = np.unique(rows["pair"].to_numpy())
    made = PerfectHash.of(pairs)
    keys = np.empty_like(pairs)
    keys[made.numbers(pairs)] = pairs
    return pa.table({"bucket": [group[0].as_py()], "sizes": [made.sizes], "words": [made.words.tobytes()], "keys": [keys.tobytes()]})


def _vector(group: tuple, rows: pa.Table, hashes: pa.Table) -> pa.Table:
    """A leaf of the summing tree: counts by the pairs' numbers."""
    made = PerfectHash(hashes["sizes"][0].as_py(), np.frombuffer(hashes["words"][0].as_py(), "<u8"))
    pairs, n = rows["pair"].to_numpy(), rows["n"].to_numpy()
    counts = np.zeros(hashes["n_pairs"][0].as_py(), np.int64)
    np.add.at(counts, made.numbers(pairs), n)
    return pa.table({"bucket": [group[0].as_py()], "branch": [group[1].as_py()], "counts": [counts.tobytes()]})


def _summed(group: tuple, rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.int64) for x in rows["counts"])
    return pa.table({"bucket": [group[0].as_py()], "branch": [group[1].as_py()], "counts": [total.tobytes()]})


def pair_table(counted: DataFrame) -> tuple[DataFrame, int]:
    """Sum counts (pair, n) into one row per bucket: bucket, sizes and words of its hash, keys and counts by number.

    All pairs of one b id lie in one bucket.  Also returns the number of buckets.
    """
    distinct = stored(counted.select("pair").distinct(), "pairs")
    buckets = max(1, -(-distinct.count() // PAIRS))
    bucket = F.expr(f"cast((pair >> 32) % {buckets} as long) as bucket")
    schema = "bucket long, sizes array<long>, words binary, keys binary"
    hashes = stored(distinct.select(bucket, "pair").groupBy("bucket").applyInArrow(_hash_of, schema), "pair_hashes")
    branches = max(1, -(-counted.count() // (buckets * ROWS)))
    rows = counted.select(bucket, F.expr(f"cast(pmod(xxhash64(pair, n), {branches}) as long) as branch"), "pair", "n")
    branch, n_pairs = F.explode(F.sequence(F.lit(0), F.lit(branches - 1)).cast("array<long>")).alias("branch"), F.expr("octet_length(keys) div 8 as n_pairs")
    copies = hashes.select("bucket", branch, "sizes", "words", n_pairs)
    used = copies.join(rows.select("bucket", "branch").distinct(), ["bucket", "branch"], "left_semi")
    tree = rows.groupBy("bucket", "branch").cogroup(used.groupBy("bucket", "branch"))
    vectors = tree.applyInArrow(_vector, "bucket long, branch long, counts binary")
    while branches > 1:
        branches = -(-branches // BRANCHES)
        vectors = vectors.withColumn("branch", F.expr(f"branch div {BRANCHES}"))
        vectors = vectors.groupBy("bucket", "branch").applyInArrow(_summed, "bucket long, branch long, counts binary")
    return stored(hashes.join(vectors.drop("branch"), "bucket"), "pair_table"), buckets


class PairCounts:
    """Counts of the pairs in some rows of a pair table, and whether each is the highest of its b id."""

    def __init__(self, rows: list, buckets: int):
        self._buckets, self._of = buckets, {}
        for row in rows:
            keys, counts = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["counts"], np.int64)
            ids, places = np.unique(keys >> _B, return_inverse=True)
            highest = np.zeros(len(ids), np.int64)
            np.maximum.at(highest, places, counts)
            made = PerfectHash(row["sizes"], np.frombuffer(row["words"], "<u8"))
            self._of[row["bucket"]] = made, keys, counts, counts == highest[places]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """count and best of each pair; 0 for pairs in other rows of the table."""
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        buckets = (pairs >> _B) % self._buckets
        for bucket in np.unique(buckets).tolist():
            if bucket in self._of:
                made, keys, counts, is_best = self._of[bucket]
                own = np.flatnonzero(buckets == bucket)
                numbers = made.numbers(pairs[own])
                known = (numbers >= 0) & (keys[numbers] == pairs[own])
                count[own[known]], best[own[known]] = counts[numbers[known]], is_best[numbers[known]]
        return count, best


_FOUND = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _reporter(path_a: str, path_b: str, table, keep_text: bool):
    """Adds the counts that ``table`` holds to documents (text, doc_id, n_best, count_sum)."""

    def keep(memory: _Stretches, stats, links, written) -> None:
        count, best = table.value.look_up(links)
        owner = np.repeat(np.arange(len(stats)), stats[:, 3])
        sums = np.zeros((len(stats), 2), np.int64)
        np.add.at(sums, owner, np.stack([best, count], axis=1))
        stats = np.concatenate([stats, sums], axis=1)
        memory.stats = np.concatenate([memory.stats, stats]) if len(memory.stats) else stats
        memory.texts += written

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Stretches(Aligner(path_a, path_b), keep, True)
        for batch in _texts(batches):
            texts = [text or "" for text in batch.column(0).to_pylist()]
            numbers, sizes = memory.of(texts)
            ends = np.cumsum(sizes)
            sums = np.add.reduceat(memory.stats[numbers], ends - sizes, axis=0)
            sums[(sums[:, 4] > 0) | [not text for text in texts]] = 0
            digests, written, number = [], memory.texts, numbers.tolist()
            for n_a, start, end in zip(sums[:, 0].tolist(), (ends - sizes).tolist(), ends.tolist()):
                groups = "".join([written[k] for k in number[start:end]])[:-1] if n_a else ""
                digests.append(sha256(groups.encode()).hexdigest() if n_a else "")
            columns = {"text": batch.column(0)} if keep_text else {}
            columns["doc_id"] = batch.column(1)
            columns |= dict(zip(_FOUND, sums[:, [0, 1, 2, 3, 5, 6]].T, strict=True))
            for name, before in zip(_FOUND[-2:], batch.columns[2:], strict=True):
                columns[name] = columns[name] + before.to_numpy()
            columns["groups_sha256"] = digests
            yield pa.RecordBatch.from_pydict(columns)
            if memory.full():
                memory.forget()

    return run


def aligned_documents(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``tokenizer`` is a byte-level ``tokenizers`` file (a), which reads a space
    before the text, and ``model`` a ``sentencepiece`` model (b), which adds one
    itself.  A link's count is how many links of all documents hold its two ids;
    ``n_best`` is how many of a document's links have the highest count of their
    b id, and ``count_sum`` the sum of their counts.  The digest is that of the
    groups, written ``a,a|b;a|b,b``.  Texts that are null, empty or not written
    unchanged by both tokenizers have no tokens: zeros and an empty digest.
    Repeated rows count one by one.  Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    counted = stored(docs.select("text").mapInArrow(tidy(_counter(tokenizer, model)), "pair long, n long"), "pair_counts")
    table, buckets = pair_table(counted)
    zero = F.lit(0).cast("long")
    rows, at_once = docs.select("text", "doc_id", zero.alias("n_best"), zero.alias("count_sum")), max(1, HELD // PAIRS)
    for first in range(0, buckets, at_once):
        last = first + at_once >= buckets
        held = context.broadcast(PairCounts(table.where(F.col("bucket").between(first, first + at_once - 1)).collect(), buckets))
        schema = ("" if last else "text string, ") + "doc_id long, " + ", ".join(f"{c} long" for c in _FOUND) + ", groups_sha256 string"
        rows = rows.select("text", "doc_id", "n_best", "count_sum").mapInArrow(tidy(_reporter(tokenizer, model, held, not last)), schema)
        rows = rows if last else stored(rows, "aligned")
    return rows
