"""Tokenizer alignment against a plain version over whole texts, on texts made up for the tests."""

import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from lendscore.llm import alignment
from lendscore.llm.perfect_hash import PerfectHash
from lendscore.llm.tokens import byte_letters, tokenizer_path
from tests.llm.test_corpus import ODD_TEXTS, documents, made_up_texts

PATHS = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = ODD_TEXTS + ["x▁y and", " a", "a ", "  two", "<s> b </s>", "\r\n\tx  \n y", "naïve café, 12.5% off!", "漢字かな交じり", "a b c"]


def plain_tokens(text):
    """Both tokenizers' (id, bytes) of a whole text; none if one of them changes it."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(tokenizer_path(PATHS[0])), SentencePieceProcessor(model_file=tokenizer_path(PATHS[1]))
    a.encode_special_tokens = True
    letters = {c: k for k, c in enumerate(byte_letters())}
    own = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    other = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        other.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    same = b"".join(x for _, x in own) == whole == b"".join(x for _, x in other)
    return (own, other) if same and text else ([], [])


def plain_alignment(texts):
    found, counts = [], Counter()
    for text in texts:
        sides, ends = plain_tokens(text or ""), []
        for side in sides:
            ends.append(np.cumsum([len(x) for _, x in side]).tolist())
        spans = [[(e - len(x), e, i) for e, (i, x) in zip(end, side)] for end, side in zip(ends, sides)]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        counts.update(links)
        cuts, groups, start = sorted(set(ends[0]) & set(ends[1])), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for _, e, i in side if start < e <= cut) for side in spans))
            start = cut
        found.append((len(sides[0]), len(sides[1]), len(groups), links, sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [
        (k, n_a, n_b, n_groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for k, (n_a, n_b, n_groups, links, digest) in enumerate(found)
    ]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_a_plain_version(spark, monkeypatch, small):
    if small:  # several buckets, branches and passes, and memories that overflow
        for name, value in {"PAIRS": 40, "ROWS": 5, "BRANCHES": 2, "HELD": 120, "TEXTS": 7}.items():
            monkeypatch.setattr(alignment, name, value)
    texts = [t for t in TEXTS if not t or len(t) < 5000] + made_up_texts(20)
    docs = documents(spark, texts).repartition(3)
    found = alignment.aligned_documents(docs, *map(tokenizer_path, PATHS)).collect()
    assert sorted(map(tuple, found)) == plain_alignment(texts)


def test_counting_holds_few_links_however_many_texts_a_task_has():
    letters = np.random.default_rng(1).integers(97, 123, (6000, 600), np.uint8)  # made-up texts without spaces
    batch = pa.RecordBatch.from_pydict({"text": [row.tobytes().decode() for row in letters]})
    count = alignment._counter(*map(tokenizer_path, PATHS))
    tracemalloc.start()
    try:
        n_links = sum(int(found["n"].to_numpy().sum()) for found in count(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_links > 2_000_000 and peak < 80e6


def test_no_documents(spark):
    empty = documents(spark, ["x"]).where("false")
    assert alignment.aligned_documents(empty, *map(tokenizer_path, PATHS)).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 50_000))
    made = PerfectHash.of(keys)
    assert sorted(made.numbers(keys)) == list(range(len(keys)))
    assert len(made.words) * 64 < 6 * len(keys)
    assert PerfectHash.of(keys[:0]).numbers(keys[:3]).tolist() == [-1] * 3
