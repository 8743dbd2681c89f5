"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscore.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    range_coder,
    token_counts,
    token_shards,
    toxicity,
)
from lendscore.llm.tokens import TextEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, n string"
ODD_TEXTS = [None, "", "  \n\t ", "!!! 42", "a", "a  b \n c", "x <|endoftext|> y", "word " * 3000, "É漢字 😀 it's", "same text", "same  text"]


def documents(spark, texts, sources=("s1", None, "s0")):
    rows = [(k, t, "en", sources[k % len(sources)], None, "clash", "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(n=120, seed=3):
    """Random sentences with exact and near copies."""
    rng = random.Random(seed)
    words = [a + b for a in "ba ko mi ten ru".split() for b in "la no sti re go".split()]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 80))) for _ in range(n)]
    for k in range(0, n, 3):
        copy = texts[k].split()
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return texts + texts[:10]


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS + made_up_texts(20)).unionByName(documents(spark, ODD_TEXTS[:6]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    from tokenizers import Tokenizer

    encoder, plain = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    for text in [t for t in ODD_TEXTS if t] + made_up_texts(10) + ["a\n b", " a", "a ", "don't. Stop!'s", "<|startoftext|>A"]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == ids
        assert encoder.count(text) == len(ids)


def test_packing_covers_every_id_once(spark, odd):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack_documents(odd, path).collect()
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for found in by_sequence.values():
        ends = np.cumsum([p.length for p in sorted(found, key=lambda p: p.offset)])
        assert [p.offset for p in sorted(found, key=lambda p: p.offset)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024
    encoder = TextEncoder(path)
    expected = sorted((r.doc_id, (encoder.ids(r.text) if r.text else b"") + bytes(4)) for r in odd.collect())
    assert sum(p.length for p in pieces) == sum(len(ids) // 4 for _, ids in expected)
    for doc_id, ids in expected:
        own = [p for p in pieces if p.doc_id == doc_id and p.doc_tokens == len(ids) // 4]
        assert all(bytes(p.ids) == ids[4 * p.start : 4 * (p.start + p.length)] for p in own)


def test_pack_lengths_leaves_one_sequence_unfilled():
    rng = random.Random(1)
    lengths = [rng.choice([1, 30, 255, 256, 257, 700, 1024, 1025, 5000]) for _ in range(500)]
    sequences = packing.pack_lengths(lengths)
    sizes = [(context, sum(size for size, _, _ in pieces)) for context, pieces in sequences]
    assert sum(context != size for context, size in sizes) <= 1
    ids = sorted((doc, at + k) for _, pieces in sequences for size, doc, at in pieces for k in (0, size - 1))
    assert len({(doc, at) for _, pieces in sequences for _, doc, at in pieces}) == sum(len(p) for _, p in sequences)
    assert ids[-1][0] == len(lengths) - 1 and sum(s for _, s in sizes) == sum(lengths)


@pytest.mark.parametrize("n", [0, 1, 63, 5000, 700_000])
def test_range_coder_round_trip(n):
    ids = (np.random.default_rng(n).pareto(1, n) * 5).astype(np.uint32) % 60_000
    frame = range_coder.Frame(range_coder.encode(ids))
    assert np.array_equal(frame.ids(), ids)
    if n > range_coder.LANES * range_coder.CHECKPOINT_ROWS:
        assert np.array_equal(frame.part(0, 1), ids[range_coder.LANES * range_coder.CHECKPOINT_ROWS :])


def test_token_shards_round_trip(spark, odd, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    docs = odd.dropDuplicates(["doc_id"])
    token_shards.write_token_shards(docs, path, str(tmp_path / "shards"), shard_tokens=500)
    found = sorted(token_shards.read_token_shards(spark, str(tmp_path / "shards")).collect())
    encoder, start = TextEncoder(path), 0
    for row, doc in zip(found, docs.orderBy("doc_id").collect(), strict=True):
        ids = (encoder.ids(doc.text) if doc.text else b"") + bytes(4)
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc.doc_id, start, len(ids) // 4, ids)
        start += row.n_tokens


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, percent):
    texts = [*ODD_TEXTS, *made_up_texts()]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]]
    expected = smallest_reachable(range(len(sets)), links)
    found = {r.doc_id: r for r in near_dedup.near_duplicates(documents(spark, texts), percent).collect()}
    assert {k: r.component_id for k, r in found.items()} == expected
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in enumerate(sets)}


def test_blocks_of_a_group_link_as_the_whole(spark, monkeypatch):
    texts = made_up_texts(30)
    whole = sorted(near_dedup.near_duplicates(documents(spark, texts)).collect())
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    assert sorted(near_dedup.near_duplicates(documents(spark, texts)).collect()) == whole


def test_exact_duplicates_equal_brute_force(spark):
    texts = [*ODD_TEXTS, *made_up_texts(30)]
    norm = ["".join(c for c in t or "" if c not in " \t\n\x0b\f\r") for t in texts]
    for row in exact_dedup.exact_duplicates(documents(spark, texts), salts=3).collect():
        group = [k for k, t in enumerate(norm) if t == norm[row.doc_id]]
        assert row.keep_id == min(group, key=lambda k: (-len(texts[k] or ""), k))
        assert row.group_size == len(group) and row.kept == (row.keep_id == row.doc_id)


def test_mix_comes_near_its_targets(spark):
    texts = [*ODD_TEXTS, *made_up_texts(400)]
    docs = documents(spark, texts, sources=["b", None, "a", "a", "tiny", "a"])
    rows = mixing.mix_report(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_report(docs).collect())
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        s = source[r.doc_id]
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r.size
        sizes[s], taken[s], targets[s] = r.source_size, taken.get(s, 0) + r.taken, r.target
    order = [*sorted(s for s in sizes if s is not None), None]
    weights, total = dict(zip(order, (5, 2, 1, 5), strict=True)), sum(sizes.values())
    expected, open_ = {}, set(order)
    while open_:
        level = (total - sum(expected.values())) / sum(weights[s] for s in open_)
        above = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        expected |= {s: 3 * sizes[s] for s in above} if above else {s: level * weights[s] for s in open_}
        open_ = open_ - above if above else set()
    assert targets == pytest.approx(expected)
    # One text of 3,000 words is without a source; all others have 80 at most.
    assert all(abs(taken[s] - targets[s]) <= (3000 if s is None else 80) for s in order)
    copies = mixing.mixed_documents(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] * len((texts[r.doc_id] or "").split()) for r in copies if texts[r.doc_id]} == {
        r.doc_id: r.taken for r in rows if r.taken or (texts[r.doc_id] and any(c.doc_id == r.doc_id for c in copies))
    }


def test_a_large_mix_has_more_shards(spark):
    docs = documents(spark, made_up_texts(400), sources=["a", "b", "b"])
    few, many = (mixing.mix_report(docs, shard_words=n).collect() for n in (10**9, 100))
    assert {s for r in few for s in r.shards} <= set(range(64))
    words = sum(r.size for r in many)
    shards = [s for r in many for s in r.shards]
    assert 64 < len(set(shards)) and max(shards) < -(-words // 100)
    for rows in (few, many):
        assert all(r.taken == r.size * len(r.shards) for r in rows)
        for target in {r.target for r in rows}:
            assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 80


def test_split_quotas_fill_every_shard_alike(spark):
    quotas = [10, 0, 333, 57]
    shards = mixing.split_quotas(spark.createDataFrame([(quotas,)], "quotas array<int>"), 8, 1).collect()
    assert sorted(r.low for r in shards) == list(range(8))
    assert [sum(q) for q in zip(*(r.quotas for r in shards), strict=True)] == quotas
    assert {sum(r.quotas) for r in shards} == {50}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 48))
    near = base[:30] + rng.normal(size=(30, 48)) * 0.12
    vectors = [*base.tolist(), *near.tolist(), *base[:5].tolist(), [0.0] * 48, [None] * 48, None, [float("nan")] * 48]
    rows = [(k, v, None if k == 3 else k % 2 if k < 60 else (k - 60) % 2) for k, v in enumerate(vectors)]
    usable = [k for k in range(95) if k != 3]
    unit = {k: np.array(vectors[k]) / np.linalg.norm(vectors[k]) for k in usable}
    links = [(a, b) for a, b in combinations(usable, 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    expected = smallest_reachable(range(len(rows)), links)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for row in embedding_dedup.near_vectors(frame).collect():
        assert row.component_id == expected[row.vec_id]
        assert row.n_links == sum(row.vec_id in link for link in links)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(2)
    lines = [" ".join(rng.choices(["la", "nomi", "stire", "go"], k=rng.randint(1, 14))) for _ in range(40)]
    for line in lines[:30]:
        edited = list(line)
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(len(edited))] = rng.choice(["", "x", "yz"])
        lines.append("".join(edited))
    # One long line with a word put in somewhere: alike, but further apart than two edits.
    words = "la nomi stire go teno mira sola pente".split() * 2
    lines += [" ".join([*words[:k], word, *words[k:]]) for k in range(0, 16, 3) for word in ("abcd", "abce", "wxyz")]
    lines += ["Are is anwh reenen.", "Are. Is anwh reenen.", "stop", "stoop!", "q", "vwx", "zz"]
    texts = ["\n".join(lines[k : k + 4]) for k in range(0, len(lines), 4)] + [None, "", "\n\n", lines[0]]
    seen, expected = [], {}
    for k, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            near = any(_distance(line, s) <= min(2, len(line) // 12, len(s) // 12) for s in seen)
            if not line.strip(" ") or not near:
                kept.append(line)
            if line.strip(" "):
                seen.append(line)
        expected[k] = None if text is None else "\n".join(kept)
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert found == expected


@pytest.mark.parametrize("common", [0, 100, token_counts.COMMON])
def test_token_counts_equal_the_library(spark, odd, common):
    """With any number of common stretches: the others' frequencies are joined."""
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    docs = odd.unionByName(documents(spark, [" a", "a ", "a\n b", "don't. Stop!'s", "x <|startoftext|> A", "y" * 150 + " " + "z" * 150]))
    found = sorted(tuple(r) for r in token_counts.token_counts(docs, path, 2048, common).collect())
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    counts = [(k, len(text.encode()), len(plain.encode(text, add_special_tokens=False).ids)) for k, text in texts]
    assert found == sorted((*c, c[2] > 2048) for c in counts)


def _fold(folds):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def test_languages_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = language_id.identify_languages(docs, _fold(3) == 1).join(docs, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97


def test_toxicity_held_out(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.toxicity_scores(docs, labels, _fold(4) == 2).join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    assert np.mean(toxic) > 0.85 and np.mean([r.predicted for r in rows if not r.toxic]) < 0.01


def test_odd_and_empty_tables(spark, odd):
    none = F.lit(False)
    labels = spark.createDataFrame([(4, 1), (9, 0), (None, 1)], "doc_id long, toxic int")
    path = tokenizer_path("byte_bpe_50k.json")
    jobs = [
        lambda d: language_id.identify_languages(d, none),
        lambda d: toxicity.toxicity_scores(d, labels, none),
        near_dedup.near_duplicates,
        exact_dedup.exact_duplicates,
        mixing.mix_report,
        line_dedup.without_repeated_lines,
        lambda d: token_counts.token_counts(d, path, 10),
    ]
    for job in jobs:
        assert job(odd).count() == odd.count()
        assert job(odd.limit(0)).count() == 0
    assert packing.pack_documents(odd.limit(0), path).count() == 0
    assert embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    found = {r.doc_id: r.lang_pred for r in jobs[0](odd).collect()}
    assert [found[k] for k in range(4)] == ["und"] * 4 and found[4] == "en"


def test_pipeline(spark, odd):
    import corpus_pipeline

    docs = odd
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        assert name == "packing" or out.columns == odd.columns
        assert stage(spark, odd.limit(0), "").count() == 0
        docs = spark.createDataFrame(out.collect(), out.schema)
    assert docs.count() > 0


def test_pipeline_drops_copies_from_a_similarity_of_four_fifths(spark):
    import corpus_pipeline

    words = [f"w{k}" for k in range(54)]
    # 50 runs of five words each; one changed word alters five of them: 45 of 55 are common, 0.82.
    changed = [*words[:20], "changed", *words[21:]]
    docs = documents(spark, [" ".join(words), " ".join(changed), "another text"])
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()) == [0, 2]


def test_one_letter_text_among_languages(spark):
    texts = {"en": "the cat and the dog", "de": "der hund und die katze", "fr": "le chien et le chat", "fi": "kissa ja koira"}
    rows = [(k, text, lang) for k, (lang, text) in enumerate(texts.items())] + [(4, "a", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, F.lit(False)).collect()}
    assert [found[k].lang_pred for k in range(4)] == list(texts)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_source_without_words_in_a_mix(spark):
    texts = [None, "some words here", "", "a few more words", " \n ", "and the last ones"]
    docs = documents(spark, texts, sources=["blank", "full"])
    rows = {r.doc_id: r for r in mixing.mix_report(docs).collect()}
    assert [(rows[k].source_size, rows[k].target, rows[k].taken) for k in (0, 2, 4)] == [(0, 0.0, 0)] * 3
    assert {rows[k].source_size for k in (1, 3, 5)} == {11} and sum(r.taken for r in rows.values()) > 0


def test_pipeline_keeps_texts_without_language_labels(spark):
    import corpus_pipeline

    docs = documents(spark, ["a clean text", None, "!!! 42", "another one"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 3]


def test_pipeline_tells_documents_apart_by_text(spark):
    import corpus_pipeline

    texts = ["one text here", "quite another one", "a third of them", "one  text here", "the fourth and last"]
    rows = [(k, t, "en", "s") for k, t in zip([7, 7, None, 7, None], texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        found = sorted((r.doc_id or 0, "".join(r.text.split())) for r in docs.collect())
        expected = [(k or 0, "".join(t.split())) for k, t, *_ in rows[: 3 if name != "language_id" else 4] + rows[4:]]
        assert found == sorted(expected)


def test_short_lines_and_line_ends_stay(spark):
    lines = ["10", "42", "2018", "2019", "yes", "yet", "", "2019-01-02", "2019-01-03"]
    texts = ["\r\n".join(lines), "one\r\n\r\ntwo\r\n\r\nthree"]
    found = line_dedup.without_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in found} == dict(enumerate(texts))
    assert {r.doc_id: r.n_lines for r in found} == {0: 8, 1: 3}


def test_lines_with_equal_hashes_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "line_id", lambda line: F.lit(7).cast("long"))
    texts = ["a first line of some length", "quite another line of text", "a first line of some length"]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: ""}


def test_copies_without_doc_id(spark):
    docs = spark.createDataFrame([(None, "a  b"), (4, "ab"), (None, "c"), (None, "c"), (5, "c"), (None, "d")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {(None, None, 2, True), (4, None, 2, False), (None, 5, 3, False), (5, 5, 3, True), (None, None, 1, True)}
    stay = exact_dedup.without_exact_duplicates(docs).collect()
    assert sorted(map(tuple, stay), key=str) == [(5, "c"), (None, "a  b"), (None, "d")]


def test_pipeline_keeps_columns_of_any_name(spark):
    import corpus_pipeline

    names = ["given_id", "copy_id", "mix_shards", "row", "digest", "size", "place", "component_id"]
    docs = documents(spark, made_up_texts(6)).select("doc_id", "text", "lang", "source", *[F.lit(n).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        rows = docs.collect()
        assert rows and all([r[n] for n in names] == names for r in rows)


def test_pipeline_names_missing_languages(spark):
    import corpus_pipeline

    texts = [f"{w} der und die ist" if k % 2 else f"{w} the and of is" for k, w in enumerate(["haus", "house", "baum", "tree"] * 5)]
    rows = [(k, t, None if k > 15 else ["en", "de"][k % 2], "s") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.known_language(spark, docs, "").collect()
    assert [r.lang for r in sorted(found)] == ["en", "de"] * 10
