"""Exact, SimHash and suffix dedup against brute force on small tables with odd rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import simhash_dedup as simhash
from pitwall.llm import suffix_dedup as suffix
from pitwall.llm.components import components
from pitwall.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string, count string"
TEXTS = [None, "", "Same text", "same TEXT", "same text", "sÄme", "säme", "a" * 300 + "x", "a" * 300 + "y",
         "A" * 300 + "x", " ", "one", "eno"]


def table(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", None) for i, t in enumerate(texts)], SCHEMA)


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_groups_match_brute_force(spark):
    rows = {r["doc_id"]: r for r in exact_duplicates(table(spark, TEXTS), hash_all=True).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if lower(other) == lower(text)]
        expected = (max(same), len(same), i == max(same), hashlib.sha256(lower(text).encode()).hexdigest())
        assert tuple(rows[i])[1:] == expected


def test_exact_dedup_keeps_one_of_each_group_and_every_column(spark):
    docs = table(spark, TEXTS)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(lower(r["text"]) for r in kept.collect()) == Counter({lower(t) for t in TEXTS})
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 201: 200}


def test_fingerprint_counts_every_shingle():
    import xxhash

    text = "The cat  sat\ton THE cat sat on the cat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text, 3) == expected
    assert simhash.text_fingerprint("One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.text_fingerprint(" \n", 3) == simhash.text_fingerprint(None, 3) == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_vantage_point_shards_lose_no_close_pair(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), replace=False))
                      for _ in base], np.uint64)
    prints = np.unique(np.concatenate([base, base ^ flips, base[:1] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))]))
    rows = spark.createDataFrame(list(enumerate(prints.view(np.int64).tolist())), "node long, fingerprint long")
    links = simhash.near_links(rows, max_bits, shard_rows=30)  # many shards, some compared in blocks
    found = {r["node"]: r["component"] for r in components(links).collect()}

    label = np.arange(len(prints))
    close = [np.flatnonzero(np.bitwise_count(p ^ prints) <= max_bits) for p in prints]
    for _ in prints:
        new = np.array([label[c].min() for c in close])
        if (new == label).all():
            break
        label = new
    assert [found.get(i, i) for i in range(len(prints))] == label.tolist()


def test_near_duplicates_of_odd_rows(spark):
    rows = simhash.near_duplicates(table(spark, [None, " ", "a b c d", "A b  c\nd", "something else here now"])).collect()
    found = {r["doc_id"]: (r["component_id"], r["fingerprint"]) for r in rows}
    assert [found[i][0] for i in range(5)] == [0, 0, 2, 2, 4]
    assert found[0][1] == "0" * 16
    assert simhash.near_duplicates(table(spark, ["x"]).limit(0)).count() == 0


def cut_by_brute_force(texts, length):
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = True
        result.append((len(t), int(gone.sum()), len(suffix.runs(gone)[0]), bytes(np.frombuffer(t, np.uint8)[~gone])))
    return result


def test_run_length_index_finds_repeated_windows():
    draw = random.Random(3)
    for _ in range(100):
        texts = [bytes(draw.choice(b"ab") for _ in range(draw.randint(6, 60))) for _ in range(draw.randint(1, 5))]
        every = [t[i:i + 6] for t in texts for i in range(len(t) - 5)]
        for text, found in zip(texts, suffix.repeated_windows(texts, 6)):
            assert found.tolist() == [every.count(text[i:i + 6]) > 1 for i in range(len(text) - 5)]


@pytest.mark.parametrize("hot_key_bytes", [0, suffix.HOT_KEY_BYTES])
def test_repeats_are_cut_as_by_brute_force(spark, hot_key_bytes):
    """Both ways to resolve a key, by index and by counted windows, give the exact result."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgé") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    passage = " ".join(draw.choices(words, k=40))
    texts = [None, "", "short", "x" * 500, "ab" * 300, passage, passage]
    for _ in range(40):
        own = draw.choices(words, k=60)
        at = draw.randint(0, 60)
        texts.append(" ".join(own[:at] + passage.split()[draw.randint(0, 20):draw.randint(15, 40)] + own[at:]))
    rows = {r["doc_id"]: r for r in suffix.cut_repeats(table(spark, texts), 80, hot_key_bytes=hot_key_bytes).collect()}
    expected = cut_by_brute_force([(t or "").encode() for t in texts], 80)
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for _, r in sorted(rows.items())] == expected


@pytest.mark.parametrize("hot_key_bytes", [0, suffix.HOT_KEY_BYTES])
def test_documents_without_an_id_are_matched_against(spark, hot_key_bytes):
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdefg") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    docs = []
    for i in range(12):
        passage = draw.choices(words, k=40)
        for k, (start, stop) in enumerate([(0, 30), (5, 40), (5, 40)][:2 + i % 2]):
            text = " ".join(draw.choices(words, k=30) + passage[start:stop] + draw.choices(words, k=30))
            docs.append((None if k == i // 2 % 2 else 10 * i + k, text))
    docs += [(None, docs[0][1])] * 2
    found = suffix.cut_repeats(spark.createDataFrame(docs, "doc_id long, text string"), 80, hot_key_bytes=hot_key_bytes).collect()
    expected = cut_by_brute_force([text.encode() for _, text in docs], 80)
    assert {r["doc_id"]: tuple(r)[1:] for r in found if r["doc_id"] is not None} == {
        doc_id: row for (doc_id, _), row in zip(docs, expected) if doc_id is not None}
    assert [r["n_removed"] for r in found if r["doc_id"] is None] == [0] * sum(doc_id is None for doc_id, _ in docs)


def test_stretches_of_long_texts_are_cut_by_byte(spark):
    texts = {1: "aé漢😀" * 300_000, 2: "short text", None: "no id"}
    cuts = {1: [(7, 5, i, 1500, i % 2 == 0) for i in range(6000)], 2: [(8, 5, 2, 4, True)],
            None: [(9, 5, 0, 5, False)]}
    rows = spark.createDataFrame(
        [(d, t, cuts[d]) for d, t in texts.items()],
        "doc_id long, text string, cuts array<struct<key: long, bytes: long, first: long, size: int, once: boolean>>")
    got = Counter((*r[:5], bytes(r["raw"])) for r in suffix.cut_texts(rows).collect())
    encoded = {d: t.encode() for d, t in texts.items()}
    assert got == Counter((d, key, n, first, once, encoded[d][first:first + size])
                          for d, own in cuts.items() for key, n, first, size, once in own)


def test_suffix_dedup_of_an_empty_table(spark):
    assert suffix.cut_repeats(table(spark, ["x"]).limit(0)).count() == 0
