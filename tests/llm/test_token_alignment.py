"""Token alignment against a plain count over every pair of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest

from pitwall.llm import token_alignment as alignment

SCHEMA = "doc_id long, text string, row string, pairs string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in (alignment.FILE_A, alignment.FILE_B)]


def ranges(ids, raw):
    """(id, start, end) of every token."""
    end, found = 0, []
    for i in ids:
        found.append((i, end, end + len(raw[i])))
        end += len(raw[i])
    return found


def brute_force(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    plain, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    plain.encode_special_tokens = True
    raw_a = alignment.ByteTokenizer(open(files[0], "rb").read()).raw
    raw_b = alignment.PieceTokenizer(open(files[1], "rb").read()).raw
    documents = []
    for text in texts:
        a = ranges(plain.encode(" " + text, add_special_tokens=False).ids, raw_a) if text else []
        b = ranges(pieces.encode(text), raw_b) if text else []
        if any(b"".join(raw[t[0]] for t in side) != f" {text}".encode() for side, raw in ((a, raw_a), (b, raw_b))):
            a = b = []
        links = [(x[0], y[0]) for x in a for y in b if max(x[1], y[1]) < min(x[2], y[2])]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(t[0]) for t in side if start <= t[1] < end) for side in (a, b)))
            start = end
        documents.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in documents for pair in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
             sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for n_a, n_b, groups, links in documents]


@pytest.mark.parametrize("frequent", [0, 40, alignment.FREQUENT])
def test_alignment_matches_brute_force(spark, files, frequent):
    """Links are rated alike whether their pairs are looked up or joined."""
    draw = random.Random(12)
    words = ["the", "counter-revolution", "größe", "日本語", "12345", "😀", "don't", "  ", "\n\n", "\t", "x" * 70, "été", "Zürich,"]
    texts = [None, "", " ", "a▁b", "<s> <|endoftext|> </s>", "same text", "same text", "\x00", " " * 5000 + "x", "é" * 300]
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    aligned, ids_b = alignment.align_documents(docs, *files)
    aligned = aligned.cache()
    found = alignment.rate_links(aligned, alignment.count_pairs(aligned, ids_b), frequent).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == brute_force(texts, files)
    assert found[0]["groups_sha256"] == found[3]["groups_sha256"] == "" and found[4]["n_a"] > 0


def test_overlaps_of_random_cuts():
    draw = random.Random(3)
    for _ in range(2000):
        size = draw.randint(1, 60)
        a, b = (sorted({size, *draw.sample(range(1, size + 1), draw.randint(0, size))}) for _ in range(2))
        if draw.random() < 0.5:     # long stretches in common
            b = sorted({size, *a} - {draw.choice(a[:-1] or [0])})
        expected = [(i, j) for i, end_a in enumerate(a) for j, end_b in enumerate(b)
                    if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(end_a, end_b)]
        assert list(zip(*alignment.overlaps(a, b))) == expected


def test_long_texts_and_repeated_ids(spark, files):
    long = "word and another one " * 50_000
    docs = spark.createDataFrame([(1, long, "", ""), (1, "a b", "", ""), (None, "a b", "", "")], SCHEMA)
    rows = sorted(alignment.compare_tokenizers(docs, *files).collect(), key=lambda r: r["n_a"])
    assert len(rows) == 3 and {r["doc_id"] for r in rows[:2]} == {1, None} and rows[2]["n_a"] == 200_001
    assert rows[0]["count_sum"] >= 2 * rows[0]["n_links"]   # every pair of "a b" is in both rows that hold it
    assert alignment.compare_tokenizers(docs.limit(0), *files).count() == 0
