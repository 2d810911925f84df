"""Mixing, language ID, SentencePiece, pseudonyms, site quality, vector search and WARC."""

import hashlib
import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import (language_id, mixing, pseudonyms, sentencepiece_codec, site_quality, vector_search, warc)

DOCS = "doc_id long, text string, lang string, source string, size string, target string"


def shared_out(sizes, weights, budget, most):
    """Share again, round by round, what sources can't take."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), budget * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        for s in over or open_:
            target[s] = most * sizes[s] if over else share[s]
        left -= sum(target[s] for s in over)
        open_ = open_ - over if over else set()
    return target


def test_mix_meets_targets_with_whole_documents(spark):
    draw = random.Random(1)
    docs = [(i, "w " * int(draw.paretovariate(1) * 5), None, draw.choice(["a", "a", "a", "B", "é", "z", None]), "x", "y")
            for i in range(1500)] + [(9000, None, None, "a", "x", "y"), (9001, "", None, "empty", "x", "y")]
    table = spark.createDataFrame(docs, DOCS)
    rows = mixing.mix(table).collect()
    assert len(rows) == len(docs) and sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(table).collect()), key=str)
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    expected = shared_out(sizes, mixing.WEIGHTS, mixing.BUDGET, mixing.MAX_REPEATS)
    for source in sizes:
        assert targets[source] == pytest.approx(expected[source])
        assert taken[source] == pytest.approx(expected[source], rel=0.05, abs=5)
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    assert mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mix(table.limit(0)).count() == 0


def test_language_id_on_held_out_documents(spark):
    draw = random.Random(2)
    kinds = {"en": ["the", "tion", "and", "wh"], "de": ["ung", "sch", "und", "keit", "ü"], "el": ["και", "το", "ος"]}
    docs = [(i, " ".join("".join(draw.choices(kinds[k], k=2)) for _ in range(draw.randint(3, 200))), k, "s", "", "")
            for i in range(400) for k in [draw.choice(list(kinds))]]
    odd = [(1000, None, "en", "s", "", ""), (1001, "", "en", "s", "", ""), (1002, "12 %%", "en", "s", "", ""),
           (1003, "die ungundsch " * 20_000, None, "s", "", "")]
    table = spark.createDataFrame(docs + odd, DOCS)
    found = {r["doc_id"]: r for r in language_id.identify(table).collect()}
    held = [(found[i]["lang_pred"], lang) for i, _, lang, *_ in docs if found[i]["held_out"]]
    assert len(held) > 60 and np.mean([a == b for a, b in held]) > 0.97
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language_id.identify(table.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert language_id.keep_identified(table).columns == table.columns


def test_documents_stay_when_none_has_a_language(spark):
    docs = spark.createDataFrame([(i, t, None, "s", "", "") for i, t in enumerate(["one", "zwei", "12 %%", "", None])], DOCS)
    assert sorted(r["doc_id"] for r in language_id.keep_identified(docs).collect()) == [0, 1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = language_id.ByteTagger(["a", "b"], *(language_id.Direction.new(rng, 2, 3) for _ in range(2)))
    block, truth = rng.integers(1, 256, (4, 6)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss():
        return -np.log(model.label(block)[:, truth, np.arange(4)]).sum(dtype=np.float64)

    keep = ([], [])
    errors = model.label(block, keep)
    errors[:, truth, np.arange(4)] -= 1
    steps = list(block.T)
    for side, order, kept in ((model.forward, 1, keep[0]), (model.backward, -1, keep[1])):
        found = side.gradients(steps[::order], kept, list(errors)[::order])
        for weights, slopes in zip((side.table, side.recur, side.out), found):
            at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
            before = weights[at]
            weights[at] = before + 0.01
            up = loss()
            weights[at] = before - 0.01
            assert (up - loss()) / 0.02 == pytest.approx(slopes[at], rel=0.03, abs=0.01)
            weights[at] = before


def test_pieces_equal_the_sentencepiece_library(spark):
    from sentencepiece import SentencePieceProcessor

    draw = random.Random(4)
    texts = [None, "", " ", "  two  spaces ", "tab\tand\r\nline", "日本語 ﬁ naïve 😀", "a" * 5000, "=" * 99, "<s> </s> <0x0A>"]
    texts += ["".join(draw.choice("abetion  \nsr.,1é ") for _ in range(draw.randint(1, 80))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "", "", "", "") for i, t in enumerate(texts)], DOCS)
    encoded = sentencepiece_codec.encode_documents(docs)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    library = SentencePieceProcessor(model_file=sentencepiece_codec.default_model())
    for i, text in enumerate(texts):
        assert list(rows[i]["token_ids"]) == library.encode(text or ""), text
        assert rows[i]["decodes"] and rows[i]["n_tokens"] == len(rows[i]["token_ids"])
    decoded = {r["doc_id"]: r["text"] for r in sentencepiece_codec.decode_documents(encoded).collect()}
    assert [decoded[i] for i in range(len(texts))] == [t or "" for t in texts]


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up for this test.
    values = ["4111 1111 1111 1111", "4111111111111111", "+1 (826) 555-4081", "10.0.0.1", "2024-02-29", "31.12.1999",
              "ann.lee@example.org"]
    kept = ["4111111111111112", "2023-02-30", "999.1.1.1", "1.2.3.4.5", "12345678901234567890", "no data"]
    texts = [f"{v} and {v}." for v in values] + kept + [None, "", 'token = "0123456789abcdef"']
    docs = spark.createDataFrame([(i, t, "", "", "", "") for i, t in enumerate(texts)], DOCS)
    out = [r["text"] for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    for value, text in zip(values, out):
        first, second = text.removesuffix(".").split(" and ")
        assert first == second != value
        if "@" not in value:
            assert re.sub(r"\d+", "9", first) == re.sub(r"\d+", "9", value)
    assert luhn(out[0].split(" and ")[0]) and out[0].replace(" ", "")[:16] == out[1][:16]
    assert out[len(values):-1] == [*kept, None, ""]
    assert re.fullmatch(r'token = "[0-9a-f]{16}"', out[-1]) and out[-1] != texts[-1]
    other = [r["text"] for r in pseudonyms.pseudonymise(docs, "other").orderBy("doc_id").collect()]
    assert all(a != b for a, b in zip(out[:len(values)], other))


def test_credentials_of_any_case_and_length(spark):
    # All values are made up for this test.
    secrets = ["0123456789abcdef", "k" * 64, "k" * 65, "Zx9." * 75, "1234567890123456", "2023-02-30", "ab@cd.example!rest"]
    names = ["TOKEN", "Secret", "passWord", "API_KEY", "api-key", "ApiKey", "token"]
    texts = [f'{name} = "{secret}";' for name, secret in zip(names, secrets)] + ['TOKEN = "short"', 'tokens "0123456789"']
    docs = spark.createDataFrame([(i, t, "", "", "", "") for i, t in enumerate(texts)], DOCS)
    rows = pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()
    for name, secret, row in zip(names, secrets, rows):
        assert re.fullmatch(rf'{name} = "[0-9a-f]{{{len(secret)}}}";', row["text"]) and secret not in row["text"]
        assert row["n_replaced"] == 1
    assert [r["text"] for r in rows[len(names):]] == texts[len(names):]
    long = rows[3]["text"].split('"')[1]
    assert len({long[i:i + 64] for i in range(0, 300, 64)}) == 5


def test_long_texts_and_any_column_names(spark):
    # Made up for this test: patterns that go on for very long.
    long = ["x@" + "ab." * 300_000 + "org", "1." * 500_000, "12-" * 300_000, "1 " * 500_000, '"' * 900_000,
            "token = '" + "k" * 900_000, "a" * 900_000 + "@b.example", "+1 (" * 200_000, "ab@cd.example " * 1000]
    docs = spark.createDataFrame([(i, t, "kept", "kept") for i, t in enumerate(long)], "doc_id long, text string, found_0 string, _found string")
    rows = pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()
    assert all(r["found_0"] == r["_found"] == "kept" for r in rows)
    assert rows[-1]["n_replaced"] == 1000 and "ab@cd" not in rows[-1]["text"]
    assert [len(r["text"]) for r in rows[1:6]] == [len(t) for t in long[1:6]]


def test_dates_in_every_notation(spark):
    values = ["12/25/2023", "02-29-2024", "2023/12/25", "2023.12.25", "2023/1/5", "25/12/2023", "2023-12-25"]
    orders = ["%m/%d/%Y", "%m-%d-%Y", "%Y/%m/%d", "%Y.%m.%d", "%Y/%m/%d", "%d/%m/%Y", "%Y-%m-%d"]
    kept = ["02/30/2023", "13/13/2023", "02-29-2023", "2023/13/01", "2023/12.25", "12/25/1799", "12/25/2200"]
    docs = spark.createDataFrame([(i, f"on {v}.", "", "", "", "") for i, v in enumerate(values + kept)], DOCS)
    out = [r["text"][3:-1] for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert out[len(values):] == kept
    for value, made, order in zip(values, out, orders):
        assert made != value and 1800 <= datetime.strptime(made, order).year < 2200


def test_month_first_dates_are_permuted_among_themselves(spark):
    days = spark.sql("select explode(sequence(date'1800-01-01', date'2199-12-31')) as day").where("day(day) > 12")
    value = F.date_format("day", "MM/dd/yyyy")
    made = F.to_date(pseudonyms.pseudonym(value, "key"), "MM/dd/yyyy")
    row = days.repartition(8).select(made.alias("made")).agg(
        F.count("*"), F.count_distinct("made"), F.min(F.day("made")), F.min(F.year("made")), F.max(F.year("made"))).first()
    assert tuple(row) == (88497, 88497, 13, 1800, 2199)


def test_digit_permutation_is_one_to_one(spark):
    digits = F.lpad(F.col("id").cast("string"), 3, "0")
    made = spark.range(1000).select(pseudonyms.permute_digits("key", "t", digits).alias("d"))
    assert sorted(r["d"] for r in made.collect()) == [f"{i:03d}" for i in range(1000)]


def test_site_quality_shrinks_sparse_sites(spark):
    draw = random.Random(6)
    good = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(40))
    bad = lambda: "%% ## " * draw.randint(5, 40)
    docs, labels = [], []
    for i in range(600):
        site, is_good = ("fine", draw.random() < 0.95) if i % 2 else ("poor", draw.random() < 0.15)
        docs.append((i, good() if is_good else bad(), "p", site, "", ""))
        labels.append((i, int(is_good)))
    docs += [(1000, good(), "p", "sparse", "", ""), (1001, None, None, None, "", ""), (1002, good(), None, "fine", "", "")]
    table = spark.createDataFrame(docs, DOCS)
    truth = spark.createDataFrame([*labels, (1000, None)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in site_quality.score_quality(table, truth, F.col("source"), F.col("lang")).collect()}
    assert len(rows) == len(docs)
    held = [(rows[i]["kept"], bool(q)) for i, q in labels if rows[i]["held_out"]]
    assert np.mean([a == b for a, b in held]) > 0.95
    rate = {d[3]: rows[d[0]]["path_rate"] for d in docs}
    assert rate["poor"] < 0.3 and rate["fine"] > 0.85 and 0.3 < rate["sparse"] < 0.85
    unlabelled = site_quality.score_quality(table, truth.limit(0), F.col("source"), F.col("lang"))
    assert unlabelled.where("kept").count() == len(docs)


def test_vector_search_recall_and_ties(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.4).tolist() for i in range(3000)]
    vectors += [[2.0] * 8] * 300  # one very common vector
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)],
                                  "vec_id long, embedding array<double>, leaf string")
    found = {}
    for r in vector_search.search(table, F.col("vec_id") % 50 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    matrix, hits = np.array(vectors), 0
    assert sorted(found) == list(range(0, len(vectors), 50))
    for query, near in found.items():
        scores = (matrix * matrix[query]).sum(axis=1)
        assert all(score == scores[i] for i, score in near) and len(near) == 10 and query not in dict(near)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(scores)), -scores))[:10]) & set(dict(near)))
    assert hits / (10 * len(found)) >= 0.9
    assert vector_search.search(table.limit(0), F.col("vec_id") % 2 == 0).count() == 0
    assert vector_search.search(table.limit(3), F.col("vec_id") == 0).count() == 2


def test_vectors_of_a_small_far_cluster_find_enough_neighbours(spark):
    rng = np.random.default_rng(9)
    centres = np.repeat([np.eye(8)[0], -np.eye(8)[0], 50 * np.eye(8)[1]], [1000, 1000, 6], axis=0)
    vectors = (centres + rng.normal(size=centres.shape) * 0.1).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = vector_search.search(table, F.col("vec_id") % 100 >= 0, k=20, target=0.3).groupBy("query_id").count()
    assert {r["count"] for r in found.collect()} == {20} and found.count() == len(vectors)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>größe</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 20  # a payload that looks like records
    pages = [(3, "http://a.example/x?q=1#f", long), (1, "http://b.example", long), (2, None, None), (4, "bad\r\nurl", "short"),
             (5, "http://c.example/", "short"), (None, "http://d.example/", "no id")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, kind string")
    warc.write_archives(table, str(tmp_path / "archive"))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "archive")).cache()).collect()
    found = {r["metadata"]["fields"].get("page-id"): r for r in captures}
    assert len(captures) == len(pages)
    for page_id, url, html in pages:
        row = found[None if page_id is None else str(page_id)]
        digest = hashlib.sha256((html or "").encode()).hexdigest()
        assert row["response"]["payload_digest"] == f"sha256:{digest}"
        assert row["response"]["kind"] == ("revisit" if page_id == 3 else "response")
        assert bytes(row["response"]["payload"]).decode() == ("" if page_id == 3 else html or "")
        assert row["target_uri"] == (url and url.replace("\r\n", "")) and row["request"] is not None
    assert found["3"]["response"]["refers_to"] == "<urn:page:1:response>"


def test_pages_that_share_an_id_are_all_archived(spark, tmp_path):
    same, other = "<p>same</p>" * 20, "<p>other</p>" * 20
    pages = [(1, "http://a.example/", same), (2, "http://b.example/", same), (2, "http://c.example/", other),
             (2, "http://d.example/", "short"), (3, "http://e.example/", other), (None, "http://f.example/", "short"),
             (None, "http://g.example/", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "archive"))
    records = warc.read_records(spark, str(tmp_path / "archive")).cache()
    captures = {r["target_uri"]: r for r in warc.assemble_captures(records).collect()}
    assert records.select("record_id").distinct().count() == records.count() == 3 * len(pages)
    for page_id, url, html in pages:
        row, fields = captures[url], captures[url]["metadata"]["fields"]
        assert row["response"]["payload_digest"] == f"sha256:{hashlib.sha256(html.encode()).hexdigest()}"
        assert fields["payload-length"] == str(len(html)) and fields.get("page-id") == (page_id and str(page_id))
    kinds = {url[7]: row["response"]["kind"] for url, row in captures.items()}
    assert kinds == {**dict.fromkeys("acdfg", "response"), "b": "revisit", "e": "revisit"}
    assert captures["http://e.example/"]["response"]["refers_to"] == captures["http://c.example/"]["record_id"]


def test_capture_figures_come_from_the_archived_payload(spark, tmp_path):
    page = "<p>größe</p>" * 20
    table = spark.createDataFrame([(1, "a", page), (2, "b", page), (3, "c", "short")], "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "archive"))
    records = warc.read_records(spark, str(tmp_path / "archive")).cache()
    # The payload is cut off on purpose, as in a damaged archive.
    cut = records.withColumn("payload", F.when(F.col("kind") == "response", F.substring("payload", 1, 4)).otherwise(F.col("payload")))
    for archive, size in ((records, None), (cut, 4)):
        found = {r["page_id"]: r for r in warc.list_captures(archive).collect()}
        for page_id, html in ((1, page), (2, page), (3, "short")):
            left = html.encode()[:size]
            assert found[page_id]["payload_bytes"] == len(left)
            assert found[page_id]["payload_digest"] == hashlib.sha256(left).hexdigest()
        assert [(found[i]["record_type"], found[i]["refers_to"]) for i in (1, 2)] == [("response", None), ("revisit", 1)]
