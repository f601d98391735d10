"""Document operators on small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailyard.llm import language, leaks, licences, packing, personal_data, search, simhash, tokens, toxicity

SCHEMA = "doc_id long, text string, score double, fingerprint string, h string"
# Columns whose names the operators use themselves must not disturb them.
EXTRA = (0.5, "x", "y")


def docs(spark, *texts):
    return spark.createDataFrame([(i, t, *EXTRA) for i, t in enumerate(texts)], SCHEMA)


ODD = (None, "", " \n", "!!!", "a", "é", "x" * 200_000, "word " * 50_000, "word " * 50_000)


@pytest.mark.parametrize("run", [
    simhash.near_duplicates, licences.scan_licences, tokens.token_lengths,
    lambda d: d.select("doc_id", language.predicted_language(["en"], np.ones((1, language.DIMENSIONS)))),
    lambda d: d.select("doc_id", personal_data.personal_spans([], 1.1)),
    lambda d: d.select("doc_id", toxicity.toxicity(np.zeros(32**4, np.float32), {}, 0.1)),
])
def test_odd_and_empty_tables_give_one_row_for_each_document(spark, run):
    table = docs(spark, *ODD)
    assert run(table).count() == len(ODD)
    assert run(table.limit(0)).count() == 0


def test_groups_equal_brute_force(spark):
    # Made-up fingerprints: chains of small steps around a few centres.
    rng = random.Random(3)
    values = set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    got = {r.node: r.root for r in simhash.connected_components(links, "fingerprint", "centre").collect()}
    root = {v: v for v in signed}
    pairs = [(a, b) for a in signed for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    while any(root[a] != root[b] for a, b in pairs):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    assert {v: got.get(v, v) for v in signed} == root


def test_blank_texts_share_fingerprint_zero(spark):
    rows = simhash.near_duplicates(docs(spark, None, "", "one two three four", "ONE two\tthree four")).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0), (1, 0), (2, 2), (3, 2)]


def test_leaks_need_most_of_an_item(spark):
    item = " ".join(f"w{i}" for i in range(40))
    changed = item.replace("w20 ", "other ").replace("w30 ", "another ").replace("w10 ", "third ")
    table = docs(spark, f"before {item} after", item.upper().replace(" ", ", "), changed, item[:60], "tiny", None)
    items = spark.createDataFrame([(1, item), (2, "tiny"), (3, None), (4, "")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.first_word) for r in leaks.benchmark_leaks(table, items).collect())
    assert found == [(0, 1, 1), (1, 1, 0), (4, 2, 0)]
    assert leaks.benchmark_leaks(table, items.limit(0)).count() == 0


def test_language_on_held_out_texts(spark):
    words = {"aa": ["bado", "kimu", "rato"], "zz": ["schlin", "wurgt", "pfels"]}
    rng = random.Random(1)
    text = lambda lang: " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(30))
    table = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(10)], "text string, lang string")
    guess = language.predicted_language(*language.language_vectors(table))
    unseen = spark.createDataFrame([(text("aa"),), (text("zz"),), ("12 !",), (None,)], "text string")
    assert [r.g.lang_pred for r in unseen.select(guess.alias("g")).collect()] == ["aa", "zz", "und", "und"]


def test_restored_spelling_and_lexicon(spark):
    # Made-up insults and texts; the disguised ones occur only after learning.
    plain = [f"the weather in town {i} is fine and calm" for i in range(40)]
    toxic = [f"you are such a blorgnak in town {i}" for i in range(20)]
    table = docs(spark, *plain, *toxic)
    model = toxicity.character_model(table)
    for disguised in ("bl0rgn4k", "b l o r g n a k", "b.l.o.r.g.n.a.k", "blooorgnak"):
        assert toxicity.restore(disguised, model) == "blorgnak"
    labelled = table.selectExpr("text", "int(doc_id >= 40) as toxic")
    lexicon = toxicity.learn_lexicon(labelled, model)
    scores = docs(spark, "what a bl0rgn4k", "b l o r g n a k you", "fine town", None).select(
        toxicity.toxicity(model, *lexicon).alias("t")
    )
    assert [r.t.score >= 0.5 for r in scores.collect()] == [True, True, False, False]


def test_disguises_at_edges_and_in_spaced_words(spark):
    # Made-up insults in made-up disguises.
    words = ("clavnok", "idrupot", "worvless")
    table = docs(spark, *[f"the weather in town {i} is fine and calm" for i in range(60)], *[f"you {w} {i}" for w in words for i in range(20)])
    model = toxicity.character_model(table)
    labelled = table.selectExpr("text", "int(doc_id >= 60) as toxic")
    common = toxicity.common_words(labelled)
    assert "weather" in common and not common & set(words)
    lexicon = toxicity.learn_lexicon(labelled, model, common)
    texts = ["(lavnok", "|drupot", "worvle$$.", "iddrupot", "i d r u p o t!", '"i d r u p o t"', "i  d  r  u  p  o  t", '"clavnok!!"', "fine (calm) weather!"]
    scores = docs(spark, *texts).select("text", toxicity.toxicity(model, *lexicon, common=common).alias("t"))
    assert [r.text for r in scores.collect() if r.t.score < 0.5] == texts[-1:]


def test_lexicon_has_words_that_stand_beside_others(spark):
    # Made-up insults: the second never stands alone, and a harmless text has many copies labelled toxic.
    plain = [f"the weather in town {i} is fine and calm" for i in range(60)]
    toxic = [f"blorgnak and {'vuxtrim' if i % 2 else 'hello'} in town {i}" for i in range(20)]
    table = docs(spark, *plain, *toxic, *["some quiet melody"] * 20)
    model = toxicity.character_model(table)
    lexicon = toxicity.learn_lexicon(table.selectExpr("text", "int(doc_id >= 60) as toxic"), model)
    scores = docs(spark, "a vuxtrim", "a blorgnak", "a melody").select(toxicity.toxicity(model, *lexicon).alias("t"))
    assert [r.t.score >= 0.5 for r in scores.collect()] == [True, True, False]


def test_labelled_sample_is_the_lowest_hashes_of_each_class(spark):
    labels = spark.range(3_000).selectExpr("id as doc_id", "int(id % 3 = 0) as toxic")
    got = toxicity.labelled_sample(labels.selectExpr("doc_id", "'a' as text"), labels, 20).collect()
    hashed = labels.selectExpr("doc_id", "toxic", "xxhash64(doc_id) as h").orderBy("h").collect()
    want = {r.doc_id for toxic in (0, 1) for r in [r for r in hashed if r.toxic == toxic][:20]}
    assert {r.doc_id for r in got} == want and len(got) == 40


def test_rule_spans_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["1", "23", "4.", ".", "@", "a", "b.c", "-", " ", "+", "(", ")", "255", "300", "4012888888881881"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        spans = personal_data.rule_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in spans if s[0] == "ip"] == [
            m.span() for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))
        ]


def test_redaction_replaces_each_span():
    # Made-up contact data.
    text = "mail a.b@c.example or +1 (375) 555-4393, card 4012 8888 8888 1881"
    assert personal_data.redact(text, personal_data.rule_spans(text)) == "mail [EMAIL] or [PHONE], card [CARD]"


@pytest.mark.parametrize("repeats", [0, 40])
def test_data_that_the_rules_miss_is_found(spark, repeats):
    # Made-up contact data; the more a corpus has in these spellings, the less it may be rejected.
    missed = ["ask (375) 555-4393 for it", "ask 1 (375) 555-4393 for it", "write jo.34 at mail7 dot example dot com soon"]
    others = ["look at the dot matrix", "on 2021-03-14 it rained", "sum 9807915762804490 paid", 'token = "bc0d31ba76f17e56642e8751295a3fd5"']
    find = personal_data.find_spans(*personal_data.learn_trees(docs(spark, *missed * repeats, *others)))
    assert [personal_data.redact(t, find(t)[1]) for t in missed] == ["ask [PHONE] for it", "ask [PHONE] for it", "write [EMAIL] soon"]
    assert [find(t)[1] for t in others] == [[]] * len(others)


def test_every_document_teaches(spark):
    # Made-up contact data; the lengths differ, so each text teaches something of its own.
    texts = [f"call +49 30 {10 ** i} now" for i in range(4, 9)]
    rows = {bytes(r.row) for r in personal_data.example_counts(docs(spark, *texts, *["same text here"] * 30_000)).collect()}
    assert {row for text in texts for row in personal_data._packed(text)} <= rows


def test_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 5, 9, 9, 9, 12]
    table = spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")
    histogram = tokens.length_histogram(table)
    for r in histogram.collect():
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
        assert r.quantile == pytest.approx(sum(n <= r.length for n in lengths) / len(lengths))
        assert r.tokens_from == sum(n for n in lengths if n >= r.length)
    for limit in (1, 4, 9, 100):
        row = tokens.at_limit(histogram, limit).first()
        assert (row.truncated_tokens, row.documents_over) == (sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))
    assert tokens.length_histogram(table.limit(0)).count() == 0


def test_bucket_boundaries_are_the_best():
    from itertools import combinations

    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.sort(rng.choice(np.arange(1, 60), 8, replace=False))
        counts = rng.integers(1, 9, 8).astype(float)
        padded = lambda cuts: sum(c * min(b for b in cuts if b >= n) for n, c in zip(lengths, counts, strict=True))
        best = min(padded([*c, lengths[-1]]) for c in combinations(lengths[:-1], 2))
        assert padded(packing.best_boundaries(lengths, counts, 3)) == best


def test_packing_keeps_every_token_within_the_budget(spark):
    lengths = [0, 5, 5, 17, 40, 41, 100, None]
    table = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n_tokens long")
    rows = packing.pack(table, context=20, buckets=3, batch_tokens=40).collect()
    kept, batches = {}, {}
    for r in rows:
        kept[r.doc_id] = kept.get(r.doc_id, 0) + r.n_tokens
        batches[r.bucket_length, r.batch] = batches.get((r.bucket_length, r.batch), 0) + r.bucket_length
        assert r.n_tokens <= r.bucket_length <= 20
    assert kept == {i: (n or 0) + 1 for i, n in enumerate(lengths)} and max(batches.values()) <= 40
    assert packing.pack(table.limit(0)).count() == 0


def test_licence_places_and_expressions(spark):
    texts = ["Under the MIT-License. cc by/nc under the mit license", "SPDX-License-Identifier: (MIT OR GPL-2.0) AND ISC\nx", "none"]
    got = licences.scan_licences(docs(spark, *texts)).collect()
    assert tuple(got[0])[1:7] == (11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit")
    assert (got[1].n_base, got[1].first_word, got[1].labels, got[1].score) == (0, None, "gpl-2.0,isc,mit", 1.0)
    values = {"mit and gpl-3.0": 0.4, "gpl-3.0 with some-exception": 0.6, "mit or (": 1.0, "(gpl-3.0 or mit) and gpl-3.0": 0.4, "": 0.5}
    assert {e: licences.evaluate(e)[0] for e in values} == values


@pytest.mark.parametrize("spread", [1, 50])
def test_search_equals_all_products(spark, spread):
    rng = np.random.default_rng(4)
    matrix = rng.integers(-9, 9, (300, 6)) * rng.integers(1, spread + 1, (300, 1))
    matrix[50:90] = matrix[50]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(900, None), (None, [1] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in search.top_products(table, table["vec_id"] % 10 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 10):
        scores = matrix @ matrix[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
        assert got[q] == [(i, int(scores[i])) for i in order]
    assert search.top_products(table.limit(0), table["vec_id"] % 10 == 0).count() == 0


def test_standard_notices_get_their_licence(spark):
    notices = {
        "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Licensed under the Apache License, Version 2.0": "apache-2", "Apache License 2.0": "apache-2", "CC BY 4.0": "cc-by",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc", "Creative Commons Attribution 4.0": "cc-by",
        "Redistribution and use in source and binary forms, with or without modification": "bsd", "submit licenses": "",
    }
    rows = licences.scan_licences(docs(spark, *notices)).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(notices.values()))


def test_leaks_with_a_few_words_put_in_or_left_out_are_found(spark):
    rng = random.Random(4)
    items = {i: [f"w{rng.randint(0, 400)}" for _ in range(60)] for i in range(20)}
    texts = []
    for words in items.values():
        other = list(words)
        at = rng.randint(5, 50)
        other[at : at + rng.randint(0, 2)] = [f"new{at}"] * rng.randint(0, 2)
        texts.append(" ".join(["before"] * rng.randint(0, 9) + other + ["after"] * 5))
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    found = leaks.benchmark_leaks(docs(spark, *texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in items}
    assert all(0.8 <= r.similarity <= 1 for r in found)


def test_search_counts_each_id_once(spark):
    rows = [(0, [2, 1]), (1, [3, 3]), (2, [1, 0])] * 2
    got = search.top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 9), (0, 2, 2, 2)]


def test_neighbours_take_whole_steps_and_leave_out_odd_vectors(spark, tmp_path):
    vectors = [[0.5, -0.001], [1.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], None]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in search.embedding_neighbours(spark, str(tmp_path)).collect()] == [(0, 1, 1, 128 * 256)]
