"""The corpus pipeline's stages on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_decide_as_they_say(spark, tmp_path):
    words = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu") for b in ("ren", "lo", "sig", "dap", "fu")]
    item = " ".join(words[:12])
    rows = [
        (1, " ".join(words), "aa", "s", 1), (2, " ".join(words), None, "s", 1), (3, "123 !", "aa", "s", 1), (4, None, "aa", None, None),
        (5, f"{' '.join(words[::-1])} {item}", "aa", "s", 1), (6, f"{' '.join(words[::2])} a@b.example", "aa", "s", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, f"{item}")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept.append({r.doc_id for r in docs.collect()})
        if stage is corpus_pipeline.redact_personal_data:
            assert [r.text[-7:] for r in docs.where("doc_id = 6").collect()] == ["[EMAIL]"]
    assert kept == [{1, 2, 5, 6}, {1, 5, 6}, {6}, {6}, {6}]
    assert all(stage(spark, spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long"), str(tmp_path)).count() == 0
               for _, stage in corpus_pipeline.STAGES)


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_group_stays(spark, tmp_path):
    texts = [" ".join(f"{w}{i}" for i in range(20)) for w in ("ba", "ko", "mi")]
    rows = [(i, t, "aa", "s", 1) for i, t in [(7, texts[0]), (5, texts[0]), (8, texts[1]), (None, texts[1]), (None, texts[2])]]
    docs = spark.createDataFrame(rows * 2, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, (5, 8, None), strict=True))
    spark.createDataFrame([(1, texts[2])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert len(clean) == 8 and texts[2] not in {r.text for r in clean}


def test_documents_stay_when_no_language_is_known(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None, "s", 1), (2, "12 !", None, "s", 1), (3, None, None, "s", 1)], SCHEMA)
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.keep_languages(spark, docs, str(tmp_path)).collect()] == [(1, "und")]


def test_other_columns_keep_their_values_whatever_their_names(spark, tmp_path):
    names = ["found", "row_key", "key", "doc", "component_id", "a.b"]
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "some words here", None, "s", 15, *names)], SCHEMA + "".join(f", `{n}` string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert [tuple(r)[5:] for r in docs.collect()] == [tuple(names)] and docs.columns[5:] == names


def test_batches_hold_one_language_found_or_given(spark, tmp_path):
    texts = ["baren kolo misig tudap", "vuxtri yewq zhurp gyff"]
    rows = [(i, texts[i % 2], None if i > 3 else ("aa", "bb")[i % 2], "s", 1) for i in range(8)]
    docs = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    packed = corpus_pipeline.pack_batches(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.lang) for r in packed) == [(i, ("aa", "bb")[i % 2]) for i in range(8)]
