"""Stages of the corpus pipeline on small rows that are made up for the tests."""

import random

import corpus_pipeline

COLUMNS = "doc_id int, text string, lang string, source string"


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_language_stage_fills_labels_and_chooses(spark):
    r = random.Random(2)
    words = {"aa": ["kala", "mata", "rana", "tala"], "bb": ["stren", "plint", "gresk", "brond"]}
    made = [(i, " ".join(r.choices(words[k], k=30)), k if i < 40 else None, "s") for i, k in enumerate(["aa", "bb"] * 25)]
    made += [(90, None, "aa", "s"), (91, "12 !", None, "s")]
    docs = spark.createDataFrame(made, COLUMNS)
    got = corpus_pipeline.known_languages(spark, docs, "")
    assert got.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in got.collect()} == {i: ["aa", "bb"][i % 2] for i in range(50)}
    assert ids(corpus_pipeline.known_languages(spark, docs, "", ["bb"])) == list(range(1, 50, 2))


def test_documents_stay_when_no_language_can_be_learned(spark):
    made = [(1, "some words", None, "s"), (2, "long " * 5000, None, "s"), (3, "12 !", None, "s"), (4, None, "en", "s")]
    assert ids(corpus_pipeline.known_languages(spark, spark.createDataFrame(made, COLUMNS), "")) == [1, 2]


def test_line_stage_with_and_without_character_counts(spark):
    docs = spark.createDataFrame([(i, f"own {i}\nshared", None, "s") for i in range(12)], COLUMNS)
    assert {r["text"] for r in corpus_pipeline.without_shared_lines(spark, docs, "").collect()} == {f"own {i}" for i in range(12)}
    counted = corpus_pipeline.without_shared_lines(spark, docs.selectExpr("*", "length(text) AS n_chars"), "")
    assert all(r["n_chars"] == len(r["text"]) for r in counted.collect())


def test_later_stages_drop_copies_and_benchmarks_and_count_repeats(spark, tmp_path):
    r = random.Random(3)
    text = lambda n: " ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(n))
    texts = [text(40) for _ in range(6)]
    made = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate([*texts, texts[0], texts[3]])]
    docs = spark.createDataFrame(made, COLUMNS)
    single = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert single.count() == 6 and {r["text"] for r in single.collect()} == set(texts)
    passage = " ".join(texts[1].split()[5:25])
    spark.createDataFrame([("t", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, single, str(tmp_path))
    assert {r["text"] for r in clean.collect()} == set(texts) - {texts[1]}
    mixed = corpus_pipeline.mixed_sources(spark, clean, "").collect()
    assert mixed and all(r["taken"] == r["copies"] * r["size"] and 1 <= r["copies"] <= 3 for r in mixed)
