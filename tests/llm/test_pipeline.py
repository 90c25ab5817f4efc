"""The stages over rows made up here, odd ones included."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make(n_words, pick, language):
    words = {"en": ["the", "house", "and", "river", "walks", "green", "of", "stone", "with", "morning"],
             "de": ["der", "Haus", "und", "Fluss", "geht", "grün", "von", "Stein", "mit", "Morgen"]}[language]
    return " ".join(pick.choice(words) + pick.choice(["", "", "s", "er", "en"]) for _ in range(n_words))


@pytest.fixture
def tables(spark, tmp_path):
    pick = random.Random(1)
    rows = [(k, make(pick.choice([40, 90, 200]), pick, ["en", "de"][k % 2]), ["en", "de"][k % 2], "a", 1) for k in range(120)]
    junk = [(200 + k, " ".join(x + "!$%" for x in make(60, pick, "en").upper().split()), "en", "a", 1) for k in range(40)]
    passage = make(80, pick, "en")
    rows += [(300 + k, f"{make(50, pick, 'en')} {passage} {make(50, pick, 'en')}", None, None, None) for k in range(3)]
    rows += [(400, rows[0][1], "en", "b", 1), (401, rows[0][1] + " more", "en", "b", 1), rows[5], rows[5]]
    rows += [(500, None, None, None, None), (501, "", "en", "a", 0), (502, "12 34 !", "en", "a", 7), (None, make(40, pick, "en"), "en", "a", 1)]
    spark.createDataFrame(rows + junk, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], int(r[0] < 200), 0) for r in rows[:120] + junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.collect()]
    assert not {500, 501, 502} & set(kept["languages"]) and len(kept["languages"]) == 168
    assert not [k for k in kept["quality"] if k and 200 <= k < 300] and set(range(120)) <= set(kept["quality"])
    assert not {400, 401} & set(kept["near_copies"]) and kept["near_copies"].count(5) == 1 and None in kept["near_copies"]
    lengths = {r.doc_id: r.n_chars for r in docs.collect()}
    assert lengths[301] < lengths[300] - 200 and lengths[302] < lengths[300] - 200
    packed = corpus_pipeline.as_sequences(spark, docs, tables)
    assert {r.doc_id for r in packed.collect()} == set(kept["passages"])


def test_no_documents(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
