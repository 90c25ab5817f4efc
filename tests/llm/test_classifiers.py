"""Language and quality models on texts made up here, with rows held out from training."""

import random

import numpy as np
import pyarrow as pa

from carflow.llm.language import fit_languages, identify_languages
from carflow.llm.quality import QualityModel, features, fit_quality, predict, score_quality

SYLLABLES = {"aa": ["ka", "ti", "lo", "mun", "ra"], "bb": ["ß", "sch", "ung", "ver", "ö"], "cc": ["ñe", "cion", "el", "que", "do"]}
ODD = [(1000, None, None), (1001, "", "aa"), (1002, "12 34 _ !", "bb"), (1003, "語", None), (1004, "kati " * 40_000, "aa"),
       (1005, "½ ² Ⅷ", "bb")]
SCHEMA = "doc_id long, text string, lang string, score string, predicted string"


def text(pick, lang, n):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_languages_of_unseen_texts(spark):
    pick = random.Random(3)
    rows = [(k, text(pick, lang, pick.choice([3, 40])), lang) for k, lang in enumerate(list(SYLLABLES) * 60)]
    docs = table(spark, rows + ODD + rows[:3])
    model = fit_languages(docs.filter("doc_id % 5 > 0 and doc_id < 1000 or doc_id = 1001"))
    found = identify_languages(docs, model).collect()
    assert len(found) == len(rows) + len(ODD) + 3 and found[0].asDict().keys() == {"doc_id", "text", "lang", "predicted", "lang_pred", "score"}
    held_out = [r for r in found if r.doc_id < 1000 and r.doc_id % 5 == 0]
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.97 * len(held_out)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in found if r.doc_id >= 1000}
    assert odd[1000] == odd[1001] == odd[1002] == odd[1005] == ("und", 0.0) and odd[1004][0] == "aa"
    assert all(0 <= r.score <= 1 for r in found)
    nothing = identify_languages(docs, fit_languages(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"} and identify_languages(docs.limit(0), model).count() == 0


def test_pairs_by_sum_of_squares():
    pick = np.random.default_rng(1)
    model = QualityModel(0.1, pick.normal(size=50), pick.normal(size=(50, 8)))
    number, value, ends = pick.integers(0, 50, 30), pick.normal(size=30), np.array([0, 12, 12, 30])
    want = []
    for a, b in zip(ends, ends[1:], strict=False):
        x, v = value[a:b], model.factors[number[a:b]]
        total = model.bias + model.weights[number[a:b]] @ x
        total += sum(v[i] @ v[j] * x[i] * x[j] for i in range(len(x)) for j in range(i))
        want.append(1 / (1 + np.exp(-total)))
    assert np.allclose(predict(model, number, value, ends), want)


def test_quality_of_unseen_texts(spark):
    pick = random.Random(4)
    rows = []
    for k in range(1500):
        good = text(pick, "aa", pick.choice([20, 60]))
        junk = pick.choice([good.upper() + "!!", " ".join(x + "#$%" for x in good.split()), " ".join(good.split()[:2] * 30)])
        rows.append((k, good if k % 4 else junk, str(int(k % 4 > 0))))
    docs = table(spark, rows + [(k + 1000, *x) for k, *x in ODD])
    labelled = docs.filter("length(lang) = 1 and doc_id % 5 > 0").withColumn("quality", docs["lang"].cast("int"))
    model = fit_quality(labelled, metadata=("doc_id",))
    found = score_quality(docs, model, metadata=("doc_id",)).collect()
    held_out = [r for r in found if r.lang in ("0", "1") and r.doc_id % 5 == 0]
    assert sum(int(r.lang) == r.predicted for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found) and len(found) == len(docs.collect())
    assert score_quality(docs.limit(0), model, metadata=("doc_id",)).count() == 0
    assert len({r.score for r in score_quality(docs.limit(3), fit_quality(labelled.limit(0))).collect()}) <= 3


def test_features_of_odd_texts():
    number, value, ends = features(pa.array([None, "", " \n", "a a b"]), [np.array([np.nan, -5, 0, 1e9])])
    assert len(ends) == 5 and np.isfinite(value).all() and ends[-1] == len(number)
    assert sorted(number[ends[0]:ends[1]][:-1]) == sorted(number[ends[1]:ends[2]][:-1])
