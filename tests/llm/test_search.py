"""Ranked search against scores computed one document at a time, on texts made up here."""

import random
import re
from collections import Counter
from math import floor, log

from carflow.llm import search
from carflow.llm.search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def expected(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    length = sum(c.total() for _, c in counts)
    having = Counter(word for _, c in counts for word in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            norm = 25 + 75 * c.total() * len(counts) // length
            scores.append((-sum(floor(1000 * log((2 * len(counts) + 2) / (2 * having[x] + 1))) * (10**9 * c[x] // (1000 * c[x] + 8 * norm))
                                for x in terms(text)), doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return found


def made_up():
    pick = random.Random(3)
    words = ["Der", "the", "of", "naïve", "Ärger", "x1", "über", "Q", "42", "数据"]
    docs = [(k, pick.choice(" ,-\n").join(pick.choices(words, range(10, 0, -1), k=pick.randint(1, 40)))) for k in range(300)]
    docs += [(300 + k, "the rare word") for k in range(30)] + [(400, None), (401, ""), (402, "?! _"), (403, "the " * 50_000)]
    return docs, [(1, "the rare, the WORD"), (2, "Ärger über x1"), (3, None), (4, "..."), (5, "unheard"), (6, "数据 q q q")]


def test_equals_plain_scores(spark):
    docs, items = made_up()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    got = rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k=5).collect()
    assert sorted(map(tuple, got)) == expected(docs, items, 5)


def test_items_in_blocks_give_the_same(spark, monkeypatch):
    docs, items = made_up()
    monkeypatch.setattr(search, "ITEM_BYTES", 20)
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"), k=5).collect()
    assert sorted(map(tuple, got)) == expected(docs, items, 5)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (2, "a", 2), (2, "a", 3), (5, "b", 4)], "doc_id long, text string, rank int")
    items = spark.createDataFrame([("x", "a", 1), ("x", "a", 1), ("x", "b", 1), (None, "a", 1)], "item_id string, text string, score int")
    got = [tuple(x)[:3] for x in rank_documents(docs, items).orderBy("rank").collect()]
    assert got == [("x", 1, 5), ("x", 2, 2), ("x", 3, 2)]
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
