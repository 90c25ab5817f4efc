"""The similarity join against brute force over Python sets, on random word texts made up here."""

import random
import re

import pytest

from carflow.llm import shingle_join
from carflow.llm.shingle_join import similar_documents
from carflow.llm.tables import only_likely


def texts():
    pick = random.Random(11)
    words = [f"w{k}" for k in range(300)] + ["the", "of", "The"] * 60

    def new(n):
        return [pick.choice(words) for _ in range(n)]

    found = [new(pick.choice([2, 5, 30, 120, 400])) for _ in range(120)]
    base, passage = new(150), new(60)
    for k in range(90):  # a large group around one text, with links of all strengths
        copy = list(base)
        for _ in range(k % 6):
            copy[pick.randrange(150)] = f"x{pick.random()}"
        found.append(copy)
    found += [[*x[:40], *passage, *x[40:]] for x in found[:30]]
    found += [list(x) for x in found[:20]]
    return ([" ".join(x) for x in found]
            + [None, "", " \t\n", "one two", "ONE\x0btwo", "one two", "één twee drie vier", "Één twee drie vier"])


def expected(rows, percent, words):
    sets = {}
    for k, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found))
        sets[k] = {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if size else set()
    component = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= (component[a], component[b]) != (least, least)
            component[a] = component[b] = least
    return {k: (len(sets[k]), component[k]) for k in sets}


@pytest.mark.parametrize(("percent", "words", "part"), [(85, 4, 500), (80, 5, 12)])
def test_components_equal_brute_force(spark, monkeypatch, percent, words, part):
    monkeypatch.setattr(shingle_join, "PART", part)  # small parts, so that groups are split
    rows = [(3 * k, x) for k, x in enumerate(texts())]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(k, x, 0, "") for k, x in rows], "doc_id long, text string, n int, grp string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, percent, words).collect()}
    assert found == expected(rows, percent, words)


def test_likely_rows_are_all_members_and_few_others(spark):
    rows = spark.range(-500, 20_000).union(spark.range(1).selectExpr("cast(null as long)"))
    members = spark.range(-500, 20_000, 7)
    found = {r.id for r in only_likely(rows, members).collect()}
    assert found >= {r.id for r in members.collect()} and len(found) < 3_000 and None not in found
    assert only_likely(rows, members.limit(0)).count() == 0


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, None), (None, "a b c")], "doc_id long, text string")
    assert sorted(similar_documents(docs).collect(), key=str) == [(1, 1, 1), (1, 1, 1), (2, 0, 2), (None, 1, 1)]
    assert similar_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="percent"):
        similar_documents(docs, percent=40)
