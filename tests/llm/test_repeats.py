"""Repeated passages planted in random texts that are made up here."""

import random

import pyarrow as pa

from carflow.llm.repeats import LONGEST, chunk, repeated_passages, without_passages


def planted():
    pick = random.Random(5)

    def text(n):
        return " ".join("".join(pick.choice("abcdeéfghij") for _ in range(pick.randint(1, 9))) for _ in range(n))

    clean = {k: text(pick.choice([3, 80, 300])) for k in range(40)}
    holders, passages = {}, [text(60) for _ in range(12)]
    for k, passage in enumerate(passages):
        for copy in range(2 + k % 3):
            holders[100 + 10 * k + copy] = (k, f"{text(30 + 7 * copy)} {passage} {text(50)}")
    return clean, holders, passages


def test_all_planted_passages_and_nothing_else(spark):
    clean, holders, passages = planted()
    line = "the same short line"
    rows = [(k, f"{x}\n{line}", 0) for k, x in clean.items()] + [(k, x, 0) for k, (_, x) in holders.items()]
    rows += [(900, None, 0), (901, "", 0), (None, holders[100][1], 0), (100, holders[100][1], 0), (902, "語" * 500, 0), (903, "字" * 5, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = repeated_passages(docs).collect()
    assert {x.doc_id for x in found} == set(holders)
    text = {k: x for k, x, _ in rows}
    for x in found:
        part = text[x.doc_id].encode()[x.start:x.start + x.length].decode()
        assert part.strip() in passages[holders[x.doc_id][0]]
        assert x.first_id == x.doc_id // 10 * 10 and x.kept == (x.doc_id == x.first_id)

    cleaned = {x.doc_id: x.text for x in without_passages(docs, repeated_passages(docs)).collect()}
    assert len(cleaned) == len({k for k, _, _ in rows})
    for k, x in cleaned.items():
        if k in holders and k % 10:
            assert len(x.split()) < len(text[k].split()) - 18
        else:
            assert x == text[k]


def test_first_document_has_the_whole_passage(spark):
    pick = random.Random(8)

    def text(n):
        return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 9))) for _ in range(n))

    phrases = [text(16) for _ in range(8)]  # too short for passages of their own
    passage = " ".join(f"{text(20)} {phrase}" for phrase in phrases)
    rows = [(k, f"{text(30)} {phrase} {text(30)}") for k, phrase in enumerate(phrases)]
    rows += [(20, " ".join(phrases)), (31, f"{text(30)} {passage} {text(30)}"), (32, f"{text(40)} {passage} {text(9)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    assert {(x.doc_id, x.first_id, x.kept) for x in found.collect()} == {(31, 31, True), (32, 31, False)}
    cleaned = {x.doc_id: x.text for x in without_passages(docs, found).collect()}
    assert [k for k, x in rows if cleaned[k] != x] == [32]


def test_passages_in_scripts_without_spaces(spark):
    pick, rows = random.Random(3), []
    for k, (first, last) in enumerate([(0x4E00, 0x9FFF), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x1780, 0x17A2)]):
        def text(n, first=first, last=last):
            return "".join(chr(pick.randint(first, last)) for _ in range(n))

        passage, phrase = text(300), text(30)
        rows += [(10 * k + n, text(80) + passage + text(70 + n)) for n in range(2)]
        rows += [(10 * k + n, text(80) + phrase + text(70)) for n in (2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    assert {(x.doc_id, x.first_id) for x in found.collect()} == {(10 * k + n, 10 * k) for k in range(4) for n in range(2)}
    lengths = {x.doc_id: len(x.text) for x in without_passages(docs, found).collect()}
    assert all(lengths[k] < len(x) - 150 if k % 10 == 1 else lengths[k] == len(x) for k, x in rows)


def test_chunks_are_whole_and_resist_shifts():
    clean, holders, _ = planted()
    texts = ["", "a", "x" * 5000, "語" * 5000, " " * 2000, *clean.values(), *(x for _, x in holders.values()), None]
    owner, start, length, _ = chunk(pa.array(texts))
    for k, text in enumerate(texts):
        raw, at = (text or "").encode(), 0
        for a, n in zip(start[owner == k], length[owner == k], strict=True):
            assert a == at and 0 < n <= LONGEST + 3
            raw[a:a + n].decode()
            at += n
        assert at == len(raw)
    long = " ".join(clean.values())
    owner, start, length, _ = chunk(pa.array([long, "inserted " + long]))
    parts = [[x.encode()[a:a + n] for a, n in zip(start[owner == k], length[owner == k], strict=True)]
             for k, x in enumerate([long, "inserted " + long])]
    assert len(set(parts[0]) - set(parts[1])) <= 2


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(docs).count() == 0 and without_passages(docs, repeated_passages(docs)).count() == 0


def test_an_id_that_comes_again_with_another_text(spark):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    passage, own = " ".join(words[:80]), [" ".join(words[100 + 50 * k:150 + 50 * k]) for k in range(4)]
    rows = [(1, own[0] + " " + passage), (2, "é" * 90 + " " + own[1] + " " + passage + " " + own[2]), (2, "語é" * 200), (2, own[3]), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = [x.text for x in without_passages(docs, repeated_passages(docs)).collect()]
    assert {rows[0][1], *(x for _, x in rows[2:])} <= set(cleaned) and len(cleaned) == 5
    assert rows[1][1] not in cleaned
