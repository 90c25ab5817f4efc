"""Page texts: markup, and text that the pages of a host repeat.  All pages are made up for the tests."""

import random

import pytest

from carflow.llm import page_text
from carflow.llm.page_text import main_text, text_blocks

SCHEMA = "page_id long, url string, html string, text int"

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- no text -->
<div class="cookie-notice"><p>We use cookies</div><div class="ad">Buy <b>now</b></div>
<article class="comments-open"><h1>Title &amp; more</h1><p><b>First&nbsp;line<br>next<p>a<i>b</i>c &lt;tag&gt;
  <p class="ad">Advert<p>Last <span class="share">Tweet <span>it</span> now</span>word
<form>Name <input></form><section id="comments"><article>Me too</article></section></article>
<aside>See also</aside><footer>&copy; Site</footer></body></html>"""


def texts(spark, rows):
    return {x.page_id: x.text for x in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_markup_tells_articles_from_furniture(spark):
    found = main_text(spark.createDataFrame([(1, "http://a.example/1", PAGE, 0)], SCHEMA)).first()
    assert found.text == "Title & more First line next abc <tag> Last word"
    assert found.n_chars == len(found.text)


def test_blocks_survive_broken_markup():
    assert [x for _, x in text_blocks("a</div>b</p>c<td>d<!-- e")] == ["ab", "c", "d"]
    assert text_blocks("<nav><div>x</nav>y") == [("furniture", "x"), ("open", "y")]
    assert text_blocks("") == []


@pytest.mark.parametrize("part", [1 << 18, 60])
def test_text_that_a_host_repeats_goes(spark, monkeypatch, part):
    monkeypatch.setattr(page_text, "PART", part)
    pick = random.Random(2)

    def words(n):
        return " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))

    menu, rare, quote = words(12), words(9), words(20)
    own = [words(30) for _ in range(12)]
    rows = [(k, f"http://a.example/{k}", f"<div>{menu}</div><div>{x}</div>" + f"<div>{rare}</div>" * (k in (3, 9)), 0)
            for k, x in enumerate(own)]
    rows.append((20, "https://A.example/0?ref=x", rows[0][2], 0))  # a copy of page 0
    rows.append((21, "http://b.example/", f"<div>{menu}</div>", 0))  # another host
    rows += [(22 + k, f"http://a.example/a{k}", f"<article>{quote}</article>", 0) for k in range(2)]
    found = texts(spark, rows)
    assert found == dict(enumerate(own)) | {20: own[0], 21: menu, 22: quote, 23: quote}


def test_notices_that_articles_and_menus_repeat_go(spark):
    pick = random.Random(3)

    def words(n):
        return " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))

    notice, quote, title = words(12), words(12), words(10)
    own = [words(30) for _ in range(12)]
    rows = [(k, f"http://a.example/{k}", f"<article><h1>{title}</h1><p>{x}</p><p>{quote}</p><p>{notice}</p></article>"
             f"<footer><p>{notice}</p><p>{title}</p></footer>", 0) for k, x in enumerate(own)]
    assert texts(spark, rows) == {k: f"{title} {x} {quote}" for k, x in enumerate(own)}


def test_odd_rows(spark):
    rows = [(1, None, None, 0), (2, "", "", 0), (3, "http://[bad", "<p>x", 0), (3, "http://[bad", "<p>x", 0), (None, None, "<nav>y", 0),
            (5, "http://c.example", "<p>" + "long " * 200_000, 0)]
    found = main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((x.page_id or 0, x.text[:9], x.n_chars) for x in found) == [
        (0, "", 0), (1, "", 0), (2, "", 0), (3, "x", 1), (3, "x", 1), (5, "long long", 999_999)]
    assert main_text(spark.createDataFrame([], SCHEMA)).collect() == []
