"""Page texts, address verdicts and similar embeddings on small and odd rows."""

from __future__ import annotations

import time

import numpy as np
import pytest

from tixforest.llm.similar_vectors import _candidates, binary_codes, code_parts, fit_rotation, link_similar_vectors
from tixforest.llm.templates import extract_main_text, main_text
from tixforest.llm.urls import judge_urls


def test_main_text_is_the_article(spark):
    # Pages made up for this test, with a menu, an advert, reader comments and unclosed tags.
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a>Menu</a></nav>"
        "<div class=\"ad\">Buy</div><article><h1>Head &amp; more</h1><p><b>First  line<br>goes on<p>Part {}</p>"
        "<div class='comments'><div>Nice</div></div><form>Name</form></article><footer>&copy; x</footer></body></html>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(5)]
    rows += [(10, "http://one.example/", page.format("x")), (11, None, None), (12, "http://a.example/e", "plain")]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Head & more\nFirst line goes on\nPart 3" and texts[10].endswith("Part x")
    assert texts[11] == "" and texts[12] == "" and len(texts) == len(rows)


def page_texts(spark, pages: dict[str, str | None]) -> dict[str, str]:
    rows = [(i, url, page) for i, (url, page) in enumerate(pages.items())]
    return {r.url: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_pages_without_article_keep_their_text(spark):
    # Invented pages whose own text stands in a <div>; menu and notice are the same on all of them.
    page = (
        "<html><head><title>T</title></head><body><div class='top'><ul><li>Home<li>News</ul></div><div class='post'>"
        "<h1>Title {0}</h1><p>Text {0}</div><div>All rights reserved</div></body></html>"
    )
    pages = {f"http://d.example/{i}": page.format(i) for i in range(5)}
    texts = page_texts(spark, pages | {"http://d.example/null": None, "http://few.example/": page.format("x")})
    assert texts["http://d.example/3"] == "Title 3\nText 3" and texts["http://few.example/"] == "Title x\nText x"


def test_odd_pages_do_not_void_the_template(spark):
    # Invented pages: readers' comments and teasers are articles too, and some pages are null or cut short.
    page = (
        "<body><article class='post'><p>Text {0}</p></article><div><article class='comment'>Comment {0}</article>"
        "<article class='comment'>Reply {0}</article></div></body>"
    )
    pages = {f"http://c.example/{i}": page.format(i) for i in range(12)}
    texts = page_texts(spark, pages | {"http://c.example/null": None, "http://c.example/odd": "<p>Not found"})
    assert texts["http://c.example/3"] == "Text 3" and texts["http://c.example/odd"] == "Not found"


def test_names_within_an_article_drop_no_text(spark):
    # Invented pages with names that resemble those of menus and links, and paragraphs without an end tag.
    page = (
        "<body><article><section id='share-capital'><p>Shares {0}</section><h2 id='related-work'>Others {0}</h2>"
        "<p class='notice'>Note {0}<p>More {0}<ul><li class='menu'>Soup {0}<li>Rice {0}</ul><p>End {0}</article></body>"
    )
    texts = page_texts(spark, {f"http://n.example/{i}": page.format(i) for i in range(4)})
    assert texts["http://n.example/2"].split("\n") == [f"{word} 2" for word in "Shares Others Note More Soup Rice End".split()]


def test_rules_come_before_the_vocabulary(spark):
    rules = [("allow", "com", "/"), ("block", "shop.com", "/en/")]
    expected = {
        "http://A.Shop.com/en/x?q": ("shop.com/en/", "block"), "http://myshop.com/en/": ("com/", "allow"),
        "http://porn.com/": ("com/", "allow"), "http://porn.org": (None, "block"),
        "http://essex-casino.org/": (None, "allow"), "http://cheap-casino.org/": (None, "block"),
        "no address": (None, "allow"), None: (None, "allow"),
    }
    rows = [(i, url) for i, url in enumerate(expected)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in judged] == list(expected.values())
    assert (judged[0].host, judged[0].path, judged[-1].host) == ("a.shop.com", "/en/x", "")


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 24))
    near = base[:60] + rng.normal(size=(60, 24)) * 0.08
    vectors = [*base, *near, base[0], base[0], np.zeros(24), np.full(24, np.nan)]
    rows = [(i, [float(x) for x in v], i % 150 % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, rows[0][1], None), (902, [None, *rows[0][1][1:]], 0), (903, rows[0][1], 1)]
    found = {r.vec_id: r for r in link_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v), label) for i, v, label in rows if v and None not in v and label is not None and np.isfinite(v).all() and any(v)]
    links = {i: [j for j, w, k in usable if j != i and k == label and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w)] for i, v, label in usable}
    assert sum(map(len, links.values())) > 100 and len(found) == len(rows)
    for i, row in found.items():
        assert row.n_links == len(links.get(i, []))
        assert row.component_id <= min([i, *links.get(i, [])])
    assert found[0].n_links == 2 and found[900].component_id == 900


def test_lookups_grow_far_more_slowly_than_the_number_of_vectors():
    def rows_per_vector(vectors: int) -> float:
        return sum((1 + len(part)) * (1 + vectors / 2 ** len(part)) for part in code_parts(64, vectors))

    for vectors in (10**4, 10**5, 10**6, 10**7):
        assert rows_per_vector(10 * vectors) < 5 * rows_per_vector(vectors)


@pytest.mark.parametrize("vectors", [1_000, 1_000_000, 100_000_000])
def test_few_pairs_at_the_least_cosine_are_missed(spark, vectors):
    rng = np.random.default_rng(4)
    one = rng.normal(size=(1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = rng.normal(size=one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = 0.932 * one + (1 - 0.932**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    codes = binary_codes(np.concatenate([one, other]), *fit_rotation(one))
    table = spark.createDataFrame([(i, 0, int(code)) for i, code in enumerate(codes)], "id long, label int, code long")
    found = [tuple(pair) for pair in _candidates(table, code_parts(64, vectors)).collect()]
    assert len(found) == len(set(found))
    assert sum(b - a == 1000 for a, b in found) >= 960


def test_odd_markup_swallows_no_text_and_no_time():
    assert main_text("<p title=it's>Text that isn't here</p>") == "Text that isn't here"
    assert main_text("<article a='1>2' b=\"x>y\">One</article>") == "One"
    assert main_text("<p>1 < 2 and 3 > 2<p>End") == "1 < 2 and 3 > 2\nEnd"
    start = time.monotonic()
    for odd in ("<p ", "<div>", "<!x", "<script ", "<a b=\"", "<a b='\"", "</ul><div>", "<!--", "<article><form>"):
        main_text("<body><p>First</p>" + odd * 100_000)
    assert time.monotonic() - start < 20


def test_other_hosts_change_no_text(spark):
    # Invented pages of two small hosts, alone and next to many pages with another layout.
    page = "<body><div class='post'><p>Text {0}</p></div><div>All rights reserved</div><div class='comments'><p>Hi {0}</div></body>"
    few = {f"http://few.example/{i}": page.format(i) for i in range(4)}
    few |= {"http://one.example/": "<section><p>Text</section><section class=x>Note</section>"}
    alone = page_texts(spark, few)
    crowd = {f"http://h{i % 7}.example/{i}": f"<div id=a><div><p>Other {i}</div>Fixed</div>" for i in range(600)}
    assert {url: text for url, text in page_texts(spark, few | crowd).items() if url in few} == alone
    assert alone["http://few.example/1"] == "Text 1" and alone["http://one.example/"] == "Text\nNote"
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(nothing).count() == 0
