"""Main text: made-up pages with known articles."""

import time

import pytest

from riskstream.llm.html import parse_page
from riskstream.llm.main_text import extract_main_text, kept_blocks

ODD = {
    "": "",
    "plain &amp; simple": "plain & simple",
    "<p>a <b>b</b>\n c<br>d<p>e": "a b c d\n\ne",
    "<script>if (a<b) '</p>'</script><p>x</p><style>p{}</style>": "x",
    "<!-- <p>no</p> --><p title='a>b'>yes</p><!-- open": "yes",
    "<header>Site</header><article><header><h1>T</h1></header><p>x</p><div class='comments'><p>c</p></div></article>": "T\n\nx",
    "<div hidden><p>h</p></div><ul><li>one<li>two</ul></div></p>1 < 2": "one\n\ntwo\n\n1 < 2",
    "<form><p>mail</p></form><aside>s</aside><div class='ad-box'>buy</div><p>&#233;t&eacute;&nbsp;x</p><footer>f": "été x",
    "<p>a <svg class='i' /> b<svg/> c <svg><text>no</text></svg>d": "a b c d",
    "<p>" + "a " * 100_000: ("a " * 100_000).strip(),
}


@pytest.mark.parametrize("html", ODD, ids=range(len(ODD)))
def test_blocks(html):
    assert "\n\n".join(b.text for b in parse_page(html).blocks) == ODD[html]


def test_site_furniture_is_removed(spark):
    def page(i):
        body = "".join(f"<p>Paragraph {i} {k} of the story</p>" for k in range(1 + i % 4))
        return f"<body><div class=top>Best site ever</div><div><ul><li><a href=/{i}>Go to {i}</a></ul></div><div class=x>{body}</div><div class=y>All rights kept</div>"

    rows = [(i, "https://user@A.example:80/p?x", page(i), "z") for i in range(30)]
    rows += [(30, None, None, None), (31, "nonsense", "<p>alone</p>", ""), (32, "http://b.example", page(1), "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    for i in range(30):
        assert found[i] == "\n\n".join(f"Paragraph {i} {k} of the story" for k in range(1 + i % 4))
    assert found[30] == "" and found[31] == "alone" and "Paragraph 1 0" in found[32] and len(found) == 33
    assert extract_main_text(pages.limit(0)).collect() == []


def test_furniture_inside_articles_is_removed(spark):
    def page(i):
        links = "".join(f"<li><a href=/{k}>Story number {k}</a>" for k in range(i, i + 3))
        return f"<main><article><h1>Title {i}</h1><div class=box>Write to us</div><p>Text {i}</p><ul>{links}</ul></article></main>"

    pages = spark.createDataFrame([(i, "http://a.example", page(i)) for i in range(20)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {i: f"Title {i}\n\nText {i}" for i in range(20)}


def test_copies_of_a_page_keep_their_text(spark):
    def page(i):
        return f"<div class=top>Best site ever</div><div class=x><p>Story {i}</p></div>"

    rows = [(i, "http://a.example", page(0)) for i in range(8)]
    rows += [(i, "http://b.example", page(i if i < 20 else 0)) for i in range(8, 120)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8)
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert all("Story 0" in found[i] for i in range(8))
    assert all(found[i] == f"Story {i if i < 20 else 0}" for i in range(8, 120))


def test_titles_and_repeated_subheads_stay(spark):
    """Recipes of one site (made up): linked titles, the same subheads everywhere."""

    def page(i):
        links = "".join(f"<li><a href=/{k}>Recipe {k}</a>" for k in range(3))
        return f"""<div class=site><h2>All recipes</h2><ul>{links}</ul></div>
            <div class=recipe><div class=top><h1><a href=/{i}>Dish {i}</a></h1></div>
            <h2>Ingredients</h2><p>{i} eggs</p><h2>Method</h2><h3>First</h3><p>Boil {i} minutes</p><h2>More</h2><ul>{links}</ul></div>"""

    pages = spark.createDataFrame([(i, "http://a.example", page(i)) for i in range(20)], "page_id long, url string, html string")
    for r in extract_main_text(pages).collect():
        i = r.page_id
        assert r.text == f"Dish {i}\n\nIngredients\n\n{i} eggs\n\nMethod\n\nFirst\n\nBoil {i} minutes"


@pytest.mark.parametrize("name", ["post-comments", "main-menu", "content-ad", "article-sidebar", "comment-body", "reader_comments x"])
def test_compound_noise_names(name):
    assert [b.text for b in parse_page(f"<main><p>a</p><div class='{name}'><p>b</p></div></main>").blocks] == ["a"]


@pytest.mark.parametrize("name", ["post-header", "content-with-sidebar", "main no-sidebar", "post sponsored", "commentary"])
def test_names_of_articles(name):
    assert [b.text for b in parse_page(f"<div class='{name}'><p>b</p></div>").blocks] == ["b"]


@pytest.mark.parametrize("part", ["<div>", "<div>x", "<a ", "<a '", '<a ">" ', "<b></i>", "<td><center>x", "<!-- ", "<script>", "<p><a href=x>y", "</p>", "<h1>x", "<![ "])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    began = time.process_time()
    page = parse_page(part * (1_000_000 // len(part)))
    kept_blocks(page, {1})
    assert time.process_time() - began < 20
