import pytest

from larder.llm import main_text

# The pages here are made up for the tests.
NEWS = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a><li><a href="/x">X</a></ul></nav><div class="ad">Buy &amp; save</div>
<article><h1>Title {n}</h1><p><b>First   {n} &lt;b&gt;<br><p>Second\n line {n}</p>{more}</article><footer>&copy; now</footer>"""
PLAIN = """<html><body><div id="top"><a href="/">Start</a> Welcome to our site, we are glad that you came here today</div>
<div class="page"><h2>On {n}</h2><div>All about {n}, which is long enough to matter.</div><p>And more of {n}.</p></div>
<div class="box">This text is the same on every page of the site, and it is quite long, longer than some articles are.
</div></body></html>"""


def test_article_without_its_surroundings():
    html = NEWS.replace("{n}", "1").replace("{more}", "<p>All rights reserved.</p>")
    expected = "Title 1\nFirst 1 <b>\nSecond line 1\nAll rights reserved."
    assert main_text.main_text(html, ["html", "body", "article"]) == expected
    assert main_text.main_text(html, ["html", "body", "div elsewhere"]) == expected


def test_wrapper_tells_template_text_from_the_pages_own():
    trees = [main_text._Page(PLAIN.replace("{n}", n)).tree() for n in ("apples", "the pears", "figs")]
    wrapper = trees[0]
    for tree in trees[1:]:
        wrapper = main_text.align(wrapper, tree)
    assert main_text.region(wrapper) == ["html", "body", "div page"]


def test_alignment_finds_optional_and_repeated_elements():
    pages = ["<ul><li>a<li>b</ul><p>x</p>", "<ul><li>c</ul><hr><p>y</p><p>z</p>"]
    wrapper = main_text.align(*(main_text._Page(page).tree() for page in pages))
    assert [(c.key, c.optional, c.repeated) for c in wrapper.children] == [
        ("ul", False, False),
        ("hr", True, False),
        ("p", False, True),
    ]
    assert wrapper.children[0].children[0].repeated
    assert wrapper.children[2].constant is None


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("no tags at all &amp; more", "no tags at all & more"),
        ("<p>a</b></div><p>b", "a\nb"),
        ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
        ("<main><h1>T</h1><div class='comments'><p>Me too</p></div><p>x</p></main>", "T\nx"),
        ("<article><p>" + "long " * 50_000 + "</p></article>", ("long " * 50_000).strip()),
        ("<p>open < and & here <", "open < and & here <"),
    ],
)
def test_odd_pages(html, text):
    assert main_text.main_text(html, ["html", "body", "article"]) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div class='has-sidebar'><article><p>Told here</p></article></div>", "Told here"),
        ("<div class='content-sidebar-wrap comments-open'><p>Told here</p></div>", "Told here"),
        ("<div class='widget'><p>All of the text</p></div><p>x</p>", "All of the text\nx"),
        ("<article><h2 id='related-work'>Related work</h2><p>a</p></article>", "Related work\na"),
        ("<article><p>Long enough</p><section id='social-security'><p>b</p></section></article>", "Long enough\nb"),
        ("<article><p>Text</p><div class='related-posts'><a href='/1'>Another one</a></div></article>", "Text"),
        ("<article><p>Text</p><div id='comments' class='comments-area'><p>Me too, and more</p></div></article>", "Text"),
        ("<article><p>The text</p><div class='ad'>Buy</div></article>", "The text"),
        ("<div class='ad'>Buy this, it is good</div><article><p>Short</p></article>", "Short"),
    ],
)
def test_names_alone_drop_no_article(html, text):
    assert main_text.main_text(html, []) == text


def test_extract_a_table(spark):
    rows = [(i, f"http://news.example/{i}", NEWS.replace("{n}", str(i)).replace("{more}", "")) for i in range(9)]
    rows += [(20 + i, f"http://plain.example/{i}", PLAIN.replace("{n}", n)) for i, n in enumerate(["apples", "the pears"])]
    rows += [(None, None, None), (30, "x", ""), (31, None, "<p>a"), (31, None, "<p>a")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {(r.page_id, r.url): r.text for r in main_text.extract(pages).collect()}
    assert main_text.extract(pages).count() == len(rows)
    assert got[3, "http://news.example/3"] == "Title 3\nFirst 3 <b>\nSecond line 3"
    assert got[20, "http://plain.example/0"] == (
        "On apples\nAll about apples, which is long enough to matter.\nAnd more of apples."
    )
    assert (got[None, None], got[30, "x"], got[31, None]) == ("", "", "a")
    assert main_text.extract(pages.limit(0)).collect() == []


def test_each_template_of_a_host_has_its_own_region(spark, monkeypatch):
    lists = '<body><div class="text">Overview {n} of all that is new on this site</div></body>'
    story = (
        '<body><div class="text">By {n}</div><div class="story"><p>The long story of {n}, told from its start.</p>'
        "<p>And {n} went on for many years.</p></div></body>"
    )
    rows = [(i, f"http://a.example/{i}", lists.replace("{n}", "x" * i)) for i in range(10, 20)]
    rows += [(i, f"http://a.example/{i}", story.replace("{n}", "y" * (i - 18))) for i in range(20, 24)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert got[20] == "The long story of yy, told from its start.\nAnd yy went on for many years."
    assert got[12] == f"Overview {'x' * 12} of all that is new on this site"
    monkeypatch.setattr(main_text, "BROADCAST_TEMPLATES", 0)
    assert {r.page_id: r.text for r in main_text.extract(pages).collect()} == got


def test_copies_of_a_page_are_no_template(spark):
    rows = [(i, f"http://plain.example/{i}", PLAIN.replace("{n}", "apples" if i < 8 else "the pears")) for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert got[0] == "On apples\nAll about apples, which is long enough to matter.\nAnd more of apples."


def test_shared_text_within_an_article_stays_unless_it_is_a_notice(spark):
    html = (
        "<article><h2>Warnings for {n}</h2><p>There are no warnings today.</p>"
        "<div class='notice-box'>Read by thousands every day</div><p>So says {n}.</p></article>"
    )
    days = ["Monday", "Tuesday", "Wednesday", "Thursday"]
    rows = [(i, f"http://b.example/{i}", html.replace("{n}", n)) for i, n in enumerate(days)]
    rows += [(9, "http://c.example/9", "<div class='story'><p>alone</p></div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert got.pop(9) == "alone"
    assert got == {i: f"Warnings for {n}\nThere are no warnings today.\nSo says {n}." for i, n in enumerate(days)}


@pytest.mark.parametrize("depth", [10, 149, 150, 151, 200, 4000])
def test_scripts_and_menus_are_left_out_at_any_depth(depth):
    inner = (
        "<p>one</p><script>var x=1;</script><nav><ul><li><a href='/'>Home</a></ul></nav>two"
        "<div>three<b>!</b></div>four<textarea>write here</textarea><div class='ad'>Buy</div>"
    )
    html = "<article>" + "<div>" * depth + inner + "</div>" * depth + "<p>five</p></article>"
    assert main_text.main_text(html, []) == "one\ntwo\nthree!\nfour\nfive"
