"""Main texts of made-up pages, with markup that is broken or unusual."""

from __future__ import annotations

from innsight.llm.pages import extract_texts, induce, parse, shape, match

PAGE = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
<body><header><p>Site name</p></header><nav><ul><li><a href="/a">{i} menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<!-- <p>hidden</p> --><div class="ad top">Buy {i}</div><{tag}><h1>Title {i}</h1><p><b>First &amp; bold {i}<br>line<p>Second
   with <a title="a > b">link</a> &eacute;&#8364; {i}.</p><ul><li>one {i}<li>two</ul><form>Name <input></form>
<section id="comments"><p>Reader {i} says</p></section></{tag}><aside>Side {i}</aside><footer>&copy; {i}</footer></body></html>"""


def text(i):
    return f"Title {i}\nFirst & bold {i} line\nSecond with link é€ {i}.\none {i}\ntwo"


def test_articles_with_and_without_an_article_element(spark):
    rows = [(i, f"http://a.example.com/{i}", PAGE.format(i=i, tag="article")) for i in range(20)]
    rows += [(100 + i, f"http://b.example.com/{i}?q", PAGE.format(i=100 + i, tag="div")) for i in range(9)]
    rows += [(200, None, None), (201, "x", ""), (202, None, "plain <b>text"), (203, "http://c.example.com", "<p>a<p>b</div></p>c"),
             (204, "http://c.example.com/1", PAGE.format(i=204, tag="main"))]
    got = {r.page_id: r for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    for i in [*range(20), *range(100, 109), 204]:
        assert got[i].text == text(i)
    assert [got[i].text for i in (200, 201, 202, 203)] == ["", "", "plain text", "a\nb\nc"]
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_content_is_found_behind_a_teaser_article(spark):
    page = ("<body><article><p>Teaser</p></article><div><section><article><h1>Story {i}</h1><p>What happened in {i}, told"
            " at length</p></article></section></div></body>")
    rows = [(i, f"http://a.example.com/{i}", page.format(i=i)) for i in range(12)] + [(50, "http://b.example.com/", page.format(i=50))]
    got = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Story {i}\nWhat happened in {i}, told at length" for i in range(12))
    assert got[50] == "Teaser\nStory 50\nWhat happened in 50, told at length"


def texts_of(spark, rows):
    return {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_what_stays_the_same_is_template(spark):
    page = "<body><div><h2>News</h2><p>Story {i} told at length</p><blockquote>Sign up today</blockquote></div></body>"
    assert induce([page.format(i=i) for i in range(6)]) == ["body", "div"]
    got = texts_of(spark, [(i, "http://a.example.com/", page.format(i=i)) for i in range(6)])
    assert all(got[i] == f"News\nStory {i} told at length" for i in range(6))


def test_names_that_only_hold_a_mark_drop_nothing(spark):
    """Pages whose whole article lies under a class such as no-sidebar, and headings that all pages share."""
    story = "<h1>Story {i}</h1><h2>Background</h2><p>What came before {i}</p><h2>Outlook</h2><p>What {i} may bring</p>"
    frames = ['<body class="no-sidebar"><article>%s</article></body>', '<body><article class="has-comments">%s</article></body>',
              '<body><div class="search-result">%s</div></body>', '<body class="login modal"><div id="comments">%s</div></body>']
    rows = [(100 * k + i, f"http://h{k}.example.com/{i}", (frame % story).format(i=i)) for k, frame in enumerate(frames) for i in range(7)]
    rows += [(900, "http://x.example.com", '<body><p>Text</p><div class="site-footer">Imprint</div><div class="cookieNotice">Yes</div></body>')]
    got = texts_of(spark, rows)
    assert got.pop(900) == "Text"
    assert all(t == f"Story {i % 100}\nBackground\nWhat came before {i % 100}\nOutlook\nWhat {i % 100} may bring" for i, t in got.items())


def test_a_host_with_two_layouts(spark):
    old = "<body><div><p>Rain {i}</p></div><article><p>The old story number {i} in full length, {i} from beginning to end and then some {i} more, as ever</p></article></body>"
    new = "<body><section><p>Menu</p></section><div><section><p>The new story number {i} in full length, {i} from beginning to end and then some {i} more, as ever</p></section></div></body>"
    rows = [(i, "http://a.example.com/", (new if i % 5 == 0 else old).format(i=i)) for i in range(60)]
    got = texts_of(spark, rows)
    assert all(got[i] == f"The {'new' if i % 5 == 0 else 'old'} story number {i} in full length, {i} from beginning to end and"
               f" then some {i} more, as ever" for i in range(60))


def test_copied_repeated_and_very_long_pages(spark):
    page = "<body><div><h1>One page</h1><p>That most of the host repeats</p><p>{i}</p></div></body>"
    rows = [(i, "http://a.example.com/", page.format(i=i % 3)) for i in range(30)]
    rows += [(5, *rows[5][1:]), (50, "http://a.example.com/", page.format(i="long " * 200_000))]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, part int")
    got = sorted((r.page_id, r.text) for r in extract_texts(df).collect())
    want = [(i, "One page\nThat most of the host repeats\n" + ("long " * 200_000).strip() if i == 50
             else f"One page\nThat most of the host repeats\n{i % 3}") for i, *_ in rows]
    assert [i for i, _ in got] == sorted(i for i, _ in want)
    assert [t for i, t in got if i != 50] == [t for i, t in sorted(want) if i != 50]
    assert got[-1][1].endswith("long long")


def test_matching_keeps_order():
    a, b = (shape([parse(x)]) for x in ("<div><h1>a</h1><table></table><ul></ul></div>", "<div><h1>b</h1><ul></ul></div>"))
    assert match(a, b)[0] == 4


def test_no_pages(spark):
    assert extract_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
