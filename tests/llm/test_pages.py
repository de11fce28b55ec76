"""Text blocks of web pages whose markup leaves out what it may."""

import pytest

from fleetline.llm.pages import Page, extract_main_text, fit_node_model

SCHEMA = "page_id long, url string, html string"


def blocks(html):
    return [" ".join("".join(t).split()) for t in Page(html).texts if t]


@pytest.mark.parametrize("start", ["<body>", "<article>", "<img src=x>", "", "</head>", "</head><body>", "<noscript><img src=x></noscript><body>"])
def test_head_ends_without_its_end_tag(start):
    html = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>{start}Some text<p>and more"
    assert blocks(html) == ["Some text", "and more"]


def test_title_stays_unseen_after_an_early_end_of_the_head():
    assert blocks("<head><img src=x><title>Name</title></head><body><p>Text") == ["Text"]


def test_formula_runs_on_in_its_sentence():
    html = "<p>As <math><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></mrow></math> holds<p>so"
    assert blocks(html) == ["As a=b2 holds", "so"]


@pytest.mark.parametrize(
    ("html", "want"),
    [
        ("<article><svg/><p>One</p></article>", ["One"]),
        ("<svg><path d=x /><g/><text>drawn</text></svg>One", ["One"]),
        ("<p>One <svg><path d=x></svg>two <script>x</script>three<noscript><div>no</div></noscript> four</p>five", ["One two three four", "five"]),
        ("<p>One<button><p>Press</p></button> two", ["One two"]),
        ("One<!-- two <p>three", ["One"]),
        ("One<![foo[x]]>two<![if IE]>three<![endif]>four", ["Onetwothreefour"]),
        ("One<![CDATA[", ["One"]),
        ("a &lt;b&gt; &amp;amp; &eacute;&#233;&nbsp;c", ["a <b> &amp; éé c"]),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", ["a", "b", "c", "d"]),
        ("</p></div>One</span>two<p/>three", ["Onetwo", "three"]),
    ],
)
def test_blocks_of_unusual_markup(html, want):
    assert blocks(html) == want


def test_deep_nesting_takes_time_in_proportion():
    for tag in ("div", "b", "ul><li", "svg><g"):
        assert blocks(f"<{tag}>" * 60_000 + "deep") == ([] if "svg" in tag else ["deep"])


def test_odd_tables(spark):
    """NULL, empty, repeated and very long pages, columns with clashing names, and an empty table."""
    long = "<article>" + "<p>Some words of a long story, and more.</p>" * 20_000 + "</article>"
    rows = [(1, "u", None), (2, None, ""), (3, "u", long), (3, "u", long), (None, "u", "<article><p>Some words of a story.</p></article>"), (5, "u", "\x00<![x[<")]
    pages = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA + ", text string, n_chars int")
    got = sorted(((r.page_id or 0, r.n_chars) for r in extract_main_text(pages, fit_node_model(pages)).collect()))
    assert got == [(0, 22), (1, 0), (2, 0), (3, 20_000 * 38 - 1), (3, 20_000 * 38 - 1), (5, 1)]
    empty = pages.where("false")
    assert extract_main_text(empty, fit_node_model(empty)).count() == 0
    assert {r.page_id for r in extract_main_text(pages, fit_node_model(empty)).collect()} == {None, 1, 2, 3, 5}


def test_article_without_end_of_head_is_extracted(spark):
    # Made-up pages.
    body = "<nav><a href=a>Home</a> <a href=b>News</a></nav><article><p>{0} long words of the story number {0}, told in full.<p>It ends with <math><mi>x</mi></math>.</article>"
    pages = [(k, f"u{k}", f"<html><head><title>T</title>{'</head>' * (k % 2)}<body>" + body.format(k)) for k in range(40)]
    pages = spark.createDataFrame(pages, SCHEMA)
    got = {r.page_id: r.text for r in extract_main_text(pages, fit_node_model(pages)).collect()}
    assert got == {k: f"{k} long words of the story number {k}, told in full.\nIt ends with x." for k in range(40)}
