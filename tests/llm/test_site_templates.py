import re
import time
from html import unescape

import pytest

from tallyrec.llm import queries
from tallyrec.llm.article import find_article_blocks, find_content_blocks
from tallyrec.llm.page_tree import Page
from tallyrec.llm.site_templates import BROADCAST_TEMPLATES, extract_main_text
from tallyrec.session import session_settings
from tests.llm.support import (
    PAGES_SCHEMA,
    generate_text,
    read_fixture_rows,
    add_extra_columns,
)
from tests.support import LOW_LIMITS_CONFIG, assert_rows, data_dir, table

ONE = generate_text(1, 40)
TWO = generate_text(2, 40)
OTHER = generate_text(3, 30)


def extract_without_template(html: str) -> list[str]:
    page = Page(html)
    return [
        page.blocks[index]
        for index in find_article_blocks(page, find_content_blocks(page, []))
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "plain &lt;text&gt; &amp;amp; 1 < 2 &#233;&nbsp;&eacute;",
            ["plain <text> &amp; 1 < 2 é é"],
        ),
        ("<p><b>a<br>b<p>c</b>d</p>e<ul><li>f<li>g</ul>", ["a b", "cd", "e", "f", "g"]),
        (
            '<title>t</title><script>s="</p>"</script><!-- <p>c --><P title="a>b">x\n\t y</P><style>p{}',
            ["x y"],
        ),
        (
            '<p>a <span class="ad">buy <span>now</span></span>b <button>ok</p><p hidden>h<p>c',
            ["a b", "c"],
        ),
        (
            f"<header>site</header><article><header><h1>T</h1></header><p>{ONE}</p><aside>s</aside><form>f</form>"
            f'<p><a href="/">a link</a></p><div id="readerComments"><article>{TWO}</article></div></article><p>z</p>',
            ["T", ONE, "a link"],
        ),
        (
            f'<form><div class="with-sidebar"><h1>T</h1><p>{ONE}</p><div class="sidebar">{OTHER}</div></div></form>',
            ["T", ONE],
        ),
        (
            f'<div class="q1"><a href="/">home</a> <a href="/a">about</a></div><h1>T</h1>'
            f'<div class="q2"><p>{ONE}</p><p>short</p></div><div class="q2"><p>{TWO}</p><p>end</p></div>'
            f'<div class="q3"><div class="q4"><p>ann</p><p>{OTHER}</p></div></div>',
            ["T", ONE, "short", TWO, "end"],
        ),
        (
            f"<table><tr><td><p>{OTHER}<p>more<td><h1>T</h1><p>{ONE}<td><p>{TWO}<p>{OTHER}</table>",
            ["T", ONE],
        ),
        (
            f'<article><h2 id="social-life">T</h2><pre><span class="comment"># x</span></pre><p>{ONE}</p>'
            f"<article>{OTHER}</article></article>",
            ["T", "# x", ONE],
        ),
        ("<nav>only a menu</nav>", []),
    ],
)
def test_extracts_article_without_site_template(html, expected):
    assert extract_without_template(html) == expected


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<",
        "<a ",
        '<a b="',
        "<a b='>",
        "<!--",
        "<script ",
        "</p>",
        "<li>x",
        "&#",
    ],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_without_template(unit * 40_000)
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize(
    "limits",
    [{}, LOW_LIMITS_CONFIG | {BROADCAST_TEMPLATES.key: 1}],
    ids=["broadcast", "joined"],
)
def test_removes_unmarked_boilerplate_repeated_within_host(spark, limits):
    def make_html(body, variant=0):
        return f'<div><div data-n="{variant}"><p>{ONE}</p><p>Read on</p></div>{body}<p>{TWO}</p></div>'

    def make_paragraphs(n):
        return [generate_text(100 + n, 30)] + [OTHER] * (n % 4 == 0)

    cases = [
        (
            f"https://A.example:80/{n}",
            make_html("".join(f"<p>{p}</p>" for p in make_paragraphs(n)), n),
            make_paragraphs(n),
        )
        for n in range(30)
    ]
    cases += [("http://b.example/", make_html("<p>x</p>"), [ONE, "Read on", "x", TWO])]
    cases += [
        (f"//mirror.example/{n}", f"<nav>{n}</nav><p>{ONE}</p>", [ONE])
        for n in range(30)
    ]
    cases += [
        (None, make_html(f"<p>{n}</p>"), [ONE, "Read on", str(n), TWO])
        for n in range(8)
    ]
    pages_df = table(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)], PAGES_SCHEMA
    ).coalesce(3)
    with session_settings(spark, limits):
        result_df = extract_main_text(pages_df).select("page_id", "text")
        assert_rows(
            result_df,
            [(n, "\n\n".join(blocks)) for n, (_, _, blocks) in enumerate(cases)],
        )


def test_handles_edge_cases_and_column_collisions(spark):
    long_text = generate_text(4, 300_000)
    rows = [
        (1, "http://a.example", None),
        (2, "", ""),
        (None, "://", "<p>x"),
        (4, None, "<p>y"),
        (4, None, "<p>y"),
    ]
    pages_df = add_extra_columns(
        table(spark, [*rows, (5, "http://a.example", f"<p>{long_text}")], PAGES_SCHEMA),
        "text",
        "host",
        "page",
    )
    expected = [(1, ""), (2, ""), (None, "x"), (4, "y"), (4, "y"), (5, long_text)]
    assert_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_page_texts_query_returns_article_text(spark):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_fixture_rows("sf0.1", "pages")
    ]
    result = queries.page_texts(spark, data_dir("sf0.1")).toArrow()
    assert_rows(
        result.drop("n_template_subtrees"), [(*row, len(row[2])) for row in expected]
    )
    assert result["n_template_subtrees"].to_numpy().any()
