"""Tests for main text extraction. All pages are synthetic."""

import html
import re
from string import ascii_lowercase

import pytest

from tests.compare import bag
from tests.llm.samples import create_df, generate_prose, read_table_rows
from tillhouse.llm import queries
from tillhouse.llm.extraction import find_consensus_paths, extract_main_text
from tillhouse.llm.html_outline import Outline

PAGES_SCHEMA = "page_id long, url string, html string"
ONE, TWO, JUNK = (" ".join(generate_prose(seed, 40).split()) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n{ONE}\n{TWO}"
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"


def extract_best_container_text(page):
    outline = Outline(page)
    return outline.text_of(
        [max(outline.containers, key=lambda container: container.score)]
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{JUNK}",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights reserved</div>",
        f"<div class=cookie-bar>{JUNK}</div><div>{ARTICLE_HTML}<div class='x ad'>{JUNK}</div>{MENU_HTML}</div>",
        f"<main>{ARTICLE_HTML}<section id=comments><article><p>{JUNK * 9}</article></section></main>",
        f"<div class='a has-sidebar'><div>{ARTICLE_HTML}</div><div class=sideBar>{JUNK * 5}</div></div>",
        f"<form id=all><div class=text>{ARTICLE_HTML}<form>Mail <button>Go</button></form></div></form>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><aside>{JUNK}</aside></table>",
        f"<div><div>Title</div><div>{ONE}</div><div>{TWO}</div></div><div>Imprint</div>",
        f"<div><h1>Title</h1><div class=storyBody><p>{ONE}<p>{TWO}</div><div>Print</div></div>",
        f"<div>{ARTICLE_HTML}<div class=readerComments><p>{JUNK}</div></div>",
        f"<nav>{MENU_HTML}<main>{ARTICLE_HTML}</main>",
        f"<article><header><h1>Title</h1>Share</header><section>{ONE}</section><div>{TWO}</div>",
        f"<div>{ARTICLE_HTML}<p hidden>{JUNK}</p><span style='display: none'><span>x</span>y</span></div>",
        f"<title>a<b</title><script>w('<p>{JUNK}</div>')</script><!-- <p>{JUNK} -->{ARTICLE_HTML}<style>p",
        f"<DIV title='a > b'><H1>Title<P>{ONE}<P>{TWO}</DIV></div></span><svg><text>x</text></svg>",
    ],
)
def test_extracts_article_from_single_page(page):
    assert extract_best_container_text(page) == ARTICLE_TEXT


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> a &lt;b&gt;\n\t&amp;amp; <b>c</b>d&#233;&nbsp; <a href=x>1 < 2</a> e</p>f<br>g"
    assert extract_best_container_text(page) == "a <b> &amp; cdé 1 < 2 e\nf\ng"
    assert extract_best_container_text(f"&#{'9' * 5000}; &#xD800;") == "\ufffd \ufffd"


@pytest.mark.parametrize(
    "junk", ["<div>", "<", "<a b='", "</p>", "<!--", "<script ", '<p a="']
)
def test_parses_pathological_markup_in_linear_time(junk):
    assert extract_best_container_text(f"<p>{ONE}</p>" + junk * 100_000).startswith(ONE)


def test_removes_boilerplate_and_hidden_elements_at_any_depth():
    boilerplate = f"<nav>{MENU_HTML}</nav><p hidden>{JUNK}</p><div id=comments>{JUNK}</div><footer>{JUNK}"
    assert (
        extract_best_container_text(
            "<article>" + f"<div>{ONE}" * 2000 + boilerplate
        ).split("\n")
        == [ONE] * 2000
    )


def test_deeply_nested_end_tags_close_only_matching_elements():
    nested_divs = "<div>" * 2000 + "</div>" * 2000
    article_html = (
        f"<div class=story><h1>Title</h1><p>{ONE}</p>{nested_divs}<p>{TWO}</p></div>"
    )
    assert (
        extract_best_container_text(f"{article_html}<div>Imprint</div>") == ARTICLE_TEXT
    )


def test_deeply_nested_container_paths_are_bounded_and_distinct():
    nested_html = "<div>" * 2000 + "</section>"
    containers = Outline(
        f"<section class=a>{nested_html}<section class=b>{nested_html}" * 2
    ).containers
    paths = [container.path for container in containers[1:]]
    assert len(set(paths)) == 4002 and paths[:4002] == paths[4002:]
    assert max(map(len, paths)) < 1100
    assert containers[2001].lies_in(containers[1]) and not containers[-1].lies_in(
        containers[1]
    )


def test_host_consensus_selects_article_over_longer_comments(any_size):
    def build_page(page_id, article_html, n_comments):
        return (
            f"<div class='k post-{page_id}'>{article_html}</div><div class=r>"
            + f"<p>{JUNK}" * n_comments
        )

    pages = [
        (n, f"https://me@A.example:80/{n}", build_page(n, ARTICLE_HTML, n % 2))
        for n in range(4)
    ]
    pages += [
        (4, "//a.example?x", build_page(4, ARTICLE_HTML, 9)),
        (5, "http://b.example", build_page(5, ARTICLE_HTML, 9)),
    ]
    pages += [
        (n, "http://a.example", f"<section class=other>{ARTICLE_HTML}</section>")
        for n in (6, 7)
    ]
    pages += [
        (8, "http://a.example", build_page(8, "", 1)),
        (9, "http://a.example", f"<main>{ARTICLE_HTML}"),
    ]
    pages_df = create_df(
        any_size, pages, PAGES_SCHEMA, clashing=["host", "paths", "text", "found"]
    )
    expected_paths = [
        ("a.example", "body>div.k.post-*", 4),
        ("a.example", "body>section.other", 2),
    ]
    assert bag(find_consensus_paths(pages_df)) == bag(expected_paths)

    rows_by_id = {row.page_id: row for row in extract_main_text(pages_df).collect()}
    assert [n for n in sorted(rows_by_id) if rows_by_id[n].text != ARTICLE_TEXT] == [
        5,
        8,
    ]
    assert JUNK in rows_by_id[5].text and rows_by_id[8].text == ""
    assert [n for n in sorted(rows_by_id) if not rows_by_id[n].by_consensus] == [5, 9]


def test_keeps_consensus_path_for_each_host_template(any_size):
    def build_page(template, n_comments):
        return (
            f"<div class=by-{template}>{ARTICLE_HTML}</div><div class=r>"
            + f"<p>{JUNK}" * n_comments
        )

    pages = [
        build_page(template, n_comments)
        for template in ascii_lowercase
        for n_comments in (1, 1, 9)
    ]
    pages_df = create_df(
        any_size,
        [(n, "http://a.example", page) for n, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    paths = [f"body>div.by-{template}" for template in ascii_lowercase]
    for consensus_df in (None, find_consensus_paths(pages_df)):
        result_df = extract_main_text(pages_df, consensus_df).select(
            "text", "path", "by_consensus"
        )
        assert bag(result_df) == bag((ARTICLE_TEXT, path, True) for path in paths * 3)
    assert bag(find_consensus_paths(pages_df)) == bag(
        ("a.example", path, 2) for path in paths
    )


def test_handles_edge_case_rows(spark):
    long_page = (1, "http://a.example", f"<p>{ONE}" * 10_000)
    pages = [
        long_page,
        long_page,
        (None, None, ARTICLE_HTML),
        (2, "no url", None),
        (3, "", ""),
        (3, None, MENU_HTML),
    ]
    result_df = extract_main_text(create_df(spark, pages, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    expected_long = (1, "\n".join([ONE] * 10_000))
    assert bag(result_df) == bag(
        [expected_long, expected_long, (None, ARTICLE_TEXT), (2, ""), (3, ""), (3, "")]
    )
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_article_elements_from_sample_pages(spark, medium_data):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_table_rows(medium_data, "pages", "page_id", "url", "html")
    result_df = queries.page_main_text(spark, medium_data).select(
        "page_id", "url", "text", "n_chars"
    )
    assert bag(result_df) == bag(
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    )
