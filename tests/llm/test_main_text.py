"""Tests for main text extraction from synthetic HTML pages."""

from __future__ import annotations

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.llm import queries
from feedgate.llm.main_text import (
    _prune_and_score_nodes,
    _TreeBuilder,
    extract_main_text,
    extract_article_text,
)
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import to_multiset, table

ONE, TWO, THREE, OTHER = (
    " ".join(generate_prose(seed, n).split()) for seed, n in enumerate((80, 60, 5, 25))
)
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
SECTIONS = f"<section><p>{ONE}<p>{TWO}</section><section><p>{THREE}</section>"
EXPECTED = f"Title\n\n{ONE}\n\n{TWO}\n\n{THREE}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9)) + "</ul>"
)
COMMENTS = "".join(
    f'<div><a href="/u">Reader {n}</a><p>{OTHER}</p></div>' for n in range(12)
)
COMMENT = f'<div><a href="/u">A reader</a><p>{OTHER}</p></div>'
COOKIE_NOTICE = "<div>We store small files on your device.</div>"
NEWSLETTER_PROMO = '<div>Get our letter <a href="/join">every week</a> for free.</div>'

LAYOUTS = {
    "semantic": f"<header>{OTHER}</header><nav>{LINKS}</nav><article>{ARTICLE}</article>"
    f"<aside>{OTHER}</aside><footer>{OTHER}</footer>",
    "unlabelled": f"<div>{LINKS}</div><div>{OTHER}</div><div>{ARTICLE}</div><div>{LINKS}</div><div>© <a>Us</a></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td><a>Home</a> <a>Top</a></table>",
    "labelled": f'<div id="cookieNotice">{ONE}</div><div class="post">{ARTICLE}</div>'
    f'<div class="comments">{COMMENTS}</div>',
    "wrapped": f'<form><div class="has-sidebar"><main>{ARTICLE}<form>{OTHER}<input></form></main>'
    f'<div class="sidebar">{TWO}</div></div></form>',
    "interrupted": f'<article>{ARTICLE}<div class="ad-slot">{OTHER}</div>{LINKS}<p hidden>x'
    f'<section id="comments">{COMMENTS}</section></article>',
    "sections": f"<article><header><h1>Title</h1></header>{SECTIONS}</article>",
    "plain sections": f"{LINKS}<div><h1>Title</h1>{SECTIONS}</div>",
    "teasers": f"<div><article><a>Other story</a><p>{OTHER}</article></div><article>{ARTICLE}</article>",
    "unlabelled comments": f"{LINKS}<div><div>{ARTICLE}</div><div><h2>Replies</h2>{COMMENTS * 5}</div></div>",
    "two columns": f"{LINKS}<div><div><h1>Title</h1><p>{ONE}</div></div><div><div><p>{TWO}<p>{THREE}</div></div>",
    "story beside a teaser": f"<div>{ARTICLE}</div><article><p>{OTHER}</p></article>",
    "story after a main teaser": f"{LINKS}<main><article><p>{THREE}</article></main><div>{ARTICLE}</div>",
    "notices in the article": f"<article>{COOKIE_NOTICE}<h1>Title</h1><p>{ONE}</p>{NEWSLETTER_PROMO}<p>{TWO}<p>{THREE}{COOKIE_NOTICE}</article>",
    "notice beside the story": f"<article><div>{ARTICLE}</div>{COOKIE_NOTICE}</article>",
    "thread in the article": f"<article>{ARTICLE}<div><h2>Replies</h2><div>{COMMENTS}</div></div></article>",
    "thread beside the story": f"<article><div>{ARTICLE}</div><div>{COMMENTS}</div></article>",
    "loose comments": f"<article>{ARTICLE}{COMMENTS}</article>",
    "thread after the article": f"<article><header><h1>Title</h1></header>{SECTIONS}</article><div>{COMMENTS}</div>",
    "one comment": f"<article>{ARTICLE}{COMMENT}</article>",
    "two comments under a heading": f"<article>{ARTICLE}<h2>Replies</h2>{COMMENT * 2}</article>",
    "one comment in a box": f"<div>{ARTICLE}<section><h2>Replies</h2><ol><li>{COMMENT}</ol></section></div>",
    "huge labelled parts": f'<div>{ARTICLE}</div><div id="sidebar">{f"<p>{ONE}" * 400}</div>',
    "misleading label": f'<div class="sidebar">{ARTICLE.replace("h1", "h2")}</div><div class="ad">{OTHER}</div>',
    "bare": ARTICLE,
    "deep": "<div>" * 5000 + ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<head><title>Site</title><style>p{}</style><script>var a="</p><p>x";</script></head>'
    assert (
        extract_article_text(
            f"<!DOCTYPE html><html>{head}<body><!-- <p>y -->{LAYOUTS[layout]}</body></html>"
        )
        == EXPECTED
    )


@pytest.mark.parametrize(
    "story",
    [
        f'<div class="lead">{THREE}</div><div><p>{ONE}<p>{TWO}</div>',
        f"<div>{OTHER}</div>" * 12 + f"<div>{THREE}</div>",
        "<div>"
        + f'<section><p>{OTHER} <a href="/x">source</a></section>' * 9
        + "</div>",
        f"<p>{ONE}<p>{TWO}</p><div><table>"
        + '<tr><td><a href="/x">Name</a><td>some value' * 4
        + "</table></div>",
        f"<div>{COMMENTS}</div>",
    ],
    ids=["lead", "box per paragraph", "sections with links", "table", "only posts"],
)
def test_preserves_low_density_article_content(story):
    words = re.sub("<[^>]*>", " ", story).split()
    assert extract_article_text(
        f"<article><h1>Title</h1>{story}</article>"
    ).split() == ["Title", *words]


@pytest.mark.parametrize(
    "beside", [f"<p>{ONE}" * 9, LINKS * 300], ids=["text", "menus"]
)
def test_preserves_short_article_with_denser_sibling(beside):
    page = f"<article><h1>Title</h1><p>{THREE}</article><div>{beside}</div>"
    assert extract_article_text(page).startswith(f"Title\n\n{THREE}")


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post category-cookies"><h2>Title</h2><p>{ONE}<p>{TWO}</article>',
        f'<main><article class="post tag-social-media"><h2>Title</h2><p>{ONE}<p>{TWO}</article></main>',
        f'<h1>Title</h1><div class="content has-sidebar"><p>{ONE}<p>{TWO}</div>',
        f'<h1>Title</h1><div class="widget"><p>{ONE}<p>{TWO}</div>',
        f'<article>{ARTICLE}<section id="related-work"><h2>Related work</h2><p>{OTHER}</section></article>',
        f'<article>{ARTICLE}<section id="cookies"><h2>Cookies</h2><p>{OTHER}</section></article>',
        f'<article>{ARTICLE}<p>It closed at <span class="share-price">41.50</span> today.</p></article>',
        f"<article><p>{ONE}<p>See <a>the annual report</a> and <a>the court ruling</a> too.<p>{TWO}</article>",
    ],
    ids=[
        "category",
        "tag",
        "modifier",
        "only text",
        "section",
        "section title",
        "inline",
        "sentence of links",
    ],
)
def test_preserves_article_text_despite_boilerplate_keywords_or_link_density(page):
    assert (
        extract_article_text(f"{LINKS}{page}").split()
        == re.sub("<[^>]*>", " ", page).split()
    )


@pytest.mark.parametrize("seed", range(20))
def test_selects_container_with_highest_density_sum(seed):
    rng = random.Random(seed)
    containers = [
        [(" ".join(generate_prose(rng.random(), 15).split()), "link") for _ in range(2)]
        for _ in range(3)
    ]
    article = [
        (" ".join(generate_prose(rng.random(), 90).split()), "")
        for _ in range(rng.randint(4, 8))
    ]
    containers.insert(rng.randrange(4), article)
    paragraphs = [
        (f"{text} {link}".strip(), link)
        for container in containers
        for text, link in container
    ]
    link_ratio = sum(len(link) for _, link in paragraphs) / sum(
        len(text) for text, _ in paragraphs
    )

    def compute_density(text: str, link: str) -> float:
        n_chars = len(f"{text} {link}".strip())
        base = math.log(
            n_chars / (n_chars - len(link)) * len(link) + link_ratio * n_chars + math.e
        )
        return n_chars * math.log(n_chars / max(len(link), 1), max(base, 2))

    markup = (
        "".join(
            f"<p>{text} {link and f'<a>{link}</a>'}</p>" for text, link in container
        )
        for container in containers
    )
    page = "".join(f"<div>{inner_html}</div>" for inner_html in markup)
    density_sums = [
        sum(compute_density(*paragraph) for paragraph in container)
        for container in containers
    ]
    nodes = _prune_and_score_nodes(_TreeBuilder().parse(page))
    assert [node.density_sum for node in nodes if node.tag == "div"] == pytest.approx(
        density_sums
    )
    assert extract_article_text(page) == "\n\n".join(
        text for text, _ in containers[density_sums.index(max(density_sums))]
    )


def test_normalizes_character_references_whitespace_and_inline_markup():
    page = "<article><p> caf&eacute;\n&amp;\t<b>t<i>e</b>a &#x1F600;<br>&lt;p&gt; <a href=x>link</a>."
    assert (
        extract_article_text(f"{page}<p><ul><li>a<li>b</ul>end")
        == "café & tea 😀 <p> link.\n\na\n\nb\n\nend"
    )


# Synthetic, intentionally malformed markup.
@pytest.mark.parametrize(
    "mark",
    ["<![x y]>", "<![ if ]>", "<![", "<![]>", "<![if IE>", "<![CDATA[ a > b ]]>"],
)
def test_parses_text_after_marked_section(mark):
    assert (
        extract_article_text(
            f"<title>{mark}</title><nav>{LINKS}{mark}</nav><div>{ARTICLE}</div>"
        )
        == EXPECTED
    )
    assert (
        extract_article_text(
            f"<article><h1>Title</h1><p>{ONE}{mark}</p><p>{TWO}<p>{THREE}<![endif]>"
        )
        == EXPECTED
    )


def test_parses_text_after_overlong_character_reference():
    # Synthetic, intentionally malformed character references.
    out_of_range_ref, zero_padded_ref = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    assert (
        extract_article_text(
            f'<p title="{out_of_range_ref}">a {out_of_range_ref} {zero_padded_ref}<p>{ONE}'
        )
        == f"a \ufffd A\n\n{ONE}"
    )


@pytest.mark.parametrize(
    "page",
    ["", "  ", "<html></html>", f"<nav>{ONE}</nav>", LINKS, "<script>never closed"],
)
def test_page_without_article_returns_empty_string(page):
    assert extract_article_text(page) == ""


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <article> <svg/> <![x <!-- & < > x &#99999999999;".split()
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_article_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    long_page = "<article>" + f"<p>{ONE}" * 5000
    rows = [
        (None, "old"),
        ("", None),
        ("<p>😀", "old"),
        ("<p>😀", "old"),
        (long_page, "old"),
    ]
    pages = with_conflicting_columns(table(spark, "html string, text string", rows))
    expected_lengths = [0, 0, 1, 1, 5000 * (len(ONE) + 2) - 2]
    assert to_multiset(
        extract_main_text(pages).selectExpr("length(text)", "n_chars")
    ) == to_multiset([(n, n) for n in expected_lengths])
    assert extract_main_text(pages.limit(0)).count() == 0


def test_query_returns_article_text_for_each_sample_page(spark, sample_archive):
    pages = queries.read_table(spark, sample_archive, "pages")
    for page in (
        queries.page_texts(spark, sample_archive).join(pages, "page_id").collect()
    ):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("(?s)<article>(.*)</article>", page.html)[1].replace("<br>", " "),
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert page.text == "\n\n".join(filter(None, texts))


def test_sample_page_text_is_unchanged_without_classes_or_semantic_tags(
    spark, sample_archive
):
    for page in queries.read_table(spark, sample_archive, "pages").collect():
        plain_html = re.sub(
            r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*>",
            r"<\1div>",
            page.html,
        )
        assert extract_article_text(plain_html) == extract_article_text(page.html)
