"""Tests for main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronmap.llm import queries
from patronmap.llm.html_extraction import extract_main_text, main_text
from tests.llm.support import random_text, read_sample_rows

PARAGRAPHS = [
    f"{random_text(20, 1)}, {random_text(20, 2)}.",
    "Short.",
    f"{random_text(30, 3)}, {random_text(9, 4)}, so.",
    f"{random_text(25, 5)}.",
]
EXPECTED_TEXT = "\n".join(["The headline", *PARAGRAPHS])
HEADLINE = "<h1>The headline</h1>"
PARAGRAPH_ELEMENTS = [f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS]
ARTICLE_HTML = "".join(PARAGRAPH_ELEMENTS)
LINKS_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{seed}'>{random_text(6, seed)}</a>" for seed in range(10, 30)
    )
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>Reader</b><p>{random_text(30, seed)}, {random_text(30, seed + 50)}</p></div>"
    for seed in range(40, 52)
)
ASIDE_HTML = f"<p>{random_text(20, 9)}, {random_text(12, 8)}.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{HEADLINE}{ARTICLE_HTML}</article></main>"
    f"<aside>{ASIDE_HTML * 9}</aside><footer>{ASIDE_HTML}</footer>",
    "named": f"<div class='cookie-notice'>{ASIDE_HTML}</div><div id=content>{HEADLINE}{ARTICLE_HTML}</div>"
    f"<div id='comments'>{COMMENTS_HTML}</div><div class=sideBar id=sidebar>{ASIDE_HTML * 9}</div>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{HEADLINE}{ARTICLE_HTML}</div><div>{ASIDE_HTML}{LINKS_HTML}</div></div><div>{ASIDE_HTML}</div>",
    "unnamed comments": f"<div class=x1>{HEADLINE}{ARTICLE_HTML}</div><div class=x2><h3>Readers say</h3>{COMMENTS_HTML}</div>",
    "furniture inside": f"<article><header>{HEADLINE}</header>{PARAGRAPH_ELEMENTS[0]}<div class='ad'>{ASIDE_HTML}</div>{''.join(PARAGRAPH_ELEMENTS[1:])}"
    f"{LINKS_HTML}<form><label>Your mail</label><button>Send</button></form><p hidden>{random_text(30, 7)}</p>"
    f"<section class='comments'><article>{COMMENTS_HTML}</article></section><footer>{ASIDE_HTML}</footer></article>",
    "siblings": f"<div>{HEADLINE}<div class=part>{PARAGRAPH_ELEMENTS[0]}</div><div class=advert>{ASIDE_HTML}</div>"
    f"<div class=part>{PARAGRAPH_ELEMENTS[1]}</div><div class=part>{PARAGRAPH_ELEMENTS[2]}{PARAGRAPH_ELEMENTS[3]}</div><div>{LINKS_HTML}</div></div>",
    "nested sections": f"<div class=a>{HEADLINE}<div class=b><section>{PARAGRAPH_ELEMENTS[0]}{PARAGRAPH_ELEMENTS[1]}</section>"
    f"<section>{PARAGRAPH_ELEMENTS[2]}{PARAGRAPH_ELEMENTS[3]}</section></div></div><div>{LINKS_HTML}</div>",
    "named header": f"<div class=main-header>{ASIDE_HTML}</div><div class=post-header>{HEADLINE}</div><div>{ARTICLE_HTML}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{HEADLINE}{ARTICLE_HTML}<td>{ASIDE_HTML}</table>",
    "breaks": f"<div>{LINKS_HTML}</div><div>{HEADLINE}{'<br> <br/>'.join(PARAGRAPHS)}</div><div>All rights reserved</div>",
    "divs as paragraphs": f"<div>{LINKS_HTML}</div><div>{HEADLINE}{ARTICLE_HTML.replace('p>', 'div>')}</div>",
    "unclosed": f"<HTML><BODY><NAV>{LINKS_HTML}</NAV><DIV>{HEADLINE}{ARTICLE_HTML.replace('</p>', '<b>')}<a href='cut off",
    "wrapped": f"<form><div class='page sidebar-left'><div class=css-1ad9x>{HEADLINE}{ARTICLE_HTML}</div></div></form>",
    "scripts": f"<title>T</title><script>s='</p><p>{random_text(90, 6)}'</script><style>p{{}}</style>{HEADLINE}"
    f"<!-- <p>{random_text(90, 6)}</p> --><img alt='a > b'><svg><text>drawn</text></svg>{ARTICLE_HTML}",
    "deep": f"{'<div>' * 20_000}{HEADLINE}{ARTICLE_HTML}",
    "fused names": f"<div class=commentary>{HEADLINE}<div class=cookiebar>{ASIDE_HTML}</div>{ARTICLE_HTML}<div id=adslot>{ASIDE_HTML}"
    f"</div><div class=usercomments>{COMMENTS_HTML}</div><div id=pagefooter>{ASIDE_HTML}</div></div>",
    "inline furniture": f"<article>{HEADLINE}<span class=share>Share this</span>{ARTICLE_HTML}"
    f"<ins class=advert><b>{random_text(20, 6)}</b></ins><hr><cookie-notice>{random_text(20, 7)}</cookie-notice></article>",
    "custom elements": f"<article>{HEADLINE}{ARTICLE_HTML}<reader-comments>{COMMENTS_HTML}</reader-comments></article>",
    "labelled advert": f"<div>{HEADLINE}{PARAGRAPH_ELEMENTS[0]}<div><div>Advertisement</div>{ASIDE_HTML}</div>{''.join(PARAGRAPH_ELEMENTS[1:])}</div>",
    "labelled comments": f"<article>{HEADLINE}{ARTICLE_HTML}<section><h2>12 Comments</h2>{COMMENTS_HTML}</section></article>",
    "comments as articles": f"<div>{HEADLINE}{ARTICLE_HTML}</div><div>{f'<article>{ASIDE_HTML * 12}</article>' * 2}</div>",
    "flat comments": f"<main><div class=x1>{HEADLINE}{ARTICLE_HTML}</div><div class=x2><h3>Comments (9)</h3>{ASIDE_HTML * 9}</div>",
    "headline apart": f"<div><div class=x1>{HEADLINE}<div class=x3>{ARTICLE_HTML}</div></div><div class=x2>{COMMENTS_HTML}</div>",
    "wrapped headline": f"<div><div class=x1><div>{HEADLINE}</div>{ARTICLE_HTML}</div><div class=x2>{COMMENTS_HTML}</div></div>",
    "page in an article": f"<article><div>{LINKS_HTML}</div><div class=story>{HEADLINE}{ARTICLE_HTML}</div>"
    f"<div><h2>Related articles</h2>{ASIDE_HTML}</div></article>",
    "unnamed sidebar": f"<div><div class=x1>{HEADLINE}{ARTICLE_HTML}</div><div class=x2><h3>About</h3>{ASIDE_HTML * 3}</div></div>",
    "unnamed form": f"<div>{HEADLINE}{ARTICLE_HTML}<div><p>{random_text(9, 6)}</p><form><input><button>Go</button></form></div>",
    "header in a div": f"<div>{LINKS_HTML}</div><div class=x1><header>{HEADLINE}</header>{ARTICLE_HTML}</div>",
    "sections apart": f"<div>{HEADLINE}<div><div>{PARAGRAPH_ELEMENTS[0]}{PARAGRAPH_ELEMENTS[1]}</div></div><div class=ad>{ASIDE_HTML}</div>"
    f"<div><div>{PARAGRAPH_ELEMENTS[2]}{PARAGRAPH_ELEMENTS[3]}</div></div></div><div>{LINKS_HTML}</div>",
    "long thread": f"<div><div class=x1>{HEADLINE}<div>{ARTICLE_HTML}</div></div><div class=x2>{COMMENTS_HTML * 3}</div></div>",
    "caption on top": f"{HEADLINE}<div><div>Advertisement</div>{ARTICLE_HTML}</div>",
    "opening apart": f"<div><div class=x1>{HEADLINE}{''.join(PARAGRAPH_ELEMENTS[:3])}</div><div class=x1>{PARAGRAPH_ELEMENTS[3]}</div></div>",
    "state in a name": f"<article class='post comments-open'><h2>The headline</h2>{ARTICLE_HTML}</article><div>{LINKS_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_handles_entities_inline_tags_lists_and_whitespace():
    page = """<article><p> A&amp;B &lt;b&gt; &#233;&#x1F600;\n\t un<i>broken</i> <a href=x>link</a><br>next 1 < 2 </p>
    <ul><li>one<li>two</ul><blockquote>quoted</blockquote><p><a href=y>Only a link</a></p></article>"""
    assert (
        main_text(page)
        == "A&B <b> é😀 unbroken link next 1 < 2\none\ntwo\nquoted\nOnly a link"
    )


def test_keeps_boilerplate_keywords_inside_article():
    page = """<article><h2><span id=Social>Social</span></h2><p>See the <span class=related>related</span> work.</p>
    <pre><span class=comment># a remark</span></pre><table><tr><th>Comments<th>Likes</table>
    <p>Tap <share-icon>share</share-icon> now</p></article>"""
    assert (
        main_text(page)
        == "Social\nSee the related work.\n# a remark\nComments\nLikes\nTap share now"
    )


@pytest.mark.parametrize(
    "wrapping",
    ["<div class=x2>{}</div>", "<div><div class=x2>{}</div>", "<div><article>{}"],
)
def test_keeps_long_body_in_sibling_of_introduction(wrapping):
    page = f"<div><div class=x1>{HEADLINE}{ARTICLE_HTML}</div>{wrapping.format(ARTICLE_HTML * 9)}</div>"
    assert main_text(page) == "\n".join([EXPECTED_TEXT, *PARAGRAPHS * 9])


@pytest.mark.parametrize(
    ("blurbs", "opening"),
    [(1, "<div>"), (2, f"<div>{LINKS_HTML}<article>")],
    ids=["div", "article"],
)
def test_site_name_with_blurb_does_not_displace_long_article(blurbs, opening):
    page = f"<div><h1>Site</h1>{ASIDE_HTML * blurbs}</div>{opening}<h2>The headline</h2>{ARTICLE_HTML * 3}"
    assert main_text(page).endswith("\n".join([EXPECTED_TEXT, *PARAGRAPHS * 2]))


TAGS = [
    *"div section article main header form h1 h3 p ul li ad-slot".split(),
    "span class=ad",
    "a href=x",
    "b hidden",
]
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag.split()[0]}>" for tag in TAGS),
    "Comments",
    *PARAGRAPHS,
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_output_is_subsequence_of_page_words_for_any_nesting(fragments):
    words = iter(
        " ".join(
            fragment for fragment in fragments if not fragment.startswith("<")
        ).split()
    )
    assert all(word in words for word in main_text(" ".join(fragments)).split())


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &#;9x\n",
                *"<p>,</p>,<a href,<!--,<h1>,</div>,<li>,<td>".split(","),
            ]
        )
    )
)
def test_normalizes_whitespace_for_any_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    text_by_html = {
        None: "",
        "": "",
        "plain é😀": "plain é😀",
        f"<nav>{LINKS_HTML}</nav>": "",
        f"&#{'9' * 5000};": "�",
    }
    text_by_html |= {
        '<a b="' * 50_000: "",
        ARTICLE_HTML * 5000: "\n".join(PARAGRAPHS * 5000),
    }
    input_rows = [
        (page_id, None, page, "mine") for page_id, page in enumerate(text_by_html)
    ] * 2
    pages_df = spark.createDataFrame(
        input_rows, "page_id long, `the.url` string, html string, text string"
    )
    expected = [
        (page_id, None, text, len(text))
        for page_id, text in enumerate(text_by_html.values())
    ] * 2
    assert list(map(tuple, extract_main_text(pages_df).collect())) == expected
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_extracts_every_sample_article(spark, small_dir):
    actual = {
        row.page_id: row.text for row in queries.page_texts(spark, small_dir).collect()
    }
    for page in read_sample_rows(small_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        assert actual[page["page_id"]] == "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
