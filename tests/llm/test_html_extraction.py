"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carestrata.llm.html_extraction import extract_main_text, extract_page_text
from carestrata.llm.queries import page_main_texts
from carestrata.llm.tables import read_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, make_df, to_tuples

FIRST_PARAGRAPH = "The harbour reopened on Monday, after three weeks of repairs. Ferries ran late, but they all ran."
SECOND_PARAGRAPH = "Engineers had replaced two gates, a crane and most of the pier. The bill, they say, is still open."
THIRD_PARAGRAPH = "Fishing boats follow on Friday, weather permitting. Until then, the market buys from the next town."
ARTICLE = f"<h1>Harbour open</h1><p>{FIRST_PARAGRAPH}</p><h2>Cost</h2><p>{SECOND_PARAGRAPH}</p><p>So.</p><p>{THIRD_PARAGRAPH}</p>"
EXPECTED_TEXT = (
    f"Harbour open\n{FIRST_PARAGRAPH}\nCost\n{SECOND_PARAGRAPH}\nSo.\n{THIRD_PARAGRAPH}"
)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30)) + "</ul>"
)
USER_COMMENT = "<p>I was there, and it was cold. Really, very cold!</p>"
COMMENT_THREAD = f"<div class='c'><b>ann</b>{USER_COMMENT * 2}</div>" * 20
FRAGMENTS = "<p> </p> <li> <td> <tr> <a> <div> </div> <nav> <![ <!-- <? < > & &#x; x. <br>".split()
LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<section id='comments'><article>{USER_COMMENT * 40}</article></section></main>"
    f"<aside>{USER_COMMENT}</aside><footer>End.</footer>",
    "named boxes": f"<div class='topMenu'>{MENU}</div><div class='cookie-notice'>We use cookies, sorry.</div>"
    f"<div class='page sidebar-left'><div class='story'>{ARTICLE}<div class='ad'>Buy now, pay later.</div></div>"
    f"<div class='sidebar'>{USER_COMMENT * 9}</div></div><form><label>Your name, please.</label><input></form>",
    "nameless boxes": f"<div>{MENU}</div><div>Members read more. Join today.</div><div>{ARTICLE}</div>"
    f"<div>{f'<div><b>ann</b>{USER_COMMENT}</div>' * 12}</div><div><p>Contact us.</p><p>Imprint.</p></div>",
    "meaningless names": f"<div class='x1'>{MENU}</div><div class='qa'>{ARTICLE}<div class='zz'>Advertisement</div>"
    f"{MENU}</div><div class='kb'>{USER_COMMENT}</div>",
    "numbered names": f"<div class=c1>{USER_COMMENT * 2}</div><div class=c2>{ARTICLE}</div><div class=c3>{COMMENT_THREAD}</div>",
    "one name": f"<div class='c'>{ARTICLE}</div><div class='c'>{COMMENT_THREAD}</div><div class='c'>{USER_COMMENT}{MENU}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><p>Weather: rain.<p>Tides: high.</table>",
    "one form": f"<form><div class='nav'>{MENU}</div><div>{ARTICLE}</div><button>Send it, now.</button></form>",
    "headline apart": f"<article><header><h1>Harbour open</h1><p>By Ann</p></header>"
    f"<div class='body'>{ARTICLE.partition('</h1>')[2]}</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<html><head><title>Daily, news.</title></head><body>{LAYOUTS[layout]}</body></html>"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;&#65;&eacute; <b>b</b>c\n\t <i>d</i>&lt;p&gt;</p>",
            "a &Aé bc d<p>",
        ),
        ("<p><b>open.<br><p>next<br>line.<br> <br>block", "open.\nnext line.\nblock"),
        (
            "<script>s = '</p>x'</script><style>p{}</style><!-- <p>y</p> --><p>kept<span hidden>z</span>",
            "kept",
        ),
        ("<![if odd]><![weird[ x ]]></i></div><p>stray", "stray"),
        (
            f"<article><p>{FIRST_PARAGRAPH}<ul><li>a<li>b</ul><table><tr><td>1<td>2</table></article>",
            f"{FIRST_PARAGRAPH}\na\nb\n1\n2",
        ),
        (
            f"<div class='ad'>{FIRST_PARAGRAPH}</div><article><p>Of.</p></article>",
            "Of.",
        ),
        (f"<nav>{MENU}</nav><footer>{FIRST_PARAGRAPH}</footer>", ""),
        (
            "<b><p>one </b>block<span class='ad'><span>x</span>y</span>.</p>",
            "one block.",
        ),
        (
            f"<div class='post has-comments tag-social'><p>{FIRST_PARAGRAPH}</div>",
            FIRST_PARAGRAPH,
        ),
        (MENU, ""),
        ("no markup", "no markup"),
        ("<div>" * 30_000 + "deep", "deep"),
    ],
    ids=lambda text: text[:12],
)
def test_cleans_blocks_and_tolerates_malformed_markup(page, text):
    assert extract_page_text(page) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_returns_one_row_per_edge_case_page(spark):
    rows = [
        (1, "u", None),
        (None, None, ""),
        (2, "u", ARTICLE),
        (2, "u", ARTICLE),
        (3, None, f"<p>{FIRST_PARAGRAPH}" * 50_000),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string, text int")
    )
    expected_texts = [
        "",
        "",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "\n".join([FIRST_PARAGRAPH] * 50_000),
    ]
    result_df = extract_main_text(pages_df, keep=["page_id", "url", "text"])
    assert to_multiset(result_df) == to_multiset(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_reference_text(page):
        parts = re.split(
            r"<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = to_tuples(read_table(spark, medium_dir, "pages"))
    assert to_multiset(page_main_texts(spark, medium_dir)) == to_multiset(
        (
            page_id,
            url,
            extract_reference_text(page_html),
            len(extract_reference_text(page_html)),
        )
        for page_id, url, page_html in pages
    )


@pytest.mark.parametrize(
    "written, read",
    [
        pytest.param(f"&#{'9' * 5000};", "\ufffd", id="huge reference"),
        pytest.param(f"&#{'0' * 5000}65;", "A", id="padded reference"),
        pytest.param(
            f'<b title="&#{"1" * 5000};">b</b>',
            "b",
            id="huge reference in an attribute",
        ),
        ("<!-->a<!--->b<!-- c --!>d", "abd"),
    ],
)
def test_parses_edge_case_character_references_and_comments_like_a_browser(
    written, read
):
    assert (
        extract_page_text(f"<article><p>Before {written} after.</p></article>")
        == f"Before {read} after."
    )


@pytest.mark.parametrize("opening", ["<a ", "<a href='", "<!--", "</", "<?"])
def test_drops_unterminated_markup_without_rescanning(opening):
    assert (
        extract_page_text("<article><p>The page is cut here." + opening * 100_000)
        == "The page is cut here."
    )


@pytest.mark.parametrize("ending", ["1 <", "AT&T", "a < b"])
def test_preserves_trailing_text(ending):
    assert (
        extract_page_text(f"<article><p>It ends with {ending}")
        == f"It ends with {ending}"
    )
