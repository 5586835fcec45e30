"""Tests for HTML main text extraction. All pages, including the malformed ones, are synthetic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulegauge.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from tests.llm import made_up

TEXT_GENERATOR = made_up.TextGenerator(8)
BLOCKS = [
    "The title",
    TEXT_GENERATOR.text(70),
    "Short.",
    TEXT_GENERATOR.text(90),
    TEXT_GENERATOR.text(60),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
P1, P2, P3, P4 = (f"<p>{block}</p>" for block in BLOCKS[1:])
BODY = P1 + P2 + P3 + P4
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
SHORT_BOILERPLATE = f"<p>{TEXT_GENERATOR.text(12)}</p>"
LONG_BOILERPLATE = f"<p>{TEXT_GENERATOR.text(200)}</p>" * 4

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}"
    f"</header><div>{BODY}</div></article></main><aside>{LONG_BOILERPLATE}</aside><footer>{SHORT_BOILERPLATE}</footer>",
    "no names at all": f"<div><ul>{LINKS}</ul></div><div>{SHORT_BOILERPLATE}</div><div><div>{TITLE}<div>{BODY}"
    f"</div></div><div><ul>{LINKS}</ul>{SHORT_BOILERPLATE}</div></div><div>{SHORT_BOILERPLATE}</div>",
    "table": f"<table><tr><td colspan=2>{SHORT_BOILERPLATE}<tr><td><ul>{LINKS}</ul><td>{TITLE}"
    f"{'<br> <br>'.join(BLOCKS[1:])}<tr><td>{SHORT_BOILERPLATE}</table>",
    "long comments": f'<div class="post">{TITLE}{BODY}</div><div id="userComments">{LONG_BOILERPLATE}</div>',
    "noise inside": f'<div>{TITLE}{P1}<div class="ad-slot">{SHORT_BOILERPLATE}</div>{P2}<script>a="</div>"'
    f"</script>{P3}<ul>{LINKS}</ul><form>{SHORT_BOILERPLATE}</form><p hidden>x</p>{P4}</div>",
    "sections": f"<div><ul>{LINKS}</ul></div><div>{TITLE}<section>{P1}{P2}</section><section>{P3}"
    f"{P4}</section></div><div>{SHORT_BOILERPLATE}</div>",
    "split in two": f"<div><div><div>{TITLE}{P1}{P2}{P3}</div></div><ul>{LINKS}</ul></div>{P4}",
    "wrapped in a form": f'<form><div class="sidebar-layout">{TITLE}{BODY}</div></form>',
    "state in a class": f'<article class="comments-open"><h2>{BLOCKS[0]}</h2>{BODY}</article>',
    "wrapper without h1": f'<div class="layout sidebar-right"><div><h2>{BLOCKS[0]}</h2>{BODY}</div>'
    f'<div class="sidebar"><h3>More</h3>{SHORT_BOILERPLATE}</div></div>',
    "long footer": f'<div class="social"><main>{TITLE}{BODY}</main></div><footer>{LONG_BOILERPLATE}',
    "long sidebar": f'<div><h2>{BLOCKS[0]}</h2>{BODY}</div><div class="container sidebar"><h2>More'
    f"</h2>{LONG_BOILERPLATE}</div>",
    "anchored heading": f'<article><h1 id="side-effects">{BLOCKS[0]}</h1>{BODY}</article>',
    "header of a post": f'<header>Site</header><div class="post"><header>{TITLE}</header>{BODY}',
    "nested comments": f"<article>{TITLE}{BODY}<section><h3>Comments</h3><article>{LONG_BOILERPLATE}",
    "counted comments": f"<div>{TITLE}{BODY}</div><div><h3>4 Responses</h3>{LONG_BOILERPLATE}</div>",
    "roles": f'<article>{TITLE}<div role="alert">{SHORT_BOILERPLATE}</div>{BODY}<p aria-hidden="true">x</p>',
    "unclosed quote": f'<article>{TITLE}{P1}<img src="a.png>{P2}{P3}{P4}</article>',
    "cut off": f'<article>{TITLE}{BODY}<p><a href="/ne',
    "unclosed control": f"<form><button>Go</form><div>{TITLE}{BODY}<span hidden>x</span></div>",
    "unclosed": f"<nav>{LINKS}</nav><article>{TITLE}{BODY.replace('</p>', '<b><br>')}</span></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n\n") == BLOCKS


def test_prefers_short_article_over_longer_boilerplate():
    assert (
        main_text(
            f"<div>{SHORT_BOILERPLATE}</div><article>{P2}</article><div>{SHORT_BOILERPLATE}</div>"
        )
        == "Short."
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p> a&nbsp;&amp;lt;\n <b>b</b>old <a href="/">&#x1F600;</a><!-- c --><br>1 < 2</p>'
    assert main_text(page) == "a &lt; bold 😀 1 < 2"


def test_keeps_article_section_titled_comments():
    page = f"<article>{TITLE}{P1}<section><h2>Comments</h2>{P3}</section></article>"
    assert main_text(page).split("\n\n") == [*BLOCKS[:2], "Comments", BLOCKS[3]]


def test_decodes_numeric_character_references_of_any_length():
    assert main_text(f"<p>&#{'0' * 5000}65;&#{'9' * 5000};</p>") == "A\ufffd"


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<!-- >", "</", "<?", '<a b=">" '])
def test_unterminated_markup_does_not_hang_parser(opening):
    assert main_text("<p>kept</p><nav>" + opening * 30_000) == "kept"


def test_composite_density_matches_published_formula():
    base = math.log(200 / 180 * 20 + 0.1 * 200 + math.e)
    assert composite_density(200, 4, 20, 2, 0.1) == pytest.approx(
        50 * math.log(10 * 2, base)
    )
    assert composite_density(200, 4, 200, 4, 0.1) == 0


def test_handles_deeply_nested_and_very_long_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<p>word</p>" * 20_000).count("word") == 20_000


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <td> </div> <div> <![x <!-- <svg/> </body> & x".split()
        )
    )
)
def test_malformed_html_never_raises(fragments):
    assert isinstance(main_text(f"<a href>{''.join(fragments)}&#{'9' * 5000};"), str)


def test_preserves_all_rows_and_input_columns(spark):
    rows = [
        (1, "<p>a</p>"),
        (1, "<p>a</p>"),
        (2, None),
        (3, ""),
        (None, "<nav>menu</nav>"),
    ]
    pages = made_up.with_conflicting_columns(
        made_up.frame(spark, rows, "n long, html string"), "text"
    )
    actual = extract_main_text(pages).select("n", "text", "id").collect()
    assert actual == [(n, "a" if n == 1 else "", "mine") for n, _ in rows]
    assert extract_main_text(pages.limit(0)).collect() == []
