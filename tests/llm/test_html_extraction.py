import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    main_text,
    weights_from_counts,
)
from modelyard.llm.queries import page_texts
from modelyard.plans.frames import small_table
from tests.helpers import read_rows
from tests.llm import samples
from tests.llm.samples import LONG_TEXT, generate_text, same_rows

# All pages, adverts and reader comments in this module are synthetic test data.
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 25)
ARTICLE_HTML = f"<h1>A headline of seven words in all</h1><p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"A headline of seven words in all\n{FIRST}\n{SECOND}"
LINKS_HTML = "<ul>" + "<li><a href='/x?a>b'>Some link</a>" * 8 + "</ul>"


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_find_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum


@pytest.mark.parametrize(
    "page, wanted",
    [
        (
            f"<header>{OTHER}</header><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{OTHER}",
            ARTICLE_TEXT,
        ),
        (
            f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div><div>All rights reserved</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div id=cookieNotice>{OTHER}</div><div>{ARTICLE_HTML}</div><div class='comments'><p>{OTHER * 9}</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div>{OTHER}</div><article>{ARTICLE_HTML}</article><div><p>{OTHER * 9}</p></div>",
            ARTICLE_TEXT,
        ),
        (
            ARTICLE_HTML.replace(
                "</p><p>", f"</p><div class='ad-slot'>{OTHER}{LINKS_HTML}</div><p>"
            ),
            ARTICLE_TEXT,
        ),
        (
            f"<body class=sidebar><form><div class='has-sidebar'>{ARTICLE_HTML}</div></form>",
            ARTICLE_TEXT,
        ),
        (
            f"<article><header><h1>Title</h1>{LINKS_HTML}</header><p>{FIRST}<p>End.</article>",
            f"Title\n{FIRST}\nEnd.",
        ),
        (
            "<P>a &amp;lt; b&#x21; <B>bo</B>ld\n\t 1 < 2&nbsp;&eacute;<BR>next line",
            "a &lt; b! bold 1 < 2 é\nnext line",
        ),
        (
            f"<title>T</title><script>x='</p>'</script><p>one<!-- <p>no --> two<style>{OTHER}",
            "one two",
        ),
        (f"<p>big &#{'9' * 5000}; number <a href='", "big � number"),
        (f"<nav>{LINKS_HTML}</nav><form>{OTHER}</form>", ""),
        ("just text", "just text"),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
    ],
    ids=range(13),
)
def test_main_text_handles_varied_layouts_and_malformed_html(page, wanted):
    assert main_text(page, weights_from_counts({})) == wanted


def test_page_texts_returns_full_article_text(spark, small):
    expected = []
    for page in read_rows(small, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert same_rows(page_texts(spark, small).collect(), expected)


def test_fitted_weights_handle_layout_without_semantic_markup(spark):
    def make_page(seed):
        rng = random.Random(seed)
        paragraphs = [
            generate_text(rng.random(), rng.randrange(8, 60)) for _ in range(4)
        ]
        boilerplate = f"<table><tr><td><blockquote>{generate_text(-seed, 25)}</blockquote></table>"
        return boilerplate + "".join(
            f"<div>{text}</div>" for text in paragraphs
        ) + boilerplate, "\n".join(paragraphs)

    labelled = [*map(make_page, range(1, 40)), (None, "x"), ("<p>unlabelled", None)]
    weights = fit_token_weights(
        small_table(spark, labelled, "html string, main_text string")
    )
    assert all(
        (weight > 0) == (kind == "words") and weight
        for (kind, _, _), weight in weights.items()
    )
    for markup, text in map(make_page, range(40, 60)):
        assert (
            main_text(markup, weights)
            == text
            != main_text(markup, weights_from_counts({}))
        )


def test_extract_main_text_handles_edge_cases(spark):
    long_page = "<p>" + LONG_TEXT.replace("\n", "<p>")
    cases = [
        (None, ""),
        ("", ""),
        ("<", "<"),
        (ARTICLE_HTML, ARTICLE_TEXT),
        (ARTICLE_HTML, ARTICLE_TEXT),
        (long_page, LONG_TEXT),
    ]
    pages_df = small_table(
        spark, [(markup, "old") for markup, _ in cases], "html string, text string"
    )
    actual = extract_main_text(
        samples.with_clashing_columns(pages_df), weights_from_counts({})
    ).collect()
    assert same_rows(
        [(row.html, row.text) for row in actual], cases
    ) and samples.has_clashing_columns(actual)
