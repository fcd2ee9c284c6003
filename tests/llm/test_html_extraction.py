"""Round-trip tests for main text extraction from synthetic HTML pages in several layouts."""

import html
import random
from itertools import combinations

import pytest

from careloom.llm.html_extraction import (
    TokenWeights,
    find_max_score_region,
    extract_main_text,
    label_by_markup,
    fit_token_weights,
)
from tests.llm.corpus import generate_prose, words
from tests.support import assert_rows_equal, create_df

HEAD = '<!DOCTYPE html><title>Site</title><style>p{}</style><script>a = "<p>x</p>" < 1</script>'
LINKS = "<ul>" + '<li><a href="/x" title="a > b">More stories</a></li>' * 6 + "</ul>"
READER_COMMENTS = (
    "<p>" + "A reader writes at great length about this story. " * 30 + "</p>"
)
TEASERS = (
    "<ul>"
    + '<li><a href="/y">Ten things you never knew of our tea</a></li>' * 5
    + "</ul>"
)
LEGAL_NOTICE = "<p>By staying on this site you agree to our terms, which may change at any time.</p>"

LAYOUTS = {
    "semantic": f"""{HEAD}<header><h1>The Site</h1></header><nav>{LINKS}</nav><div>Buy it now</div>
        <main><article>%s</article><section>{READER_COMMENTS}</section></main><aside>{READER_COMMENTS}</aside>
        <footer>&copy; The Site</footer>""",
    "classes": f"""{HEAD}<body class="sidebar"><div id=cookie-bar>{READER_COMMENTS}</div>
        <div class="page has-sidebar"><div class='post-body'>%s</div>
        <div class="comments"><article>{READER_COMMENTS}</article></div></div>""",
    "one form": f"{HEAD}<form><div>{LINKS}</div><article>%s</article><div>Log in</div></form>",
    "framed": f'<div class="sidebar-left"><article>%s</article><div>{READER_COMMENTS}</div></div>',
    "no hints": f"""{HEAD}<div><div>The Site</div>{LINKS}</div><div><div>%s</div></div>
        <div>{LINKS}<div>All rights reserved</div></div>""",
    "no hints, wordy": f"""{HEAD}<div class="x1"><div>{LEGAL_NOTICE}</div><div class="x2">%s</div>
        <div><div>{READER_COMMENTS}</div></div></div><div>{LEGAL_NOTICE}</div>""",
    "table": f"<table><tr><td>{TEASERS}<td>%s<td>{LEGAL_NOTICE}</table>",
    "flat": f"<body>{TEASERS}%s{TEASERS}</body>",
}


def generate_article(rng) -> tuple[str, str]:
    """Generate an article's HTML and its expected plain text."""
    blocks = [
        " ".join(words(rng, 5)),
        *generate_prose(rng, 100).split("\n"),
        "R&D <ends>.",
    ]
    title, *paragraphs = map(html.escape, blocks)
    return f"<h1>{title}</h1>" + "".join(
        f"<p>{p}</p>\n" for p in paragraphs
    ), "\n".join(blocks)


@pytest.fixture(scope="module")
def weights(spark) -> TokenWeights:
    rng = random.Random(2)
    pages = [(LAYOUTS["semantic"] % generate_article(rng)[0],) for _ in range(20)] + [
        (None,),
        ("",),
    ]
    return fit_token_weights(label_by_markup(create_df(spark, "html string", pages)))


def test_max_score_region_matches_brute_force(dice):
    for _ in range(300):
        scores = [dice.randint(-4, 3) for _ in range(dice.randint(0, 12))]
        sums = [sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2)]
        assert sum(scores[i] for i in find_max_score_region(scores)) == max([0, *sums])
    assert find_max_score_region([2, -3, 2]) == range(1)


def test_extracts_articles_from_unseen_layouts(spark, dice, weights):
    articles = [generate_article(dice) for _ in range(5)]
    pages = [
        (layout % markup, text)
        for layout in LAYOUTS.values()
        for markup, text in articles
    ]
    long_text = generate_prose(dice, 90_000)
    pages += [
        pages[0],
        (None, ""),
        ("", ""),
        (long_text.replace("\n", "<p>"), long_text),
    ]
    result_df = extract_main_text(
        create_df(spark, "html string, text string", pages), weights
    )
    assert_rows_equal(result_df, pages)


@pytest.mark.parametrize(
    "inside, text",
    [
        (
            "<p>un<b>bro</b>ken  \n text<br>next<p>unclosed",
            "unbroken text\nnext\nunclosed",
        ),
        ("<P>&lt;b&gt; &amp;amp; &#x1F600;&nbsp;x < y</P>", "<b> &amp; 😀 x < y"),
        ('<p>a</p><div class="ad"><p>Buy</p></div><!-- <p>no</p> --><p>b</p>', "a\nb"),
        ('<p class="promo">Buy<p>a<form><input>Mail</form><p hidden>no<p>b', "a\nb"),
        (
            "<header><h1>Title</h1></header><ul><li>a<li>b</ul><footer>Tags</footer>",
            "Title\na\nb",
        ),
        (
            "<p>a</span></div><script>'</article>'</SCRIPT><table><tr><td>b<td>c</table>",
            "a\nb\nc",
        ),
        (f"<p>&#{'9' * 5000};</p>", "\ufffd"),
        ('<h2 id="related-work">Related work</h2><p id="share">Share', "Related work"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_handles_markup_inside_article(weights, inside, text):
    page = f"<nav>{LINKS}</nav><article>{inside}</article><footer>End</footer>"
    assert weights.main_text(page) == text


def test_title_container_is_not_mistaken_for_full_article(dice, weights):
    blocks = [
        "A title",
        "By someone, on some day",
        *generate_prose(dice, 300).split("\n"),
    ]
    body = "".join(f"<div><p>{block}</p></div>" for block in blocks[2:])
    article = f"<div><h1>{blocks[0]}</h1><p>{blocks[1]}</p></div>{body}"
    assert weights.main_text(
        f"<div>{article}</div><div>{LEGAL_NOTICE}</div>"
    ) == "\n".join(blocks)


@pytest.mark.parametrize(
    "frame", ["<form>%s</form>", '<div class="content-sidebar-wrap">%s</div>']
)
def test_extracts_plain_div_article_inside_wrapper(dice, weights, frame):
    markup, text = generate_article(dice)
    page = frame % f'<div>{markup}</div><div class="sidebar">{READER_COMMENTS}</div>'
    assert weights.main_text(page) == text
    assert weights.main_text(frame % "<h1>Log in</h1>" + f"<div>{markup}</div>") == text


def test_boilerplate_only_page_returns_empty_text(weights):
    assert weights.main_text(f"{HEAD}<nav>{LINKS}</nav> <footer>End<!-- cut off") == ""


def test_tag_weights_are_learned_from_labelled_pages(spark):
    page = "<p>one two three four five</p><hr><p>six seven</p>"
    expected_by_end = {
        page.index("<hr>"): "one two three four five",
        len(page): "one two three four five\nsix seven",
    }
    for content_end, text in expected_by_end.items():
        labelled = [(page, 0, content_end)] * 50 + [(page, None, None)]
        schema = "html string, content_start long, content_end long"
        assert (
            fit_token_weights(create_df(spark, schema, labelled)).main_text(page)
            == text
        )
