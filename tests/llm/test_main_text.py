import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyreckon.llm import main_text, queries
from skyreckon.llm.main_text import (
    TokenFeatures,
    TokenWeights,
    best_region,
    count_features,
    extract_main_text,
    fit_token_weights,
)
from skyreckon.sources.tables import read_table
from tests.llm.helpers import generate_random_words
from tests.support import assert_same_rows

# Synthetic test pages.
FIRST, SECOND, NOISE = (" ".join(generate_random_words(30, seed)) for seed in range(3))
MENU = "<ul>" + "<li><a href='/x'>Some link</a></li>" * 8 + "</ul>"
BODY = f"<p>{FIRST}<p>{SECOND}</p>"
STORY = f"<h1>A title</h1>{BODY}"
TEXT = f"A title\n{FIRST}\n{SECOND}"
LAYOUTS = {
    "marked": f"<header>{NOISE}</header><nav>{MENU}</nav><article>{STORY}</article><p>{NOISE}",
    "hinted": f"<div id=cookieNotice>{NOISE}</div><div>{STORY}</div><div class='x sidebar'>{NOISE}",
    "bare": f"<div>{MENU}</div><div><div>{STORY}</div></div><div>{MENU}</div><div>(c) Us</div>",
    "named": f"<div id=main><div class=post>{STORY}</div><div class=c7><p>{NOISE}</div></div>",
    "nameless": f"<div>{NOISE}</div><div>{STORY}</div><div>{NOISE}</div>",
    "no paragraphs": f"<div>{MENU}</div><div><h1>A title</h1>{FIRST}<br>{SECOND}</div>{MENU}",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td>{MENU}</table>",
    "comments": f"<main><article>{STORY}</article><ol class=comments>"
    + f"<li><article><p>{NOISE * 5}</article>" * 3,
    "inset": f"<div><h1>A title</h1><p>{FIRST}<div class=ad><p>{NOISE}</div><p>{SECOND}</div>",
    "form": f"<article><header><h1>A title</h1></header><p>{FIRST}</p><form>{NOISE}</form>"
    f"<p hidden>{NOISE}<p>{SECOND}<footer>{NOISE}</footer></article>",
    "wrapped": f"<body class=sidebar><form><div class=has-sidebar>{STORY}</div></form>",
    "teasers": f"<div>{STORY}</div>{MENU}<article><a href=x>Read this next</a></article>",
    "scripts": f"<title>{NOISE}</title><SCRIPT>a='</p><p>{NOISE}'</SCRIPT><!-- <p>{NOISE} -->"
    f"<div title='a > b'>{STORY}</div><style>p{{}} {NOISE}",
    "state in a class": f"<article class='post comments-open'><h2>A title</h2>{BODY}</article>",
    "sponsored": f"<header><h1>Site</h1></header><article class=sponsored><h2>A title</h2>{BODY}",
    "page builder": "<article><div><div><h1>A title</h1></div></div><div class=elementor-widget>"
    f"<div class=elementor-widget-container>{BODY}</div></div></article>",
    "topics as ids": f"<article><h1>A title</h1><section id=social-security><p>{FIRST}</section>"
    f"<section id=related-work><p>{SECOND}</section></article>",
    "code": f"<article><h1>A title</h1><pre><span class=hljs-comment>{FIRST}</span></pre>"
    f"<p><code><span class='token comment'>{SECOND}</span></code></article>",
    "menu in main": f"<main>{MENU * 5}{STORY}</main>",
    "german": f"<article><h1>A title</h1><p>{FIRST}<div class=werbung>{NOISE}</div><p>{SECOND}"
    f"<div class=kommentare><p>{NOISE}</div></article>",
    "linked title": f"<div>{MENU}</div><h1><a href=x>A title</a></h1>{BODY}",
    "closing words": f"<article><div><h1>A title</h1></div><div><p>{FIRST}</div><div>{SECOND}",
}


def true_text(page: str) -> str:
    parts = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


@pytest.fixture(scope="module", params=["all pages", "ten pages"])
def weights(request, spark, corpus_dir, corpus):
    if request.param == "ten pages":
        return TokenWeights(
            count_features((page, None) for page in corpus("pages").html[:10])
        )
    return fit_token_weights(read_table(spark, corpus_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(weights, layout):
    assert weights.extract(LAYOUTS[layout]) == TEXT


def test_prefers_short_article_to_long_ad_and_preserves_structure(weights):
    page = f"""<div class="ad">{NOISE}</div><article><h1> Hi </h1><p>un<b>bro</b>ken &amp;lt;
        &#x41;&nbsp;&eacute; 1 < 2<br>next<ul><li><a href=x>one</a><li>two</ul></article>"""
    assert weights.extract(page) == "Hi\nunbroken &lt; A é 1 < 2\nnext\none\ntwo"


def test_word_weights_are_positive_and_tag_weights_negative(weights):
    for token_type in main_text._PRIOR_PROBABILITIES:
        for tag in ("p", "div", "article", "unseen"):
            weight = weights.weight(
                TokenFeatures(token_type, tag, frozenset({"ad", "unseen"}))
            )
            assert weight > 0 if token_type.endswith("word") else weight < 0


def test_table_and_card_do_not_split_unmarked_article(weights):
    rows = "<tr><td>1</td><td>2</td></tr>" * 10
    page = f"<p>{FIRST}</p><table>{rows}</table><article>A card</article><p>The end</p>"
    assert weights.extract(page) == "\n".join([FIRST, *"12" * 10, "A card", "The end"])


@pytest.mark.parametrize("container", ["article", "div"])
def test_held_out_accuracy_requires_training_and_region_selection(
    corpus, monkeypatch, container
):
    pages = corpus("pages").html
    trained_weights = TokenWeights(count_features((page, None) for page in pages[:50]))

    def compute_accuracy(weights: TokenWeights) -> float:
        texts = [
            weights.extract(page.replace("article>", f"{container}>"))
            for page in pages[50:]
        ]
        return (pages[50:].map(true_text) == texts).mean()

    assert compute_accuracy(TokenWeights({})) < compute_accuracy(trained_weights) == 1
    monkeypatch.setattr(main_text, "best_region", lambda scores: slice(None))
    assert compute_accuracy(trained_weights) == 0


def test_learns_css_class_weights_from_labels():
    def make_labelled_page(seed: int) -> tuple[str, str]:
        article, noise = (
            " ".join(generate_random_words(n, seed + n)) for n in (20, 60)
        )
        return (
            f"<div class=lorem><p>{article}</div><div class='ipsum n{seed}'><p>{noise}",
            article,
        )

    page, article = make_labelled_page(100)
    assert TokenWeights({}).extract(page) != article
    assert (
        TokenWeights(count_features(map(make_labelled_page, range(5)))).extract(page)
        == article
    )


def test_selects_first_region_on_tie(weights):
    assert best_region([2, -5, 1, 1]) == slice(0, 1)
    assert (
        weights.extract(f"<article><p>{FIRST}</article><article><p>{SECOND}</article>")
        == FIRST
    )


def test_explicit_labels_change_extracted_region(table):
    page = f"<p>{FIRST}</p><blockquote>Sent from my phone</blockquote>"
    assert TokenWeights({}).extract(page) != FIRST
    labelled_df = table(
        "html string, truth string", *[(page, FIRST)] * 200, (page, None)
    )
    assert fit_token_weights(labelled_df, article="truth").extract(page) == FIRST


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_finds_maximum_subarray(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[best_region(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<b>", "</i>", "<script ", "9"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    TokenWeights({}).extract("&#" + piece * 50_000)
    assert time.process_time() - start_time < 20


def test_extraction_handles_edge_cases(table):
    long_text = "word " * 400_000 + "end"
    cases = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        ("😀", "😀"),
        ("😀", "😀"),
        (f"<p>{long_text}", long_text),
    ]
    pages_df = table("html string, text int", *[(page, 0) for page, _ in cases])
    result_df = extract_main_text(pages_df, fit_token_weights(pages_df))
    assert_same_rows(result_df, [(page, text, len(text)) for page, text in cases])
    empty_df = table("html string")
    assert extract_main_text(empty_df, fit_token_weights(empty_df)).isEmpty()


def test_main_text_query_returns_complete_articles(spark, corpus_dir, corpus):
    pages = corpus("pages").itertuples(index=False)
    expected = [
        (page_id, url, text := true_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_main_texts(spark, corpus_dir), expected)
