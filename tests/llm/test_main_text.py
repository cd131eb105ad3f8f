"""Test main-text extraction on pages outside the training set. The hand-written pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from evenbooks.llm import queries
from evenbooks.llm.main_text import extract_main_text, fit_extractor
from evenbooks.llm.main_text.dom import parse
from evenbooks.llm.main_text.extraction import labelled_nodes
from evenbooks.llm.main_text.features import decode, node_features, text_lengths
from evenbooks.llm.main_text.layouts import generate_training_page
from tests.helpers import make_df, get_query_plan
from tests.llm.corpus import with_colliding_columns

FIRST = "The harbour was dredged last winter, and larger boats now come in on every tide. Trade has doubled since."
SECOND_PARAGRAPH = "Not everybody is pleased. The noise starts at five, and the smell of diesel hangs over the quay all day."
COMMENT_TEXT = "I have lived here for forty years and never seen anything like it, so somebody should write to the council."
ARTICLE_HTML = f"<h1>Harbour news</h1><p>{FIRST}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Harbour news {FIRST} {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">World</a><li><a href="/b">Sport</a></ul>'
TEASER_HTML = f'<article><h3><a href="/c">Council meets again</a></h3><p>{COMMENT_TEXT}</p></article>'

PAGES = {
    f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav>"
    f"<main><article>{ARTICLE_HTML}</article><aside><p>{COMMENT_TEXT}</aside></main>": ARTICLE_TEXT,
    f'<div class="cookieBar">{COMMENT_TEXT}</div><div id=content>{ARTICLE_HTML}</div>'
    f'<div id="comments"><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div>': ARTICLE_TEXT,
    f'<div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>': ARTICLE_TEXT,
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>Copyright by nobody.</div>": ARTICLE_TEXT,
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a>Imprint</a></table>": ARTICLE_TEXT,
    f'<article>{ARTICLE_HTML}<section class="comments"><article><p>{COMMENT_TEXT}</p></article></section></article>': ARTICLE_TEXT,
    f'<article><h1>Harbour news</h1><p>{FIRST}<div class="ad">{COMMENT_TEXT}</div><p>{SECOND_PARAGRAPH}<form>Join<input></form>': ARTICLE_TEXT,
    f'<ARTICLE title="a>b">{ARTICLE_HTML}<p hidden>x</p><!-- <p>y --><script>"</p>"</script><style>p{{}}</style>': ARTICLE_TEXT,
    "<article><h1>A&amp;B</h1><p>un<b>bro</b>ken <i>a</i> <i>b</i>"
    "<br>1 < 2 &lt;p&gt;\n &#233;</p>": "A&B unbroken a b 1 < 2 <p> é",
    f"<main><article>{ARTICLE_HTML}</article><div>{TEASER_HTML * 3}</div></main>": ARTICLE_TEXT,
    f'<main><div><h1>Harbour news</h1></div><div><p>{FIRST}</p></div><div class="promo">{COMMENT_TEXT}</div>'
    f"<div><p>{SECOND_PARAGRAPH}</p></div></main><footer>{COMMENT_TEXT}</footer>": ARTICLE_TEXT,
    f"<nav>{NAV_LINKS_HTML}</nav><h1>Harbour news</h1><section><p>{FIRST}</section><section><p>{SECOND_PARAGRAPH}</section>": ARTICLE_TEXT,
    f'<article>{ARTICLE_HTML}<section><h2><a href="#c">Voices</a></h2><p>{COMMENT_TEXT}</section></article>': f"{ARTICLE_TEXT} Voices {COMMENT_TEXT}",
    "<div>" * 5000 + f"<article>{ARTICLE_HTML}": ARTICLE_TEXT,
    f"<article><h1>Long</h1>{f'<p>{FIRST}</p>' * 12_000}</article>": " ".join(
        ["Long", *[FIRST] * 12_000]
    ),
    f"<nav>{NAV_LINKS_HTML}</nav><footer>{COMMENT_TEXT}</footer>": "",
    "<script>never closed": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_extractor(queries.read(spark, str(data_root / "sf0.01"), "pages"))


def test_extracts_main_text_from_hand_written_pages(spark, model):
    rows = [(None, None, page) for page in [*PAGES, *list(PAGES)[:2]]]
    pages_df = with_colliding_columns(
        make_df(spark, queries.TABLES["pages"], rows)
    ).withColumnRenamed("key", "text")
    extracted_df = extract_main_text(pages_df, model)
    assert [row.text for row in extracted_df.collect()] == [
        PAGES[page] for _, _, page in rows
    ]
    assert "Exchange" not in get_query_plan(extracted_df)


def test_extracts_article_text_from_sample_pages(spark, data_root, model):
    for row in extract_main_text(
        queries.read(spark, str(data_root / "sf0.1"), "pages"), model
    ).collect():
        article = re.search("<article>(.*?)(</article>|$)", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_high_precision_and_recall_on_unseen_layouts(model):
    forest = parse(generate_training_page(seed) for seed in range(10**6, 10**6 + 300))
    predicted = decode(forest.parent, model.log_odds(node_features(forest)))
    expected = labelled_nodes(forest)
    lengths = text_lengths(forest)
    assert lengths[predicted & expected].sum() >= 0.98 * max(
        lengths[predicted].sum(), lengths[expected].sum()
    )


def test_decode_finds_highest_scoring_valid_labeling():
    rng = np.random.default_rng(0)
    labelings = np.array(list(itertools.product([False, True], repeat=9)))
    for _ in range(50):
        parent = np.array([0, *[rng.integers(node) for node in range(1, 9)]])
        log_odds = rng.normal(size=9)
        valid_labelings = labelings[(labelings <= labelings[:, parent]).all(axis=1)]
        assert (
            decode(parent, log_odds)
            == valid_labelings[(valid_labelings @ log_odds).argmax()]
        ).all()


def test_empty_input_returns_no_rows(spark):
    pages_df = make_df(spark, queries.TABLES["pages"], [])
    assert (
        extract_main_text(
            pages_df, fit_extractor(pages_df, generated_pages=20, trees=2)
        ).collect()
        == []
    )
