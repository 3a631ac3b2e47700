"""Tests for main-text extraction on hand-written pages, unseen layouts and sample pages. All pages are synthetic."""

import re
from collections import Counter
from html import unescape
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallystar.llm.decision_tree import classify, fit_tree
from tallystar.llm.html_blocks import extract_text_blocks
from tallystar.llm.html_extraction import ContentExtractor
from tallystar.llm.html_features import FEATURES, compute_block_features
from tallystar.llm.html_layouts import generate_labelled_pages
from tallystar.llm.queries.pages import extract_articles
from tests.compare import rows
from tests.llm.corpus import make_edge_case_rows, generate_prose, table

ONE, TWO, ASIDE = (
    generate_prose(seed, num_words) + "."
    for seed, num_words in ((1, 70), (2, 45), (3, 25))
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">Latest news</a></ul>'
TITLE = "<h1>A title</h1>"
START = f"<p>{ONE}<p>Yes."
REST = f"<h2>More</h2><p>{TWO}</p>"
BODY = TITLE + START + REST
ARTICLE = f"A title\n{ONE}\nYes.\nMore\n{TWO}"
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}<footer>Filed under news</footer></article>"
    f'<section id="comments"><article><p>{ASIDE * 9}</p></article></section></main><aside><p>{ASIDE}</aside>',
    f'<body class="has-sidebar"><div id="topNav">{MENU}</div><div class="cookie-banner">{ASIDE}</div>'
    f'<div class="entry-content">{BODY}<p class="ad">{ASIDE}</p></div><div class="site-footer"><p>{ASIDE}</div>',
    f"<div>{MENU}</div><div>We use cookies.</div><div>{BODY}</div><div>Copyright 2024 Some Site</div>",
    f"<table><tr><td>{MENU}<td>{BODY}</tr><tr><td>Copyright 2024 <a href=/>Some Site</a></table>",
    f"{MENU}{BODY}<div><a href=/1>Imprint</a> | <a href=/2>Privacy</a></div><div>Copyright 2024</div>",
    f"<form><nav>{MENU}</nav><main>{BODY}<form><p>{ASIDE}<button>Send</button></form></main></form>",
    f'<div class="content-sidebar-wrap"><div class="post">{BODY}</div><div class="sidebar"><p>{ASIDE}</div></div>',
    f"<article>{BODY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}{MENU}</article><p>{ASIDE}",
    f"<article>{BODY.replace('A title', '<a href=/>A title</a>')}<span class=sponsored>{ASIDE}</span></article>",
    f"<div class=a>{MENU}</div><div class=b><div>{BODY}</div><div><h3>Replies</h3><div><p>{ASIDE}</div></div></div>",
    f"<main><article>{BODY}</article><section><h2>2 Comments</h2>{f'<article><p>{ASIDE}</article>' * 2}</section>",
    f"<article>{BODY}<section>{f'<article><p>{ASIDE}</article>' * 3}</section></article>",
    f"<article>{BODY}</article><div>{f'<article><h3><a href=/>Read this</a></h3><p>{ASIDE}</article>' * 3}</div>",
    f"<div>{MENU}</div><div>{TITLE}<div>{START}</div><div>{REST}</div></div><div>Copyright 2024</div>",
    f"<div>{MENU}</div><div><div>{TITLE}</div><div>{START}{REST}</div></div><div>Copyright 2024</div>",
    f"<div>{BODY}</div><div><h3>Kommentare (9)</h3>{f'<p>{ASIDE}' * 9}</div>",
    f"<div id=content><div>{MENU}</div><div>{BODY}</div><div><h3>About</h3><p>{ASIDE}{MENU}</div></div>",
    f'<div class="layout sidebar-right"><div>{BODY}</div><div class=sidebar><h1>About</h1><p>{ASIDE}</div></div>',
    f"<form><div>{MENU}</div><div>{BODY}</div><div>Copyright 2024</div></form>",
    f'<article class="post comments-open">{BODY}</article><div><p>{ASIDE * 30}</div>',
    f"<nav>{MENU}</nav><main><div><header>{TITLE}</header><div class=entry-content>{START}{REST}</div></div></main>",
    f"<div><h1>Site</h1></div><div>{MENU}</div><main><section>{TITLE}{START}</section><section>{REST}</section>",
]


@pytest.fixture(scope="module")
def extractor():
    return ContentExtractor.for_common_layouts()


def extract_texts(spark, extractor, pages):
    text_by_id = dict(
        table(spark, enumerate(pages))
        .select("doc_id", extractor.main_text("text"))
        .collect()
    )
    return [text_by_id[doc_id] for doc_id in range(len(pages))]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;lt; &#233;&nbsp;\n <b>b</b>c<p>d", ["a &lt; é bc", "d"]),
        (
            '<script>x = "</p><p>no"</script><!-- <p>no --><style>p{}</STYLE >yes',
            ["yes"],
        ),
        ('<p title="a > b">1 < 2<br>3<br> <br/>4</div></p>', ["1 < 2 3", "4"]),
        (
            '<p hidden>no<p style="display: none">no</p><svg><text>no</text></svg><svg/>yes<script>cut off',
            ["yes"],
        ),
        (f"a&#{'9' * 5_000};&#xD800;", ["a\ufffd\ufffd"]),
        ("<title>no</title><table><tr><td>a<td>b</table><p unfinished", ["a", "b"]),
    ],
    ids=lambda case: case[:20] if isinstance(case, str) else None,
)
def test_extracts_text_blocks(html, blocks):
    assert [block.text for block in extract_text_blocks(html)] == blocks


def test_block_features_include_adjacent_blocks():
    blocks = extract_text_blocks(
        '<p><a href="/">ab</a> cd<p>one two three<p><a href="/">link</a>'
    )
    middle_features = dict(
        zip(FEATURES, compute_block_features(blocks)[1], strict=True)
    )
    assert [middle_features[name] for name in FEATURES[:6]] == [3, 0, 2, 0.5, 1, 1]


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(10, size=(600, 3)).astype(float)
    labels = (features[:, 0] > 3) & (features[:, 2] < 6)
    assert (
        classify(fit_tree(features[:400], labels[:400], 2, 1), features[400:])
        == labels[400:]
    ).all()


def test_extracts_article_from_every_layout(spark, extractor):
    assert extract_texts(spark, extractor, LAYOUTS) == [ARTICLE] * len(LAYOUTS)


def test_boilerplate_only_page_yields_empty_text(spark, extractor):
    page = f"<header><h1>Site</h1></header><nav>{MENU}</nav><div class=cookie>{ASIDE}</div><footer>{ASIDE}</footer>"
    assert extract_texts(spark, extractor, [page]) == [""]


def test_block_features_are_finite_for_malformed_html():
    rng = Random(0)
    tags = "html body main article section header nav form div p h1 h2 a ul li table tr td".split()
    fragments = [
        *map("<{}>".format, tags),
        *map("</{}>".format, tags),
        "<a href=/>",
        "<p class=ad>",
        "<div id=post>",
    ]
    for _ in range(2_000):
        blocks = extract_text_blocks(
            "".join(
                rng.choices(
                    fragments + ["Comments", "some words. "] * 9, k=rng.randrange(60)
                )
            )
        )
        features = compute_block_features(blocks)
        assert len(features) == len(blocks) and np.isfinite(features).all()


def test_extractor_generalizes_to_unseen_layouts(spark, extractor):
    pages, expected_texts = zip(*generate_labelled_pages(200, seed=1))
    actual, expected = (
        {
            (page_idx, line)
            for page_idx, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (extract_texts(spark, extractor, pages), expected_texts)
    )
    assert len(actual & expected) / len(actual | expected) > 0.95


def test_training_on_custom_labels_changes_extracted_text(spark):
    labelled_df = spark.createDataFrame(
        [(page, "A title") for page in LAYOUTS * 3] + [(None, None)], ["html", "text"]
    )
    assert (
        extract_texts(spark, ContentExtractor.train(labelled_df), LAYOUTS[1:3])
        == ["A title"] * 2
    )
    assert extract_texts(
        spark, ContentExtractor.train(labelled_df.limit(0)), LAYOUTS[:1]
    ) == [""]


def test_handles_edge_case_pages(spark, extractor):
    documents = [
        (doc_id, text and f"<article><p>{text}")
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, " ".join((text or "").split()))
        for doc_id, text in make_edge_case_rows()
    ]
    nested_html = "<article>" + "<div><b>" * 20_000 + "<p>deep" + "</i>" * 20_000
    documents += [(8, nested_html), (9, "<a " * 100_000), (10, "<!--" * 100_000)]
    actual = rows(
        table(spark, documents, clashing=True), "doc_id", extractor.main_text("text")
    )
    assert actual == Counter([*expected, (8, "deep"), (9, ""), (10, "")])
    assert extract_texts(spark, extractor, []) == []


def test_extracts_articles_from_sample_pages(spark, samples):
    def build_expected_row(page_id, url, html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        return page_id, url, text, len(text)

    pages = pq.read_table(samples / "sf0.1/pages.parquet").to_pylist()
    assert rows(extract_articles(spark, str(samples / "sf0.1"))) == Counter(
        build_expected_row(**page) for page in pages
    )
