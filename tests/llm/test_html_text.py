"""Tests for main-text extraction from synthetic HTML pages with various layouts."""

from __future__ import annotations

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from lendcurve.llm import queries
from lendcurve.llm.html_text import extract_main_text, smooth, upper_cluster_mask
from lendcurve.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import generate_prose

BLOCKS = [
    " ".join(generate_prose(Random(n), num_words).split())
    for n, num_words in enumerate([70, 2, 90, 50, 1])
]
ARTICLE = " ".join(["Title", *BLOCKS])
UNRELATED_TEXT = " ".join(generate_prose(Random(9), 45).split())

PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
LINKS = "<ul>" + "<li><a href='/x'>Another story worth reading</a></li>" * 8 + "</ul>"
COMMENT = f"<div class='c9'><b>Reader</b> <i>today</i><p>{UNRELATED_TEXT}</p><a href='#'>Reply</a></div>"
LEAD = f"<p>{BLOCKS[0]}</p>"
REST = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ADVERT = "<div><a href='/'>Handsets at half price</a> only until Friday evening</div>"

LAYOUTS = {
    "landmarks": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>"
        f"<p class='byline'>By Someone</p></header>{PARAGRAPHS}<aside>{UNRELATED_TEXT}</aside>"
        f"<footer>Tags</footer></article><section id='comments'><article><p>{UNRELATED_TEXT * 9}</p>"
        f"</article></section></main><form><p>{UNRELATED_TEXT}</p><button>Go</button></form>"
    ),
    "class names": (
        f"<body class='has-sidebar'><div class='cookieNotice'>{UNRELATED_TEXT}</div>"
        f"<div class='with-sidebar'><div class='post'><h1>Title</h1><div class='ad-slot'>Buy</div>"
        f"{PARAGRAPHS}</div><div id='sidebar'><p>{UNRELATED_TEXT}</p></div></div>"
    ),
    "no hints": (
        f"<div class='c1'>{LINKS}</div><div class='c2'>We use cookies.</div><div class='c3'>"
        f"<h1>Title</h1><div class='c4'>{PARAGRAPHS}{LINKS}</div></div>"
        f"<div class='c5'><h3>3 replies</h3>{COMMENT * 3}</div><div class='c6'>(c) Site</div>"
    ),
    "unnamed furniture inside the article's box": (
        f"<div>{LINKS}</div><div><h1>Title</h1><div>2 May</div>"
        + PARAGRAPHS.replace(
            "</p>", "</p><div class='x'>Buy <a href='/'>it</a></div>", 1
        )
        + f"<div><h3>3 replies</h3>{COMMENT * 3}</div></div>"
    ),
    "a longer box beside the article": (
        f"<div><h1>Title</h1>{PARAGRAPHS}</div><div>{LINKS}{f'<p>{UNRELATED_TEXT}</p>' * 7}</div>"
    ),
    "a body in several boxes": (
        f"<article><h1>Title</h1><div><p>{BLOCKS[0]}</div><div><h2>{BLOCKS[1]}</h2><p>{BLOCKS[2]}"
        f"</div><div><p>{BLOCKS[3]}<table><tr><td>{BLOCKS[4]}</table></div></article>"
    ),
    "a box per paragraph": (
        f"<div>{LINKS}</div><div><h1>Title</h1>"
        + "".join(f"<div class='t'>{block}</div>" for block in BLOCKS)
        + "</div><div>Imprint</div>"
    ),
    "sections": (
        f"<div>{LINKS}</div><div><h1>Title</h1><section><p>{BLOCKS[0]}<p>{BLOCKS[1]}</section>"
        f"<section><p>{BLOCKS[2]}<ul><li>{BLOCKS[3]}<li>{BLOCKS[4]}</ul></section></div>"
    ),
    "table": (
        f"<table><tr><td>Site<tr><td>{LINKS}<td><b>Title</b><br>{'<br><br>'.join(BLOCKS)}"
        "<td>Buy now<tr><td>Imprint</table>"
    ),
    "form around the page": f"<form>{LINKS}<div><h1>Title</h1>{PARAGRAPHS}</div></form>",
    "flat": f"<title>Site</title>{LINKS}<h1>Title</h1>{PARAGRAPHS}{LINKS}",
    "names run together": (
        f"<div><h1>Title</h1><div class='cookiebar'><p>{UNRELATED_TEXT}</p></div>"
        f"<div class='commentary'>{PARAGRAPHS}</div><ol class='commentlist'><li>{UNRELATED_TEXT}</ol></div>"
    ),
    "the top heading names the site": (
        f"<div><h1>Site</h1>{LINKS}<div>{UNRELATED_TEXT}</div><h2>Title</h2><div>{PARAGRAPHS}</div></div>"
    ),
    "the title stands in the page's own box": (
        f"<div>{LINKS}<h1>Title</h1>{LEAD}<div>{REST}</div><div><p>{UNRELATED_TEXT}</p></div></div>"
    ),
    "a paragraph and a headed list of links": (
        f"<article><h1>Title</h1>{PARAGRAPHS}<p>{' | '.join(['<a href=/>Next</a>'] * 3)}</p>"
        f"<h3>Read on</h3>{LINKS}</article>"
    ),
    "most text in a table cell": (
        f"{LINKS}<div><h1>Title</h1><table><tr><td>{BLOCKS[0]}<td>{BLOCKS[1]} {BLOCKS[2]}</table>"
        f"<p>{BLOCKS[3]}<p>{BLOCKS[4]}</div>"
    ),
    "a list with bold heads": (
        f"<div><h1>Title</h1>{LEAD}<ol><li><b>{BLOCKS[1]}</b><p>{BLOCKS[2]}</p>"
        f"<li><p>{BLOCKS[3]}</p><b>{BLOCKS[4]}</b></ol></div>"
    ),
}

# Article bodies and comment threads with no class or ID hints, tested in every combination.
BODIES = [
    f"{LEAD}{ADVERT}{REST}",
    f"{LEAD}<div>{REST}</div>",
    f"{LEAD}<div>{ADVERT}{REST}</div>",
    f"<div>{LEAD}</div>{ADVERT}<div>{REST}</div>",
    f"{LEAD}<section>{REST.replace('</p>', '</p></section><section>', 2)}</section>",
]
THREADS = [
    "",
    f"<div><h3>1 reply</h3>{COMMENT}</div>",
    COMMENT * 12,
    "<section><ol>"
    + f"<li><cite>Ann</cite> <time>May</time><p>{UNRELATED_TEXT}" * 3
    + "</ol></section>",
    "<div>"
    + f"<div><p><a href='/u'>Ann</a> wrote:</p><p>{UNRELATED_TEXT}</p></div>" * 9
    + "</div>",
    "<h3>Replies</h3>"
    + f"<article><div>Ann</div><div><p>{UNRELATED_TEXT}</p></div></article>" * 2,
]

SNIPPETS = {
    None: "",
    "": "",
    "plain  text": "plain text",
    f"<nav>{UNRELATED_TEXT}</nav><article></article>": "",
    "<p>a&amp;b &lt;i&gt;&#233;&#x1F600;\n\t<b>c</b>d<br>e</p>": "a&b <i>é😀 cd e",
    "<p>a<script>x='</p>'</script><style>p{}</style><!-- c --><span hidden>h</span>b": "ab",
    "<p><b>open<p>tags</i></div> and <![x[ junk ]]>more": "open tags and more",
    f"&#{'0' * 5000}65;&#{'9' * 5000}; 1 < 2 &amp": "A\ufffd 1 < 2 &",
    "cut off " + "<a " * 50_000: "cut off",
    "<div>" * 20_000 + "deep": "deep",
    "<p>" + "long " * 10**6: " ".join(["long"] * 10**6),
}


def extract_texts(spark, pages) -> list[str]:
    df = spark.createDataFrame(
        [(None, page) for page in pages], "text string, html string"
    )
    return [
        row.text
        for row in extract_main_text(corpus.with_conflicting_columns(df)).collect()
    ]


def test_extracts_full_article_without_boilerplate_from_every_layout(spark):
    text_by_layout = dict(zip(LAYOUTS, extract_texts(spark, LAYOUTS.values())))
    assert {
        name: text for name, text in text_by_layout.items() if text != ARTICLE
    } == {}


def test_preserves_split_body_and_drops_unlabeled_comments(spark):
    sidebar = f"<div><h3>About</h3><p>{UNRELATED_TEXT}</p></div>"
    pages = [
        f"<div>{LINKS}<{tag}><h1>Title</h1>{body}{inner_thread}</{tag}>{trailing_thread}{sidebar}</div>"
        for tag, body, thread in product(["div", "article"], BODIES, THREADS)
        for inner_thread, trailing_thread in [(thread, ""), ("", thread)]
    ]
    assert [
        n for n, text in enumerate(extract_texts(spark, pages)) if text != ARTICLE
    ] == []


def test_preserves_body_across_sibling_containers_for_any_title_position(spark):
    first, second = (
        "".join(f"<p>{b}</p>" for b in part) for part in (BLOCKS[:2], BLOCKS[2:])
    )
    containers = f"<div>{first}</div><div>{second}</div>"
    body = " ".join(BLOCKS)
    header = "<header><h1>Title</h1></header>"
    sidebar = f"<div>{LINKS}<p>{UNRELATED_TEXT}</p></div>"
    expected_by_page = {
        containers: body,
        f"{header}{containers}{sidebar}": body,
        f"<div><div class='entry-header'><h1>Title</h1></div>{containers}</div>": body,
        f"{header}<div><div>{first}</div></div>{ADVERT}<div><div>{second}</div></div>": body,
        f"{header}<div>{LEAD}<div>{REST}</div></div>": body,
        f"{LINKS}<div><h1>Title</h1>{first}</div><div>{second}</div>{sidebar}": ARTICLE,
    }
    assert extract_texts(spark, expected_by_page) == list(expected_by_page.values())


def test_prefers_dense_text_over_adjacent_titled_teaser(spark):
    teasers = [
        f"<article><h1>Next</h1><p>{text}</p></article>"
        for text in (UNRELATED_TEXT, UNRELATED_TEXT * 2)
    ]
    articles = [
        f"<div><h1>Title</h1>{PARAGRAPHS}</div>",
        f"<div><h1>Title</h1><div>{PARAGRAPHS}</div></div>",
    ]
    pairs = [
        *product([*teasers, f"<main>{teasers[0]}</main>"], articles),
        (
            "<article><h1>Next</h1><p>Read on.</p></article>",
            articles[1].replace("h1", "h2"),
        ),
    ]
    pages = [
        LINKS + page
        for teaser, article in pairs
        for page in (teaser + article, article + teaser)
    ]
    assert extract_texts(spark, pages) == [ARTICLE] * len(pages)


def test_random_markup_yields_only_source_words_in_order(spark):
    rng = Random(21)
    tags = "div div p h1 h2 h3 article section li td main form a b body aside".split()

    def generate_fragment(index: int) -> str:
        tag = rng.choice(tags)
        attrs = rng.choice(["", "", " href=x", " class=ad"])
        words = f" {index} " * rng.choice([1, 40])
        return rng.choice([f"<{tag}{attrs}>", f"</{tag}>", words])

    pages = [
        "".join(map(generate_fragment, range(rng.randint(1, 80)))) for _ in range(3000)
    ]
    for text in extract_texts(spark, pages):
        assert text.split() == sorted(text.split(), key=int)


def test_handles_edge_case_and_duplicate_pages(spark):
    assert extract_texts(spark, [*SNIPPETS, *SNIPPETS]) == [*SNIPPETS.values()] * 2


def test_extracts_article_element_text_from_sample_pages(spark, medium_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table(spark, medium_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert sorted(queries.page_texts(spark, medium_dir).collect()) == sorted(expected)


def test_smoothing_assigns_short_line_between_long_lines_to_upper_cluster():
    ratios = np.array([1.0, 1, 1, 1, 1, 90, 80, 2, 85, 95, 1, 1, 1, 1, 1])
    assert np.flatnonzero(upper_cluster_mask(ratios)).tolist() == [5, 6, 8, 9]
    assert np.flatnonzero(upper_cluster_mask(smooth(ratios, 1.0))).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]
    assert smooth(np.full(3, 7.0), 2.0) == pytest.approx([7, 7, 7])


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []
