"""Test main-text extraction on synthetic pages with various layouts and on the sample pages."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallwatch.llm.frames import read_table
from stallwatch.llm.html_extraction import (
    find_max_subarray,
    fit_weights,
    label_by_markup,
    extract_main_text,
    page_texts,
)
from tests.llm.support import generate_text, table

FIRST = generate_text(1, 30)
SECOND = generate_text(2, 25)
CHATTER = generate_text(3, 120)
LINK_LIST_HTML = "<ul>" + "<li><a href='/a>b'>More news</a>" * 6 + "</ul>"
ARTICLE_HTML = f"<h1>Fish &amp; chips</h1><p>{FIRST}<p>A <a href=x>li<b>nk</b></a>\n\t 1 < 2&#33;</p>"
EXPECTED_TEXT = f"Fish & chips\n{FIRST}\nA link 1 < 2!\n{SECOND}"
LAYOUTS = {
    "semantic": f"""<head><title>Site</title><script>x = "</p><p>code"</script></head>
        <header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}<aside>{CHATTER}</aside>
        <!-- <p>old</p> --><style>p {{}}</style><p>{SECOND}</p><footer>Filed under</footer>
        </article><section id="comments"><article><p>{CHATTER}</p></article></section>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieNotice">{CHATTER}</div>
        <div class="post-content">{ARTICLE_HTML}<div class="ad-slot"><p>Buy {LINK_LIST_HTML}</div><p>{SECOND}
        <form><label>Your name<input></label><button>Send</button></form></div>
        <div class="comment"><p>{CHATTER}</div><div>All rights reserved</div>""",
    "unnamed": f"""<div><div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}<p>{SECOND}</p></div><div>{LINK_LIST_HTML}</div>
        <div>All rights reserved</div></div>""",
    "tables": f"<TABLE><TR><TD>{LINK_LIST_HTML}<TD>{ARTICLE_HTML}{SECOND}<BR><TD>{LINK_LIST_HTML}<TR><TD>Imprint</TABLE>",
    "misnamed": f"<div class='page nav-open'>{LINK_LIST_HTML}<article>{ARTICLE_HTML}<p>{SECOND}</article>{LINK_LIST_HTML}",
    "wrapped": f"""<form><nav>{LINK_LIST_HTML}<main><p hidden>{CHATTER}</p>{ARTICLE_HTML}<p>{SECOND}<script>cut""",
}


def extract_texts(spark, weights, pages):
    pages_df = table(spark, enumerate(pages), "page_id long, html string")
    rows = pages_df.select("page_id", extract_main_text("html", weights)).collect()
    return [text for _, text in sorted(rows)]


def create_labelled_df(spark, rows):
    return table(spark, rows, "html string, main_text string")


@pytest.fixture(scope="module", params=["learned", "prior"])
def weights(request, spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages")
    return fit_weights(
        label_by_markup(pages if request.param == "learned" else pages.limit(0))
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -5, 1, 1]) == slice(0, 1)


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight > 0) == kind.endswith("word") for (_, kind), weight in weights.items()
    )


def test_extracts_same_article_from_every_layout(spark, weights):
    texts_by_layout = dict(
        zip(LAYOUTS, extract_texts(spark, weights, LAYOUTS.values()))
    )
    assert texts_by_layout == dict.fromkeys(LAYOUTS, EXPECTED_TEXT)


def test_handles_edge_case_pages(spark, weights):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINK_LIST_HTML}</nav>": "",
        "just  words": "just words",
        "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
        "<p>one two</p>" * 20_000: "\n".join(["one two"] * 20_000),
        "&#" + "9" * 5000 + "; <b": "�",
    }
    assert extract_texts(spark, weights, [*cases, *cases]) == [*cases.values()] * 2


def test_training_labels_change_extracted_text(spark):
    steps = [f"step {n}" for n in range(8)]
    page = f"<p>{FIRST}</p><ol><li>{'</li><li>'.join(steps)}</li></ol>"
    label = "\n".join([FIRST, *steps])
    incomplete_df = create_labelled_df(spark, [(page, None), (None, "x")])
    assert extract_texts(spark, fit_weights(incomplete_df), [page]) == [FIRST]
    assert extract_texts(
        spark, fit_weights(create_labelled_df(spark, [(page, label)] * 30)), [page]
    ) == [label]


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").select("page_id", "html")
    rows = page_texts(spark, sample_dir).join(pages, "page_id", "full").collect()
    for row in rows:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.S)[1]
        )
        expected = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        assert (row.text, row.n_chars) == (expected, len(expected))
