"""Test the min-cut solver against brute force, and main text extraction on synthetic pages."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest

from salesmart.llm.html_blocks import parse_text_blocks
from salesmart.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
)
from salesmart.llm.min_cut import solve_min_cut
from tests.comparing import collect_tuples
from tests.llm.corpus import make_dataframe, random_sentence

PAGE_SCHEMA = "page_id long, url string, html string"
LINKS = "".join(f'<li><a href="/{n}">{random_sentence(n, 2)}</a>' for n in range(5))
BOILERPLATE_TEXT = f"{random_sentence(50, 40)}."
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{{}}
        <footer>Filed under news</footer></article><section id="comments"><article><p>{BOILERPLATE_TEXT}</article></section>
        </main><aside><p>{BOILERPLATE_TEXT}</aside><form><label>Mail</label><input><button>Join</button></form>""",
    "named": f"""<body class="nav-open"><div class="cookieNotice">{BOILERPLATE_TEXT}</div><div class="page has-sidebar">
        <div class="post-content">{{}}<div class="ad-slot">{BOILERPLATE_TEXT}</div></div><div id=sidebar><p>{BOILERPLATE_TEXT}</div>""",
    "wrapped in a form": f'<form id="page"><div class="menu">{BOILERPLATE_TEXT}</div><div>{{}}</div></form>',
    "bare": f"<div><ul>{LINKS}</ul></div><div>{{}}</div><div><b>More</b><ul>{LINKS}</ul></div><div>&copy; 2020</div>",
    "announced comments": f"<main><div>{{}}</div><div><h2>3 Comments</h2>{f'<div><p>{BOILERPLATE_TEXT}</div>' * 9}</div></main>",
    "teaser": f'<div id="content"><div class="entry">{{}}</div><div><p>{BOILERPLATE_TEXT}<ul>{LINKS}</ul></div></div>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{{}}<tr><td>All rights reserved.</table>",
}


def make_article(seed):
    title, intro, heading, body = (
        random_sentence(seed + offset, n_words)
        for offset, n_words in enumerate([4, 45, 3, 70])
    )
    blocks = [title, f"{intro}.", "Yes", "An item", "12", heading, f"{body}."]
    markup = "<h1>{}</h1><p>{}<p>{}<ul><li>{}</ul><table><tr><td>{}</table><section><h2>{}</h2><p>{}</section>"
    return markup.format(*blocks), "\n\n".join(blocks)


def test_min_cut_cost_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        node_scores = [rng.randint(-9, 9) for _ in range(rng.randint(0, 8))]
        pairs = combinations(range(len(node_scores)), 2)
        edges = [(*pair, rng.randint(0, 6)) for pair in pairs if rng.random() < 0.4]

        def compute_cost(labels, node_scores=node_scores, edges=edges):
            cut_capacity = sum(
                capacity for u, v, capacity in edges if labels[u] != labels[v]
            )
            return cut_capacity - sum(
                score for score, label in zip(node_scores, labels, strict=True) if label
            ), sum(labels)

        assert compute_cost(solve_min_cut(node_scores, edges)) == min(
            map(compute_cost, product([False, True], repeat=len(node_scores)))
        )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>bo</b>ld\n\t word<br>next<p>&lt;b&gt; &amp;amp; &#233;&nbsp;",
            ["a bold word next", "<b> &amp; é"],
        ),
        (
            '<TITLE>t</TITLE><script>if (a<b) x="</p>"</script><style>p{}</style><!-- <p>c -->seen',
            ["seen"],
        ),
        (
            "<div title='a>b'>1 < 2<div>inner</div>after</span></div></div>end",
            ["1 < 2", "inner", "after", "end"],
        ),
        (
            '<p hidden>no<p style="display: none">no</p><svg><text>no</text></svg><svg/>yes',
            ["yes"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("cut off <a href='x", ["cut off"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
    ],
    ids=[
        "white space",
        "scripts",
        "broken nesting",
        "hidden",
        "overlong reference",
        "cut off",
        "deep",
    ],
)
def test_parses_text_blocks_from_edge_case_html(html, texts):
    assert [block.text for block in parse_text_blocks(html)] == texts


def test_classifier_fitted_on_one_layout_generalises_to_others(spark):
    training_rows = [
        (n, None, LAYOUTS["semantic"].format(make_article(n)[0]))
        for n in range(100, 130)
    ]
    fitted_weights = fit_block_classifier(
        make_dataframe(spark, training_rows, PAGE_SCHEMA), max_pages=20
    )
    assert fitted_weights != PRIOR_WEIGHTS
    pages = [
        (n, name, layout.format(make_article(n)[0]))
        for n, (name, layout) in enumerate(LAYOUTS.items())
    ]
    for weights in (fitted_weights, PRIOR_WEIGHTS):
        result_df = extract_main_text(
            make_dataframe(spark, pages, PAGE_SCHEMA), weights
        )
        assert collect_tuples(result_df) == [
            (n, name, make_article(n)[1]) for n, name, _ in pages
        ]


def test_neighbouring_blocks_correct_misclassified_block(spark):
    length_weights = dict.fromkeys(PRIOR_WEIGHTS, 0.0) | {
        "constant": -2.0,
        "log_words": 1.0,
        "link_share": -5.0,
    }
    long_text = random_sentence(1, 80)
    teaser = random_sentence(2, 12)
    link = '<p><a href="/">home</a>'
    html = f"<div><p>{long_text}<p>Short<p>{long_text}</div><div>{link}<p>{teaser}{link}</div>"
    result_df = extract_main_text(
        make_dataframe(spark, [(1, None, html)], PAGE_SCHEMA), length_weights
    )
    assert collect_tuples(result_df, "text") == [
        (f"{long_text}\n\nShort\n\n{long_text}",)
    ]


def test_handles_edge_cases_long_page_and_empty_input(spark):
    lines = [f"{random_sentence(n % 50, 8)}." for n in range(20_000)]
    long_page = "<article>" + "<div class=ad>Buy</div>".join(
        f"<p>{line}" for line in lines
    )
    rows = [
        (1, "u", None),
        (1, "u", None),
        (2, None, ""),
        (3, "v", long_page),
        (None, "w", f"<nav>{LINKS}"),
    ]
    pages_df = make_dataframe(spark, rows, PAGE_SCHEMA, clashing="text features")
    expected_texts = ["", "", "", "\n\n".join(lines), ""]
    result_df = extract_main_text(
        pages_df, fit_block_classifier(pages_df, max_blocks=500)
    )
    assert collect_tuples(result_df) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)
    ]
    empty_df = make_dataframe(spark, [], PAGE_SCHEMA)
    assert extract_main_text(empty_df, fit_block_classifier(empty_df)).isEmpty()
