"""Tests for main text extraction from HTML. All inline pages are synthetic."""

import html
import logging
import re
import time
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import read_records, rows
from vulnscope.llm.chain_crf import LinearChainCRF, LabelledSequences
from vulnscope.llm.html_extraction import (
    extract_main_text,
    evaluate_extractor,
    fit_extractor,
    load_extractor,
    save_extractor,
    build_weakly_labelled_pages,
)
from vulnscope.llm.page_blocks import Page
from vulnscope.llm.page_labels import (
    generate_synthetic_layouts,
    label_by_markup,
    label_by_text,
)

ARTICLE_BLOCKS = [
    "Harbour bridge reopens",
    "The old harbour bridge opened again on Monday, after two years of work on its rusted cables.",
    "Engineers replaced 400 hangers & painted the towers, which cost far less than a new crossing.",
    "Not everyone is pleased.",
    "Ferry owners, who did well while it was shut, expect to lose most of their riders by summer.",
]
HEADLINE = ARTICLE_BLOCKS[0]
BODY = "".join(f"<p>{html.escape(line)}</p>" for line in ARTICLE_BLOCKS[1:])
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "World", "Sport")
)
COMMENT_TEXT = "I drove over it this morning and I must say the view is just as good as it ever was."

# Layouts that appear in neither the sample pages nor the synthetic training pages.
UNSEEN_LAYOUTS = [
    f"""<header><h1><a href="/">The Daily Tide</a></h1><nav><ul>{NAV_LINKS}</ul></nav></header>
    <div id="cookieConsent"><p>We use cookies to make this site better.</p><button>OK</button></div>
    <main><article><header><h1>{HEADLINE}</h1></header>{BODY}
    <aside><p>Read our guide to the bridges of the north.</p></aside></article>
    <section id="comments"><h2>2 comments</h2><article class="comment"><p>{COMMENT_TEXT}</p></article>
    <form><label>Your name</label><input></form></section></main><footer>All rights</footer>""",
    f"""<div id="top"><ul class="menu">{NAV_LINKS}</ul></div><div class="col2 has-sidebar">
    <div class="entry"><h1>{HEADLINE}</h1><div class="ad-slot">Buy a boat today.</div>{BODY}</div>
    <div class="sidebar"><h3>About</h3><p>{COMMENT_TEXT}</p></div></div>
    <div class="comment-list"><div><p>{COMMENT_TEXT}</p></div></div><div id="footer">Imprint</div>""",
    f"""<form id="page"><table><tr><td><ul>{NAV_LINKS}</ul><td><h1>{HEADLINE}</h1>{BODY}
    <tr><td colspan=2><a href="/a">Contact</a> | <a href="/b">Privacy</a></table></form>""",
    f"""<div class="x1"><ul>{NAV_LINKS}</ul></div><div class="x2"><h1>{HEADLINE}</h1>{BODY}</div>
    <div class="x3"><ul>{NAV_LINKS}</ul></div><div class="x4">&copy; 2025 The Daily Tide</div>""",
]

# Boilerplate that sites embed within an article, covering the different ways it is marked up.
BOILERPLATE_SNIPPETS = [
    f'<span class="advertisement">{COMMENT_TEXT}</span>',
    f'<p><em class="sponsored">{COMMENT_TEXT} <b>Really.</b></em></p>',
    f'<ins class="adsbygoogle">{COMMENT_TEXT}</ins>',
    f"<amp-ad><p>{COMMENT_TEXT}</p></amp-ad>",
    f"<cookie-notice><p>{COMMENT_TEXT}</p></cookie-notice>",
    f"<reader-comments><h2>Replies</h2><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></reader-comments>",
    f'<div itemprop="comment"><p>{COMMENT_TEXT}</p></div>',
    f'<div class="werbung">{COMMENT_TEXT}</div>',
    f'<section id="commentaires"><p>{COMMENT_TEXT}</p></section>',
    f'<p class="publicidad">{COMMENT_TEXT}</p>',
    f'<p class="disclaimer">{COMMENT_TEXT}</p>',
    f'<div class="promo">{COMMENT_TEXT}</div>',
    f'<div role="alertdialog"><p>{COMMENT_TEXT}</p></div>',
    f"<form><p>{COMMENT_TEXT}</p><label>Your address</label><input></form>",
]
PAGES_WITH_BOILERPLATE = [
    f"<nav><ul>{NAV_LINKS}</ul></nav><article><h1>{HEADLINE}</h1>{BODY}{snippet}{BODY}</article>"
    for snippet in BOILERPLATE_SNIPPETS
]

# Article content whose markup resembles boilerplate, mapped to its expected text.
BOILERPLATE_LOOKALIKES = {
    '<h2 id="social-costs">Social costs</h2>': "Social costs",
    '<h2><span id="Search_and_rescue">Search and rescue</span></h2>': "Search and rescue",
    '<h2 class="section-header">What comes next</h2>': "What comes next",
    f'<div class="text no-ads"><p>{COMMENT_TEXT}</p></div>': COMMENT_TEXT,
    '<pre><code><span class="comment"># tons per cable</span></code></pre>': "# tons per cable",
    f'<p><span class="share">Yes.</span> {COMMENT_TEXT}</p>': f"Yes. {COMMENT_TEXT}",
    f'<p>{COMMENT_TEXT} <span class="share">Yes.</span></p>': f"{COMMENT_TEXT} Yes.",
}

# Pages where a boilerplate section has a heading ranked at least as high as the article's.
ARTICLE = f"<article><h1>{HEADLINE}</h1>{BODY}</article>"
POST = f'<div class="post"><h2>{HEADLINE}</h2>{BODY}</div>'
COMPETING_HEADING = f"<h1>The Daily Tide</h1><p>{COMMENT_TEXT}</p>"
COMPETING_HEADING_PAGES = [
    f'{ARTICLE}<section id="comments">{COMPETING_HEADING}{f"<p>{COMMENT_TEXT}</p>" * 9}</section>',
    f"<nav><ul>{NAV_LINKS}</ul></nav>{POST}<footer>{COMPETING_HEADING}</footer>",
    f"<header>{COMPETING_HEADING}</header>{ARTICLE.replace('h1>', 'h2>')}",
    f'<div id="header">{COMPETING_HEADING}</div>{POST}',
    f"<aside><h2>About me</h2><p>{COMMENT_TEXT}</p></aside>{POST}",
    f'{ARTICLE}<div class="related"><article>{COMPETING_HEADING}</article></div>',
    f'<div class="layout-sidebar">{ARTICLE}<div class="widget">{COMPETING_HEADING}</div></div>',
]


def parse_block_texts(markup):
    return [block.text for block in Page(markup).blocks]


def pages(spark, markups):
    return spark.createDataFrame(
        list(enumerate(markups)), "page_id bigint, html string"
    )


def extract_texts(spark, model, markups):
    result_df = extract_main_text(pages(spark, markups), model)
    return [text for _, text in rows(result_df, "page_id", "text")]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(
        build_weakly_labelled_pages(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("a<p> b\n\t<B>c</b>d<br>e<p>f</P>g<hr>h", ["a", "b cd e", "f", "g", "h"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#x41;&#0066;&nbsp;&copy &zilch;",
            ["<p> &amp; AB © &zilch;"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style>a<!-- <p>c -->b',
            ["ab"],
        ),
        ("<a title='1 > 0' href=x>1 < 2</a> <3", ["1 < 2 <3"]),
        (
            '<p hidden>a<p>b<span style="display: none">c<span>d</span>e</span><svg/>f',
            ["bf"],
        ),
        (
            "<select><option>a</select><template><p>b</template><b><div>c</b>d</div></div>",
            ["cd"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        ('a<script src="s"/>b<a href="cut off', ["ab"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=range(9),
)
def test_parses_html_into_text_blocks(markup, expected):
    assert parse_block_texts(markup) == expected


@pytest.mark.parametrize(
    "unit",
    [
        "<div id=a>x",
        "<",
        "<a b='",
        "<!--",
        "</b>",
        "<b>",
        "&#",
        "<p ",
        "<a-b class=c>x<p>",
    ],
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    Page(unit * 30_000).features()
    assert time.process_time() - start_time < 10


def test_crf_loss_gradient_and_decoding_match_brute_force():
    rng = np.random.default_rng(0)
    links = np.array([0, 1, 2, 1, 0, 0, 2, 1])
    labels = rng.integers(2, size=8)
    features = rng.integers(5, size=(8, 2))
    weights = rng.normal(size=5)
    transitions = rng.normal(size=(3, 2, 2))
    transitions[0] = 0

    def count_features(labelling):
        transition_counts = np.zeros((3, 2, 2))
        np.add.at(
            transition_counts, (links, np.roll(labelling, 1), labelling), links > 0
        )
        return np.append(
            np.bincount(features[labelling == 1].ravel(), minlength=5),
            transition_counts,
        )

    labellings = np.array(list(product((0, 1), repeat=8)))
    feature_counts = np.array(list(map(count_features, labellings)))
    params = np.append(weights, transitions)
    log_partition = np.logaddexp.reduce(feature_counts @ params)
    sequences = LabelledSequences(
        features.ravel(), np.repeat(np.arange(8), 2), links, labels
    )
    loss, *gradients = sequences.loss(weights, transitions)
    assert loss == pytest.approx(log_partition - count_features(labels) @ params)
    expected = np.exp(
        feature_counts @ params - log_partition
    ) @ feature_counts - count_features(labels)
    assert np.append(*gradients) == pytest.approx(expected)

    crf = LinearChainCRF(dict(enumerate(weights.tolist())), transitions.tolist())
    assert (
        crf.decode(features.tolist(), links)
        == labellings[np.argmax(feature_counts @ params)].tolist()
    )


def test_extracts_exact_article_text_from_held_out_pages(spark, model, large_dir):
    def extract_article_text(markup):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        paragraphs = (
            re.sub("<[^>]*>", " ", part) for part in re.split("<p>", article_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in paragraphs))
        )

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_records(large_dir, "pages")
    ]
    result_df = extract_main_text(
        spark.read.parquet(f"{large_dir}/pages.parquet"), model
    )
    assert model.converged and rows(result_df, "page_id", "text") == sorted(expected)


def test_model_generalizes_to_unseen_layouts(spark, model):
    assert extract_texts(spark, model, UNSEEN_LAYOUTS) == [
        "\n".join(ARTICLE_BLOCKS)
    ] * len(UNSEEN_LAYOUTS)


def test_removes_boilerplate_with_competing_heading(spark, model):
    assert extract_texts(spark, model, COMPETING_HEADING_PAGES) == [
        "\n".join(ARTICLE_BLOCKS)
    ] * len(COMPETING_HEADING_PAGES)


def test_saved_model_is_accurate_on_held_out_layouts(spark, model, large_dir, tmp_path):
    save_extractor(spark, model, str(tmp_path / "model.json"))
    loaded_model = load_extractor(spark, str(tmp_path / "model.json"))
    held_out_df = pages(
        spark, [row["html"] for row in read_records(large_dir, "pages")[-300:]]
    )
    metrics = evaluate_extractor(
        generate_synthetic_layouts(held_out_df, 1), loaded_model
    ).first()
    assert loaded_model == model and metrics.pages == 300
    assert metrics.exact_pages >= 270 and min(metrics.precision, metrics.recall) > 0.98


def test_evaluation_metrics_match_hand_computed_values(spark):
    nav_filter_model = LinearChainCRF({"in nav": -1.0}, np.zeros((4, 2, 2)).tolist())
    valid_rows = [
        ("<p>aaa<p>b<nav>cccccc", [True, False, True]),
        ("<p>dd", [True]),
        (None, []),
    ]
    invalid_rows = [("<p>a", [True, False]), ("<p>b", [None]), ("<p>c", None)]
    labelled_df = spark.createDataFrame(
        valid_rows + invalid_rows, "html string, is_main array<boolean>"
    )
    assert rows(evaluate_extractor(labelled_df, nav_filter_model)) == [
        (3, 2, 5 / 6, 5 / 11)
    ]
    assert rows(evaluate_extractor(labelled_df.limit(0), nav_filter_model)) == [
        (0, 0, None, None)
    ]


def test_removes_embedded_boilerplate_across_markup_styles(spark, model):
    assert extract_texts(spark, model, PAGES_WITH_BOILERPLATE) == [
        "\n".join(ARTICLE_BLOCKS + ARTICLE_BLOCKS[1:])
    ] * len(BOILERPLATE_SNIPPETS)


def test_keeps_content_that_resembles_boilerplate(spark, model):
    markup = f"<article><h1>{HEADLINE}</h1>{BODY}{BODY.join(BOILERPLATE_LOOKALIKES)}{BODY}</article>"
    expected_lines = ARTICLE_BLOCKS + [
        line
        for text in BOILERPLATE_LOOKALIKES.values()
        for line in (text, *ARTICLE_BLOCKS[1:])
    ]
    wrapped_markup = (
        f'<page-with-sidebar><span class="has-ads">{markup}</span></page-with-sidebar>'
    )
    assert (
        extract_texts(spark, model, [markup, wrapped_markup])
        == ["\n".join(expected_lines)] * 2
    )


def test_japanese_and_english_prose_have_same_features():
    japanese_text = "港の古い橋は二年間の工事を終えて月曜日に再び開通しました！"
    english_text = (
        "The old harbour bridge opened again on Monday after two years of work!"
    )
    assert (
        Page(f"<p>{japanese_text}").features() == Page(f"<p>{english_text}").features()
    )


def test_handles_edge_case_pages(spark, model):
    long_page = f"<nav><ul>{NAV_LINKS}</ul></nav><article><h1>{HEADLINE}</h1>{BODY * 5000}</article>"
    markups = [
        None,
        "",
        "<p> </p>",
        f"<nav><ul>{NAV_LINKS}</ul></nav><footer>Imprint</footer>",
        long_page,
    ]
    assert extract_texts(spark, model, markups) == [""] * 4 + [
        "\n".join([HEADLINE] + ARTICLE_BLOCKS[1:] * 5000)
    ]

    duplicate_rows = [(None, UNSEEN_LAYOUTS[0], "old")] * 2
    duplicates_df = spark.createDataFrame(
        duplicate_rows, "n int, html string, text string"
    )
    result_df = extract_main_text(with_conflicting_columns(duplicates_df), model)
    assert (
        rows(result_df, "n", "text", "draw")
        == [(None, "\n".join(ARTICLE_BLOCKS), "draw")] * 2
    )
    invalid_utf8_df = spark.sql("SELECT '<article><h1>' || string(x'41ff') AS html")
    assert rows(extract_main_text(invalid_utf8_df, model).select("text")) == [("A�",)]


def test_empty_input_yields_no_rows_and_model_that_keeps_all_blocks(spark):
    untrained_model = fit_extractor(build_weakly_labelled_pages(pages(spark, [])))
    assert extract_texts(spark, untrained_model, []) == []
    assert extract_texts(spark, untrained_model, ["<nav>a</nav>b"]) == ["a\nb"]


def test_labels_pages_by_reference_text_or_markup(spark, caplog):
    markups = [
        f"<div><a href=/>{HEADLINE}</a></div>{layout}" for layout in UNSEEN_LAYOUTS
    ]
    reference_rows = [(markup, "\n".join(ARTICLE_BLOCKS)) for markup in markups] + [
        (None, None)
    ]
    labelled_df = label_by_text(
        spark.createDataFrame(reference_rows, "html string, text string")
    )
    labels_by_page = dict(rows(labelled_df))
    for markup in markups:
        assert labels_by_page[markup] == [
            False,
            *[text in ARTICLE_BLOCKS for text in parse_block_texts(markup)[1:]],
        ]
    assert rows(label_by_markup(pages(spark, markups))) == [
        (markups[0], labels_by_page[markups[0]])
    ]

    invalid_rows = [("<p>a", [True, False]), ("<p>b", [None]), ("<p>c", None)]
    training_df = labelled_df.union(
        spark.createDataFrame(invalid_rows, labelled_df.schema)
    ).checkpoint()
    assert extract_texts(spark, fit_extractor(training_df), markups) == [
        "\n".join(ARTICLE_BLOCKS)
    ] * len(markups)
    with caplog.at_level(logging.WARNING):
        assert not fit_extractor(training_df, max_steps=1).converged
    assert "still improving" in caplog.text
