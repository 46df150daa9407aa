"""Tests for HTML parsing, the linear-chain CRF (against brute force), and extraction from held-out pages."""

import html
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm import queries
from cohortwise.llm.crf import LinearChainCrf, SequenceBatch
from cohortwise.llm.html_blocks import parse_page
from cohortwise.llm.html_extraction import MainTextExtractor, synthesize_training_pages
from cohortwise.llm.html_features import N_FEATURES, featurize_pages
from cohortwise.llm.tables import read_corpus_table
from tests.llm.support import table

# Synthetic test data: one article embedded in several handwritten page layouts.
LINES = [
    "Harbour bridge reopens",
    "The bridge opened again on Monday, after eleven months of repairs to its cables, deck and northern tower.",
    "Engineers said the work had gone to plan. Buses will return to their old routes by the end of the week.",
    "Tolls stay.",
    "A second phase, which adds a lane for bicycles, is to begin next spring if the council approves its budget.",
]
PAGE_PARTS = {
    "title": LINES[0],
    "body": "".join(f"<p>{line}</p>" for line in LINES[1:]),
    "links": "".join(
        f"<li><a href='/{name}'>{name}</a>"
        for name in ("Home", "Sport", "Weather", "Contact")
    ),
    "remark": "I drove over it this morning and honestly could not tell what they had been doing all year. "
    * 4,
    "pitch": "Our mattresses are made by hand and delivered to your door within two working days.",
}
LAYOUTS = [
    """<header><h1>The Daily</h1><nav><ul>{links}</ul></nav></header><main><article><header><h1>{title}</h1></header>
    {body}<aside class=advert><p>{pitch}</aside><section id=comments><h2>3 comments</h2><article><p>{remark}</article>
    <article><p>{remark}</article></section></article></main><aside><p>{pitch}</aside><footer>{pitch}</footer>""",
    """<body class="single comments-open"><div id=cookieBar><p>We use cookies. {pitch}<button>OK</button></div>
    <div class="wrap has-sidebar"><ul class=menu>{links}</ul><div class="post tag-social"><h1>{title}</h1>
    <div class=entry-content>{body}</div><div class=share-links><ul>{links}</ul></div></div>
    <div class=comment-list><div class=comment-body><p>{remark}</div></div><div id=sidebar><p>{pitch}</div></div>""",
    """<div class=x1><ul>{links}</ul></div><div class=x2><h1>{title}</h1>{body}</div><div class=x3><h3>Comments</h3>
    <div class=x4><b>kit</b><p>{remark}</div><div class=x4><b>sam</b><p>{remark}</div></div><div>&copy; Daily</div>""",
    """<form id=page><table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}<tr><td>Copyright Daily</table></form>""",
]


def extract_block_texts(source):
    return [block.text for block in parse_page(source).blocks]


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<P>one <b>tw</b>o<br>three<br> <br>four<p> five\n\t six&nbsp;",
            ["one two three", "four", "five six"],
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F642; 1 < 2 &unknown;",
            ["<b> &amp; é🙂 1 < 2 &unknown;"],
        ),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- <p>c --><p title='a>b'>seen",
            ["seen"],
        ),
        (
            "<div hidden><p>a</div><p style='display: none'>b</p><p>c <svg><path/>d</svg>e<svg/> f",
            ["c e f"],
        ),
        (
            "</div>a<div>b<ul><li>c<li>d</ul>e</span></div>f<script>never closed",
            list("abcdef"),
        ),
        ("a &#" + "9" * 5000 + "; &#0000000065;", ["a � A"]),
    ],
)
def test_parses_html_into_text_blocks(source, expected):
    assert extract_block_texts(source) == expected


HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <li> <a href> </a> <h1> <article> <form> <svg> <br> <!-- --> & ' = word".split()


@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, " ", "<td class=ad>", "<span hidden>", "<main>"]
        ),
        max_size=40,
    )
)
@settings(deadline=None, max_examples=500, database=None)
def test_arbitrary_markup_yields_valid_features(fragments):
    features = featurize_pages([parse_page("".join(fragments))]).features
    assert ((features >= 0) & (features < N_FEATURES)).all() and (
        np.diff(features, axis=1) > 0
    ).all()


@pytest.mark.parametrize(
    "unit",
    ["<div>a", "<b>", "<a ", "<p a='", "</i>", "<!--", "<div class=a1", "<svg><p>"],
)
def test_pathological_html_is_processed_in_linear_time(unit):
    start_time = time.process_time()
    featurize_pages([parse_page(unit * 50_000)])
    assert time.process_time() - start_time < 10


def test_crf_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 4, 4, 5, 8])
    batch = SequenceBatch(rng.integers(5, size=(8, 2)), rng.integers(2, size=8), bounds)
    labels = rng.integers(3, size=8)
    zero_model = LinearChainCrf.zeros(n_features=5, n_links=2, n_labels=3)
    weights = rng.normal(size=len(zero_model.weights))

    def enumerate_paths(model):
        loss, best_labels = 0, []
        for start, end in zip(bounds, bounds[1:]):
            scores = {
                path: sum(
                    model.emissions[batch.features[i], label].sum()
                    + model.transitions[batch.links[i], prev_label, label]
                    for i, prev_label, label in zip(range(start, end), (0, *path), path)
                )
                for path in product(range(3), repeat=end - start)
            }
            loss += (
                np.log(np.exp(list(scores.values())).sum())
                - scores[tuple(labels[start:end])]
            )
            best_labels += max(scores, key=scores.get)
        return loss, best_labels

    model = zero_model.with_weights(weights)
    perturbations = 1e-6 * np.eye(len(weights))
    loss, best_labels = enumerate_paths(model)
    numeric_gradient = [
        (enumerate_paths(zero_model.with_weights(weights + delta))[0] - loss) / 1e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        model.loss_and_gradient(batch, labels), [loss, *numeric_gradient], atol=1e-4
    )
    assert (
        model.best_labels(batch).tolist() == best_labels
        and not zero_model.best_labels(batch).any()
    )


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return read_corpus_table(spark, str(data_root / "sf0.01"), "pages")


@pytest.fixture(scope="module")
def extractor(pages):
    return MainTextExtractor.fit(
        synthesize_training_pages(pages.filter("page_id % 2 = 0"))
    )


def test_high_precision_and_recall_on_held_out_layouts(pages, extractor):
    rows = extractor.transform(
        synthesize_training_pages(pages.filter("page_id % 2 = 1"), 400, seed=7)
    ).collect()
    actual = {(row.html, line) for row in rows for line in row.text.split("\n")}
    expected = {(row.html, line) for row in rows for line in row.main_text.split("\n")}
    assert len(actual & expected) >= 0.96 * max(len(actual), len(expected))


def test_extracts_exact_article_from_handwritten_layouts(spark, extractor):
    html_df = table(
        spark, [(layout.format(**PAGE_PARTS),) for layout in LAYOUTS], "html string"
    )
    assert [row.text.split("\n") for row in extractor.transform(html_df).collect()] == [
        LINES
    ] * len(LAYOUTS)


def test_reloaded_and_untrained_extractors_handle_edge_case_pages(
    spark, extractor, tmp_path
):
    long_page = "<article>" + "".join(f"<p>{i} {LINES[1]}" for i in range(20_000))
    sources = [
        None,
        "",
        "<html></html>",
        f"<nav><ul>{PAGE_PARTS['links']}</ul></nav>",
        long_page,
        long_page,
    ]
    pages = table(
        spark,
        [(None, source, "mine") for source in sources],
        "page_id bigint, html string, text string",
    )
    extractor.save(spark, f"{tmp_path}/extractor.json")
    rows = (
        MainTextExtractor.load(spark, f"{tmp_path}/extractor.json")
        .transform(pages)
        .collect()
    )
    assert (
        sorted(row.text for row in rows)
        == [""] * 4 + ["\n".join(extract_block_texts(long_page))] * 2
    )
    untrained = MainTextExtractor.fit(pages.limit(0), text_col="text")
    assert (
        untrained.transform(pages.limit(0)).count()
        == untrained.transform(pages).filter("text != ''").count()
        == 0
    )


def test_synthesizes_full_training_set_without_unique_page_ids(spark):
    pages = table(
        spark,
        [(None, LAYOUTS[0].format(**PAGE_PARTS))] * 500,
        "page_id bigint, html string",
    )
    assert synthesize_training_pages(pages, 60).distinct().count() == 60


def test_page_main_texts_returns_article_for_every_page(spark, data_root, pages):
    def extract_article(source):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", source, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = [
        (page_id, url, extract_article(source), len(extract_article(source)))
        for page_id, url, source in pages.collect()
    ]
    assert sorted(
        queries.page_main_texts(spark, str(data_root / "sf0.01")).collect()
    ) == sorted(expected)
