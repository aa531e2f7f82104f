import html
import re
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from audiloom.llm.html_blocks import parse_page
from audiloom.llm.lstm import BiLSTM, Sequences, TrainingConfig, fit_lstm
from audiloom.llm.main_text import (
    NUM_LAYOUTS,
    score_blocks,
    extract_main_text,
    fit_block_labeller,
    fit_labeller_on_pages,
)
from audiloom.llm.page_lessons import generate_training_pages
from audiloom.llm.queries import page_texts
from audiloom.llm.tag_paths import featurize_pages
from audiloom.sources.literals import create_local_df
from tests.llm.corpora import prose
from tests.llm.site_layouts import ARTICLE, SITES

FIRST, SECOND, NOISE = (" ".join(prose(seed, 50).split()) for seed in range(3))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = "<nav><ul><li><a>Home</a><li><a>News</a></ul></nav>"
END = "<footer>All rights reserved</footer>"
FULL_PAGES = {
    "landmarks": f"""<body class="has-sidebar"><header><h1>Site</h1></header><div role=alert>{NOISE}</div>
        <main><article><h1>Title</h1><p>{FIRST}<div class="adBox">{NOISE}</div><p>{SECOND}</article>
        <section id=comments><article><p>{NOISE}</article></section></main>
        <aside>{NOISE}</aside><footer>End</footer>""",
    "classes": f"""<div id=top-menu><a>Home</a></div><div class="entry-content"><h2>Title</h2>{FIRST}<br><br>{SECOND}
        <form><label>Mail</label><textarea>{NOISE}</textarea></form></div><div class="post-comments">{NOISE}</div>""",
    "unmarked article": f"<nav><a>Home</a></nav><div>{BODY}</div><footer>{NOISE}</footer>",
    "no marks": f"""<div><ul><li><a>Home</a><li><a>News</a><li><a>Shop</a></ul></div>
        <div>{BODY}</div><div><a>Terms</a> <a>Contact</a></div>""",
    "a form around everything": f"<form id=whole>{MENU}<article>{BODY}</article>{END}</form>",
    "foreign names": f"""<div class=kopfzeile><a>Start</a> <a>Suche</a></div><div class=werbung>Buy this one now</div>
        <div class=inhalt><article class=beitrag>{BODY}</article><div class=seitenleiste><h3>More</h3><p>{NOISE}</div>
        </div><div class=fusszeile>All rights are reserved here</div>""",
}
CONTENT_FRAGMENTS = {
    "a wrapper named after the sidebar": f'<div class="content-sidebar-wrap"><article>{BODY}</article></div>',
    "a layout class": f'<div class="layout sidebar-right"><article>{BODY}</article><aside>{NOISE}</aside></div>',
    "comments open": f'<main><article class="post comments-open">{BODY}</article></main>',
    "an anchor": f'<article><h1>Title</h1><p>{FIRST}</p><section id="side-effects"><p>{SECOND}</p></section></article>',
    "a named link": f"<article>{BODY}</article>".replace(
        FIRST[9:30], f"<a class=related-link>{FIRST[9:30]}</a>"
    ),
    "a title in a header": f"<article><header><h1>Title</h1></header><p>{FIRST}</p><p>{SECOND}</p></article>",
    "a comment service": f'<article>{BODY}</article><div id="remark_thread"><p>{NOISE}</p></div>',
    "foreign comments": f'<article>{BODY}</article><div class="kommentare"><p>{NOISE}</p><p>{NOISE}</p></div>',
    "teasers": f"<article>{BODY}</article><div class=sidebar><article><h3><a>Next</a></h3><p>{NOISE}</article></div>",
    "generated names": f'<article><h1>Title</h1><div class="css-1ad9x"><p>{FIRST}<p>{SECOND}</div></article>',
    "very deep": "<div>" * 300 + f"<article>{BODY}</article>" + "</div>" * 300,
}
PAGES = FULL_PAGES | {
    name: MENU + fragment + END for name, fragment in CONTENT_FRAGMENTS.items()
}


def marked_article(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


@pytest.fixture(scope="module")
def labeller(data_root):
    return fit_labeller_on_pages(
        generate_training_pages(
            pq.read_table(data_root / "sf0.01/pages.parquet")["html"].to_pylist(),
            NUM_LAYOUTS,
        )
    )


def extract_article_texts(labeller, pages):
    return [
        " ".join(
            block.text
            for block, probability in zip(blocks, probabilities, strict=True)
            if probability >= 0.5
        )
        for blocks, probabilities in score_blocks(labeller, pages)
    ]


@pytest.fixture
def tiny():
    """Return a small BiLSTM with random float64 weights, along with inputs and labels."""
    rng = np.random.default_rng(0)
    spans = np.array([[5, 0, 2], [7, 1, 2], [5, 2, 6], [6, 3, 4], [9, 6, 7]])
    inputs = Sequences(rng.normal(size=(7, 3)), spans, np.array([2, 4, 0, 1]))
    model = BiLSTM.untrained(
        3, np.array([5, 7, 9]), TrainingConfig(embedding=3, hidden=2)
    )
    weights = {
        name: rng.normal(0, 0.7, values.shape) for name, values in model.weights.items()
    }
    return replace(model, weights=weights), inputs, rng.integers(2, size=7)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> \n c<br>d&amp;lt; &#233;&nbsp;e<p>f", ["ab c d&lt; é e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c --><p hidden>h</p>a',
            ["a"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></div><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("<![odd]>a < b", ["a < b"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<b><p>a</b>b <span class=ad>c</span>d</p>", ["ab cd"]),
    ],
    ids=range(6),
)
def test_parses_blocks_from_malformed_html(page, texts):
    assert [block.text for block in parse_page(page).blocks] == texts


def test_tag_path_features_are_order_sensitive_and_scale_linearly_with_depth():
    def extract_features(page):
        return featurize_pages([parse_page(page)]).spans[:, 0]

    assert set(extract_features("<div class=sidebar><article><p>a")) != set(
        extract_features("<article><div class=sidebar><p>a")
    )
    assert (
        len(
            extract_features(
                "".join(f"<div id=level-{depth}>a" for depth in range(5000))
            )
        )
        < 5 * 5000
    )


def test_probabilities_match_reference_forward_pass(tiny):
    model, inputs, _ = tiny
    weights = model.weights
    embeddings = dict(zip(model.features, model.weights["features"]))

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def embed(position):
        embedding_sum = sum(
            embeddings.get(feature, 0)
            for feature, start, end in inputs.spans
            if start <= position < end
        )
        return np.tanh(
            inputs.vectors[position] @ weights["embed"]
            + weights["embed_bias"]
            + embedding_sum
        )

    def run_lstm(positions, direction):
        hidden = cell = np.zeros(2)
        for position in positions:
            preactivations = (
                embed(position) @ weights["input"][direction]
                + hidden @ weights["recurrent"][direction]
            )
            input_gate, forget_gate, output_gate, candidate = np.split(
                preactivations + weights["gate_bias"][direction, 0], 4
            )
            cell = (
                sigmoid(input_gate) * np.tanh(candidate) + sigmoid(forget_gate) * cell
            )
            hidden = sigmoid(output_gate) * np.tanh(cell)
        return hidden

    encodings = [
        np.concatenate(
            [
                run_lstm(range(start, position + 1), 0),
                run_lstm(range(end - 1, position - 1, -1), 1),
                embed(position),
            ]
        )
        for start, end in [(0, 2), (2, 6), (6, 7)]
        for position in range(start, end)
    ]
    logits = encodings @ weights["output"] + weights["output_bias"]
    assert model.probabilities(inputs) == pytest.approx(sigmoid(logits))


def test_gradients_match_finite_differences(tiny):
    (model, inputs, labels), rng = tiny, np.random.default_rng(1)

    def compute_loss(name, delta):
        return replace(
            model, weights=model.weights | {name: model.weights[name] + delta}
        ).loss(inputs, labels)

    for name, gradient in model.gradients(inputs, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4, abs=0)


def test_lstm_uses_bidirectional_context():
    def make_sequences(vectors):
        return Sequences(
            vectors.astype(np.float32),
            np.empty((0, 3), np.int64),
            np.full(len(vectors) // 8, 8),
        )

    signals = np.random.default_rng(0).random((2000, 8, 1)) < 0.08
    model = fit_lstm(
        list(map(make_sequences, signals)),
        [np.full(8, signal.max(), np.float32) for signal in signals],
    )
    probabilities = model.probabilities(
        make_sequences(np.isin(np.arange(24), [0, 23])[:, None])
    )
    assert (probabilities > 0.5).tolist() == [True] * 8 + [False] * 8 + [True] * 8


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert extract_article_texts(labeller, [PAGES[layout]]) == [
        f"Title {FIRST} {SECOND}"
    ]


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_from_common_site_layouts(labeller, site):
    assert extract_article_texts(labeller, [SITES[site]]) == [ARTICLE]


def test_model_outperforms_regex_baseline_on_unseen_layouts(labeller):
    content_pattern = re.compile(r"\b(article|main|content|entry|post|story)\b")
    boilerplate_pattern = re.compile(
        r"\b(nav|menu|header|foot|aside|side|form|dialog|ads?\b|advert|promo|sponsor|comment|repl|cookie|related|shar)"
    )

    def predict_baseline(element):
        path = ""
        while element:
            path = f"{path} {element.tag} {element.names}".replace("_", " ")
            element = element.parent
        return bool(content_pattern.search(path)) and not boilerplate_pattern.search(
            path
        )

    holdout_pages = list(
        generate_training_pages(
            [prose(seed, 500) for seed in range(20)],
            500,
            seed=Random(1).getrandbits(32),
        )
    )
    model_correct = [
        (labeller.probabilities(featurize_pages([page])) >= 0.5).tolist() == labels
        for page, labels in holdout_pages
    ]
    baseline_correct = [
        [predict_baseline(block.element) for block in page.blocks] == labels
        for page, labels in holdout_pages
    ]
    assert np.mean(model_correct) > 0.9 and np.mean(baseline_correct) < 0.5
    assert max(len(labels) for _, labels in holdout_pages) > 64


def test_unseen_sample_pages_are_extracted_exactly(labeller, data_root):
    pages = pq.read_table(data_root / "sf0.1/pages.parquet")["html"].to_pylist()
    assert extract_article_texts(labeller, pages) == list(map(marked_article, pages))


def test_edge_case_pages_and_empty_tables(spark, labeller):
    long_page = (
        "<nav>Menu</nav><article>"
        + f"<p>{FIRST}<p>So." * 1500
        + "</article><footer>End</footer>"
    )
    expected = {
        None: "",
        "": "",
        "<script>x</script>": "",
        "<nav><a>Home</a></nav>": "",
        long_page: marked_article(long_page),
    }
    rows = [(None, page, "old", "kept") for page in expected] * 2
    pages_df = create_local_df(
        spark, rows, "page_id bigint, html string, text string, result string"
    ).coalesce(2)
    result = extract_main_text(pages_df, labeller).collect()
    assert len(result) == len(rows) and all(
        row.text == expected[row.html] and row.result == "kept" for row in result
    )
    assert extract_article_texts(labeller, ["", ""]) == ["", ""]
    assert (
        extract_main_text(
            pages_df.limit(0), fit_block_labeller(pages_df.limit(0), layouts=20)
        ).collect()
        == []
    )


def test_query_extracts_all_articles(spark, data_root):
    pages = pq.read_table(data_root / "sf0.001/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := marked_article(page["html"]), len(text))
        for page in pages
    ]
    assert sorted(page_texts(spark, str(data_root / "sf0.001")).collect()) == sorted(
        expected
    )
