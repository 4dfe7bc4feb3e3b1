from random import Random

import numpy as np
import pytest

from tests.llm.corpus import collect_sorted_by_id, generate_prose
from tickloom.llm import extraction, lstm
from tickloom.llm.html_blocks import parse_blocks
from tickloom.llm.layouts import SyntheticPageGenerator
from tickloom.llm.tables import read_table

PAGES_SCHEMA = "page_id long, html string, text string"


@pytest.fixture(scope="module")
def labeller(spark, regular_dir):
    return extraction.fit_block_labeller(read_table(spark, regular_dir, "pages"))


def extract_texts(spark, labeller, html_pages) -> list[str]:
    pages = spark.createDataFrame(
        [(i, html, "old") for i, html in enumerate(html_pages)], PAGES_SCHEMA
    )
    return [
        row.text
        for row in collect_sorted_by_id(
            extraction.extract_main_text(pages, labeller), "page_id"
        )
    ]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e</p>", ["a bc d e"]),
        ("<p><b>open<p>next</i></div><li>x<li>y", ["open", "next", "x", "y"]),
        (
            "<script>var t='</p>';</script><style>p{}</style><!-- <p>no --><p>yes",
            ["yes"],
        ),
        (
            "<title>no</title>&amp;lt; &eacute;&#x41;&#66; a < b &odd;",
            ["&lt; éAB a < b &odd;"],
        ),
        (
            "<p>a<span hidden>no</span>b<p style='display: none'>no</p><![odd]>c",
            ["ab", "c"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("cut off" + '<a b="' * 200_000, ["cut off"]),
        (
            "<P title='a>b' CLASS=x>a<svg/>b<svg><title/>no</svg>&#" + "9" * 5000,
            ["ab\ufffd"],
        ),
        ("", []),
    ],
    ids=range(9),
)
def test_parse_blocks_handles_malformed_and_edge_case_html(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = lstm.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }
    lengths = np.array([2, 0, 4, 1])
    inputs = rng.normal(size=(7, 3))
    labels = np.arange(7) % 2

    def compute_loss() -> float:
        return np.logaddexp(
            0, lstm.compute_logits(weights, inputs, lengths) * (1 - 2 * labels)
        ).mean()

    for name, gradient in lstm.compute_gradients(
        weights, inputs, lengths, labels
    ).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_lstm_learns_bidirectional_context():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2, (300, 9))
    labels = np.pad(bits[:, :-2] & bits[:, 2:], [(0, 0), (1, 1)])
    inputs = bits[..., None].astype(np.float32)
    weights = lstm.train(list(zip(inputs[:250], labels[:250])), hidden=8, steps=300)
    predicted = (
        lstm.compute_logits(weights, inputs[250:].reshape(-1, 1), np.full(50, 9)) > 0
    )
    assert (predicted == labels[250:].ravel()).all()


def test_extracts_main_text_from_unseen_layouts(spark, labeller):
    rng = Random(7)
    title, first_paragraph, second_paragraph, list_item = (
        generate_prose(rng, n) for n in (6, 80, 55, 4)
    )
    body = f"<h1>{title}</h1><p>{first_paragraph}</p><ul><li>{list_item}</li></ul><p>{second_paragraph}</p>"
    links = "".join(
        f"<li><a href='/'>{generate_prose(rng, 2)}</a></li>" for _ in range(5)
    )
    boilerplate = generate_prose(rng, 60)
    html_pages = [
        f"""<header><h1>Site</h1></header><nav><ul>{links}</ul></nav>
        <main><article>{body}<div class="ad-slot">{boilerplate}</div></article>
        <section id="comments"><article><p>{boilerplate}</p></article></section></main>
        <aside><p>{boilerplate}</p></aside><form><label>Mail</label></form><footer>c</footer>""",
        f"""<div class="page has-sidebar"><div class="cookieNotice"><p>{boilerplate}</p></div>
        <div class="entry-content">{body}</div><div class="sidebar"><p>{boilerplate}</p></div></div>""",
        f"<div><ul>{links}</ul></div><div>{body}</div><div><a>Terms</a> <a>Imprint</a></div>",
        f"<form id='all'><nav>{links}</nav><article>{body}</article><aside>{list_item}</aside></form>",
    ]
    assert extract_texts(spark, labeller, html_pages) == [
        f"{title} {first_paragraph} {list_item} {second_paragraph}"
    ] * len(html_pages)


def test_block_accuracy_on_held_out_synthetic_pages(labeller):
    generator = SyntheticPageGenerator(generate_prose(Random(8), 5000).split(), seed=99)
    pages, labels = zip(*(generator.page() for _ in range(300)))
    lengths = np.array(list(map(len, pages)))
    predicted = (
        lstm.compute_logits(labeller, extraction.featurize_blocks(pages), lengths) > 0
    )
    assert (predicted == np.concatenate(labels)).mean() > 0.98


def test_handles_empty_and_very_long_pages(spark, labeller):
    paragraphs = [generate_prose(Random(i), 1 + i % 40) for i in range(8000)]
    long_page = (
        f"<nav>x</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>y</footer>"
    )
    html_pages = [None, "", "<nav><a>only a menu</a></nav>", long_page, long_page]
    assert extract_texts(spark, labeller, html_pages) == [
        "",
        "",
        "",
        *[" ".join(paragraphs)] * 2,
    ]


def test_training_and_extraction_handle_empty_input(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        extraction.extract_main_text(
            pages, extraction.fit_block_labeller(pages)
        ).count()
        == 0
    )
