"""Test malformed HTML parsing, message passing against brute-force enumeration, and accuracy on held-out pages."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, strategies

from spokewise.llm.dom import parse
from spokewise.llm.html_extraction import ContentModel, extract_main_text, train
from spokewise.llm.node_features import FEATURES_PER_NODE, extract_node_features
from spokewise.llm.tree_model import Forest, edge_marginals, likelihood_gradient
from tests.llm.samples import get_physical_plan, prose, text, with_extra_columns
from tests.support import collect_by_key, rows, table

PAGES = "page_id long, url string, html string"
LABELLED = "html string, text string"
TREE = Forest(
    np.array([-1, 0, 1, 1, 0, 4]),
    np.array([0, 1, 2, 2, 1, 2]),
    np.arange(12).reshape(6, 2) % 7,
)
WEIGHTS = np.random.default_rng(1).normal(size=(7, 2, 2))


def made_up_page(seed, paragraphs=None):
    """Return the HTML and main text of a synthetic page. Odd seeds omit semantic tags and class names."""
    rng = Random(seed)

    def make_line(max_words):
        return text(prose(rng.getrandbits(32), rng.randint(1, max_words))) + "."

    def wrap(tag, inner_html):
        return (
            f"<div>{inner_html}</div>"
            if seed % 2
            else f"<{tag}>{inner_html}</{tag.split()[0]}>"
        )

    blocks = [
        make_line(8),
        *(make_line(70) for _ in range(paragraphs or rng.randint(1, 8))),
    ]
    body = [
        wrap("nav", "".join(f'<li><a href="/">{make_line(2)}</a>' for _ in range(5))),
        wrap('div class="ad"', make_line(20)),
        wrap(
            "article",
            f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:]),
        ),
        wrap(
            'div id="comments"',
            "".join(
                f"<div><b>{make_line(2)}</b><p>{make_line(70)}</p></div>"
                for _ in range(3)
            ),
        ),
        wrap("footer", f"&copy; {make_line(10)}"),
    ]
    return (
        f"<html><head><title>{blocks[0]}</title></head><body>{''.join(body)}</body></html>",
        "\n".join(blocks),
    )


def log_potential(labels, weights):
    parent_labels = np.append(labels, 1)[TREE.parents]
    return sum(
        weights[TREE.features[node], parent_labels[node], labels[node]].sum()
        for node in range(6)
    )


def enumerate_labellings(weights):
    labellings = np.array(list(product((0, 1), repeat=6)))
    return labellings, np.exp([log_potential(labels, weights) for labels in labellings])


@pytest.fixture(scope="module")
def model(spark):
    return train(
        table(
            spark,
            [*map(made_up_page, range(200)), (None, "x"), ("<p>x", None)],
            LABELLED,
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;f",
            ["a bc d", "<e> &amp; é f"],
        ),
        (
            '<script>x = "</p>"</script><STYLE>p{}</STYLE>a<!-- <p>b -->c<title>t</title>',
            ["ac"],
        ),
        ('<div title="a > b">1 < 2</div></span></table>3<br>4', ["1 < 2", "3", "4"]),
        ("a<script>never closed", ["a"]),
        ("a<p class='never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("a" + "<a b='" * 50_000, ["a"]),
        (None, []),
    ],
    ids=range(9),
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert parse(html).blocks == blocks


def test_missing_end_tags_are_implied():
    nodes = parse("<ul><li><p>a<li>b</ul><table><tr><td>c<tr><td>d</table>").nodes
    elements = [(node.tag, node.depth) for node in nodes[1:] if not node.text]
    assert elements == [
        ("ul", 1),
        ("li", 2),
        ("p", 3),
        ("li", 2),
        ("table", 1),
        *[("tr", 2), ("td", 3)] * 2,
    ]


@given(
    strategies.lists(
        strategies.sampled_from(
            "<p> </p> <a> </a> <h1> <nav> </nav> <li> <!-- < > x &# '".split()
        )
    )
)
def test_extracts_features_from_arbitrary_markup(parts):
    page = parse("".join(parts))
    assert len(extract_node_features(page)) == FEATURES_PER_NODE * len(page.nodes)


def test_marginals_match_brute_force_enumeration():
    labellings, potentials = enumerate_labellings(WEIGHTS)
    marginals = edge_marginals(Forest.join([TREE, TREE]), WEIGHTS)[..., 1].sum(axis=1)
    assert marginals == pytest.approx(
        np.tile(potentials @ labellings / potentials.sum(), 2)
    )


def test_likelihood_gradient_matches_finite_difference():
    labels = np.array([1, 1, 0, 1, 0, 0])
    delta = 1e-6 * np.random.default_rng(2).normal(size=WEIGHTS.shape)
    weight_pair = (WEIGHTS, WEIGHTS + delta)
    before, after = (
        log_potential(labels, weights) - np.log(enumerate_labellings(weights)[1].sum())
        for weights in weight_pair
    )
    assert (likelihood_gradient(TREE, labels, WEIGHTS) * delta).sum() == pytest.approx(
        after - before, rel=1e-3
    )


def test_extracts_main_text_from_held_out_pages(spark, model):
    held_out = {seed: made_up_page(seed) for seed in range(1000, 1100)}
    pages = table(
        spark, [(seed, "", html) for seed, (html, _) in held_out.items()], PAGES
    )
    actual = collect_by_key(
        extract_main_text(pages, ContentModel.from_json(model.to_json())).select(
            "page_id", "text"
        )
    )
    assert (
        sum(actual[seed] == main_text for seed, (_, main_text) in held_out.items())
        >= 98
    )


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    (long_html, long_text), (html, main_text) = made_up_page(
        2, paragraphs=5000
    ), made_up_page(4)
    records = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_html),
        (None, "v", html),
        (None, "v", html),
    ]
    pages = with_extra_columns(table(spark, records, PAGES), "text", "n_chars")
    extracted = extract_main_text(pages, model)
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (3, "u", long_text),
        (None, "v", main_text),
        (None, "v", main_text),
    ]
    assert rows(extracted.drop("confidence")) == [
        (*row, len(row[-1])) for row in expected
    ]
    assert (
        "Exchange" not in get_physical_plan(extracted)
        and rows(extract_main_text(pages.limit(0), model)) == []
    )


def test_model_without_training_data_keeps_every_block(spark):
    pages = table(spark, [(1, "u", "<nav>a</nav><p>b")], PAGES)
    assert rows(
        extract_main_text(pages, train(table(spark, [], LABELLED))).select("text")
    ) == [("a\nb",)]
