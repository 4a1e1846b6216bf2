from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import prose, with_conflicting_columns
from tests.support import values
from tillhouse.llm.dom import parse_page
from tillhouse.llm.html_extraction import extract_main_text, train_extractor
from tillhouse.llm.tree_model import Forest, log_potentials, pair_marginals


def parse_text_blocks(html):
    return [node.text for node in parse_page(html)[0] if node.text]


def generate_page(seed, paragraphs=3, comments=2):
    """Return a synthetic HTML page and its main text. Comment text resembles the article text."""
    main_blocks = [
        prose(f"{seed} {n}", 5 + 20 * (n % 4)) for n in range(paragraphs + 1)
    ]
    comments_html = "".join(
        f"<p>{prose(f'c{seed} {n}', 5 + 20 * (n % 4))}" for n in range(comments)
    )
    html = f"""<nav><ul><li><a href=/>Home</a><li><a href=/>News</a></ul></nav>
        <article><h1>{main_blocks[0]}</h1><div class="ad">{prose(seed, 9)}</div><p>{"<p>".join(main_blocks[1:])}
        </article><div id="userComments">{comments_html}</div><footer>{prose(-seed, 12)}</footer>"""
    return html, "\n".join(main_blocks)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "html string, main_text string").coalesce(1)


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df)


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a <b>b</b>c\n\t d<br>e<P>f", ["a bc d e", "f"]),
        ("f&amp;amp; &#x41;&lt;p&gt;&nbsp;", ["f&amp; A<p>"]),
        (
            '<title>t</title><script>x = "</p>"</SCRIPT><style>p {}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<div title="a > b" x=it\'s>1 < 2<p>in</p>out</span></li></div>',
            ["1 < 2", "in", "out"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><svg/>d<hr>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<!DOCTYPE html>a<script>never closed", ["a"]),
        ("<p>cut off<a href=", ["cut off"]),
    ],
)
def test_parses_html_into_text_blocks(html, expected):
    assert parse_text_blocks(html) == expected


@given(
    st.lists(
        st.sampled_from([*"<>/=\"'& a", *"<p> </div> <div <li> <!-- <script".split()])
    )
)
def test_parses_arbitrary_input_into_topologically_ordered_tree(fragments):
    nodes, parents = parse_page("".join(fragments))
    assert all(parent < index for index, parent in enumerate(parents))
    assert all(
        bool(node.text) != (index in parents) for index, node in enumerate(nodes)
    )


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 4, 5, -1])
    forest = Forest(
        parents, rng.random(8), np.arange(8).repeat(2), rng.integers(0, 5, 16)
    )
    weights = 2 * rng.normal(size=(5, 3))
    expected = np.zeros((8, 2, 2))
    for labels in product([0, 1], repeat=8):
        pairs = (np.arange(8), np.append(labels, 1)[parents], labels)
        expected[pairs] += np.exp(log_potentials(forest, weights)[pairs].sum())
    assert pair_marginals(forest, weights) == pytest.approx(
        expected / expected[0].sum()
    )


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark):
    training_pages = [generate_page(seed, 1 + seed % 5, seed % 4) for seed in range(40)]
    extractor = train_extractor(
        make_labelled_df(spark, [*training_pages, (None, "a"), ("", "")])
    )
    nested_page = ("<div>" * 20_000 + generate_page(53)[0], generate_page(53)[1])
    cases = [
        generate_page(50),
        generate_page(51, paragraphs=3000),
        generate_page(52, comments=3000),
        nested_page,
    ]
    cases += [(None, ""), ("", ""), ("<p> </p>", "")]
    rows = [(page_id, None, html) for page_id, (html, _) in enumerate(cases)]
    extracted_df = extract_main_text(
        make_pages_df(spark, [(None, "u", ""), rows[0], *rows]), extractor
    )
    assert values(extracted_df) == [
        (None, "u", ""),
        *((page_id, None, cases[page_id][1]) for page_id in [0, *range(len(cases))]),
    ]


def test_empty_tables(spark):
    untrained_extractor = train_extractor(make_labelled_df(spark, []))
    assert untrained_extractor.main_texts(["<p>a<p>b", None]) == ["a\nb", ""]
    assert extract_main_text(make_pages_df(spark, []), untrained_extractor).count() == 0


def test_decodes_numeric_character_references_of_any_length():
    # Synthetic, deliberately malformed HTML.
    zeros = "0" * 5000
    nodes, _ = parse_page(
        f"<p>&#1{zeros};-&#{zeros}65;-&#{zeros}-&#x{zeros}42;-&#233;</p>"
    )
    assert [node.text for node in nodes] == ["\ufffd-A-\ufffd-B-é"]
