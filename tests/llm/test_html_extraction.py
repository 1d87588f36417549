"""Test sum-product inference against exhaustive enumeration, and extraction on unseen layouts.

The pages defined here are synthetic.
"""

import html
import re
from itertools import product

import numpy as np
import pytest

from claimtrail.llm import html_extraction, queries
from claimtrail.llm.corpus import Corpus
from claimtrail.llm.html_extraction import extract_main_text, fit_extractor
from claimtrail.llm.page_features import FEATURES, Page
from claimtrail.llm.tree_model import LAYOUT, STATES, Forest, TreeModel
from tests.llm import sites
from tests.llm.support import collect_by_id, generate_text, read_column_by_key
from tests.support.frames import create_df

PAGE_SCHEMA = "page_id long, html string"
FIRST, SECOND, ASIDE = (f"{generate_text(seed, 40)}." for seed in range(3))
BODY = f"<h1>A title</h1><p>{FIRST}<h2 id=related>Part</h2><ul><li>One<li>Two</ul><p>{SECOND}</p>"
ARTICLE = f"A title\n\n{FIRST}\n\nPart\n\nOne\n\nTwo\n\n{SECOND}"
LINKS = "<ul>" + "<li><a href=/x>Some page</a>" * 6 + "</ul>"
LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}<div class='adSlot'>{ASIDE}</div>"
    f"</article><section id=comments>{f'<article><p>{ASIDE}</article>' * 30}</section></main>"
    f"<aside><p>{ASIDE}</aside><footer>{ASIDE}</footer>",
    f"<div class='page has-sidebar'><div>{LINKS}</div><div class=post>{BODY}</div>"
    f"<div class=sidebar><p>{ASIDE}</div></div><div class=cookie-notice><p>{ASIDE}</div>",
    f"<form><table><tr><td>{LINKS}<td>{BODY}<tr><td>&copy; Somebody</table></form>",
    f"<div><div>{LINKS}</div><div>We use cookies.</div><div>{BODY}</div><div>Imprint</div></div>",
    f"<div role=main>{BODY}<form><p>Your address<input><button>Send</button></form>"
    f"<p hidden>{ASIDE}</p><noscript><p>Turn it on.</noscript></div><div>{ASIDE}</div>",
    f"<div>{BODY}{LINKS}</div><div>{f'<div><b>Ana</b><p>{ASIDE}</div>' * 8}</div>",
    f"<div>{LINKS}</div><div>{BODY.replace('</h1>', '</h1><div>')}</div></div><h3>More</h3>{LINKS}",
]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    sample = html_extraction.training_sample(
        Corpus(spark, sample_dir).pages, max_pages=60
    )
    return fit_extractor(html_extraction.label_by_markup(sample), max_pages=60)


def extract_texts(spark, sources, model):
    pages = create_df(spark, list(enumerate(sources)), PAGE_SCHEMA)
    return [row.text for row in extract_main_text(pages, model).collect()]


def test_marginals_match_exhaustive_enumeration():
    page = Page.parse("<div>a<p>b</p></div><p>c")
    rng = np.random.default_rng(1)
    model = TreeModel(rng.normal(size=(len(FEATURES), 3)), rng.normal(size=(3, 3)))
    unary = page.features @ model.weights
    nodes = np.arange(len(page.texts))
    expected = np.zeros_like(unary)
    for states in map(
        np.array, product(*[STATES[:LAYOUT] if t else STATES for t in page.texts])
    ):
        pairwise = model.links[states[page.parents[1:]], states[1:]]
        expected[nodes, states] += np.exp(unary[nodes, states].sum() + pairwise.sum())
    beliefs = model.infer(Forest.of([page, page]))
    assert beliefs.marginals == pytest.approx(
        np.vstack([expected / expected[0].sum()] * 2)
    )
    assert beliefs.log_partition == pytest.approx(2 * np.log(expected[0].sum()))


def test_extracts_article_from_unseen_layouts(spark, model):
    assert extract_texts(spark, LAYOUTS, model) == [ARTICLE] * len(LAYOUTS)


@pytest.mark.parametrize("style", sites.STYLES)
def test_precision_and_recall_on_out_of_distribution_sites(spark, model, style):
    sources, articles = zip(
        *[sites.generate_page(seed, style) for seed in range(5_000, 5_500)]
    )
    assert (
        min(sites.precision_and_recall(extract_texts(spark, sources, model), articles))
        > 0.98
    )


def test_removes_comments_and_keeps_content_with_similar_markup(spark, model):
    intro = f"<h1>T</h1><p>{FIRST}</p>"
    comment = f"<article><p>{ASIDE}</article>"
    entry = f"<div><h2><a href=/shop>Entry</a></h2><p>{SECOND}</div>"
    cases = {
        f"<article>{intro}<section>{comment * 2}</section></article>": ["T", FIRST],
        f"<main>{intro}<section>{comment * 2}</section></main>": ["T", FIRST],
        f"<article>{intro}</article>{comment}": ["T", FIRST],
        f"<article>{intro}<h3>1 comment</h3><div><p>{ASIDE}</div></article>": [
            "T",
            FIRST,
        ],
        f"<article>{intro}<div>{entry * 2}</div></article>": [
            "T",
            FIRST,
            *["Entry", SECOND] * 2,
        ],
        f"<main><h1>T</h1>{comment * 2}</main>": ["T", ASIDE, ASIDE],
        f"<div>{LINKS}</div><div>{LINKS}<p>{FIRST}<p>{SECOND}</div>": [FIRST, SECOND],
        f"<div>{intro}<h2><a href=#part>Part</a></h2><p>{SECOND}": [
            "T",
            FIRST,
            "Part",
            SECOND,
        ],
    }
    assert [text.split("\n\n") for text in extract_texts(spark, cases, model)] == list(
        cases.values()
    )


def test_labels_override_prior(spark):
    source = f"<article><h1>A title</h1><p>{FIRST}</article>"
    labelled = create_df(
        spark, [(source, FIRST), (None, None)] * 3, "html string, main_text string"
    )
    assert extract_texts(spark, [source], fit_extractor(labelled.limit(0))) == [
        f"A title\n\n{FIRST}"
    ]
    assert extract_texts(spark, [source], fit_extractor(labelled)) == [FIRST]
    with pytest.raises(ValueError, match="More than 5"):
        fit_extractor(labelled, max_pages=5)


def test_normalises_text_and_handles_malformed_html(spark, model):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><script>var p = '</p>text';</script>": "",
        "No markup at all.": "No markup at all.",
        "<article><p> a\n&amp; <b>b</b>c<br>&#x64;<!-- e --></p></span><p></p>f": "a & bc d\n\nf",
        "<article><header><h1>T</h1></header><![if x]><![y]><p>See <a href=/>it</a>": "T\n\nSee it",
        "<article>a&#" + "9" * 5_000 + ";b": "a\N{REPLACEMENT CHARACTER}b",
        "<article>" + "<div>" * 3_000 + "deep": "deep",
        "<article>" + "<p>long" * 20_000: "\n\n".join(["long"] * 20_000),
    }
    assert extract_texts(spark, cases, model) == list(cases.values())


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    pages = create_df(
        spark, [(None, LAYOUTS[0], 1, 2)] * 2, f"{PAGE_SCHEMA}, text int, row int"
    )
    assert (
        extract_main_text(pages, model).collect()
        == [(None, LAYOUTS[0], 2, ARTICLE)] * 2
    )
    assert extract_main_text(pages.limit(0), model).collect() == []


def test_query_returns_each_article(spark, sample_dir):
    def parse_article(source):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    sources = read_column_by_key(sample_dir, "pages", "page_id", "html")
    assert collect_by_id(
        queries.main_texts(spark, sample_dir), "text", "n_chars", key="page_id"
    ) == {
        page_id: (parse_article(source), len(parse_article(source)))
        for page_id, source in sources.items()
    }
