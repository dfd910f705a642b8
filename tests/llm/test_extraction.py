"""Test main text extraction on synthetic held-out and hand-written pages, and decoding against exhaustive search."""

import random
from itertools import product

import pytest

from forumlake.llm.extraction.dom import parse
from forumlake.llm.extraction.features import node_features
from forumlake.llm.extraction.layouts import composed_page
from forumlake.llm.extraction.main_text import decode, extract_main_text, fit_extractor
from tests.llm.corpora import prose, table

PAGES_SCHEMA = "page_id long, url string, html string, text string"


@pytest.fixture(scope="module")
def extract(spark):
    training_html = "<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Some text.<div class=ad>Buy</div></article>"
    model = fit_extractor(
        table(
            spark,
            [(1, None, training_html), (2, None, None), (3, None, "<p>plain")],
            PAGES_SCHEMA,
        )
    )

    def extract_texts(*html_pages):
        pages = table(
            spark, [(None, None, html, "clashing") for html in html_pages], PAGES_SCHEMA
        )
        return [row.text for row in extract_main_text(pages, model).collect()]

    return extract_texts


def blocks(html):
    return [node.text for node in parse(html) if node.text]


def test_parse_decodes_entities_and_strips_markup():
    html = (
        "<head><title>t</title><style>p{}</style><script>var s='</p>';</script><h1>A &amp; B&nbsp;&#233;</h1>"
        "<p><b>bo</b>ld<br>next <script>x</script> \n line<p>open<!-- note --><ul><li>one<li>two</ul>"
        "<noscript><div>no</div></noscript><![if x]>tail &lt;p&gt;</div>"
    )
    assert blocks(html) == [
        "A & B é",
        "bold next line",
        "open",
        "one",
        "two",
        "tail <p>",
    ]
    assert blocks("&#" + "9" * 5000 + ";") == ["�"]


def test_page_features_are_independent_of_other_pages_in_batch():
    pages = [parse(composed_page(seed)[0]) for seed in range(5)]
    assert (
        node_features([*pages, parse("")])[-1 - len(pages[-1]) : -1]
        == node_features(pages[-1:])
    ).all()


def test_decode_matches_exhaustive_search():
    nodes = parse("<div><p>a<p>b</div><div><div></div>c<p>d</div>")
    rng = random.Random(0)

    def is_consistent(mask):
        parents = {
            node.parent for node, is_selected in zip(nodes[1:], mask[1:]) if is_selected
        }
        return parents == {
            index for index, node in enumerate(nodes) if mask[index] and not node.text
        }

    valid_masks = list(filter(is_consistent, product([False, True], repeat=len(nodes))))
    for _ in range(200):
        scores = [rng.gauss(0, 1) for _ in nodes]
        assert tuple(decode(nodes, scores)) == max(
            valid_masks,
            key=lambda mask: sum(
                score for score, is_selected in zip(scores, mask) if is_selected
            ),
        )


def test_held_out_layouts(extract):
    html_pages, expected_texts = zip(*map(composed_page, range(10_000, 10_300)))
    extracted_texts = extract(*html_pages)
    true_positives, false_positives = (
        sum(text.count(word) for text in extracted_texts) for word in ("story", "other")
    )
    assert (
        true_positives > 0.98 * sum(text.count("story") for text in expected_texts)
        and false_positives < 0.03 * true_positives
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1><a href=/>Site</a></h1><nav>{menu}</nav></header><div class=cookie-banner><p>{short}</p></div>"
        "<main><article>{story}<div class=share-buttons>{menu}</div></article><section id=comments><h2>Comments</h2>"
        "<article class=comment><p>{long}</p></article><form><label>Name</label><input></form></section></main>"
        "<aside><p>{long}</p></aside><footer><p>{short}</p></footer>",
        "<div id=top>{menu}</div><div class='wrap has-sidebar'><div class=entryContent>{story}"
        "<div class=ad>{short}</div><div class=userComments><div><p>{long}</div><div><p>{long}</div></div></div>"
        "<div id=sidebar><p>{long}</div></div><div id=footer>{short}</div>",
        "<table><tr><td colspan=2>{menu}<tr><td>{menu}<td>{story}</table><div>{short}</div>",
        "<div class=x1>{menu}</div><div class=x2><div class=x3>{story}</div>"
        "<div class=x4><h3>More</h3>{menu}</div></div><div class=x5>{short}</div>",
    ],
    ids=["tags", "class names", "table", "no cues"],
)
def test_hand_written_layouts(extract, layout):
    rng = random.Random(0)
    title, short_text, long_text, *paragraphs = (
        " ".join(prose(rng, num_words).split())
        for num_words in (10, 10, 80, 60, 40, 90)
    )
    paragraphs.insert(2, "Yes.")
    article = f"<h1>{title}</h1>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )
    menu = "<ul>" + "<li><a href=/>Section</a>" * 5 + "</ul>"
    html = f"<html><body>{layout.format(menu=menu, story=article, short=short_text, long=long_text)}</body></html>"
    assert extract(html) == ["\n\n".join([title, *paragraphs])]


def test_edge_case_pages(extract):
    paragraph = " ".join(["word"] * 40)
    long_page = "<article><h1>Title</h1>" + f"<p>{paragraph}" * 20_000
    deep_page = "<div>" * 5_000 + f"<article><h1>Title</h1><p>{paragraph}"
    extracted_texts = extract(
        None,
        "",
        "<script>x</script>",
        "<nav><a href=/>Home</a></nav>",
        long_page,
        deep_page,
        deep_page,
    )
    assert extracted_texts == [
        "",
        "",
        "",
        "",
        "\n\n".join(["Title", *[paragraph] * 20_000]),
        *[f"Title\n\n{paragraph}"] * 2,
    ]
    assert extract() == []
