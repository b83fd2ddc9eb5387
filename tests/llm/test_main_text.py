"""Test block splitting, LSTM gradients, and main text extraction from held-out pages. All pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.llm import bilstm
from hustings.llm.main_text import train_block_labeller
from hustings.llm.page_blocks import split_blocks
from hustings.llm.page_layouts import ARTICLE_NAME, PageGenerator
from tests.llm import corpora
from tests.llm.corpora import TextGenerator, collect_rows

MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/shop>Shop</a></ul>"

# Hand-written layouts held out from training. The numbered placeholders hold the article text.
LAYOUTS = {
    "semantic": f"""<header><p>{{a}}</p><nav>{MENU}</nav></header><main><article><h1>{{0}}</h1><p>{{1}}<p>{{2}}
        <aside><p>{{b}}</p></aside><p>{{3}}</p></article><section id=comments><h2>Comments</h2>
        <article><p>{{c}}</p></article></section></main><footer><p>{{a}}</p></footer>""",
    "named": f"""<div id=cookie-notice><p>{{a}}</p></div><div class=menu>{MENU}</div><div class="post-content">
        <h1>{{0}}</h1><p>{{1}}</p><div class="ad-slot">{{a}}</div><p>{{2}}</p><p>{{3}}</p></div>
        <div class=sidebar><h3>More</h3><p>{{b}}</p></div><div class=comments><div class=comment><p>{{c}}</p></div></div>
        <div class=siteFooter>{{a}}</div>""",
    "nameless": f"""<div class=x1>{MENU}</div><div class=x2><h1>{{0}}</h1><p>{{1}}</p><p>{{2}}</p><p>{{3}}</p></div>
        <div class=x3><a href=/a>{{a}}</a></div><div class=x4>&copy; 2024 <a href=/>Imprint</a></div>""",
    "table": f"""<table><tr><td>{MENU}<td><h1>{{0}}</h1><p>{{1}}<p>{{2}}<p>{{3}}<tr><td><a href=/>Top</a></table>""",
    "form_inside": """<article><h1>{0}</h1><p>{1}</p><form><p>{a}</p><input><button>Go</button></form>
        <blockquote>{2}</blockquote><ul><li>{3}</li></ul><div class=comments><p>{c}</p></div></article>""",
    "bare": "<h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p>",
}


def pages(spark, html_pages):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id bigint, html string"
    )


@pytest.fixture(scope="module")
def labeller(spark):
    generator = TextGenerator()
    articles = (
        f"<h1>{generator.text(5)}</h1><p>{generator.prose(4).replace(chr(10), '<p>')}"
        for _ in range(40)
    )
    return train_block_labeller(
        pages(
            spark,
            [None, *(f"<nav>{MENU}</nav><article>{article}" for article in articles)],
        )
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d\n\te<p>&amp;lt; &#233;&#x1F600; &copy &nosuch;",
            ["a bc d e", "&lt; é😀 © &nosuch;"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c -->seen",
            ["seen"],
        ),
        ("<div>a<div>b</div>c</span></div></div>d", ["a", "b", "c", "d"]),
        (
            "<p>a<span hidden>b</span>c<div style='display: none'><p>d</p></div>e",
            ["ac", "e"],
        ),
        ("<p title='>'>1 < 2<![if old]> so<![endif]></p><p> </p>", ["1 < 2 so"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "nested", "hidden", "stray", "deep"],
)
def test_splits_pages_into_visible_blocks(html, blocks):
    assert [block.text for block in split_blocks(html)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = bilstm.Weights(
        *(rng.normal(0, 0.6, layer.shape) for layer in bilstm.Weights.random(3, 2, rng))
    )
    features = rng.normal(size=(7, 3))
    lengths = np.array([2, 0, 4, 1])
    labels = np.array([1, 0, 1, -1, 0, 1, 0])

    def compute_loss():
        logits = bilstm.ForwardPass(weights, features, lengths).logits
        return (np.logaddexp(0, logits) - labels * logits)[
            labels != bilstm.UNLABELLED
        ].sum()

    base_loss = compute_loss()
    for layer, gradient in zip(
        weights, bilstm.ForwardPass(weights, features, lengths).gradients(labels)
    ):
        for index in np.ndindex(layer.shape):
            layer[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            layer[index] -= 1e-6


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_exact_article_from_unseen_layouts(labeller, layout):
    generator = TextGenerator(1)
    for _ in range(10):
        article = [
            generator.text(6),
            generator.prose(1),
            generator.prose(3).replace("\n", " "),
            generator.prose(1),
        ]
        page = layout.format(
            *article, a=generator.text(8), b=generator.prose(1), c=generator.prose(2)
        )
        assert labeller.articles([page]) == ["\n\n".join(article)]


def test_precision_and_recall_on_held_out_random_layouts(labeller):
    page_generator = PageGenerator(TextGenerator(2).words(50_000), seed=99)
    html_pages = [page_generator.page() for _ in range(300)]
    article_blocks = [
        [b.text for b in split_blocks(html) if f".{ARTICLE_NAME}" in b.element.marks]
        for html in html_pages
    ]
    expected = {
        (page_id, text)
        for page_id, texts in enumerate(article_blocks)
        for text in texts
    }
    actual = {
        (page_id, text)
        for page_id, article in enumerate(labeller.articles(html_pages))
        for text in article.split("\n\n")
    }
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_handles_edge_case_rows(spark, labeller):
    paragraphs = TextGenerator(3).prose(5000).split("\n")
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Imprint</footer>"
    pages_df = pages(
        spark,
        [None, "", "<script>never closed", f"<nav>{MENU}</nav>", long_page, long_page],
    )
    actual = collect_rows(
        labeller.extract(
            corpora.with_clashing_columns(pages_df).withColumn("text", F.lit(1))
        ).sort("page_id")
    )
    assert [row["text"] for row in actual] == [""] * 4 + ["\n\n".join(paragraphs)] * 2
    corpora.assert_clashing_columns_kept(actual)


def test_handles_empty_input(spark):
    assert (
        train_block_labeller(pages(spark, []), generated_pages=20)
        .extract(pages(spark, []))
        .collect()
        == []
    )
