"""Extract the article text from web pages with a recurrent block labeller.

A page is a sequence of leaf blocks. Each is represented by its tag path, hashed words and a few numeric features, and
a bidirectional LSTM labels every block in the sequence as article or boilerplate (based on Leonhardt et al.,
"Boilerplate Removal using a Neural Sequence Labeling Model", 2020). Extraction is a single pass with no shuffle.
"""

import math
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import null_to_empty
from hustings.llm import bilstm
from hustings.llm.corpus import InputTable
from hustings.llm.page_blocks import BLOCK_TAGS, Block, Element, split_blocks
from hustings.llm.page_layouts import ARTICLE_NAME, PageGenerator
from hustings.llm.words import TokenizedTexts, counts_to_offsets, pieces

MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 64 * 1024
GENERATED_PAGES = 1000
MAX_PATH_FEATURES = 192
WORD_BUCKETS = 128

_LEAF_TAGS = {tag: index for index, tag in enumerate(["", *sorted(BLOCK_TAGS)])}
_ARTICLE_SELECTOR = f".{ARTICLE_NAME}"
_TEXT_TAGS = frozenset("h1 h2 h3 p".split())

Page = Sequence[Block]


class BlockLabeller(NamedTuple):
    """A trained labeller: its vocabulary of tag and name selectors (``marks``) and its network weights."""

    marks: tuple[str, ...]
    weights: bilstm.Weights

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the article extracted from ``html``, its blocks separated by blank lines.

        Pages are parsed in full, however long or malformed. Null or empty html, or a page with no article, yields an
        empty string. Rows are processed independently, so duplicate rows get the same text and an empty table returns
        no rows. Other columns pass through, nulls included, except that an existing ``text`` column is replaced.
        """

        def extract_articles(html: pa.Array) -> pa.Array:
            chunks = pieces([pa.record_batch({"text": html})])
            return pa.array(
                [
                    text
                    for chunk in chunks
                    for text in self.articles(chunk["text"].to_pylist())
                ],
                pa.string(),
            )

        input_table = InputTable(pages, "html")
        return input_table.restore(
            input_table.rows.withColumn(
                "text", F.arrow_udf(extract_articles, "string")(null_to_empty("html"))
            ),
            "text",
        )

    def articles(self, html_pages: Sequence[str]) -> list[str]:
        """Return the article text of each HTML page."""
        pages = [split_blocks(html) for html in html_pages]
        lengths = np.array([len(page) for page in pages])
        is_article = (
            bilstm.ForwardPass(
                self.weights, _features(pages, self.marks), lengths
            ).logits
            > 0
        )
        masks = np.split(is_article, counts_to_offsets(lengths)[1:-1])
        return [
            "\n\n".join(block.text for block in compress(page, mask))
            for page, mask in zip(pages, masks)
        ]


def train_block_labeller(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
    generated_pages: int = GENERATED_PAGES,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on up to ``max_pages`` of ``pages``, sampled by hash from those within ``max_page_bytes``.

    Sampled blocks are labelled where the markup is unambiguous. Their words also populate ``generated_pages``
    synthetic pages with known labels. If no input page is usable, the labeller trains on synthetic pages only.
    """
    eligible_pages = pages.select("html").filter(
        F.octet_length("html") <= max_page_bytes
    )
    sampled_html = (
        eligible_pages.orderBy(F.xxhash64("html"), "html")
        .limit(max_pages)
        .toArrow()
        .column(0)
    )
    sampled_pages = [split_blocks(html) for html in sampled_html.to_pylist()]
    generator = PageGenerator(
        [
            word
            for page in sampled_pages
            for block in page
            for word in block.text.split()
        ],
        seed,
    )
    synthetic_pages = [split_blocks(generator.page()) for _ in range(generated_pages)]
    labelled = [
        *((page, _labels_from_markup(page)) for page in sampled_pages),
        *(
            (page, [_ARTICLE_SELECTOR in block.element.marks for block in page])
            for page in synthetic_pages
        ),
    ]
    labelled = [(page, labels) for page, labels in labelled if True in labels]

    selector_counts = Counter(
        selector
        for page, _ in labelled
        for element in _elements(page)
        for selector in element.marks
    )
    vocabulary = tuple(
        selector
        for selector, _ in selector_counts.most_common(MAX_PATH_FEATURES + 1)
        if selector != _ARTICLE_SELECTOR
    )
    examples = [
        (_features([page], vocabulary).astype(np.float16), np.array(labels, np.int8))
        for page, labels in labelled
    ]
    return BlockLabeller(vocabulary, bilstm.fit(examples, seed=seed))


def _labels_from_markup(page: Page) -> list[int]:
    """Label a page with one ``<article>``: its plain headings and paragraphs as article, the outside as boilerplate."""
    elements = _elements(page)
    if sum(element.tag == "article" for element in elements) != 1:
        return []
    paths = _extract_path_features(elements, {"article"})

    def label_element(element: Element) -> int:
        if not paths[element]:
            return bilstm.UNLABELLED if element.tag == "h1" else False
        is_plain = (
            element.tag in _TEXT_TAGS
            and len(element.marks) == 1
            and element.parent.tag == "article"
        )
        return is_plain or bilstm.UNLABELLED

    return [label_element(block.element) for block in page]


def _elements(page: Page) -> list[Element]:
    """Return the elements of a page's blocks and all their ancestors, with parents before children."""
    seen: dict[Element, None] = {}
    for block in page:
        element = block.element
        while element and element not in seen:
            seen[element] = None
            element = element.parent
    return sorted(seen, key=lambda element: element.depth)


def _extract_path_features(
    elements: Sequence[Element], vocabulary: Collection[str]
) -> dict[Element | None, frozenset[str]]:
    """Map each element to the selectors in ``vocabulary`` that appear on it or its ancestors."""
    paths: dict[Element | None, frozenset[str]] = {None: frozenset()}
    for element in elements:
        paths[element] = paths[element.parent].union(
            selector for selector in element.marks if selector in vocabulary
        )
    return paths


def _features(pages: Sequence[Page], vocabulary: Sequence[str]) -> np.ndarray:
    """Build a feature matrix with one row per block: path selectors, leaf tag, hashed words and numeric features."""
    selector_indices = {selector: index for index, selector in enumerate(vocabulary)}
    active_indices, numeric_features = [], []
    width = len(vocabulary) + len(_LEAF_TAGS)
    for page in pages:
        elements = _elements(page)
        paths = _extract_path_features(elements, selector_indices)
        for block in page:
            row_offset = len(numeric_features) * width
            active_indices += [
                row_offset + selector_indices[selector]
                for selector in paths[block.element]
            ]
            active_indices.append(
                row_offset + len(vocabulary) + _LEAF_TAGS[block.element.tag]
            )
            numeric_features.append(_Measures.of(block, elements[0].prose + 1))
    path_vectors = np.zeros((len(numeric_features), width), np.float32)
    path_vectors.flat[active_indices] = 1

    words = TokenizedTexts(
        pa.array([block.text for page in pages for block in page], pa.large_string())
    )
    buckets = words.owners * WORD_BUCKETS + (words.hashes % WORD_BUCKETS).view(np.int64)
    counts = np.bincount(
        buckets, minlength=len(numeric_features) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    word_vectors = np.divide(counts, words.counts[:, None] + 3, dtype=np.float32)
    return np.hstack(
        [
            path_vectors,
            word_vectors,
            np.array(numeric_features, np.float32).reshape(-1, len(_Measures._fields)),
        ]
    )


class _Measures(NamedTuple):
    length: float
    link_share: float
    ends_sentence: bool
    closed: float
    opened: float
    parent_prose: float
    grandparent_prose: float
    parent_has_title: bool
    grandparent_has_title: bool
    parent_is_page: bool

    @classmethod
    def of(cls, block: Block, page_prose_chars: int) -> "_Measures":
        parent = block.element.parent or block.element
        grandparent = parent.parent or parent
        return cls(
            min(math.log(len(block.text)) / 3, 2.3) - 1,
            block.link_share,
            block.text[-1] in ".!?…。",
            min(block.closed, 4) / 2,
            min(block.opened, 4) / 2,
            parent.prose / page_prose_chars,
            grandparent.prose / page_prose_chars,
            parent.has_title,
            grandparent.has_title,
            parent.tag in ("", "body"),
        )
