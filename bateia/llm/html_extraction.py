"""Extract the main content of web pages with a conditional random field (CRF) over the DOM tree.

Each element and text block is classified as content or boilerplate. Node potentials and parent-child potentials are
learned from labelled pages, and sum-product message passing computes each block's probability of being content. As a
result, a two-word paragraph inside an article is kept, while a long comment is dropped along with its section.
Extraction is a single pass over the pages, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import chain, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.llm.frames import materialize
from bateia.llm.html_layouts import generate_labelled_layouts
from bateia.llm.html_tree import HINT_BITS, Nodes, Page, parse
from bateia.llm.tasks import lengths, map_texts, start_offsets
from bateia.llm.tree_crf import TreeModel, train

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class MainTextExtractor:
    model: TreeModel

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a `text` column with the content blocks of `html`, in document order and separated by blank lines.

        A block is kept if its content probability exceeds 0.5. Character references are decoded and whitespace within
        a block is collapsed. Pages that are null, empty or have no words produce an empty string, and malformed HTML
        is parsed on a best-effort basis. Ids are not read, so duplicate rows and null ids need no special handling.
        Other columns are preserved. Empty input returns no rows.
        """
        return pages.withColumn(
            "text",
            map_texts(pages.sparkSession, self.main_texts, "string", column="html"),
        )

    def main_texts(self, htmls: list[str]) -> list[str]:
        pages = [parse(html) for html in htmls]
        nodes = Nodes(pages)
        return _join_content_blocks(
            pages, nodes, self.model.marginals(nodes.forest()) > 0.5
        )


def fit_extractor(
    labelled_pages: DataFrame,
    *,
    max_pages: int = 300,
    max_page_chars: int = 200_000,
    layouts: int = 600,
) -> MainTextExtractor:
    """Train an extractor on pages with `html` and their main `text`, plus `layouts` synthetic pages.

    To bound the data collected to the driver, training uses a hash-based sample of at most `max_pages` pages of up to
    `max_page_chars` characters each. Rows with a null in either column are skipped. If there are no usable pages and
    no synthetic layouts, the returned extractor keeps every block.
    """
    sample = _sample_pages(
        labelled_pages.select("html", "text").dropna(), max_pages, max_page_chars
    ).collect()
    if examples := [*sample, *generate_labelled_layouts(layouts)]:
        return MainTextExtractor(_train(examples))
    forest = Nodes([Page()]).forest()
    return MainTextExtractor(
        TreeModel(
            np.zeros(forest.features.shape[1]),
            np.tile([0.0, 1.0], (forest.n_kinds, 2, 1)),
        )
    )


def label_by_markup(
    pages: DataFrame, *, max_pages: int = 300, max_page_chars: int = 200_000
) -> DataFrame:
    """Build training data from an unlabelled crawl by sampling pages that have an `<article>` element.

    The `text` label is the full text of that element. It is null unless the page has exactly one such element and it
    contains no potential boilerplate, so labels never depend on the name hints that the model uses as features.
    """
    article_pages = pages.select("html").filter(
        F.col("html").rlike(r"(?i)<article[\s>]")
    )
    sample = _sample_pages(article_pages, max_pages, max_page_chars)
    return materialize(
        sample.withColumn(
            "text",
            map_texts(
                pages.sparkSession, _extract_article_texts, "string", column="html"
            ),
        )
    )


def _sample_pages(pages: DataFrame, max_pages: int, max_page_chars: int) -> DataFrame:
    """Sample the distinct pages with the lowest hashes. Prefiltering stops each task from sending its own top N."""
    eligible = pages.filter(F.length("html") <= max_page_chars)
    scaled_hash = F.abs(F.xxhash64("html") / 2.0**63)
    num_distinct = eligible.agg(F.approx_count_distinct("html")).first()[0]
    return (
        eligible.filter(scaled_hash * num_distinct <= 2 * max_pages)
        .distinct()
        .orderBy(scaled_hash)
        .limit(max_pages)
    )


def _extract_article_texts(htmls: list[str]) -> list[str]:
    pages = [parse(html) for html in htmls]
    nodes = Nodes(pages)
    in_article = nodes.within(nodes.of_kind("article"))
    is_root = nodes.parent < 0
    maybe_boilerplate = (
        (nodes.hints & ~HINT_BITS["content"] > 0)
        | nodes.of_kind("margin")
        | nodes.of_kind("form")
    )
    is_valid = (nodes.total(nodes.of_kind("article")) == 1) & (
        nodes.total(maybe_boilerplate & in_article) == 0
    )
    return [
        text if valid else None
        for text, valid in zip(
            _join_content_blocks(pages, nodes, in_article), is_valid[is_root]
        )
    ]


def _split_by_page(pages: list[Page], values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, start_offsets(lengths([page.nodes for page in pages]))[1:])


def _join_content_blocks(
    pages: list[Page], nodes: Nodes, is_content: np.ndarray
) -> list[str]:
    return [
        BLOCK_SEPARATOR.join(
            filter(None, compress(page.blocks_with(labels), labels[is_text].tolist()))
        )
        for page, labels, is_text in zip(
            pages,
            _split_by_page(pages, is_content),
            _split_by_page(pages, nodes.is_text),
        )
    ]


def _train(examples: Sequence[tuple[str, str]]) -> TreeModel:
    """Derive node labels from (html, main text) pairs and train the CRF.

    A block is labelled as content if it aligns with a block of the main text, and so is any element containing it.
    An inline element is labelled as content if its text appears in the main text.
    """
    pages = [parse(html) for html, _ in examples]
    nodes = Nodes(pages)
    is_content = nodes.is_text.copy()
    page_masks = _split_by_page(pages, is_content), _split_by_page(pages, nodes.is_text)
    for page, (_, text), labels, is_text in zip(pages, examples, *page_masks):
        for fragment, node in chain.from_iterable(page.pieces.values()):
            labels[node] |= " ".join(fragment.split()) in text
        matcher = SequenceMatcher(
            None, page.blocks_with(labels), text.split(BLOCK_SEPARATOR), False
        )
        block_indices = np.flatnonzero(is_text)
        labels[block_indices] = False
        for start, _, size in matcher.get_matching_blocks():
            labels[block_indices[start : start + size]] = True
    is_content &= nodes.is_text | is_content[nodes.parent]
    return train(nodes.forest(), nodes.total(is_content) > 0)
