"""Parse HTML into a tree of block elements, text blocks and hinted inline spans, and extract node features."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import pairwise
from operator import or_

import numpy as np

from bateia.llm.tasks import lengths, start_offsets
from bateia.llm.tree_crf import Forest

# Block-level tags grouped by node kind. Any other element is inline and becomes a node only if it has hints.
_TAGS = {
    "text": "",
    "inline": "",
    "page": "",
    "box": "div section center details dialog fieldset hgroup hr",
    "article": "article main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "paragraph": "p blockquote pre figcaption caption",
    "list": "ul ol dl figure table thead tbody tfoot tr",
    "item": "li dt dd td th",
    "header": "header",
    "margin": "nav menu aside footer address",
    "form": "form",
}
# Keywords in class, id and role attributes that indicate an element's purpose.
_HINT_KEYWORDS = {
    "content": "article content entry main post story text prose",
    "comments": "comment comments commentlist reply replies respond discussion disqus feedback",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs skip search",
    "top": "header masthead topbar head",
    "side": "sidebar side aside complementary widget related recommended popular trending share sharing social tags "
    "footer foot contentinfo copyright legal",
    "advert": "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay newsletter subscribe "
    "signup login paywall",
    "hidden": "",
    # An ambiguous name that mixes a boilerplate keyword with unknown words, such as "has-sidebar" or "side-effects".
    "doubtful": "",
    # An ambiguous name whose keyword is rarely used for article content, such as "acme-ad".
    "suspect": "",
}
# Keywords that only describe position or structure, and so do not change the meaning of a name.
_NEUTRAL_KEYWORDS = frozenset(
    "site page global primary secondary top bottom left right inner outer inline sticky mobile desktop js box bar "
    "block wrap wrapper container area section slot unit panel module column col list item items link links button "
    "buttons form body posts articles stories user reader".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = ("html", "head", "body")
# Elements whose content is never part of an article. Raw text elements are not parsed as markup, and unclosed
# form controls end with their enclosing block.
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
_CONTROL_TAGS = ("button", "select", "label")
_NON_CONTENT_TAGS = frozenset(
    [*_CONTROL_TAGS, "template", "svg", "video", "audio", "canvas"]
)
# Maps a start tag to the open elements it implicitly closes, as in browsers. Any block closes an open paragraph.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: set(siblings) for siblings in (("dt", "dd"), ("td", "th")) for tag in siblings
}

KINDS = {kind: index for index, kind in enumerate(_TAGS)}
HINT_BITS = {hint: 1 << index for index, hint in enumerate(_HINT_KEYWORDS)}
_TAG_TO_KIND = {
    tag: KINDS[kind] for kind, tags in _TAGS.items() for tag in tags.split()
}
_WORD_TO_HINT_BIT = {
    word: HINT_BITS[hint]
    for hint, words in _HINT_KEYWORDS.items()
    for word in words.split()
}
_CONTENT = HINT_BITS["content"]
_DOUBTFUL = HINT_BITS["doubtful"]
_RELIABLE_HINTS = HINT_BITS["advert"] | HINT_BITS["comments"] | HINT_BITS["notice"]
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches a comment, a start or end tag with its name and attributes, or a declaration, even if truncated at EOF.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:--!?>|\Z)
         | (/?) ([A-Za-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
         | [!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in _RAW_TEXT_TAGS}
# Capture at most eight digits: Python rejects very long integer strings, and eight already exceed the Unicode range.
_DECIMAL_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")
_MAIN_ROLE = re.compile(r"""\srole\s*+=\s*+["']?main\b""", re.I)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))


@dataclass
class Page:
    """A parsed page, with its `nodes` and text `blocks` in document order.

    Each node is (parent, depth, kind, hints, character count, link character count). For blocks with hinted inline
    elements, `pieces` maps the block index to its raw text spans, each paired with the node whose label determines
    whether the span is kept.
    """

    nodes: list[tuple[int, int, int, int, int, int]] = field(
        default_factory=lambda: [(-1, 0, KINDS["page"], 0, 0, 0)]
    )
    blocks: list[str] = field(default_factory=list)
    pieces: dict[int, list[tuple[str, int]]] = field(default_factory=dict)

    def blocks_with(self, is_content: np.ndarray) -> list[str]:
        """Return the text blocks with non-content inline spans removed."""
        blocks = list(self.blocks)
        for index, spans in self.pieces.items():
            blocks[index] = " ".join(
                "".join(text for text, node in spans if is_content[node]).split()
            )
        return blocks


def parse(markup: str) -> Page:
    """Parse HTML in linear time, without failing on malformed input.

    Unclosed elements end with their parent, and unmatched end tags are ignored.
    """
    parser, pos = _PageParser(), 0
    while token := _MARKUP.search(markup, pos):
        parser.add_text(markup[pos : token.start()])
        (is_end_tag, name, attributes), pos = token.groups(), token.end()
        if name is None:
            continue
        if is_end_tag:
            parser.end_tag(name.lower())
        elif end_pattern := _RAW_TEXT_END.get(name.lower()):
            pos = (
                end_match.start()
                if (end_match := end_pattern.search(markup, pos))
                else len(markup)
            )
        else:
            parser.start_tag(name.lower(), attributes)
    parser.add_text(markup[pos:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self):
        self.page = Page()
        self.pieces = []
        self.linked = 0
        self.in_link = False
        self.open: list[tuple[str, int]] = [("", 0)]
        self.open_tags: Counter[str] = Counter()
        self.silent, self.silent_depth = "", 0
        # Stack of open inline elements with hints, as (tag, open count for that tag, depth, hints).
        self.marks: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]
        self.marked_from: dict[int, int] = {}

    def start_tag(self, tag: str, attributes: str) -> None:
        if self.silent_depth or tag in _NON_CONTENT_TAGS:
            if tag == (
                self.silent if self.silent_depth else tag
            ) and not attributes.endswith("/"):
                self.silent, self.silent_depth = tag, self.silent_depth + 1
        elif tag in _TAG_TO_KIND:
            self.end_block()
            while self.open[-1][0] == "p" or self.open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close_last()
            if tag != "hr":
                kind = _TAG_TO_KIND[
                    "main" if attributes and _MAIN_ROLE.search(attributes) else tag
                ]
                self.page.nodes.append(
                    (
                        self.open[-1][1],
                        len(self.open),
                        kind,
                        _extract_hints(attributes),
                        0,
                        0,
                    )
                )
                self.open.append((tag, len(self.page.nodes) - 1))
                self.open_tags[tag] += 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self.in_link = "href" in attributes.lower() if tag == "a" else self.in_link
            self.open_tags[tag] += 1
            if (
                hints := _extract_hints(attributes) & ~_CONTENT
            ) and not attributes.endswith(('"/', "'/", " /")):
                self.marks.append(
                    (
                        tag,
                        self.open_tags[tag],
                        len(self.open),
                        hints | self.marks[-1][3],
                    )
                )
                self.note_marks()

    def end_tag(self, tag: str) -> None:
        if self.silent_depth and tag == self.silent:
            self.silent_depth -= 1
        elif tag not in _TAG_TO_KIND:
            self.in_link &= tag != "a"
            if not self.silent_depth:
                if self.marks[-1][:2] == (tag, self.open_tags[tag]):
                    self.marks.pop()
                    self.note_marks()
                self.open_tags[tag] -= 1
        elif (
            not self.silent_depth
            or self.silent in _CONTROL_TAGS
            and self.open_tags[tag]
        ):
            self.end_block()
            self.silent_depth = 0
            tag = (
                self.open[-1][0]
                if tag in _HEADINGS and self.open[-1][0] in _HEADINGS
                else tag
            )
            if self.open_tags[tag]:
                while self.close_last() != tag:
                    pass

    def add_text(self, text: str) -> None:
        if text and not self.silent_depth:
            if "&" in text:
                text = html.unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text))
            self.pieces.append(text)
            self.linked += self.in_link * len(text.strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.linked, len(text))
                self.page.nodes.append(
                    (
                        self.open[-1][1],
                        len(self.open),
                        KINDS["text"],
                        0,
                        len(text),
                        link_chars,
                    )
                )
                self.page.blocks.append(text)
                if any(self.marked_from.values()):
                    self.add_inline_nodes(len(self.page.nodes) - 1)
            self.pieces, self.linked, self.marked_from = [], 0, {0: self.marks[-1][3]}

    def add_inline_nodes(self, block_node: int) -> None:
        spans = self.page.pieces[len(self.page.blocks) - 1] = []
        for start, stop in pairwise(
            [*sorted({0, *self.marked_from}), len(self.pieces)]
        ):
            text = "".join(self.pieces[start:stop])
            hints = self.marked_from.get(start)
            if has_hinted_text := hints and text.strip():
                self.page.nodes.append(
                    (block_node, len(self.open) + 1, KINDS["inline"], hints, 0, 0)
                )
            spans.append(
                (text, len(self.page.nodes) - 1 if has_hinted_text else block_node)
            )

    def note_marks(self) -> None:
        self.marked_from[len(self.pieces)] = self.marks[-1][3]

    def close_last(self) -> str:
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        while self.marks[-1][2] > len(self.open):
            self.marks.pop()
            self.note_marks()
        return tag


@lru_cache(maxsize=4096)
def _extract_hints(attributes: str) -> int:
    bits = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            attribute_bits = reduce(or_, map(_extract_name_hints, value.split()), 0)
            # Ignore an ambiguous id, since it is often just a heading's anchor slug.
            bits |= 0 if (name, attribute_bits) == ("id", _DOUBTFUL) else attribute_bits
        elif (
            name == "hidden"
            or (name, value) == ("aria-hidden", "true")
            or name == "style"
            and _HIDDEN_STYLE.search(value)
        ):
            bits |= HINT_BITS["hidden"]
    return bits


def _extract_name_hints(name: str) -> int:
    """Return the hint bitmask for a class, id or role name.

    A boilerplate keyword mixed with unknown words yields only "doubtful", plus "suspect" if the keyword is reliable.
    """
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    bits = reduce(or_, (_WORD_TO_HINT_BIT.get(word, 0) for word in words), 0)
    if not bits & ~_CONTENT:
        return bits
    if words - _WORD_TO_HINT_BIT.keys() - _NEUTRAL_KEYWORDS:
        return _DOUBTFUL | (HINT_BITS["suspect"] if bits & _RELIABLE_HINTS else 0)
    return bits & ~_CONTENT


class Nodes:
    """Columnar node arrays for a batch of pages. Nodes are in document order, so each subtree is a contiguous range."""

    def __init__(self, pages: list[Page]):
        node_counts = lengths([page.nodes for page in pages])
        columns = np.array([node for page in pages for node in page.nodes]).T
        parent, self.depth, self.kind, self.hints, self.chars, self.linked = columns
        self.root = np.repeat(start_offsets(node_counts), node_counts)
        self.parent = np.where(parent < 0, -1, parent + self.root)
        self.is_text = self.kind == KINDS["text"]
        self.blocks = [block for page in pages for block in page.blocks]
        self.end = np.arange(len(parent)) + 1
        for nodes in reversed(
            Forest(self.parent, self.depth, self.kind, None, len(KINDS)).levels[1:]
        ):
            np.maximum.at(self.end, self.parent[nodes], self.end[nodes])

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors that are selected by `mask`."""
        end_counts = np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) - mask

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is selected by `mask`."""
        return mask | (self.above(mask) > 0)

    def of_kind(self, kind: str) -> np.ndarray:
        return self.kind == KINDS[kind]

    def hinted(self, hint: str) -> np.ndarray:
        return self.hints & HINT_BITS[hint] > 0

    def marks(self) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return per-category masks of nodes that the markup flags as boilerplate, and a mask of false positives.

        A form or hinted container is a false positive if it wraps all of the page's likely article content.
        """
        in_content = self.within(self.of_kind("article") | self.hinted("content"))
        strong_masks = {hint: self.hinted(hint) for hint in ("comments", "hidden")} | {
            "margin": self.of_kind("margin")
        }
        strong_masks["top"] = (
            self.of_kind("header") | self.hinted("top")
        ) & ~in_content
        weak_masks = {
            hint: self.hinted(hint)
            for hint in ("menu", "side", "advert", "notice", "doubtful")
        }
        weak_masks["form"] = self.of_kind("form")

        is_candidate = ~self.within(np.any(list(strong_masks.values()), axis=0))
        is_title = self.of_kind("title") & (
            2 * self.total(self.linked) < self.total(self.chars)
        )
        content_cues = (
            self.of_kind("article") | is_title | self.hinted("content")
        ) & is_candidate
        cue_count = self.total(content_cues)
        prose_chars = self.total((self.chars - self.linked) * is_candidate)
        has_all_cues = cue_count + self.above(content_cues) == cue_count[self.root]
        is_wrapper = has_all_cues & (
            (cue_count > 0)
            | (4 * prose_chars > 3 * prose_chars[self.root]) & ~in_content
        )
        is_wrapper |= (
            self.of_kind("form")
            & (cue_count > 0)
            & (2 * prose_chars > prose_chars[self.root])
        )
        is_false_positive = np.any(list(weak_masks.values()), axis=0) & is_wrapper
        return (
            strong_masks
            | {name: mask & ~is_wrapper for name, mask in weak_masks.items()},
            is_false_positive,
        )

    def forest(self) -> Forest:
        """Build a `Forest` with features for each node's tag, text, hints and position in the page.

        A specific boilerplate hint is a feature of its own element only, and propagates to descendants through the
        CRF edges. Descendants see only that an ancestor is flagged, so that the many nodes of a long comment thread
        cannot outweigh the hint on their container.
        """
        boilerplate_masks, is_false_positive = self.marks()
        is_doubtful = boilerplate_masks.pop("doubtful")
        is_unflagged = ~self.within(np.any(list(boilerplate_masks.values()), axis=0))
        parent = np.maximum(self.parent, self.root)
        node_ids = np.arange(len(self.kind))
        n_chars = self.total(self.chars)
        n_blocks = self.total(self.is_text)
        link_density = self.total(self.linked) / np.maximum(n_chars, 1)
        # A user post starts with the author's name in its own container. A thread consists mostly of such posts.
        is_author = self.of_kind("box") & (n_blocks == 1) & (n_chars < 40)
        is_post = (
            np.roll(is_author, -1)
            & (n_blocks > 1)
            & (n_blocks <= 4)
            & (self.total(self.of_kind("paragraph")) > 0)
        )
        is_post &= self.total(self.of_kind("title") | self.of_kind("heading")) == 0
        is_thread = (
            4 * np.bincount(parent, n_chars * is_post, len(node_ids)) > 3 * n_chars
        )
        prose_chars = (self.chars - self.linked) * (
            is_unflagged & ~self.within(is_thread)
        )
        ends_sentence = np.zeros(len(node_ids), bool)
        ends_sentence[self.is_text] = [
            block.endswith((".", "!", "?", "。", '"', "”")) for block in self.blocks
        ]

        # The body is the container with the most prose in its own blocks. The story is the smallest subtree that
        # contains the page's title and more than an eighth of its non-title prose.
        is_container = np.isin(
            self.kind, [KINDS[kind] for kind in ("page", "box", "article")]
        )
        is_container |= (
            np.bincount(
                parent, self.of_kind("paragraph") | self.of_kind("title"), len(node_ids)
            )
            > 1
        )
        container = np.where(is_container[parent], parent, parent[parent])
        own_prose_chars = np.bincount(container, prose_chars, len(node_ids))
        max_prose_chars = np.zeros(len(node_ids))
        np.maximum.at(max_prose_chars, self.root, own_prose_chars)
        in_title = (
            self.within(self.of_kind("title")) & is_unflagged & (link_density < 0.5)
        )
        non_title_chars = self.total(prose_chars * ~in_title)
        has_story = (self.total(in_title) > 0) & (
            8 * non_title_chars > non_title_chars[self.root]
        )
        is_story = has_story & (
            np.bincount(parent, has_story & (self.parent >= 0), len(node_ids)) == 0
        )
        cumulative_titles = np.cumsum(in_title) - np.cumsum(in_title)[self.root]
        has_title = self.total(in_title)[self.root] > 0
        has_article = self.total(self.of_kind("article") & is_unflagged)[self.root] > 0
        in_article = self.within(self.of_kind("article"))
        in_story = self.within(is_story)

        is_body = (
            (own_prose_chars == max_prose_chars[self.root])
            & (own_prose_chars > 0)
            & (self.parent >= 0)
        )
        # An article section starts with a heading, and most of its text is prose in its own blocks.
        is_section = (
            np.roll(self.of_kind("heading"), -1)
            & (2 * own_prose_chars > n_chars)
            & (link_density < 0.25)
        )

        columns = [
            *boilerplate_masks.values(),
            is_unflagged,
            is_false_positive,
            is_doubtful,
            self.within(is_doubtful & ~is_section),
            self.within(is_doubtful & ~is_section & self.hinted("suspect")),
            is_doubtful & is_section,
            is_doubtful
            & np.isin(
                self.kind,
                [KINDS[kind] for kind in ("title", "heading", "paragraph", "item")],
            ),
            is_section,
            self.within(is_section),
            self.within(is_thread),
            self.within(is_post),
            has_story,
            self.total(self.of_kind("article") & is_unflagged) > 0,
            self.total(is_body) > 0,
            self.hinted("content"),
            self.within(self.hinted("content")),
            in_article,
            has_article & ~in_article,
            self.within(self.of_kind("header")),
            in_title,
            in_story,
            has_title & ~in_story,
            has_title & (cumulative_titles[self.end - 1] == 0),
            self.within(is_body),
            own_prose_chars[container] / np.maximum(max_prose_chars[self.root], 1),
            self.total(prose_chars) / np.maximum(self.total(prose_chars)[self.root], 1),
            n_chars == 0,
            np.log1p(n_chars / np.maximum(n_blocks, 1)) / 4,
            link_density,
            link_density > 0.9,
            link_density[container],
            self.total(ends_sentence) / np.maximum(n_blocks, 1),
        ]
        # Text blocks and elements get separate weights for the same features.
        shared_features = np.array(columns, np.float32)
        kinds = np.arange(len(KINDS))[:, None]
        own_kind = self.kind == kinds
        text_parent_kind = (self.kind[parent] == kinds) & self.is_text
        is_inline = self.of_kind("inline")
        inline_hints = [self.hinted(hint) & is_inline for hint in _HINT_KEYWORDS]
        elem_features = shared_features * ~(self.is_text | is_inline)
        features = np.vstack(
            [
                shared_features * self.is_text,
                elem_features,
                inline_hints,
                own_kind,
                text_parent_kind,
            ]
        )
        return Forest(self.parent, self.depth, self.kind, features.T, len(KINDS))
