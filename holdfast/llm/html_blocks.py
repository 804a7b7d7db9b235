"""Parse HTML pages into leaf text blocks and extract a feature vector for each block."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from holdfast.llm.tasks import segment_sums

# Tags that start a new block. Tags in the same group share one feature bit.
BLOCK_TAGS = (
    "div center address hgroup",
    "section",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th caption",
    "blockquote pre details summary",
    "figure figcaption",
    "article",
    "main",
    "nav menu header footer aside dialog",
    "form fieldset",
    "button label legend select option",
)
# Keywords that identify each page region in tag names, roles, ids and classes.
REGION_KEYWORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "advert": "ad ads adv advert adverts advertisement advertising adsense adsbygoogle adslot "
    "sponsor sponsored promo promoted promotion",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay "
    "disclaimer paywall toast",
    "form": "form search login signin signup subscribe subscription newsletter button select",
    "related": "related recommended recommendations popular trending teaser share sharing social "
    "tags pager pagination",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs toolbar toc skip",
    "sidebar": "aside sidebar side complementary widget widgets rail",
    "footer": "footer foot contentinfo copyright colophon legal bottom",
    "header": "header head masthead banner topbar logo brand",
    "byline": "byline author meta date dateline timestamp",
    "article": "article main content post entry story prose",
}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags whose content is excluded from the text. If unclosed, the first two run to the end of input.
SKIPPED_TAGS = (
    "script style title textarea noscript template iframe svg object canvas".split()
)
# Maps a start tag to the innermost open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

TAG_BITS = {
    tag: 1 << bit for bit, group in enumerate(BLOCK_TAGS) for tag in group.split()
}
REGION_BITS = {
    region: 1 << bit for bit, region in enumerate(REGION_KEYWORDS, len(BLOCK_TAGS))
}
KEYWORD_BITS = {
    word: REGION_BITS[region]
    for region, words in REGION_KEYWORDS.items()
    for word in words.split()
}
PATH_BITS = len(BLOCK_TAGS) + len(REGION_KEYWORDS)
WORD_BUCKETS = 32
NUM_SHAPE_FEATURES = 11
NUM_FEATURES = 2 * PATH_BITS + WORD_BUCKETS + NUM_SHAPE_FEATURES

MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Class names and ids that are auto-generated, or describe a state or topic rather than a region.
IGNORED_NAME = re.compile(
    r"(?<![\w-])(?:(?:has|with|no|tag|category)-|[a-z_]*+[0-9]++[a-z])[\w-]*+"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COMPOUND_NAME = re.compile(
    r"^.*?(nav$|menu|sidebar|footer|cookie|comment(?!ar)|advert).*"
)
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
SKIPPED_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in SKIPPED_TAGS
}
# Truncate to nine digits: that is already outside the Unicode range, and Python raises an error
# when converting thousands of digits to an int.
NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,9})[0-9]*")


class Element:
    """An HTML element in a block's ancestor chain."""

    __slots__ = (
        "tag",
        "parent",
        "depth",
        "path",
        "part",
        "hidden",
        "prose",
        "has_title",
    )

    def __init__(
        self,
        tag: str,
        parent: Element | None,
        region_mask: int = 0,
        hidden: bool = False,
    ):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.path = (parent.path if parent else 0) | TAG_BITS.get(tag, 0) | region_mask
        self.part = region_mask or (parent.part if parent else 0)
        self.hidden = hidden or bool(parent and parent.hidden)
        self.prose, self.has_title = 0, tag == "h1"


class Block(NamedTuple):
    """A contiguous run of text between block element boundaries."""

    text: str
    element: Element
    link_share: float


class Page:
    """A page's text blocks in document order. Malformed HTML is parsed much as a browser would."""

    def __init__(self, html: str):
        self.root = self._innermost = Element("", None)
        self.blocks: list[Block] = []
        self.articles = 0
        self._open, self._pieces = Counter(), []
        self._in_link, self._link_characters = False, 0
        position, unclosed_tags = 0, set()
        while match := MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag not in SKIPPED_END_TAGS:
                self._start(tag, attributes)
            elif tag not in unclosed_tags and not attributes.endswith("/"):
                if end_match := SKIPPED_END_TAGS[tag].search(html, position):
                    position = end_match.end()
                elif tag in SKIPPED_TAGS[:2]:
                    position = len(html)
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[position:])
        while self._innermost is not self.root:
            self._close_innermost()
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._innermost.hidden:
            text = (
                unescape(NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_characters += self._in_link * len(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in ("", "html", "head", "body"):
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        self._in_link |= tag == "a"
        self.articles += tag == "article"
        region_mask, hidden = (
            _parse_attributes(attributes) if attributes else (0, False)
        )
        if tag in TAG_BITS:
            while (
                self._innermost.tag == "p"
                or self._innermost.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_innermost()
            self._end_block()
            region_mask |= KEYWORD_BITS.get(tag, 0)
        elif not (hidden or region_mask or self._open[tag]):
            return
        self._innermost = Element(tag, self._innermost, region_mask, hidden)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close_innermost(self) -> str:
        element = self._innermost
        if element.tag in TAG_BITS:
            self._end_block()
        element.parent.prose += element.prose
        element.parent.has_title |= element.has_title
        self._open[element.tag] -= 1
        self._innermost = element.parent
        return element.tag

    def _end_block(self) -> None:
        if self._pieces:
            raw_text = "".join(self._pieces)
            if text := " ".join(raw_text.split()):
                element = self._innermost
                while element.parent and element.tag not in TAG_BITS:
                    element = element.parent
                self.blocks.append(
                    Block(text, element, self._link_characters / len(raw_text))
                )
                element.prose += len(text) * (1 - self.blocks[-1].link_share)
            self._pieces, self._link_characters = [], 0


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the region bitmask for an element's attributes, and whether they hide the element."""
    region_mask, hidden = 0, False
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in NAME_WORD.findall(IGNORED_NAME.sub("", value)):
                region_mask |= KEYWORD_BITS.get(
                    COMPOUND_NAME.sub(r"\1", word.lower()), 0
                )
        elif name == "hidden" or (name == "style" and INVISIBLE_STYLE.search(value)):
            hidden = True
    return region_mask, hidden


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    non_empty = pc.binary_length(words).to_numpy() > 0
    word_counts = segment_sums(non_empty, word_lists.value_lengths().to_numpy())
    return hashes[encoded.indices.to_numpy()[non_empty]], word_counts


def extract_block_features(pages: Sequence[Page]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the block count of each page.

    Each row encodes the tags and regions on the block's path, its own tag and innermost region,
    its hashed term frequencies, and a few shape and context features.
    """
    blocks = [block for page in pages for block in page.blocks]
    elements = [block.element for block in blocks]
    masks = np.array(
        [(e.path, TAG_BITS.get(e.tag, 0) | e.part) for e in elements], np.int64
    )
    path_features = (masks.reshape(-1, 1) >> np.arange(PATH_BITS) & 1).reshape(
        -1, 2 * PATH_BITS
    )

    hashes, word_counts = _hash_words(
        pa.array([block.text for block in blocks], pa.string())
    )
    bucket_ids = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, word_counts)
    bucket_ids += (hashes % WORD_BUCKETS).astype(np.int64)
    bucket_counts = np.bincount(
        bucket_ids, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)

    shape_features = np.array(
        [row for page in pages for row in _extract_shape_features(page)]
    )
    shape_features = shape_features.reshape(-1, NUM_SHAPE_FEATURES)
    shape_features[:, 0] = np.log(np.minimum(shape_features[:, 0], 1000)) / 2 - 2
    features = np.hstack(
        [path_features, bucket_counts / (word_counts[:, None] + 4), shape_features],
        dtype=np.float32,
    )
    return features, np.array([len(page.blocks) for page in pages], np.int64)


def _extract_shape_features(page: Page) -> list[tuple[float, ...]]:
    features = []
    previous = page.root
    total_prose_chars = page.root.prose + 1
    for text, element, link_density in page.blocks:
        parent = element.parent or element
        grandparent = parent.parent or parent
        features.append(
            (
                len(text),
                link_density,
                text[-1] in ".!?",
                element.prose / total_prose_chars,
                parent.prose / total_prose_chars,
                grandparent.prose / total_prose_chars,
                parent.has_title,
                grandparent.has_title,
                parent is page.root,
                parent is previous.parent,
                max(-3, min(element.depth - previous.depth, 3)) / 2,
            )
        )
        previous = element
    return features
