"""Parse the block structure of HTML pages into flat arrays in document order.

A node is a page root, a block-level element that contains text, or a text run between block boundaries.
Inline elements do not create nodes. Malformed markup is repaired roughly as in a browser, in linear time.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

# Block-level tags grouped by semantic category.
TAG_CATEGORIES = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header hgroup",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset",
    "control": "button label legend select option svg video audio canvas object",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption caption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "box": "div section center details summary",
}
# Keywords in class, id and role attributes, grouped by the type of section they indicate.
CUE_WORDS = {
    "content_cue": "article content main post entry story body text prose blog",
    "menu_cue": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar skip links",
    "header_cue": "header head masthead banner topbar top logo brand",
    "footer_cue": "footer foot bottom copyright legal colophon contentinfo",
    "aside_cue": "sidebar side aside rail widget complementary related recommended popular trending teaser",
    "notice_cue": "cookie cookies consent gdpr notice alert popup modal dialog overlay disclaimer paywall",
    "advert_cue": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form_cue": "form newsletter subscribe subscription signup login search",
    "social_cue": "share sharing social follow tags",
    "comment_cue": "comment comments reply replies respond responses discussion disqus thread feedback",
}
FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*TAG_CATEGORIES, *CUE_WORDS, "named", "hidden"])
}
FLAG_BY_TAG = {
    tag: FLAGS[category]
    for category, tags in TAG_CATEGORIES.items()
    for tag in tags.split()
}
FLAG_BY_WORD = {
    word: FLAGS[cue] for cue, words in CUE_WORDS.items() for word in words.split()
}

BREAK_TAGS = {"br", "hr", "html", "head", "body"}
VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "option": {"option"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?=[\s>]){ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_ATTRIBUTE_PATTERNS = {
    "hidden": "",
    "aria-hidden": "true",
    "style": r"display\s*:\s*none|visibility\s*:\s*hidden",
}
LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}


def decode_references(text: str) -> str:
    """Decode HTML character references. Out-of-range code points of any length decode to U+FFFD."""
    return unescape(LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text


def parse_attribute_flags(attributes: str) -> int:
    """Return the `FLAGS` bitmask for a start tag's attributes."""
    flags = 0
    for name, value in ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in NAMING_ATTRIBUTES:
            flags |= FLAGS["named"]
            for word in NAME_WORD_RE.findall(value):
                flags |= FLAG_BY_WORD.get(word.lower(), 0)
        elif name in HIDDEN_ATTRIBUTE_PATTERNS and re.search(
            HIDDEN_ATTRIBUTE_PATTERNS[name], value, re.IGNORECASE
        ):
            flags |= FLAGS["hidden"]
    return flags


class _ForestBuilder:
    """Accumulates nodes across pages, each stored as [parent, end, depth, flags, link character count]."""

    def __init__(self):
        self.nodes, self.texts = [], []
        self.open_nodes = []
        self.open_tags = []
        self.open_counts = Counter()
        self.run, self.link_chars = [], 0
        self.known_marks = {"": 0}

    def add_page(self, html: str) -> None:
        self.start("page", 0)
        parts = MARKUP_RE.split(html.removeprefix("\ufeff"))
        self.run.append(decode_references(parts[0]))
        link_depth, hidden_tag, hidden_depth = 0, None, 0
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                tag = tag.lower()
                if attributes not in self.known_marks:
                    self.known_marks[attributes] = parse_attribute_flags(attributes)
                flags = self.known_marks[attributes]
                if tag in FLAG_BY_TAG:
                    self.cross_border(tag, bool(slash), flags)
                    hidden_depth = 0
                    # An unclosed link ends with its enclosing block.
                    link_depth = link_depth if len(self.open_tags) >= link_depth else 0
                elif tag in BREAK_TAGS:
                    self.end_run()
                elif hidden_depth:
                    hidden_depth += (tag == hidden_tag) * (-1 if slash else 1)
                elif flags & FLAGS["hidden"] and tag not in VOID_TAGS:
                    hidden_tag, hidden_depth = tag, 1
                elif tag == "a":
                    link_depth = 0 if slash else len(self.open_tags)
            if text and not hidden_depth:
                self.run.append(decode_references(text))
                if link_depth:
                    self.link_chars += len(text)
        self.end_run()
        while self.open_tags:
            self.end()

    def cross_border(self, tag: str, is_end_tag: bool, flags: int) -> None:
        self.end_run()
        if not is_end_tag:
            if self.open_tags[-1] == "p" and FLAG_BY_TAG[tag] != FLAGS["control"]:
                self.end()
            while self.open_tags[-1] in IMPLIED_END_TAGS.get(tag, ()):
                self.end()
            self.start(tag, FLAG_BY_TAG[tag] | flags)
        elif self.open_counts[tag]:
            while self.open_tags[-1] != tag:
                self.end()
            self.end()

    def start(self, tag: str, flags: int) -> None:
        node_id = len(self.nodes)
        self.nodes.append(
            [
                self.open_nodes[-1] if self.open_nodes else node_id,
                0,
                len(self.open_nodes),
                flags,
                0,
            ]
        )
        self.texts.append("")
        self.open_nodes.append(node_id)
        self.open_tags.append(tag)
        self.open_counts[tag] += 1

    def end(self) -> None:
        node_id = self.open_nodes.pop()
        self.open_counts[self.open_tags.pop()] -= 1
        if node_id == len(self.nodes) - 1 and self.open_nodes:
            del self.nodes[node_id], self.texts[node_id]
        else:
            self.nodes[node_id][1] = len(self.nodes)

    def end_run(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                link_chars = min(self.link_chars, len(text))
                self.nodes.append(
                    [
                        self.open_nodes[-1],
                        len(self.nodes) + 1,
                        len(self.open_nodes),
                        0,
                        link_chars,
                    ]
                )
                self.texts.append(text)
            self.run, self.link_chars = [], 0


class DomForest:
    """DOM trees for a batch of pages. Each root is its own parent, and node `n`'s subtree spans `[n, ends[n])`."""

    def __init__(self, pages: Iterable[str]):
        builder = _ForestBuilder()
        for html in pages:
            builder.add_page(html)
        self.parents, self.ends, self.depths, self.marks, self.link_chars = np.array(
            builder.nodes, np.int64
        ).T.copy()
        self.texts = builder.texts
        self.chars = np.fromiter(map(len, self.texts), np.int64)
        self.roots = np.flatnonzero(self.depths == 0)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where `mask` is true, falling back to its page root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parents)
        while (ancestors[ancestors] != ancestors).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes where `mask` is true on the path from the page root to each node, inclusive."""
        return np.cumsum(
            mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        )
