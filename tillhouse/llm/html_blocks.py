"""Parse HTML, including malformed markup, into text blocks and the hashed subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import count
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block scopes, ordered by how strongly the markup indicates main content.
ELSEWHERE, MAIN, ARTICLE = range(3)

# Elements whose content is never rendered as text, block-level elements, and void elements.
_NON_RENDERED_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|template"
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps elements with optional end tags to the start tags that close them. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, and keywords in a class, id or role, that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)

# Marks for blocks that are not boilerplate, and for definite boilerplate. A form or an element with a boilerplate
# keyword may just be a layout wrapper around the main content, so each gets its own tentative, positive mark.
_UNMARKED, _BEYOND_DOUBT = 0, -1

_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | ({_NON_RENDERED_TAG_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Truncate to eight digits, which already exceeds the Unicode range. Python rejects integers with thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[A-Za-z][a-z])(?=[A-Z][a-z])")


class Block(NamedTuple):
    text: str
    scope: int
    mark: int
    is_links: bool
    is_headline: bool

    @property
    def is_furniture(self) -> bool:
        return self.mark != _UNMARKED


class Subtree(NamedTuple):
    """A DOM subtree. ``digest`` hashes its tag path and content, and has its lowest bit set inside an article."""

    digest: int
    blocks: range


@dataclass(slots=True)
class _Element:
    tag: str
    path: int
    scope: int
    mark: int
    first_block: int
    children: list[int] = field(default_factory=list)


class Page:
    """A parsed page: its text ``blocks`` in document order, and all ``subtrees`` that contain a block."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", 0, ELSEWHERE, _UNMARKED, 0)]
        self._open_blocks = self._open.copy()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked_chars = False, 0
        self._new_marks = count(1)
        self._around_furniture: set[int] = set()

        parts = iter(_MARKUP_PATTERN.split(html))
        self._text(next(parts))
        for _, slash, tag, attributes, text in zip(*[parts] * 5):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        while len(self._open) > 1:
            self._close()
        self._end_block()
        self._unmark_story()

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS or element.mark == _UNMARKED:
            self._pieces.append(
                unescape(
                    _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            self._linked_chars += len(text.strip()) if self._in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag in _VOID_TAGS or (tag not in _BLOCK_TAGS and attributes.endswith("/")):
            return
        parent = self._open[-1]
        keywords = (
            _extract_attribute_keywords(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        declared_scope = (
            ARTICLE
            if tag == "article"
            else MAIN if tag == "main" or "role:main" in keywords else ELSEWHERE
        )
        scope = max(parent.scope, declared_scope)
        is_page_header = scope == ELSEWHERE and (
            tag == "header" or "header" in keywords
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or is_page_header or "hidden" in keywords
        )
        maybe_boilerplate = tag == "form" or bool(keywords & _BOILERPLATE_KEYWORDS)
        if (
            tag in _BLOCK_TAGS
            or is_boilerplate
            or maybe_boilerplate
            or self._open_tags[tag]
        ):
            if declared_scope == MAIN:
                mark = _UNMARKED
            elif is_boilerplate or parent.mark == _BEYOND_DOUBT:
                mark = _BEYOND_DOUBT
            else:
                mark = next(self._new_marks) if maybe_boilerplate else parent.mark
            path_hash = xxh3_64_intdigest(tag.encode(), parent.path)
            self._open.append(_Element(tag, path_hash, scope, mark, len(self.blocks)))
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(self._open[-1])

    def _end(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.children and element.mark != self._open[-1].mark:
            self._around_furniture.add(self._open[-1].mark)
        if len(element.children) > 1:
            self._add_subtree(repr(element.children), element, element.first_block)
        else:
            self._open[-1].children += element.children
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            container = self._open_blocks[-1]
            is_link_dense = self._linked_chars > 0.6 * len(text)
            self.blocks.append(
                Block(
                    text,
                    container.scope,
                    container.mark,
                    is_link_dense,
                    container.tag == "h1",
                )
            )
            self._add_subtree(text, container, len(self.blocks) - 1)
        self._pieces, self._linked_chars = [], 0

    def _add_subtree(self, content: str, element: _Element, first_block: int) -> None:
        digest = xxh3_64_intdigest(content.encode(), element.path) >> 2 << 1 | (
            element.scope == ARTICLE
        )
        self.subtrees.append(Subtree(digest, range(first_block, len(self.blocks))))
        self._open[-1].children.append(digest)

    def _unmark_story(self) -> None:
        """Clear a tentative boilerplate mark that would otherwise remove the page's main content.

        The mark must cover a headline, in an article or alongside other boilerplate, and more prose than is unmarked.
        """
        headlines = (
            block
            for block in self.blocks
            if block.is_headline and block.mark > _UNMARKED
        )
        candidate_marks = [
            block.mark
            for block in headlines
            if block.scope == ARTICLE or block.mark in self._around_furniture
        ]
        if not candidate_marks:
            return
        prose_lengths: Counter[int] = Counter()
        for block in self.blocks:
            prose_lengths[block.mark] += (
                0 if block.is_links or block.is_headline else len(block.text)
            )
        content_mark = max(
            [_UNMARKED, *candidate_marks], key=lambda mark: prose_lengths[mark]
        )
        self.blocks = [
            block._replace(mark=_UNMARKED) if block.mark == content_mark else block
            for block in self.blocks
        ]


@lru_cache(maxsize=1024)
def _extract_attribute_keywords(attributes: str) -> frozenset[str]:
    """Return the keywords in an element's class, id and role, plus ``hidden`` if it is not displayed."""
    keywords = set()
    for raw_name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name = raw_name.lower()
        value = "".join(value_groups).lower()
        if name in ("class", "id", "role"):
            # Tokenize both with and without camelCase splitting: "sideBar" is one word, but "cookieBanner" is two.
            tokens = f"{value} {_CAMEL_CASE_BOUNDARY.sub('-', ''.join(value_groups)).lower()}".split()
            # A class such as "has-sidebar" describes the layout, not the element.
            element_tokens = (
                token
                for token in tokens
                if not token.startswith(("has-", "no-", "with-", "tag-", "category-"))
            )
            keywords.update(
                re.findall("[a-z]+", " ".join(element_tokens)), [f"{name}:{value}"]
            )
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            keywords.add("hidden")
    return frozenset(keywords)
