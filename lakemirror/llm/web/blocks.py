"""Parse HTML pages into text blocks annotated with structural metadata from the enclosing markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

ANYWHERE, MAIN, ARTICLE = range(3)

# HTML tags grouped by how they affect text flow.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section".split()
)
_BLOCK_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary table
    tbody td tfoot th thead tr ul""".split()
).union(_HEADING_TAGS, _CONTAINER_TAGS)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Elements, ARIA roles, and class/id keywords that identify boilerplate around an article.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form menu nav noscript select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Prefixes of classes that describe the page's layout or topic (e.g. `has-sidebar`) rather than the element itself.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|style|hidden|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block such as a paragraph, heading or table cell. Blocks in the same container share a `container` ID."""

    text: str
    element: str
    container: int
    region: int
    is_furniture: bool
    link_share: float

    def tokens(self) -> bytes:
        """Return the block's text wrapped in start and end markers, for use in the page's token stream."""
        return f"<{self.element}> {self.text} </>".encode()


class _OpenElement(NamedTuple):
    """An element on the parser stack, including state inherited from its ancestors."""

    name: str = ""
    block: str = ""
    container: int = 0
    region: int = ANYWHERE
    is_furniture: bool = False
    in_link: bool = False


def parse_page(content: bytes) -> list[Block]:
    return extract_text_blocks(content.decode("utf-8-sig", "replace"))


def narrowest_region(blocks: Iterable[Block]) -> int:
    """Return the most specific page region that contains non-boilerplate text."""
    return max(
        (block.region for block in blocks if not block.is_furniture), default=ANYWHERE
    )


def extract_text_blocks(page_html: str) -> list[Block]:
    """Return non-empty text blocks in document order, with HTML entities decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated. Scripts, styles, comments and the title are skipped.
    """
    parser = _BlockParser()
    parts = _MARKUP.split(page_html)
    parser.add_text(parts[0])
    for closing_slash, name, attributes, text in zip(
        *(parts[group::5] for group in range(2, 6)), strict=True
    ):
        if closing_slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_OpenElement()]
        self._depths: Counter[str] = Counter()
        self._containers = 0
        self._pending: list[tuple[str, _OpenElement]] = []

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._pending.append((text, self._stack[-1]))

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == name:
            self.close(name)
        if name in _VOID_TAGS or (
            name not in _BLOCK_TAGS and name != "a" and attributes.endswith("/")
        ):
            self.add_text(" " if name == "br" else "")
            return
        parent = self._stack[-1]
        region, is_boilerplate = _classify_tag(
            name, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        is_boilerplate |= name == "header" and parent.region == ANYWHERE
        self._containers += 1
        self._depths[name] += 1
        self._stack.append(
            _OpenElement(
                name,
                name if name in _BLOCK_TAGS else parent.block,
                self._containers if name in _CONTAINER_TAGS else parent.container,
                max(region, parent.region),
                is_boilerplate or (parent.is_furniture and region != MAIN),
                parent.in_link or name == "a",
            )
        )

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            self._depths[self._stack.pop().name] -= 1

    def end_block(self) -> None:
        if not self._pending:
            return
        # Drop inline boilerplate, such as a button, when the block also contains regular text.
        content_parts = [part for part in self._pending if not part[1].is_furniture]
        parts = (
            content_parts
            if any(text.strip() for text, _ in content_parts)
            else self._pending
        )
        self._pending = []
        raw_text = "".join([text for text, _ in parts])
        if text := " ".join(raw_text.split()):
            parent = parts[0][1]
            link_density = sum(
                [len(text) for text, element in parts if element.in_link]
            ) / len(raw_text)
            self.blocks.append(
                Block(
                    text,
                    parent.block,
                    parent.container,
                    parent.region,
                    parent.is_furniture,
                    link_density,
                )
            )


@lru_cache(4096)
def _classify_tag(name: str, attributes: str) -> tuple[int, bool]:
    """Return the region a start tag opens and whether the element is boilerplate."""
    attrs = {
        key: "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE.findall(attributes.lower())
    }
    if name == "main" or attrs.get("role") == "main":
        return MAIN, False
    if name in ("html", "body"):
        return ANYWHERE, False
    labels = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    words = {
        word
        for label in labels
        if not label.startswith(_MODIFIER_PREFIXES)
        for word in re.findall("[a-z]+", label)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    is_boilerplate = (
        name in _BOILERPLATE_ELEMENTS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_KEYWORDS
    )
    is_article = name == "article" or attrs.get("itemprop") == "articlebody"
    return ARTICLE if is_article else ANYWHERE, bool(
        is_hidden or is_boilerplate or {"header", "site-header"} & {*labels}
    )
