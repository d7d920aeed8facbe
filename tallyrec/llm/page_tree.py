"""Parse an HTML page into a list of text blocks and a tree of block-level elements, each with a subtree hash."""

import re
from collections import Counter
from html import unescape

import xxhash

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Inline elements whose content is excluded from the extracted text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)

# Elements with optional end tags that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog discussion disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share sharing sidebar
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
          | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
          | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"(?<![^\s_-])[a-z]*+[0-9]++[a-z][a-z0-9]*+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A block-level element spanning the page's text blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    def __init__(
        self,
        tag: str,
        css_class: str,
        is_boilerplate: bool,
        parent: "Element | None",
        first_block: int,
    ):
        self.tag = tag
        self.style = css_class
        self.is_furniture = is_boilerplate
        self.parent = parent
        self.first = self.end = first_block
        self.hasher = xxhash.xxh64(tag.encode())


class Page:
    """A parsed HTML page. Parsing tolerates any malformed markup, runs in linear time and does not use recursion.

    ``blocks`` lists the text blocks in document order, ``link_chars`` the number of characters inside links in each,
    and ``holders`` the element containing each. ``elements`` lists the elements with text, in post-order. Subtree
    hashes cover tags and text but not attributes, so a menu hashes the same whichever entry is marked as active.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.link_chars: list[int] = []
        self.holders: list[Element] = []
        self.elements: list[Element] = []
        self._current = Element("html", "", False, None, 0)
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._unseen_tag, self._unseen = "", Counter()

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._pieces.append(unescape(parts[0]))
        for is_end, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                (
                    self._end_tag(tag.lower())
                    if is_end
                    else self._start_tag(tag.lower(), attributes)
                )
            if text and not self._unseen_tag:
                self._pieces.append(unescape(text))
                self._linked += self._in_link and len(self._pieces[-1].strip())
        while self._current:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if self._unseen_tag:
            self._unseen[tag] += 1
            return
        css_class, markers = (
            _parse_attributes(attributes) if attributes else ("", set())
        )
        if tag in HEADING_TAGS or self._open["pre"]:
            # Ignore boilerplate keywords: heading ids repeat the heading text, and classes in code blocks mark syntax.
            markers &= {"hidden"}
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            markers |= {tag} & BOILERPLATE_TAGS
            # Inside an article, a header is content (the headline) and a nested article is a comment or a teaser.
            if self._open["article"]:
                markers = (markers - {"header"}) | ({tag} & {"article"})
            self._current = Element(
                tag, css_class, bool(markers), self._current, len(self.blocks)
            )
            self._open[tag] += 1
        elif tag == "hr":
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
        elif (
            (markers or tag in NON_TEXT_TAGS)
            and tag not in VOID_TAGS | {"html"}
            and not attributes.endswith("/")
        ):
            self._unseen_tag, self._unseen = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _end_tag(self, tag: str) -> None:
        if self._unseen_tag and self._unseen[tag]:
            self._unseen[tag] -= 1
            if not self._unseen[self._unseen_tag]:
                self._unseen_tag = ""
        elif self._open[tag]:
            self._unseen_tag = ""
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(text)
            self.link_chars.append(min(self._linked, len(text)))
            self.holders.append(self._current)
            self._current.hasher.update(text.encode())
        self._pieces, self._linked = [], 0

    def _close(self) -> str:
        self._end_block()
        element, self._current = self._current, self._current.parent
        self._open[element.tag] -= 1
        element.end = len(self.blocks)
        if element.end > element.first:
            self.elements.append(element)
            if element.parent:
                element.parent.hasher.update(element.hasher.digest())
        return element.tag


def _parse_attributes(attributes: str) -> tuple[str, set[str]]:
    """Return an element's CSS class and the markers that flag it as boilerplate or hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    markers = {
        word.lower() for word in _NAME_WORD.findall(_GENERATED_NAME.sub("", names))
    } & BOILERPLATE_KEYWORDS
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        markers.add("hidden")
    return values.get("class", ""), markers
