"""Parse HTML into text blocks and their enclosing tag paths. Malformed markup is parsed on a best-effort basis."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | <[!?][^>]*+>?
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Standard HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "select small span strike strong sub sup svg time tt u var wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor "
    "sponsored subscribe".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_LAYOUT_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")


@dataclass(slots=True)
class TagPath:
    """A tag path from the document root, shared by all matching elements on a page."""

    parent: "TagPath | None"
    number: int
    tag: str
    in_furniture: bool = False
    in_frame: bool = False
    in_content: bool = False
    elements: int = 0

    @property
    def is_barred(self) -> bool:
        """Whether the markup explicitly excludes this path from the main content."""
        return self.in_furniture or self.in_frame

    def child(self, path_id: int, tag: str, role: str) -> "TagPath":
        """Create a child path. Forms and headers set ``in_frame`` provisionally, since they may wrap the article."""
        in_boilerplate = role == "furniture" or (self.in_furniture and tag != "main")
        in_frame = (
            tag == "form"
            or (role == "header" and not self.in_content)
            or (self.in_frame and role != "content")
        )
        return TagPath(
            self,
            path_id,
            tag,
            in_boilerplate,
            in_frame,
            self.in_content or role == "content",
        )


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with its count of characters inside links."""

    path: TagPath
    text: str
    link_chars: int


def _classify_element(tag: str, raw_attrs: str) -> tuple[str, str]:
    """Return the role ("furniture" for boilerplate, "header", "content" or "") and the class with digits removed."""
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }
    # Heading ids are generated from the heading text, so they do not indicate the element's role.
    hint_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    hints = " ".join(attributes.get(attr, "") for attr in hint_attrs).split()
    hints = [
        set(re.findall("[a-z]+", hint))
        for hint in hints
        if not hint.startswith(_LAYOUT_PREFIXES)
    ]
    words = set().union(*hints)
    css_class = re.sub(r"\d+", "", attributes.get("class", ""))
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if tag in _BOILERPLATE_TAGS or is_hidden:
        return "furniture", css_class
    if tag == "main" or any(hint and hint <= _CONTENT_WORDS for hint in hints):
        return "content", css_class
    if words & _BOILERPLATE_WORDS and tag not in _INLINE_TAGS:
        return "furniture", css_class
    if tag == "header" or "header" in words:
        return "header", css_class
    return "content" if tag == "article" or words & _CONTENT_WORDS else "", css_class


class _BlockParser:
    """Tracks open block-level elements and collects the text between their tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.paths: dict[tuple, TagPath] = {(): TagPath(None, 0, "", elements=1)}
        self._path, self._open = self.paths[()], Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._muted_by = None

    def text(self, text: str) -> None:
        if not self._muted_by:
            self._parts.append(
                text := (
                    unescape(re.sub(r"(?<=&#)\d{9,}", "65533", text))
                    if "&" in text
                    else text
                )
            )
            self._link_chars += len(text) * self._in_link

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("html", "head", "body"):
            return
        role, css_class = (
            _classify_element(tag, raw_attrs)
            if raw_attrs or tag not in ("p", "li", "b")
            else ("", "")
        )
        is_empty = tag in _VOID_TAGS or raw_attrs.endswith("/") and tag != "a"
        if tag in _INLINE_TAGS or self._muted_by in ("select", "svg"):
            self._in_link |= tag == "a" and "href" in raw_attrs.lower()
            self._muted_by = self._muted_by or (
                tag if role == "furniture" and not is_empty else None
            )
            return
        self.flush()
        while not is_empty and (
            self._path.tag == "p" or self._path.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        if not is_empty:
            key = self._path.number, tag, role, css_class
            self._path = self.paths[key] = self.paths.get(key) or self._path.child(
                len(self.paths), tag, role
            )
            self._path.elements += 1
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag == self._muted_by:
            self._muted_by = None
        elif self._open[tag]:
            self.flush()
            self._muted_by = None
            while self._pop() != tag:
                pass
            self._in_link &= tag in _HEADING_TAGS

    def flush(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._path, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _pop(self) -> str:
        tag, self._path = self._path.tag, self._path.parent
        self._open[tag] -= 1
        return tag


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the blocks in document order and the tag paths indexed by ``number``. Parents precede their children."""
    parser, pos = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > pos:
            parser.text(html[pos : match.start()])
        pos, (_, closing_slash, tag, raw_attrs) = match.end(), match.groups()
        if tag and closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attrs)
    parser.text(html[pos:])
    parser.flush()
    return parser.blocks, list(parser.paths.values())
