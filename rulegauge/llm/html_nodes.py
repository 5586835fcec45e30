"""Parse an HTML page into a flat list of block elements and text nodes."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?<!tag-)(?<!category-)"
    r"(ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo"
    r"|cookies?|foot(er)?|masthead|menu|nav(bar|igation)?|newsletter|notices?|popup|promo|related"
    r"|repl(y|ies)|share|side(bar)?|social|sponsor\w*|subscribe)(?![a-z])"
)
_BOILERPLATE_ROLES = {"alert", "alertdialog", "dialog", "menubar", "search", "toolbar"}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")

# Classes that identify the article on pages that do not use the `article` tag.
ARTICLE_CLASSES = {"article", "entry", "hentry", "post", "story"}

_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")

# Confidence levels for classifying an element as boilerplate.
UNMARKED, SUSPECTED, DECLARED = range(3)


@dataclass(slots=True)
class Node:
    """An element, or a text node if `tag` is empty. Its subtree spans from its index to `end`.

    `end` is exclusive, and `furniture` is the node's boilerplate confidence level.
    """

    parent: int
    end: int
    tag: str = ""
    classes: str = ""
    furniture: int = UNMARKED
    text: str = ""
    link_chars: int = 0
    links: int = 0


class _NodeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, 1, "body")]
        self._path, self._open = [0], Counter()
        self._run = []
        self._in_link = False
        self._links = 0
        self._link_chars = 0
        self._after_break = False
        # The inline element or control being skipped, and counts of the tags open inside it.
        self._skipped = ""
        self._open_in_skipped = Counter()

    def _furniture(self, tag: str, attributes: dict[str, str | None]) -> int:
        if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
            return DECLARED
        names = ""
        if attributes:
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            ):
                return DECLARED
            # Ignore heading ids, which only repeat the heading text (e.g. "side-effects").
            attr_keys = (
                ("class", "role") if tag in HEADINGS else ("class", "id", "role")
            )
            names = " ".join(filter(None, map(attributes.get, attr_keys)))
            names = _CAMEL_CASE_PATTERN.sub("-", names).lower()
        is_header = tag == "header" or not {"header", "site-header"}.isdisjoint(
            names.split()
        )
        if is_header and not self._is_in_article():
            return DECLARED
        is_suspect = tag == "form" or attributes.get("aria-hidden") == "true"
        return (
            SUSPECTED if is_suspect or _BOILERPLATE_PATTERN.search(names) else UNMARKED
        )

    def _is_in_article(self) -> bool:
        parent_classes = set(self.nodes[self._path[-1]].classes.split())
        return bool(
            self._open["article"]
            or self._open["main"]
            or parent_classes & ARTICLE_CLASSES
        )

    def _is_inline_furniture(
        self, tag: str, attrs: list[tuple[str, str | None]]
    ) -> bool:
        is_plain_inline = tag in ("ins", "span") and not self._open["pre"]
        return is_plain_inline and self._furniture(tag, dict(attrs)) != UNMARKED

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            counts = {
                "link_chars": min(self._link_chars, len(text)),
                "links": self._links,
            }
            self.nodes.append(
                Node(self._path[-1], len(self.nodes) + 1, text=text, **counts)
            )
        self._run, self._links, self._link_chars = [], 0, 0

    def _end_element(self) -> str:
        self._end_run()
        node = self.nodes[self._path.pop()]
        node.end, self._in_link = len(self.nodes), False
        self._open[node.tag] -= 1
        return node.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped:
            self._open_in_skipped[tag] += tag not in _VOID_TAGS
        elif tag == "a":
            self._in_link = "href" in dict(attrs)
            self._links += self._in_link
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_run()
        elif tag == "br":
            self._run.append(" ")
            self._after_break = True
        elif tag in _SKIPPED_TAGS or self._is_inline_furniture(tag, attrs):
            self._skipped, self._open_in_skipped = tag, Counter([tag])
        elif tag in _BLOCK_TAGS:
            self._end_run()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current := self.nodes[self._path[-1]].tag
            ) == "p" or current in tags_to_close:
                self._end_element()
            attributes = dict(attrs)
            node_fields = attributes.get("class") or "", self._furniture(
                tag, attributes
            )
            self.nodes.append(Node(self._path[-1], 0, tag, *node_fields))
            self._path.append(len(self.nodes) - 1)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._skipped and self._open_in_skipped[tag]:
            self._open_in_skipped[tag] -= 1
            if not self._open_in_skipped[self._skipped]:
                self._skipped = ""
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._skipped = ""
            self._end_run()
            while self._open[tag] and self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._run.append(data)
            self._link_chars += len(data) * self._in_link
            self._after_break &= data.isspace()

    def _drop_endless_markup(self) -> str:
        """Drop a buffered unterminated tag or comment and return the text after its first ">"."""
        if not _MARKUP_PATTERN.match(self.rawdata):
            return ""
        remainder, self.rawdata = self.rawdata.partition(">")[2], ""
        return remainder

    def close(self) -> None:
        # HTMLParser would emit unterminated markup as text and take quadratic time doing so.
        # Resume once per construct that can be left open, then discard the remainder as markup.
        for _ in ("single quote", "double quote", "comment"):
            self.feed(self._drop_endless_markup())
        self._drop_endless_markup()
        super().close()
        while self._path:
            self._end_element()


def parse_nodes(html: str) -> list[Node]:
    """Return the body and its descendants in document order, repairing unclosed and stray tags.

    Inline markup does not split a text node. Scripts, styles and controls are skipped.
    """
    parser = _NodeParser()
    # HTMLParser raises on unknown marked sections and overlong numeric character references.
    parser.feed(
        re.sub(r"&#(?=\d{20})0*(\d{1,8})\d*", r"&#\1", html.replace("<![", "<!-["))
    )
    parser.close()
    return parser.nodes
