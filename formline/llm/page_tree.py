"""Parse a web page into a tree of block nodes, tolerating malformed HTML as a browser would."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline elements continue the current line of text. All other elements start a new block.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements with optional end tags, mapped to the start tags that implicitly close them. Any block closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# Elements whose content is not part of the visible page text.
_IGNORED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video select textarea".split()
)

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu aside footer form button dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search dialog alertdialog".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer sidebar widget related share social "
    "cookie cookies consent notice banner popup modal newsletter subscribe signup login "
    "ad ads advert adverts advertisement promo sponsor sponsored comment comments reply replies disqus".split()
)

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """A block element, or a text node (with an empty tag) holding the text between two block boundaries.

    Attributes:
        marked: Whether the markup identifies this element as boilerplate, such as a menu, footer or ad.
        classes: The element's class names.
        chars: Number of text characters. Once parsing ends, this and the next three fields are subtree totals.
        tags: Number of descendant elements, including links but no other inline markup.
    """

    tag: str
    parent: "Node | None"
    marked: bool = False
    classes: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the visible nodes of a page in document order, starting with the body."""
    builder = _TreeBuilder()
    # Python's parser rejects unknown marked sections, whereas browsers treat them as comments.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_run()
    for node in reversed(builder.nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.link_tags += node.link_tags
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        # One entry per open element: (tag, block node that receives its content, whether the content is visible).
        self._stack = [("body", self.nodes[0], True)]
        self._open = Counter()
        self._run = []
        self._link_chars = 0
        self._link_tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        is_block = tag not in _INLINE_TAGS
        if tag == "a":
            self.handle_endtag("a")
        if is_block and tag not in _IGNORED_TAGS and self._stack[-1][2]:
            self.end_run()
        if tag in _VOID_TAGS:
            return
        if is_block and tag not in _IGNORED_TAGS:
            self._end_implied(tag)

        attributes = {name: value or "" for name, value in attrs}
        _, block, is_visible = self._stack[-1]
        is_boilerplate = self._is_marked(tag, attributes)
        is_visible = (
            is_visible
            and tag not in _IGNORED_TAGS
            and not _is_hidden(attributes)
            and (is_block or not is_boilerplate)
        )
        if is_block and is_visible:
            block = Node(tag, block, is_boilerplate, attributes.get("class", ""))
            self.nodes.append(block)
        self._link_tags += tag == "a" and is_visible
        self._stack.append((tag, block, is_visible))
        self._open[tag] += 1

    def handle_endtag(self, tag):
        if tag in HEADING_TAGS and not self._open[tag]:
            tag = next(
                (heading for heading in sorted(HEADING_TAGS) if self._open[heading]),
                tag,
            )
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            if self._stack[-1][1] is not self._stack[-2][1]:
                self.end_run()
            self._open[self._stack.pop()[0]] -= 1

    def handle_data(self, data):
        if self._stack[-1][2]:
            self._run.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def end_run(self):
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._run).split()):
            link_chars = min(self._link_chars, len(text))
            link_count = self._link_tags
            self.nodes.append(
                Node(
                    "",
                    self._stack[-1][1],
                    False,
                    "",
                    text,
                    len(text),
                    link_chars,
                    link_count,
                    link_count,
                )
            )
        self._run, self._link_chars, self._link_tags = [], 0, 0

    def _end_implied(self, tag: str) -> None:
        while True:
            top_tag, block, is_visible = self._stack[-1]
            innermost_tag = block.tag if is_visible else top_tag
            if innermost_tag != "p" and tag not in _IMPLICITLY_CLOSED_BY.get(
                innermost_tag, ()
            ):
                return
            self.handle_endtag(innermost_tag)

    def _is_marked(self, tag: str, attributes: dict[str, str]) -> bool:
        if not attributes and tag != "header":
            return tag in _BOILERPLATE_TAGS
        class_and_id = _STATE_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        tokens = (
            {token.lower() for token in _NAME_TOKEN_PATTERN.findall(class_and_id)}
            if tag not in HEADING_TAGS
            else set()
        )
        in_content = (
            self._open["article"]
            or self._open["main"]
            or tokens & {"article", "entry", "post", "story"}
        )
        return (
            tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
            or ("header" in (tag, *tokens) and not in_content)
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
