"""Tokenize raw HTML into a well-nested stream of block elements and text nodes for wrapper induction.

A stream is a flat list in document order, so deeply nested pages need no recursion. An element is
`[symbol, parent index, role]`, with the page root first, and a text node is
`[TEXT, parent index, text, link character count]`. Nodes are plain lists because they are serialised for a shuffle.
Inline markup is reduced to its text, and scripts, styles and comments are dropped.
"""

import re
from collections import Counter
from html import unescape

TEXT = "#text"
# SUSPECT marks an element whose name only hints at boilerplate. It is resolved later from its content across the host.
PLAIN, PARAGRAPH, SUBHEADING, HEADLINE, ARTICLE, MAIN, HEADER, SUSPECT, FURNITURE = (
    range(9)
)
TEXT_ROLES = (PARAGRAPH, SUBHEADING, HEADLINE)

_ROLE_BY_TAG = {
    **dict.fromkeys(
        "div section center details hgroup table thead tbody tfoot tr td th".split(),
        PLAIN,
    ),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), SUBHEADING),
    **dict.fromkeys("p pre blockquote ul ol li dl dt dd".split(), PARAGRAPH),
    **dict.fromkeys("figure figcaption caption summary address".split(), PARAGRAPH),
    **dict.fromkeys("nav menu aside footer form fieldset dialog".split(), FURNITURE),
    "h1": HEADLINE,
    "article": ARTICLE,
    "main": MAIN,
    "header": HEADER,
}
_CONTROL_TAGS = frozenset("button select label svg canvas audio video object".split())
_BREAK_TAGS = frozenset(["br", "hr"])
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Open elements that a start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or ARIA role that indicate boilerplate rather than article content.
BOILERPLATE_WORDS = frozenset("""
    nav navbar menubar breadcrumb breadcrumbs pager topbar footer contentinfo sidebar aside complementary
    gdpr signup ad ads advert adverts advertisement promo sponsored comment comments replies
    """.split())
# Keywords that often indicate boilerplate, but can also be the topic of an article section.
AMBIGUOUS_WORDS = frozenset("""
    navigation menu pagination toolbar search copyright widget related recommended trending tags
    notice alert dialog modal popup cookie cookies consent newsletter subscribe login share sharing social
    advertising banner sponsor reply discussion
    """.split())
# Keywords that only describe an element's position or layout.
LAYOUT_WORDS = frozenset("""
    top bottom left right side main primary secondary inline site page post posts article articles reader user
    area bar block body box buttons container content form item links list section slot text unit wrap wrapper
    """.split())
_HEADER_WORDS = frozenset(["header", "masthead"])
_BOILERPLATE_HINT_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS
_HINT_WORDS = _BOILERPLATE_HINT_WORDS | _HEADER_WORDS

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def _extract_keywords(name: str) -> set[str]:
    return {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
    } - LAYOUT_WORDS


def classify_tag(tag: str, attribute_text: str) -> tuple[str, int]:
    """Return an element's alignment symbol and the role inferred from its tag and attributes.

    A name marks boilerplate only if it has no other keywords: `comment-list` does, and `has-comments` does not. The id
    of a heading or section is handled separately because it is usually a slug of the title.
    """
    role = FURNITURE if tag in _CONTROL_TAGS else _ROLE_BY_TAG.get(tag, PLAIN)
    if not attribute_text:
        return tag, role
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    title_slug = (
        attributes.pop("id", "")
        if tag == "section" or role in (SUBHEADING, HEADLINE)
        else ""
    )
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    name_keywords = list(map(_extract_keywords, names))
    title_keywords = _extract_keywords(title_slug)
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if (
        is_hidden
        or any(words and words <= _BOILERPLATE_HINT_WORDS for words in name_keywords)
        or title_keywords
        and title_keywords <= BOILERPLATE_WORDS
    ):
        role = role if role == MAIN and not is_hidden else FURNITURE
    elif attributes.get("role") == "main":
        role = MAIN
    elif role == PLAIN and any(
        words and words <= _HEADER_WORDS for words in name_keywords
    ):
        role = HEADER
    elif role == PLAIN and title_keywords.union(*name_keywords) & _HINT_WORDS:
        role = SUSPECT
    first_name = re.sub(r"[^A-Za-z_-]", "", "".join(names[:1]))
    return f"{tag}.{first_name}" if first_name else tag, role


class _StreamBuilder:
    """Builds a well-nested node stream from HTML tokens, repairing missing end tags."""

    def __init__(self) -> None:
        self.nodes = [["page", -1, PLAIN]]
        self._tags = [""]
        self._open = [0]
        self._open_counts = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._in_code = False
        self._muted_tag = ""
        self._muted_count = 0
        self._muted_depth = 0

    def text(self, text: str) -> None:
        if not self._muted_count:
            text = unescape(text)
            self._pieces.append(text)
            if self._in_link:
                self._linked += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _ROLE_BY_TAG:
            self.end_block()
            while self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self._append(*classify_tag(tag, attributes))
            self._tags.append(tag)
            self._open.append(len(self.nodes) - 1)
            self._open_counts[tag] += 1
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif self._muted_count:
            self._muted_count += tag == self._muted_tag
        elif self._is_inline_furniture(tag, attributes):
            self._muted_tag, self._muted_count, self._muted_depth = (
                tag,
                not attributes.endswith("/"),
                len(self._open),
            )
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "code":
            self._in_code = True

    def end(self, tag: str) -> None:
        if tag in _ROLE_BY_TAG:
            self.end_block()
            self._in_link = self._in_code = False
            while self._open_counts[tag] and self._close() != tag:
                pass
        elif self._muted_count and tag == self._muted_tag:
            self._muted_count -= 1
        elif tag == "a":
            self._in_link = False
        elif tag == "code":
            self._in_code = False

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._append(TEXT, text, min(self._linked, len(text)))
            self._pieces, self._linked = [], 0

    def _is_inline_furniture(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element is boilerplate.

        Attributes are ignored inside code, where classes such as `comment` come from a syntax highlighter.
        """
        is_code = self._in_code or self._open_counts["pre"]
        return (
            tag not in _IGNORED_TAGS
            and classify_tag(tag, "" if is_code else attributes)[1] == FURNITURE
        )

    def _append(self, symbol: str, *fields: object) -> None:
        parent = self.nodes[self._open[-1]]
        # Distinguish unnamed containers by their first child.
        if parent is self.nodes[-1] and parent[0] in ("div", "section", "td"):
            parent[0] += f"/{symbol}"
        self.nodes.append([symbol, self._open[-1], *fields])

    def _close(self) -> str:
        self._open.pop()
        if len(self._open) < self._muted_depth:
            self._muted_count = 0
        self._open_counts[self._tags[-1]] -= 1
        return self._tags.pop()


def tokenize_html(html: str) -> list[list]:
    """Return the page's elements and text nodes, with character references decoded and whitespace collapsed."""
    builder = _StreamBuilder()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    builder.text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    return builder.nodes
