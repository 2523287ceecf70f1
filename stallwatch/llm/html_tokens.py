"""Tokenize HTML, including malformed markup, into a flat sequence of tag and text tokens."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Bit flags that a token inherits from its enclosing elements. FURNITURE marks boilerplate.
FURNITURE, HEADER, LINK, HEADLINE, ARTICLE, MAIN = (1 << bit for bit in range(6))

# HTML elements grouped by their role in a page.
PROSE_BLOCKS = frozenset("blockquote br figcaption h1 h2 h3 h4 h5 h6 p pre".split())
LAYOUT_BLOCKS = frozenset(
    """address article aside body caption center dd details dialog div dl dt fieldset figure footer
    form head header hgroup hr html li main menu nav ol section summary table tbody td tfoot th
    thead tr ul""".split()
)
BLOCKS = PROSE_BLOCKS | LAYOUT_BLOCKS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = "iframe noscript script style svg template textarea title".split()
_TAG_FLAGS = {
    **dict.fromkeys(
        "aside button dialog footer form menu nav select".split(), FURNITURE
    ),
    "a": LINK,
    "article": ARTICLE,
    "h1": HEADLINE,
    "header": HEADER,
    "main": MAIN,
}

# Words that sites commonly use in class names, ids and roles.
_BOILERPLATE_WORDS = (
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_HINT_FLAGS = {
    **dict.fromkeys(_BOILERPLATE_WORDS, FURNITURE),
    **dict.fromkeys("article content entry main post story".split(), MAIN),
    "header": HEADER,
}
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_SECTION_BOUNDARY = re.compile(r"(<h1\b)|</?article\b|\Z", re.IGNORECASE)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _SKIPPED_TAGS
}


class Token(NamedTuple):
    """A start or end `tag`, or decoded `text`, with its bit flags (`marks`) and `block` index."""

    tag: str
    text: str
    marks: int
    block: int


def tokenize(page: str) -> list[Token]:
    """Tokenize a page in linear time, skipping comments, scripts, styles and similar elements."""
    tokens, open_elements = [], _OpenElementStack()
    pos = block_id = 0
    while pos < len(page):
        match = _MARKUP.search(page, pos)
        if text := page[pos : match.start() if match else None]:
            text = unescape(_LONG_CHAR_REF.sub(r"&#\1", text))
            tokens.append(Token("", text, open_elements.marks(), block_id))
        if not match:
            break
        pos = match.end()
        is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _END_TAG_PATTERNS:
            if not is_end_tag and not attributes.endswith("/"):
                pos = _END_TAG_PATTERNS[tag].search(page, pos).end()
        elif tag:
            is_main = tag == "main" or (
                tag == "article" and _SECTION_BOUNDARY.search(page, pos)[1]
            )
            flags = (
                open_elements.close(tag)
                if is_end_tag
                else open_elements.open(tag, attributes, is_main)
            )
            block_id += tag in BLOCKS
            tokens.append(Token(tag, "", flags, block_id))
    return tokens


class _OpenElementStack:
    """Stack of currently open elements. `open` and `close` return the flags of the tag itself."""

    def __init__(self):
        self.stack = [("", 0, "")]
        self.counts = Counter()

    def marks(self) -> int:
        return self.stack[-1][1]

    def open(self, tag: str, attributes: str, is_main: bool) -> int:
        """Push an element. Main content, which has the headline, inherits no boilerplate flags."""
        if tag in _VOID_TAGS:
            return self.marks()
        if tag in BLOCKS:
            self.close("p")
        if tag == "a" or (
            tag == self.stack[-1][2] and tag in ("dd", "dt", "li", "td", "th")
        ):
            self.close(tag)
        _, flags, enclosing_block = self.stack[-1]
        if is_main or (tag == "article" and self.counts["form"]):
            flags &= ~(FURNITURE | HEADER)
        elif attributes and tag not in ("html", "body"):
            flags |= _flags_from_attributes(tag, attributes)
        flags |= _TAG_FLAGS.get(tag, 0)
        self.stack.append((tag, flags, tag if tag in BLOCKS else enclosing_block))
        self.counts[tag] += 1
        return flags

    def close(self, tag: str) -> int:
        while self.counts[tag]:
            closed_tag, flags, _ = self.stack.pop()
            self.counts[closed_tag] -= 1
            if closed_tag == tag:
                return flags
        return self.marks()


def _flags_from_attributes(tag: str, attributes: str) -> int:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return FURNITURE
    # Ignore the id of a heading or paragraph: it is an anchor derived from the element's text.
    hint_attributes = (
        ("class", "role") if tag in PROSE_BLOCKS else ("class", "role", "id")
    )
    flags = 0
    for name in " ".join(
        values.get(attribute, "") for attribute in hint_attributes
    ).split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(words):
            for word in words:
                flags |= _HINT_FLAGS.get(word, 0)
    return flags if tag in LAYOUT_BLOCKS else flags & ~MAIN
