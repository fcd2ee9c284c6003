"""Tokenise HTML into a flat sequence of tags and text, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")

BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
INLINE_TAGS = frozenset(
    "a abbr b cite code em i img mark q small span strong sub sup u".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# These elements are implicitly closed by the next start tag of the same name.
SIBLING_TAGS = frozenset("dd dt li td th tr".split())
# The content of these elements is neither parsed as markup nor rendered as page text.
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar social
    sponsor sponsored subscribe widget""".split()
)
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# Classes such as 'has-sidebar' or 'tag-cookies' don't describe the element's own role.
QUALIFIERS = frozenset("category closed has no open tag with without".split())
# Boilerplate that may contain the article: some sites wrap it in a form or a div labelled 'sidebar'.
FRAME = "frame"
# An element with a headline and this many words contains more than a title, byline and teaser.
MIN_ARTICLE_WORDS = 80


class Token(NamedTuple):
    """A tag, or text with its word count. A boilerplate element collapses to one 'furniture' tag."""

    kind: str
    position: int
    ends_block: bool = False
    text: str = ""
    words: int = 0


@dataclass(slots=True)
class _Element:
    name: str
    start: int
    end: int
    block: str = ""
    furniture: str = ""
    in_article: bool = False
    has_headline: bool = False
    words: int = 0


class Page:
    """A parsed page, with its `tokens` and the source span `declared` as content by its markup.

    `headed` is the span of the innermost element containing a headline and body text, unless it
    covers all the text. It is the only content signal on pages without semantic tags or classes.

    On pages with no declared content, `FRAME` wrappers around a headline are not treated as
    boilerplate if they contain most of the words.
    """

    def __init__(self, source: str):
        self._read(source, set())
        if self.declared is None and self._around_headline:
            baseline_word_count = self._stack[0].words
            self._read(source, self._around_headline)
            if self._stack[0].words <= 2 * baseline_word_count:
                self._read(source, set())

    def _read(self, source: str, allowed_wrapper_offsets: set[int]) -> None:
        self._open_frames = allowed_wrapper_offsets
        self._around_headline: set[int] = set()
        self.tokens: list[Token] = []
        self._length = len(source)
        self._stack = [_Element("", 0, len(source))]
        self._open_names = Counter()
        self._containers: list[_Element] = []
        self._with_headline: list[_Element] = []
        position = 0
        while markup := MARKUP_PATTERN.search(source, position):
            self._text(source[position : markup.start()], position)
            position = markup.end()
            closing_slash, name, attributes = markup.groups()
            if name is None:
                continue
            name = name.lower()
            if closing_slash:
                self._end_tag(name, markup.start())
            elif name in RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = RAW_TEXT_END_PATTERNS[name].search(source, position).end()
            else:
                self._start_tag(name, attributes, markup.start(), position)
        self._text(source[position:], position)
        while len(self._stack) > 1:
            self._close(self._stack[-1].name, len(source))
        self.declared = self._main_container()
        self.headed = self._story()

    def _text(self, raw: str, position: int) -> None:
        if raw and not self._stack[-1].furniture:
            text = (
                html.unescape(OVERLONG_CHAR_REF_PATTERN.sub(_truncate_char_ref, raw))
                if "&" in raw
                else raw
            )
            # Assume ten characters per word for languages written without spaces.
            word_count = max(len(text.split()), len(text.strip()) // 10)
            self._stack[-1].words += word_count
            kind = "link text" if self._open_names["a"] else "text"
            self.tokens.append(Token(kind, position, False, text, word_count))

    def _start_tag(self, name: str, attributes: str, start: int, end: int) -> None:
        block = self._stack[-1].block
        if name in BLOCK_TAGS and name != "br":
            if block == "p" or block == name and name in SIBLING_TAGS:
                self._close(block, start)
            block = name
        parent = self._stack[-1]
        labels = (
            _get_element_labels(name, attributes)
            if attributes and name not in ("html", "body")
            else set()
        )
        is_boilerplate = (
            "hidden" in labels
            or end not in self._open_frames
            and (
                name in BOILERPLATE_TAGS
                or not BOILERPLATE_WORDS.isdisjoint(labels)
                or (name == "header" or "header" in labels)
                and not parent.in_article
            )
        )
        if name == "h1" and parent.furniture == FRAME and not is_boilerplate:
            for element in reversed(self._stack):
                if not element.furniture or element.start in self._around_headline:
                    break
                self._around_headline.add(element.start)
        resets_boilerplate = (
            name == "main" or name == "article" and parent.furniture == FRAME
        )
        inherited_boilerplate = "" if resets_boilerplate else parent.furniture
        if not inherited_boilerplate:
            kind = "furniture" if is_boilerplate else _get_tag_kind(name)
            self.tokens.append(Token(kind, start, name in BLOCK_TAGS))
        if name in VOID_TAGS or attributes.endswith("/") and name not in BLOCK_TAGS:
            return
        boilerplate_kind = inherited_boilerplate
        if is_boilerplate and inherited_boilerplate in ("", FRAME):
            boilerplate_kind = (
                FRAME
                if name == "form" or name == "div" and "sidebar" in labels
                else name
            )
        is_container = (
            not boilerplate_kind
            and name in BLOCK_TAGS
            and CONTENT_WORDS & {name, *labels}
        )
        in_article = parent.in_article or name == "article"
        element = _Element(
            name, end, self._length, block, boilerplate_kind, in_article, name == "h1"
        )
        self._stack.append(element)
        self._open_names[name] += 1
        if is_container:
            self._containers.append(element)

    def _end_tag(self, name: str, position: int) -> None:
        element = (
            self._close(name, position) if self._open_names[name] else self._stack[-1]
        )
        if not element.furniture:
            self.tokens.append(
                Token(f"/{_get_tag_kind(name)}", position, name in BLOCK_TAGS)
            )

    def _close(self, name: str, position: int) -> _Element:
        """Close the innermost open element with this name, along with any unclosed descendants."""
        while True:
            element = self._stack.pop()
            element.end = position
            self._open_names[element.name] -= 1
            if not element.furniture:
                self._stack[-1].words += element.words
                if element.has_headline:
                    self._stack[-1].has_headline = True
                    self._with_headline.append(element)
            if element.name == name:
                return element

    def _main_container(self) -> range | None:
        """Return the span of the main content container, preferring articles, then word count.

        A candidate must be an article with a headline or contain at least half of the page's words.
        """
        min_words = self._stack[0].words / 2
        candidates = [
            c
            for c in self._containers
            if c.words and (c.words >= min_words or _is_article_with_headline(c))
        ]
        if not candidates:
            return None
        best = max(
            candidates,
            key=lambda c: (_is_article_with_headline(c), c.name == "article", c.words),
        )
        return range(best.start, best.end)

    def _story(self) -> range | None:
        root = self._stack[0]
        min_words = min(root.words / 2, max(MIN_ARTICLE_WORDS, root.words / 5))
        candidates = (
            e for e in self._with_headline if e.name != "h1" and e.words >= min_words
        )
        article = next(candidates, root)
        return range(article.start, article.end) if article.words < root.words else None


def _is_article_with_headline(element: _Element) -> bool:
    return element.name == "article" and element.has_headline


def _get_tag_kind(name: str) -> str:
    return name if name in BLOCK_TAGS or name in INLINE_TAGS else "other"


def _truncate_char_ref(reference: re.Match) -> str:
    """Truncate to eight digits (still out of range) to avoid Python's integer parsing limit."""
    return "&#" + (reference[1].lstrip("0") or "0")[:8]


def _get_element_labels(tag: str, attributes: str) -> set[str]:
    """Return an element's class, id, role and itemprop keywords, plus 'hidden' if not displayed."""
    labels = set()
    for name, *value_groups in ATTRIBUTE_PATTERN.findall(attributes.lower()):
        value = "".join(value_groups)
        # Ignore heading IDs, which only repeat the heading text.
        if (
            name in ("class", "role", "itemprop")
            or name == "id"
            and not tag[1:].isdigit()
        ):
            for label in value.split():
                words = label.replace("_", "-").split("-")
                if QUALIFIERS.isdisjoint(words):
                    labels.update(
                        word for word in words if word != "hidden" or word == label
                    )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            labels.add("hidden")
    return labels
