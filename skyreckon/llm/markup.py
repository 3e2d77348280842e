"""Parse HTML, even if malformed, into a flat sequence of tag and text tokens in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Elements that break the flow of text into blocks.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements intended for text rather than page layout.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Elements with no end tag, and elements implicitly closed by the next start tag of the same name.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_AUTO_CLOSE_TAGS = frozenset("a dd dt li option p td th tr".split())
# Tags and class, id or role keywords that indicate boilerplate around or within an article.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object search select svg
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert anuncio anzeige banner
    breadcrumb breadcrumbs comentarios comment commentaires commentlist comments complementary
    consent contentinfo cookie cookies copyright dialog disqus footer gdpr header kommentar
    kommentare masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    publicidad publicite publicité related replies reply seitenleiste share sharing sidebar social
    sponsor sponsored subscribe toolbar werbung""".split()
)
# Class or id keywords that indicate content, and generic ones that only describe layout.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_GENERIC_WORDS = _CONTENT_WORDS | frozenset(
    """area articles bar block body bottom box buttons container form global icons inner item items
    left link links list outer page panel posts primary reader right section side site slot thread
    top unit user widget wrap wrapper""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART_RE = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+|\d+")
_OVERLONG_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, annotated by :func:`parse_page` with its context and content statistics.

    ``labels`` are the words in its class, id and role, or those of the nearest ancestor with any.
    ``block``, ``link`` and ``furniture`` identify the enclosing block, link and boilerplate element,
    which may be the element itself. ``frame`` marks a container that is labelled as content and
    holds much of the prose. ``loose`` marks an element that is neither in a paragraph nor in the
    smallest container of all paragraphs.
    """

    name: str
    parent: Element | None = None
    labels: frozenset[str] = frozenset()
    block: str = ""
    link: Element | None = None
    furniture: Element | None = None
    named_furniture: bool = False
    named_content: bool = False
    frame: bool = False
    loose: bool = False
    words: int = 0
    prose: int = 0
    paragraph_words: int = 0
    headings: int = 0
    has_title: bool = False
    has_main: bool = False


class Token(NamedTuple):
    """A tag, or a run of text if ``tag`` is empty, with the element that it belongs to."""

    tag: str
    text: str
    words: int
    element: Element


class Page(NamedTuple):
    """A parsed page. ``elements`` holds a synthetic root, then each element in document order."""

    tokens: list[Token]
    elements: list[Element]


def parse_page(source: str) -> Page:
    """Parse HTML into tokens and annotated elements.

    Comments, declarations, scripts and styles are skipped, and character references are decoded.
    """
    tokens, (root, *elements) = page = Page(*_tokenize(source))
    for element in reversed(elements):
        element.parent.words += element.words
        element.parent.headings += element.headings
        element.parent.has_title |= element.has_title
        element.parent.has_main |= element.has_main
    for element in elements:
        starts_boilerplate = element.named_furniture and not _wraps_article(
            element, root
        )
        element.furniture = element.parent.furniture or (
            element if starts_boilerplate else None
        )

    for _, _, word_count, element in tokens:
        if word_count and not (element.furniture or element.link):
            element.prose += word_count
            element.paragraph_words += word_count * (element.block in PARAGRAPH_TAGS)
    for element in reversed(elements):
        element.parent.prose += element.prose
        element.parent.paragraph_words += element.paragraph_words

    containers = (e for e in reversed(elements) if e.block not in PARAGRAPH_TAGS)
    content_root = next(
        (e for e in containers if e.paragraph_words == root.paragraph_words), root
    )
    root.loose = content_root is not root and 3 * root.paragraph_words >= root.prose
    for element in elements:
        element.loose = element.parent.loose and element is not content_root
        element.frame = _is_content_container(element, root)
    return page


def _wraps_article(element: Element, root: Element) -> bool:
    """Check whether an element that looks like boilerplate actually contains the article.

    Some sites wrap the whole page in a form, or give articles classes such as "sponsored".
    """
    has_most_words = element.name != "header" and 2 * element.words > root.words
    is_article_like = element.name == "article" or element.headings == root.headings
    return (
        element.has_main
        or has_most_words
        and (element.has_title or is_article_like and element.headings > 0)
    )


def _is_content_container(element: Element, root: Element) -> bool:
    if not element.named_content or element.furniture:
        return False
    if element.name in ("article", "main"):
        return element.has_title or 3 * element.prose >= root.prose
    return element.has_title and 2 * element.prose > root.prose


def _tokenize(source: str) -> tuple[list[Token], list[Element]]:
    current = Element("")
    tokens, elements, open_tags, position = [], [current], Counter(), 0

    def add_text(raw: str) -> None:
        text = (
            html.unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        tokens.append(Token("", text, len(text.split()), current))
        current.words += tokens[-1].words

    def close_element(name: str) -> Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_tags[closed.name] -= 1
            if closed.name == name:
                return closed

    for match in _MARKUP_RE.finditer(source):
        if match.start() > position:
            add_text(source[position : match.start()])
        position = match.end()
        _, slash, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if slash:
            tokens.append(
                Token(name, "", 0, close_element(name) if open_tags[name] else current)
            )
            continue

        if open_tags["p"] and name in BLOCK_TAGS and name != "br":
            close_element("p")
        if name in _AUTO_CLOSE_TAGS and current.name == name:
            close_element(name)
        element = _create_element(name, attributes, current, open_tags)
        elements.append(element)
        tokens.append(Token(name, "", 0, element))
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            current = element
            open_tags[name] += 1
    if position < len(source):
        add_text(source[position:])
    return tokens, elements


def _create_element(
    name: str, attributes: str, parent: Element, open_tags: Counter
) -> Element:
    """Create an element from a start tag, flagging it as boilerplate only on strong evidence.

    It must have a boilerplate tag, be hidden, or match on a whole class name. For example,
    "site-footer" matches, but "related-work", "comments-open" and classes inside code do not.
    """
    label_word_sets = []
    is_hidden = False
    is_main = name == "main"
    for attribute, value in _ATTRIBUTE_RE.findall(attributes) if attributes else ():
        attribute = attribute.lower()
        value = value.strip("\"'")
        is_hidden |= attribute == "hidden"
        is_hidden |= attribute == "style" and "display:none" in value.lower().replace(
            " ", ""
        )
        is_main |= (attribute, value) in (("role", "main"), ("itemprop", "articleBody"))
        for label in value.split() if attribute in ("class", "id", "role") else ():
            label_word_sets.append(
                {part.lower() for part in _NAME_PART_RE.findall(label)}
            )
    labels = frozenset().union(*label_word_sets)

    boilerplate_hints = {name} & _BOILERPLATE_TAGS
    has_content_label = not labels.isdisjoint(_CONTENT_WORDS)
    if label_word_sets and not (
        name in HEADING_TAGS or open_tags["pre"] or open_tags["code"]
    ):
        keyword_sets = (
            set(filter(str.isalpha, words - _GENERIC_WORDS))
            for words in label_word_sets
        )
        boilerplate_hints.update(
            *(words for words in keyword_sets if words <= _BOILERPLATE_WORDS)
        )
    if boilerplate_hints and (
        has_content_label or open_tags["article"] or open_tags["main"]
    ):
        boilerplate_hints.discard("header")
    block = name if name in BLOCK_TAGS and name != "br" else parent.block
    element = Element(
        name,
        parent,
        labels or parent.labels,
        block,
        named_furniture=(is_hidden or bool(boilerplate_hints))
        and name not in ("html", "body"),
        named_content=(has_content_label or name in ("article", "main"))
        and not open_tags["article"],
        headings=int(name in HEADING_TAGS),
        has_title=name == "h1",
        has_main=is_main,
    )
    if block != "h1":
        element.link = element if name == "a" else parent.link
    return element
