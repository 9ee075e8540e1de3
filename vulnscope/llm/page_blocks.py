"""Parse the visible text of an HTML page into DOM leaf blocks and extract their features.

A leaf block is the text between two block-level tags. The single-pass parser tolerates missing,
extra and misnested tags, and runs in linear time on any input.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property
from html import unescape

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# HTML element categories: block-level (split the text into blocks), void (no content), raw text
# (content is not markup) and hidden (content is not rendered as text).
_BLOCK_TAGS = HEADING_TAGS.union(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Other block-level tags close only `p`.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(HEADING_TAGS, {"p", *HEADING_TAGS}),
}

# Matches a comment, tag or declaration. Each may run to the end of input, so nothing is rescanned.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier and taxonomy names, such as `has-sidebar`, which do not describe the element's own role.
_MODIFIER = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S*")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and Python's int() rejects several thousand.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Maximum number of words from the names of a block's nearest ancestors to use as features.
_MAX_NAME_WORDS = 16

# Common names for boilerplate sections, in English, German, French and Spanish.
SECTION_KEYWORDS = {
    "header": "header masthead banner branding logo topbar kopfzeile entete cabecera".split(),
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs pagination toolbar".split(),
    "notice": """cookie cookies consent notice alert alertdialog dialog popup modal disclaimer gdpr
        paywall hinweis avertissement aviso""".split(),
    "advert": """ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo
        werbung anzeige publicite publicidad anuncio""".split(),
    "sidebar": "sidebar side widget related recommended popular trending complementary".split(),
    "sharing": "share sharing social tags teilen partager compartir".split(),
    "form": "newsletter subscribe signup login search suche recherche buscar".split(),
    "comments": """comment comments reply replies discussion responses kommentar kommentare
        commentaire commentaires comentario comentarios""".split(),
    "footer": "footer foot copyright legal colophon contentinfo impressum".split(),
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords
}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header nav".split())

# Tags and names of content containers, whose header belongs to the article rather than the site.
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

# UTF-8 bytes counted as one word in scripts that do not separate words with spaces.
_WORD_BYTES = 9

# A block's DOM relationship to the previous block.
LINK_TYPES = FIRST, SIBLING, NEAR, FAR = range(4)


@dataclass(eq=False)
class Element:
    """A block-level or named inline element, with the `words` in its names and its block range.

    `parent` is the nearest block-level ancestor, and `outer` the nearest ancestor of either kind.
    """

    tag: str
    words: list[str]
    parent: Element | None
    outer: Element | None
    start: int
    end: int = 0


@dataclass
class Block:
    """A leaf block, with its normalized text, element and link density (`link_share`).

    `holder` is the innermost element that contains all of the text, and may be inline.
    """

    text: str
    element: Element
    holder: Element
    link_share: float


class Page:
    """A parsed HTML page, with its `blocks` and `elements` in document order."""

    def __init__(self, html: str):
        root = Element("body", [], None, None, 0)
        self.blocks: list[Block] = []
        self.elements = [root]
        # One stack entry per open tag: (tag, block-level element, is_visible, container).
        self._stack = [("", root, True, root)]
        self._depths = defaultdict(list)
        self._runs, self._linked_chars = [], 0
        # The container of all text in the current block, and the number of tags open throughout it.
        self._holder, self._held_depth = None, 0
        self._read(html.removeprefix("﻿"))
        self._close_from(1)
        self._end_block(root)
        root.end = len(self.blocks)

    def surroundings(self) -> list[list[str]]:
        """Return each block's ancestor features: their tags and the words in their names.

        Elements that wrap the headline can have arbitrary names, such as `has-sidebar`, so their
        features are prefixed with `around` and all others with `in`. Keywords for the same section
        share a feature, so rare keywords carry the same weight as common ones.
        """
        headline = self._headline
        context_by_element = {None: (frozenset(), [])}
        for element in self.elements:
            tags, words = context_by_element[element.outer]
            prefix = "around" if element.start <= headline < element.end else "in"
            name_features = [
                f"{prefix} .{word}" for word in element.words[:_MAX_NAME_WORDS]
            ]
            if element.parent is None or element.tag in _BLOCK_TAGS:
                tags |= {f"{prefix} {element.tag}"}
            if (
                name_features
                and prefix == "in"
                and (keywords := _SECTION_BY_KEYWORD.keys() & element.words)
            ):
                tags |= {
                    "in a named part",
                    *[
                        f"in a named {_SECTION_BY_KEYWORD[keyword]}"
                        for keyword in keywords
                    ],
                }
            context_by_element[element] = (
                tags,
                (name_features + words)[:_MAX_NAME_WORDS],
            )
        block_contexts = (context_by_element[block.holder] for block in self.blocks)
        return [sorted(tags.union(words)) for tags, words in block_contexts]

    def features(self) -> list[list[str]]:
        """Return the ancestor, text and position features of each block."""
        headline = self._headline
        main_container = self._core
        has_article = any(
            element.tag in ("article", "main") for element in self.elements
        )
        article = (
            self.blocks[headline].element.parent if headline >= 0 else self.elements[0]
        )
        block_features = self.surroundings()
        for index, (block, features) in enumerate(zip(self.blocks, block_features)):
            tag = block.element.tag
            parent = block.element.parent
            link_level = (
                "none"
                if not block.link_share
                else "most" if block.link_share > 0.6 else "some"
            )
            word_count = max(
                block.text.count(" "), len(block.text.encode()) // _WORD_BYTES
            )
            features += [
                f"page with article {has_article}",
                f"tag {tag}",
                f"tag {tag} under {parent and parent.tag}",
                f"links {link_level}",
                f"links {link_level} in {tag}",
                f"words {min(word_count.bit_length(), 7)}",
                f"sentence {block.text[-1] in '.!?。！？'}",
                f"copyright {block.text.startswith('©')}",
                f"{_relative_position(index, main_container)} core",
                f"{_relative_position(index, article)} story {headline >= 0} {index >= headline}",
                f"{_relative_position(index, article.parent or article)} story's parent {headline >= 0}",
            ]
        return block_features

    def links(self) -> list[int]:
        """Return each block's DOM relationship to the previous block, as one of `LINK_TYPES`."""
        link_types, prev_ancestors = [], None
        for block in self.blocks:
            parent = block.element.parent or block.element
            ancestors = block.element, parent, parent.parent or parent
            if prev_ancestors is None:
                link_types.append(FIRST)
            elif parent is prev_ancestors[1]:
                link_types.append(SIBLING)
            else:
                link_types.append(
                    NEAR
                    if parent in prev_ancestors or prev_ancestors[1] in ancestors
                    else FAR
                )
            prev_ancestors = ancestors
        return link_types

    @cached_property
    def _headline(self) -> int:
        """The block index of the article headline, or -1 if the page has no `h1` or `h2`.

        Mastheads, sidebars and comments also have headings, so the one nested in the fewest
        boilerplate sections is chosen. Ties go to the last `h1`, since the site name comes first,
        or else the first `h2`. If the page has an `h1`, an `h2` is a candidate only if it is its
        parent's first block and is at or before the start of the main text container.
        """
        h1_indices, h2_indices = (
            [
                index
                for index, block in enumerate(self.blocks)
                if block.element.tag == tag
            ]
            for tag in ("h1", "h2")
        )
        if h1_indices:
            leading_h2_indices = (
                index
                for index in h2_indices
                if self.blocks[index].element.parent.start == index
            )
            h2_indices = [
                index for index in leading_h2_indices if index <= self._core.start
            ]
        candidates = h1_indices[::-1] + h2_indices
        if len(candidates) < 2:
            return max(candidates, default=-1)
        boilerplate_depth = {None: 0}
        for element in self.elements:
            boilerplate_depth[element] = boilerplate_depth[
                element.outer
            ] + self._is_part(element)
        return min(
            candidates, key=lambda index: boilerplate_depth[self.blocks[index].holder]
        )

    def _is_part(self, element: Element) -> bool:
        """Return whether an element's tag or names mark it as a boilerplate section."""
        named_sections = {
            _SECTION_BY_KEYWORD[word]
            for word in element.words
            if word in _SECTION_BY_KEYWORD
        }
        sections = named_sections | (_BOILERPLATE_TAGS & {element.tag})
        if sections != {"header"}:
            return bool(sections)
        parent = element.parent
        return parent is not self._core and _CONTENT_KEYWORDS.isdisjoint(
            [parent.tag, *parent.words]
        )

    @cached_property
    def _core(self) -> Element:
        """The main text container: the element whose children have the most non-link text."""
        char_counts = Counter({self.elements[0]: 0})
        for block in self.blocks:
            char_counts[block.element.parent or block.element] += len(block.text) * (
                1 - block.link_share
            )
        return max(char_counts, key=char_counts.get)

    def _read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag == "br":
                self._add_text(" ")
            elif is_end_tag:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
                )
            elif tag not in ("", "html", "head", "body"):
                self._start_tag(tag, attributes)
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        if text and self._stack[-1][2]:
            if "&" in text:
                text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
            self._runs.append(text)
            if self._depths["a"]:
                self._linked_chars += len(text.strip())
            if not text.isspace():
                if self._holder is None:
                    self._held_depth = len(self._stack)
                self._holder = self._stack[self._held_depth - 1][3]

    def _start_tag(self, tag: str, attributes: str) -> None:
        parsed_attrs = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
        }
        is_hidden = "hidden" in parsed_attrs or _DISPLAY_NONE.search(
            parsed_attrs.get("style", "")
        )
        _, element, is_visible, container = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self._end_block(element)
            while (
                element.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ("p",))
                and not self._depths["template"]
            ):
                self._close_from(self._depths[element.tag][-1])
                _, element, is_visible, container = self._stack[-1]
        if tag in _VOID_TAGS or (tag in _HIDDEN_TAGS and attributes.endswith("/")):
            return
        # Inside code blocks, class names such as `comment` are only for syntax highlighting.
        words = (
            []
            if self._depths["pre"] or self._depths["code"]
            else _extract_name_words(tag, parsed_attrs)
        )
        if words or tag in _BLOCK_TAGS:
            container = Element(tag, words, element, container, len(self.blocks))
            element = container if tag in _BLOCK_TAGS else element
            self.elements.append(container)
        is_visible = is_visible and not is_hidden and tag not in _HIDDEN_TAGS
        self._depths[tag].append(len(self._stack))
        self._stack.append((tag, element, is_visible, container))

    def _end_tag(self, tag: str) -> None:
        """Close an open tag and its descendants. Inline formatting tags never close a block."""
        if depths := self._depths[tag]:
            is_in_same_block = self._stack[depths[-1]][1] is self._stack[-1][1]
            if is_in_same_block or tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS:
                self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag, element, _, container = self._stack.pop()
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self._end_block(element)
            if container is not self._stack[-1][3]:
                container.end = len(self.blocks) + (self._holder is not None)
        self._held_depth = min(self._held_depth, depth)

    def _end_block(self, element: Element) -> None:
        if self._runs and (text := " ".join("".join(self._runs).split())):
            link_density = min(self._linked_chars / len(text), 1)
            self.blocks.append(Block(text, element, self._holder, link_density))
        self._runs, self._linked_chars, self._holder = [], 0, None


def _extract_name_words(tag: str, attributes: dict[str, str]) -> list[str]:
    """Extract the words in an element's `class`, `role`, `itemprop`, `id` and custom tag name.

    The ids of headings and inline elements are skipped, since they usually derive from the text.
    """
    names = [
        attributes[name] for name in ("class", "role", "itemprop") if name in attributes
    ]
    if "-" in tag:
        names.append(tag)
    if "id" in attributes and tag in _BLOCK_TAGS and tag not in HEADING_TAGS:
        names.append(attributes["id"])
    words = [
        word.lower()
        for name in names
        for word in _NAME_WORD.findall(_MODIFIER.sub("", name))
    ]
    return (
        [word for word in words if word != "header"] if tag in HEADING_TAGS else words
    )


def _relative_position(index: int, element: Element) -> str:
    return (
        "before"
        if index < element.start
        else "within" if index < element.end else "after"
    )
