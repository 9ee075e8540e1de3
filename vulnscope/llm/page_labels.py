"""Build training data for the extractor: rows of `html` with per-block `is_main` labels.

Manually verified main text gives the best labels. Without it, labels can be derived from the crawl
itself: some pages identify the article in their markup, and their text can be reused in synthetic
layouts whose sections are known.
"""

import random
from collections.abc import Callable, Iterable, Iterator
from difflib import SequenceMatcher
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from vulnscope.llm.expressions import text_or_empty
from vulnscope.llm.page_blocks import SECTION_KEYWORDS, Page

# The semantic HTML tag for each boilerplate section.
_BOILERPLATE_TAG_BY_SECTION = {
    "header": "header",
    "menu": "nav",
    "notice": "dialog",
    "advert": "aside",
    "sidebar": "aside",
    "sharing": "menu",
    "form": "form",
    "comments": "aside",
    "footer": "footer",
}
_BOILERPLATE_MARKERS = frozenset(
    f"in {marker}" for marker in (*_BOILERPLATE_TAG_BY_SECTION.values(), "a named part")
)

# Common class names for the article and its wrapper elements.
_ARTICLE_NAMES = "article content entry main post story text body".split()
_WRAPPER_NAMES = "container page wrapper row layout sidebar-left fixed-header".split()
_ARTICLE_MARKERS = (
    {"in article", "around article"},
    {"in main", "around main", "in .main", "around .main"},
)

LabelledPage = tuple[str, list[bool]]

# An HTML fragment that ends on a block boundary, and whether its blocks are main text.
Fragment = tuple[str, bool]


def label_by_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Label pages by aligning their blocks with their known main text, one block per line."""

    def match_blocks(blocks: list[str], lines: list[str]) -> list[bool]:
        labels = [False] * len(blocks)
        for start, _, length in SequenceMatcher(
            None, blocks, lines, False
        ).get_matching_blocks():
            labels[start : start + length] = [True] * length
        return labels

    def align(html: str, text: str) -> Iterator[LabelledPage]:
        blocks = [block.text for block in Page(html).blocks]
        lines = [" ".join(line.split()) for line in text.splitlines() if line.strip()]
        # Align outwards from the longest match to prefer a headline over its duplicate in a menu.
        block_start, line_start, _ = SequenceMatcher(
            None, blocks, lines, False
        ).find_longest_match()
        prefix_labels = match_blocks(
            blocks[:block_start][::-1], lines[:line_start][::-1]
        )[::-1]
        yield html, prefix_labels + match_blocks(
            blocks[block_start:], lines[line_start:]
        )

    return _label_pages(
        pages.select(text_or_empty(html_column), text_or_empty(text_column)), align
    )


def label_by_markup(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Label pages that have an `article` or `main` element, and drop the rest.

    Blocks inside that element are main text unless they are in a section marked as boilerplate.
    """

    def infer_labels(html: str) -> Iterator[LabelledPage]:
        block_features = Page(html).surroundings()
        for markers in _ARTICLE_MARKERS:
            labels = [
                not markers.isdisjoint(features)
                and _BOILERPLATE_MARKERS.isdisjoint(features)
                for features in block_features
            ]
            if any(labels):
                yield html, labels
                return

    return _label_pages(pages.select(text_or_empty(html_column)), infer_labels)


def generate_synthetic_layouts(
    pages: DataFrame, num_layouts: int, html_column: str = "html"
) -> DataFrame:
    """Generate `num_layouts` random pages from each page's words, with and without semantic markup.

    The article and boilerplate are sampled from the same words, so a model can only learn structure.
    """

    def generate_pages(html: str) -> Iterator[LabelledPage]:
        words = [word for block in Page(html).blocks for word in block.text.split()]
        rng = random.Random(html)
        for _ in range(num_layouts if words else 0):
            fragments = list(_RandomLayout(rng, words).page())
            labels = [
                is_main for markup, is_main in fragments for _ in Page(markup).blocks
            ]
            yield "".join(markup for markup, _ in fragments), labels

    return _label_pages(pages.select(text_or_empty(html_column)), generate_pages)


def _label_pages(
    texts: DataFrame, label_fn: Callable[..., Iterable[LabelledPage]]
) -> DataFrame:
    row_type = pa.struct({"html": pa.string(), "is_main": pa.list_(pa.bool_())})

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_rows = zip(*[column.to_pylist() for column in batch.columns])
            rows = [row for args in input_rows for row in label_fn(*args)]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    renamed = texts.toDF(*[f"text_{index}" for index in range(len(texts.columns))])
    sanitized = renamed.select(
        [make_valid_utf8(name).alias(name) for name in renamed.columns]
    )
    return sanitized.mapInArrow(label_batches, "html string, is_main array<boolean>")


class _RandomLayout:
    """A random page whose `style` marks sections with semantic tags, class names or neither."""

    def __init__(self, rng: random.Random, words: list[str]):
        self.chance, self.words = rng, words
        self.style = rng.choice(["tags", "tags", "names", "names", "bare"])

    def page(self) -> Iterator[Fragment]:
        wrapper = self.chance.choice(["div", "div", "div", "form", "span", "span"])
        has_article = self.chance.random() < 0.95
        yield f'<{wrapper} class="{self.chance.choice(_WRAPPER_NAMES)}">', False
        yield from self._some_of("header", "menu", "menu", "notice", "advert", "form")
        row_tag, cell_tag = self.chance.choice(
            [("div", "div"), ("table", "td"), ("span", "span")]
        )
        sidebar = self._some_of("sidebar", "advert", "form")
        columns = [self._article() if has_article else [], sidebar]
        yield f"<{row_tag}>", False
        for column in self.chance.sample(columns, 2):
            yield from [(f"<{cell_tag}>", False), *column, (f"</{cell_tag}>", False)]
        yield f"</{row_tag}>", False
        yield from self._some_of("comments", "sidebar", "advert", "notice")
        yield from self._some_of("footer", share=0.9)

    def _article(self) -> Iterator[Fragment]:
        choice = self.chance.choice
        tag = choice(["article", "article", "main"]) if self.style == "tags" else "div"
        yield self._open(
            tag, _ARTICLE_NAMES if tag == "div" else ["", *_ARTICLE_NAMES[:2]]
        ), False
        if self.chance.random() < 0.9:
            heading_tag = choice(["h1", "h1", "h1", "h2"])
            wrapper = choice(["span", "span", "div", "header"])
            yield f"<{wrapper}><{heading_tag}>{self._text(2, 12)}</{heading_tag}></{wrapper}>", True
        inner_tag = choice(["span", "span", "div", "section"])
        yield self._open(inner_tag, ["", *_ARTICLE_NAMES]), False
        # Without semantic markup, boilerplate nested in the article is identifiable only by its links.
        marked_sections = ("advert", "advert", "advert", "sidebar", "form", "notice")
        nested_sections = (
            ("sharing",) if self.style == "bare" else ("sharing", *marked_sections)
        )
        for _ in range(self.chance.randint(1, 12)):
            yield from self._some_of(*nested_sections, share=0.04)
            yield self._passage(), True
        yield f"</{inner_tag}>", False
        if self.style != "bare":
            yield from self._some_of("comments", "footer", "notice", "menu", share=0.12)
        yield f"</{tag}>", False
        yield from self._some_of("sharing", "comments")

    def _passage(self) -> str:
        template_weights = {
            "<p>{long}</p>": 12,
            "<p>{short}</p>": 3,
            '<p>{long} <a href="#">{short}</a> {long}</p>': 3,
            '<p class="lead">{long}</p>': 1,
            "<div>{long}</div>": 1,
            "<h2>{short}</h2><p>{long}</p>": 2,
            "<section><h3>{short}</h3><p>{long}</p></section>": 1,
            "<ul><li>{short}<li>{long}<li>{short}</ul>": 1,
            "<ol><li>{long}<li>{short}</ol>": 1,
            "<blockquote><p>{long}</p></blockquote>": 1,
            "<pre>{long}</pre>": 1,
            "<table><tr><th>{short}<td>{short}</table>": 1,
        }
        (template,) = self.chance.choices(
            list(template_weights), list(template_weights.values())
        )
        return template.format(short=self._text(1, 6), long=self._text(8, 90))

    def _some_of(self, *sections: str, share: float = 0.4) -> list[Fragment]:
        selected = [section for section in sections if self.chance.random() < share]
        return [
            (self._furniture(section), False)
            for section in self.chance.sample(selected, len(selected))
        ]

    def _furniture(self, section: str) -> str:
        semantic_tag = _BOILERPLATE_TAG_BY_SECTION[section]
        class_names = SECTION_KEYWORDS[section]
        tag = (
            semantic_tag
            if self.style == "tags" and self.chance.random() < 0.6
            else "div"
        )
        links = [
            f'<a href="#">{self._text(1, 4)}</a>'
            for _ in range(self.chance.randint(2, 6))
        ]
        link_list = self.chance.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )
        heading = f"<h3>{self._text(1, 3)}</h3>"
        paragraph = f"<p>{self._text(5, 50)}</p>"
        replies = "".join(
            f"<div><b>{link}</b><p>{self._text(3, 70)}</p></div>" for link in links
        )
        variants = {
            "header": [
                f"<h1>{links[0]}</h1>",
                f"<h1>{self._text(1, 3)}</h1>",
                self._text(1, 8),
            ],
            "menu": [link_list],
            "sharing": [link_list],
            "sidebar": [heading + link_list, heading + paragraph, paragraph],
            "comments": [
                heading + replies,
                replies,
                heading + paragraph * 2,
                paragraph,
            ],
            "footer": [f"© {self._text(2, 20)}", link_list + paragraph, paragraph],
        }.get(
            section, [self._text(3, 40), paragraph, f"{self._text(3, 20)} {links[0]}"]
        )
        content = self.chance.choice(variants)
        if tag == semantic_tag:
            return f"<{tag}>{content}</{tag}>"
        if self.style != "bare" and not content.startswith("<"):
            tag = self.chance.choice(["div", "p"])
        return f"{self._open(tag, class_names)}{content}</{tag}>"

    def _open(self, tag: str, class_names: list[str]) -> str:
        class_name = "" if self.style == "bare" else self.chance.choice(class_names)
        prefix = (
            self.chance.choice(["", "", "", "site-", "post-", "main-"])
            if class_name
            else ""
        )
        return f'<{tag} class="{prefix}{class_name}">'

    def _text(self, min_words: int, max_words: int) -> str:
        words = self.chance.choices(
            self.words, k=self.chance.randint(min_words, max_words)
        )
        # Truncate words so that one very long word is not copied many times into every layout.
        text = " ".join(word[:40] for word in words)
        return escape(text + "." * (len(words) > 7 and self.chance.random() < 0.8))
