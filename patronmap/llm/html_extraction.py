"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decaying weights.
An element's score is discounted by its link density. The best container is kept, along with the siblings that continue
its text. Paragraphs far from the headline are down-weighted, so that a long comment thread doesn't outscore a short
article. Boilerplate that can be identified by tag, role, class or caption is excluded before scoring.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.llm.batches import split_batches
from patronmap.llm.tables import limit_batch_bytes, text_or_empty

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
GENERATED_NAME_PATTERN = re.compile(r"(?<![^\W_])[a-zA-Z]*+\d++[a-zA-Z][^\W_]*")
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist dialog object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
TEXT_GROUP_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
CONTAINER_TAGS = frozenset(
    "article center details div fieldset hr main section td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | TEXT_GROUP_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
IMPLICITLY_CLOSED_BY = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}

# Keywords in a class, id or role that indicate boilerplate, and those that indicate main content.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr masthead
    menu modal nav navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    responses share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_NAMES = frozenset("article body content entry main post story".split())
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
STATE_SUFFIXES = ("-closed", "-disabled", "-enabled", "-open")
# Position prefixes and layout suffixes that authors concatenate with those keywords, as in "topnav" and "cookiebar".
POSITION_PREFIX_PATTERN = re.compile(
    "^(?:bottom|global|left|main|page|reader|right|site|top|user)"
)
LAYOUT_SUFFIX_PATTERN = re.compile(
    "(?:area|bar|block|box|container|links|list|section|slot|unit|wrap|wrapper)$"
)
# Captions shown above ads, comments and teasers, in English, German, French and Spanish.
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?:\d+ )?(?:advertisement|sponsored(?: content| links)?|(?:reader )?comments|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|anzeige|werbung|kommentare|publicité|commentaires|publicidad|comentarios)"
    r"(?: \(\d+\))?:?",
    re.IGNORECASE,
)

ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS, PROSE_CHARS = 25, 80
CONTENT_BONUS, HEADLINE_WEIGHT = 10, 3
OPENING_PARAGRAPHS, DISTANT_SHARE = 2, 0.1
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
MAX_LINK_DENSITY = 0.5


@dataclass(eq=False)
class _Element:
    """An HTML element. ``parent`` indexes the page's element list. Counts include descendants once aggregated."""

    tag: str
    parent: int
    classes: str = ""
    hidden: bool = False
    furniture: bool = False
    content: bool = False
    has_blocks: bool = False
    landmarks: int = 0
    chars: int = 0
    link_chars: int = 0
    first_block: _TextBlock | None = None
    headed: bool = False
    prose_points: float = 0.0
    own_points: float = 0.0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def score(self) -> float:
        """The content score, discounted by link density. Prose directly under a headline gets extra weight."""
        bonus = (
            CONTENT_BONUS * self.content
            + HEADLINE_WEIGHT * self.headed * self.prose_points
        )
        weight = 2 if self.tag == "article" else 1
        return (
            weight * (self.points + bonus) * (1 - self.link_density)
            if self.points
            else 0.0
        )


@dataclass(eq=False)
class _TextBlock:
    """A run of text uninterrupted by block-level tags, with the index of its containing element."""

    element: int
    text: str
    link_chars: int


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield (kind, tag or text, attributes) per ``start`` tag, ``end`` tag and ``text``, skipping raw text like scripts."""
    pos = 0
    while markup := MARKUP_PATTERN.search(page, pos):
        if markup.start() > pos:
            yield "text", page[pos : markup.start()], ""
        pos, tag = markup.end(), (markup[2] or "").lower()
        if tag in RAW_TEXT_TAGS and not markup[1] and not markup[3].endswith("/"):
            closing_tag = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                page, pos
            )
            pos = closing_tag.start() if closing_tag else len(page)
        elif tag:
            yield "end" if markup[1] else "start", tag, markup[3]
    yield "text", page[pos:], ""


def _build_element(
    tag: str, attributes: str, parent: int, in_article: bool
) -> _Element:
    element = _Element(
        tag, parent, hidden=tag in NON_TEXT_TAGS, content=tag in ("article", "main")
    )
    names = set(tag.split("-")) if "-" in tag else {tag} & BOILERPLATE_TAGS
    if attributes:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        element.classes = attrs.get("class", "")
        labels = GENERATED_NAME_PATTERN.sub(
            "",
            " ".join(
                attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
            ),
        )
        base_labels = (
            label
            for label in labels.split()
            if not (
                label.startswith(MODIFIER_PREFIXES) or label.endswith(STATE_SUFFIXES)
            )
        )
        for name in map(str.lower, NAME_PART_PATTERN.findall(" ".join(base_labels))):
            unprefixed = POSITION_PREFIX_PATTERN.sub("", name)
            names |= {name, unprefixed, LAYOUT_SUFFIX_PATTERN.sub("", unprefixed)}
        element.hidden |= "hidden" in attrs or attrs.get("aria-hidden") == "true"
        element.hidden |= bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    names -= {"header"} if in_article or names & CONTENT_NAMES - {"main"} else set()
    element.furniture = tag not in HEADING_TAGS and bool(
        names & BOILERPLATE_NAMES or names & BOILERPLATE_TAGS
    )
    element.content |= bool(names & CONTENT_NAMES)
    return element


class _ParsedPage:
    """The block-level elements and text blocks of a page, in document order. Malformed markup is tolerated."""

    def __init__(self, page: str) -> None:
        self.elements = [_Element("body", -1)]
        self.blocks = []
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._inline_furniture = []
        self._has_own_text = False
        for kind, value, attributes in _tokens(page):
            if kind == "start":
                self._start(value, attributes)
            elif kind == "end":
                self._end(value)
            elif not self._current.hidden:
                self._text(
                    html.unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", value))
                )
        self._end_block()

    @property
    def _current(self) -> _Element:
        return self.elements[self._open[-1]]

    def _text(self, text: str) -> None:
        self._pieces.append(text)
        if text.strip():
            self._after_break = False
            self._has_own_text |= not self._inline_furniture
        if self._in_link:
            self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        """Flush the block. Inline boilerplate is dropped only if it fills the block, as it may be part of a sentence."""
        if self._has_own_text:
            self.blocks.append(
                _TextBlock(
                    self._open[-1],
                    " ".join("".join(self._pieces).split()),
                    self._link_chars,
                )
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False
        self._inline_furniture, self._has_own_text = [], False

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._current.hidden:
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag in BLOCK_TAGS:
            while (
                (open_tag := self._current.tag) == "p"
                or open_tag in HEADING_TAGS
                or tag in IMPLICITLY_CLOSED_BY.get(open_tag, "").split()
            ):
                self._end(open_tag)
            if not self._current.hidden:
                self._end_block()
                self._current.has_blocks = True
        if tag in VOID_TAGS or (tag not in BLOCK_TAGS and attributes.endswith("/")):
            return
        element = _build_element(
            tag,
            attributes,
            self._open[-1],
            self._open_tags["article"] + self._open_tags["main"] > 0,
        )
        element.hidden |= self._current.hidden
        is_widget = (
            element.furniture
            and "-" in tag
            and not element.hidden
            and self._current.tag not in PARAGRAPH_TAGS
        )
        if is_widget:
            self._end_block()
        if (
            tag in BLOCK_TAGS
            or is_widget
            or (element.hidden and tag not in ("html", "body"))
        ):
            self._open.append(len(self.elements))
            self._open_tags[tag] += 1
            self.elements.append(element)
        elif self._inline_furniture[-1:] == [tag] or (
            element.furniture and tag not in ("html", "body")
        ):
            if self._current.tag not in HEADING_TAGS and self._current.tag != "pre":
                self._inline_furniture.append(tag)

    def _end(self, tag: str) -> None:
        if self._inline_furniture[-1:] == [tag]:
            self._inline_furniture.pop()
        self._in_link &= tag not in ("a", "li", "td", "nav", "div", "header")
        if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            tag = self._current.tag
        while self._open_tags[tag]:
            closed = self._current
            if not closed.hidden:
                self._end_block()
            self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break


def _iter_ancestors(elements: list[_Element], block: _TextBlock) -> Iterator[_Element]:
    """Yield the elements that contain a block, from the innermost to the body."""
    index = block.element
    while index >= 0:
        yield elements[index]
        index = elements[index].parent


def _aggregate_element_counts(
    elements: list[_Element], blocks: list[_TextBlock]
) -> None:
    """Set each element's first block and its counts of characters, link characters and landmarks (``main``, ``h1``)."""
    for element in elements:
        element.chars, element.link_chars, element.landmarks = (
            0,
            0,
            int(element.tag in ("main", "h1")),
        )
        element.first_block = None
    for block in blocks:
        elements[block.element].chars += len(block.text)
        elements[block.element].link_chars += block.link_chars
        for element in takewhile(
            lambda ancestor: ancestor.first_block is None,
            _iter_ancestors(elements, block),
        ):
            element.first_block = block
    for element in reversed(elements[1:]):
        parent = elements[element.parent]
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.landmarks += element.landmarks


def _mark_unnamed_boilerplate(
    elements: list[_Element], blocks: list[_TextBlock]
) -> None:
    """Mark containers as boilerplate if they start with a caption like "Advertisement" or wrap a form in little text."""

    def mark_boilerplate(container: _Element) -> None:
        container.furniture |= container.tag in ("div", "section") and not (
            container.landmarks or container.content
        )

    for caption in (
        block
        for block in blocks
        if BOILERPLATE_CAPTION_PATTERN.fullmatch(block.text) and not block.link_chars
    ):
        for container in _iter_ancestors(elements, caption):
            may_be_article = (
                2 * container.chars > elements[0].chars
                and elements[caption.element].tag not in HEADING_TAGS
            )
            if container.first_block is not caption or may_be_article:
                break
            mark_boilerplate(container)
            if container.chars > len(caption.text):
                break
    for form in elements:
        if (
            form.tag == "form"
            and elements[form.parent].chars - form.chars < PROSE_CHARS
        ):
            mark_boilerplate(elements[form.parent])


def _drop_boilerplate_blocks(
    elements: list[_Element], blocks: list[_TextBlock]
) -> list[_TextBlock]:
    """Drop blocks inside boilerplate. Forms and layout wrappers around a landmark and most of the text are exempt."""
    _aggregate_element_counts(elements, blocks)
    _mark_unnamed_boilerplate(elements, blocks)
    in_boilerplate = [False]
    for element in elements[1:]:
        wraps_page = element.landmarks and 2 * element.chars > elements[0].chars
        is_exempt = wraps_page and element.tag not in BOILERPLATE_TAGS - {"form"}
        in_boilerplate.append(
            in_boilerplate[element.parent] or (element.furniture and not is_exempt)
        )
    return [block for block in blocks if not in_boilerplate[block.element]]


def _flag_near_headline(
    elements: list[_Element], blocks: list[_TextBlock]
) -> list[bool]:
    """Flag the elements within the lowest common ancestor of the headline and the opening paragraphs after it.

    All elements are flagged if the page has no headline, several headlines, or too few such paragraphs. Content
    elements with their own title are also flagged, since the headline may be just the site name.
    """
    headline_indices = [
        i
        for i, block in enumerate(blocks)
        if elements[block.element].tag == "h1" and not block.link_chars
    ]
    following_blocks = (
        blocks[headline_indices[0] + 1 :] if len(headline_indices) == 1 else []
    )
    prose_blocks = [
        block
        for block in following_blocks
        if len(block.text) - block.link_chars >= PROSE_CHARS
    ]
    if len(prose_blocks) < OPENING_PARAGRAPHS:
        return [True] * len(elements)
    opening_ancestors = set(
        _iter_ancestors(elements, prose_blocks[OPENING_PARAGRAPHS - 1])
    )
    common_ancestor = next(
        ancestor
        for ancestor in _iter_ancestors(elements, blocks[headline_indices[0]])
        if ancestor in opening_ancestors
    )
    near_headline = [common_ancestor is elements[0]]
    for element in elements[1:]:
        is_titled_content = (
            element.content
            and element.chars > 0
            and elements[element.first_block.element].tag == "h2"
        )
        near_headline.append(
            element is common_ancestor
            or is_titled_content
            or near_headline[element.parent]
        )
    return near_headline


def _propagate_scores(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    block_counts = Counter(block.element for block in blocks)
    near_headline = _flag_near_headline(elements, blocks)
    for block in blocks:
        block_element = elements[block.element]
        length = len(block.text)
        comma_count = sum(map(block.text.count, ",，、،"))
        points = 1 + comma_count + min(length / 100, 3)
        points *= min(length / FULL_PARAGRAPH_CHARS, 1) * (
            1 - block.link_chars / length
        )
        is_container = (
            block_element.has_blocks
            or block_element.content
            or block_counts[block.element] > 1
            or block_element.parent < 0
        )
        index = (
            block.element
            if is_container and block_element.tag not in PARAGRAPH_TAGS
            else block_element.parent
        )
        elements[index].own_points += points
        if block_element.tag == "h1":
            elements[
                (
                    elements[index].parent
                    if elements[index].tag in ("header", "hgroup")
                    else index
                )
            ].headed = True
        elif length >= PROSE_CHARS:
            elements[index].prose_points += points
        points *= 1 if near_headline[block.element] else DISTANT_SHARE
        for weight in ANCESTOR_SCORE_WEIGHTS:
            elements[index].points += points * weight
            if (index := elements[index].parent) < 0:
                break
    for element in reversed(elements[1:]):
        if (wrapper := elements[element.parent]).chars == element.chars:
            wrapper.own_points += element.own_points


def _find_best_container(elements: list[_Element]) -> _Element:
    """Return the top-scoring element, expanded to its enclosing article, list container or plain wrapper."""
    best = max(elements, key=lambda element: element.score)
    ancestor = best
    while ancestor.parent >= 0 and ancestor.tag != "article":
        ancestor = elements[ancestor.parent]
    if ancestor.tag == "article":
        return ancestor
    while best.parent >= 0 and (
        elements[best.parent].chars == best.chars or best.tag in TEXT_GROUP_TAGS
    ):
        best = elements[best.parent]
    return best


def _is_content_sibling(
    elements: list[_Element], sibling: _Element, best: _Element
) -> bool:
    """Return whether a sibling of the best container is part of the same article.

    A sibling with the same tag and classes qualifies if they are distinctive, or if it lies between the headline and
    the best container. A dissimilar one that starts with a minor heading is a sidebar, however much prose it has.
    """
    if sibling.first_block is None:
        return False
    sibling_first_tag, best_first_tag = (
        elements[element.first_block.element].tag for element in (sibling, best)
    )
    same_tag_and_classes = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    meets_threshold = sibling.own_points * (1 - sibling.link_density) >= max(
        SIBLING_POINTS, SIBLING_SHARE * best.points
    )
    if best.tag == "article":
        return same_tag_and_classes and meets_threshold
    is_intro = (
        elements[best.parent].headed
        and sibling.first_block.element < best.first_block.element
    )
    if same_tag_and_classes and sibling.own_points:
        if (
            best.classes
            or best.tag == "section"
            or (is_intro and best.parent > 0 and best_first_tag not in HEADING_TAGS)
        ):
            return True
    elif (
        best_first_tag == "h1"
        and sibling_first_tag in HEADING_TAGS - {"h1", "h2", sibling.tag}
        and not sibling.content
    ):
        return False
    return meets_threshold or (
        sibling.tag in PARAGRAPH_TAGS | TEXT_GROUP_TAGS
        and sibling.link_density < MAX_LINK_DENSITY / 2
    )


def _find_missing_headline(
    page: _ParsedPage,
    blocks: list[_TextBlock],
    article_blocks: list[_TextBlock],
    best: _Element,
) -> list[_TextBlock]:
    """Find the headline for an article that lacks one, ignoring linked headlines, which are usually the site name.

    The candidates are the last of ``blocks`` before the article and the blocks in the best container's own ``header``,
    which is classified as the site header when it is outside an ``article`` element.
    """
    elements = page.elements
    if not article_blocks or any(
        elements[block.element].tag == "h1" for block in article_blocks
    ):
        return []

    def is_in_container_header(block: _TextBlock) -> bool:
        header = elements[elements[block.element].parent]
        return (
            header.tag == "header"
            and header.parent > 0
            and elements[header.parent] is best
        )

    candidates = blocks[: blocks.index(article_blocks[0])][-1:]
    candidates += filter(
        is_in_container_header, page.blocks[: page.blocks.index(article_blocks[0])]
    )
    return [
        block
        for block in candidates
        if elements[block.element].tag == "h1" and not block.link_chars
    ][-1:]


def main_text(page: str) -> str:
    """Extract the article text from a single HTML page."""
    parsed = _ParsedPage(page)
    elements = parsed.elements
    blocks = _drop_boilerplate_blocks(parsed.elements, parsed.blocks)
    _aggregate_element_counts(elements, blocks)
    _propagate_scores(elements, blocks)
    if not any(element.score for element in elements):
        return ""
    best = _find_best_container(elements)
    in_article = [best is elements[0]]
    for element in elements[1:]:
        is_candidate = in_article[element.parent] or (
            element.parent == best.parent
            and _is_content_sibling(elements, element, best)
        )
        is_menu = element.link_density > MAX_LINK_DENSITY and element.tag in (
            "div",
            "ol",
            "section",
            "table",
            "ul",
        )
        in_article.append(element is best or (is_candidate and not is_menu))
    article_blocks = [block for block in blocks if in_article[block.element]]
    return "\n".join(
        block.text
        for block in (
            *_find_missing_headline(parsed, blocks, article_blocks, best),
            *article_blocks,
        )
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text`` and ``n_chars`` (its length in code points), overwriting columns of those names.

    All rows are kept. The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts
    and reader comments. Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; one ``<br>`` becomes a space, and two end a block. Pages of any length and nesting depth are parsed
    in full, even with unclosed tags. A null page, or one without an article, yields an empty string. Ties between
    containers are broken by document order.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts = pa.array(
                map(main_text, batch["text"].to_pylist()), batch["text"].type
            )
            yield batch.set_column(batch.num_columns - 1, "text", texts)

    limit_batch_bytes(pages.sparkSession)
    input_df = (
        pages.drop("text", "n_chars")
        .withColumn("text", F.make_valid_utf8(text_or_empty("html")))
        .drop("html")
    )
    renamed_df = input_df.toDF(
        *(f"column_{i}" for i in range(len(input_df.columns) - 1)), "text"
    )
    extracted_df = renamed_df.mapInArrow(extract_batches, renamed_df.schema).toDF(
        *input_df.columns
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
