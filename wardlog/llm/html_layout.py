"""Derive a zone and classifier features for each text block from the page's markup and layout."""

import re
from collections import Counter
from itertools import accumulate
from math import log1p
from typing import NamedTuple

from wardlog.llm.html_blocks import HEADING_TAGS, Block, Element, Page

BOILERPLATE = "boilerplate"
OUTSIDE_ARTICLE = "outside"
UNMARKED = "unmarked"
ARTICLE = "article"

# Tags and class, id or role tokens that identify the sections of a page.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr login "
    "masthead menu meta modal nav navbar navigation newsletter notice overlay pager pagination popup promo "
    "recommended related search share sharing side sidebar signup skip social sponsor sponsored subscribe "
    "tags teaser toolbar topbar trending widget".split()
)
_COMMENT_NAMES = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_HEADER_NAMES = frozenset(("head", "header"))
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_PARAGRAPH_TAGS = frozenset(("blockquote", "p", "pre"))
_GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody thead tr ul".split()
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar or tag-social describe the page and not the element.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|and|tag|category)[-_]\S*"
)
# Headings that end an article, and common phrases in boilerplate notices.
_CLOSING_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|responses|replies|kommentare|commentaires|comentarios)[ :(\d)]*"
    r"|(?:leave|add|post) a (?:reply|comment)|related (?:articles|posts|stories)|you (?:may|might) also like",
    re.IGNORECASE,
)
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|accept cookies|privacy policy|terms of (?:use|service)"
    r"|our newsletter|^(?:advertisement|sponsored|share this|sign up|subscribe|log in|read more|skip to)\b"
)
_MAX_NOTICE_CHARS = 250
_WRAPPER_CHARS = 200
_LONG_BLOCK_CHARS = 400


class BlockFeatures(NamedTuple):
    """Layout and text features of a block, each in [0, 1]. Also used to hold the classifier weights."""

    bias: float
    link_share: float
    length: float
    ends_sentence: float
    is_paragraph: float
    in_main_container: float
    is_headline: float
    reads_like_notice: float


def extract_zones_and_features(page: Page) -> tuple[list[str], list[BlockFeatures]]:
    """Return the markup zone and the features of each block."""
    non_link_chars = [len(block.text) * (1 - block.link_share) for block in page.blocks]
    boilerplate, articles = _find_marked_elements(page, non_link_chars)
    excluded = _flag_excluded_blocks(page, boilerplate)
    headline_index = _find_headline(page, excluded)
    container = _find_main_container(
        page,
        [0 if skip else size for size, skip in zip(non_link_chars, excluded)],
        articles,
        headline_index,
    )
    article = articles.get(container)
    main = article if article and article.tag == "article" else container

    def get_zone(index: int) -> str:
        if excluded[index]:
            return BOILERPLATE
        if article and main.first <= index < main.stop:
            return ARTICLE
        is_outside = article and not article.first <= index < article.stop
        return OUTSIDE_ARTICLE if is_outside and index != headline_index else UNMARKED

    features = [
        _compute_block_features(
            block, main.first <= index < main.stop, index == headline_index
        )
        for index, block in enumerate(page.blocks)
    ]
    return [get_zone(index) for index in range(len(page.blocks))], features


def _compute_block_features(
    block: Block, in_main_container: bool, is_headline: bool
) -> BlockFeatures:
    text = block.text
    return BlockFeatures(
        1.0,
        # Squared because sentences often contain a link, whereas menus contain only links.
        block.link_share**2,
        min(log1p(len(text) / 10) / log1p(_LONG_BLOCK_CHARS / 10), 1.0),
        text[-1] in ".!?…。",
        block.box.tag in _PARAGRAPH_TAGS,
        in_main_container,
        is_headline,
        len(text) <= _MAX_NOTICE_CHARS and bool(_NOTICE_PATTERN.search(text.lower())),
    )


def _find_marked_elements(
    page: Page, non_link_chars: list[float]
) -> tuple[set[Element], dict[Element, Element]]:
    """Return the boilerplate elements and a mapping from other elements to their enclosing article, if any.

    Boilerplate markup is ignored on wrappers: elements that contain an ``h1`` and most of the page's non-link text.
    """
    cumulative_chars = [0, *accumulate(non_link_chars)]
    cumulative_h1s = [0, *accumulate(block.box.tag == "h1" for block in page.blocks)]
    wrapper_threshold = max(cumulative_chars[-1] / 2, _WRAPPER_CHARS)

    def is_wrapper(element: Element) -> bool:
        has_h1 = cumulative_h1s[element.stop] > cumulative_h1s[element.first]
        return (
            has_h1
            and cumulative_chars[element.stop] - cumulative_chars[element.first]
            > wrapper_threshold
        )

    boilerplate, articles = set(), {}
    for element in page.elements:
        parent_article = articles.get(element.parent)
        zone = (
            BOILERPLATE
            if element.parent in boilerplate
            else _classify_element(element, in_article=bool(parent_article))
        )
        if element.parent in boilerplate or (
            zone == BOILERPLATE and not is_wrapper(element)
        ):
            boilerplate.add(element)
        elif zone == ARTICLE and not (
            parent_article and parent_article.tag == "article"
        ):
            articles[element] = element
        elif parent_article:
            articles[element] = parent_article
    return boilerplate, articles


def _classify_element(element: Element, in_article: bool) -> str:
    if element.tag in _BOILERPLATE_TAGS:
        return BOILERPLATE
    names = {element.tag}
    if element.names and element.tag != "body":
        names.update(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(
                    _MODIFIER_NAME_PATTERN.sub("", element.names)
                ),
            )
        )
    if names & _COMMENT_NAMES or (names & _BOILERPLATE_NAMES and element.tag != "main"):
        return BOILERPLATE
    if names & _HEADER_NAMES:
        return (
            UNMARKED
            if in_article or names & (_ARTICLE_NAMES - {"main"})
            else BOILERPLATE
        )
    return ARTICLE if names & _ARTICLE_NAMES else UNMARKED


def _flag_excluded_blocks(page: Page, boilerplate: set[Element]) -> list[bool]:
    """Flag blocks in boilerplate elements, and those from a heading such as "Comments" to the end of its parent."""
    excluded, exclude_until = [], 0
    for index, block in enumerate(page.blocks):
        element = block.box
        if (
            element.tag in HEADING_TAGS
            and element.tag != "h1"
            and _CLOSING_HEADING_PATTERN.fullmatch(block.text)
        ):
            exclude_until = max(exclude_until, element.parent.box.stop)
        excluded.append(element in boilerplate or index < exclude_until)
    return excluded


def _find_headline(page: Page, excluded: list[bool]) -> int | None:
    """Return the block index of the longest heading found in the page title, falling back to the first ``h1``."""
    headings = [
        (i, block)
        for i, block in enumerate(page.blocks)
        if block.box.tag in HEADING_TAGS and not excluded[i]
    ]
    title = page.title[:_LONG_BLOCK_CHARS]
    title_matches = [
        (len(block.text), index) for index, block in headings if block.text in title
    ]
    if title_matches and 3 * max(title_matches)[0] >= len(title):
        return max(title_matches)[1]
    return next((index for index, block in headings if block.box.tag == "h1"), None)


def _find_main_container(
    page: Page,
    non_link_chars: list[float],
    articles: dict[Element, Element],
    headline_index: int | None,
) -> Element:
    """Return the element with the most non-link text in its nearest descendants.

    Scores are boosted for elements in a marked article and for those that contain or directly follow the headline.
    """
    chars_by_element: Counter[Element] = Counter()
    for block, size in zip(page.blocks, non_link_chars):
        chars_by_element[block.box] += size
    # Text in single-block elements, lists and tables is attributed to the parent.
    scores: Counter[Element] = Counter()
    for element in reversed(page.elements):
        if size := chars_by_element.get(element):
            is_fragment = (
                element.stop - element.first == 1 or element.tag in _GROUPING_TAGS
            )
            if element.parent and is_fragment and articles.get(element) is not element:
                chars_by_element[element.parent] += size
            else:
                scores[element] += size
                if element.parent:
                    scores[element.parent] += size / 2

    def boosted_score(element: Element) -> float:
        has_headline = (
            headline_index is not None
            and element.first - 1 <= headline_index < element.stop
        )
        return (
            scores[element]
            * (4 if element in articles else 1)
            * (3 if has_headline else 1)
        )

    return max(scores, key=boosted_score, default=page.elements[0])
