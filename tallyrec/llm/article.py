"""Single-page heuristics for identifying the text blocks of an article.

Per-host subtree counts miss boilerplate that varies between pages, such as reader comments, and all boilerplate on
hosts with few pages. These heuristics filter it out of the blocks that remain after template removal.
"""

from collections import Counter
from itertools import accumulate

from tallyrec.llm.page_tree import Element, Page

# Elements that group paragraphs, as opposed to paragraphs, lists, quotes or tables themselves.
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())


def find_content_blocks(page: Page, excluded: list[Element]) -> list[int]:
    """Return the indices of the blocks outside both the ``excluded`` subtrees and any detected boilerplate."""
    coverage_deltas = [0] * (len(page.blocks) + 1)
    for element in [*excluded, *_find_boilerplate(page)]:
        coverage_deltas[element.first] += 1
        coverage_deltas[element.end] -= 1
    return [
        idx
        for idx, coverage in enumerate(accumulate(coverage_deltas[:-1]))
        if not coverage
    ]


def find_article_blocks(page: Page, candidates: list[int]) -> list[int]:
    """Return the block indices in ``candidates`` that belong to the article."""
    if not candidates:
        return []
    non_link_chars = [0] * len(page.blocks)
    for idx in candidates:
        non_link_chars[idx] = len(page.blocks[idx]) - page.link_chars[idx]
    cum_chars = [0, *accumulate(non_link_chars)]
    headlines = [idx for idx in candidates if page.holders[idx].tag == "h1"]

    def count_chars(element: Element) -> int:
        return cum_chars[element.end] - cum_chars[element.first]

    def score_element(element: Element) -> tuple[bool, int]:
        return bool(headlines) and element.first <= headlines[
            0
        ] < element.end, count_chars(element)

    for tag in ("article", "main"):
        best = max(
            (element for element in page.elements if element.tag == tag),
            key=score_element,
            default=None,
        )
        if best and (score_element(best)[0] or 5 * count_chars(best) > cum_chars[-1]):
            headline_above = [idx for idx in headlines[-1:] if idx < best.first]
            candidates = headline_above + [
                idx for idx in candidates if best.first <= idx < best.end
            ]
            if tag == "article":
                return candidates
    return _find_article_body(page, candidates, non_link_chars)


def _find_boilerplate(page: Page) -> list[Element]:
    """Return elements that have high link density or are flagged as boilerplate, unless they wrap the main content."""
    cum_chars = [0, *accumulate(map(len, page.blocks))]
    cum_link_chars = [0, *accumulate(page.link_chars)]
    cum_headlines = [0, *accumulate(parent.tag == "h1" for parent in page.holders)]
    boilerplate = []
    for element in page.elements:
        first, end = element.first, element.end
        n_chars = cum_chars[end] - cum_chars[first]
        n_link_chars = cum_link_chars[end] - cum_link_chars[first]
        has_most_text = (
            2 * (n_chars - n_link_chars) > cum_chars[-1] - cum_link_chars[-1]
        )
        wraps_content = (
            element.tag in ("html", "body", "main")
            or has_most_text
            and cum_headlines[end] > cum_headlines[first]
        )
        is_menu = (
            element.tag in ("div", "ol", "table", "td", "ul")
            and 4 * n_link_chars > 3 * n_chars
            and not has_most_text
        )
        if (element.is_furniture or is_menu) and not wraps_content:
            boilerplate.append(element)
    return boilerplate


def _find_article_body(
    page: Page, candidates: list[int], non_link_chars: list[int]
) -> list[int]:
    """Return the candidate blocks in the article body, starting at the headline if it comes earlier.

    The body spans the first container with enough non-link text and any containers that continue it.
    """
    container_by_element: dict[Element, Element] = {}
    for element in reversed(page.elements):
        is_container = element.tag in CONTAINER_TAGS and element.end - element.first > 1
        container_by_element[element] = (
            element
            if is_container or not element.parent
            else container_by_element[element.parent]
        )
    headline = next(
        (
            idx
            for idx in candidates
            if page.holders[idx].tag == "h1" and non_link_chars[idx]
        ),
        None,
    )

    weights = Counter()
    for idx in candidates:
        container = container_by_element[page.holders[idx]]
        weights[container] += non_link_chars[idx] / (
            4 if headline is not None and container.end <= headline else 1
        )
    min_weight = max(weights.values()) / 3
    body = next(
        container for container, weight in weights.items() if weight >= min_weight
    )
    has_headline = headline is not None and body.first <= headline < body.end

    def is_body_part(other: Element) -> bool:
        if (other.parent, other.tag, other.style) == (
            body.parent,
            body.tag,
            body.style,
        ) and other is not body:
            return (
                bool(body.style)
                or not has_headline
                and (body.tag == "section" or weights[other] >= min_weight)
            )
        return (
            other.first <= body.first
            and body.end <= other.end
            and weights[other] >= min_weight
        )

    parts = [container for container in weights if is_body_part(container)]
    first = min(part.first for part in parts)
    end = max(part.end for part in parts)
    return [
        idx
        for idx in candidates
        if min(first, first if headline is None else headline) <= idx < end
    ]
