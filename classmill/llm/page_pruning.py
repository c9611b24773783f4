"""Prune low-importance DOM subtrees from a page using per-element statistics from its site style tree."""

import math
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from classmill.llm.html_outline import HEADING_TAGS, Element, Outline

# Weight of a node's children relative to its own presentation importance, applied once per distinct layout.
ATTENUATION = 0.9

# A container between an article's plain paragraphs is kept only if it is nearly as important as they are.
_INSET_THRESHOLD = 0.85
_LAYOUT_TAGS = frozenset("article center div form main section table td".split())

# Tags and id/class/role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# Classes such as `has-sidebar` or `tag-cookies` describe the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![^\s_-])(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class SiteNode(NamedTuple):
    """Statistics for an element that occurs `n_pages` times across a host's pages, in `n_styles` layouts.

    `style_entropy` is the entropy of those layouts. `text_entropy` is the mean entropy of each text
    block's distribution over the pages. `mean_chars` is the mean length of the element's own text, and
    `link_share` is the fraction of that text inside links.
    """

    n_pages: float
    n_styles: float
    style_entropy: float
    text_entropy: float
    mean_chars: float
    link_share: float

    def presentation_importance(self) -> float:
        """Return the normalised style entropy: 0 if all pages use the same layout, 1 if all layouts differ."""
        return self.style_entropy / math.log(self.n_pages) if self.n_pages > 1 else 1.0

    def novelty(self, host_pages: float) -> float:
        """Score text uniqueness: 0 if the text is identical on all of the host's pages, 1 if unique to each."""
        return (
            max(0.0, 1 - self.text_entropy / math.log(host_pages))
            if host_pages > 1
            else 1.0
        )


@dataclass(slots=True)
class _Subtree:
    """Scores and counts for an element and its descendants.

    `content` is the importance of the element's own text, and `importance` that of the whole subtree.
    `worth` is the subtree's expected amount of informative text across the site's pages, and
    `own_worth` is the element's own contribution to it.
    """

    element: Element
    content: float
    own_worth: float
    worth: float = 0.0
    importance: float = 0.0
    children: list[int] = field(default_factory=list)
    n_chars: int = 0
    n_blocks: int = 0
    informative_chars: float = 0.0
    has_headline: bool = False
    has_article: bool = False


def select_main_text(
    outline: Outline, site_nodes: Sequence[SiteNode], threshold: float
) -> str:
    """Return the text from the headline to the end of the main subtree, excluding low-importance subtrees."""
    boilerplate, article_headers = _find_boilerplate(
        _score_subtrees(outline, site_nodes)
    )
    blocks = [
        block
        for block in outline.blocks
        if block.element not in boilerplate
        or block.element in article_headers
        and block.tag in HEADING_TAGS
    ]
    subtrees = _score_subtrees(outline._replace(blocks=blocks), site_nodes, boilerplate)
    path = _find_main_path(subtrees)
    main_idx = path[-1]
    main_elements = _with_descendants(subtrees, [main_idx])
    pruned = _with_descendants(
        subtrees, _find_noisy_subtrees(subtrees, path, threshold)
    )

    blocks = [block for block in blocks if block.element not in pruned]
    body_indices = [
        i for i, block in enumerate(blocks) if block.element in main_elements
    ]
    records = _with_descendants(
        subtrees,
        [i for i in _find_insets(subtrees, main_idx) if _is_record_list(subtrees, i)],
    )
    while body_indices and blocks[body_indices[-1]].element in records:
        body_indices.pop()
    if not body_indices:
        return ""
    headlines = (
        []
        if subtrees[main_idx].has_headline
        else [i for i in range(body_indices[0]) if blocks[i].tag == "h1"]
    )
    return "\n".join(
        block.text
        for block in blocks[
            max(headlines, default=body_indices[0]) : body_indices[-1] + 1
        ]
    )


def _score_subtrees(
    outline: Outline, site_nodes: Sequence[SiteNode], excluded: Collection[int] = ()
) -> list[_Subtree]:
    """Compute composite importance bottom-up from each node's presentation, content and children."""
    subtrees = []
    for i, (element, node) in enumerate(zip(outline.elements, site_nodes, strict=True)):
        novelty = node.novelty(site_nodes[0].n_pages)
        non_link_ratio = 1 - node.link_share
        own_worth = (
            0.0
            if i in excluded
            else (max(novelty, 0.1) * non_link_ratio) ** 2 * node.mean_chars
        )
        subtrees.append(
            _Subtree(
                element,
                novelty * non_link_ratio,
                own_worth,
                has_article=element.tag in ("article", "main"),
            )
        )
    for block in outline.blocks:
        subtree = subtrees[block.element]
        subtree.n_chars += len(block.text)
        subtree.n_blocks += 1
        subtree.informative_chars += subtree.content * len(block.text)
        subtree.has_headline |= block.tag == "h1"

    for i in reversed(range(len(subtrees))):
        subtree = subtrees[i]
        weight = ATTENUATION ** site_nodes[i].n_styles
        content_importance = subtree.informative_chars / max(subtree.n_chars, 1)
        subtree.importance = (1 - weight) * site_nodes[
            i
        ].presentation_importance() + weight * content_importance
        subtree.worth += subtree.own_worth
        if i:
            parent = subtrees[subtree.element.parent]
            parent.children.append(i)
            parent.n_chars += subtree.n_chars
            parent.n_blocks += subtree.n_blocks
            parent.informative_chars += subtree.importance * subtree.n_chars
            parent.worth += subtree.worth
            parent.has_headline |= subtree.has_headline
            parent.has_article |= subtree.has_article and i not in excluded
    return subtrees


def _find_boilerplate(subtrees: list[_Subtree]) -> tuple[set[int], set[int]]:
    """Return the elements marked up as boilerplate, and the subset that belongs to an article's own header.

    Entropy cannot detect boilerplate that differs on every page, such as comments, or on single-page
    hosts. Boilerplate keywords are ignored on an element that holds most of the site's text.
    """
    boilerplate = set()
    in_article = set()
    headers = set()
    root = subtrees[0]
    for i, subtree in enumerate(subtrees):
        parent, tag, names = subtree.element
        words = (
            {
                word.lower()
                for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
            }
            if names
            else set()
        )
        if parent in in_article or tag in ("article", "main") or words & _ARTICLE_WORDS:
            in_article.add(i)
        hints = set() if tag in HEADING_TAGS else words & _BOILERPLATE_WORDS
        if tag in _BOILERPLATE_TAGS or tag == "form":
            hints.add(tag)

        may_contain_article = (
            subtree.has_article >= root.has_article and not hints & _COMMENT_WORDS
        )
        min_fraction = (
            0.5 if subtree.has_headline else 0.75 if may_contain_article else math.inf
        )
        wraps_page = (
            subtree.worth > min_fraction * root.worth
            and tag not in _BOILERPLATE_TAGS
            and "header" not in hints
        )
        if (
            parent in headers
            and not hints
            or hints == {"header"}
            and i in in_article
            and parent not in boilerplate
        ):
            headers.add(i)
        if parent in boilerplate or hints and not wraps_page:
            boilerplate.add(i)
    return boilerplate, headers


def _find_main_path(subtrees: list[_Subtree]) -> list[int]:
    """Return the path from the root to the main subtree, descending while one child dominates. Ties go to the first."""
    path = [0]
    while (current := subtrees[path[-1]]).children and current.element.tag != "article":
        score = _score_siblings({i: subtrees[i] for i in current.children}).get
        best_idx = max(reversed(current.children), key=score)
        best, siblings = subtrees[best_idx], [
            i for i in current.children if i != best_idx
        ]
        # A headline before the best child is kept regardless, so it does not compete.
        competing = [
            i for i in siblings if i > best_idx or not subtrees[i].has_headline
        ]
        if best.element.tag not in _LAYOUT_TAGS or score(best_idx) <= 2 * (
            current.own_worth + sum(map(score, competing))
        ):
            break
        is_unique = not any(subtrees[i].element == best.element for i in siblings)
        is_column = (
            best.n_blocks != 1
            and not best.element.names
            and best.element.tag != "section"
        )
        is_fragment = (
            not (is_unique or is_column)
            or current.own_worth > 100
            and not best.has_headline
        )
        if is_fragment and not best.has_article:
            break
        path.append(best_idx)
    return path


def _score_siblings(siblings: dict[int, _Subtree]) -> dict[int, float]:
    """Score each subtree by its `worth`, boosted for a headline and for an `article` or `main` tag.

    Comments and teasers also use these tags, so the tag alone gives no boost when a sibling has both
    a headline and body text.
    """
    tag_boost = (
        1
        if any(
            subtree.has_headline and subtree.n_blocks > 2
            for subtree in siblings.values()
        )
        else 8
    )
    boosts = {
        (False, False): 1,
        (False, True): tag_boost,
        (True, False): 4,
        (True, True): 1_000,
    }
    return {
        i: subtree.worth * boosts[subtree.has_headline, subtree.has_article]
        for i, subtree in siblings.items()
    }


def _find_noisy_subtrees(
    subtrees: list[_Subtree], path: list[int], threshold: float
) -> list[int]:
    """Return the subtrees in which no node reaches `threshold` times the importance of the main subtree's text.

    The threshold is relative, so the article is kept even if it is identical on all of a host's pages.
    """
    main = subtrees[path[-1]]
    on_path = set(path)
    insets = _find_insets(subtrees, path[-1])
    baseline = main.informative_chars / max(main.n_chars, 1)
    # The article container may be empty on this page. Its varied layouts on other pages still identify it.
    max_empty_importance = max(
        (subtree.importance for subtree in subtrees if not subtree.n_chars), default=0.0
    )
    if baseline < threshold * max_empty_importance and not (
        main.has_article or main.has_headline
    ):
        return [0]
    max_importance = [
        subtree.importance if subtree.n_chars else 0.0 for subtree in subtrees
    ]
    for i in range(len(subtrees) - 1, 0, -1):
        parent = subtrees[i].element.parent
        max_importance[parent] = max(max_importance[parent], max_importance[i])

    def is_noise(idx: int) -> bool:
        # Data tables are evaluated as a whole, not cell by cell.
        is_cell = (
            subtrees[idx].element.tag == "td"
            and subtrees[idx].element.parent not in on_path
        )
        min_ratio = ATTENUATION * _INSET_THRESHOLD if idx in insets else threshold
        return (
            idx not in on_path
            and not is_cell
            and max_importance[idx] < min_ratio * baseline
        )

    return list(filter(is_noise, range(len(subtrees))))


def _find_insets(subtrees: list[_Subtree], main_idx: int) -> set[int]:
    """Return the main subtree's child `div`s without a headline, if most of its text is in its own paragraphs."""
    if 2 * subtrees[main_idx].own_worth < subtrees[main_idx].worth:
        return set()
    return {
        i
        for i in subtrees[main_idx].children
        if subtrees[i].element.tag == "div" and not subtrees[i].has_headline
    }


def _is_record_list(subtrees: list[_Subtree], idx: int) -> bool:
    """Check whether an element's non-heading children are all `article`s or all `div`s.

    After an article's last paragraph, such lists hold comments or teasers.
    """
    return {
        subtrees[child].element.tag for child in subtrees[idx].children
    } - HEADING_TAGS in ({"article"}, {"div"})


def _with_descendants(subtrees: list[_Subtree], roots: Collection[int]) -> set[int]:
    indices = set(roots)
    for i in range(min(indices, default=len(subtrees)), len(subtrees)):
        if subtrees[i].element.parent in indices:
            indices.add(i)
    return indices
