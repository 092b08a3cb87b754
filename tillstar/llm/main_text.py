"""Extract a page's article text using its site's wrapper.

Each slot is scored as its length times its novelty, and links score zero. The article is the
subtree where the score is concentrated, with any template sections inside it removed.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

from tillstar.llm.markup import (
    BOILERPLATE_MARKER,
    PROSE_TAGS,
    BODY_TEXT_TAGS,
    TEXT,
    Page,
    get_tag,
)
from tillstar.llm.wrappers import Node, align, build_wrapper

# The search descends into a child with at least this share of all children's total score. Body text
# and containers with a landmark, such as a headline or article element, get extra weight.
DOMINANT_SHARE = 0.7
LANDMARK_FACTOR = 4
# A section is template if its density (score per character) is below this share of the article's.
TEMPLATE_SHARE = 0.4
# A block whose typical length is at most this may be a byline, such as a name or a date.
BYLINE_CHARS = 40

_LANDMARK_TAGS = frozenset({"h1", "main", "article"})


class _Part(NamedTuple):
    """A page node scored against the site's wrapper.

    A ``record`` is a repeated container with a byline, such as a comment or teaser, or a container
    made up mostly of records. A part is ``rare`` if it is missing from most instances of its
    parent. A rare byline, such as a photo credit in one of many sections, does not make its parent
    a record.
    """

    tag: str
    size: float
    worth: float
    blocks: list[int]
    parts: list["_Part"]
    landmarks: frozenset[str] = frozenset()
    furniture: bool = False
    repeated: bool = False
    byline: bool = False
    record: bool = False
    rare: bool = False


def extract_article_text(page: Page, wrapper: Node | None) -> str:
    """Return the article text, one block per line. Slots missing from the wrapper count as novel."""
    root = _score_node(
        build_wrapper(page.root, whole=True), wrapper, repeated=False, rare=False
    )
    article = _find_article(_remove_boilerplate(root, root.worth))
    min_density = TEMPLATE_SHARE * article.worth / (article.size or 1)
    return "\n".join(
        page.blocks[index]
        for index in sorted(_iter_content_blocks(article, min_density))
    )


def _score_node(
    node: Node, site_node: Node | None, repeated: bool, rare: bool
) -> _Part:
    tag = get_tag(node.label)
    if node.slot:
        typical_chars, novelty = (
            (site_node.usual_chars(), site_node.slot)
            if site_node
            else (node.usual_chars(), 1.0)
        )
        # Use the geometric mean of actual and typical length so very short articles are still found.
        size = math.sqrt(node.chars * typical_chars * node.seen)
        score = size * max(novelty, 0.01) * (tag == TEXT)
        is_byline = typical_chars <= BYLINE_CHARS or not score
        return _Part(tag, size, score, node.slot, [], byline=is_byline, rare=rare)
    site_groups = (
        {
            index: site_node.groups[site_index]
            for site_index, index in align(site_node.groups, node.groups)
        }
        if site_node
        else {}
    )
    parts = []
    for index, group in enumerate(node.groups):
        site_group = site_groups.get(index)
        for label, member in group.members.items():
            match = site_group and site_group.members.get(label)
            is_repeated = (site_group if match else group).is_series(label)
            is_rare = 2 * (match or member).seen < (site_node or node).seen
            parts.append(_score_node(member, match, is_repeated, is_rare))
    return _make_container(
        tag, parts, repeated, rare, furniture=node.label.endswith(BOILERPLATE_MARKER)
    )


def _make_container(
    tag: str, parts: list[_Part], repeated: bool, rare: bool, furniture: bool = False
) -> _Part:
    size = score = record_score = byline_count = 0
    landmarks = frozenset()
    for part in parts:
        size = size + part.size
        score = score + part.worth
        landmarks = landmarks | part.landmarks
        record_score = record_score + part.worth * part.record
        byline_count = byline_count + part.byline
    if tag in _LANDMARK_TAGS and (tag != "h1" or score > size / 10):
        landmarks |= {tag}
    if tag in PROSE_TAGS or tag == "table":
        is_byline, is_record = not score, False
    else:
        is_byline = byline_count == len(parts)
        repeats_with_byline = repeated and any(
            part.byline and not part.rare for part in parts
        )
        is_record = (
            repeats_with_byline and not is_byline
        ) or record_score > 0.8 * score
    is_record = is_record and not landmarks - {"article"}
    return _Part(
        tag,
        size,
        score,
        [],
        parts,
        landmarks,
        furniture,
        repeated,
        is_byline,
        is_record,
        rare,
    )


def _remove_boilerplate(container: _Part, page_score: float) -> _Part:
    """Remove parts marked as boilerplate and records that follow body text.

    Boilerplate that contains the headline and most of the page's score is kept, as is the headline
    in an article's own header.
    """
    if not container.parts:
        return container
    content_parts = []
    preceding_score = 0.0
    seen_landmark = False
    for part in container.parts:
        follows_text = preceding_score > (0 if seen_landmark else part.worth / 10)
        if part.furniture and not (
            part.landmarks - {"article"} and part.worth > page_score / 2
        ):
            content_parts += [
                child for child in part.parts if child.tag == "h1" and child.landmarks
            ]
        elif not (part.record and follows_text):
            content_parts.append(_remove_boilerplate(part, page_score))
            preceding_score += content_parts[-1].worth * (
                not part.record and part.tag != "h1"
            )
        seen_landmark = seen_landmark or bool(part.landmarks)
    return _make_container(
        container.tag, content_parts, container.repeated, container.rare
    )


def _find_article(container: _Part) -> _Part:
    def get_weighted_score(part: _Part) -> float:
        return part.worth * (
            LANDMARK_FACTOR if part.landmarks or part.tag in BODY_TEXT_TAGS else 1
        )

    while container.tag != "article" and container.parts:
        best = max(container.parts, key=get_weighted_score)
        has_headline = any(
            part.tag == "h1" and part.landmarks for part in container.parts
        )
        needs_siblings = not best.landmarks and (has_headline or best.repeated)
        if best.tag in BODY_TEXT_TAGS or needs_siblings:
            break
        if get_weighted_score(best) < DOMINANT_SHARE * sum(
            map(get_weighted_score, container.parts)
        ):
            break
        container = best
    return container


def _iter_content_blocks(container: _Part, min_density: float) -> Iterator[int]:
    """Yield non-template block indices. Paragraphs, lists and tables are kept or dropped whole."""
    yield from container.blocks
    for part in container.parts:
        if part.worth > min_density * part.size or (part.tag, container.tag) == (
            "h1",
            "article",
        ):
            keep_whole = part.tag in PROSE_TAGS or part.tag == "table"
            yield from _iter_content_blocks(part, -1.0 if keep_whole else min_density)
