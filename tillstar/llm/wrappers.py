"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page starts as its own wrapper.
Wrappers are aligned pairwise and generalised at each mismatch: differing texts become a slot, an
unmatched run that repeats its neighbour becomes a repeated group, and any other run is optional.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

from tillstar.llm.markup import BODY_TEXT_TAGS, Element, get_tag

# In a site wrapper, longer sequences of groups are folded into a single repeated group.
MAX_GROUPS = 48
# Minimum similarity (from 1 to 2) for a run of groups to count as a repeat of its neighbour.
MIN_REPEAT_SIMILARITY = 1.7

_SKETCH_SIZE = 24


@dataclass(slots=True)
class Values:
    """K-minimum-values sketches (32-bit hashes) of a slot's texts and the articles it occurs in."""

    texts: set[int]
    articles: set[int]

    def __iadd__(self, other: "Values") -> "Values":
        self.texts |= other.texts
        self.articles |= other.articles
        if len(self.texts) + len(self.articles) > 8 * _SKETCH_SIZE:
            self.texts, self.articles = set(_smallest_hashes(self.texts)), set(
                _smallest_hashes(self.articles)
            )
        return self

    def novelty(self) -> float:
        """Estimate new distinct texts per additional article: 1 for content, 0 for boilerplate."""
        text_count = _estimate_distinct_count(self.texts)
        article_count = _estimate_distinct_count(self.articles)
        return (
            round((text_count - 1) / (article_count - 1), 3)
            if text_count < article_count
            else 1.0
        )


def _smallest_hashes(hashes: set[int]) -> list[int]:
    return heapq.nsmallest(_SKETCH_SIZE, hashes)


def _estimate_distinct_count(hashes: set[int]) -> float:
    if len(hashes) < _SKETCH_SIZE:
        return len(hashes)
    return (_SKETCH_SIZE - 1) * 2**32 / _smallest_hashes(hashes)[-1]


@dataclass(slots=True)
class Node:
    """An element with child groups, or a text slot. ``chars`` sums over ``seen`` occurrences.

    ``slot`` holds block indexes for a single page, ``Values`` during wrapper induction, and the
    novelty score once finalised. ``siblings`` is the number of elements the node represents per
    parent, or 0 if that number varies. A node with ``whole`` set is never folded.
    """

    label: str
    groups: list["Group"]
    chars: int
    slot: list[int] | Values | float | None = None
    seen: int = 1
    optional: bool = False
    siblings: int = 1
    whole: bool = False

    def usual_chars(self) -> float:
        return self.chars / self.seen

    def nodes(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for group in self.groups:
            for member in group.members.values():
                yield from member.nodes()

    def __str__(self) -> str:
        inner = " ".join(map(str, self.groups))
        return self.label + f"[{inner}]" * (self.slot is None) + "?" * self.optional


@dataclass(slots=True)
class Group:
    """A single node, or a repeated sequence of nodes with distinct labels."""

    members: dict[str, Node]
    repeated: bool = False
    folded: bool = False

    def is_series(self, label: str) -> bool:
        """Return whether a member was observed to repeat. Folding for length does not count."""
        return not self.members[label].siblings if self.folded else self.repeated

    def __str__(self) -> str:
        inner = " ".join(map(str, self.members.values()))
        return f"({inner})+" if self.repeated else inner


def build_wrapper(element: Element, whole: bool = False) -> Node:
    """Build the wrapper for a single page, skipping elements without text.

    With ``whole``, the group limit is not applied, so each container can be evaluated separately.
    """
    if element.block is not None:
        return Node(element.label, [], element.chars, [element.block])
    groups: list[Group] = []
    chars = 0
    for child in element.children:
        node = build_wrapper(child, whole)
        if not node.chars:
            continue
        chars += node.chars
        if (
            groups
            and node.label in groups[-1].members
            and get_tag(node.label) in BODY_TEXT_TAGS
        ):
            merge_wrapper(groups[-1].members[node.label], node)
            groups[-1].repeated = True
        else:
            groups.append(Group({node.label: node}))
    return Node(
        element.label, groups if whole else _limit_groups(groups), chars, whole=whole
    )


def merge_wrapper(wrapper: Node, other: Node) -> None:
    """Generalise ``wrapper`` in place to also match ``other``, which must not be reused."""
    wrapper.optional |= other.optional
    wrapper.seen += other.seen
    wrapper.chars += other.chars
    if wrapper.siblings != other.siblings:
        wrapper.siblings = 0
    left, right = wrapper.groups, other.groups
    if wrapper.slot is not None:
        wrapper.slot += other.slot
    elif _labels_match(left, right):
        for left_group, right_group in zip(left, right):
            _merge_group(left_group, right_group)
    elif wrapper.whole and len(left) + len(right) > MAX_GROUPS:
        left.extend(right)
    else:
        wrapper.groups = _limit_groups(
            _resolve_mismatches(list(_zip_aligned(left, right)))
        )


def _labels_match(left: list[Group], right: list[Group]) -> bool:
    """Return whether the groups can be paired one-to-one by their labels alone."""
    if len(left) != len(right):
        return False
    labels = [tuple(group.members) for group in left]
    return labels == [tuple(group.members) for group in right] and len(
        set(labels)
    ) == len(labels)


def align(left: list[Group], right: list[Group]) -> list[tuple[int, int]]:
    """Return the index pairs of the best alignment. A repeated group may match several groups.

    Candidate alignments are linked lists with shared tails, so against a wrapper of bounded size
    the cost is linear in page length.
    """
    if _labels_match(left, right):
        return [(index, index) for index in range(len(left))]
    best = [(0.0, ())] * (len(right) + 1)
    for i in reversed(range(len(left))):
        next_row = best.copy()
        for j in reversed(range(len(right))):
            options = [next_row[j], best[j + 1]]
            if similarity := _similarity(left[i], right[j]):
                suffixes = [next_row[j + 1]]
                suffixes += (
                    options[:1] * right[j].repeated + options[1:] * left[i].repeated
                )
                score, pairs = max(suffixes, key=lambda option: option[0])
                options.insert(0, (score + similarity, ((i, j), pairs)))
            best[j] = max(options, key=lambda option: option[0])
    alignment, pairs = [], best[0][1]
    while pairs:
        pair, pairs = pairs
        alignment.append(pair)
    return alignment


def _similarity(group: Group, other: Group) -> float:
    """Score two groups from 0 (no shared label) to 2 (same child labels and text length)."""
    score = 0.0
    for label in group.members.keys() & other.members.keys():
        pair = group.members[label], other.members[label]
        left, right = (
            {key for child in node.groups for key in child.members} for node in pair
        )
        shorter, longer = sorted(node.usual_chars() for node in pair)
        jaccard = len(left & right) / len(left | right) if left != right else 1
        score = max(score, 1 + (jaccard + (shorter / longer) ** 0.5) / 2)
    return score


def _zip_aligned(left: list[Group], right: list[Group]) -> Iterator[tuple[Group, bool]]:
    """Align two sequences and yield ``(group, matched)`` pairs, merging the matched groups."""
    spans: list[list[int]] = []
    for i, j in align(left, right):
        if spans and (i < spans[-1][1] or j < spans[-1][3]):
            spans[-1][1::2] = i + 1, j + 1
        else:
            spans.append([i, i + 1, j, j + 1])
    left_end = right_end = 0
    for i, next_i, j, next_j in spans:
        yield from ((group, False) for group in left[left_end:i] + right[right_end:j])
        yield _merge_group(
            _collapse_groups(left[i:next_i]), _collapse_groups(right[j:next_j])
        ), True
        left_end, right_end = next_i, next_j
    yield from ((group, False) for group in left[left_end:] + right[right_end:])


def _resolve_mismatches(aligned: list[tuple[Group, bool]]) -> list[Group]:
    """Merge each unmatched run into the preceding groups it repeats, or mark it optional."""
    groups: list[Group] = []
    index = 0
    while index < len(aligned):
        group, matched = aligned[index]
        if size := 0 if matched else _tandem_repeat_length(groups, aligned[index:]):
            repeat = _collapse_groups(
                [unmatched for unmatched, _ in aligned[index : index + size]]
            )
            groups[-size:] = [_merge_group(_collapse_groups(groups[-size:]), repeat)]
            groups[-1].repeated = True
        else:
            for node in group.members.values():
                node.optional |= not matched
            groups.append(group)
        index += size or 1
    return groups


def _tandem_repeat_length(
    preceding: list[Group], remaining: list[tuple[Group, bool]]
) -> int:
    """Return the length of the unmatched run that repeats the groups just before it, or 0."""
    for size, (_, matched) in enumerate(remaining[: len(preceding)], 1):
        if matched:
            break
        pairs = zip(preceding[-size:], remaining)
        if all(
            _similarity(left, right) >= MIN_REPEAT_SIMILARITY
            for left, (right, _) in pairs
        ):
            return size
    return 0


def _merge_group(group: Group, other: Group) -> Group:
    """Merge ``other`` into ``group``. If their labels differ, mark every member optional."""
    labels_differ = list(group.members) != list(other.members)
    group.repeated |= other.repeated
    group.folded |= other.folded
    for label, node in other.members.items():
        if group.members.setdefault(label, node) is not node:
            merge_wrapper(group.members[label], node)
    if labels_differ:
        for node in group.members.values():
            node.optional = True
    return group


def _collapse_groups(groups: list[Group]) -> Group:
    """Collapse multiple groups into one repeated group. A single group is returned unchanged."""
    members = groups[0].members
    for group in groups[1:]:
        shared = members.keys() & group.members.keys()
        counts = {
            key: (members[key].siblings, group.members[key].siblings) for key in shared
        }
        _merge_group(groups[0], group).repeated = True
        for label, pair in counts.items():
            members[label].siblings = sum(pair) if all(pair) else 0
    return groups[0]


def _limit_groups(groups: list[Group]) -> list[Group]:
    if len(groups) <= MAX_GROUPS:
        return groups
    group = _collapse_groups(groups)
    group.folded = True
    return [group]


def prune(wrapper: Node, max_nodes: int) -> None:
    """Drop nodes seen only once if a wrapper covering all pages exceeds ``max_nodes``.

    Their text counts as novel either way. A node that shares its label with a recurring sibling
    is kept, since its text could otherwise be matched to that sibling.
    """
    if sum(1 for _ in wrapper.nodes()) <= max_nodes:
        return
    for node in wrapper.nodes():
        recurring = {
            key
            for group in node.groups
            for key, n in group.members.items()
            if n.seen > 1
        }
        for group in node.groups:
            group.members = {
                key: n for key, n in group.members.items() if key in recurring
            }
        node.groups = [group for group in node.groups if group.members]


def finalize_wrapper(wrapper: Node) -> None:
    """Replace each slot's sketches with its novelty score, in place."""
    for node in wrapper.nodes():
        node.slot = node.slot and node.slot.novelty()


def to_plain(node: Node) -> list:
    """Serialise a wrapper to JSON-compatible nested lists."""
    groups = [
        [group.repeated, group.folded, *map(to_plain, group.members.values())]
        for group in node.groups
    ]
    slot = node.slot
    if isinstance(slot, Values):
        slot = [_smallest_hashes(slot.texts), _smallest_hashes(slot.articles)]
    return [
        node.label,
        groups,
        node.chars,
        slot,
        node.seen,
        node.optional,
        node.siblings,
    ]


def from_plain(plain: list) -> Node:
    """Deserialise a wrapper from the output of ``to_plain``."""
    node = Node(*plain)
    node.groups = [
        Group(
            {member.label: member for member in map(from_plain, members)},
            repeated,
            folded,
        )
        for repeated, folded, *members in node.groups
    ]
    if isinstance(node.slot, list):
        node.slot = Values(*map(set, node.slot))
    return node
