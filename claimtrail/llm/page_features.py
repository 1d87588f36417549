"""Extract per-node DOM features for the tree model."""

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from claimtrail.llm.dom import HEADINGS, Node, parse_nodes

# Keywords that identify notices, and whole-block labels for adverts, comments and related content.
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|use[sd]? cookies|advertisement|sponsored", re.I
)
_ADVERT_PATTERN = re.compile(
    r"advert(isement)?|anzeige|publicidad|publicité|sponsored|werbung", re.I
)
_COMMENTS_PATTERN = re.compile(
    r"([0-9]+ |reader )?(comentarios|commentaires|comments?|kommentare|replies)[ (0-9):]*"
    r"|leave a (comment|reply)",
    re.I,
)
_RELATED_PATTERN = re.compile(r"related (articles|posts|stories)", re.I)

# Elements that only group other blocks.
_CONTAINER_TAGS = {"article", "div", "ol", "section", "ul"}

# Weights of prose in the scores of its container and the next two ancestors; boosted near a title.
_ANCESTOR_WEIGHTS = (1, 0.6, 0.3)
_TITLE_PROXIMITY_BOOST = 3
# Length limit for a notice or advert, in characters.
_SHORT_TEXT_LENGTH = 300

FEATURES = (
    "element",
    "text_block",
    "in_landmark",
    "beside_landmark",
    "in_furniture",
    "in_named_article",
    "in_densest",
    "link_share",
    "length",
    "sentence",
    "paragraph",
    "heading",
    "title",
    "notice",
)


@dataclass(frozen=True)
class Page:
    """Nodes in document order, with parent index (-1 for the root), leaf text and `FEATURES`."""

    parents: np.ndarray
    depths: np.ndarray
    texts: list[str]
    features: np.ndarray

    @classmethod
    def parse(cls, html: str | None) -> "Page":
        """Parse any string as HTML, treating null as an empty page."""
        nodes = parse_nodes(html)
        depths = [0]
        for node in nodes[1:]:
            depths.append(depths[node.parent] + 1)
        parents = np.array([node.parent for node in nodes])
        return cls(
            parents,
            np.array(depths),
            [node.text for node in nodes],
            _extract_features(nodes),
        )

    def join(self, mask: np.ndarray) -> str:
        """Join the text blocks selected by `mask`, separated by blank lines."""
        return "\n\n".join(
            text for text, keep in zip(self.texts, mask.tolist()) if text and keep
        )


def _extract_features(nodes: list[Node]) -> np.ndarray:
    def to_mask(indices: set[int]) -> list[bool]:
        return [idx in indices for idx in range(len(nodes))]

    sizes = _sum_subtrees(nodes, [node.size for node in nodes])
    link_sizes = _sum_subtrees(nodes, [node.linked for node in nodes])
    first_blocks = _first_text_blocks(nodes)
    is_boilerplate = _flag_boilerplate(nodes, first_blocks, sizes, link_sizes)
    prose_lengths = _prose_lengths(nodes, is_boilerplate)
    densest_idx = _find_densest_element(nodes, prose_lengths)
    title_idx = _find_title(nodes, prose_lengths, densest_idx)
    landmarks = _find_landmarks(
        nodes, _sum_subtrees(nodes, list(prose_lengths)), title_idx
    )
    landmark_counts = _sum_subtrees(nodes, to_mask(landmarks))
    in_landmark = _propagate_to_descendants(nodes, to_mask(landmarks))
    in_named_article = _propagate_to_descendants(
        nodes, [node.named_article for node in nodes]
    )
    in_densest = _propagate_to_descendants(
        nodes,
        to_mask(_find_article_sections(nodes, first_blocks, densest_idx, title_idx)),
    )

    def build_feature_row(idx: int, node: Node) -> tuple:
        is_text = bool(node.text)
        is_content = not is_boilerplate[idx]
        parent_tag = nodes[node.parent].tag if is_text else ""
        return (
            not is_text,
            is_text,
            is_content and in_landmark[idx],
            landmark_counts[0] > 0
            and not in_landmark[idx]
            and not landmark_counts[idx],
            is_boilerplate[idx],
            is_content and in_named_article[idx],
            is_content and in_densest[idx],
            link_sizes[idx] / max(sizes[idx], 1),
            len(node.text) / (len(node.text) + 80),
            node.text.endswith((".", "!", "?", "。")),
            parent_tag in ("p", "pre", "blockquote"),
            parent_tag in HEADINGS,
            idx == title_idx,
            len(node.text) < _SHORT_TEXT_LENGTH
            and bool(_NOTICE_PATTERN.search(node.text)),
        )

    return np.array(
        [build_feature_row(idx, node) for idx, node in enumerate(nodes)], np.float32
    )


def _sum_subtrees(nodes: list[Node], values: list) -> list:
    for child in range(len(nodes) - 1, 0, -1):
        values[nodes[child].parent] += values[child]
    return values


def _propagate_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    for child in range(1, len(nodes)):
        flags[child] = flags[child] or flags[nodes[child].parent]
    return flags


def _prose_lengths(nodes: list[Node], is_boilerplate: list[bool]) -> list[int]:
    return [
        0 if skip else node.size - node.linked
        for node, skip in zip(nodes, is_boilerplate)
    ]


def _first_text_blocks(nodes: list[Node]) -> dict[int, Node]:
    """Map each non-root element that contains text to its first text block."""
    first_blocks = {}
    for node in nodes:
        idx = node.parent
        while node.text and idx > 0 and idx not in first_blocks:
            first_blocks[idx] = node
            idx = nodes[idx].parent
    return first_blocks


def _flag_boilerplate(
    nodes: list[Node],
    first_blocks: dict[int, Node],
    sizes: list[int],
    link_sizes: list[int],
) -> list[bool]:
    """Flag boilerplate nodes based on their markup, leading text or structure."""
    title_counts = _sum_subtrees(nodes, [node.tag in ("h1", "main") for node in nodes])

    def has_boilerplate_markup(idx: int, node: Node) -> bool:
        # A form or a class such as `has-sidebar` is not boilerplate if it wraps the whole page.
        wraps_page = (
            title_counts[idx] and 2 * sizes[idx] > sizes[0] and node.tag != "header"
        )
        is_menu = node.tag in ("ul", "ol") and link_sizes[idx] > 0.9 * sizes[idx]
        return is_menu or (node.furniture and not wraps_page)

    flags = _propagate_to_descendants(
        nodes, [has_boilerplate_markup(idx, node) for idx, node in enumerate(nodes)]
    )
    body_start = _find_body_start(nodes, _prose_lengths(nodes, flags))
    candidates = {
        i: block
        for i, block in first_blocks.items()
        if i > body_start and sizes[i] > link_sizes[i]
    }
    card_candidates = {
        i: block for i, block in candidates.items() if not title_counts[nodes[i].parent]
    }
    boilerplate_indices = _find_labelled_boilerplate(
        nodes, first_blocks, sizes
    ) | _find_comment_threads(nodes, candidates)
    for idx in boilerplate_indices | _find_cards(nodes, card_candidates, sizes):
        flags[idx] = flags[idx] or not title_counts[idx]
    return _propagate_to_descendants(nodes, flags)


def _find_body_start(nodes: list[Node], prose_lengths: list[int]) -> int:
    """Find the first prose node after a heading. Comments and teasers can only appear after it."""
    seen_heading = False
    for idx, length in enumerate(prose_lengths):
        if length and nodes[nodes[idx].parent].tag in HEADINGS:
            seen_heading = True
        elif length and seen_heading:
            return idx
    return len(nodes)


def _find_labelled_boilerplate(
    nodes: list[Node], first_blocks: dict[int, Node], sizes: list[int]
) -> set[int]:
    """Find elements whose first text block labels them as adverts, comments or related content."""

    def has_boilerplate_label(idx: int, block: Node) -> bool:
        element, text = nodes[block.parent], block.text
        if element.tag in HEADINGS and (
            _COMMENTS_PATTERN.fullmatch(text) or _RELATED_PATTERN.fullmatch(text)
        ):
            return idx in (block.parent, element.parent)
        return sizes[idx] < _SHORT_TEXT_LENGTH and bool(_ADVERT_PATTERN.fullmatch(text))

    return {
        idx for idx, block in first_blocks.items() if has_boilerplate_label(idx, block)
    }


def _find_comment_threads(nodes: list[Node], first_blocks: dict[int, Node]) -> set[int]:
    """Find containers that follow a comments heading, up to the next non-container sibling."""
    comment_indices = set()
    in_comments = defaultdict(bool)
    for idx in sorted(first_blocks):
        node, text = nodes[idx], first_blocks[idx].text
        if node.tag not in _CONTAINER_TAGS:
            in_comments[node.parent] = node.tag in HEADINGS and bool(
                _COMMENTS_PATTERN.fullmatch(text)
            )
        elif in_comments[node.parent]:
            comment_indices.add(idx)
    return comment_indices


def _find_cards(
    nodes: list[Node], first_blocks: dict[int, Node], sizes: list[int]
) -> set[int]:
    """Find comment and teaser cards: similar siblings that make up most of their parent's text.

    A card is an `article`, or a `div` that starts with a link. A linked `h2` does not count, since
    it introduces an article section, such as an entry in a ranked list.
    """
    sibling_groups = defaultdict(list)
    for idx, block in first_blocks.items():
        node = nodes[idx]
        leading_tag = nodes[block.parent].tag
        starts_with_link = block.linked == block.size and leading_tag != "h2"
        if node.tag == "article" or (node.tag == "div" and starts_with_link):
            sibling_groups[node.parent, node.tag, leading_tag].append(idx)
    return {
        idx
        for (parent, _, _), group in sibling_groups.items()
        if len(group) > 1 and 2 * sum(sizes[card] for card in group) > sizes[parent]
        for idx in group
    }


def _find_densest_element(nodes: list[Node], prose_lengths: list[int]) -> int:
    """Find the element with the most prose, weighting its own paragraphs above nested ones.

    Prose next to an `h1` is boosted, since comments rarely appear there.
    """
    scores = [0.0] * len(nodes)
    direct_lengths = [0] * len(nodes)
    for node, length in zip(nodes, prose_lengths):
        idx = node.parent
        if length and nodes[idx].tag in {"p", "pre", "blockquote", "li", *HEADINGS}:
            idx = nodes[idx].parent
        direct_lengths[idx] += length
        for weight in _ANCESTOR_WEIGHTS:
            if length and idx >= 0:
                scores[idx] += weight * length
                idx = nodes[idx].parent
    for idx in {node.parent for node in nodes if node.tag == "h1"}:
        scores[idx] += _TITLE_PROXIMITY_BOOST * direct_lengths[idx]
    return scores.index(max(scores))


def _find_title(
    nodes: list[Node], prose_lengths: list[int], densest_idx: int
) -> int | None:
    """Find the `h1` text node closest to the start of the densest element."""
    headings = [
        i
        for i, length in enumerate(prose_lengths)
        if length and nodes[nodes[i].parent].tag == "h1"
    ]
    return min(headings, key=lambda idx: abs(idx - densest_idx), default=None)


def _find_article_sections(
    nodes: list[Node],
    first_blocks: dict[int, Node],
    densest_idx: int,
    title_idx: int | None,
) -> set[int]:
    """Return the densest element and any siblings that are sections of the same titled article."""
    parent = nodes[densest_idx].parent
    if parent <= 0 or not _is_beside_title(nodes, densest_idx, title_idx):
        return {densest_idx}
    siblings = [
        idx for idx in first_blocks if idx > title_idx and nodes[idx].parent == parent
    ]
    last_idx = max(
        (i for i in siblings if nodes[first_blocks[i].parent].tag == "h2"), default=0
    )
    return {densest_idx, *[idx for idx in siblings if idx <= last_idx]}


def _find_landmarks(
    nodes: list[Node], subtree_prose: list[int], title_idx: int | None
) -> set[int]:
    """Find the `article` elements that contain the main content, falling back to `main` elements.

    Comments and teasers also use `article`, so prefer an element with the title and other prose.
    Otherwise use the one with the most prose, provided it has at least a fifth of the page total,
    along with any elements of the same tag that are siblings of the title.
    """
    title_ancestors, idx = [], title_idx or 0
    while (idx := nodes[idx].parent) > 0:
        title_ancestors.append(idx)
    for tag in ("article", "main"):
        for idx in title_ancestors:
            if nodes[idx].tag == tag and subtree_prose[idx] > subtree_prose[title_idx]:
                return {idx}
        candidates = [idx for idx, node in enumerate(nodes) if node.tag == tag]
        largest_idx = max(candidates, key=subtree_prose.__getitem__, default=None)
        if candidates and 5 * subtree_prose[largest_idx] >= subtree_prose[0] > 0:
            return {
                largest_idx,
                *[i for i in candidates if _is_beside_title(nodes, i, title_idx)],
            }
    return set()


def _is_beside_title(nodes: list[Node], idx: int, title_idx: int | None) -> bool:
    return (
        title_idx is not None
        and nodes[nodes[title_idx].parent].parent == nodes[idx].parent
    )
