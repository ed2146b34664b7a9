"""Per-node DOM features for the content model, based on markup, text volume and position.

No feature depends on the vocabulary of the text, so the model is language-independent.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

from spokewise.llm.dom import Node, Page, parse_attributes

FEATURES_PER_NODE = 16
FEATURE_BUCKETS = 2**15

# Heuristics for inferring a node's role from its tag and from keywords in class names, ids and ARIA roles.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg".split()
)
# Any other element is treated as a generic container, like a div.
_INFORMATIVE_TAGS = _BOILERPLATE_TAGS | frozenset(
    "#root #text article blockquote body dd dl dt figcaption figure h1 h2 h3 h4 header html li main ol p pre section"
    " table td tr ul".split()
)
_TAG_ALIASES = {
    "h5": "h4",
    "h6": "h4",
    "th": "td",
    "caption": "figcaption",
    "tbody": "table",
    "thead": "table",
}
_CONTROL_TAGS = frozenset("button form input select".split())
_ROLE_WORDS = {
    "furniture": """
        ad ads adsense advert advertisement advertising alert announcement aside banner bottom breadcrumb breadcrumbs
        comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs cta dialog
        disclaimer discussion disqus feedback foot footer form gdpr legal login masthead menu modal nav navbar
        navigation newsletter notice notification overlay pager pagination popular popup promo promoted promotion rail
        reactions recommended related replies reply respond responses search share sharing side sidebar signup skip
        social sponsor sponsored subscribe subscription tags teaser toolbar topbar trending widget widgets
    """,
    "heading": "author byline head header meta top",
    "content": "article body content entry main post prose story text",
}
_ROLE_BY_WORD = {
    word: role for role, words in _ROLE_WORDS.items() for word in words.split()
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as ``has-sidebar`` describe the surrounding layout, not the element itself.
_LAYOUT_NAME = re.compile(r"\b(?:has|no|with|without)[-_]\w+")
_INVISIBLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_SENTENCE_ENDS = tuple('.!?。"”')


@dataclass(slots=True)
class _SubtreeTotals:
    """Aggregate counts for a node's subtree. ``prose`` excludes link text and boilerplate descendants."""

    chars: int
    link_chars: int
    blocks: int
    sentences: int
    controls: int
    prose: int


def _infer_role(node: Node) -> str:
    """Infer a node's role from its markup, concatenating multiple roles. ``furniture`` denotes boilerplate."""
    roles = {"furniture"} if node.tag in _BOILERPLATE_TAGS else set()
    if node.attributes:
        attributes = parse_attributes(node.attributes)
        if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
            return "furniture"
        names = _LAYOUT_NAME.sub(
            "",
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            ),
        )
        roles.update(
            _ROLE_BY_WORD.get(part.lower(), "") for part in _NAME_PART.findall(names)
        )
    return "".join(sorted(roles))


def _assign_roles(nodes: list[Node]) -> list[str]:
    """Return each node's role. A node with an h1 and over a third of the non-link text is never boilerplate."""
    chars = [len(node.text) - node.link_chars for node in nodes]
    has_headline = [node.tag == "h1" for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        chars[nodes[index].parent] += chars[index]
        has_headline[nodes[index].parent] |= has_headline[index]
    return [
        (
            _infer_role(node).replace("furniture", "")
            if contains_h1 and 3 * char_count > chars[0]
            else _infer_role(node)
        )
        for node, char_count, contains_h1 in zip(nodes, chars, has_headline)
    ]


def _compute_subtree_totals(
    nodes: list[Node], roles: list[str]
) -> list[_SubtreeTotals]:
    totals = []
    for node in nodes:
        chars = len(node.text)
        ends_sentence = node.text.endswith(_SENTENCE_ENDS)
        totals.append(
            _SubtreeTotals(
                chars,
                node.link_chars,
                chars > 0,
                ends_sentence,
                node.tag in _CONTROL_TAGS,
                chars - node.link_chars,
            )
        )
    for index in range(len(nodes) - 1, 0, -1):
        child_totals = totals[index]
        parent_totals = totals[nodes[index].parent]
        parent_totals.chars += child_totals.chars
        parent_totals.link_chars += child_totals.link_chars
        parent_totals.blocks += child_totals.blocks
        parent_totals.sentences += child_totals.sentences
        parent_totals.controls += child_totals.controls
        parent_totals.prose += 0 if "furniture" in roles[index] else child_totals.prose
    return totals


def _find_landmarks(
    page: Page, totals: list[_SubtreeTotals], in_boilerplate: list[bool]
) -> tuple[int, int]:
    """Return the indices of the likeliest headline and the element with the most direct prose, defaulting to the root."""
    nodes = page.nodes
    headline_candidates = [(False, False, False, 0)]
    prose_scores = Counter({0: 0})
    for index, node in enumerate(nodes):
        is_h1 = bool(node.text) and nodes[node.parent].tag == "h1"
        is_title = 2 * len(node.text) > len(page.title) and node.text in page.title
        if is_h1 or is_title:
            headline_candidates.append(
                (
                    not in_boilerplate[index] and not node.link_chars,
                    is_title,
                    is_h1,
                    index,
                )
            )
        if index and totals[index].blocks == 1 and totals[node.parent].blocks > 1:
            prose_scores[node.parent] += totals[index].prose * (
                0.01 if in_boilerplate[index] else 1
            )
    return max(headline_candidates)[-1], max(prose_scores, key=prose_scores.get)


def _relative_positions(
    nodes: list[Node], totals: list[_SubtreeTotals], landmark: int
) -> list[str]:
    """Label each node as around or inside a landmark, or as before or after it with a distance in branch points."""
    if not landmark:
        return ["nowhere"] * len(nodes)
    ancestor_distances = {landmark: 0}
    index = landmark
    while index:
        parent = nodes[index].parent
        ancestor_distances[parent], index = (
            ancestor_distances[index] + (totals[parent].prose > totals[index].prose),
            parent,
        )
    positions = []
    for index, node in enumerate(nodes):
        if index in ancestor_distances:
            positions.append("around")
        elif node.parent == landmark:
            positions.append("inside")
        elif node.parent in ancestor_distances:
            positions.append(
                f"{'before' if index < landmark else 'after'}{min(max(ancestor_distances[node.parent], 1), 3)}"
            )
        else:
            positions.append(positions[node.parent])
    return positions


class _FeatureBucketCache(dict):
    """Cache of feature hash buckets, each computed on first access."""

    def __missing__(self, feature: tuple) -> int:
        return self.setdefault(feature, crc32(repr(feature).encode()) % FEATURE_BUCKETS)


def extract_node_features(page: Page) -> list[int]:
    """Return a flat list of ``FEATURES_PER_NODE`` hashed features per node, in node order."""
    nodes, buckets = page.nodes, _FeatureBucketCache()
    roles = _assign_roles(nodes)
    totals = _compute_subtree_totals(nodes, roles)
    in_boilerplate, in_article = [False], [False]
    for node, role in zip(nodes[1:], roles[1:]):
        in_boilerplate.append(in_boilerplate[node.parent] or "furniture" in role)
        in_article.append(
            in_article[node.parent]
            or node.tag in ("article", "main")
            or role == "content"
        )
    headline_pos, prose_pos = (
        _relative_positions(nodes, totals, landmark)
        for landmark in _find_landmarks(page, totals, in_boilerplate)
    )
    tags = [
        node.tag if node.tag in _INFORMATIVE_TAGS else _TAG_ALIASES.get(node.tag, "div")
        for node in nodes
    ]
    sibling_counts = Counter(
        (node.parent, tag, subtree.blocks > 1)
        for node, tag, subtree in zip(nodes, tags, totals)
    )
    has_article = any(in_article)
    page_chars = max(totals[0].chars, 1)

    features = []
    for index, (node, tag, subtree) in enumerate(zip(nodes, tags, totals)):
        parent = max(node.parent, 0)
        blocks = max(subtree.blocks, 1)
        node_type = (
            "text"
            if node.text
            else ("empty", "single", "group")[min(subtree.blocks, 2)]
        )
        values = (
            tag,
            (tag, tags[parent]),
            (tag, headline_pos[index]),
            (roles[index], headline_pos[index] == "around"),
            (bool(node.attributes), tag == "div", prose_pos[index]),
            (in_article[index], has_article),
            headline_pos[index],
            (headline_pos[index], prose_pos[index]),
            8 * subtree.chars // page_chars,
            (subtree.chars // blocks).bit_length(),
            -(-4 * subtree.link_chars // max(subtree.chars, 1)),
            (4 * subtree.sentences // blocks, min(blocks.bit_length(), 3)),
            (min(sibling_counts[node.parent, tag, subtree.blocks > 1], 3), tag),
            (subtree.controls > 0, "©" in node.text),
        )
        features += [
            buckets[node_type, feature_index, value]
            for feature_index, value in enumerate(values)
        ]
        features += [
            buckets["role", roles[index]],
            buckets["furniture", in_boilerplate[index]],
        ]
    return features
