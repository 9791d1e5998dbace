"""Columnar DOM trees for a batch of pages, with feature extraction and tree-constrained decoding."""

from collections.abc import Iterable
from operator import attrgetter

import numpy as np

from tuneloom.llm.arrays import sizes_to_offsets, concat_ranges, find_run_offsets
from tuneloom.llm.html.dom import HINT_BITS, NAME_BITS, TAG_GROUPS, parse

#: Number of hashed class and id features, which are the last rows of the feature matrix.
N_NAME_FEATURES = 2 * NAME_BITS

_CONTENT_HINT = HINT_BITS["content"]
# Maximum length of a text block that could be a byline (an author name or a date).
_SIGNATURE_CHARS = 40
_COPYRIGHT_PREFIXES = ("©", "Copyright ")


class Forest:
    """Flattened DOM trees. Page `p` spans nodes `offsets[p]` (its root) up to `offsets[p + 1]`.

    Each root is its own parent.
    """

    def __init__(self, pages: Iterable[str | None]):
        trees = [parse(page or "") for page in pages]
        nodes = [node for tree in trees for node in tree]
        sizes = [len(tree) for tree in trees]
        self.offsets = sizes_to_offsets(sizes)
        self.texts = [node.text for node in nodes]
        self.page = np.repeat(np.arange(len(trees)), sizes)
        self.own = np.arange(len(nodes))
        self.root = self.offsets[self.page]
        get_fields = attrgetter(
            "parent", "end", "tag_group", "hints", "link_chars", "n_tags"
        )
        parent, end, self.tag_group, self.hints, self.link_chars, self.n_tags = (
            np.array(list(map(get_fields, nodes))).T
        )
        flags = np.array(
            list(
                map(
                    attrgetter(
                        "has_lead", "weak_hints", "is_anchor", "class_bits", "id_bits"
                    ),
                    nodes,
                )
            )
        )
        (
            self.has_lead,
            self.weak_hints,
            self.is_anchor,
            self.class_bits,
            self.id_bits,
        ) = flags.T
        self.parent, self.end = parent + self.root, end + self.root
        self.chars = np.array(list(map(len, self.texts)))
        self.is_text = self.chars > 0
        self.hints[self._frames_the_article()] &= _CONTENT_HINT

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def path_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where `mask` is true, falling back to its root."""
        ancestors = np.where(mask, self.own, self.parent)
        while (ancestors != ancestors[ancestors]).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def is_in_group(self, *groups: str) -> np.ndarray:
        """Return a mask of nodes in any of the given tag groups. Text blocks inherit their parent's group."""
        return np.array([group in groups for group in TAG_GROUPS])[self.tag_group]

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape (n_features, n_nodes)."""
        chars = self.subtree_sum(self.chars)
        link_density = self.subtree_sum(self.link_chars) / np.maximum(chars, 1)
        rows = [
            *self._density_features(chars, link_density),
            *self._sibling_features(chars, link_density),
            *self._markup_features(),
            *self._layout_features(chars, link_density),
            *self._section_features(chars, link_density),
            *self._name_features(),
        ]
        return np.array(rows, np.float32)

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely node selection as a mask.

        Every selected node must have a selected parent, and every selected element must have a selected child.
        """
        parents = self.parent.tolist()
        scores = log_odds.tolist()
        n = len(log_odds)
        best_child, selected = [None] * n, [False] * n
        for node in reversed(range(n)):
            if best_child[node] is not None:
                scores[node] += min(scores[best_child[node]], 0)
            if (parent := parents[node]) != node:
                scores[parent] += max(scores[node], 0)
                if (
                    best_child[parent] is None
                    or scores[node] >= scores[best_child[parent]]
                ):
                    best_child[parent] = node
        for node, parent in enumerate(parents):
            is_candidate = scores[node] > 0 or best_child[parent] == node
            selected[node] = is_candidate and (parent == node or selected[parent])
        return np.array(selected)

    def _frames_the_article(self) -> np.ndarray:
        """Flag containers with a headline and most of the page's text. These are not boilerplate, despite any hints."""
        chars = self.subtree_sum(self.chars)
        has_headline = self.subtree_sum(self.is_in_group("headline")) > 0
        return self.is_in_group("box") & has_headline & (2 * chars > chars[self.root])

    def _density_features(
        self, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        n_blocks = self.subtree_sum(self.is_text)
        text_share = chars / np.maximum(chars[self.root], 1)
        n_punctuation = self.subtree_sum(
            np.array([text.count(".") + text.count(",") for text in self.texts])
        )
        char_offsets = sizes_to_offsets(self.chars)
        position = (char_offsets[:-1] - char_offsets[self.root]) / np.maximum(
            chars[self.root], 1
        )
        node_stats = [link_density, text_share, chars / np.maximum(n_blocks, 1)]
        ancestor_stats = [
            values[ancestor]
            for ancestor in (self.parent, self.parent[self.parent])
            for values in node_stats
        ]
        chars_per_tag = chars / (self.subtree_sum(self.n_tags) + 1)
        n_copyrights = self.subtree_sum(
            np.array([text.startswith(_COPYRIGHT_PREFIXES) for text in self.texts])
        )
        text_stats = [
            n_punctuation / np.maximum(chars, 1),
            n_copyrights / np.maximum(n_blocks, 1),
        ]
        return [
            chars,
            n_blocks,
            chars_per_tag,
            *text_stats,
            position,
            position + text_share,
            *node_stats,
            *ancestor_stats,
        ]

    def _sibling_features(
        self, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        """Compute sibling features. A text block that is an only child uses its parent's siblings."""
        group_key = np.where(self.own == self.root, -1 - self.own, self.parent)
        order = np.argsort(group_key, kind="stable")
        sizes = np.diff(find_run_offsets(group_key[order]))
        rank = np.argsort(order)
        n_before = concat_ranges(0, sizes)[rank]
        n_after = np.repeat(sizes, sizes)[rank] - n_before - 1
        parent_tag_key = self.parent * len(TAG_GROUPS) + self.tag_group
        rows = [n_before, n_after, np.bincount(parent_tag_key)[parent_tag_key]]
        for step, exists in ((-1, n_before > 0), (1, n_after > 0)):
            sibling = order.take(rank + step, mode="clip")
            same_tag = self.tag_group[sibling] == self.tag_group
            rows += [
                np.where(exists, values, -1)
                for values in (chars[sibling], link_density[sibling], same_tag)
            ]
        element = np.where(
            self.is_text & (n_before + n_after == 0), self.parent, self.own
        )
        return [values[element] for values in rows]

    def _markup_features(self) -> list[np.ndarray]:
        hints = [self.hints & bit > 0 for bit in HINT_BITS.values()]
        hints += [
            self.weak_hints & bits > 0
            for bits in (_CONTENT_HINT, HINT_BITS["comments"], ~_CONTENT_HINT)
        ]
        depth = self.path_sum(np.ones(len(self.own)))
        tag_depths = [
            self.path_sum(self.is_in_group(name) & ~self.is_text)
            for name in ("article", "landmark")
        ]
        return [
            self.is_text,
            depth,
            *map(self.is_in_group, TAG_GROUPS),
            *hints,
            *map(self.path_sum, hints),
            *tag_depths,
        ]

    def _layout_features(
        self, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        """Compute position features relative to the headline and the core (the element with most non-link prose)."""
        is_headline = (
            self.is_text & self.is_in_group("headline") & (self.link_chars == 0)
        )
        has_headline = self.subtree_sum(is_headline) > 0
        is_content = self.hints | self.weak_hints == _CONTENT_HINT
        is_boilerplate = self.hints & ~_CONTENT_HINT > 0
        has_content = self.subtree_sum(is_content) > 0
        # Wrappers such as "with-sidebar" carry boilerplate hints, so exclude them based on what they contain.
        boilerplate_depth = self.path_sum(is_boilerplate & ~has_headline)
        strict_boilerplate_depth = self.path_sum(
            is_boilerplate & ~has_headline & ~has_content
        )

        prose_scores = (self.chars - self.link_chars) * 0.1 ** (
            boilerplate_depth + strict_boilerplate_depth
        )
        scores = np.bincount(self.parent[self.parent], prose_scores, len(prose_scores))
        core = np.lexsort((-scores, self.page))[self.offsets[:-1]][self.page]
        has_core = (self.own <= core) & (core < self.end)
        common_depth = self.path_sum(has_core)
        article_depth = self.path_sum(has_core & has_headline)
        headlines_before = sizes_to_offsets(is_headline)
        container = self.nearest(
            self.is_in_group("box", "section", "article", "landmark", "cell")
            & ~self.is_text
        )
        n_headings, n_paragraphs = (
            self.subtree_sum(self.is_in_group(name))
            for name in ("heading", "paragraph")
        )
        text_share = chars / np.maximum(chars[self.root], 1)
        container_features = [
            has_headline,
            is_content,
            has_core,
            text_share,
            link_density,
            n_headings,
            n_paragraphs,
        ]
        return [
            *(values[container] for values in container_features),
            has_headline,
            has_content,
            has_core,
            boilerplate_depth,
            strict_boilerplate_depth,
            self.path_sum(is_boilerplate & ~has_core),
            self.path_sum(is_content),
            self.path_sum(~has_core & ~self.is_text),
            common_depth[core] - common_depth,
            np.where(has_headline[self.root], article_depth[core] - article_depth, -1),
            np.where(
                has_headline[self.root],
                headlines_before[:-1] - headlines_before[self.root],
                -1,
            ),
            np.sign(self.own - core),
            has_content[self.root],
            self.subtree_sum(is_boilerplate)[self.root] > 0,
        ]

    def _section_features(
        self, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        """Compute language-independent features of the enclosing section that distinguish comment threads from prose.

        A thread is a series of entries, often with bylines. Each entry is a container without a heading or a text
        block with a leading inline element.
        """
        n = len(self.own)
        is_element = ~self.is_text & (self.own != self.root)
        first_text = np.minimum.accumulate(
            np.where(self.is_text, self.own, n - 1)[::-1]
        )[::-1]
        is_container = is_element & self.is_in_group(
            "box", "section", "article", "landmark"
        )
        n_blocks = self.subtree_sum(self.is_text)
        n_headings = self.subtree_sum(self.is_in_group("heading", "headline"))
        has_title = (
            is_container
            & (n_blocks > 1)
            & self.is_in_group("heading", "headline")[first_text]
        )
        is_entry = (
            (is_container | is_element & self.is_in_group("item"))
            & (n_headings == 0)
            & (self.end - self.own > 2)
        )
        has_byline = (
            is_entry & (n_blocks > 1) & (self.chars[first_text] <= _SIGNATURE_CHARS)
        )
        entry_chars = self.subtree_sum(self.chars * (self.path_sum(is_entry) > 0))
        title_has_digit = np.zeros(n, bool)
        title_has_digit[has_title] = [
            any(map(str.isdigit, self.texts[idx]))
            for idx in first_text[has_title].tolist()
        ]
        last_text = np.maximum.accumulate(np.where(self.is_text, self.own, 0))[
            self.end - 1
        ]
        section_features = [
            self.subtree_sum(is_entry),
            self.subtree_sum(has_byline),
            self.subtree_sum(has_byline) / np.maximum(n_blocks, 1),
            self.subtree_sum(self.has_lead) / np.maximum(n_blocks - 1, 1),
            entry_chars / np.maximum(chars - self.chars[first_text], 1),
            np.bincount(self.parent, has_title, n)[self.parent],
            last_text == last_text[self.parent],
            self.is_in_group("headline")[first_text],
            self.weak_hints & ~_CONTENT_HINT > 0,
            chars / np.maximum(chars[self.parent], 1),
            *(
                self.tag_group,
                has_title,
                title_has_digit,
                self.is_anchor,
                n_headings,
                n_blocks,
                link_density,
            ),
        ]
        section = self.nearest(
            has_title | is_element & (self.weak_hints & ~_CONTENT_HINT > 0)
        )
        return [self.has_lead, *(values[section] for values in section_features)]

    def _name_features(self) -> list[np.ndarray]:
        """Return hashed features of the nearest classes and id, so the model can learn site-specific names."""
        nearest_bits = [
            bits[self.nearest(bits > 0)] for bits in (self.class_bits, self.id_bits)
        ]
        return [bits >> bit & 1 for bits in nearest_bits for bit in range(NAME_BITS)]
