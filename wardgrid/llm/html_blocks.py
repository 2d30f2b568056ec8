"""Segment a web page into a flat list of text blocks and extract shallow features for each.

No feature depends on a container's tag name, or on any class or id attribute.
"""

from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# In order: elements that group blocks, elements that start a new block, void elements (no end tag),
# and elements whose text is ignored because it is not visible prose.
CONTAINER_TAGS = frozenset(
    """address article aside body center details dialog div fieldset figure footer form header
    hgroup html main menu nav section""".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr legend li ol p pre summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset(
    """audio button canvas iframe label legend noscript object script select style svg template
    textarea title video""".split()
)
# Elements that are implicitly closed by the start tag of the next item.
ITEM_TAGS = frozenset("dd dt li td th".split())
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

FEATURE_NAMES = (
    "words",
    "link_density",
    # The previous and next blocks.
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    # Sibling blocks and h1 headings in the same container.
    "sibling_words",
    "sibling_link_density",
    "headline_words",
    # The container's non-link word count relative to the largest container (most non-link words).
    "word_share",
    # The same two features for the parent container.
    "outer_headline_words",
    "outer_word_share",
    # The highest non-link word count, excluding h1 words, of any other container with an h1.
    "rival_words",
    # Distance to the largest container, in words (negative before it) and in link blocks.
    "words_between",
    "links_between",
    "heading_level",
)


class Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    container: int = 0
    silent: bool = False
    linked: bool = False


class Block(NamedTuple):
    text: str = ""
    words: int = 0
    linked_words: int = 0
    container: int = 0
    heading_level: int = 0

    @property
    def link_density(self) -> float:
        return self.linked_words / max(self.words, 1)


def extract_block_features(html: str) -> list[dict]:
    """Return the `text` and `features` of each block, with features in `FEATURE_NAMES` order."""
    segmenter = _Segmenter()
    blocks = segmenter.blocks_of(html)
    words = Counter()
    non_link_words = Counter()
    h1_words = Counter()
    for block in blocks:
        words[block.container] += block.words
        non_link_words[block.container] += block.words - block.linked_words
        h1_words[block.container] += block.words * (block.heading_level == 1)
    largest_container = max(non_link_words, key=non_link_words.get, default=None)
    top_h1_containers = Counter(
        {c: non_link_words[c] - h1_words[c] for c in +h1_words}
    ).most_common(2)
    windows = zip([Block(), *blocks], blocks, [*blocks[1:], Block()])
    records = []
    for (prev_block, block, next_block), distance in zip(
        windows, _distances_to_container(largest_container, blocks)
    ):
        container, sibling_words = block.container, words[block.container] - block.words
        features = [
            x
            for b in (block, prev_block, next_block)
            for x in (b.words, b.link_density)
        ]
        features += [
            sibling_words,
            (words[container] - non_link_words[container] - block.linked_words)
            / max(sibling_words, 1),
        ]
        for c in (container, segmenter.outer[container]):
            features += [
                h1_words[c],
                non_link_words[c] / max(non_link_words[largest_container], 1),
            ]
        features += [
            max([0, *(count for c, count in top_h1_containers if c != container)])
        ]
        records.append(
            {
                "text": block.text,
                "features": [*features, *distance, block.heading_level],
            }
        )
    return records


def _distances_to_container(
    container: int | None, blocks: list[Block]
) -> list[tuple[int, int]]:
    """Return the distance in words and link blocks from each block (inclusive) to `container`."""
    container_indices = [
        i for i, block in enumerate(blocks) if block.container == container
    ]
    cum_words = [0, *accumulate(block.words for block in blocks)]
    cum_links = [0, *accumulate(block.link_density > 0.5 for block in blocks)]
    distances = []
    for i in range(len(blocks)):
        start, end = (
            (container_indices[0], i)
            if i < container_indices[0]
            else (min(i, container_indices[-1]) + 1, i + 1)
        )
        distances.append(
            (cum_words[end] - cum_words[start], abs(cum_links[end] - cum_links[start]))
        )
    return distances


class _Segmenter(HTMLParser):
    """Split visible text at block element boundaries, tolerating malformed markup."""

    def __init__(self) -> None:
        super().__init__()
        # Parent container ID, indexed by container ID.
        self.outer: list[int | None] = [None]
        self._open = [Element()]
        self._open_tags = Counter()
        self._blocks = []
        self._parts = []
        self._linked_words = 0

    def blocks_of(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            current_tag = self._open[-1].block_tag
            if current_tag == "p" or current_tag in ITEM_TAGS and tag in ITEM_TAGS:
                self.handle_endtag(current_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append(self._element(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._parts.append(data)
            self._linked_words += len(data.split()) if self._open[-1].linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do, instead of raising on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def _element(
        self, parent: Element, tag: str, attrs: dict[str, str | None]
    ) -> Element:
        hidden = "hidden" in attrs or "display:none" in (
            attrs.get("style") or ""
        ).replace(" ", "")
        if tag in CONTAINER_TAGS:
            self.outer.append(parent.container)
        return Element(
            tag,
            tag if tag in BLOCK_TAGS else parent.block_tag,
            len(self.outer) - 1 if tag in CONTAINER_TAGS else parent.container,
            parent.silent or hidden or tag in IGNORED_TAGS,
            parent.linked or tag == "a" and "href" in attrs,
        )

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            element = self._open[-1]
            linked_words = min(self._linked_words, len(words))
            level = HEADING_LEVELS.get(element.block_tag, 0)
            counts = len(words), linked_words
            self._blocks.append(
                Block(" ".join(words), *counts, element.container, level)
            )
        self._parts, self._linked_words = [], 0
