"""Per-block features for main-content extraction: text statistics, DOM context and position on the page."""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from cohortwise.llm import ragged
from cohortwise.llm.crf import SequenceBatch
from cohortwise.llm.html_blocks import HEADING_TAGS, Element, Page


class Region(IntEnum):
    """Page region types. All values after ``ARTICLE`` are boilerplate."""

    (
        UNKNOWN,
        MAIN,
        ARTICLE,
        HEADER,
        MENU,
        FOOTER,
        SIDEBAR,
        NOTICE,
        ADVERT,
        FORM,
        COMMENTS,
        SHARING,
        BYLINE,
    ) = range(13)


# The semantic HTML tag for each region, and the keywords that sites use in its id, class or role attribute.
REGION_TAGS = {
    Region.MAIN: "main",
    Region.ARTICLE: "article",
    Region.HEADER: "header",
    Region.MENU: "nav",
    Region.FOOTER: "footer",
    Region.SIDEBAR: "aside",
    Region.FORM: "form",
}
REGION_WORDS = {
    Region.MAIN: "main content primary text body".split(),
    Region.ARTICLE: "article post entry story prose".split(),
    Region.HEADER: "header masthead head hdr top topbar logo brand".split(),
    Region.MENU: "nav navbar navigation menu menubar breadcrumb crumb pagination pager toolbar skip".split(),
    Region.FOOTER: "footer foot ftr bottom copyright colophon contentinfo legal".split(),
    Region.SIDEBAR: "sidebar side aside rail widget complementary related recommended popular trending teaser".split(),
    Region.NOTICE: "cookie consent gdpr notice alert modal popup overlay dialog disclaimer paywall".split(),
    Region.ADVERT: "ad advert advertisement advertising adsbygoogle adslot banner promo sponsor sponsored".split(),
    Region.FORM: "form search login signup subscribe newsletter".split(),
    Region.COMMENTS: "comment cmt reply replies respond response discussion disqus feedback".split(),
    Region.SHARING: "share sharing social follow tags".split(),
    Region.BYLINE: "byline author meta date dateline timestamp".split(),
}
# Phrases that commonly appear in short blocks of each region.
REGION_PHRASES = {
    Region.FOOTER: [
        "©",
        "copyright",
        "all rights reserved",
        "privacy policy",
        "terms of",
    ],
    Region.SIDEBAR: ["related", "read more", "you may also", "most read", "see also"],
    Region.NOTICE: ["cookies", "enable javascript", "your browser"],
    Region.ADVERT: ["advertisement", "sponsored", "buy now"],
    Region.FORM: ["subscribe", "newsletter", "sign up", "log in"],
    Region.COMMENTS: [
        "comment",
        "reply",
        "responses",
        "wrote:",
        "says:",
        "kommentar",
        "comentario",
    ],
    Region.SHARING: ["share this", "share on", "follow us"],
}

_ANCESTOR_TAGS = "article main section header nav footer aside form ul ol dl table blockquote pre figure label".split()
# Tags that structure content within a single text, and so do not start a new container.
_FLOW_TAGS = HEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tr".split()
)
_TAG_GROUPS = [
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dt dd",
    "td th caption",
    "blockquote pre figcaption",
    "article main",
]
_BLOCK_KINDS = {
    tag: kind for kind, tags in enumerate(_TAG_GROUPS, 1) for tag in tags.split()
}
_END_PUNCTUATION_CLASSES = (
    dict.fromkeys('.!?"”»。', 1) | dict.fromkeys(",;:", 2) | {"…": 3}
)
_SHORT_BLOCK_CHARS = 240
_LINK_DENSITY_THRESHOLDS = (0, 0.25, 0.5, 0.8)

_BOILERPLATE_MASK = sum(1 << region for region in Region if region > Region.ARTICLE)
_TAG_BITS = {tag: 1 << (len(Region) + i) for i, tag in enumerate(_ANCESTOR_TAGS)}
_TAG_REGIONS = {tag: int(region) for region, tag in REGION_TAGS.items()}
_WORD_REGIONS = {
    word + suffix: int(region)
    for region, words in REGION_WORDS.items()
    for word in words
    for suffix in ("", "s")
}
_PHRASE_REGIONS = {
    phrase: int(region)
    for region, phrases in REGION_PHRASES.items()
    for phrase in phrases
}
_PHRASE = re.compile("|".join(map(re.escape, _PHRASE_REGIONS)))
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Ignore auto-generated names, where a keyword match would be accidental, and names that describe a state or topic.
_IGNORED_NAME = re.compile(
    r"\b(?:(?=[a-zA-Z]*+\d++[a-zA-Z])\w++|(?:has|with|no|tag|category)[-_][\w-]*+)"
)


class BlockFeatures(NamedTuple):
    """Integer-encoded categorical features of a block. Each field's default is that feature's cardinality."""

    kind: int = len(_TAG_GROUPS) + 1
    is_title: int = 2
    log_length: int = 12
    link_level: int = 5
    ending: int = 4
    wording: int = len(Region)
    region: int = len(Region)
    is_furniture: int = 2
    is_listed: int = 2
    in_core: int = 2
    # is_plain: in the core and not boilerplate. is_prose: plain, with a tag from _TAG_GROUPS.
    # is_alone: plain, without links, and the only block in the core.
    is_plain: int = 2
    is_prose: int = 2
    is_alone: int = 2
    # Position relative to the core: inside it, or one to three levels above it, either before or after.
    place: int = 7
    # Position relative to the body text: well before, just before, between its blocks, part of it, or after.
    stage: int = 5
    # Number of h1 blocks seen so far (capped at 2), or 3 if the page has no headline.
    headlines: int = 4
    after_comments: int = 2
    log_alike: int = 4
    core_has_headline: int = 2
    container_is_core: int = 2
    container_has_headline: int = 2
    container_smallness: int = 8


# Each tuple defines one feature cross. The crosses are followed by one binary flag per enclosing region and tag.
_FEATURE_CROSSES = [
    ("kind", "in_core", "is_furniture"),
    ("kind", "place"),
    ("log_length", "is_plain"),
    ("link_level", "is_plain"),
    ("ending",),
    ("wording", "is_prose"),
    ("region",),
    ("is_alone",),
    ("is_listed", "in_core", "core_has_headline"),
    ("stage", "is_title", "in_core", "is_furniture"),
    ("stage", "is_listed", "link_level"),
    ("headlines", "container_is_core"),
    ("after_comments", "container_has_headline"),
    ("log_alike", "in_core", "is_furniture"),
    ("container_smallness",),
]
_CROSS_SHAPES = [
    [getattr(BlockFeatures(), name) for name in names] for names in _FEATURE_CROSSES
]
_N_FLAGS = len(Region) + len(_ANCESTOR_TAGS)
_FEATURE_OFFSETS = ragged.bounds_from_lengths(
    np.array([*map(math.prod, _CROSS_SHAPES), *[2] * _N_FLAGS])
)
N_FEATURES = int(_FEATURE_OFFSETS[-1])
N_TRANSITION_TYPES = 5


def featurize_pages(pages: Sequence[Page]) -> SequenceBatch:
    """Build a CRF input batch with one sequence per page and one position per block."""
    rows = [
        (transition, flags, *values)
        for page in pages
        for transition, flags, values in _Layout(page).describe()
    ]
    transitions, flags, *columns = (
        np.array(rows, np.int64).reshape(-1, 2 + len(BlockFeatures())).T
    )
    by_name = dict(zip(BlockFeatures._fields, columns))
    crossed = [
        np.ravel_multi_index([by_name[name] for name in cross], shape)
        for cross, shape in zip(_FEATURE_CROSSES, _CROSS_SHAPES)
    ]
    features = (
        np.column_stack([*crossed, flags[:, None] >> np.arange(_N_FLAGS) & 1])
        + _FEATURE_OFFSETS[:-1]
    )
    bounds = ragged.bounds_from_lengths(
        np.array([len(page.blocks) for page in pages], np.int64)
    )
    return SequenceBatch(features.astype(np.int16), transitions.copy(), bounds)


class _Layout:
    """DOM statistics for a page, indexed by element number. The *core* is the element with the most body text."""

    def __init__(self, page: Page):
        self.elements, self.blocks = page
        self.chars, self.n_blocks, self.has_headline = (
            [0] * len(self.elements) for _ in range(3)
        )
        for text, element, _ in self.blocks:
            self.chars[element.number] += len(text)
            self.n_blocks[element.number] += 1
        for element in self.elements[:0:-1]:
            idx = element.number
            parent_idx = element.parent.number
            self.chars[parent_idx] += self.chars[idx]
            self.n_blocks[parent_idx] += self.n_blocks[idx]
            self.has_headline[parent_idx] |= self.has_headline[idx] or element.tag in (
                "h1",
                "main",
            )
        self._inherit()
        self.densest = self._densest_container()
        self._surround(self.elements[self.densest])

    def describe(self) -> Iterator[tuple[int, int, BlockFeatures]]:
        """Yield each block's transition type from the previous block, its flags and its features."""
        containers = [self._container_of(element) for _, element, _ in self.blocks]
        is_boilerplate = [
            self.flags[element.number] & _BOILERPLATE_MASK > 0
            for _, element, _ in self.blocks
        ]
        body_blocks = {
            i
            for i, container in enumerate(containers)
            if container == self.densest and not is_boilerplate[i]
        }
        first = min(body_blocks, default=0)
        last = max(body_blocks, default=0)
        prev_box = None
        n_headlines = 0
        after_comments = False
        core = self.core.number
        for i, (text, element, link_density) in enumerate(self.blocks):
            idx, box, container = (
                element.number,
                self.elements[element.box],
                containers[i],
            )
            kind = _BLOCK_KINDS.get(box.tag, 0)
            distance = min(self.core_distances[idx], 3)
            is_plain = not distance and not is_boilerplate[i]
            phrase_match = len(text) < _SHORT_BLOCK_CHARS and _PHRASE.search(
                text.lower()
            )
            phrase_region = _PHRASE_REGIONS[phrase_match[0]] if phrase_match else 0
            n_headlines += box.tag == "h1"
            if box.tag in HEADING_TAGS and (
                phrase_region == Region.COMMENTS or box.tag in ("h1", "h2")
            ):
                after_comments = phrase_region == Region.COMMENTS and box.tag != "h1"
            features = BlockFeatures(
                kind=kind,
                is_title=box.tag in ("h1", "h2"),
                log_length=min(len(text).bit_length(), 11),
                link_level=bisect_left(_LINK_DENSITY_THRESHOLDS, link_density),
                ending=_END_PUNCTUATION_CLASSES.get(text[-1], 0),
                wording=phrase_region,
                region=self.regions[idx],
                is_furniture=is_boilerplate[i],
                is_listed=self.is_listed[idx],
                in_core=not distance,
                is_plain=is_plain,
                is_prose=is_plain and kind > 0,
                is_alone=is_plain and not link_density and self.n_blocks[core] == 1,
                place=distance + 3 * (distance and idx > core),
                stage=(i >= first - 2)
                + (i >= first)
                + (i in body_blocks)
                + 2 * (i > last),
                headlines=min(n_headlines, 2) if self.has_headline[0] else 3,
                after_comments=after_comments,
                log_alike=min(self.n_alike[box.number].bit_length(), 3),
                core_has_headline=self.has_headline[core],
                container_is_core=container == core,
                container_has_headline=self.has_headline[container],
                container_smallness=min(
                    (self.chars[0] // self.chars[container]).bit_length() - 1, 7
                ),
            )
            yield 0 if prev_box is None else _link(prev_box, box), self.flags[
                idx
            ], features
            prev_box = box

    def _inherit(self) -> None:
        """Propagate regions, flags, containers and membership in a list of repeated records down the tree."""
        signatures = [
            (el.parent, el.tag, el.first_class, min(n, 2))
            for el, n in zip(self.elements, self.n_blocks)
        ]
        self.n_alike = list(map(Counter(signatures).get, signatures))
        self.regions, self.flags, self.containers, self.is_listed = (
            [0],
            [0],
            [0],
            [False],
        )
        for element in self.elements[1:]:
            idx = element.number
            parent_idx = element.parent.number
            region = self._own_region(element)
            is_repeated = self.n_alike[idx] > 1
            is_record = self.n_blocks[idx] > 1
            is_flow = (
                element.tag in _FLOW_TAGS
                or element.box != idx
                or (is_repeated and not is_record)
            )
            self.regions.append(region or self.regions[parent_idx])
            self.flags.append(
                self.flags[parent_idx] | 1 << region | _TAG_BITS.get(element.tag, 0)
            )
            self.containers.append(self.containers[parent_idx] if is_flow else idx)
            self.is_listed.append(
                self.is_listed[parent_idx] or (is_repeated and is_record)
            )

    def _is_running_text(self, element: Element) -> bool:
        return (
            self._container_of(element) == self.densest
            and not self.flags[element.number] & _BOILERPLATE_MASK
        )

    def _container_of(self, element: Element) -> int:
        box = self.elements[element.box]
        return self.containers[
            (
                box.parent.number
                if box.parent and self.n_blocks[box.number] == 1
                else box.number
            )
        ]

    def _own_region(self, element: Element) -> int:
        idx = element.number
        region = _TAG_REGIONS.get(element.tag, 0)
        if element.names and element.tag not in ("html", "body"):
            words = _NAME_WORD.findall(_IGNORED_NAME.sub("", element.names))
            region = max(
                [region, *(_WORD_REGIONS.get(word.lower(), 0) for word in words)]
            )
        if not 1 << region & _BOILERPLATE_MASK:
            return region
        text_fraction = self.chars[idx] / max(self.chars[0], 1)
        wraps_page = (
            text_fraction > 0.9
            if element.tag == "form"
            else self.has_headline[idx] and text_fraction > 0.6
        )
        is_article_header = (
            region == Region.HEADER
            and self.regions[element.parent.number] == Region.ARTICLE
        )
        return 0 if wraps_page or is_article_header else region

    def _densest_container(self) -> int:
        """Return the container with the highest weighted amount of non-link text.

        Text counts fully towards its container and half towards the enclosing one. Boilerplate and lists of
        repeated records are down-weighted.
        """
        scores: Counter[int] = Counter({0: 0})
        h1_containers = {
            self._container_of(element)
            for element in self.elements
            if element.tag == "h1"
        }
        for text, element, link_density in self.blocks:
            flags = self.flags[element.number]
            container = self.elements[self._container_of(element)]
            weight = (
                0.001
                if flags & _BOILERPLATE_MASK
                else 8 if flags & 1 << Region.ARTICLE else 1
            )
            score = (
                weight
                * len(text)
                * (1 - link_density)
                / (4 if self.is_listed[container.number] else 1)
            )
            scores[container.number] += score * (
                4 if container.number in h1_containers else 1
            )
            if container.parent:
                scores[self.containers[container.parent.number]] += score / 2
        return max(scores, key=scores.get)

    def _surround(self, core: Element) -> None:
        """Expand the core to its enclosing ``<article>``, if any, and record how far above it each element branches."""
        path = [core]
        while path[-1].parent:
            path.append(path[-1].parent)
        del path[
            : next(
                (
                    steps
                    for steps, element in enumerate(path)
                    if element.tag == "article"
                ),
                0,
            )
        ]
        self.core, path_distances, distance = path[0], {path[0].number: 0}, 0
        for child, parent in zip(path, path[1:]):
            distance += self.n_blocks[parent.number] > self.n_blocks[child.number]
            path_distances[parent.number] = distance
        self.core_distances = [path_distances[0]]
        for element in self.elements[1:]:
            self.core_distances.append(
                path_distances.get(
                    element.number, self.core_distances[element.parent.number]
                )
            )


def _link(prev_box: Element, box: Element) -> int:
    """Return the transition type of two blocks: the steps up to their lowest common ancestor, clamped to 1-4."""
    prev_ancestors, ancestors = {prev_box}, {box}
    for steps in range(1, N_TRANSITION_TYPES - 1):
        prev_box = prev_box.parent or prev_box
        box = box.parent or box
        prev_ancestors.add(prev_box)
        ancestors.add(box)
        if not prev_ancestors.isdisjoint(ancestors):
            return steps
    return N_TRANSITION_TYPES - 1
