"""Generate synthetic labelled pages by filling random layouts with words from a crawl, so the main text is known.

A layout marks its regions with semantic tags, with descriptive class names, or not at all. A model trained on all
three uses markup where a site provides it, and falls back on text and DOM structure otherwise.
"""

import html
from collections.abc import Callable, Sequence
from random import Random

from cohortwise.llm.html_features import (
    REGION_PHRASES,
    REGION_TAGS,
    REGION_WORDS,
    Region,
)

_ALL_PHRASES = [phrase for phrases in REGION_PHRASES.values() for phrase in phrases]
# Each template has slots for the top of the page, two columns and the bottom.
_LAYOUT_TEMPLATES = [
    "{}{}{}{}",
    "{}{}{}{}",
    "{}<div>{}{}</div>{}",
    "<table><tr><td>{}<tr><td>{}<td>{}<tr><td>{}</table>",
]


def generate_page(words: Sequence[str], seed: int | str) -> tuple[str, str]:
    """Generate a random page from ``words`` and return its HTML and its ground-truth main text."""
    generator = _PageGenerator(words or ["word"], Random(seed))
    return generator.page(), "\n".join(generator.main_lines)


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self.words = words
        self.random = rng
        self.main_lines = []
        self.semantic = rng.choice([0, 0.5, 1])
        self.named = rng.choice([0, 0.7, 1, 1])
        self.paragraph_tag = rng.choice(["p"] * 4 + ["div"])
        self.clutter = rng.choice([0, 0.4] + [1] * 6)
        self.paragraph_frame = rng.choice(["{}"] * 11 + ["<div class=k>{}</div>"])

    def page(self) -> str:
        top = self._some(
            (0.35, self._notice),
            (0.7, self._header),
            (0.7, self._menu),
            (0.4, self._advert),
        )
        main = self.random.choices([self._article, self._note, str], [90, 7, 3])[0]()
        main += self._some(
            (0.2, self._advert),
            (0.3, self._teasers),
            (0.45, self._comments),
            (0.2, self._form),
        )
        columns = [
            self._box(Region.MAIN, main) if self._chance(0.5) else main,
            self._some((0.55, self._sidebar)),
        ]
        self.random.shuffle(columns)
        body = self.random.choice(_LAYOUT_TEMPLATES).format(
            top, *columns, self._some((0.9, self._footer), (0.2, self._notice))
        )
        wrapper = self.random.choice(
            ["{}"] * 6 + ["<div>{}</div>"] * 3 + ["<form>{}</form>"]
        )
        return f"<html><body>{wrapper.format(body)}</body></html>"

    def _article(self) -> str:
        title_tag = self.random.choice(["h1"] * 7 + ["h2", self.paragraph_tag, ""])
        head = (
            title_tag and self._kept(title_tag, self._text(1, 12, 0.3))
        ) + self._some((0.3, self._byline))
        head = (
            f"<header>{head}</header>"
            if self.semantic == 1 and self._chance(0.3)
            else head
        )
        if self._chance(0.2):
            tag = "section" if self._chance(self.semantic) else "div"
            body = self._several(
                2,
                4,
                lambda: f"<{tag}>{self._passage()}</{tag}>"
                + self._some((0.3, self._advert)),
            )
        else:
            body = self._passage()
        tail = self._some(
            (0.25, self._sharing),
            (0.08, self._teasers),
            (0.2, self._comments),
            (0.05, self._footer),
        )
        if self._chance(0.15):
            head = self._box(Region.HEADER, head) if self._chance(0.4) else head
            return f"<div>{head}{self._box(Region.ARTICLE, body)}{tail}</div>"
        if self._chance(0.12) and "<header>" not in head:
            return head + body + tail
        return self._box(
            Region.ARTICLE,
            head + (f"<div>{body}</div>" if self._chance(0.3) else body) + tail,
        )

    def _note(self) -> str:
        """Generate an article that consists of a single block."""
        if self._chance(0.5):
            return self._around(["article", "main"], self._paragraph())
        return self._kept(
            self.random.choice(["article", "main", "p", "div", "section"]),
            self._text(1, 150),
        )

    def _passage(self) -> str:
        builder_weights = {
            self._paragraph: 24,
            lambda: self._kept(self.random.choice(["h2", "h3"]), self._text(1, 8, 0.2))
            + self._paragraph(): 4,
            lambda: self._around(
                ["ul", "ol"],
                self._several(2, 6, lambda: self._kept("li", self._text(1, 20))),
            ): 2,
            lambda: self._around(["blockquote"], self._paragraph()): 1,
            lambda: self._kept(
                self.random.choice(["blockquote", "pre"]), self._text(3, 60)
            ): 1,
            lambda: self._around(
                ["figure"], self._kept("figcaption", self._text(2, 15))
            ): 0.7,
            lambda: self._around(["table"], self._several(2, 4, self._table_row)): 0.7,
            self._advert: 1.5,
            self._form: 0.3,
            self._teasers: 0.4,
            self._notice: 0.2,
        }
        builders = self.random.choices(
            list(builder_weights),
            list(builder_weights.values()),
            k=self._size(1, 12) - 1,
        )
        return self._paragraph() + "".join(builder() for builder in builders)

    def _table_row(self) -> str:
        return self._around(
            ["tr"], self._several(2, 3, lambda: self._kept("td", self._text(1, 5, 0.1)))
        )

    def _paragraph(self) -> str:
        text = self._text(
            *self.random.choice([(1, 20), (15, 150), (15, 150)]), ends=0.85
        )
        text = (
            f"{self.random.choice(_ALL_PHRASES)} {text}" if self._chance(0.1) else text
        )
        return self.paragraph_frame.format(
            self._kept(self.paragraph_tag, text, self._size(1, 5) * self._chance(0.25))
        )

    def _kept(self, tag: str, text: str, n_linked_words: int = 0) -> str:
        self.main_lines.append(text)
        words = html.escape(text).split()
        if 0 < n_linked_words <= len(words) / 2:
            words[:n_linked_words] = [
                f"<a href=/>{' '.join(words[:n_linked_words])}</a>"
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        site_name = self._around(
            ["div", "div", "h1", "p"],
            self._link(3) if self._chance(0.6) else self._filler(1, 4, 0),
        )
        tagline = self._some((0.4, lambda: self._line(3, 14)))
        return self._box(
            Region.HEADER,
            site_name + tagline + self._some((0.5, self._menu), (0.15, self._form)),
        )

    def _menu(self) -> str:
        return self._box(Region.MENU, self._links(2))

    def _notice(self) -> str:
        return self._box(
            Region.NOTICE,
            self._line(8, 60, Region.NOTICE) + self._some((0.4, lambda: self._link(3))),
        )

    def _advert(self) -> str:
        label = self._some((0.25, lambda: self._line(1, 2, Region.ADVERT)))
        ad_text = (
            self._link(10) if self._chance(0.3) else self._line(1, 45, Region.ADVERT)
        )
        return self._box(Region.ADVERT, label + ad_text)

    def _form(self) -> str:
        fields = self._several(
            0, 3, lambda: f"<div><label>{self._filler(1, 3, 0)}</label><input></div>"
        )
        return self._box(
            Region.FORM, self._line(3, 25, Region.FORM) + fields, semantic=0.8
        )

    def _byline(self) -> str:
        return self._box(
            Region.BYLINE,
            self._filler(2, 7, 0) + self._some((0.5, lambda: self._link(2))),
        )

    def _sharing(self) -> str:
        return self._box(
            Region.SHARING,
            self._some((0.5, lambda: self._line(1, 3, Region.SHARING)))
            + self._links(1),
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._around(
                [tag], self._around(["h3", "div"], self._link(9)) + self._line(8, 40)
            )

        tag = "article" if self._chance(self.semantic / 2) else "div"
        items = (
            self._several(2, 4, build_teaser) if self._chance(0.4) else self._links(10)
        )
        return self._box(Region.SIDEBAR, self._heading(Region.SIDEBAR) + items)

    def _sidebar(self) -> str:
        def build_text_widget() -> str:
            return self._heading(Region.SIDEBAR) + self._several(
                1, 2, lambda: self._line(8, 70)
            )

        builders = [
            build_text_widget,
            build_text_widget,
            self._teasers,
            self._menu,
            self._advert,
            self._form,
        ]
        return self._box(
            Region.SIDEBAR, self._several(1, 3, lambda: self.random.choice(builders)())
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = (
                self._around([author_tag], self._filler(1, 5, 0, Region.COMMENTS))
                if author_tag
                else ""
            )
            body = self._several(
                1, 2, lambda: self._around([text_tag], self._filler(4, 120))
            )
            return f"<{tag}{class_attr}>{author}{body}{self._link(1) if has_links else ''}</{tag}>"

        tag = self.random.choice(
            ["div", "div", "li", "article" if self._chance(self.semantic) else "div"]
        )
        author_tag = self.random.choice(["div", "b", "h4", "p", ""])
        text_tag = self.random.choice(["p", "p", "div"])
        class_attr = self._name(Region.COMMENTS)
        has_links = self._chance(0.4)
        items = self._several(1, 7, build_comment)
        items = self._around(["ol", "ul"], items) if tag == "li" else items
        return self._box(
            Region.COMMENTS,
            self._heading(Region.COMMENTS) + items + self._some((0.3, self._form)),
        )

    def _footer(self) -> str:
        if self._chance(0.15) and not self.semantic:
            return self._filler(1, 12, 0.5, Region.FOOTER)
        lines = self._several(1, 2, lambda: self._line(3, 50, Region.FOOTER))
        return self._box(
            Region.FOOTER, self._some((0.5, lambda: self._links(3))) + lines
        )

    def _box(self, region: Region, content: str, semantic: float = 0) -> str:
        is_semantic = self._chance(max(self.semantic, semantic))
        tag = (
            REGION_TAGS.get(region, self.random.choice(["div", "div", "section"]))
            if is_semantic
            else "div"
        )
        class_attr = (
            ""
            if tag in REGION_TAGS.values() and self._chance(0.6)
            else self._name(region)
        )
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _name(self, region: Region) -> str:
        random_name = "".join(self.random.choices("jkqvwxz", k=4))
        return f' class="{self.random.choice(REGION_WORDS[region]) if self._chance(self.named) else random_name}"'

    def _heading(self, region: Region) -> str:
        return (
            self._around(["h2", "h3", "h4"], self._filler(1, 3, 0, region))
            if self._chance(0.7)
            else ""
        )

    def _links(self, max_words: int) -> str:
        if self._chance(0.65):
            return self._around(
                ["ul"], self._several(2, 8, lambda: f"<li>{self._link(max_words)}</li>")
            )
        links = self.random.choice([" ", " | "]).join(
            self._link(max_words) for _ in range(self._size(2, 8))
        )
        return self._around(["div", "p", "span"], links)

    def _link(self, max_words: int) -> str:
        return f" <a href=/>{self._filler(1, max_words, 0.1)}</a>"

    def _line(
        self, min_words: int, max_words: int, region: Region = Region.UNKNOWN
    ) -> str:
        return self._around(
            ["p", "p", "div", "span"], self._filler(min_words, max_words, 0.7, region)
        )

    def _filler(
        self,
        min_words: int,
        max_words: int,
        ends: float = 0.8,
        region: Region = Region.UNKNOWN,
    ) -> str:
        phrase = (
            self.random.choice(REGION_PHRASES[region])
            if region in REGION_PHRASES and self._chance(0.5)
            else ""
        )
        return html.escape(f"{phrase} {self._text(min_words, max_words, ends)}")

    def _text(self, min_words: int, max_words: int, ends: float = 0.5) -> str:
        """Sample a span of consecutive words, appending a full stop with probability ``ends``."""
        start = self.random.randrange(len(self.words))
        text = " ".join(
            self.words[(start + i) % len(self.words)]
            for i in range(self._size(min_words, max_words))
        )
        return text + "." * self._chance(ends)

    def _around(self, tags: Sequence[str], content: str) -> str:
        tag = self.random.choice(tags)
        return f"<{tag}>{content}</{tag}>"

    def _some(self, *builders: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            builder()
            for probability, builder in builders
            if self._chance(probability * self.clutter)
        )

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def _size(self, min_size: int, max_size: int) -> int:
        return round(min_size * (max_size / min_size) ** self.random.random())

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
