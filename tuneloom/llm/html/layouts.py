"""Synthetic labelled pages for the starter model: filler text in random layouts, with known main content.

A page marks its sections with semantic HTML5 elements, with descriptive class names, or not at all, so the trees
learn to use markup where it exists, and density and position where it does not.
"""

import random
from collections.abc import Sequence

from tuneloom.llm.html.dom import HINT_WORDS

#: Sampling weights for each layout family: (pages with descriptive markup, pages without).
LAYOUT_FAMILIES = {
    "boxes": (58, 40),
    "manual": (14, 4),
    "misleading wrapper": (9, 0),
    "table": (5, 28),
    "bare": (2, 20),
    "one big form": (3, 2),
    "no article": (9, 0),
}

# Maps each page section to its HTML5 element, if any, and some common class names.
_PAGE_SECTIONS = {
    "main": ("main", "main content site-content main-column page-content"),
    "article": ("article", "post article entry story blog-post"),
    "body": ("", "entry-content article-body post-text story-body prose"),
    "title": ("header", "entry-header post-header article-header title-block"),
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "menu navbar main-nav navigation breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget-area right-rail related-posts popular"),
    "advert": ("", "ad ads advert ad-slot sponsored promo banner"),
    "notice": ("", "cookie-banner consent notice alert modal disclaimer"),
    "form": ("form", "newsletter subscribe search login signup"),
    "share": ("", "share social-links post-tags sharing"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment reply comment-content item"),
    "footer": ("footer", "footer site-footer copyright colophon"),
}
# Per-section probabilities of (a semantic HTML5 element, a descriptive class name).
_MARKUP_STYLES = [
    (1, 1),
    (1, 1),
    (0, 1),
    (0.5, 1),
    (0.5, 0.7),
    (0, 0.6),
    (1, 0),
    (0, 0),
]
_NEUTRAL_CLASSES = "container wrapper row col inner box grid page x1 c-27".split()
_MISLEADING_CLASSES = (
    "has-sidebar content-sidebar-wrap with-ads nav-open comments-enabled".split()
)
# The features depend mostly on lengths and punctuation, so the vocabulary is arbitrary.
_FILLER_WORDS = [
    str(n).translate(str.maketrans("0123456789", "bfghjkquwz")) + "o" * (n % 5)
    for n in range(5000)
]
# Any layout hint word can also be the topic of an article section.
_TOPICS = " ".join(HINT_WORDS.values()).split()


def compose_page(
    seed: int, families: Sequence[str] = tuple(LAYOUT_FAMILIES)
) -> tuple[str, list[str]]:
    """Generate a page from one of the layout `families`, and return its HTML and main-content text blocks."""
    generator = _PageGenerator(random.Random(seed), families)
    return generator.html(), generator.blocks


class _PageGenerator:
    def __init__(self, rng: random.Random, families: Sequence[str]):
        self.rng, self.blocks = rng, []
        variants = [(family, style) for family in families for style in _MARKUP_STYLES]
        [(self.family, style)] = rng.choices(
            variants,
            [LAYOUT_FAMILIES[family][not any(style)] for family, style in variants],
        )
        self.semantic, self.named = style
        self.richness, self.unmarked = rng.uniform(0.2, 0.9), not (
            self.semantic or self.named
        )
        # Without markup hints, a very short article is indistinguishable from the surrounding boilerplate.
        self.verbosity = rng.choice(
            [25, 50, 120] if self.unmarked else [3, 10, 25, 50, 50, 120]
        )
        self.paragraph_tag = rng.choice(["p"] * 5 + ["div"])
        # Oversample short articles: they are the hard cases, and long ones would otherwise supply nearly all nodes.
        self.is_brief = not self.unmarked and self._chance(0.5)

    def html(self) -> str:
        if self.family == "bare":
            article = self._block("h1", self._words(1, 12)) + self._stretch(False)
            return f"<html><body>{self._menu()}{article}{self._footer()}</body></html>"
        top = self._some(self._notice, self._header, self._menu, self._advert)
        if self.family == "no article":
            column = self._some(
                self._form, self._form, self._notice, self._menu, self._sidebar
            )
        else:
            column = self._article() + self._some(
                self._share, self._advert, self._sidebar, self._form, self._comments
            )
        column = (
            self._part("main", column) if self._chance(0.5) else self._wrapped(column)
        )
        left, right = self.rng.sample([column, self._some(self._sidebar)], 2)
        bottom = (
            self._some(self._advert)
            + (self._footer() if self._chance(0.85) else "")
            + self._some(self._notice)
        )
        if self.family == "table":
            body = (
                f"<table><tr><td>{top}<tr><td>{left}<td>{right}<tr><td>{bottom}</table>"
            )
        elif self.family == "misleading wrapper":
            body = f'{top}<div class="{self.rng.choice(_MISLEADING_CLASSES)}">{left}{right}</div>{bottom}'
        else:
            body = self._wrapped(top + self._wrapped(left + right) + bottom)
        return f"<html><body>{f'<form>{body}</form>' if self.family == 'one big form' else body}</body></html>"

    def _article(self) -> str:
        if self._chance(0.05):
            return self._part(
                "article",
                self._block(
                    self.rng.choice(["span", "p"]), self._prose(2 * self.verbosity)
                ),
            )
        tag = self.rng.choice(["h1"] * 6 + ["h2", ""])
        title = tag and self._block(tag, self._words(1, 12))
        if title and self._chance(0.25):
            title = self._part("title", title)
        sections = [self._stretch(i > 0) for i in range(self._n_parts())]
        if self.family == "manual" or self._chance(0.1):
            tag = self.rng.choice(["section", "section", "div"])
            sections += [self._section(tag) for _ in range(self._n_parts())]
        elif self._chance(0.35):
            wrapper = self.rng.choice(["section", "section", "div"])
            n_leading = self.rng.randint(0, 1)
            sections[n_leading:] = [
                f"<{wrapper}>{section}</{wrapper}>" for section in sections[n_leading:]
            ]
        body = (
            self._part("body", "".join(sections))
            if self._chance(0.35)
            else "".join(sections)
        )
        ending = (
            self._some(self._share, self._footer, self._comments)
            if self._chance(0.4 * self.named)
            else ""
        )
        if self._chance(0.15 * self.semantic):
            ending += self._unnamed_comments()
        if self._chance(0.12):
            return title + self._part("article", body + ending)
        if self._chance(0.12 * self.named):
            opening_tag = (
                f'<div class="{self.rng.choice(_PAGE_SECTIONS["article"][1].split())}">'
            )
            return f"{opening_tag}{title}{body}</div>{self._advert()}{opening_tag}{self._stretch(False)}</div>"
        article = title + body + ending
        return (
            article
            if self._chance(0.3 if self.unmarked else 0.08)
            else self._part("article", article)
        )

    def _n_parts(self) -> int:
        return 1 if self.is_brief else self.rng.choice([1, 1, 2, 3, 5])

    def _section(self, tag: str) -> str:
        """Generate an article section whose heading or id may contain a boilerplate hint word."""
        topic = [
            *self._words(0, 2).split(),
            self.rng.choice(_TOPICS) if self._chance(0.7) else self._words(1, 1),
        ]
        heading = (
            "Comments"
            if self._chance(0.12)
            else " ".join(self.rng.sample(topic, len(topic)))
        )
        section_id = self.rng.choice(
            [heading, heading, f"{topic[-1]} {self._words(1, 2)}", ""]
        ).replace(" ", "-")
        heading = self._block(self.rng.choice(["h2", "h3"]), heading)
        return f'<{tag} id="{section_id}">{heading}{self._inset() if self._chance(0.2) else self._stretch(False)}</{tag}>'

    def _stretch(self, with_heading: bool) -> str:
        fragments = (
            [self._block(self.rng.choice(["h2", "h3"]), self._words(1, 8))]
            if with_heading
            else []
        )
        for _ in range(
            self.rng.choice([1, 1, 2] if self.is_brief else [1, 1, 2, 3, 4, 6, 8, 20])
        ):
            text = (
                self._imprint() if self._chance(0.02) else self._prose(self.verbosity)
            )
            fragments.append(self._block(self.paragraph_tag, text))
            if self._chance(0.25 * self.richness):
                fragments.append(self._inset())
            if self._chance(0.15 * self.richness):
                boilerplate_builders = [
                    self._advert,
                    self._advert,
                    self._sidebar,
                    self._form,
                    self._notice,
                    self._share,
                ]
                fragments.append(
                    self.rng.choice(
                        boilerplate_builders if self.named == 1 else [self._share]
                    )()
                )
        return "".join(fragments)

    def _inset(self) -> str:
        tag = self.rng.choice(
            ["ul", "ol", "dl", "table", "blockquote", "figure", "pre"]
        )
        n = self.rng.randint(2, 5)
        if tag == "pre" or (tag == "blockquote" and self._chance(0.5)):
            return self._wrapped(self._block(tag, self._prose(20)))
        if tag == "table":
            inner = "".join(
                f"<tr>{''.join(self._block('td', self._words(1, 3)) for _ in 'ab')}</tr>"
                for _ in range(n)
            )
        elif tag == "dl":
            inner = "".join(
                self._block("dt", self._words(1, 4)) + self._explanation("dd")
                for _ in range(n)
            )
        elif tag == "ul" and self._chance(0.4):
            inner = "".join(self._explanation("li") for _ in range(n))
        elif tag in ("ul", "ol"):
            inner = "".join(self._block("li", self._prose(8)) for _ in range(n))
        else:
            inner = self._block(
                "figcaption" if tag == "figure" else "p", self._prose(15)
            )
        return f"<{tag}>{inner}</{tag}>"

    def _explanation(self, tag: str) -> str:
        return f"<{tag}>{''.join(self._block('p', self._prose(12)) for _ in range(self.rng.randint(1, 2)))}</{tag}>"

    def _block(self, tag: str, text: str) -> str:
        """Record and render a main-content block, sometimes partly or fully as a link. Some headings get a number."""
        text += (
            f" {self.rng.randrange(100)}"
            if tag.startswith("h") and self._chance(0.25)
            else ""
        )
        self.blocks.append(text)
        words = text.split()
        if tag != "div" and self._chance(0.15 if tag == "h1" else 0.02):
            return f'<{tag}><a href="/">{text}</a></{tag}>'
        if len(words) > 5 and self._chance(0.4 * self.richness):
            start = self.rng.randrange(len(words))
            stop = start + self.rng.randint(1, len(words) // 2)
            words[start:stop] = [f'<a href="/">{" ".join(words[start:stop])}</a>']
        elif self._chance(0.08):
            words[0] = f"<b>{words[0]}</b>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        tag = self.rng.choice(["div", "div", "h1"])
        site_name = self._link(3) if self._chance(0.5) else self._words(1, 3)
        return self._part(
            "header",
            f"<{tag}>{site_name}</{tag}>"
            + self._some(lambda: self._remark(8), self._menu),
        )

    def _menu(self) -> str:
        return (
            self._links(2)
            if self._chance(0.4 if self.unmarked else 0.1)
            else self._part("menu", self._links(2))
        )

    def _share(self) -> str:
        return self._part(
            "share",
            self._some(lambda: self._words(1, 2) + " ")
            + self._links(self.rng.choice([2, 9])),
        )

    def _sidebar(self) -> str:
        def build_teasers() -> str:
            tag = "article" if self._chance(0.4 * self.semantic) else "div"
            return "".join(
                f"<{tag}><h3>{self._link(9)}</h3>{self._remark(18)}</{tag}>"
                for _ in range(3)
            )

        content = self._some(
            lambda: self._remark(40), lambda: self._links(9), build_teasers
        ) or self._remark(30)
        return self._part("sidebar", self._some(self._caption) + content)

    def _advert(self) -> str:
        if self._chance(0.2) and self.named == 1:
            return self._part(
                self.rng.choice(["advert", "notice"]), self._prose(15), "p"
            )
        return self._part(
            "advert",
            self.rng.choice([self._prose(10), self._remark(20), self._link(12)]),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            f"{self._remark(25)} {self._some(lambda: self._link(3))}<button>OK</button>",
        )

    def _form(self) -> str:
        # A headline above an unmarked form would make it look like a short article.
        allow_headline = self.family == "no article" and 1 in (
            self.semantic,
            self.named,
        )
        headline = (
            f"<h1>{self._words(1, 3)}</h1>"
            if allow_headline and self._chance(0.4)
            else ""
        )
        text = self._some(self._caption, lambda: self._remark(15))
        return self._part("form", f"{headline}{text}<label>{self._words(1, 3)}")

    def _comments(self) -> str:
        def build_comment() -> str:
            author = (
                f"<div>{self._link(2) if has_links else self._words(1, 4)}</div>"
                if has_author
                else ""
            )
            text = "".join(
                self._remark(typical_words) for _ in range(self.rng.choice([1, 1, 2]))
            )
            return self._part(
                "comment",
                author + text + (self._link(1) if has_links else ""),
                "li" if is_list else "div",
            )

        has_author = self._chance(0.8)
        has_links = self._chance(0.5)
        is_list = self._chance(0.4 * self.named)
        typical_words = self.rng.choice([12, 30, 70])
        thread = self._some(self._caption) + "".join(
            build_comment() for _ in range(self.rng.randint(1, 7))
        )
        return self._part("comments", thread, "ol" if is_list else "div")

    def _unnamed_comments(self) -> str:
        """Generate a comment thread identifiable only by structure, as on a site with non-English class names."""
        author_templates = [
            "<div>{}</div><p>{}</p>",
            "<b>{}</b><p>{}</p>",
            "<p>{}</p><p>{}</p>",
            "<p><b>{}</b> {}</p>",
        ]
        template = self.rng.choice([*author_templates, "<p>{1}</p>"])
        entry_tag = self.rng.choice(
            ["div", "div", "article", "li", *[""] * template.startswith("<p><b>")]
        )
        typical_words = self.rng.choice([8, 20, 50])
        n_entries = self.rng.randint(1 + (template not in author_templates), 6)
        entries = [
            template.format(self._words(1, 3), self._prose(typical_words))
            for _ in range(n_entries)
        ]
        thread = "".join(
            f"<{entry_tag}>{text}</{entry_tag}>" if entry_tag else text
            for text in entries
        )
        caption = self.rng.choice(
            ["Comments", self._words(1, 3), f"{self._words(1, 3)} ({n_entries})"]
        )
        wrapper = self.rng.choice(["section", "div"])
        return f"<{wrapper}><h2>{caption}</h2>{f'<ol>{thread}</ol>' if entry_tag == 'li' else thread}</{wrapper}>"

    def _footer(self) -> str:
        if self._chance(0.3 if self.unmarked else 0.05):
            return f"<p>{self._imprint()}</p>"
        last_line = (
            f"<p>{self._imprint()}</p>" if self._chance(0.5) else self._remark(10)
        )
        return self._part(
            "footer",
            self._some(lambda: self._links(3), lambda: self._remark(35)) + last_line,
        )

    def _imprint(self) -> str:
        return f"© {self._prose(8)}"

    def _part(self, section: str, content: str, default_tag: str = "div") -> str:
        element, classes = _PAGE_SECTIONS[section]
        tag = element if element and self._chance(self.semantic) else default_tag
        has_name_hint = self._chance(
            self.named if tag in (default_tag, "section") else self.named / 3
        )
        name = self.rng.choice(classes.split() if has_name_hint else _NEUTRAL_CLASSES)
        attribute = self.rng.choice(["class", "class", "class", "id"])
        if attribute == "id" and self._chance(0.3):
            name = f"{self._words(1, 1)}-{name}"
        return f'<{tag} {attribute}="{name}">{content if tag == "p" else self._wrapped(content)}</{tag}>'

    def _wrapped(self, content: str) -> str:
        return (
            self._wrapped(f"<div>{content}</div>")
            if self._chance(0.3 * self.richness)
            else content
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self.rng.randint(2, 7))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _remark(self, typical_words: int) -> str:
        return (
            f"<p>{self._prose(typical_words)}</p>"
            if self._chance(0.7)
            else self._prose(typical_words)
        )

    def _prose(self, typical_words: int) -> str:
        n_words = max(round(typical_words * self.rng.lognormvariate(0, 0.7)), 1)
        n_periods = round(n_words * self.rng.uniform(0, 0.25))
        return self._words(n_words, n_words).replace(
            " ", ". ", n_periods
        ) + "." * self._chance(0.8)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.rng.choices(_FILLER_WORDS, k=self.rng.randint(min_words, max_words))
        )

    def _some(self, *builders) -> str:
        return "".join(
            builder() for builder in builders if self._chance(self.richness * 0.8)
        )

    def _chance(self, probability: float) -> bool:
        return self.rng.random() < probability
