"""Generate labelled synthetic HTML pages by placing corpus text in random layouts.

Crawled pages are unlabelled, and training on pages with explicit markup does not generalize to those without it.
Generated pages may use semantic tags, descriptive class names or neither, so the labeller also has to learn from
links, text length and position.
"""

import html
import random
from collections.abc import Sequence
from typing import NamedTuple

# CSS class that marks generated article elements. It provides the ground-truth labels and is never used as a feature.
ARTICLE_NAME = "groundtruth"


class PageComponent(NamedTuple):
    """Typical markup for a page component: its semantic tag, CSS class names and stock phrases."""

    tag: str
    names: str
    phrases: tuple[str, ...] = ()


MENU = PageComponent(
    "nav",
    "nav navbar navigation menu main-menu topnav breadcrumb breadcrumbs pagination",
    ("Home", "About us"),
)
HEADER = PageComponent(
    "header",
    "header site-header masthead top topbar head banner logo brand",
    ("Sign in", "Search"),
)
FOOTER = PageComponent(
    "footer",
    "footer site-footer foot bottom colophon copyright legal contentinfo",
    ("© 2020 All rights reserved.", "Privacy policy", "Terms of use", "Contact"),
)
SIDEBAR = PageComponent(
    "aside",
    "sidebar side aside widget rail complementary related related-posts recommended popular trending teaser more",
    ("Related articles", "Most read", "Read more"),
)
NOTICE = PageComponent(
    "div",
    "cookie cookies cookie-banner consent gdpr notice alert popup modal overlay dialog paywall disclaimer",
    (
        "This site uses cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
    ),
)
ADVERT = PageComponent(
    "div",
    "ad ads advert advertisement ad-slot adbox sponsor sponsored promo promotion banner",
    ("Advertisement", "Sponsored", "Buy now and save!"),
)
SHARING = PageComponent(
    "footer",
    "share sharing social social-links tags toolbar",
    ("Share this", "Follow us", "Print"),
)
FORM = PageComponent(
    "form",
    "newsletter subscribe signup search login form contact-form",
    ("Subscribe to our newsletter.", "Your email address", "Leave a reply"),
)
COMMENTS = PageComponent(
    "section",
    "comments comment-list comments-area discussion responses replies reviews feedback thread",
    ("Comments", "3 responses"),
)
COMMENT = PageComponent(
    "article",
    "comment comment-body comment-content user-comment reply response",
    ("Reply", "wrote:"),
)
ARTICLE = PageComponent(
    "article", "article post entry story content main-content page-content hentry"
)
ARTICLE_BODY = PageComponent(
    "section",
    "article-body articleBody post-content entry-content story-body body text prose",
)
MAIN = PageComponent("main", "main content primary")
WRAPPER = PageComponent(
    "div", "page wrapper wrap container row col layout site inner grid has-sidebar"
)

BOILERPLATE = (MENU, HEADER, FOOTER, SIDEBAR, NOTICE, ADVERT, SHARING, FORM, COMMENTS)


class PageGenerator:
    """Generates synthetic HTML pages with text sampled from the given words."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words or [
            word
            for component in BOILERPLATE
            for phrase in component.phrases
            for word in phrase.split()
        ]
        self._random = random.Random(seed)
        self._semantic = self._named = 0.0

    def page(self) -> str:
        """Generate a page in which the article elements, and no others, have the class ``ARTICLE_NAME``."""
        self._semantic, self._named = self._random.choice(
            [(1, 0.9), (1, 0.3), (0.5, 0.7), (0, 1), (0, 0.8), (0, 0)]
        )
        main_content = self._some(0.1, MENU, ADVERT, NOTICE) + self._article()
        main_content += self._some(0.25, SHARING, SIDEBAR, ADVERT, FORM) + self._some(
            0.6, COMMENTS
        )
        columns = [
            self._some(0.2, SIDEBAR, MENU),
            self._maybe_in(0.5, MAIN, main_content),
            self._some(0.4, SIDEBAR, ADVERT),
        ]
        if not self._semantic and self._chance(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        body = self._some(0.6, NOTICE, HEADER, MENU, ADVERT) + self._maybe_in(
            0.4, WRAPPER, "".join(columns)
        )
        body += (
            self._some(0.15, FORM, ADVERT)
            + self._some(0.85, FOOTER)
            + self._some(0.15, NOTICE)
        )
        body = (
            self._article()
            if self._chance(0.05)
            else self._maybe_in(0.3, WRAPPER, body)
        )
        return f"<body>{body}</body>" if self._chance(0.9) else body

    def _article(self) -> str:
        paragraphs = []
        for _ in range(self._random.choice([1, 1, 2, 3, 4, 6, 9, 14, 24])):
            paragraphs.append(self._passage())
            if self._chance(0.1):
                paragraphs.append(
                    self._inset(ADVERT, ADVERT, SIDEBAR, FORM, SHARING, NOTICE)
                )
        title = self._leaf("h1", self._text(2, 12)) if self._chance(0.85) else ""
        if title and self._chance(0.15 * self._semantic):
            title = f"<header>{title}</header>"
        text = title + self._maybe_in(0.35, ARTICLE_BODY, "".join(paragraphs))
        trailer = (
            self._inset(SHARING, COMMENTS, COMMENTS, SIDEBAR, FOOTER, MENU)
            if self._chance(0.3)
            else ""
        )
        return self._maybe_in(0.93, ARTICLE, text + trailer)

    def _passage(self) -> str:
        """Generate one or more blocks of article content."""
        item_range = range(self._random.randint(2, 4))
        match self._random.choices(
            ["p", "h2", "h3", "ul", "ol", "blockquote", "pre", "table"],
            [40, 3, *[1] * 6],
        )[0]:
            case "p":
                return self._leaf("div" if self._chance(0.1) else "p", self._prose())
            case "ul" | "ol" as tag:
                return f"<{tag}>{''.join(self._leaf('li', self._text(1, 25)) for _ in item_range)}</{tag}>"
            case "table":
                return f"<table><tr>{''.join(self._leaf('td', self._text(1, 8)) for _ in item_range)}</tr></table>"
            case "blockquote" if self._chance(0.5):
                return f"<blockquote>{self._leaf('p', self._prose())}</blockquote>"
            case tag:
                return self._leaf(
                    tag, self._text(1, 10) if tag.startswith("h") else self._prose()
                )

    def _prose(self) -> str:
        text = self._text(*self._random.choice([(1, 6), (5, 30), (20, 80), (20, 160)]))
        if self._chance(0.15):
            text += f" <a>{self._text(1, 4)}</a> {self._text(3, 30)}"
        if self._chance(0.04):
            return self._random.choice(["", f"{text} "]) + self._random.choice(
                (*FOOTER.phrases, *NOTICE.phrases)
            )
        return text + "." * self._chance(0.85)

    def _boilerplate(self, component: PageComponent) -> str:
        """Generate the inner HTML of a boilerplate component."""
        if component is COMMENTS:
            comments = [
                self._wrapped(COMMENT, self._comment())
                for _ in range(self._random.randint(1, 5))
            ]
            return self._line(
                component, self._random.choice(["h2", "h3"]), 3
            ) * self._chance(0.6) + "".join(comments)
        if component in (MENU, SHARING):
            return self._links(component)
        max_words = {HEADER: 10, SIDEBAR: 60}.get(component, 30)
        tags = ["p", "p", "div", "span", *["h1"] * (component is HEADER)]
        lines = [
            self._line(component, self._random.choice(tags), max_words)
            for _ in range(self._random.choice([1, 1, 2]))
        ]
        links = self._links(component) * self._chance(
            0.6 if component in (HEADER, SIDEBAR, FOOTER) else 0.1
        )
        heading = self._line(component, self._random.choice(["h2", "h3", "h4"]), 4) * (
            component in (SIDEBAR, FORM)
        )
        return (
            heading * self._chance(0.6)
            + "".join(lines) * (not links or self._chance(0.6))
            + links
        )

    def _comment(self) -> str:
        byline = self._line(
            COMMENT, self._random.choice(["div", "span", "p"]), 4
        ) * self._chance(0.6)
        tag = self._random.choice(["p", "p", "span"])
        return (
            f"{byline}<{tag}>{self._prose()}</{tag}>"
            + "<a>Reply</a>" * self._chance(0.3)
        )

    def _links(self, component: PageComponent) -> str:
        max_words = 10 if component is SIDEBAR else 2
        links = [
            self._line(component, "a", max_words)
            for _ in range(self._random.randint(1, 7))
        ]
        if self._chance(0.4):
            return self._random.choice([" ", " | ", " · "]).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _inset(self, *components: PageComponent) -> str:
        """Generate in-article boilerplate, distinguishable from the article only by its markup or links."""
        component = self._random.choice(components)
        if not self._named:
            return f"<div>{self._links(component)}</div>"
        return self._wrapped(component, self._boilerplate(component), marked=True)

    def _some(self, probability: float, *components: PageComponent) -> str:
        selected = [
            component
            for component in self._random.sample(components, len(components))
            if self._chance(probability)
        ]
        return "".join(
            self._wrapped(
                component, self._maybe_in(0.1, WRAPPER, self._boilerplate(component))
            )
            for component in selected
        )

    def _maybe_in(
        self, probability: float, component: PageComponent, content: str
    ) -> str:
        return (
            self._wrapped(component, content) if self._chance(probability) else content
        )

    def _wrapped(
        self, component: PageComponent, content: str, marked: bool = False
    ) -> str:
        tag = component.tag if self._chance(0.85 * self._semantic) else "div"
        has_class_name = self._chance(self._named) or (
            marked and tag in ("div", "section")
        )
        return f'<{tag} class="{self._random.choice(component.names.split()) * has_class_name}">{content}</{tag}>'

    def _line(self, component: PageComponent, tag: str, max_words: int) -> str:
        text = self._text(1, max_words) + "." * (max_words > 10 and self._chance(0.6))
        return f"<{tag}>{self._random.choice(component.phrases) if self._chance(0.3) else text}</{tag}>"

    def _leaf(self, tag: str, text: str) -> str:
        return f'<{tag} class="{ARTICLE_NAME}">{text}</{tag}>'

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        length = self._random.randint(min_words, max_words)
        words = self._words[start : start + length]
        return html.escape(
            " ".join(
                [*words, *self._random.choices(self._words, k=length - len(words))]
            )
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
