"""Generate training examples for the block labeller from unlabelled crawl data.

Real pages with an ``<article>`` element are labelled from their markup. Their words also fill
synthetic layouts with known labels, ranging from semantic HTML to plain nested divs. These teach
the model to find the article, and distinguish it from comments, without semantic markup.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape
from itertools import compress

from holdfast.llm.html_blocks import REGION_BITS, REGION_KEYWORDS, TAG_BITS, Page

# Sentinel that marks article text in a synthetic page. Stripped once the labels are extracted.
KEEP = "\ue000"
SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "article": "article",
}
# Typical boilerplate phrases for each region of a synthetic page.
PHRASES = {
    "menu": ("Home", "About us", "Contact", "News", "Log in", "Skip to content"),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all",
        "Privacy settings",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save"),
    "form": ("Subscribe to our newsletter", "Search", "Your email", "Send"),
    "related": ("Related articles", "Read more", "Share this", "Next page"),
    "comments": (
        "Comments",
        "Reply",
        "says:",
        "wrote:",
        "2 days ago",
        "Leave a comment",
    ),
    "footer": ("© All rights reserved.", "Privacy policy", "Terms of use", "Copyright"),
    "byline": ("By", "Posted on", "5 min read"),
}
FALLBACK_WORDS = (
    "lorem ipsum dolor sit amet, consectetur adipiscing elit. sed do eiusmod".split()
)
PARAGRAPH_TEMPLATES = (
    "<div>{}</div>",
    "{}<br><br>",
    "<div><p>{}</p></div>",
    "<div><div>{}</div></div>",
)
STYLES = ("semantic", "named", "bare")

LabelledPage = tuple[Page, list[bool]]


def infer_labels_from_markup(page: Page) -> list[bool]:
    """Label blocks in ``<article>`` as content if they are a headline or in no boilerplate region.

    A page with multiple article elements, or with a link-heavy content block, is ambiguous, so
    all of its labels are false.
    """
    article_bit = TAG_BITS["article"]
    headline_bit = TAG_BITS["h1"]
    boilerplate_mask = sum(REGION_BITS.values()) - REGION_BITS["article"]
    paths = [block.element.path for block in page.blocks]
    labels = [
        bool(
            path & article_bit and (path & headline_bit or not path & boilerplate_mask)
        )
        for path in paths
    ]
    has_link_block = any(
        block.link_share > 0.5 for block in compress(page.blocks, labels)
    )
    return (
        labels if page.articles == 1 and not has_link_block else [False] * len(labels)
    )


def generate_synthetic_page(words: Sequence[str], rng: random.Random) -> LabelledPage:
    """Return a page with a random layout and text sampled from ``words``, and its block labels."""
    page = Page(_LayoutGenerator(words or FALLBACK_WORDS * 20, rng).page())
    labels = [KEEP in block.text for block in page.blocks]
    page.blocks = [
        block._replace(text=block.text.replace(KEEP, "")) for block in page.blocks
    ]
    return page, labels


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self.words = words
        self.rng = rng
        self.style = rng.choice(STYLES)

    def page(self) -> str:
        if self.chance(0.1):
            unwrapped_article = self.maybe(0.4, self.headline) + self.body()
            navigation = self.some(
                0.3, self.links, lambda: self.part("menu", self.links(), True)
            )
            return (
                navigation
                + unwrapped_article
                + self.some(0.3, self.links, self.interruption)
            )
        before_article = self.some(0.4, self.notice, self.advert, self.form, self.menu)
        after_article = self.some(
            0.4, self.comments, self.related, self.advert, self.form
        )
        article = self.maybe(0.96, self.article)
        main_column = (
            article + after_article
            if self.chance(0.5)
            else self.container(article + after_article)
        )
        columns = [
            main_column,
            *(self.sidebar() for _ in range(self.rng.choice((0, 0, 1, 1, 2)))),
        ]
        self.rng.shuffle(columns)
        top = self.maybe(0.6, self.header) + self.maybe(0.7, self.menu) + before_article
        bottom = self.maybe(0.85, self.footer) + self.maybe(0.15, self.notice)
        if self.chance(0.06):
            html = top + self.table([columns]) + bottom
        elif self.chance(0.1):
            html = self.table([[top], columns, [bottom]])
        elif self.chance(0.05):
            cells = [self.links(), self.body("{}<br><br>"), self.blurb("sidebar", 20)]
            selected_cells = (
                self.rng.sample(cells, 3) if self.chance(0.6) else cells[:2]
            )
            html = self.table(
                [[self.links()], selected_cells, [self.blurb("footer", 15)]]
            )
        else:
            middle = "".join(columns)
            html = (
                top + (self.container(middle) if self.chance(0.4) else middle) + bottom
            )
        wrapper = self.rng.choice(
            ("", "", "", "", "", "<div>", "<div>", "<div><div>", "<form>")
        )
        return wrapper + html

    def table(self, rows: list[list[str]]) -> str:
        """Render a layout table whose cells may replace their content's plain ``<div>`` wrapper."""

        def render_cell(content: str) -> str:
            return f"<td>{content.removeprefix('<div>' * self.chance(0.7))}</td>"

        return f"<table>{''.join('<tr>' + ''.join(map(render_cell, row)) for row in rows)}</table>"

    def article(self) -> str:
        if self.chance(0.06):
            return self.part("article", f"<p>{self.prose(1, 10)}</p>", True)
        headline, outer_headline = self.maybe(0.8, self.headline), ""
        if self.style != "bare":
            headline += self.maybe(
                0.25, lambda: self.part("byline", self.phrase("byline"), True)
            )
            if self.chance(0.2):
                headline = self.part("header", headline, True)
        if self.chance(0.1):
            headline, outer_headline = "", self.headline()
        sections = [self.body() for _ in range(self.rng.choice((1, 1, 1, 2, 3)))]
        if (
            len(sections) > 1
            and all(s.startswith("<p>") for s in sections)
            and self.chance(0.4)
        ):
            fragments = (
                self.part("article", section)
                for section in (headline + sections[0], *sections[1:])
            )
            return outer_headline + self.part(
                "advert", self.blurb("advert", 60), True
            ).join(fragments)
        if self.chance(0.3):
            tag = self.rng.choice(("div", "section"))
            sections = [f"<{tag}>{section}</{tag}>" for section in sections]
        suffix = self.maybe(0.25 * (self.style != "bare"), self.interruption)
        suffix += self.maybe(0.12 * (self.style != "bare"), lambda: self.comments(True))
        return outer_headline + self.part(
            "article", headline + "".join(sections) + suffix
        )

    def headline(self) -> str:
        tag = self.rng.choice(("h1", "h1", "h1", "h2"))
        return f"<{tag}>{self.prose(1, 14)}</{tag}>"

    def body(self, template: str = "") -> str:
        template = template or (
            self.rng.choice(PARAGRAPH_TEMPLATES) if self.chance(0.3) else "<p>{}</p>"
        )
        max_words = self.rng.choice((12, 60, 120, 120, 250))
        link_probability = self.rng.choice((0, 0.1, 0.5))

        def render_inline_link() -> str:
            return f" {self.link(10)} {self.text(1, 15)}"

        def render_paragraph() -> str:
            text = self.prose(1, self.rng.choice((8, max_words, max_words, max_words)))
            return template.format(
                text
                + self.maybe(
                    link_probability, lambda: self.repeat(1, 3, render_inline_link)
                )
            )

        def render_next_paragraph() -> str:
            return (
                self.maybe(0.2, self.feature)
                + self.maybe(0.1, self.interruption)
                + render_paragraph()
            )

        count = self.rng.choice((0, 1, 2, 3, 4, 6, 9))
        return (
            render_paragraph()
            + self.repeat(count, count, render_next_paragraph)
            + self.maybe(0.1, self.feature)
        )

    def feature(self) -> str:
        """Render non-paragraph article content, such as a subheading, quote, list or table."""
        template, tag, max_items = self.rng.choice(
            (
                ("{}", "h2", 1),
                ("{}", "h3", 1),
                ("{}", "pre", 1),
                ("<blockquote>{}</blockquote>", "p", 2),
                ("<figure>{}</figure>", "figcaption", 1),
                ("<ul>{}</ul>", "li", 5),
                ("<ol>{}</ol>", "li", 5),
                ("<table><tr>{}</tr></table>", "td", 6),
            )
        )
        max_words = 10 if tag[0] == "h" else self.rng.choice((4, 15, 80))
        items = self.repeat(
            1, max_items, lambda: f"<{tag}>{self.prose(1, max_words)}</{tag}>"
        )
        return template.format(items)

    def interruption(self) -> str:
        """Render in-article boilerplate, which either has region markup or contains only links."""
        if self.style == "bare":
            return f"<div>{self.links()}</div>"
        region = self.rng.choice(("advert", "advert", *PHRASES, "sidebar"))
        return self.part(
            region, self.links() if self.chance(0.3) else self.blurb(region, 60), True
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        tag = self.rng.choice(("h1", "div", "p"))
        site_name = (
            f"<{tag}>{self.link() if self.chance(0.6) else self.text(1, 4)}</{tag}>"
        )
        tagline = self.maybe(0.4, lambda: self.blurb("header", 15))
        return self.part("header", site_name + tagline + self.maybe(0.5, self.menu))

    def notice(self) -> str:
        button = self.rng.choice(("", "<button>{}</button>", "<a>{}</a>"))
        return self.part(
            "notice", self.blurb("notice", 40) + button.format(self.phrase("notice"))
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.link(15) if self.chance(0.3) else self.blurb("advert", 30)
        )

    def form(self) -> str:
        label = self.maybe(0.6, lambda: f"<label>{self.phrase('form')}</label><input>")
        button = f"<button>{self.phrase('form')}</button>"
        description = self.maybe(0.5, lambda: self.blurb("form", 25))
        return self.part("form", description + label + button, self.chance(0.8))

    def related(self) -> str:
        tag = "article" if self.style == "semantic" and self.chance(0.4) else "div"

        def render_teaser() -> str:
            return f"<{tag}><h3>{self.link(10)}</h3><p>{self.text(5, 35)}</p></{tag}>"

        items = self.repeat(2, 4, render_teaser) if self.chance(0.4) else self.links(10)
        heading = self.maybe(0.6, lambda: f"<h3>{self.phrase('related')}</h3>")
        return self.part("related", heading + items)

    def sidebar(self) -> str:
        heading = self.maybe(0.6, lambda: f"<h3>{self.text(1, 4)}</h3>")
        widgets = self.some(
            0.5, self.links, self.related, lambda: self.blurb("sidebar", 70)
        )
        advert = self.maybe(0.2, self.advert)
        return self.part("sidebar", heading + (widgets or self.links()) + advert)

    def comments(self, force_markup: bool = False) -> str:
        tag = self.rng.choice(
            ("div", "div", "li", "article" if self.style != "bare" else "div")
        )
        class_attr = self.maybe(
            0.6 * (self.style != "bare"), lambda: ' class="comment"'
        )
        author_template = self.rng.choice(
            ("<div>{}</div>", "<p><a>{}</a></p>", "<h4>{}</h4>", "{} ", "")
        )
        body_template = self.rng.choice(
            ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>")
        )
        reply_link = self.maybe(0.4, lambda: "<a>Reply</a>")
        max_words = self.rng.choice((20, 60, 150))

        def render_comment() -> str:
            content = author_template.format(
                self.phrase("comments")
            ) + body_template.format(self.text(2, max_words))
            return f"<{tag}{class_attr}>{content}{reply_link}</{tag}>"

        thread = self.repeat(1, 6, render_comment)
        heading = self.maybe(0.6, lambda: f"<h3>{self.phrase('comments')}</h3>")
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self.part("comments", heading + thread, force_markup)

    def footer(self) -> str:
        lines = self.repeat(1, 2, lambda: self.blurb("footer", 35))
        top_links = self.maybe(0.4, self.links)
        bottom_links = self.maybe(0.2, self.links)
        return self.part("footer", top_links + lines + bottom_links)

    def part(self, region: str, content: str, force_markup: bool = False) -> str:
        style = self.style if self.chance(0.85) else self.rng.choice(STYLES)
        if style == "bare" and not force_markup:
            return f"<div>{content}</div>"
        if style != "named" and region in SEMANTIC_TAGS:
            tag = (
                "main"
                if region == "article" and self.chance(0.25)
                else SEMANTIC_TAGS[region]
            )
            return f"<{tag}>{content}</{tag}>"
        tag = self.rng.choice(("div", "div", "div", "section"))
        class_name = (
            self.maybe(0.15, lambda: "post-") + REGION_KEYWORDS[region].split()[0]
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def container(self, content: str) -> str:
        """Wrap the article and its siblings in an element whose tag or class may be misleading."""
        if self.style == "semantic" and self.chance(0.6):
            return f"<main>{content}</main>"
        class_name = self.rng.choice(("", "", "content", "content-sidebar")) * (
            self.style != "bare"
        )
        return f'<div class="{class_name}">{content}</div>'

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.6):
            return f"<ul>{self.repeat(2, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        separator = self.rng.choice((" ", " | ", "<br>"))
        links = separator.join(
            self.link(max_words) for _ in range(self.rng.randint(1, 7))
        )
        return f"<div>{links}</div>" if self.chance(0.6) else f"<p>{links}</p>"

    def link(self, max_words: int = 3) -> str:
        return f"<a>{self.phrase('menu') if self.chance(0.2) else self.text(1, max_words)}</a>"

    def blurb(self, region: str, max_words: int) -> str:
        text = self.maybe(0.4, lambda: f"{self.phrase(region)} ") + self.text(
            1, max_words
        )
        text += self.maybe(0.25, lambda: f" {self.link()}")
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def phrase(self, region: str) -> str:
        use_predefined = region in PHRASES and self.chance(0.5)
        return self.rng.choice(PHRASES[region]) if use_predefined else self.text(1, 3)

    def prose(self, min_words: int, max_words: int) -> str:
        return KEEP + self.text(min_words, max_words)

    def text(self, min_words: int, max_words: int) -> str:
        count = self.rng.randint(min_words, max_words)
        start = self.rng.randrange(max(len(self.words) - count, 1))
        text = " ".join(self.words[start : start + count]).replace(KEEP, "?")
        return escape(text, quote=False) + "." * self.chance(
            0.7 if max_words > 4 else 0.05
        )

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self.chance(probability) else ""

    def repeat(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.rng.randint(min_count, max_count)))

    def some(self, probability: float, *renderers: Callable[[], str]) -> str:
        shuffled = self.rng.sample(renderers, len(renderers))
        return "".join(self.maybe(probability, render) for render in shuffled)
