"""Labelled synthetic pages for training the content model on common layouts that a sample of real pages may lack.

The text is random filler, since the model uses structure, lengths and links but very few lexical features.
"""

import random
from collections.abc import Callable

_WORDS = "a an the of river stone garden measure quietly northern harbour weather remembers between".split()
_BOILERPLATE_TEXTS = (
    "We use cookies.",
    "Subscribe to our newsletter.",
    "Advertisement",
    "© All rights reserved.",
    "",
)

# Maps each page section to its semantic HTML tag and descriptive class names.
_PAGE_SECTIONS = {
    "header": ("header", ("site-header", "masthead", "topbar")),
    "title": ("header", ("entry-header", "post-head")),
    "menu": ("nav", ("menu", "navbar", "breadcrumbs", "main-nav")),
    "notice": ("div", ("cookie-notice", "banner", "popup")),
    "advert": ("div", ("ad", "sponsored", "promo", "content-ad")),
    "links": ("aside", ("related", "share", "post-tags")),
    "sidebar": ("aside", ("sidebar", "widget", "rail")),
    "comments": ("section", ("comments", "responses")),
    "comment": ("article", ("comment", "reply", "item")),
    "footer": ("footer", ("footer", "legal")),
    "main": ("main", ("main", "content", "container", "content-sidebar-wrap")),
    "article": ("article", ("post", "story", "article-body", "entry-content", "page")),
}


def specimen_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    writer = _SyntheticPageWriter(seed)
    return writer.page(), "\n".join(writer.main_text)


class _SyntheticPageWriter:
    """Generates HTML in one of three styles: semantic tags, descriptive class names, or opaque markup (plain divs)."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.style = self.random.choice(("semantic", "descriptive", "opaque"))
        self.main_text: list[str] = []

    def sometimes(self, probability: float = 0.5) -> bool:
        return self.random.random() < probability

    def words(self, median_words: float) -> str:
        return " ".join(
            self.random.choices(
                _WORDS, k=1 + int(median_words * self.random.lognormvariate(0, 0.9))
            )
        )

    def several(self, render: Callable[[], str], max_count: int) -> str:
        return "".join(render() for _ in range(self.random.randint(1, max_count)))

    def part(self, name: str, inner_html: str) -> str:
        tag, classes = _PAGE_SECTIONS[name]
        if self.style == "opaque":
            return f"<div>{inner_html}</div>"
        if (
            self.style == "semantic"
            and tag not in ("div", "section")
            and self.sometimes(0.7)
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = tag if self.style == "semantic" else "div"
        return f'<{tag} class="{self.random.choice(classes)}">{inner_html}</{tag}>'

    def link(self, median_words: float = 1) -> str:
        return f'<a href="/">{self.words(median_words)}</a> '

    def links(self, median_words: float) -> str:
        if self.sometimes():
            return self.several(lambda: self.link(median_words), 8)
        return (
            "<ul>"
            + self.several(lambda: f"<li>{self.link(median_words)}</li>", 8)
            + "</ul>"
        )

    def remark(self, median_words: float = 10) -> str:
        notice = self.random.choice(_BOILERPLATE_TEXTS) * self.sometimes()
        link = self.link() * self.sometimes(0.3)
        text = f"{notice} {self.words(median_words)} {link}"
        return f"<p>{text}</p>" if self.sometimes() else text

    def heading(self) -> str:
        return f"<h3>{self.words(1)}</h3>" * self.sometimes(0.7)

    def form(self) -> str:
        controls = f"<label>{self.words(1)}</label><button>{self.words(1)}</button>"
        return f"<form>{self.remark() * self.sometimes()}{controls}</form>"

    def widget(self) -> str:
        return self.heading() + self.links(3) + self.remark(20) * self.sometimes()

    def some_of(self, fragments: list[str], probability: float) -> str:
        return "".join(
            fragment for fragment in fragments if self.sometimes(probability)
        )

    def comment(self) -> str:
        author = self.random.choice(
            (f"<div>{self.link()}</div>", f"<b>{self.words(1)}</b>", "")
        )
        return self.part(
            "comment", author + self.several(lambda: f"<p>{self.words(25)}</p>", 2)
        )

    def content(self, tag: str, median_words: float) -> str:
        plain_text = self.words(median_words)
        link_text = self.words(2) * self.sometimes(0.15)
        self.main_text.append(f"{plain_text} {link_text}".strip())
        return f'<{tag}>{plain_text} <a href="/">{link_text}</a></{tag}>'

    def passage(self, paragraph_tag: str) -> str:
        choice = self.random.random()
        if choice < 0.06:
            return "<ul>" + self.several(lambda: self.content("li", 6), 5) + "</ul>"
        if choice < 0.09:
            rows = self.several(
                lambda: f"<tr>{self.content('td', 1)}{self.content('td', 2)}</tr>", 4
            )
            return f"<table>{rows}</table>"
        if choice < 0.11:
            return f"<figure>{self.content('figcaption', 6)}</figure>"
        if choice < 0.15:
            tag = self.random.choice(("section", "blockquote"))
            return f"<{tag}>{self.several(lambda: self.content('p', 25), 3)}</{tag}>"
        if choice < 0.25:
            return self.content("h2", 3)
        return self.content(paragraph_tag, self.random.choice((3, 25, 25, 50))) + "<br>"

    def interruption(self) -> str:
        """Occasionally generate in-article boilerplate. In opaque markup, only links and forms identify it."""
        advert = self.link(6) if self.style == "opaque" else self.remark(15)
        named_blocks = [
            f'<p class="ad">{self.words(10)}</p>',
            self.part("sidebar", advert),
            self.part("footer", advert),
        ]
        choices = [
            self.part("advert", advert),
            self.part("links", self.links(3)),
            self.form(),
            *named_blocks,
        ]
        return self.random.choice(choices) * self.sometimes(0.12)

    def article(self) -> str:
        headline = (
            self.content(self.random.choice(("h1", "h1", "h1", "h2")), 6)
            if self.sometimes(0.85)
            else ""
        )
        paragraph_tag = self.random.choice(("p", "p", "p", "p", "div", "span"))
        wrapper_tag = (
            "section" if self.style == "opaque" or self.sometimes(0.7) else "div"
        )

        def render_passages(max_count: int) -> str:
            return self.several(
                lambda: self.passage(paragraph_tag) + self.interruption(), max_count
            )

        if self.sometimes(0.2):
            body = self.several(
                lambda: f"<{wrapper_tag}>{render_passages(4)}</{wrapper_tag}>{self.interruption()}",
                6,
            )
        else:
            body = render_passages(self.random.choice((1, 3, 10, 25)))
        title = self.part("title", headline) if self.sometimes(0.15) else headline
        return title + (f"<div>{body}</div>" if self.sometimes(0.3) else body)

    def page(self) -> str:
        logo = self.random.choice(
            (
                f"<h1>{self.link()}</h1>",
                f"<div>{self.words(2)}</div>",
                self.remark(5),
                "",
            )
        )
        menu = self.part("menu", self.links(0.5))
        banners = [
            self.part(name, self.remark(self.random.choice((8, 30))))
            for name in ("notice", "advert")
        ]
        top_blocks = [
            self.part("header", logo + menu * self.sometimes(0.7)),
            menu,
            *banners,
        ]
        sidebar = self.part("sidebar", self.several(self.widget, 2))
        thread = self.heading() + self.several(self.comment, 6)
        comments = self.part("comments", thread + self.form() * self.sometimes())
        bottom_blocks = [
            self.form(),
            *banners,
            self.part("links", self.heading() + self.links(5)),
        ]
        footer = self.part("footer", self.links(1) * self.sometimes() + self.remark())

        if self.sometimes(0.1):
            bare_article = self.random.choice(("{}", "{}", "<main>{}</main>")).format(
                self.article()
            )
            return (
                menu * self.sometimes()
                + bare_article
                + footer * (self.style != "opaque" and self.sometimes())
            )

        innermost_position = "after" if self.style == "opaque" else "inside"
        comments_position = self.random.choice(
            ("none", "none", "after", "outside", innermost_position)
        )
        article = self.part(
            "article", self.article() + comments * (comments_position == "inside")
        )
        middle_blocks = [
            article + comments * (comments_position == "after"),
            sidebar * self.sometimes(),
        ]
        self.random.shuffle(middle_blocks)
        if self.style != "semantic" and self.sometimes(0.2):
            columns = "<table><tr><td>{}</td><td>{}</td></tr></table>".format(
                *middle_blocks
            )
        else:
            columns = (
                self.part("main", "".join(middle_blocks))
                if self.sometimes()
                else "".join(middle_blocks)
            )
        top_html = self.some_of(top_blocks, 0.6)
        bottom_html = self.some_of(bottom_blocks, 0.2)
        body = (
            top_html
            + columns
            + comments * (comments_position == "outside")
            + bottom_html
            + footer * self.sometimes(0.9)
        )
        if self.style != "opaque" and self.sometimes(0.05):
            self.main_text.clear()
            return top_html + sidebar + bottom_html + footer
        return self.random.choices(
            ("{}", "<div>{}</div>", "<form>{}</form>"), (12, 7, 1)
        )[0].format(body)
