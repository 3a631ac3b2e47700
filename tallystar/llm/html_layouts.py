"""Synthetic labelled pages in common HTML layouts, for use when no labelled training data is available.

Pages are built from typical site sections, each marked up with a semantic tag, a descriptive class name,
or a bare `div`. The text is placeholder content, since the classifier uses only counts and markup.
"""

from __future__ import annotations

from random import Random

SEMANTIC, NAMED, BARE = STYLES = range(3)
# Wrappers for the whole page, or for the article and the sections below it.
WRAPPER_TEMPLATES = ("<div>{}</div>", '<div id="content">{}</div>', "{}", "{}", "{}")


def generate_labelled_pages(count: int = 1_200, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` pairs of page HTML and expected main text."""
    rng = Random(seed)
    return [_PageGenerator(rng).compose() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.style = rng.choice(STYLES)
        self.paragraph_tag = rng.choice(["p", "p", "p", "p", "div"])
        self.clutter = rng.choice([0.0, 0.3, 0.6, 0.9])
        self.main_text: list[str] = []
        self.phrases = 0

    def compose(self) -> tuple[str, str]:
        above = self.some(
            self.notice, self.masthead, self.menu, self.advert, self.sidebar
        )
        article = self.article()
        below = self.some(
            self.related,
            self.teasers,
            self.advert,
            self.comments,
            self.sidebar,
            self.form,
        )
        middle = self.random.choice([*WRAPPER_TEMPLATES, "<main>{}</main>"]).format(
            article + below
        )
        page = self.random.choice(WRAPPER_TEMPLATES).format(
            above + middle + self.some(self.footer, self.notice)
        )
        return f"<html><body>{page}</body></html>", "\n".join(self.main_text)

    def some(self, *builders) -> str:
        return "".join(
            builder() for builder in builders if self.random.random() < self.clutter
        )

    def several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def phrase(self, min_words: int, max_words: int, suffix: str = "") -> str:
        """Generate placeholder text, favouring short phrases. Each is numbered so that every block's text is unique."""
        self.phrases += 1
        n_words = round(min_words * (max_words / min_words) ** self.random.random())
        return f"w{self.phrases}{' word' * (n_words - 1)}{suffix}"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.phrase(min_words, max_words)}</a> '

    def part(
        self, tag: str, class_name: str, inner: str, always_marked: bool = False
    ) -> str:
        """Wrap a section, sometimes in a bare `div`: even well-structured sites omit markup or use opaque class names."""
        if not always_marked and (self.style == BARE or self.random.random() < 0.25):
            return f"<div>{inner}</div>"
        return (
            f"<{tag}>{inner}</{tag}>"
            if tag and self.style == SEMANTIC
            else f'<div class="{class_name}">{inner}</div>'
        )

    def masthead(self) -> str:
        title_tag = self.random.choice(["h1", "div"])
        return self.part(
            "header",
            "header",
            f"<{title_tag}>{self.phrase(1, 4)}</{title_tag}><p>{self.phrase(3, 12)}</p>",
        )

    def menu(self) -> str:
        if self.random.random() < 0.5:
            return self.part(
                "nav", "menu", self.several(lambda: self.link(1, 3) + "| ", 2, 9)
            )
        return self.part("nav", "menu", self.link_list(1, 3))

    def link_list(self, min_words: int, max_words: int) -> str:
        return (
            "<ul>"
            + self.several(lambda: f"<li>{self.link(min_words, max_words)}</li>", 2, 6)
            + "</ul>"
        )

    def notice(self) -> str:
        return self.part(
            "",
            "notice",
            self.loose_text(
                self.phrase(6, 45, ". ") + self.some(lambda: self.link(1, 3))
            ),
        )

    def advert(self, always_marked: bool = False) -> str:
        ad_text = self.phrase(2, 30, self.random.choice([". ", " "])) + self.some(
            lambda: self.link(1, 8)
        )
        return self.part("", "advert", self.loose_text(ad_text), always_marked)

    def loose_text(self, text: str) -> str:
        return self.random.choice([text, f"<p>{text}</p>"])

    def sidebar(self) -> str:
        about = self.some(lambda: f"<p>{self.phrase(8, 120, '.')}</p>")
        return self.part(
            "aside",
            "sidebar",
            f"<h3>{self.phrase(1, 4)}</h3>{about}{self.link_list(1, 10)}",
        )

    def related(self) -> str:
        teasers = self.several(
            lambda: f"<li>{self.link(4, 12)}{self.phrase(1, 12)}</li>", 2, 5
        )
        return self.part(
            "aside", "related", f"<h3>{self.phrase(1, 4)}</h3><ul>{teasers}</ul>"
        )

    def teasers(self) -> str:
        tag = "article" if self.style == SEMANTIC else "div"
        cards = self.several(
            lambda: f"<{tag}><h3>{self.link(3, 9)}</h3><p>{self.phrase(8, 30, '.')}</{tag}>",
            2,
            4,
        )
        return self.part("aside", "related", cards)

    def comments(self) -> str:
        def build_comment() -> str:
            author = self.random.choice([self.link, self.phrase])(1, 3)
            body = self.loose_text(
                self.phrase(3, self.random.choice([60, 60, 300]), ".")
            )
            return f"<div><div>{author} {self.phrase(1, 5)}</div>{body}</div>"

        heading = self.random.choice([self.phrase(1, 3), "Comments"])
        return self.part(
            "", "comments", f"<h3>{heading}</h3>{self.several(build_comment, 1, 5)}"
        )

    def form(self) -> str:
        return f"<form><p>{self.phrase(3, 25, '.')}</p><input></form>"

    def footer(self) -> str:
        links = self.several(lambda: self.link(1, 3), 0, 4)
        legal_text = self.random.choice(
            [self.phrase(3, 90, ". "), self.phrase(2, 8, " ")]
        )
        return self.part("footer", "footer", self.loose_text(legal_text) + links)

    def content(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return f"<{tag}>{text}</{tag}>"

    def paragraph(self) -> str:
        return self.content(self.paragraph_tag, self.phrase(10, 200, "."))

    def paragraph_with_link(self) -> str:
        before = self.phrase(2, 50)
        link_text = self.phrase(1, 14)
        after = self.phrase(1, 50, ".")
        self.main_text.append(f"{before} {link_text} {after}")
        return f'<p>{before} <a href="/">{link_text}</a> {after}</p>'

    def table_row(self) -> str:
        return (
            "<tr>"
            + self.several(lambda: self.content("td", self.phrase(1, 6)), 2, 3)
            + "</tr>"
        )

    def chapter(self) -> str:
        heading = (
            self.content("h2", self.phrase(1, 9)) if self.random.random() < 0.5 else ""
        )
        return f"<div>{heading}{self.several(self.paragraph, 1, 3)}</div>"

    def article_part(self) -> str:
        builder_weights = {
            self.paragraph: 8,
            self.paragraph_with_link: 4,
            self.chapter: 0.7,
            lambda: self.content(
                "p", self.phrase(1, 10, self.random.choice([".", ".", ""]))
            ): 3,
            lambda: self.content("h2", self.phrase(1, 9)): 2,
            lambda: self.content(
                self.random.choice(["blockquote", "pre"]), self.phrase(3, 80)
            ): 1,
            lambda: "<ul>"
            + self.several(lambda: self.content("li", self.phrase(1, 25)), 2, 4)
            + "</ul>": 1,
            lambda: f"<table>{self.several(self.table_row, 1, 2)}</table>": 0.4,
            lambda: self.advert(always_marked=True): 1,
            lambda: f'<p class="notice">{self.phrase(1, 60, ".")}</p>': 1.5,
            lambda: "<div>"
            + self.several(lambda: self.link(1, 6), 1, 4)
            + "</div>": 0.5,
            lambda: self.link_list(2, 10): 0.3,
        }
        if self.style != BARE:
            builder_weights[
                lambda: self.content(
                    "div", self.phrase(1, 150, self.random.choice([".", ""]))
                )
            ] = 3
            builder_weights[
                lambda: f"<section>{self.several(self.article_part, 1, 3)}</section>"
            ] = 1
        return self.random.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def article(self) -> str:
        title_suffix = self.random.choice(["", "", "?", None])
        title = (
            ""
            if title_suffix is None
            else self.content("h1", self.phrase(1, 14, title_suffix))
        )
        if self.random.random() < 0.2:
            body = self.several(self.chapter, 2, 8)
        elif self.style == SEMANTIC and self.random.random() < 0.2:
            sections = [
                self.paragraph() + self.several(self.article_part, 0, 3)
                for _ in range(3)
            ]
            return f"<main><section>{title}{'</section><section>'.join(sections)}</section></main>"
        else:
            lead = self.paragraph() if self.style == BARE else ""
            body = lead + self.several(
                self.article_part, 1, self.random.choice([2, 14, 14])
            )
        if self.random.random() < 0.2:
            title = f"<div>{title}</div>"
            body = f"<div>{body}</div>"
        if self.style == BARE:
            wrappers = [
                "<div>{}</div>",
                "<div>{}</div>",
                "<table><tr><td>{}</table>",
                "{}",
                "{}",
            ]
            return self.random.choice(wrappers).format(title + body)
        header = self.random.choice(
            [title, f"<header>{title}</header>", f'<a href="/">{title}</a>']
        )
        return self.part("article", "post", header + body, always_marked=True)
