"""Synthetic HTML pages in varied layouts, each paired with its expected article text."""

import random
from collections import Counter

from tests.llm.support import generate_text

# Markup styles: semantic tags, descriptive class names, or no semantic hints.
STYLES = ("tags", "names", "bare")


def generate_page(seed, style):
    """Generate a page and return its HTML and expected article text."""
    generator = _SiteGenerator(seed, style)
    return generator.html(), "\n\n".join(generator.blocks)


def precision_and_recall(actual, expected):
    """Return block-level precision and recall, weighted by character count."""
    actual, expected = (
        Counter(
            (i, block) for i, text in enumerate(texts) for block in text.split("\n\n")
        )
        for texts in (actual, expected)
    )

    def size(blocks):
        return sum(len(block) * count for (_, block), count in blocks.items())

    return size(actual & expected) / size(actual), size(actual & expected) / size(
        expected
    )


class _SiteGenerator:
    def __init__(self, seed, style):
        self._chooser = random.Random(f"{seed} {style}")
        self._style = style
        self.blocks = []

    def html(self):
        header = self._part(
            "header", "site-header", f"<div>{self._words(2, 5)}</div>{self._menu()}"
        )
        banner = self._part(
            "div", "cookie-banner", f"<p>We use cookies. {self._sentence()}</p>"
        )
        sidebar = f"<h3>{self._words(1, 3)}</h3><p>{self._sentence()}</p>{self._menu()}"
        columns = [
            self._part(
                "main", "content", self._article() + self._maybe(self._comments)
            ),
            self._maybe(lambda: self._part("aside", "sidebar", sidebar)),
        ]
        self._chooser.shuffle(columns)
        footer = self._part(
            "footer", "footer", f"{self._menu()}<p>&copy; {self._words(2, 9)}</p>"
        )
        content = f"<div>{''.join(columns)}</div>{self._maybe(self._teasers)}"
        return f"<title>x</title><body>{self._maybe(lambda: banner)}{header}{content}{footer}"

    def _article(self):
        title = self._block("h1", self._words(3, 9))
        sections = [self._section(i) for i in range(self._chooser.randint(1, 4))]
        layout = self._chooser.choice(["flat", "wrapped", "sections"])
        if layout == "sections":
            sections = [
                self._part("section", "chapter", section) for section in sections
            ]
        body = self._maybe(self._advert).join(sections)
        if layout == "wrapped":
            body = self._part("div", "entry-content", body)
        return self._part("article", "post", title + body + self._maybe(self._form))

    def _section(self, index):
        parts = [
            self._block("h2", self._words(1, 6)) if index else "",
            self._paragraph(),
        ]
        builders = [self._paragraph, self._list, self._table, self._quote]
        for builder in self._chooser.choices(
            builders, [6, 1, 1, 1], k=self._chooser.randint(0, 4)
        ):
            parts.append(builder())
        return "".join(parts)

    def _paragraph(self):
        start = self._words(1, 50)
        link = self._words(1, 3)
        end = self._sentence()
        self.blocks.append(f"{start} {link} & {end}")
        return f"<p>{start}\n<a href=/more>{link}</a> &amp; <em>{end}</em></p>"

    def _list(self):
        return f"<ul>{''.join(self._block('li', self._words(1, 9)) for _ in range(3))}</ul>"

    def _table(self):
        def build_row():
            return f"<tr>{''.join(self._block('td', self._words(1, 3)) for _ in range(2))}</tr>"

        return f"<table><tbody>{build_row()}{build_row()}</tbody></table>"

    def _quote(self):
        return f"<blockquote>{self._block('p', self._sentence())}</blockquote>"

    def _comments(self):
        def build_comment():
            author = f"<div><a href=/user>{self._words(1, 2)}</a></div>"
            return self._part(
                "article", "comment", f"{author}<p>{self._sentence(70)}</p>"
            )

        thread = "".join(build_comment() for _ in range(self._chooser.randint(1, 12)))
        return self._part(
            "section", "comments", f"<h3>Comments</h3>{thread}{self._form()}"
        )

    def _teasers(self):
        def build_teaser():
            title = f"<h3><a href=/next>{self._words(3, 8)}</a></h3>"
            return self._part("article", "card", f"{title}<p>{self._sentence()}</p>")

        return self._part("section", "more", "".join(build_teaser() for _ in range(3)))

    def _advert(self):
        ad_html = (
            f"<div>Advertisement</div><p><a href=/buy>{self._sentence(12)}</a></p>"
        )
        return self._part("aside", "ad-slot", ad_html)

    def _form(self):
        return f"<form><label>{self._sentence(12)}</label><input><button>Send</button></form>"

    def _menu(self):
        links = [
            f"<a href=/x>{self._words(1, 3)}</a>"
            for _ in range(self._chooser.randint(3, 8))
        ]
        menu = self._chooser.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )
        return self._part("nav", "menu", menu)

    def _part(self, tag, class_name, inner_html):
        if self._style == "tags":
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            class_name if self._style == "names" else f"c{self._chooser.randrange(99)}"
        )
        return f"<div class='{class_name}'>{inner_html}</div>"

    def _block(self, tag, text):
        self.blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _maybe(self, builder):
        return builder() if self._chooser.random() < 0.6 else ""

    def _words(self, min_words, max_words):
        return generate_text(
            self._chooser.random(), self._chooser.randint(min_words, max_words)
        )

    def _sentence(self, max_words=30):
        return f"{self._words(3, max_words)}."
