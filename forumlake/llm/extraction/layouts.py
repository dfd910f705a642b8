"""Generate synthetic training pages with known main text by placing an article in a random layout.

Crawled pages are unlabelled, and those with good semantic markup cover few of the layouts in use. The features depend
only on structure and text lengths, so the pages use placeholder words.
"""

from random import Random

# For each page section: its semantic HTML tag, and the class names that sites use instead.
_PAGE_SECTIONS = {
    "article": (
        "article",
        "article post entry story post-content article-body content",
    ),
    "main": ("main", "main content main-column"),
    "masthead": ("header", "header masthead site-header topbar"),
    "menu": ("nav", "menu navbar breadcrumbs main-nav"),
    "sidebar": ("aside", "sidebar widget related related-articles popular-posts"),
    "footer": ("footer", "footer site-footer legal"),
    "advert": ("div", "ad advert ad-slot sponsored promo banner"),
    "notice": ("div", "cookie-notice consent newsletter alert"),
    "comments": ("section", "comments discussion post-comments"),
    "comment": ("article", "comment comment-body reply"),
    "credits": ("div", "share byline post-meta tags"),
}


def composed_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _PageGenerator(Random(seed))
    return generator.page(), "\n\n".join(generator.blocks)


class _PageGenerator:
    """Generate a page whose sections are marked by semantic tags, by class names, by a mix of both, or not at all."""

    def __init__(self, rng: Random):
        self._chance = rng
        self._styles = rng.choice(
            [["tag"], ["class"], ["tag", "class"], ["tag", "class", "none"], ["none"]]
        )
        self._words = rng.choice([8, 25, 40, 60, 90])
        self.blocks: list[str] = []

    def page(self) -> str:
        main_column = self._some(0.2, self._menu, self._advert) + self._article()
        main_column += self._some(
            0.35, self._comments, self._sidebar, self._advert, self._form
        )
        if self._maybe(0.5):
            main_column = self._part("main", main_column)
        columns = [
            self._some(0.25, self._sidebar),
            main_column,
            self._some(0.5, self._sidebar),
        ]
        content = "".join(columns)
        if self._maybe(0.1):
            content = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        elif self._maybe(0.5):
            content = f"<div class='{self._chance.choice(['row', 'wrap', 'page', 'has-sidebar'])}'>{content}</div>"
        body = (
            self._some(0.55, self._masthead, self._menu, self._notice, self._advert)
            + content
        )
        body += self._some(0.2, self._comments, self._notice, self._form) + self._some(
            0.85, self._footer
        )
        wrapper = self._chance.choices(["", "div", "form"], [14, 5, 1])[0]
        body = f"<{wrapper}>{body}</{wrapper}>" if wrapper else body
        return (
            body
            if self._maybe(0.05)
            else f"<html><head></head><body>{body}</body></html>"
        )

    def _article(self) -> str:
        heading_tag = self._chance.choices(["h1", "h2", ""], [16, 2, 2])[0]
        title = f"<{heading_tag}>{self._main(8)}</{heading_tag}>" if heading_tag else ""
        if title and self._maybe(0.15):
            title = self._part("masthead", title)
        num_blocks = self._chance.choice([1, 1, 2, 3, 5, 8, 12, 20])
        blocks = [self._paragraph(), *(self._block() for _ in range(num_blocks - 1))]
        if self._maybe(0.15):
            blocks = [
                f"<section>{''.join(blocks[start : start + 3])}</section>"
                for start in range(0, num_blocks, 3)
            ]
        text = "".join(blocks) if self._maybe(0.75) else f"<div>{''.join(blocks)}</div>"
        extras = self._some(
            0.1, self._credits, self._comments, self._sidebar, self._footer, self._form
        )
        if self._maybe(0.06):
            return title + text
        return (
            self._part("article", title + text + extras)
            if self._maybe(0.9)
            else title + self._part("article", text)
        )

    def _block(self) -> str:
        builder_weights = {
            self._paragraph: 70,
            lambda: f"<h2>{self._main(5)}</h2>{self._paragraph()}": 8,
            lambda: f"<ul>{self._repeated(2, 6, lambda: f'<li>{self._main(10)}</li>')}</ul>": 4,
            lambda: f"<table>{self._repeated(1, 3, lambda: f'<tr><td>{self._main(3)}<td>{self._main(3)}')}</table>": 2,
            lambda: f"<blockquote>{self._paragraph() if self._maybe(0.5) else self._main(20)}</blockquote>": 4,
            lambda: f"<pre>{self._main(20)}</pre>": 1,
            lambda: f"<figure><img><figcaption>{self._main(10)}</figcaption></figure>": 1,
            lambda: f"<div>{self._main(self._words)}</div>": 3,
            lambda: self._chance.choice(
                [self._advert, self._advert, self._sidebar, self._notice, self._credits]
            )(): 7,
        }
        return self._chance.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def _paragraph(self) -> str:
        text = self._main(self._words)
        has_link = len(text) > 20 and self._maybe(0.15)
        return (
            f"<p><a href=/>{text[:11]}</a>{text[11:]}</p>"
            if has_link
            else f"<p>{text}</p>"
        )

    def _masthead(self) -> str:
        template = self._chance.choice(
            [
                "<h1><a href=/>{}</a></h1>",
                "<h1>{}</h1>",
                "<div>{}</div>",
                "<a href=/>{}</a>",
            ]
        )
        return self._part(
            "masthead",
            template.format(self._other(2))
            + self._some(0.4, self._line, self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1))

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return f"<div><h4><a href=/>{self._other(6)}</a></h4>{self._line(20)}</div>"

        content = self._chance.choice(
            [
                self._links(5),
                self._repeated(1, 4, build_teaser),
                self._repeated(1, 3, self._line),
            ]
        )
        return self._part(
            "sidebar",
            self._some(0.6, self._label)
            + content
            + self._some(0.2, lambda: self._line(40)),
        )

    def _comments(self) -> str:
        author_template = self._chance.choice(
            ["<div>{}</div>", "<b>{}</b> ", "<a href=/>{}</a> ", "<h4>{}</h4>", ""]
        )
        approx_words = self._chance.choice([10, 25, 60])
        as_list = self._maybe(0.2)

        def build_comment() -> str:
            inner_html = (
                author_template.format(self._other(2))
                + f"<p>{self._other(approx_words)}</p>"
            )
            return (
                f"<li>{inner_html}</li>"
                if as_list
                else self._part("comment", inner_html)
            )

        thread = (
            f"<ol>{self._repeated(1, 7, build_comment)}</ol>"
            if as_list
            else self._repeated(1, 7, build_comment)
        )
        return self._part(
            "comments",
            self._some(0.6, self._label) + thread + self._some(0.3, self._form),
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(0.5, lambda: self._links(2)) + self._line()
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._line(8) if self._maybe(0.6) else f"<a href=/>{self._other(8)}</a>",
        )

    def _notice(self) -> str:
        control = self._chance.choice(["", "<button></button>", "<a href=/>other</a>"])
        return self._part("notice", self._line(20) + control)

    def _credits(self) -> str:
        return self._part(
            "credits", self._links(1) if self._maybe(0.6) else self._line(4)
        )

    def _form(self) -> str:
        return f"<form>{self._some(0.5, self._line)}<label>{self._other(2)}</label><input><button></button></form>"

    def _links(self, approx_words: int) -> str:
        wrapper, item = self._chance.choice(
            [("<ul>{}</ul>", "<li><a href=/>{}</a>"), ("{}", "<a href=/>{}</a> | ")]
        )
        return wrapper.format(
            self._repeated(2, 7, lambda: item.format(self._other(approx_words)))
        )

    def _label(self) -> str:
        return f"<h3>{self._other(2)}</h3>"

    def _line(self, approx_words: int = 12) -> str:
        return self._chance.choice(["<p>{}</p>", "{} "]).format(
            self._other(approx_words)
        )

    def _part(self, section: str, inner_html: str) -> str:
        (tag, class_names), style = _PAGE_SECTIONS[section], self._chance.choice(
            self._styles
        )
        has_class = style == "class" or style == "tag" and tag in ("div", "section")
        tag = tag if style == "tag" else "div"
        return f"<{tag} class='{self._chance.choice(class_names.split()) if has_class else ''}'>{inner_html}</{tag}>"

    def _main(self, approx_words: int) -> str:
        self.blocks.append(self._other(approx_words).replace("other", "story"))
        return self.blocks[-1]

    def _other(self, approx_words: int) -> str:
        return " ".join(
            ["other"]
            * max(1, round(approx_words * self._chance.lognormvariate(-0.3, 0.9)))
        )

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._maybe(probability))

    def _repeated(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._chance.randint(min_count, max_count))
        )
