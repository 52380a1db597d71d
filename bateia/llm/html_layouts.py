"""Generate synthetic labelled pages in varied layouts for training the main-text extractor.

A model trained on pages with explicit article markup generalizes poorly to pages without it. These pages place
articles of filler text among menus, ads, notices and comments in three markup styles: semantic tags, descriptive
class names, and bare containers. The label is the generated article text, regardless of class names and ids, which
are often misleading: wrappers, articles and their sections use keywords like "sidebar", while real sidebars have a
site-specific prefix.
"""

import random
from collections.abc import Iterator

# Maps each page section to its semantic tag and common class names.
_PAGE_SECTIONS = {
    "header": ("header", ["header", "masthead", "site-header", "topbar"]),
    "menu": ("nav", ["nav", "menu", "breadcrumbs", "pagination"]),
    "sidebar": ("aside", ["sidebar", "widget", "related", "share"]),
    "footer": ("footer", ["footer", "site-footer", "copyright"]),
    "advert": ("div", ["ad", "advert", "sponsored", "promo", "banner"]),
    "notice": ("div", ["cookie-notice", "consent", "newsletter", "alert"]),
    "comments": ("section", ["comments", "comment-list", "discussion"]),
    "article": ("article", ["content", "post", "entry-content", "story", "main"]),
}
_BOILERPLATE_NAMES = [
    name
    for section, (_, names) in _PAGE_SECTIONS.items()
    if section != "article"
    for name in names
]


def generate_labelled_layouts(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield `count` (page HTML, main text) pairs."""
    rng = random.Random(seed)
    for _ in range(count):
        yield _LayoutGenerator(rng).page()


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.style = rng.choice(["semantic", "named", "bare"])
        self.blocks = []

    def page(self) -> tuple[str, str]:
        preamble = self.some(self.notice, self.header, self.menu, self.advert)
        main = self.article() + self.some(self.comments, self.form, self.advert)
        columns = [self.maybe_boxed(main), self.some(self.sidebar)]
        self.chance.shuffle(columns)
        body = (
            preamble
            + self.maybe_boxed("".join(columns))
            + self.some(self.menu, self.footer, self.notice)
        )
        if self.chance.random() < 0.08:
            body = f"<form>{body}</form>"
        return f"<html><body>{self.maybe_boxed(body)}</body></html>", "\n\n".join(
            self.blocks
        )

    def article(self) -> str:
        title_tag = self.chance.choice(["h1", "h1", "h1", "h2"])
        title = (
            f"<{title_tag}>{self.content(2, 12, '')}</{title_tag}>"
            if self.chance.random() < 0.85
            else ""
        )
        if title and self.style == "semantic" and self.chance.random() < 0.3:
            title = f"<header>{title}</header>"
        tag = self.chance.choice(["p", "p", "p", "p", "div"])
        body = f"<{tag}>{self.content(3, 120)}</{tag}>"
        body += "".join(
            self.passage(tag)
            for _ in range(self.chance.choice([0, 1, 2, 4, 6, 10, 16]))
        )
        if self.style == "bare":
            return self.maybe_boxed(title + body)
        return self.part("article", title + self.maybe_boxed(body))

    def passage(self, tag: str) -> str:
        builder_weights = {
            lambda: f"<{tag}>{self.sentences()}</{tag}>": 34,
            lambda: f"<h2>{self.content(1, 8, '')}</h2><{tag}>{self.content(10, 90)}</{tag}>": 8,
            lambda: f"<blockquote><p>{self.content(5, 40)}</p></blockquote>": 3,
            lambda: f"<div><p>{self.content(5, 90)}</p><p>{self.content(5, 90)}</p></div>": 3,
            lambda: f"<figure><img><figcaption>{self.content(2, 15, '')}</figcaption></figure>": 2,
            lambda: self.maybe_boxed(
                f"<pre>{self.content(2, 200, '')}</pre>", named=False
            ): 5,
            self.listing: 9,
            self.table: 4,
            self.section: 10,
            self.with_inline_element: 8,
            self.insert: 14,
        }
        return self.chance.choices(list(builder_weights), builder_weights.values())[0]()

    def sentences(self) -> str:
        text = self.content(
            1, self.chance.choice([6, 40, 150]), self.chance.choice([".", ".", ".", ""])
        )
        first, _, rest = text.partition(" ")
        return (
            f"<a href=/>{first}</a> {rest}"
            if self.chance.random() < 0.3 and len(rest) > 2 * len(first)
            else text
        )

    def listing(self, nested: bool = False) -> str:
        def build_item() -> str:
            inner_html = self.chance.choice(["{}", "<p>{}</p>"]).format(
                self.sentences()
            )
            return inner_html + (
                self.listing(nested=True)
                if not nested and self.chance.random() < 0.2
                else ""
            )

        return (
            "<ul>"
            + "".join(
                f"<li>{build_item()}</li>" for _ in range(self.chance.randint(1, 4))
            )
            + "</ul>"
        )

    def table(self) -> str:
        rows = (
            f"<tr><td>{self.content(1, 4, '')}<td>{self.content(1, 4, '')}"
            for _ in range(2)
        )
        return f"<table>{''.join(rows)}</table>"

    def section(self, nested: bool = False) -> str:
        attrs = [
            (
                f"{self.chance.choice(['id', 'id', 'class'])}={self.misleading()}"
                if self.style != "bare"
                else ""
            ),
            "",
        ]
        self.chance.shuffle(attrs)
        inner_html = f"<h2 {attrs[0]}>{self.content(1, 5, '')}</h2>"
        inner_html += "".join(
            f"<p>{self.content(4, 60)}</p>" for _ in range(self.chance.randint(1, 3))
        )
        inner_html += "".join(
            self.section(nested=True)
            for _ in range(0 if nested else self.chance.choice([0, 0, 2]))
        )
        return f"<section {attrs[1]}>{inner_html}</section>"

    def insert(self) -> str:
        builders = [self.menu, self.form, self.hidden]
        if self.style != "bare":
            builders += [*[self.advert] * 4, self.notice, self.sidebar, self.comments]
        return self.chance.choice(builders)()

    def with_inline_element(self) -> str:
        before = self.words(0, 30)
        span_text = self.words(3, 12)
        after = self.words(0, 30)
        drop_attrs = [
            f"class={name}"
            for key in ("advert", "notice", "sidebar")
            for name in _PAGE_SECTIONS[key][1]
        ]
        keep_attrs = [
            "class=comment",
            "class=menu",
            "class=header",
            f"class=search-{self.words(1, 1)}",
        ]
        drop_attrs += [
            f"class={self.words(1, 1)}-{name}" for name in _PAGE_SECTIONS["advert"][1]
        ]
        attr = self.chance.choice(
            self.chance.choice(
                [keep_attrs, keep_attrs[-1:], drop_attrs, drop_attrs, ["hidden"]]
            )
        )
        self.blocks.append(
            " ".join(
                filter(None, [before, span_text if attr in keep_attrs else "", after])
            )
        )
        return f"<p>{before} <span {attr}>{span_text}</span> {after}</p>"

    def misleading(self) -> str:
        return "-".join(
            self.chance.sample(
                [self.words(1, 1), self.chance.choice(_BOILERPLATE_NAMES)], 2
            )
        )

    def header(self) -> str:
        tag = self.chance.choice(["div", "h1", "h2"])
        site_name = (
            self.words(1, 3)
            if self.style != "bare" and self.chance.random() < 0.5
            else self.link()
        )
        subheader = self.some(self.menu, lambda: f"<p>{self.words(3, 10)}</p>")
        return self.part("header", f"<{tag}>{site_name}</{tag}>{subheader}")

    def menu(self) -> str:
        links = [self.link() for _ in range(self.chance.randint(2, 7))]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.part("menu", self.chance.choice([list_html, " | ".join(links)]))

    def sidebar(self) -> str:
        if self.style != "bare" and self.chance.random() < 0.4:
            return self.part("sidebar", self.loose(5, 100))
        teasers = "".join(
            f"<p>{self.link()} {self.words(0, 30)}.</p>"
            for _ in range(self.chance.randint(0, 3))
        )
        return self.part(
            "sidebar",
            f"<h3>{self.words(1, 3)}</h3>{teasers}" + self.some(self.menu, self.advert),
        )

    def footer(self) -> str:
        return self.part("footer", self.loose(3, 30) + self.some(self.menu))

    def advert(self) -> str:
        return self.part(
            "advert",
            self.chance.choice([self.loose(3, 60), self.loose(1, 12), self.link()]),
        )

    def notice(self) -> str:
        return self.part("notice", self.loose(8, 50) + "<button>OK</button>")

    def comments(self) -> str:
        tag = self.chance.choice(
            ["div", "article" if self.style == "semantic" else "div", "li"]
        )
        posts = (
            f"<{tag}><div>{self.words(1, 3)}</div><p>{self.words(3, 90)}.</p></{tag}>"
            for _ in range(self.chance.randint(1, 5))
        )
        return self.part("comments", f"<h3>{self.words(1, 2)}</h3>{''.join(posts)}")

    def form(self) -> str:
        return f"<form>{self.loose(2, 25)}<input name=q></form>"

    def hidden(self) -> str:
        return f"<div hidden>{self.loose(2, 60)}</div>"

    def part(self, section: str, inner_html: str) -> str:
        tag, class_choices = _PAGE_SECTIONS[section]
        if self.style == "bare":
            return f"<div>{inner_html}</div>"
        tag = tag if self.style == "semantic" else "div"
        has_class = tag in ("div", "section") or self.chance.random() < 0.3
        classes = self.chance.choice(class_choices) if has_class else ""
        if self.chance.random() < 0.4:
            classes = (
                f"{classes} {self.misleading()}"
                if section == "article"
                else f"{self.words(1, 1)}-{classes}"
            )
        return f'<{tag} class="{classes}">{inner_html}</{tag}>'

    def some(self, *builders) -> str:
        return "".join(build() for build in builders if self.chance.random() < 0.55)

    def maybe_boxed(self, markup: str, named: bool = True) -> str:
        if self.chance.random() < (0.25 if self.style == "bare" else 0.5):
            return markup
        if self.style == "bare":
            return self.chance.choice(
                [f"<div>{markup}</div>", f"<table><tr><td>{markup}</td></tr></table>"]
            )
        return f'<div class="{self.misleading() if named and self.chance.random() < 0.3 else ""}">{markup}</div>'

    def loose(self, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words) + self.chance.choice([".", ""])
        return self.chance.choice([text, f"<p>{text}</p>"])

    def content(self, min_words: int, max_words: int, suffix: str = ".") -> str:
        self.blocks.append(self.words(min_words, max_words) + suffix)
        return self.blocks[-1]

    def link(self) -> str:
        return f"<a href=/>{self.words(1, 4)}</a>"

    def words(self, min_words: int, max_words: int) -> str:
        word_lengths = self.chance.choices(
            range(2, 10), k=self.chance.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.chance.choices("abcdefghij", k=length))
            for length in word_lengths
        )
