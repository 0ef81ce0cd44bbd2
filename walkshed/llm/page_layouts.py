"""Generate synthetic labelled pages from common web layouts to train the main text extractor.

Crawled pages are unlabelled, so this module assembles pages from random components, where the
article blocks are known. Pages mark up their components with semantic tags, descriptive classes,
meaningless classes or a mixture, which makes the trees learn from structure as well as from names.
The words are randomly generated.
"""

from __future__ import annotations

import random
import string

from walkshed.llm.dom import NAME_GROUPS

# The attribute that labels an element whose own text belongs to the article.
MAIN_TEXT_ATTRIBUTE = "data-main-text"
_SEMANTIC_TAGS = {
    "content": ["article", "article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
}
# Probabilities that a component gets a semantic tag and a descriptive class or id, respectively.
# Pages with neither are the hardest to classify.
_MARKUP_STYLES = [(1, 1), (1, 0.3), (0, 1), (0.5, 0.6), (0, 0), (0, 0)]
_WRAPPER_CLASSES = """wrapper container page row col inner layout
    has-sidebar with-ads no-nav site-content""".split()
_PHRASES = ["privacy", "comments", "share", "copyright", "related", "cookies"]
_TOPICS = [
    "footer",
    "footer",
    "links",
    "notice",
    "advert",
    "sidebar",
    "header",
    "menu",
    "comment",
]


def generate_training_pages(count: int = 1500, seed: int = 0) -> list[str]:
    """Generate ``count`` pages whose article blocks are labelled with ``MAIN_TEXT_ATTRIBUTE``."""
    rng = random.Random(seed)
    lexicon = [
        "".join(rng.choices(string.ascii_lowercase, k=i % 9 + 2)) for i in range(500)
    ]
    return [_PageGenerator(rng, lexicon).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random, lexicon: list[str]) -> None:
        self.chance, self.lexicon = rng, lexicon
        self.semantic, self.named = rng.choice(_MARKUP_STYLES)
        self.has_classes = rng.random() < 0.6
        self.punctuated = rng.random() < 0.85

    def page(self) -> str:
        extras = self._some(
            self._related, self._comments, self._advert, self._form, odds=0.35
        )
        main_column = self._some(self._menu, self._advert, self._notice, odds=0.2)
        if self._often(0.15 * (self.named == 1)):
            main_column += self._some(self._comments, odds=0.7) + extras
        else:
            main_column += self._article() + extras
        if self._often(0.5):
            use_main_tag = self._often(self.semantic)
            main_column = (
                self._tag("main", main_column)
                if use_main_tag
                else self._wrapped(main_column)
            )
        columns = [
            main_column,
            *(self._sidebar() for _ in range(self.chance.choice([0, 0, 1, 1, 2]))),
        ]
        self.chance.shuffle(columns)
        if self._often(0.1):
            rows = [[self._some(self._menu)], columns, [self._some(self._footer)]]
            middle = self._tag(
                "table", "".join(f"<tr><td>{'<td>'.join(row)}" for row in rows)
            )
        else:
            middle = self._wrapped("".join(columns), odds=0.5)
        top = self._some(self._header, self._menu, odds=0.7)
        top += self._some(self._notice, self._advert, odds=0.2)
        top = self._some(self._notice) + top
        bottom = self._some(self._footer, odds=0.85) + self._some(
            self._notice, odds=0.15
        )
        if self._often(0.06):
            body = self.chance.choice([self._blocks, self._blocks, self._menu])()
        else:
            body = self._wrapped(top + middle + bottom, odds=0.4)
        for _ in range(self.chance.choice([0, 0, 0, 0, 3, 9])):
            body = self._tag("div", body)
        return self._tag("form", f"<input>{body}") if self._often(0.03) else body

    def _article(self) -> str:
        title_text = self._link(1, 12) if self._often(0.1) else self._words(1, 12)
        title = self._main(self.chance.choice(["h1"] * 5 + ["h2"]), title_text)
        if self._often(0.15):
            title = self._part("header", title)
        title, body = title if self._often(0.85) else "", self._blocks()
        if self._often(0.08 * (self.semantic == 1)):
            return self._tag("article", title + self._main("p", self._words(1, 4)))
        if self._often(0.25 * (1 in (self.semantic, self.named))):
            body = body * self._often(0.7) + self._several(self._topic, 1, 3)
        if self._often(0.1):
            return title + body
        if self._often(0.08) and (attrs := self._names("content")):
            halves = (
                self._tag("div", half, attrs) for half in (title + body, self._blocks())
            )
            return self._advert().join(halves)
        if self._often(0.35):
            body = self._part("content", body, tag="div")
        if self._often(0.1):
            return title + self._part("content", body)
        extras = self._some(
            self._related, self._comments, self._footer, self._form, odds=0.1
        )
        return self._part(
            "content", title + self._some(self._menu, odds=0.05) + body + extras
        )

    def _blocks(self) -> str:
        tag = "div" if self._often(0.12) else "p"
        max_sentences = self.chance.choice([1, 3, 6, 6, 12])
        builders = [
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._remark,
        ]
        wrapper_tag = self.chance.choice([None] * 10 + ["div", "section"])
        wrapper_attrs = self.chance.choice(
            ["", ' class="block"', self._names("content")]
        )
        blocks = []
        for _ in range(self.chance.choice([1, 2, 3, 4, 5, 7, 10, 17])):
            block = self._main(tag, self._paragraph(max_sentences)) + self._some(
                *builders, odds=0.07
            )
            block = (
                self._tag(wrapper_tag, block, wrapper_attrs) if wrapper_tag else block
            )
            blocks.append(self._some(self._inset, odds=0.15 * bool(blocks)) + block)
        if len(blocks) > 3 and self._often(0.2):
            mid = len(blocks) // 2
            section_tag = self.chance.choice(["section", "div"])
            halves = (
                self._tag(section_tag, "".join(half))
                for half in (blocks[:mid], blocks[mid:])
            )
            return self._some(self._inset).join(halves)
        return "".join(blocks)

    def _paragraph(self, max_sentences: int) -> str:
        """Generate prose that may contain a boilerplate keyword or an inline advert."""
        text = self._prose(1, max_sentences)
        if self._often(0.1):
            text += f"{self._words(1, 5)} {self.chance.choice(_PHRASES)} {self._prose(1, 1)}"
        if self._often(0.05 * (1 in (self.semantic, self.named))):
            role = self.chance.choice(["advert", "advert", "notice", "comment"])
            boilerplate = self.chance.choice(
                [self._prose(1, 1), self._link(1, 5), self._words(1, 6)]
            )
            text += self._tag(
                "span", boilerplate, f' class="{self._name(role)}"'
            ) + self._prose(0, 1)
        return text

    def _topic(self) -> str:
        """Generate an article section whose heading-style id may contain a boilerplate name."""
        paragraphs = self._several(lambda: self._main("p", self._paragraph(6)), 1, 4)
        heading = self._subheading() if self._often(0.75) else ""
        return self._tag(
            "section", heading + paragraphs, self._topical_id() * self._often(0.7)
        )

    def _topical_id(self) -> str:
        words = [self._name(self.chance.choice(_TOPICS)), *self._words(1, 2).split()]
        return f' id="{"-".join(self.chance.sample(words, len(words)))}"'

    def _subheading(self) -> str:
        attrs = f"{self._topical_id() * self._often(0.15)} {MAIN_TEXT_ATTRIBUTE}"
        return self._tag(self.chance.choice(["h2", "h3"]), self._words(1, 8), attrs)

    def _remark(self) -> str:
        """Generate an article paragraph that may start with a phrase typical of boilerplate."""
        phrase = self.chance.choice(["Copyright", "Comments on", "The privacy of", ""])
        return self._main("p", f"{phrase} {self._words(1, 9)}.")

    def _list(self) -> str:
        build_text = self.chance.choice(
            [lambda: self._words(1, 8), lambda: self._prose(1, 5)]
        )
        return self._tag(
            "ul", self._several(lambda: self._main("li", build_text()), 2, 6)
        )

    def _quote(self) -> str:
        if self._often(0.15):
            code_comment = self._tag(
                "span", self._words(1, 9), f' class="comment" {MAIN_TEXT_ATTRIBUTE}'
            )
            return self._main(
                "pre", f"{self._words(0, 12)} {code_comment} {self._words(0, 12)}"
            )
        if self._often(0.4):
            return self._tag("blockquote", self._main("p", self._prose(1, 3)))
        return self._main(
            self.chance.choice(["blockquote", "pre", "figcaption"]), self._prose(1, 6)
        )

    def _table(self) -> str:
        max_words = self.chance.choice([3, 8, 60])

        def build_row() -> str:
            return self._tag(
                "tr",
                self._several(
                    lambda: self._main("td", self._words(1, max_words)), 2, 3
                ),
            )

        return self._tag("table", self._several(build_row, 1, 4))

    def _inset(self) -> str:
        """Generate boilerplate to insert between article paragraphs.

        Without descriptive names, only components recognisable by their structure are used.
        """
        named_builders = [self._advert, self._notice, self._sidebar] * (self.named == 1)
        return self.chance.choice([self._related, self._form, *named_builders])()

    def _header(self) -> str:
        site_name = self.chance.choice([self._link, self._words])(1, 4)
        logo = self._tag(self.chance.choice(["div", "p", "h1", "h1", "h2"]), site_name)
        tagline = self._line(self._prose(1, 1)) if self._often(0.5) else ""
        return self._part("header", logo + tagline + self._some(self._menu, self._form))

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _footer(self) -> str:
        copyright_text = (
            f"{'© ' * self._often(0.6)}{self._words(1, 4)} {self._prose(0, 3)}"
        )
        return self._part(
            "footer", self._some(lambda: self._links(1, 3)) + self._line(copyright_text)
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            prose = self._several(lambda: self._tag("p", self._prose(1, 4)), 1, 2)
            return self._wrapped(
                self._caption() + self.chance.choice([prose, self._links(1, 7)]), 0.5
            )

        return self._part(
            "sidebar", self._several(build_widget, 1, 3) + self._some(self._advert)
        )

    def _advert(self) -> str:
        ad_text = self.chance.choice(
            [self._prose(1, 3), self._link(2, 9), self._words(2, 9)]
        )
        label = self.chance.choice(["", "", "Advertisement ", "Sponsored: "])
        link = self._link(1, 3) if self._often(0.4) else ""
        if self._often(self.named / 4):
            return self._part("advert", f"{label}{ad_text} {link}", tag="p")
        return self._part("advert", self._line(f"{label}{ad_text} {link}"))

    def _notice(self) -> str:
        phrase = self.chance.choice(["", "", "We use cookies. ", "Subscribe now. "])
        action = self.chance.choice(["", "<button>OK</button>", self._link(1, 2)])
        return self._part("notice", self._line(phrase + self._prose(1, 3)) + action)

    def _form(self) -> str:
        prompt = self._line(self._prose(0, 5))
        fields = self._several(
            lambda: self._line(f"<label>{self._words(0, 2)}</label><input>"), 1, 3
        )
        return self._tag(
            "form", f"{self._caption()}{prompt}{fields}<button>Send</button>"
        )

    def _related(self) -> str:
        tag = "article" if self._often(self.semantic / 3) else "div"

        def build_teaser() -> str:
            return self._tag(
                tag, self._tag("h3", self._link(3, 9)) + self._line(self._prose(1, 2))
            )

        items = (
            self._several(build_teaser, 2, 4) if self._often(0.3) else self._links(1, 9)
        )
        return self._part("links", self._caption("Related") + items)

    def _comments(self) -> str:
        tag = self.chance.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        attrs = self._names("comment") * self._often(0.8)
        # Without semantic tags or descriptive names, authorless comments would look like articles.
        text_only = self._often(0.4 * (1 in (self.semantic, self.named)))

        def build_comment() -> str:
            author = self.chance.choice([self._link(1, 2), self._words(1, 4)])
            author += " says:" * self._often(0.3)
            if tag == "article":
                author = self._tag(self.chance.choice(["header", "footer"]), author)
            text = self._several(lambda: self._tag("p", self._prose(1, 6)), 1, 2)
            reply = self._line('<a href="#">Reply</a>') if self._often(0.4) else ""
            return self._tag(
                tag, text if text_only else self._line(author) + text + reply, attrs
            )

        omit_wrapper = text_only and self._often(self.named / 2)
        thread = self._several(
            lambda: (
                self._tag("p", self._prose(1, 9)) if omit_wrapper else build_comment()
            ),
            1,
            8,
        )
        thread = self._tag("ol", thread) if tag == "li" else thread
        return self._part(
            "comment", self._caption("Comments") + thread + self._some(self._form)
        )

    def _part(self, role: str, inner_html: str, tag: str | None = None) -> str:
        """Render an element for the given role in the page's markup style."""
        if tag is None and role in _SEMANTIC_TAGS and self._often(self.semantic):
            attrs = self._names(role) * self._often(0.3)
            return self._tag(
                self.chance.choice(_SEMANTIC_TAGS[role]), inner_html, attrs
            )
        tag = tag or self.chance.choice(["div", "div", "section"])
        return self._tag(
            tag, inner_html, self._names(role, "div" if role == "comment" else tag)
        )

    def _names(self, role: str, tag: str = "div") -> str:
        if not self._often(self.named):
            return f' class="{self.chance.choice(self.lexicon)}x"' * self.has_classes
        prefix = self.chance.choice(["", "", "", "site-", "post-", "main-"])
        attribute = "id" if self._often(0.25) else "class"
        # Skip the suffix on section ids, which would then look like ids derived from a heading.
        suffix = "-box" * self._often(0.3 * (attribute == "class" or tag != "section"))
        return f' {attribute}="{prefix}{self._name(role)}{suffix}"'

    def _name(self, role: str) -> str:
        return self.chance.choice(NAME_GROUPS[f"named_{role}"].split())

    def _wrapped(self, inner_html: str, odds: float = 1.0) -> str:
        if not self._often(odds):
            return inner_html
        class_name = self.chance.choice(
            _WRAPPER_CLASSES if self.named else self.lexicon
        )
        attrs = f' class="{class_name}"' if self.named or self.has_classes else ""
        return self._wrapped(self._tag("div", inner_html, attrs), odds=0.3)

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self.chance.randint(2, 6))
        ]
        if self._often(0.35):
            return self.chance.choice([" ", " | ", " &gt; "]).join(links)
        return self._tag("ul", "".join(self._tag("li", link) for link in links))

    def _caption(self, default_text: str = "") -> str:
        text = default_text if default_text and self._often(0.5) else self._words(1, 3)
        return (
            self._tag(self.chance.choice(["h2", "h3"]), text)
            if self._often(0.65)
            else ""
        )

    def _line(self, text: str) -> str:
        tag = self.chance.choice(["p", "div", None])
        return self._tag(tag, text) if tag else text

    def _prose(self, min_sentences: int, max_sentences: int) -> str:
        def build_sentence() -> str:
            link = f" {self._link(1, 5)}" if self._often(0.12) else ""
            return f"{self._words(1, 20)}{link}{'.' * self.punctuated} "

        return self._several(build_sentence, min_sentences, max_sentences)

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.chance.choices(
                self.lexicon, k=self.chance.randint(min_words, max_words)
            )
        )

    def _main(self, tag: str, text: str) -> str:
        return self._tag(tag, text, f" {MAIN_TEXT_ATTRIBUTE}")

    @staticmethod
    def _tag(tag: str, inner_html: str, attrs: str = "") -> str:
        return f"<{tag}{attrs}>{inner_html}</{tag}>"

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.chance.randint(min_count, max_count))
        )

    def _some(self, *builders, odds: float = 0.3) -> str:
        return "".join(builder() for builder in builders if self._often(odds))

    def _often(self, odds: float) -> bool:
        return self.chance.random() < odds
