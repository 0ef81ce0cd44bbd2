"""A lenient HTML parser that keeps only layout structure: block elements and their text runs."""

from __future__ import annotations

import html
import re
from collections import Counter

# Tags grouped by their semantic role in a page.
TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "section": "section",
    "nav": "nav menu",
    "aside": "aside dialog",
    "header": "header",
    "footer": "footer address",
    "form": "form fieldset",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quote": "blockquote pre figure figcaption",
}
# Keywords in class, id or role attributes that commonly indicate an element's purpose.
NAME_GROUPS = {
    "named_content": "article body content entry main post story text prose",
    "named_menu": "menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar skip",
    "named_header": "header masthead topbar logo branding hdr",
    "named_footer": "footer copyright colophon legal contentinfo foot ftr",
    "named_sidebar": "sidebar side aside widget widgets rail complementary",
    "named_advert": """ad ads advert adverts advertisement advertising adsbygoogle
        sponsor sponsored promo""",
    "named_notice": """cookie cookies consent gdpr notice alert banner popup modal
        newsletter subscribe signup""",
    "named_comment": "comment comments reply replies discussion respond responses feedback",
    "named_links": "related share sharing social tags recommended popular trending teaser more",
}
# Ids are often heading slugs. An id counts as a phrase if it mixes these keywords with other words.
_TRAIT_NAMES = [
    "text",
    "inline",
    "named_by_id",
    "id_is_phrase",
    *TAG_GROUPS,
    *NAME_GROUPS,
]
TRAIT_FLAGS = {name: 1 << bit for bit, name in enumerate(_TRAIT_NAMES)}
# Inline elements with these traits get their own node so they can be removed from their line.
_BOILERPLATE_MASK = (
    TRAIT_FLAGS["named_advert"]
    | TRAIT_FLAGS["named_notice"]
    | TRAIT_FLAGS["named_comment"]
)

_TAG_TRAITS = {
    tag: TRAIT_FLAGS[group]
    for group, tags in TAG_GROUPS.items()
    for tag in tags.split()
}
_NAME_TRAITS = {
    word: TRAIT_FLAGS[group]
    for group, words in NAME_GROUPS.items()
    for word in words.split()
}
# Element categories from the HTML standard, limited to what this parser needs.
_BLOCK_TAGS = {*_TAG_TRAITS, *"div center details summary hgroup legend search".split()}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "script style title textarea iframe noscript noembed noframes".split()
)
_SKIPPED_TAGS = set(
    "template svg select button datalist object audio video canvas".split()
)
_FORM_CONTROL_TAGS = {"input", "select", "textarea", "button"}
_FORMATTING_TAGS = set("b big code em font i nobr s small strike strong tt u".split())
_IMPLIED_TAGS = {"html", "head", "body"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Forest:
    """DOM nodes for a batch of pages in document order: page roots, block elements and text runs.

    The subtree of node ``i`` is the index range ``[i, ends[i])``. An inline element gets a node only
    if its attributes suggest boilerplate. The text runs around and inside it then share an id in
    ``lines`` and keep any leading or trailing space. Content a browser would not render is omitted.
    """

    def __init__(self, pages: list[str | None]) -> None:
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.ends: list[int] = []
        self.traits: list[int] = []
        self.openings: list[str] = []
        self.texts: list[str] = []
        self.lines: list[int] = []
        self.link_lengths: list[int] = []
        self.controls: list[int] = []
        self.meanings: dict[str, tuple[int, bool]] = {}
        for page in pages:
            _PageParser(self).parse((page or "").removeprefix("\N{BYTE ORDER MARK}"))

    def add(
        self,
        parent: int,
        traits: int,
        start_tag: str = "",
        text: str = "",
        link_length: int = 0,
    ) -> int:
        """Append a leaf node and return its index. Root nodes have parent -1."""
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.ends.append(len(self.parents))
        self.traits.append(traits)
        self.openings.append(start_tag)
        self.texts.append(text)
        self.lines.append(len(self.lines))
        self.link_lengths.append(min(link_length, len(text)))
        self.controls.append(0)
        return len(self.parents) - 1

    def meaning(self, attributes: str) -> tuple[int, bool]:
        """Parse an element's attributes into ``(trait flags, hidden)``, caching the result."""
        if attributes not in self.meanings:
            values = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            names = " ".join(
                values.get(name, "") for name in ("class", "role", "itemprop")
            )
            class_traits = _traits_from_names(names)
            id_traits = _traits_from_names(values.get("id", ""))
            traits = sum(class_traits | id_traits)
            if sum(id_traits) and not sum(class_traits):
                traits |= TRAIT_FLAGS["named_by_id"] | TRAIT_FLAGS["id_is_phrase"] * (
                    0 in id_traits
                )
            hidden = "hidden" in values or bool(
                _HIDDEN_STYLE.search(values.get("style", ""))
            )
            self.meanings[attributes] = traits, hidden
        return self.meanings[attributes]


def _traits_from_names(names: str) -> set[int]:
    """Return the trait flags for the words in ``names``, with 0 for unrecognized words."""
    return {_NAME_TRAITS.get(word.lower(), 0) for word in _NAME_WORD.findall(names)}


class _OpenElement:
    """An element on the parser stack, with the state inherited by its text.

    ``block`` is the stack index of the nearest block element, which may be this element.
    """

    __slots__ = ("tag", "node", "block", "inline_traits", "linked", "hidden")

    def __init__(
        self, tag, node, block, inline_traits=0, linked=False, hidden=False
    ) -> None:
        self.tag, self.node, self.block = tag, node, block
        self.inline_traits = inline_traits
        self.linked = linked
        self.hidden = hidden


class _PageParser:
    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.stack = [_OpenElement("", forest.add(-1, 0), 0)]
        self.open_tags: Counter[str] = Counter()
        self.run: list[str] = []
        self.run_links, self.run_traits = 0, -1
        self.last_of_line: int | None = None

    def parse(self, page: str) -> None:
        pos = 0
        while markup := _MARKUP.search(page, pos):
            self._text(page[pos : markup.start()])
            pos = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in _IMPLIED_TAGS:
                continue
            if closing_slash:
                self._end(tag)
                continue
            self.forest.controls[self.stack[-1].node] += tag in _FORM_CONTROL_TAGS
            if tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not (attributes.endswith("/") and self.open_tags["svg"]):
                # Raw text tags only self-close in SVG; elsewhere a slash may end an unquoted value.
                end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    page, pos
                )
                pos = end_match.start() if end_match else len(page)
        self._text(page[pos:])
        self._close_from(0)

    def _text(self, raw_text: str) -> None:
        parent = self.stack[-1]
        if raw_text and not parent.hidden:
            self.run.append(
                text := _unescape(raw_text) if "&" in raw_text else raw_text
            )
            if not text.isspace():
                self.run_traits &= parent.inline_traits
                self.run_links += parent.linked * len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self._text(" ")
            elif tag == "hr":
                self._end_run()
            return
        if attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a":
            return
        traits, hidden = self.forest.meaning(attributes)
        if tag in _FORMATTING_TAGS and not hidden and not traits & _BOILERPLATE_MASK:
            return
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self.stack[self.stack[-1].block]
            ).tag == "p" or block.tag in tags_to_close:
                self._close_from(block.block)
        parent = self.stack[-1]
        hidden = hidden or parent.hidden or tag in _SKIPPED_TAGS
        if tag not in _BLOCK_TAGS:
            linked = parent.linked or (tag == "a" and "href" in attributes.lower())
            node = parent.node
            if traits & _BOILERPLATE_MASK and not hidden:
                self._end_run(ends_line=False)
                node = self.forest.add(
                    node, traits | TRAIT_FLAGS["inline"], tag + attributes
                )
            element = _OpenElement(
                tag, node, parent.block, parent.inline_traits | traits, linked, hidden
            )
        elif hidden:
            element = _OpenElement(tag, parent.node, len(self.stack), hidden=True)
        else:
            self._end_run()
            node = self.forest.add(
                parent.node, traits | _TAG_TRAITS.get(tag, 0), tag + attributes
            )
            element = _OpenElement(tag, node, len(self.stack), linked=parent.linked)
        self.stack.append(element)
        self.open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        block = self.stack[self.stack[-1].block]
        if tag in _HEADING_TAGS and block.tag in _HEADING_TAGS:
            tag = block.tag
        if self.open_tags[tag]:
            stack_index = len(self.stack) - 1
            while self.stack[stack_index].tag != tag:
                stack_index -= 1
            self._close_from(stack_index)
        elif tag == "p":
            self._end_run()

    def _close_from(self, stack_index: int) -> None:
        """Close the element at ``stack_index`` and all of its open descendants."""
        while len(self.stack) > stack_index:
            element = self.stack[-1]
            is_block = element.block == len(self.stack) - 1
            if not element.hidden and (is_block or element.node != self.stack[-2].node):
                self._end_run(ends_line=is_block)
                self.forest.ends[element.node] = len(self.forest.ends)
            self.open_tags[self.stack.pop().tag] -= 1

    def _end_run(self, ends_line: bool = True) -> None:
        forest = self.forest
        raw_text = "".join(self.run)
        prev_node = self.last_of_line
        if prev_node is not None and raw_text[:1].isspace():
            forest.texts[prev_node] = forest.texts[prev_node].rstrip() + " "
        if text := " ".join(raw_text.split()):
            text = " " * (prev_node is not None and raw_text[0].isspace()) + text
            text += " " * (not ends_line and raw_text[-1].isspace())
            traits = TRAIT_FLAGS["text"] | self.run_traits
            self.last_of_line = forest.add(
                self.stack[-1].node, traits, "", text, self.run_links
            )
            if prev_node is not None:
                forest.lines[-1] = forest.lines[prev_node]
        if ends_line:
            self.last_of_line = None
        self.run, self.run_links, self.run_traits = [], 0, -1


def _unescape(text: str) -> str:
    """Decode HTML character references.

    Overlong decimal references are truncated to stay within Python's integer parsing limit. They
    are invalid code points either way.
    """
    return html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
