"""Held-out extractor tests. Never base training layouts on these hand-written synthetic pages."""

import pyarrow as pa

from tests.llm.texts import generate_text
from walkshed.llm.html_extraction import default_extractor, main_texts

A, B, C, X, Y, Z = (
    generate_text(f"unseen {n}", 22 + 11 * (n % 3)).replace("\n", " ") for n in range(6)
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
PAGES = [
    f"""<div role="banner"><ul>{LINKS}</ul></div><div role="main"><h1>Title</h1><p>{A}</p><p>{B}</p>
    <p>{C}</p></div><div role="complementary"><p>{X}</p></div><div role="contentinfo">{Y}</div>""",
    f"""<div id="page"><div id="masthead"><ul>{LINKS}</ul></div><div id="primary">
    <article class="post type-post tag-news"><header class="entry-header"><h1>Title</h1></header>
    <div class="entry-content"><p>{A}</p><p>{B}</p><p>{C}</p><div class="sharing"><ul>{LINKS}</ul>
    </div></div></article><div id="comments" class="comments-area"><ol class="comment-list">
    <li><p>{X}</p></li><li><p>{Y}</p></li></ol></div></div><div class="widget-area">{Z}</div>""",
    f"""<nav class="toc"><ul>{LINKS}</ul></nav><div class="document"><section id="sharing-data">
    <h1>Title</h1><p>{A}</p><section id="response-headers"><p>{B}</p><p>{C}</p></section></section>
    </div><div class="footer">© Example. {X}</div>""",
    f"""<header><nav><ul>{LINKS}</ul></nav></header><dialog open><p>{X}</p><button>Accept</button>
    </dialog><main><div><div><h1>Title</h1></div><div><div><p>{A}</p></div><div><p>{B}</p></div>
    <div class="advert-container"><p>{Y}</p></div><div><p>{C}</p></div></div></div></main>""",
    f"""<center><table width="600"><tr><td><ul>{LINKS}</ul></td></tr><tr><td><h2>Title</h2>
    <font size="2"><p>{A}<p>{B}<p>{C}</font></td></tr><tr><td>Copyright 1999 Example</td></tr>""",
    f"""<main><article><h1>Title</h1><p>{A}</p><form class="newsletter"><p>{X}</p><input></form>
    <p>{B}</p><p>{C}</p></article><section class="recommended"><article><h3><a href="/1">Next</a>
    </h3><p>{Y}</p></article><article><h3><a href="/2">Other</a></h3><p>{Z}</p></article></main>""",
    f"""<div class="css-1x9"><ul>{LINKS}</ul></div><div class="css-7qa"><h1 class="k2">Title</h1>
    <p class="css-p0">{A}</p><p class="css-p0">{B}</p><p class="css-p0">{C}</p></div>
    <div class="css-9zz"><ul>{LINKS}</ul><span>All rights reserved</span></div>""",
    f"""<aside class="left"><p>{X}</p><p>{Y}</p><p>{Z}</p><p>{X} {Y}</p></aside>
    <div itemprop="articleBody"><h1>Title</h1>{A}<hr>{B}<p>{C}</p></div>""",
]


def test_extracts_main_text_with_high_recall_and_precision():
    expected = {"Title", A, B, C}
    (texts,) = main_texts(pa.array(PAGES), default_extractor())
    extracted = [set(text.split("\n\n")) for text in texts]

    matched_chars = sum(len("".join(blocks & expected)) for blocks in extracted)
    assert matched_chars > 0.9 * len(PAGES) * len("".join(expected))
    assert matched_chars > 0.9 * sum(len("".join(blocks)) for blocks in extracted)
