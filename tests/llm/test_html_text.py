"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest

from runlens.llm.html_text import extract_main_text, main_text

LONG = "A long sentence with many words that a reader came for, and some more of them."
PAGES = {
    "article with unclosed tags": (
        f"<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=/>Home</a><li>More"
        f"</ul></nav><div class='ad'>Buy now</div><article><h1>Head</h1><p><b>{LONG}<br>on<p>No.</p></article><footer>&copy; x</footer>",
        f"Head\n\n{LONG} on\n\nNo.",
    ),
    "references and white space": ("<main><p>a &amp;\n\t b&eacute; &#8364;</p><!-- x --><p> </p><p>c</p></main>", "a & bé €\n\nc"),
    "no article element": (
        f"<div id=top-menu><a>One</a><a>Two</a></div><div class=content><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
        "<div><a href=1>x</a> <a href=2>y</a></div><div><a href=3>z</a></div><div><a>u</a></div>",
        f"{LONG}\n\nShort.\n\n{LONG}",
    ),
    "form, notice, aside and comments inside": (
        f"<article><p>{LONG}</p><form>Mail <input></form><div class='cookie-notice'>We use {LONG}</div><aside>{LONG}</aside>"
        f"<p>one <span class=ad>buy</span> two</p><section id=comments><p>{LONG}</p></section></article>",
        f"{LONG}\n\none two",
    ),
    "names that only contain an aside's": (
        f"<div class='container no-sidebar'><article class=has-comments><p>{LONG}</p><div class=ad-free><p>b</p></div></article></div>",
        f"{LONG}\n\nb",
    ),
    "form around the page": (
        f"<body><form id=page><nav>Home</nav><div><p>{LONG}</p><p>one <span class=ad>buy</span> two</p></div><footer>x</footer></form>",
        f"{LONG}\n\none two",
    ),
    "aside's name around the article": (
        f"<div class=widget><article><p>{LONG}</p></article><div id=comments><article>{LONG} {LONG}</article></div></div>",
        LONG,
    ),
    "comments longer than the text": (f"<div><p>{LONG}</p></div><div id=comments><article>{LONG}</article><p>{LONG} {LONG}</p></div>", LONG),
    "head that is never closed": (f"<html><head><title>T</title><body><p>{LONG}</p>", LONG),
    "plain text": ("just text", "just text"),
    "no text": ("<html><body><img></body></html>", ""),
    "short parts in elements of their own": (
        f"<div><h1>Head</h1></div><div><p>{LONG}</p></div><div><p>The end.</p></div>",
        f"Head\n\n{LONG}\n\nThe end.",
    ),
    "heading in an element further off": (
        f"<div class=top-menu>Menu</div><div><div><h1>Head</h1></div></div><div><div><p>{LONG}</p></div></div>",
        f"Head\n\n{LONG}",
    ),
    "notice longer than the text": (f"<div class=cookie-notice><p>{LONG} {LONG}</p></div><div><p>{LONG}</p></div>", LONG),
    "advert longer than the text": (f"<div><p>{LONG}</p></div><div class=ad>{LONG} {LONG}</div>", LONG),
    "sidebar longer than the text": (f"<div id=sidebar><p>{LONG}</p><p>{LONG}</p></div><div><p>Short text.</p></div>", "Short text."),
    "form longer than the text": (f"<div><p>{LONG}</p></div><form>{LONG} {LONG}<button>Send</button></form>", LONG),
    "silent elements inside a paragraph": (
        "<article><p>one <script>x('<p>')</script>two <svg><title>t</title><path d=1></svg>three<noscript><p>no</p></noscript> "
        f"four <button>Buy</button>five</p><p>{LONG}</p></article>",
        f"one two three four five\n\n{LONG}",
    ),
    "reader comments under joined names": (
        f"<article><p>{LONG}</p><ol class=commentlist><li>{LONG}</li></ol><div id=relatedPosts>x</div></article>",
        LONG,
    ),
    "asides named after what they are for": (
        f"<div id=gdpr-consent>ok</div><article><p>{LONG}</p><ins class=adsbygoogle>buy</ins><div class=newsletter-signup>Join</div>"
        f"<div class=social-icons>x</div><p>End.</p><section class=related-articles>{LONG}</section><div id=reader-comments>{LONG}</div></article>",
        f"{LONG}\n\nEnd.",
    ),
    "comment that is never closed": (f"<article><p>{LONG}</p><!-- <p>hidden</p> <b>more", LONG),
    "quote that is never closed": (f"<article><p>{LONG}</p><p><a href='x>link</a> goes on</p>", f"{LONG}\n\nlink goes on"),
    "unknown declaration": (f"<![odd thing]><p>{LONG}</p><![CDATA[x]]>", LONG),
    "tag that is never finished": (f"<p>{LONG}</p><p>a < b <a href=x", f"{LONG}\n\na < b"),
    "cut off": (f"<article><p>{LONG}</p><p>end", f"{LONG}\n\nend"),
}


@pytest.mark.parametrize("holder", ["section", "div", "td"])
@pytest.mark.parametrize("sizes", [(300, 1500, 300), (300, 20000, 300), (1500, 25, 1500), (80, 5000, 80)])
def test_sections_stay_whatever_the_length_of_others(holder, sizes):
    counts = (5, 3, 5)
    sections = [[("word " * size)[:size].strip()] * n for size, n in zip(sizes, counts)]
    menu = f"<{holder}><a href=1>One</a> <a href=2>Two</a></{holder}>"
    page = "".join(f"<{holder}>" + "".join(f"<p>{text}</p>" for text in section) + f"</{holder}>" for section in sections)
    assert main_text(f"<body>{menu * 5}{page}</body>") == "\n\n".join(text for section in sections for text in section)


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


@pytest.mark.parametrize("piece", ["<a ", "<a href=\"", "<!-- x", "</", "<", "<b ='", "<a href='x'>", "<div class=adadadadad>", "<svg>", "&am"])
def test_broken_pages_take_seconds(piece):
    start = time.process_time()
    main_text("<p>text</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_tables(spark):
    schema = "page_id long, url string, html string, text int"
    rows = [(1, "u", "<p>é b</p>", 5), (2, None, None, 5), (3, "u", "", 5), (1, "u", "<p>é b</p>", 5), (4, "u", "<p>x " * 20000, 5)]
    got = sorted((r.page_id, r.url, r.text[:5], r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, schema)).collect() if r.page_id != 2)
    assert got == [(1, "u", "é b", 3), (1, "u", "é b", 3), (3, "u", "", 0), (4, "u", "x\n\nx\n", 59998)]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
