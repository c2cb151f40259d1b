"""Main text of small made-up web pages in several layouts."""

from __future__ import annotations

import pytest

from ledgerflow.llm.page_text import read_page, with_main_text

TEXT = "A long paragraph about boards and hinges, which goes on for a while."


def own_text(html: str | None) -> str:
    blocks, containers, best = read_page(html)
    return " ".join(" ".join(blocks[first : first + size]) for path, first, size in containers if path == best)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("no markup  at\nall", "no markup at all"),
        ("<p>Fish &amp; chips &lt;now&gt; &#x41;&eacute; AT&T &am", "Fish & chips <now> Aé AT&T &am"),
        (f"<body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Title</h1><p><b>{TEXT}<br><p>o<i>n</i>e</article><footer>(c)", f"Title {TEXT} one"),
        (f"<header><h1>Shop</h1></header><div id=cookie-notice>We use cookies</div><div class='content has-sidebar'><p>{TEXT}</div><div class=sidebar>News</div>", TEXT),
        (f"<main><article class=post><header class=entry-header><h1>Title</h1></header>{TEXT}</article><div class=post-comments><article>{TEXT * 3}</article></div></main>", f"Title {TEXT}"),
        (f"<script>var t='</p><p>no'</script><style>p {{}}</style><!-- <p>no --><div><p>{TEXT}</p></div><div class=legal>Imprint</div><form>Name <input> <select><option>1</select></form>", TEXT),
        (f"<form id=page><div class=story>{TEXT}<button>Send</button></div></form>", TEXT),
        (f"<p class=ad>Buy!<p>{TEXT}</p><ul class=share><li>Post<li>Mail</ul>", TEXT),
        ("<div>" * 3000 + TEXT, TEXT),
        ("</div></p></b><p></p><table><tr><td>one<td>two<tr><td>three</table>", "one two three"),
    ],
)
def test_text_of_one_page(html, text):
    assert own_text(html) == text


def test_pages_of_a_host_agree_on_a_path(spark):
    layout = "<div class='story s{n}'><p>{text}</p></div><div class=offers><p>{offers}</p></div>"
    rows = [(n, f"https://Shop.example.com/{n}", layout.format(n=n, text=f"{TEXT} {n}", offers="Buy"), "x") for n in range(4)]
    rows.append((4, "http://shop.example.com/4", layout.format(n=4, text="Short.", offers=TEXT * 9), "x"))
    rows.append((5, "http://other.example.com/4", layout.format(n=4, text="Short.", offers=TEXT), "x"))
    rows += [(6, None, f"<p>{TEXT}", None), (7, "http://shop.example.com/", None, None), (8, "http://shop.example.com/8", "<h1>Bare</h1>", "x")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    # Taken alone, page 4 would be read like page 5, whose host has no other pages.
    found = sorted((r.page_id, r.text) for r in with_main_text(pages).collect())
    assert found == [
        *((n, f"{TEXT} {n}") for n in range(4)), (4, "Short."), (5, TEXT),
        (6, TEXT), (6, TEXT), (7, ""), (7, ""), (8, "Bare"), (8, "Bare"),
    ]
    assert with_main_text(pages.limit(0)).collect() == []
