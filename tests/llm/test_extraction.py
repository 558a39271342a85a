"""Tests for main-text extraction on synthetic HTML pages."""

from collections import Counter

import pytest

from seasonloom import runtime
from seasonloom.llm.extraction import extract_main_text
from seasonloom.llm.markup import ParsedPage
from tests.helpers import make_df
from tests.llm.samples import (
    assert_other_columns_preserved,
    row_multiset,
    generate_text,
    with_colliding_columns,
)

STORY = generate_text(1, 40)
CHATTER = generate_text(2, 150)

HTML_CASES = {
    "references and inline tags": (
        "<p>a&amp;b &lt;i&gt; w<b>or</b>d&#33;&nbsp;\n&#x41;</p>",
        "a&b <i> word! A",
    ),
    "blocks and breaks": (
        "<article><h1>A</h1><p><b>b<br><p>c<ul><li>d<li>e</ul>f</article>g",
        "A b c d e f",
    ),
    "markup in scripts and attributes": (
        """<title>x</title><script>a="</p><p>x"</script><STYLE>p{}</STYLE><!-- <p>x --><p title="a>b">1 < 2</p>""",
        "1 < 2",
    ),
    "boilerplate inside the article": (
        f"""<header>x</header><article><header><h1 id="share-prices">A</h1></header><div class="ad-slot">x</div><p>b
        <span hidden>x</span></p><form>x</form><section id="comments">{CHATTER}</section>
        <footer>x</footer></article>""",
        "A b",
    ),
    "a table layout": (
        f"<table><tr><td><a href=1>{CHATTER}</a><td class=story><h1>A</h1>{STORY}<tr><td>small print</table>",
        f"A {STORY}",
    ),
    "a headline beside the body": (
        f"<div>unnamed strip</div><div><h1>A</h1><div class=content>{STORY}</div></div><aside>{CHATTER}</aside>",
        f"A {STORY}",
    ),
    "a page wrapped in a form": (
        f"<form><div>x</div><main>{STORY}</main></form>",
        STORY,
    ),
    "a post that takes comments": (
        f'<article class="post comments-open"><p>{STORY}<div class="comments">{CHATTER}</div></article>',
        STORY,
    ),
    "cut off in a tag": ('<article>a <a href="x', "a"),
    "deep nesting": ("<div>" * 20_000 + "a", "a"),
    "an endless reference": ("&#" + "9" * 5000 + ";", "\ufffd"),
    "nothing but a menu": ("<nav>x</nav>", ""),
}


@pytest.mark.parametrize("name", HTML_CASES)
def test_extracts_main_text_from_single_page(name):
    html, expected = HTML_CASES[name]
    page = ParsedPage(html)
    scores = page.scores()
    assert page.text(max(scores, key=scores.get)) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_host_consensus_overrides_page_score_for_short_article(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(runtime, "MIN_HOT_ROWS", 5)

    def make_page(page_id: int, article: str, sidebar: str) -> str:
        return f'<div class="left p{page_id}"><p>{article}</div><div class="right">{sidebar}</div>'

    long_article = generate_text(3, 30_000)
    cases = [
        *(
            (
                f"http://a.example/{page_id}",
                make_page(page_id, STORY, "see also"),
                STORY,
                True,
            )
            for page_id in range(6)
        ),
        ("http://A.example/short", make_page(77, "Short.", CHATTER), "Short.", True),
        (
            "http://a.example/other",
            f"<article>{long_article}</article>",
            long_article,
            False,
        ),
        ("http://b.example/", make_page(1, "Short.", CHATTER), CHATTER, False),
        *[(None, make_page(1, STORY, ""), STORY, False)] * 2,
        ("http://a.example/null", None, "", False),
        ("http://a.example/empty", "", "", False),
    ]
    result_df = extract_main_text(
        with_colliding_columns(
            make_df(spark, [case[:2] for case in cases], "url STRING, html STRING")
        )
    )
    assert row_multiset(result_df, "url", "html", "text", "by_consensus") == Counter(
        cases
    )
    assert_other_columns_preserved(result_df)
