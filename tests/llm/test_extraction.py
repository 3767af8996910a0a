import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df
from tillworks.llm import extraction, jobs
from tillworks.llm.corpus import read_table
from tillworks.llm.extraction import extract_main_text

# The news article and reader comment are synthetic test data.
LINES = [
    "The mill reopened on Monday, after a long winter. Its wheel, rebuilt in oak, turned at once.",
    "Yes.",
    "Farmers came from three valleys, and some of them, it is said, waited all night. "
    "Flour was free.",
]
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in LINES)
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News, sport and weather.</a></ul>"
COMMENT_PARAGRAPH = "<p>I was there, and it was fine. Really, really fine, though the queue was long!</p>"
ARTICLE_BODY = f"<h1>Mill</h1>{PARAGRAPHS}"
COMMENT_ARTICLE = f"<article>{COMMENT_PARAGRAPH}</article>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Mill</h1>"
    f"<p>By Ada</p></header>{PARAGRAPHS}<aside>{COMMENT_PARAGRAPH}</aside></article>"
    f"<section id=comments>{COMMENT_PARAGRAPH * 30}</section></main><footer>{COMMENT_PARAGRAPH}</footer>",
    "named": f"<div class='page has-sidebar'><div class=cookie-bar>{COMMENT_PARAGRAPH}</div><div id=story>"
    f"<h1>Mill</h1>{PARAGRAPHS}<div class=ad>Buy, now.</div></div><form>{COMMENT_PARAGRAPH}</form></div>",
    "meaningless names": f"<div class=a1>{MENU}</div><div class=b2><h1>Mill</h1>"
    f"<div class=c3>{PARAGRAPHS}</div><div class=d4><p>Sign up, today.</p></div></div>"
    f"<div class=e5><p>Terms apply.</p></div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Mill</h1>{PARAGRAPHS}<tr><td>Est. 1901</table>",
    "line breaks": f"<div>{MENU}</div><div class=x>Mill<br>{'<br><br>'.join(LINES)}</div>",
    "wrappers": f"<form><div class=sidebar-layout><div class=post><div class=post-header>"
    f"<h1>Mill</h1>Monday</div><div class=lead>{LINES[0]}</div><p>{LINES[1]}"
    f"<div class=text>{LINES[2]}</div></div><div class=sidebar>{COMMENT_PARAGRAPH * 9}</div></div></form>",
    "unnamed comments": f"<div class=k1><h1>Mill</h1>{PARAGRAPHS}</div>"
    f"<div class=k2><h3>Five replies</h3>{f'<div class=k3>{COMMENT_PARAGRAPH}</div>' * 5}</div>",
    "sections": f"<article><h1>Mill</h1><section><p>{LINES[0]}</section>"
    f"<section><ul><li>{LINES[1]}</ul></section><blockquote>{LINES[2]}",
    "compound names": f"<article>{ARTICLE_BODY}<div class=commentlist>{COMMENT_PARAGRAPH}</div>"
    f"<div class=shareButtons>Share, now.</div><div id=cookiebanner>Cookies, always.</div>",
    "generated names": f"<article><h1>Mill</h1><div class=css-1ad3f>{PARAGRAPHS}</div></article>",
    "inline adverts": f"<article>{ARTICLE_BODY}<ins class=ad>Buy, now.</ins><span class=promo>Buy</span>",
    "custom elements": f"<site-nav>Home</site-nav>{ARTICLE_BODY}<cookie-notice>Cookies.</cookie-notice>",
    "labels": f"<article>{ARTICLE_BODY}<section aria-label=Comments>{COMMENT_PARAGRAPH}</section>"
    f"<div itemprop=comment>{COMMENT_PARAGRAPH}</div></article>",
    "roles": f"<div role=main>{ARTICLE_BODY}</div><div class=x9>{COMMENT_PARAGRAPH * 40}</div>",
    "nested comments": f"<article>{ARTICLE_BODY}<section><h2>Replies</h2>{COMMENT_ARTICLE * 2}</section></article>",
    "comments beside": f"<main><article>{ARTICLE_BODY}</article><section>{COMMENT_ARTICLE * 30}</section></main>",
    "comments on the same path": f"<article>{ARTICLE_BODY}</article>{COMMENT_ARTICLE * 3}",
    "only comments are articles": f"<div class=k1>{ARTICLE_BODY}</div><div class=k2>{COMMENT_ARTICLE * 2}</div>",
    "many unnamed comments": f"<div class=k1>{ARTICLE_BODY}</div>"
    f"<div class=k2>{f'<div class=k3>{COMMENT_PARAGRAPH}</div>' * 80}</div>",
    "box of links": f"<article>{ARTICLE_BODY}<div><h3>Read on</h3>{MENU}</div></article>",
    "subjects as classes": f"<article class='post tag-social'><h2>Mill</h2>{PARAGRAPHS}</article>",
    "page in a form": f"<form>{MENU}<div class=content><h2>Mill</h2>{PARAGRAPHS}</div></form>",
    "page named for its header": f"<div class=fixed-header><div class=content>{ARTICLE_BODY}</div></div>",
    "custom wrapper": f"<sidebar-layout><article><ad-slot/>{ARTICLE_BODY}</article></sidebar-layout>",
    "title before the article": f"<nav>{MENU}</nav><h1>Mill</h1><article>{PARAGRAPHS}</article>",
    "site name before the article": f"<h1>Site</h1><article>{ARTICLE_BODY}</article>",
    "title with an anchor": f"<article><h1 id=side-effects>Mill</h1>{PARAGRAPHS}</article>",
    "listed comments": f"<div class=k1>{ARTICLE_BODY}</div><div class=k2><ol>{f'<li>{COMMENT_PARAGRAPH}' * 60}",
    "numbered comments": f"<div class=k1>{ARTICLE_BODY}</div><div class=k2>"
    + "".join(
        f"<article id=c{number}>{COMMENT_PARAGRAPH}</article>" for number in range(9)
    ),
    "a wrapper for each paragraph": "<div class=k1><h1>Mill</h1>"
    + "".join(f"<div class=k2><p>{line}</p></div>" for line in LINES),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == ["Mill", *LINES]


@pytest.mark.parametrize("around", ["<article>", "<main>", "<div class=k1>", "<body>"])
@pytest.mark.parametrize("section", ["<section>", "<section class=k2>"])
def test_extracts_article_across_repeated_sections(around, section):
    markup = (
        around + ARTICLE_BODY + f"{section}<h2>Later</h2>{PARAGRAPHS}</section>" * 5
    )
    assert extract_main_text(markup).split("\n") == [
        "Mill",
        *LINES,
        *["Later", *LINES] * 5,
    ]


ARTICLE_WRAPPERS = [
    "<main>",
    "<div role=main>",
    "<div class=content>",
    "<div class=k1>",
]


@pytest.mark.parametrize("around", [*ARTICLE_WRAPPERS, "<body>"])
def test_extracts_article_across_sections_with_distinct_ids(around):
    markup = (
        f"{around}<h1>Mill</h1><section id=history>{PARAGRAPHS}</section>"
        f"<section id=usage><h2>Use</h2>{PARAGRAPHS}</section><section id=end><p>Done</section>"
    )
    assert extract_main_text(markup).split("\n") == [
        "Mill",
        *LINES,
        "Use",
        *LINES,
        "Done",
    ]


@pytest.mark.parametrize("around", [*ARTICLE_WRAPPERS, "<body>"])
@pytest.mark.parametrize("times", [1, 3])
def test_preserves_short_code_blocks(around, times):
    code_block = "<div class=python><div class=highlight><pre>grind()</pre></div></div>"
    markup = around + ARTICLE_BODY + (code_block + PARAGRAPHS) * times
    assert extract_main_text(markup).split("\n") == [
        "Mill",
        *LINES,
        *["grind()", *LINES] * times,
    ]


@pytest.mark.parametrize("around", ARTICLE_WRAPPERS)
@pytest.mark.parametrize(
    "boilerplate",
    [
        f"<section id=comments>{COMMENT_PARAGRAPH}</section>",
        f"<div class=k2>{MENU}</div>",
        f"<div class=k2><h3>Replies</h3>{f'<div class=k3>{COMMENT_PARAGRAPH}</div>' * 9}</div>",
        f"<section class=k2>{COMMENT_ARTICLE * 9}</section>",
    ],
    ids=["named", "links", "list", "articles"],
)
def test_preserves_callouts_and_removes_boilerplate(around, boilerplate):
    markup = (
        f"{around}{ARTICLE_BODY}<div class=warning><p>Mind the wheel</div>{boilerplate}"
    )
    assert extract_main_text(markup).split("\n") == ["Mill", *LINES, "Mind the wheel"]


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a &amp;lt; &#233;&#xE9;&eacute; &nosuch; 1 < 2",
            "a &lt; ééé &nosuch; 1 < 2",
        ),
        ("<P title='>'> un<B>bro</B>ken\n\t<a href=x>link</a> </P>", "unbroken link"),
        (
            "<title>t</title><script>'</p><script>'</script><style>a{}</style><p>x<!-- <p>y -->",
            "x",
        ),
        (
            "<p>x<svg><svg></svg>y</svg><button>b</button><span hidden>h</span>z<p hidden>h",
            "xz",
        ),
        ("</div></p><p>x</span></li>y<a href='", "xy"),
        ("<nav>Only, a menu.</nav><footer>And a footer.</footer>", ""),
        ("<div><button>x</div><div>y<script>z", "x\ny"),
        ("bare text", "bare text"),
    ],
)
def test_strips_markup_and_preserves_text(markup, text):
    assert extract_main_text(markup) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- --> <p> </p> <li> <td> <tr> <table> <div> </div> <article> <h1> <header> "
            "<main> <a href=' <svg> &# 9999999999 ; x".split()
        )
    )
)
def test_malformed_markup_yields_trimmed_nonempty_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows_and_very_long_pages(spark):
    nested_html = "<div>" * 20_000 + "<p>😀 word.</p>" * 50_000
    rows = [(1, None), (2, ""), (None, "<p>x"), (None, "<p>x"), (3, nested_html)]
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", rows)
    )
    extracted = extraction.extract(pages.withColumn("TEXT", pages["page_id"]))
    long_text = "\n".join(["😀 word."] * 50_000)
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "x", 1),
        (None, "x", 1),
        (3, long_text, len(long_text)),
    ]
    assert_same_rows(extracted.select("page_id", "text", "n_chars"), expected)
    assert extraction.extract(pages.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, samples):
    sf_dir = str(samples / "sf0.01")
    texts = dict(jobs.main_texts(spark, sf_dir).select("page_id", "text").collect())
    for page in read_table(spark, sf_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert texts[page.page_id] == "\n".join(filter(None, blocks))
