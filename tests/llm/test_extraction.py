"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import pytest

from starmart.llm.extraction import extract_main_text, extract_page_text
from tests.comparison import assert_same_rows
from tests.llm.corpora import TextGenerator, with_conflicting_columns

TEXT_GENERATOR = TextGenerator(1)
PARAGRAPHS = [" ".join(TEXT_GENERATOR.prose(size).split()) for size in (60, 3, 90, 45)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
MENU = "<ul>" + "<li><a href='/'>Section name</a></li>" * 9 + "</ul>"
COOKIE_NOTICE = "We use cookies, as everyone does. Accept them, please."
COMMENT = TEXT_GENERATOR.prose(400)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1>
        <p>By someone</p></header>{BODY}<aside>{COOKIE_NOTICE}</aside><div class="ad-slot2">{COOKIE_NOTICE}</div><form><p>{COOKIE_NOTICE}</form>
        </article><section><article><p>{COMMENT}</p></article></section></main><footer>{COOKIE_NOTICE}</footer>""",
    "named boxes": f"""<div class="page has-sidebar"><div id=topMenu>{MENU}</div><div class="post"><h1>Title</h1>
        <div class="entry">{BODY}</div></div><div id="comments"><p>{COMMENT}</p></div>
        <div class="sidebar"><p>{COMMENT}</p></div></div><div style="display: none"><p>{COMMENT}</p></div>""",
    "meaningless names": f"""<div class=q>{MENU}</div><div class=r><p>{COOKIE_NOTICE}</p></div><div class=s><h1>Title</h1>{BODY}
        <div class=t>{MENU}</div></div><div class=u><h3>More</h3>{f"<div><p>{COOKIE_NOTICE}</p></div>" * 4}</div><p>{COOKIE_NOTICE}""",
    "paragraphs as boxes": f"""<div>{COOKIE_NOTICE}</div><section><h1>Title</h1>{BODY.replace("p>", "div>")}</section>""",
    "table": f"""<table><tr><td><a href=a>Home</a> <a href=b>News</a>
        <td>Title<br>{"<br><br>".join(PARAGRAPHS)}</table>""",
    "form around all": f"""<form><div class="nav">{MENU}</div><div><h1>Title</h1>{BODY}</div>
        <button>Go</button></form>""",
    "run-together names": f"""<div id=mainmenu>{COOKIE_NOTICE}</div><div class="content side-left"><h2>Title</h2>{BODY}
        <div id=commentlist><p>{COOKIE_NOTICE}</div></div><div class=sitefooter><p>{COOKIE_NOTICE}</div>""",
    "unclosed": f"""<title>Site</title><nav>{MENU}</nav><div><H1>Title{BODY.replace("</p>", "<b>")}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == " ".join(["Title", *PARAGRAPHS])


def test_smoothing_keeps_short_article_blocks():
    blocks = """<h2>Part</h2><ul><li>one<li>two<ol><li>three</ol></ul><blockquote><p>Said</blockquote>
        <pre><span class="comment"># code</span></pre><table><tr><th>A<td>1</table><div><p>End</p></div>"""
    expected = " ".join([*PARAGRAPHS, "Part one two three Said # code A 1 End"])
    assert (
        extract_page_text(
            f"<div class=a>{BODY}{blocks}</div><div class=b><h2>Other</h2><ul><li>x</ul></div>"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a&amp;b &lt;p&gt;\n&#233;&#x1F600;&nbsp;&bogus; </p>",
            "a&b <p> é\U0001f600 &bogus;",
        ),
        (
            "<p>un<b>bro</b>ken <a href='a>b'>link</a>, 1 < 2<!-- <p>no</p> -->.<br>Next",
            "unbroken link, 1 < 2. Next",
        ),
        (
            "<script>var p = '</p><p>no';</script><style>p {}</style><p>Yes<svg><text>no</text></svg>",
            "Yes",
        ),
        (
            f"<div class=ad>{COOKIE_NOTICE}</div><article><h1>Hi</h1><p>Ho</article><div>{COOKIE_NOTICE}</div>",
            "Hi Ho",
        ),
        (
            "<div class=a>Tied, twice.</div><div class=b>Tied, again.</div>",
            "Tied, twice. Tied, again.",
        ),
        (
            f"<nav>{MENU}</nav><footer>{COOKIE_NOTICE}</footer><!-- never closed <p>no",
            "",
        ),
        ("plain &#" + "9" * 5000 + ";", "plain �"),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a b='" * 50_000, "deep"),
    ],
    ids=[
        "references",
        "inline",
        "scripts",
        "short article",
        "tie",
        "only furniture",
        "no markup",
        "hostile",
    ],
)
def test_html_parsing_matches_browser_behavior(source, text):
    assert extract_page_text(source) == text


@pytest.mark.parametrize("count", [0, 5])
def test_returns_one_row_per_input_row(spark, count):
    long_html = ("<p>" + "Many words. " * 20) * 20_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<p>\U0001f600")] * 2,
        (3, "v", long_html),
    ][:count]
    expected_texts = [
        "",
        "",
        "\U0001f600",
        "\U0001f600",
        " ".join(["Many words."] * 400_000),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 AS text")
    result = extract_main_text(with_conflicting_columns(pages)).collect()
    assert_same_rows(
        result, [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)]
    )
