"""Tests for main text extraction. All pages and sites defined here, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_records
from tillsight.llm import plans
from tillsight.llm.kernels.page_tree import Page
from tillsight.llm.site_templates import extract_main_text

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_article_text(markup: str) -> str:
    page = Page(markup)
    return page.text(page.article())


def test_extracts_exact_article_text_on_provided_dataset(result_of, delivered_rows):
    def expected_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = delivered_rows("pages", "page_id", "url", "html")
    expected = [
        (page_id, url, expected_text(markup), len(expected_text(markup)))
        for page_id, url, markup in pages
    ]
    assert_same_rows(
        result_of(plans.page_texts).drop_columns("template_blocks"), expected
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("plain  text", "plain text"),
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&#x1F9C8;&nbsp;z",
            "a &amp; <b> é\U0001f9c8 z",
        ),
        (
            "<P>un<b>brok</b>en<p>next<br>line</b></i></div>end",
            "unbroken\nnext\nline\nend",
        ),
        (
            "<title>t</title><script>if (a<b) '</p>x'</script><style>p{}</style><!-- <p>no -->yes",
            "yes",
        ),
        (
            "<p title='a > b'>1 < 2<img alt=\"x>y\"> holds</p><script>never closed",
            "1 < 2 holds",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>story</p><aside>s</aside><form>f</form><footer>c",
            "story",
        ),
        (
            "<div class='cookie-notice'>c</div><div id=adSlot>a</div><div class='read shadow'>story</div>",
            "story",
        ),
        (
            "<body class=sidebar><div class=has-sidebar><p>story <span hidden>x</span>goes on</div>",
            "story goes on",
        ),
        (
            "<div><a href=/>Home</a> <a href=/b>Blog</a></div><p>see <a href=/c>this</a> story",
            "see this story",
        ),
        (
            "teaser<main>by me<article><header><h1>Title</h1>date</header><p><a href=/>link</a>",
            "Title\nlink",
        ),
        (
            "<article><p>story</p><section class=comments><article>first!</article></section></article>",
            "story",
        ),
        (
            "<div class='content-sidebar-wrap'><main><p>story</main><div class=sidebar>s</div></div>",
            "story",
        ),
        ("<header>never closed<article><p>story", "story"),
        ("<form><nav>n</nav><article>story</article></form>", "story"),
    ],
)
def test_extracts_article_text_using_markup_only(markup, expected):
    assert extract_article_text(markup) == expected


def test_parses_long_deeply_nested_and_malformed_pages():
    assert extract_article_text("<p>word</p>" * 30_000) == "\n".join(["word"] * 30_000)
    assert (
        extract_article_text("<div><b>" * 30_000 + "deep" + "</i>" * 30_000) == "deep"
    )
    assert extract_article_text("start" + "<a b='" * 30_000) == "start"
    assert extract_article_text("&#" + "9" * 5000 + ";x") == "�x"


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> </ul> <b> </b> <a> </a> <td> <h1> </h2> <br> x".split()
        )
    )
)
def test_preserves_text_for_any_sequence_of_plain_tags(fragments):
    assert extract_article_text("".join(fragments)).count("x") == fragments.count("x")


def test_removes_per_host_boilerplate_without_markup_hints(strained_spark):
    def build_plain_page(k: int) -> str:
        quote = "<p>a saying</p>" if k < 6 else ""
        return f"<div class=x{k}><p>Welcome to <b>our</b> site</p></div><div><p>story {k}</p>{quote}</div><p>Est. 1999"

    def build_article_page(k: int) -> str:
        return f"<article><p>story {k}</p>{'<p>a saying</p>' * (k < 14)}<p>Liked it? Tell a friend.</p></article>"

    def build_rotating_ad_page(k: int) -> str:
        return f"<section>offer {k % 8}</section><div><p>story {k}</p><p>saying {k % 8}</p></div>"

    cases = [
        (
            f"http://A.test/{k}",
            build_plain_page(k),
            f"story {k}" + "\na saying" * (k < 6),
        )
        for k in range(20)
    ]
    cases += [("https://a.test/7?again", build_plain_page(7), "story 7")] * 50
    cases += [
        (
            f"http://b.test/{k}",
            build_article_page(k),
            f"story {k}" + "\na saying" * (k < 14),
        )
        for k in range(20)
    ]
    cases += [
        (f"http://c.test/{k}", build_rotating_ad_page(k), f"story {k}\nsaying {k % 8}")
        for k in range(48)
    ]
    for k in range(9, 16):
        cases += [
            (url, build_plain_page(k), f"Welcome to our site\nstory {k}\nEst. 1999")
            for url in (None, f"ftp://{k}.test")
        ]
    cases += [
        ("http://a.test/", None, ""),
        ("http://a.test/", "", ""),
        (None, None, ""),
    ]
    pages = frame(
        strained_spark,
        [(k, url, markup) for k, (url, markup, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    actual = sorted(
        to_records(extract_main_text(with_conflicting_columns(pages, "text", "host"))),
        key=lambda row: row["page_id"],
    )
    assert [row["text"] for row in actual] == [text for _, _, text in cases]
    assert actual[0]["template_blocks"] == 2 and preserves_conflicting_columns(actual)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(frame(spark, [], PAGE_SCHEMA)).isEmpty()
