"""HTML extraction tests. All pages are synthetic, and some have deliberately malformed markup."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from tests.llm.corpus import to_multiset, prose, table, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.html_pages import Page
from tillhouse.llm.html_templates import (
    infer_templates,
    extract_main_text,
    extract_page_text,
)

PAGES_SCHEMA = "page_id long, url string, html string"
TAGS = "a article b br div form h1 li main nav p script td tr".split()


def run_extraction(spark, pages: list[tuple]) -> Counter:
    pages_df = with_conflicting_columns(table(spark, pages, PAGES_SCHEMA))
    return to_multiset(
        extract_main_text(pages_df, infer_templates(pages_df)).select("page_id", "text")
    )


def make_paragraphs(page_id: int) -> list[str]:
    return [
        " ".join(prose(10 * page_id + n, 12).split()) for n in range(1 + page_id % 3)
    ]


def make_unlabelled_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page whose article can only be separated from boilerplate by comparison with other pages."""
    return (
        f'<body><div class="a"><a href="/">Home</a> <a href="/{page_id}">Next {page_id}</a></div>'
        f'<div class="b">{prose(0, 200)}</div>'
        f'<div class="c"><h4>Print this page</h4><p>{"<p>".join(paragraphs)}<div>Thank you for reading</div></div>'
        f'<div class="d">Visitor number {page_id} of our little site</div></body>'
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b> &amp;\n\t&lt;p&gt;&#233;<br>c<p>d</p>", "ab & <p>é c d"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c</p> --><p title='>'>a < b",
            "a < b",
        ),
        (
            "<ARTICLE><H1>T</H1><ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d</table></ARTICLE>x",
            "T a b c d",
        ),
        (
            "<header>h</header><nav>n</nav><div id=cookieNotice>c</div><main><article><p>a</p><div class='ad x'>b</div>"
            "<form>f</form><aside>s</aside><p hidden>i</p><p>z</p><article>reply</article></article>"
            "<section class=comments><article>a much longer comment</article></section></main><footer>f</footer>",
            "a z",
        ),
        (
            "<form><div class=sidebar-row><article><h1>T</h1>a</article><div class=sidebar>s</div></div></form>",
            "T a",
        ),
        (
            "<div>x</div><div><h1>T</h1><div><p>first</p></div><div><p>second</p></div></div>",
            "T first second",
        ),
        (
            "<div class='page has-sidebar'><p>a</p><div class=sidebar>a longer text</div></div>",
            "a",
        ),
        (
            "<article><h1>T</h1>a</article><article>a reply that is longer</article>",
            "T a",
        ),
        ("<div>outside</div><article></article>", ""),
        ("just text</b></div> more<script>never closed", "just text more"),
        ("a&#" + "9" * 5000 + ";b&#xD800;", "a\ufffdb\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>a" + "<a b='" * 20_000, "a"),
    ],
    ids=range(13),
)
def test_extracts_text_without_template(page, text):
    assert extract_page_text(Page(page), []) == text


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")), *"<&'\"=>"]
        ),
        max_size=30,
    )
)
def test_preserves_word_order_for_arbitrary_markup(fragments):
    text = extract_page_text(
        Page(
            "".join(
                f"{fragment} {number} " for number, fragment in enumerate(fragments)
            )
        ),
        [],
    )
    numbers = list(map(int, re.findall(r"\d+", text)))
    assert numbers == sorted(set(numbers)) and text == " ".join(text.split())


def test_template_identifies_article_without_semantic_markup(spark, no_broadcast):
    articles = {page_id: make_paragraphs(page_id) for page_id in range(12)} | {
        12: ["Short."]
    }
    pages = [
        (n, f"http://Site.example/{n}", make_unlabelled_page(n, texts))
        for n, texts in articles.items()
    ]
    assert run_extraction(spark, pages) == {
        (n, " ".join(texts)): 1 for n, texts in articles.items()
    }
    assert extract_page_text(Page(pages[0][2]), []) != articles[0][0]


def test_distinguishes_similar_divs_by_template_role(spark):
    articles = {page_id: " ".join(make_paragraphs(page_id)) for page_id in range(6)} | {
        6: "Short."
    }
    footer = f"<div>{prose(0, 200)}</div>"
    pages = [
        (
            n,
            f"http://site.example/{n}",
            f"<div>Buy product {n}</div><div>{text}</div><div>Page {n} of 7</div>{footer}",
        )
        for n, text in articles.items()
    ]
    assert run_extraction(spark, pages) == dict.fromkeys(articles.items(), 1)


def test_duplicates_and_shared_paragraphs_are_not_treated_as_boilerplate(spark):
    articles = {
        "copies": [["Title", "Same text."]] * 5,
        "mostly-copies": [["Title", "Same text."]] * 8
        + [[f"Title {n}", *make_paragraphs(n)] for n in range(4)],
        "shared-line": [
            [f"Title {n}", "A common line.", *make_paragraphs(n)] for n in range(5)
        ],
    }
    indexed_articles = list(
        enumerate(
            (host, texts)
            for host, host_articles in articles.items()
            for texts in host_articles
        )
    )
    pages = [
        (
            n,
            f"http://{host}.example/{n}",
            f"<nav>{n}</nav><article><h1>{title}</h1><p>{'<p>'.join(body)}</article>",
        )
        for n, (host, (title, *body)) in indexed_articles
    ]
    assert run_extraction(spark, pages) == {
        (n, " ".join(texts)): 1 for n, (_, texts) in indexed_articles
    }


def test_ignores_out_of_order_or_non_nested_equivalence_classes():
    page = Page("<article><h2>one</h2><h3>two</h3><h4>three</h4><p>text</p></article>")
    one, two, three = (
        {"token": page.tokens[block.place], "weight": 0} for block in page.blocks[:3]
    )
    assert extract_page_text(page, [[one, three], [two]]) == "text"
    assert extract_page_text(page, [[three, one], [two]]) == "one three text"
    assert extract_page_text(page, [[two], [one, three]]) == "one three text"


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = " ".join(prose(1, 100_000).split())
    pages = [
        (1, None, "<p>a"),
        (2, "http://a/", None),
        (3, "no url", ""),
        (4, "http://a/", f"<p>{long_text}"),
    ]
    pages += [(None, "http://b/", "<p>b")] * 4
    assert run_extraction(spark, pages) == {
        (1, "a"): 1,
        (2, ""): 1,
        (3, ""): 1,
        (4, long_text): 1,
        (None, "b"): 4,
    }
    assert run_extraction(spark, []) == {}


def test_query_extracts_sample_articles_with_and_without_semantic_tags(
    spark, medium_data, tmp_path
):
    expected = {}
    for page in queries.read_table(spark, medium_data, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page.page_id, page.url, text, len(text)] = 1
    assert to_multiset(queries.page_texts(spark, medium_data)) == expected

    div_html = regexp_replace(
        "html", r"<(/?)(nav|article|footer|div)\b[^>]*>", "<$1div>"
    )
    queries.read_table(spark, medium_data, "pages").withColumn(
        "html", div_html
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert to_multiset(queries.page_texts(spark, str(tmp_path))) == expected
