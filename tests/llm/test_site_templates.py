"""All pages and addresses here are made up for the tests."""

import html
import re

import pyarrow.parquet
import pytest

from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir
from tillhouse.llm import queries
from tillhouse.llm.site_templates import extract_text

PAGE_SCHEMA = "page_id long, url string, html string"

SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("bare  text", "bare text"),
    (
        "<p>a &amp; b&#33; &lt;p&gt; 1 < 2<p>c<br>d <b>e</b>f</p>g",
        "a & b! <p> 1 < 2\n\nc d ef\n\ng",
    ),
    (
        "<title>t</title><style>p{}</style><SCRIPT>'</p>'</script><!-- <p>no --><P title='a>b'>yes",
        "yes",
    ),
    (
        "<header>h</header><nav><p>n</nav><p>body</p><aside>s</aside><form>f</form><footer>f",
        "body",
    ),
    (
        "<p>out<main>near<article><header><h1>T</h1></header><p><b>x<br></article></main>",
        "T\n\nx",
    ),
    (
        "<article><p>x <span class=ad>buy <span>it</span> now</span>y</p><div id=comments><article>c",
        "x y",
    ),
    (
        "<div class='has-sidebar'><p>kept</p><p hidden>no</p><p style='display: none'>no",
        "kept",
    ),
    (
        "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>Read <a href=/b>this</a> today",
        "Read this today",
    ),
    ("<table><tr><td class=menu>m<td>one<tr><td>two</table></div></b>", "one\n\ntwo"),
    ("<p>cut off<a href='x", "cut off"),
    (f"&#{'0' * 5000}65;&#{'9' * 5000};&#x42;", "A\ufffdB"),
    ("<div>" * 20_000 + "deep", "deep"),
    (f"<p>{'long ' * 300_000}", " ".join(["long"] * 300_000)),
]


def make_non_semantic_html(body, menu="Home and away"):
    return f"<body><div><p>{menu}</p><p>More of it</p></div><div><p>{body}</p><p>Tell a friend</p></div>(c) Us</body>"


def extract_page_texts(spark, pages):
    rows = [(page_id, url, page) for page_id, (url, page) in enumerate(pages)]
    return [
        text
        for _, text in collect_sorted_rows(
            extract_text(documents(spark, rows, PAGE_SCHEMA)), "row.page_id", "text"
        )
    ]


def test_extracts_text_from_markup_when_host_has_one_page(spark):
    pages = [
        (f"https://site{i}.example/", page)
        for i, (page, _) in enumerate(SINGLE_PAGE_CASES)
    ]
    assert extract_page_texts(spark, pages) == [text for _, text in SINGLE_PAGE_CASES]


STORY = "<h1>Title</h1><p>The whole long story.</p>"
TOLD = "Title\n\nThe whole long story."


@pytest.mark.parametrize(
    "page",
    [
        f"<form id=page><nav>Home</nav><article>{STORY}</article></form>",
        f"<form><div class=content-sidebar-wrap><div>{STORY}</div><div class=sidebar>More</div></div></form>",
        f"<article class='post comments-open'>{STORY}</article><div class=comments>{'First! ' * 50}</div>",
        f"<div class=cookieBanner>Accept</div><div class=hasSidebar>{STORY}</div><ol id=commentList><li>First!",
        f"<div class=sideBar>More</div><div class=kAdPq>{STORY}<video>Cannot be played</video></div>",
        "<h1>Site</h1><main><h1>Title</h1><p>Today<article><p>The whole long story.</article></main>",
        f"<main><h1>Section</h1><article>{STORY}</article></main>",
        f"<div>{STORY}</div><div class=related><article><h1>Next</h1><p>A teaser</article></div>",
    ],
)
def test_extracts_main_content_across_layouts(spark, page):
    assert extract_page_texts(spark, [(None, page)]) == [TOLD]


def test_boilerplate_with_heading_is_not_main_content(spark):
    pages = [
        "<form><h1>Sign in</h1><p>Enter your name<button>Go</button></form>",
        "<div class=navbar><h1>Site</h1><ul class=menu><li>Home</ul></div>",
        f"<aside><div class=widget><article>{STORY}</article></div></aside>",
        f"<div hidden><article>{STORY}</article></div>",
    ]
    assert extract_page_texts(spark, [(None, page) for page in pages]) == [""] * len(
        pages
    )


def test_removes_per_host_template_without_semantic_markup(spark):
    urls = [
        "https://a.example/1",
        "http://A.example:8080/2",
        "//user@a.example?3",
        "https://a.example#4",
    ]
    pages = [
        (url, make_non_semantic_html(f"Story {i}"))
        for i, url in enumerate([*urls, "https://b.example/", None])
    ]
    full_text = (
        "Home and away\n\nMore of it\n\nStory {}\n\nTell a friend\n\n(c) Us".format
    )
    assert extract_page_texts(spark, pages) == [
        "Story 0",
        "Story 1",
        "Story 2",
        "Story 3",
        full_text(4),
        full_text(5),
    ]


def test_keeps_duplicates_and_shared_passages_but_removes_line_common_to_all_articles(
    spark,
):
    articles = ["<p>The same story"] * 20 + [
        f"<p>{generate_text(n, 5)}{'<p>A quote' * (n % 2)}" for n in range(12)
    ]
    pages = [
        ("https://a.example/", f"<article>{article}<p>Tell a friend</article>")
        for article in articles
    ]
    expected = [
        "\n\n".join(" ".join(block.split()) for block in article.split("<p>")[1:])
        for article in articles
    ]
    assert extract_page_texts(spark, pages) == expected


def test_null_and_duplicate_rows_each_produce_a_result(spark):
    rows = [(None, None, None), *[(1, "not a url", "<p>x")] * 4]
    extracted_df = extract_text(
        documents(spark, rows, PAGE_SCHEMA).withColumnRenamed("key", "text")
    )
    assert collect_sorted_rows(extracted_df, "row.page_id", "text") == [
        *[(1, "x")] * 4,
        (None, ""),
    ]
    assert extract_text(documents(spark, [], PAGE_SCHEMA)).collect() == []


def test_page_texts_query_returns_article_blocks_of_sample_pages(spark):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    sample_dir = get_sample_dir("sf0.01")
    pages = pyarrow.parquet.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page in pages
        for text in [extract_article_text(page["html"])]
    ]
    assert_same_rows(
        queries.page_texts(spark, sample_dir).drop("template_blocks").collect(),
        expected,
    )
