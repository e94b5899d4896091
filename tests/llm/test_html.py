"""Tests for template inference and main-text extraction, using synthetic HTML pages."""

import pickle
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.html_extraction import infer_templates, extract_main_text
from tablewright.llm.html_pages import Page
from tablewright.llm.html_templates import Template, extract_article_text, tokenize_page
from tablewright.llm.queries import extract_page_texts
from tests.helpers import to_sorted_rows, table
from tests.llm.corpus import index_by_id, make_random_text, read_sample_table

PAGES = "page_id long, url string, html string"


def extracted(spark, *pages: tuple[str, str]) -> list[str]:
    rows = [(i, f"https://{host}/{i}", html) for i, (host, html) in enumerate(pages)]
    pages_df = table(spark, PAGES, *rows)
    results = index_by_id(
        extract_main_text(pages_df, infer_templates(pages_df)), "page_id"
    )
    return [results[i]["text"] for i in range(len(pages))]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("", ""),
        ("bare 1 < 2 &amp;lt; text", "bare 1 < 2 &lt; text"),
        (
            "<p>un<B>brok</b>en<br>next\n\t line<P>&#233;&euro;&nbsp;x",
            "unbroken next line é€ x",
        ),
        (
            '<script>a="</p>"</script ><!-- <p>no --><p title="a>b">yes<style>cut off',
            "yes",
        ),
        (
            "<ul><li>a<li><p>b<li>c</ul></span><table><tr><td>d<td>e<tr><td>f</table>",
            "a b c d e f",
        ),
        (
            "<header><h1>Site</h1></header><nav>Menu</nav><div id=cookieNotice>Agree</div>"
            "<article><header><h1>Title</h1></header><p>One <a href=/>link</a>.</p>"
            "<div class='box ad-slot'>Buy</div><p hidden>No</p><p>Two.</p><form>Write</form>"
            "<section class=comments><p>First!</p></section></article><aside>More</aside>",
            "Title One link. Two.",
        ),
        (
            "<form><div class=with-sidebar><h1>Title</h1><p>Text</p></div></form>",
            "Title Text",
        ),
        (
            "<h2 id=related-work>a</h2>b</p>c<pre><span class=comment># d</span></pre>",
            "a b c # d",
        ),
        (
            "<table><tr><td>Side<td><h1>Title</h1><p>Text</p>"
            "<div><div><p>First!</p></div><div><p>Second</p></div><form></form></div></table>",
            "Title Text",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_extracts_article_text_without_template(html, expected):
    assert extract_article_text(Page(html)) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.from_regex(
            r"</?(p|li|td|tr|a|div|nav|h1|b class=ad)>|[<&>x ]", fullmatch=True
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_article_text(Page("".join(fragments)))
    assert text == " ".join(text.split())


def make_news_site() -> tuple[list[tuple[str, str]], list[str]]:
    """Return pages with non-semantic class names on their boilerplate, and the expected text."""
    pages, articles = [], []
    for i in range(24):
        paragraphs = [
            make_random_text(100 * i + j, 3 + 20 * (i % 4)) for j in range(1 + i % 5)
        ]
        paragraphs += ["A line that many articles quote."] * (i % 3 == 0)
        comments = "".join(
            f"<div class=r><div class=n>{make_random_text(j, 2)}</div><p>{make_random_text(i * j + 7, 90)}</p></div>"
            for j in range(i % 6)
        )
        html = (
            f"<div class=a><a href=/>Home</a> <a href=/b>Blog</a></div><div class=b>{make_random_text(-1, 99)}"
            f"</div><div class=c><div class=d><h1>Title {i}</h1><p>{'<p>'.join(paragraphs)}"
            + "<div class=e>Members read on for free.</div>" * (i % 2)
            + f"<p>Tell your friends!</p><div class=f>{comments}</div></div>"
            f"<div class=g>{make_random_text(5_000 + i, 25)}</div></div>"
        )
        pages.append(("news.test", html))
        articles.append(" ".join([f"Title {i}", *paragraphs]))
    return pages, articles


def make_plain_site(n_pages: int) -> tuple[list[tuple[str, str]], list[str]]:
    """Return same-host pages in a second layout with an unclosed div, and the expected text."""
    contents = [
        (f"Story {i}", make_random_text(10_000 + i, 60)) for i in range(n_pages)
    ]
    pages = [
        ("news.test", "<div class=z><h1>{}</h1><p>{}</p>".format(*fields))
        for fields in contents
    ]
    return pages, [" ".join(fields) for fields in contents]


def test_template_removes_boilerplate_without_semantic_markup(spark):
    pages, articles = make_news_site()
    assert extracted(spark, *pages) == articles
    assert all(
        extract_article_text(Page(html)) != text
        for (_, html), text in zip(pages, articles)
    )


@pytest.mark.parametrize(
    "frame",
    ["", f"<div class=w><div class=x>{make_random_text(-2, 40)}</div>"],
    ids=["apart", "in one frame"],
)
def test_infers_template_for_rare_layout_on_large_host(spark, frame):
    (rare_pages, rare_articles), (common_pages, common_articles) = (
        make_news_site(),
        make_plain_site(1_000),
    )
    pages = [(host, frame + html) for host, html in rare_pages + common_pages]
    assert extracted(spark, *pages) == rare_articles + common_articles


def test_removes_notice_shared_by_three_pages_of_large_host(spark):
    pages, articles = make_plain_site(500)
    for i, (host, html) in enumerate(pages[:3]):
        pages[i] = (
            host,
            f"{html}<div class=e>Members read on for free.</div><div id=only{i}></div>",
        )
    assert extracted(spark, *pages) == articles


def test_removes_slot_with_many_rotating_notices(spark):
    pages, articles = make_plain_site(300)
    for i, (host, html) in enumerate(pages):
        pages[i] = host, f"{html}<div class=e>{make_random_text(i % 50, 12)}</div>"
    assert extracted(spark, *pages) == articles


def test_preserves_duplicate_articles_in_rare_layout(spark):
    pages, articles = make_plain_site(200)
    pages += [
        (
            "news.test",
            f"<div class=y><h1>About</h1><p>{make_random_text(1, 80)}</p></div>",
        )
    ] * 4
    assert (
        extracted(spark, *pages) == articles + [f"About {make_random_text(1, 80)}"] * 4
    )


def test_removes_only_boilerplate_when_every_article_is_duplicated(spark):
    html = "<article><div class=t>{}</div><div class=u>{}</div><div class=e>{}</div><p>Tell us!"
    contents = [
        (f"Story {i}", make_random_text(100 + i, 60), make_random_text(i % 4, 9))
        for i in range(100)
    ] * 3
    texts = extracted(
        spark, *[("news.test", html.format(*fields)) for fields in contents]
    )
    assert texts == [f"{title} {body}" for title, body, _ in contents]


def test_preserves_duplicate_articles_with_varying_sidebar(spark):
    html = "<article><div class=t>{}</div><div class=u>{}</div></article><div class=g>{}</div>"
    contents = [
        (
            f"Story {i % 30}",
            make_random_text(i % 30, 100),
            make_random_text(100 + i, 20),
        )
        for i in range(300)
    ]
    texts = extracted(
        spark, *[("news.test", html.format(*fields)) for fields in contents]
    )
    assert texts == [f"{title} {body}" for title, body, _ in contents]


def test_removes_comment_like_notice_from_pages_without_comments(spark):
    pages, articles = make_plain_site(40)
    for i, (host, html) in enumerate(pages):
        replies = [
            (make_random_text(j, 2), make_random_text(100 * i + j, 20))
            for j in range(i % 5)
        ]
        comments = "".join(
            "<div><div>{}</div><p>{}</p></div>".format(*reply) for reply in replies
        )
        pages[i] = (
            host,
            f"{html}<div>{make_random_text(50 + i % 3, 12)}</div>{comments}",
        )
    assert extracted(spark, *pages) == articles


def test_template_size_is_bounded_by_page_size_with_many_layouts(spark):
    html = (
        "<div class=s{0}><h1>Story {1}</h1><p>{2}</p><div class=e>Desk {0}</div></div>"
    )
    html_pages = [html.format(i // 3, i, make_random_text(i, 30)) for i in range(300)]
    pages_df = table(
        spark,
        PAGES,
        *[(i, "https://news.test", page) for i, page in enumerate(html_pages)],
    )
    templates = [
        Template(*pickle.loads(row.template))
        for row in infer_templates(pages_df).collect()
    ]
    assert len(templates) == 100
    n_tokens = len(tokenize_page(Page(html_pages[0])))
    assert all(
        template.boilerplate and sum(map(len, template.classes)) <= n_tokens
        for template in templates
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    duplicate_content = [
        "Shared heading",
        make_random_text(1, 40),
        make_random_text(2, 40),
    ]
    html = "<article><h2>{}</h2><p>{}</p><p>{}</p></article>".format(*duplicate_content)
    unique_pages = [
        ("mixed.test", f"<article><p>{make_random_text(i, 99)}</p></article>")
        for i in range(3, 9)
    ]
    texts = extracted(
        spark, *[("mirror.test", html)] * 4, *[("mixed.test", html)] * 4, *unique_pages
    )
    assert texts == [" ".join(duplicate_content)] * 8 + [
        make_random_text(i, 99) for i in range(3, 9)
    ]


def test_handles_nulls_long_pages_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, None, "<p>🙂</p>")] * 2 + [(1, "http://a.test", None)] * 3
    rows.append((2, "http://a.test", "<p>word</p>" * 50_000))
    pages_df = table(
        spark, f"{PAGES}, text int, host int", *[(*row, 1, 2) for row in rows]
    )
    result_df = extract_main_text(pages_df, infer_templates(pages_df)).select(
        "page_id", "n_chars", "host"
    )
    assert to_sorted_rows(result_df) == to_sorted_rows(
        [(None, 1, 2)] * 2 + [(1, 0, 2)] * 3 + [(2, 249_999, 2)]
    )
    assert extracted(spark) == []


def test_job_extracts_article_element_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_table(sample_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_rows(extract_page_texts(spark, sample_dir)) == to_sorted_rows(
        expected
    )
