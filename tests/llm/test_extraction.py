"""Test wrapper inference and main text extraction on synthetic sites."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import data_dir, make_literal_df, collect_sorted_rows
from tillstar.llm import extraction
from tillstar.llm.extraction import extract_main_text
from tillstar.llm.main_text import extract_article_text
from tillstar.llm.markup import Page
from tillstar.llm.queries import page_texts, read_table
from tillstar.llm.wrappers import merge_wrapper, finalize_wrapper, build_wrapper

MENU = '<a href="/">Home</a> <a href="/about">About us</a>'

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav>{notice}<main><article>"
    '<h1>{title}</h1>{body}<div class="ad">{advert}</div></article>'
    '<section id="comments">{comments}</section></main><aside>{advert}</aside><form>Mail</form>',
    "named": '<div class="layout has-sidebar"><div class="top">{menu}</div>{notice}'
    '<div class="post post-{number}"><h1>{title}</h1><div class="entry">{body}</div>'
    '<div class="x1">Thanks for reading</div></div><ol class="comment-list">{comments}</ol>'
    '<div class="x2">{advert}</div></div>',
    "bare": "<div>{menu}</div>{notice}<div><h2>{title}</h2>{body}</div><div>{advert}</div>",
    "unmarked": '<div class="q1">{menu}</div><div class="q2"><h1>{title}</h1>{body}'
    '<div class="q3"><h3>Your views</h3>{comments}</div></div><div class="q4">{advert}</div>',
    "tables": "<table><tr><td>{menu}<tr><td>{advert}<td><h1>{title}</h1>{body}"
    "<tr><td>All rights reserved</table>",
}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_literal_df(spark, rows, "page_id bigint, url string, html string")
    )


def make_site_pages(layout: str, num_pages: int) -> list[tuple[str, str]]:
    """Generate (HTML, expected article text) pairs for one layout."""
    rng, pages = random.Random(layout), []
    for page_no in range(num_pages):
        title, *lines = (
            generate_text(rng.random(), 8) for _ in range(rng.randint(2, 7))
        )
        tags = ["p", *rng.choices(["p", "p", "p", "h3", "blockquote"], k=len(lines))]
        comment_texts = (
            generate_text(rng.random(), 40) for _ in range(rng.randrange(5))
        )
        comments = (
            f"<div><div>{text[:5]} wrote</div><p>{text}</p></div>"
            for text in comment_texts
        )
        page = LAYOUTS[layout].format(
            number=page_no,
            menu=MENU,
            notice=rng.choice(["", "<div>We have moved to a new address</div>"]),
            title=title,
            body="".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines)),
            advert=generate_text(page_no % 2, 6),
            comments="".join(comments),
        )
        pages.append((page, "\n".join([title, *lines])))
    return pages


@pytest.mark.parametrize(
    "pages, expected",
    [
        (["<h1>a</h1><p>b", "<p>c"], "h1[#text]? p[#text]"),
        (["<p>a", "<p>b<p>c"], "(p[#text])+"),
        (["<div>a</div>", "<div>a</div>" * 3], "(div[#text])+"),
        (["<dt>a<dd>b", "<dt>a<dd>b" * 3], "(dt[#text]? dd[#text]?)+"),
        (
            ["<div><p>a</div>", "<div>b</div><div><p>c</div>"],
            "div[#text]? div[p[#text]]",
        ),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(pages, expected):
    for first, second in (pages, pages[::-1]):
        wrapper = build_wrapper(Page(first).root)
        merge_wrapper(wrapper, build_wrapper(Page(second).root))
        assert str(wrapper) == f"page[{expected}]"


def test_extracts_articles_with_or_without_semantic_markup(spark, any_size):
    pages = [
        (layout, *page) for layout in LAYOUTS for page in make_site_pages(layout, 30)
    ]
    rows = [
        (i, f"https://{page[0]}.example/{i}", page[1]) for i, page in enumerate(pages)
    ]
    result = extract_main_text(make_pages_df(spark, rows).repartition(5))
    assert collect_sorted_rows(result, "page_id", "text") == [
        (i, page[2]) for i, page in enumerate(pages)
    ]


def test_keeps_unmarked_boilerplate_without_a_wrapper():
    page, article = make_site_pages("named", 1)[0]
    assert extract_article_text(Page(page), None) == f"{article}\nThanks for reading"


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = (
        '<title>t</title><script>a="</p>"</script>'
        '<ARTICLE><P title="a>b"> 1 &lt;\n 2&nbsp;&#x1F600;'
        "<!-- <p>x --><p><b>bo</b>ld<br>a < b &amp;amp; <a href=x>link</a> and more<p hidden>x<p>e"
    )
    assert (
        extract_article_text(Page(page), None)
        == "1 < 2 😀\nbold\na < b &amp; link and more\ne"
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <li> <h1> <nav> <br> < a b &#9".split()
            )
        ),
        min_size=1,
    )
)
def test_arbitrary_markup_yields_a_subset_of_page_blocks(fragment_lists):
    pages = ["".join(fragments) for fragments in fragment_lists]
    wrapper = extraction._build_page_wrapper(pages[0])
    for page in pages[1:]:
        merge_wrapper(wrapper, extraction._build_page_wrapper(page))
    finalize_wrapper(wrapper)
    for page in map(Page, pages):
        assert set(extract_article_text(page, wrapper).splitlines()) <= set(page.blocks)


def test_pruning_rare_wrapper_nodes_preserves_text(spark, monkeypatch):
    monkeypatch.setattr(extraction, "MAX_WRAPPER_NODES", 20)
    texts = [generate_text(seed, 5) for seed in range(120)]
    rows = [
        (0, "http://a.example", f'<div class="x{text[:5]}"><p>{text}</div>')
        for text in texts
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "text"
    ) == sorted(zip(texts))


def test_handles_edge_case_rows_and_empty_input(spark):
    cases = [
        (None, None, None, ""),
        (1, "http://a.example", "", ""),
        (2, None, "<nav>x</nav><p>alone", "alone"),
        (3, "not a url", "<div>" * 5000 + "deep", "deep"),
        (4, "http://a.example", f"<p>{LONG_TEXT}", LONG_TEXT),
        (5, "http://a.example", "<h2>a</h2><p>b" * 3000, "\n".join("ab" * 3000)),
        *[(6, "http://b.example", "<p>same</p><footer>x</footer>", "same")] * 9,
    ]
    result = extract_main_text(make_pages_df(spark, [case[:3] for case in cases]))
    assert collect_sorted_rows(result, "page_id", "url", "html", "text") == cases
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_extracted_text_matches_article_elements_on_sample_data(spark):
    def parse_article(page: str) -> str:
        fragments = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = collect_sorted_rows(
        read_table(spark, data_dir("sf0.01"), "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_texts(spark, data_dir("sf0.01"))) == expected


@pytest.mark.parametrize(
    "inner, blocks",
    [
        ("<p>One <svg/> two</p>", ["One two"]),
        ("<p>One <svg><svg><path/></svg><text>icon</text></svg> two</p>", ["One two"]),
        (
            "<p>One <button>Copy</button> two <noscript><img></noscript></p>",
            ["One two"],
        ),
        ("<p>One <noscript><div>Turn scripts on</div></noscript></p>", ["One"]),
        ("<iframe src='/a/'/><script src='b' /><p>One</p>", ["One"]),
        (
            "<p>One <span hidden>no <span>no</span></span> two <b class=ad>Buy</b></p>",
            ["One two"],
        ),
        ("<ins class='advert'>Buy</ins><span id='cookie-notice'>Agree</span>", []),
        ("<p>One <span class='ad'>never closed<p>Two</p>", ["One", "Two"]),
        ("<pre>x = 1 <span class='comment'># set x</span></pre>", ["x = 1 # set x"]),
        ("<h2><a href='#two'>Part two</a></h2>", ["Part two"]),
    ],
)
def test_embedded_elements_do_not_split_blocks_or_drop_following_text(inner, blocks):
    first = generate_text(1, 30)
    last = generate_text(2, 30)
    page = Page(f"<article><h1>Title</h1><p>{first}</p>{inner}<p>{last}</p></article>")
    assert extract_article_text(page, None).split("\n") == [
        "Title",
        first,
        *blocks,
        last,
    ]


def make_sectioned_page(
    num_sections: int, credited_sections=(3,), body_template: str = "{}"
) -> tuple[str, str]:
    """Return a page's HTML and article text, with a page-specific photo credit in some sections."""
    title = generate_text(num_sections, 6)
    intro = generate_text(num_sections + 1, 30)
    credit = f"Photo: {generate_text(num_sections, 1)}"
    sections, lines = "", [title, intro]
    for i in range(num_sections):
        heading = generate_text(f"h{num_sections} {i}", 4)
        text = generate_text(f"p{num_sections} {i}", 30)
        credit_html = f"<div>{credit}</div>" * (i in credited_sections)
        sections += f"<section><h2>{heading}</h2><p>{text}</p>{credit_html}</section>"
        lines += [heading, text] + [credit] * (i in credited_sections)
    body = body_template.format(sections)
    return f"<article><h1>{title}</h1><p>{intro}</p>{body}</article>", "\n".join(lines)


@pytest.mark.parametrize("url", ["", "http://site{}.example", "http://shared.example"])
def test_keeps_all_article_sections_regardless_of_count(spark, url):
    pages = [make_sectioned_page(count) for count in (5, 46, 47, 48, 60, 2000)]
    rows = [
        (page_id, url.format(page_id), page) for page_id, (page, _) in enumerate(pages)
    ]
    result = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    )
    assert [text == pages[page_id][1] for page_id, text in result] == [True] * len(
        pages
    )


@pytest.mark.parametrize("count", [46, 47, 48, 49, 200])
@pytest.mark.parametrize("around", ["{}", "<div>{}</div>"])
def test_sections_are_not_classified_as_records_by_count_alone(count, around):
    page, article = make_sectioned_page(count, range(count), around)
    page_wrapper = extraction._build_page_wrapper(page)
    finalize_wrapper(page_wrapper)
    for wrapper in (None, page_wrapper):
        assert extract_article_text(Page(page), wrapper).split("\n") == article.split(
            "\n"
        )


@pytest.mark.parametrize("count", [20, 60])
def test_preserves_adjacent_long_blockquotes(count):
    posts = (
        f"<div><p>{generate_text(i, 20)}</p><div>Day {i}</div></div>"
        for i in range(count)
    )
    blockquote = (
        f"<blockquote><p>{generate_text(count, 30)}</p>{''.join(posts)}</blockquote>"
    )
    page = Page(f"<article><h1>Title</h1>{blockquote * 2}</article>")
    assert extract_article_text(page, None).split("\n") == page.blocks


def test_excludes_long_unmarked_comment_threads(spark):
    rows, expected = [], []
    for count in (50, 60, 200):
        title = generate_text(count, 6)
        text = generate_text(count + 1, 300)
        comment_texts = (generate_text(f"{count} {i}", 20) for i in range(count))
        comments = "".join(
            f"<div><div>{comment[:5]} wrote</div><p>{comment}</div>"
            for comment in comment_texts
        )
        rows.append(
            (
                count,
                "http://a.example",
                f"<div><h1>{title}</h1><p>{text}{comments}</div>",
            )
        )
        expected.append((count, f"{title}\n{text}"))
    result = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    )
    assert sorted(result) == expected


@pytest.mark.parametrize("depth", [5, 60, 62, 63, 64, 70, 5000])
@pytest.mark.parametrize(
    "opening", ["<div>", "<div><section>", "<form>", "<div class='sidebar'>"]
)
def test_excludes_boilerplate_at_any_nesting_depth(depth, opening):
    first = generate_text(1, 60)
    last = generate_text(2, 60)
    page = Page(
        f"{opening * depth}<nav>Menu</nav><article><header><h1>Title</h1>Today</header>"
        f"<p>{first}</p><div hidden><div><p>Hidden</div></div><form>Mail</form><p>{last}</p>"
        "</article><div class='comments'><div><p>A remark</div></div><footer>Imprint</footer>"
    )
    assert extract_article_text(page, None).split("\n") == ["Title", first, last]


@pytest.mark.parametrize("partitions", [1, 7])
def test_removes_all_boilerplate_for_a_host_with_many_layouts(spark, partitions):
    rows, articles = [], []
    for page_id in range(1800):
        boilerplate, text = generate_text(f"layout {page_id % 600}", 12), generate_text(
            page_id, 20
        )
        css_class = boilerplate.encode("ascii", "ignore").decode().replace(" ", "")
        page = f'<div class="{css_class}"><p>{text}</p><div>{boilerplate}</div></div>'
        rows.append((page_id, "http://a.example", page))
        articles.append(text)
    result = extract_main_text(make_pages_df(spark, rows).repartition(partitions))
    assert (
        sum(
            text == articles[i]
            for i, text in collect_sorted_rows(result, "page_id", "text")
        )
        == 1800
    )
