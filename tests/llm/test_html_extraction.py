from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardhouse.llm.html_extraction import extract_main_text
from cardhouse.llm.html_extraction.differencing import longest_common_subsequence
from cardhouse.llm.html_extraction.text_lines import parse_page
from tests.llm.support import generate_text, table
from tests.support.rows import in_order, collect_rows

SEQUENCES = st.lists(st.integers(0, 4), max_size=25)
HTML_FRAGMENTS = [
    *"<p> </p> </div> <article> <h1> <![ <!-- <a > &# x".split(),
    "<div class=ad>",
    "9" * 5000,
]


def pages(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_a_longest_common_subsequence(first, second):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(first) or j == len(second):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if first[i] == second[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = longest_common_subsequence(first, second)
    second_iter = iter(second)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(first[position] in second_iter for position in positions)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a &amp;amp; <b>b</b>c\n\t d&#33;<br>e<p>f", ["a &amp; bc d!", "e", "f"]),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- c --><p hidden>h<p>shown",
            ["shown"],
        ),
        (
            "<header>site</header><article><header><h1>Head</h1></header><p>body<footer>tags</footer>",
            ["Head", "body"],
        ),
        (
            "<nav>n</nav><p>one<div class='topAd'>buy</div><p class=read>two<aside>s</aside><form>f",
            ["one", "two"],
        ),
        (
            "<article><p>story</article><div id=comments><article><p>a much longer comment</article></div>",
            ["story"],
        ),
        (
            "<form><div class='has-sidebar'><h1>Head</h1><p>story</p><div class=sidebar>s</form>",
            ["Head", "story"],
        ),
        (
            "<div><h1>Head</h1><p><a>Home</a><p>the story <a>itself</a></div><div>x</div>",
            ["Head", "the story itself"],
        ),
        (
            "<div class=entry-header><h1>Head</h1></div><article class='tag-ads'><p>story</article>",
            ["Head", "story"],
        ),
        (
            "<p>a<svg><title>icon</title></svg> <select><option>o</select> <custom-tag>b</custom-tag>",
            ["a b"],
        ),
        pytest.param("<p>cut off" + "<a " * 50_000, ["cut off"], id="endless tag"),
        ("<ul><li>one<li>two <span class=share>tweet</span></ul>", ["one", "two"]),
    ],
)
def test_parse_page_extracts_article_lines(html, lines):
    assert parse_page(html).lines == lines


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=12).map("".join))
def test_malformed_html_never_raises(html):
    assert all(line == line.strip() != "" for line in parse_page(html).lines)


def test_removes_unmarked_template_per_section_of_large_host(spark, as_if_large):
    def make_page(page_id: int, section: int) -> tuple:
        blocks = (
            "Welcome",
            f"Section {section}",
            generate_text(page_id, 9),
            "Welcome" * (page_id == 7),
            "Imprint",
        )
        return (
            page_id,
            f"https://Big.example/s{section:02}/{page_id}",
            "".join(f"<div>{block}</div>" for block in blocks),
        )

    extracted_df = extract_main_text(
        pages(spark, [make_page(page_id, page_id % 50) for page_id in range(200)])
    )
    # If a page repeats a template line in another position, that occurrence is kept.
    expected = [
        (page_id, generate_text(page_id, 9) + "\nWelcome" * (page_id == 7), 3)
        for page_id in range(200)
    ]
    assert collect_rows(extracted_df, "page_id", "text", "n_shared") == expected


def test_removes_article_paragraph_only_if_shared_by_many_sibling_pages(spark):
    def make_site(host: str, num_pages: int) -> list[tuple]:
        return [
            (
                n,
                f"http://{host}/{n}",
                f"<article><p>story {n}<p>Please subscribe</article>",
            )
            for n in range(num_pages)
        ]

    extracted_df = extract_main_text(
        pages(spark, make_site("large.example", 8) + make_site("small.example", 3))
    )
    assert collect_rows(extracted_df.where("page_id = 0"), "url", "text") == [
        ("http://large.example/0", "story 0"),
        ("http://small.example/0", "story 0\nPlease subscribe"),
    ]


def test_extracts_expected_text_from_edge_case_pages(spark):
    long_page_lines = [f"line {n}" for n in range(20_000)]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, None, "<p>shared<p>three", "shared\nthree"),
        (4, None, "<p>shared<p>four", "shared\nfour"),
        (5, "http://b.example/x", "<p>copy", "copy"),
        (6, "http://b.example/x#top", "<p>copy", "copy"),
        *[(None, "c.example/1", "<p>menu<p>repeated", "repeated")] * 2,
        (
            7,
            "https://user@c.example:8080/1",
            "<p>menu<p>" + "<p>".join(long_page_lines),
            "\n".join(long_page_lines),
        ),
    ]
    extracted_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert collect_rows(extracted_df, "page_id", "text") == in_order(
        (case[0], case[3]) for case in cases
    )
