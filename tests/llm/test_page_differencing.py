import html
import random
import re
from collections import Counter
from functools import cache
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows, to_row_tuples
from tests.llm.corpus import prose, stored_rows, with_conflicting_columns
from tidemill.llm import jobs
from tidemill.llm.html_lines import FURNITURE, extract_lines
from tidemill.llm.page_differencing import longest_common_subsequence, extract_main_text
from tidemill.runtime import create_small_df

MARKUP = "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <br/> <script> </script> <!-- <![x <a/> <svg/> < & x".split()


def make_article_lines(seed):
    return prose(seed, 150).split("\n")


def make_non_semantic_page(host, lines, teaser=""):
    """Build a synthetic page whose template has no semantic tags, IDs or class names."""
    body = "".join(
        f"<p>{line}</p>"
        for line in [*lines[1:2], f"Read {host} every day.", *lines[2:]]
    )
    return f"<div>Welcome to {host}</div><div>{teaser}</div><div><h1>{lines[0]}</h1>{body}</div><p>Made by {host}</p>"


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_lcs_matches_recursive_reference(left, right):
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in right_iter for index in indices
    )
    assert len(indices) == lcs_length(left, right)


@given(st.lists(st.sampled_from(MARKUP)).map("".join))
def test_malformed_markup_yields_trimmed_non_empty_lines(markup):
    assert all(line.text == line.text.strip() != "" for line in extract_lines(markup))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<title>T</title><style>p</style><script>'</p>'</script><p> a\n <b>b</b>c &amp;&#233; <p>d",
            ["a bc &é", "d"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul>d<br>e<table><tr><td>f<td>g<tr><td>h</table>",
            list("abcdefgh"),
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>text</p><aside>s</aside><form>f</form><footer>f",
            ["text"],
        ),
        (
            "<div id=cookieBar>c</div><p hidden>h<p>a<span style='display:none'>h</span><div class=top-ad>x</div>",
            ["a"],
        ),
        (
            "<p>x</p><article><header><h1>T</h1>by me</header><p>a</p><div class=share>s</div></article>",
            ["T", "a"],
        ),
        (
            "<article><p>a</p></article><div id=comments><article><p>a much longer reply</p></article></div>",
            ["a"],
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>a</p><div><a href=/>Home</a></div></div></form>",
            ["T", "a"],
        ),
        (
            "<h1>T</h1><div>x</div><div class=post-body><p>the whole story</p></div>",
            ["T", "the whole story"],
        ),
        ("<div><h1>Site</h1></div><article><h1>T</h1><p>a</p></article>", ["T", "a"]),
    ],
)
def test_detects_boilerplate_from_markup_alone(markup, expected):
    assert [
        line.text for line in extract_lines(markup) if line.zone != FURNITURE
    ] == expected


def test_removes_non_semantic_templates_regardless_of_range_partitioning(spark):
    rng = random.Random(0)
    hosts = [
        rng.choice(["big.example"] * 4 + ["a.example", "b.example"]) for _ in range(50)
    ]
    rows = [
        (
            n,
            f"//{host}/{n % 3}/{n}",
            make_non_semantic_page(host, make_article_lines(n), f"See {n}"),
        )
        for n, host in enumerate(hosts)
    ]
    single_range, multi_range = (
        to_row_tuples(extract_main_text(pages(spark, rows), min_range_pages=size))
        for size in (1_000, 1)
    )
    assert_rows(multi_range, single_range)
    assert {row[0]: row[2] for row in single_range} == {
        n: "\n".join(make_article_lines(n)) for n in range(50)
    }


def test_partner_is_nearest_non_duplicate_page_on_same_host(spark):
    urls = [
        "//h/news/a1",
        "http://H/news/a1?ref=x#top",
        "https://me@h/news/b",
        "h/sport/a",
        "h/sport/b",
        "//hh/news/a",
    ]
    rows = [
        (n, url, make_non_semantic_page("h", make_article_lines(max(n, 1))))
        for n, url in enumerate(urls)
    ]
    actual = sorted(
        to_row_tuples(
            extract_main_text(pages(spark, rows), partners=1).select(
                "page_id", "partner_id", "text"
            )
        )
    )
    assert [partner_id for _, partner_id, _ in actual] == [2, 2, 1, 4, 3, None]
    assert actual[0][2] == actual[1][2] == "\n".join(make_article_lines(1))


@pytest.mark.parametrize("min_range_pages", [1_000, 1])
def test_removes_template_from_all_adjacent_duplicates(spark, min_range_pages):
    page_specs = [(n, f"//mid/b?ref={n}", 0) for n in range(20)] + [
        (20, "//mid/a", 1),
        (21, "//mid/c", 2),
    ]
    page_specs += [(n, f"//edge/a#{n}", 3) for n in range(30, 50)] + [
        (50, "//edge/b", 4)
    ]
    page_specs += [(60, "//repeated/b", 5)] * 20 + [(61, "//repeated/a", 6)]
    rows = [
        (
            n,
            url,
            f"<nav>{n}</nav>" + make_non_semantic_page("h", make_article_lines(seed)),
        )
        for n, url, seed in page_specs
    ]
    result_df = extract_main_text(pages(spark, rows), min_range_pages=min_range_pages)
    assert_rows(
        result_df.selectExpr(
            "page_id", "text", "partner_id IS NOT NULL", "n_shared_lines"
        ),
        [
            (n, "\n".join(make_article_lines(seed)), True, 3)
            for n, _, seed in page_specs
        ],
    )


@pytest.mark.parametrize("min_range_pages", [1_000, 1])
def test_partner_search_skips_superset_versions_of_page(spark, min_range_pages):
    versions = [
        make_article_lines(0),
        *([*make_article_lines(0), f"Update {n}"] for n in range(20)),
        make_article_lines(1),
    ]
    rows = [
        (n, f"//h/{n:02d}", make_non_semantic_page("h", lines))
        for n, lines in enumerate(versions)
    ]
    result_df = extract_main_text(pages(spark, rows), min_range_pages=min_range_pages)
    assert_rows(
        result_df.where("page_id = 0").select("partner_id", "text"),
        [(21, "\n".join(make_article_lines(0)))],
    )


def test_skewed_key_is_spread_across_partitions(spark):
    keys = [0, *[1] * 800, 2]
    rows = [
        (n, f"//h/{n}", make_non_semantic_page("h", make_article_lines(n)))
        for n in keys
    ]
    result = extract_main_text(pages(spark, rows), min_range_pages=1)
    result = to_row_tuples(
        result.selectExpr("page_id", "partner_id", "text", "spark_partition_id()")
    )
    assert_rows(
        [row[:3] for row in result],
        [(n, 0 if n == 1 else 1, "\n".join(make_article_lines(n))) for n in keys],
    )
    assert max(Counter(row[3] for row in result).values()) < len(keys) / 4


def test_keeps_content_that_matches_partner_navigation(spark):
    rows = [
        (1, "//h/a", "<p>Welcome<p>Contact"),
        (2, "//h/b", "<p>Welcome</p><nav>Contact</nav><p>News"),
    ]
    assert_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"),
        [(1, "Contact"), (2, "News")],
    )


@pytest.mark.parametrize("partners", [1, 2, 5])
def test_partners_match_brute_force_host_search(spark, partners):
    rng = random.Random(partners)
    runs = [
        [rng.sample("abcd", rng.randint(0, 4))] * rng.choice([1, 1, 1, 2, 25])
        for _ in range(50)
    ]
    contents = [tuple(lines) for run in runs for lines in run]
    urls = sorted(
        f"{rng.choice('ghhhhi')}/{n:04d}"
        for n in rng.sample(range(10_000), len(contents))
    )
    rows = [
        (n, url, "".join(f"<p>{line}" for line in contents[n]))
        for n, url in enumerate(urls)
    ]

    def expected_row(n):
        lcs_indices = {
            other: set(longest_common_subsequence(contents[n], other))
            for other in set(contents)
        }

        def find_distinct_candidates(page_ids):
            first_by_content = {}
            for other in page_ids:
                if urls[other][0] == urls[n][0] and len(
                    lcs_indices[contents[other]]
                ) < len(contents[n]):
                    first_by_content.setdefault(contents[other], other)
            return list(first_by_content.values())

        candidates = [
            *enumerate(find_distinct_candidates(range(n, -1, -1))),
            *enumerate(find_distinct_candidates(range(n, len(urls)))),
        ]
        ranked = sorted(
            (-len(commonprefix([urls[n], urls[other]])), distance, other)
            for distance, other in candidates
        )
        partner_ids = find_distinct_candidates(other for *_, other in ranked)[:partners]
        shared_indices = (
            set.intersection(*(lcs_indices[contents[other]] for other in partner_ids))
            if partner_ids
            else set()
        )
        text = "\n".join(
            line
            for index, line in enumerate(contents[n])
            if index not in shared_indices
        )
        return n, partner_ids[0] if partner_ids else None, text

    result_df = extract_main_text(pages(spark, rows), partners, min_range_pages=1)
    assert_rows(
        result_df.select("page_id", "partner_id", "text"),
        list(map(expected_row, range(len(rows)))),
    )


def test_handles_edge_case_pages(spark):
    lines = [f"line {n}" for n in range(5_000)]
    cases = [
        (1, None, None, ""),
        (2, "", "plain text", "plain text"),
        (None, "//h/a", "<p>same</p>", "same"),
        (3, "//h/a", "<p>same</p>", "same"),
        (3, "//h/a", "<p>same</p>", "same"),
        (4, "::\x00[", "<div>" * 5_000 + "deep", "deep"),
        (5, "//long/1", "<p>top<p>" + "<p>".join(lines), "\n".join(lines)),
        (6, "//long/2", "<p>top<p>" + "x" * 300_000, "x" * 300_000),
    ]
    result_df = extract_main_text(
        pages(spark, [row[:3] for row in cases]), min_range_pages=2
    )
    assert_rows(
        result_df.select("page_id", "url", "text"),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert extract_main_text(pages(spark, [])).count() == 0


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def expected_row(page_id, url, markup):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return page_id, url, text, len(text)

    result_df = jobs.page_texts(spark, sample_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_rows(
        result_df,
        [
            expected_row(*row)
            for row in stored_rows(sample_dir, "pages", "page_id", "url", "html")
        ],
    )
