"""HTML extraction tests. Sites, notices and comments are synthetic; malformed HTML is deliberate."""

import html
import random
import re
import time
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerdock.llm import html_extraction, jobs
from ledgerdock.llm.html_blocks import parse_blocks
from ledgerdock.llm.html_extraction import RepeatRules, extract_main_text
from ledgerdock.llm.suffix_array import build_suffix_array
from ledgerdock.runtime.metadata import create_metadata_table
from tests.llm.corpus import get_query_plan, generate_text, with_conflicting_columns
from tests.support import to_multiset

SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("<nav><a href=/>Home</a></nav>", ""),
    ("just  text, 1 < 2", "just text, 1 < 2"),
    ("<p>a<b>b</b> &amp;lt; &#x41;&eacute;\n c&nbsp;<p>d<br>e", "ab &lt; Aé c\nd\ne"),
    (
        '<title>t</title><script>x="</p>"</script><!-- <p>no --><P TITLE="a>b">yes</P>',
        "yes",
    ),
    (
        "<form><main><p>a <i hidden>x</i><svg><text>y</text></svg>b<svg/> c</main></form>",
        "a b c",
    ),
    (
        "<h1>Title</h1><p class=notice>Note<div class=post-content>Body</div>Rest",
        "Title\nBody",
    ),
    ("<article class='post tag-social'>Topical</article>", "Topical"),
    ("<p>kept</p><script>never closed <p>lost", "kept"),
    (
        "<body class='has-sidebar'><header><h1>Site</h1></header><main><article>"
        "<header><h1>Title</h1><p>by someone</p></header><p>One <a href=x>link</a>.</p>"
        "<div class='ad-slot'>Buy</div><ul><li>item<li>next</ul><p hidden>unseen</p>"
        "<section id=comments><article><p>First!</p></article></section>"
        "<form><label>Mail</label></form></article><aside>More</aside></main>stray<footer>©",
        "Title\nOne link.\nitem\nnext",
    ),
    ("<article><p>" + "long " * 200_000 + "end", "long " * 200_000 + "end"),
]


def create_pages_df(spark, rows):
    df = create_metadata_table(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(df).coalesce(3)


def generate_non_semantic_pages(host, seed, num_pages):
    """Yield (page row, expected text) pairs for pages with no semantic hints in their markup."""
    rng = random.Random(seed)
    site_header, notice, terms, *ads = (
        generate_text(seed + n, 200 if n == 2 else 9) for n in range(7)
    )
    quotation = generate_text(seed + 7, 30)
    for n in range(num_pages):
        title, first_para, second_para, comment = (
            generate_text(rng.random(), size) for size in (4, 40, 30, 12)
        )
        second_para = quotation if n < 2 else second_para
        page = (
            f"<div class=c1>{site_header}</div><div class=c2>{ads[n % 4]}</div>"
            f"<div class=c3><h1>{title}</h1></div>"
            f"<div class=c4><p>{first_para}</p><p>{notice}</p><p>{second_para}</p></div>"
            "<div class=c5><div class=c6><h3>Talk</h3></div>"
            f"<div class=c7><p>{comment}</p></div></div>"
            f"<div class=c8>{terms}</div>"
        )
        yield (
            seed + n,
            f"https://{host}/{n}",
            page,
        ), f"{title}\n{first_para}\n{second_para}"


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffix_array_groups_equal_prefixes(symbols, depth):
    suffixes, intervals = build_suffix_array(np.array(symbols, np.int64), depth)
    codes = [list(dict.fromkeys(symbols)).index(symbol) for symbol in symbols]
    assert suffixes.tolist() == sorted(
        range(len(codes)), key=lambda n: codes[n : n + depth]
    )
    prefixes = [codes[n : n + depth] for n in suffixes]
    assert (np.diff(intervals) == 0).tolist() == [
        a == b for a, b in zip(prefixes, prefixes[1:])
    ]


@pytest.mark.parametrize("part_pages", [200, 2])
def test_detects_boilerplate_by_repetition_regardless_of_partitioning(
    spark, part_pages
):
    cases = [
        *generate_non_semantic_pages("one.test", 1000, 30),
        *generate_non_semantic_pages("two.test", 2000, 8),
    ]
    other_host_notice = generate_text(1001, 9)
    cases.append(
        ((1, "https://three.test/", f"<p>{other_host_notice}</p>"), other_host_notice)
    )
    rules = replace(RepeatRules(), part_pages=part_pages)
    actual = extract_main_text(
        create_pages_df(spark, [row for row, _ in cases]), rules
    ).collect()
    assert {row.page_id: row.text for row in actual} == {
        row[0]: text for row, text in cases
    }
    assert all((row.repeated_chars > 1000) == (row.page_id > 1) for row in actual)


@pytest.mark.parametrize(
    "filler, left", [(None, ""), (f"<p>{generate_text(5, 12)}", generate_text(5, 12))]
)
def test_identical_pages_count_once(spark, filler, left):
    cases = list(generate_non_semantic_pages("one.test", 1000, 30))
    (_, _, page_with_quote), text = cases[0]
    cases += [
        ((n, f"https://one.test/copy/{n}", page_with_quote), text)
        for n in range(100, 120)
    ]
    cases += [((n, f"https://one.test/gone/{n}", filler), left) for n in range(25)]
    rules = replace(RepeatRules(), part_pages=10)
    actual = extract_main_text(
        create_pages_df(spark, [row for row, _ in cases]), rules
    ).collect()
    assert {row.page_id: row.text for row in actual} == {
        row[0]: text for row, text in cases
    }
    assert all((row.repeated_chars > 0) == (row.page_id >= 100) for row in actual)


@pytest.mark.parametrize(
    "host_wide", ["", f"<div>{generate_text(9, 10)}</div>"], ids=["bare", "framed"]
)
def test_section_extraction_is_independent_of_host_size(spark, host_wide):
    cases = [
        case
        for n in range(1, 111)
        for case in generate_non_semantic_pages("one.test", 1000 * n, 30)
    ]
    rows = [(page_id, url, page + host_wide) for (page_id, url, page), _ in cases]
    actual = extract_main_text(create_pages_df(spark, rows)).collect()
    texts = {row.page_id: row.text for row in actual}
    assert sum(texts[row[0]] == text for row, text in cases) == len(actual) == 3300


def test_detects_boilerplate_on_only_two_pages_and_keeps_quotations(spark):
    site_header = generate_text(1, 9)
    ad = generate_text(2, 12)
    quotation = generate_text(3, 30)
    rows, expected = [], {}
    for n in range(400):
        boilerplate = [site_header, ad] if n < 2 else [site_header]
        body = [
            generate_text(100 + n, 40),
            quotation if n >= 380 else generate_text(1000 + n, 30),
        ]
        page = (
            "".join(f"<div>{text}</div>" for text in boilerplate)
            + "<article><p>"
            + "<p>".join(body)
        )
        rows.append((n, f"https://one.test/{n}", page))
        expected[n] = "\n".join(body), sum(map(len, boilerplate))
    actual = extract_main_text(
        create_pages_df(spark, rows), replace(RepeatRules(), part_pages=10)
    )
    assert {
        row.page_id: (row.text, row.repeated_chars) for row in actual.collect()
    } == expected


def test_spans_unique_to_one_page_are_not_shuffled_for_counting(spark, monkeypatch):
    original_count = html_extraction._count_stretches

    def count_with_size_limit(partition, *args):
        counts = original_count(partition, *args)
        if (hash_bytes := sum(map(len, counts["stretches"].to_pylist()))) > 200 * len(
            partition
        ):
            raise MemoryError(
                f"{len(partition)} pages send {hash_bytes} bytes of hashes."
            )
        return counts

    monkeypatch.setattr(html_extraction, "_count_stretches", count_with_size_limit)
    site_header = generate_text(1, 9)
    articles = [
        " ".join(f"w{n}x{position}" for position in range(300)) for n in range(40)
    ]
    rows = [
        (n, f"https://one.test/{n}", f"<div>{site_header}</div><article>{article}")
        for n, article in enumerate(articles)
    ]
    actual = extract_main_text(
        create_pages_df(spark, rows), replace(RepeatRules(), part_pages=10)
    )
    expected = [(article, len(site_header)) for article in articles]
    assert to_multiset(actual.select("text", "repeated_chars")) == to_multiset(expected)


def test_handles_edge_case_and_duplicate_pages(spark):
    cases = [
        ((n, None, page), text) for n, (page, text) in enumerate(SINGLE_PAGE_CASES)
    ]
    article = generate_text(1, 50)
    cases += [((None, "https://mirror.test/", f"<div>{article}</div>"), article)] * 6
    cases += [
        ((n, f"https://echo.test/{n}", f"{n}<article>{article}"), article)
        for n in range(20, 26)
    ]
    pages = create_pages_df(spark, [row for row, _ in cases])
    actual = extract_main_text(pages).drop("repeated_chars")
    assert to_multiset(actual) == to_multiset(
        (*row[:2], text, len(text)) for row, text in cases
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_partition_size_is_bounded_when_rows_share_id_and_url(spark, monkeypatch):
    original_clean = html_extraction._clean

    def clean_with_size_limit(partition, *args):
        if len(partition) > 40:
            raise MemoryError(f"A part holds {len(partition)} pages.")
        return original_clean(partition, *args)

    monkeypatch.setattr(html_extraction, "_clean", clean_with_size_limit)
    articles = [generate_text(n, 30) for n in range(100)] + [generate_text(0, 30)] * 500
    pages = create_pages_df(
        spark, [(None, "https://one.test/", f"<article>{text}") for text in articles]
    )
    actual = extract_main_text(pages, replace(RepeatRules(), part_pages=10))
    assert sorted(row.text for row in actual.collect()) == sorted(articles)


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<div>",
        "</p>",
        "<![x",
        "&#9",
        "9",
        "<b><p>x",
    ],
)
def test_malformed_html_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    parse_blocks("&#" + piece * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_sample_articles_with_a_single_parse(spark, medium_dir, capsys):
    def extract_article(page):
        article_html = re.search("(?s)<article>(.*)</article>", page)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = jobs.read_table(spark, medium_dir, "pages").collect()
    actual = jobs.extract_page_texts(spark, medium_dir)
    texts = {row.page_id: row.text for row in actual.collect()}
    assert texts == {page.page_id: extract_article(page.html) for page in pages}
    assert (
        get_query_plan(actual, capsys)
        .partition("== Initial Plan ==")[0]
        .count("ArrowEvalPython")
        == 1
    )
