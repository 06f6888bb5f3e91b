"""Tests for HTML text extraction and boilerplate removal. All pages and sites are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakemirror.llm.web.blocks import extract_text_blocks
from lakemirror.llm.web.extraction import BoilerplateRules, extract_main_text
from lakemirror.llm.web.suffix_array import count_sharing_pages, build_suffix_array
from tests.comparing import rows_of
from tests.llm.corpora import prose, with_clashing_columns
from tests.measuring import measure_file_io, measure_shuffle_bytes

PAGES_SCHEMA = "page_id bigint, url string, html string"
SLOGAN = "All the news of the valley since long before anyone can remember"
DONATION_APPEAL = "Readers like you keep this paper going so please give a little"


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted_lexicographically(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, np.uint64)).tolist() == expected


@given(
    st.lists(st.lists(st.integers(0, 1), max_size=14), max_size=5), st.integers(1, 5)
)
def test_shared_ngram_page_counts_match_brute_force(pages, ngram_size):
    ngrams_by_page = [
        [
            page[start : start + ngram_size]
            for start in range(len(page) - ngram_size + 1)
        ]
        for page in pages
    ]
    expected = [
        max(
            [
                1,
                *(
                    sum(ngram in other for other in ngrams_by_page)
                    for ngram in ngrams[max(0, pos - ngram_size + 1) : pos + 1]
                ),
            ]
        )
        for page, ngrams in zip(pages, ngrams_by_page, strict=True)
        for pos in range(len(page))
    ]
    page_ids = np.repeat(np.arange(len(pages)), list(map(len, pages)))
    assert (
        count_sharing_pages(
            np.array(sum(pages, []), np.uint64), page_ids, ngram_size
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>one<b>two</b> <i>three<p>four<br>five", ["onetwo three", "four five"]),
        (
            "<P>a &amp;amp; b&nbsp;&#233;&#x41; &am &lt;p&gt;</P>",
            ["a &amp; b éA &am <p>"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p {}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<a title="1 > 0" href=x/>link</a> 1 < 2</div></span>', ["link 1 < 2"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ("<p>kept <button>Share</button>too<p hidden>unseen", ["kept too"]),
        ("text<script>never closed <p>", ["text"]),
        (f"&#{'9' * 5000};<p", ["\ufffd"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=range(9),
)
def test_extracts_text_blocks_from_malformed_html(html, expected):
    assert [
        block.text for block in extract_text_blocks(html) if not block.is_furniture
    ] == expected


def unmarked_page(paragraphs):
    """Build a page with no semantic markup to distinguish the article from the boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>{SLOGAN}</div><div>{body}<p>{DONATION_APPEAL}</p></div><div>Printed and published at the old mill</div>"


def test_removes_repeated_boilerplate_but_keeps_text_shared_by_few_articles(frame):
    rng = Random(2)
    articles = [[" ".join(prose(rng, 30)) for _ in range(3)] for _ in range(90)]
    for article in articles[:20]:
        article.insert(1, "A saying that several of the articles happen to quote")
    articles += articles[-2:]
    pages = [
        (page_id, f"https://big.test/{page_id}", unmarked_page(article))
        for page_id, article in enumerate(articles)
    ]
    pages.append((100, "https://other.test/", f"<div>{SLOGAN}</div>"))
    extracted_df = extract_main_text(
        frame(pages, PAGES_SCHEMA), BoilerplateRules(group_pages=32)
    )
    assert rows_of(extracted_df, "page_id", "text") == [
        *enumerate(map("\n\n".join, articles)),
        (100, SLOGAN),
    ]


@pytest.mark.parametrize(
    "rules",
    [
        BoilerplateRules(),
        BoilerplateRules(group_pages=3),
        BoilerplateRules(group_bytes=4000),
    ],
)
def test_removes_teaser_shared_by_two_pages_regardless_of_host_partitioning(
    frame, rules
):
    rng = Random(4)
    articles = [[" ".join(prose(rng, 40)) for _ in range(3)] for _ in range(40)]
    teasers = [" ".join(prose(rng, 12)) for _ in range(25)]
    # The first 30 pages share teasers in pairs, differing only in the last word; the rest have unique teasers.
    page_teasers = [
        f"{teasers[page_id // 2]} {page_id}" for page_id in range(30)
    ] + teasers[15:]
    pages = [
        (
            page_id,
            f"https://big.test/{page_id}",
            f"{unmarked_page(article)}<div>{page_teasers[page_id]}</div>",
        )
        for page_id, article in enumerate(articles)
    ]
    pages += [
        (40, "https://big.test/short", "<p>Hi"),
        (41, "https://big.test/missing", None),
    ]
    expected_blocks = [
        article + [page_teasers[page_id]] * (page_id >= 30)
        for page_id, article in enumerate(articles)
    ] + [["Hi"], []]
    extracted_df = extract_main_text(frame(pages, PAGES_SCHEMA), rules)
    assert rows_of(extracted_df, "page_id", "text") == list(
        enumerate(map("\n\n".join, expected_blocks))
    )


@pytest.mark.parametrize(
    "rules",
    [
        BoilerplateRules(),
        BoilerplateRules(group_pages=1),
        BoilerplateRules(group_pages=19),
        BoilerplateRules(group_bytes=4000),
    ],
)
def test_in_article_boilerplate_is_detected_at_host_level(frame, rules):
    rng = Random(5)
    unique_texts = [" ".join(prose(rng, 40)) + " é😀" for _ in range(20)]
    long_text = " ".join(prose(rng, 200))
    # Per page: (paragraphs, retained paragraphs, repeated count). A group size of 19 leaves one page in the last group.
    hosts = {
        "all": [([text, DONATION_APPEAL], [text], 1) for text in unique_texts],
        "copies": [([long_text], [long_text], 1)] * 16
        + [([text], [text], 0) for text in unique_texts[:1]],
        "enough": [([text, DONATION_APPEAL], [text], 1) for text in unique_texts[:16]]
        + [([text], [text], 0) for text in unique_texts[16:]],
        "few": [
            ([text, DONATION_APPEAL], [text, DONATION_APPEAL], 1)
            for text in unique_texts[:15]
        ]
        + [([text], [text], 0) for text in unique_texts[15:]],
        "stubs": [([long_text * 3, DONATION_APPEAL], [long_text * 3], 1)]
        + [([DONATION_APPEAL], [], 1)] * 18,
    }
    pages, expected = [], []
    for host, articles in hosts.items():
        for paragraphs, expected_blocks, n_repeated in articles:
            page_id, url, text = (
                len(pages),
                f"https://{host}.test/{len(pages)}",
                "\n\n".join(expected_blocks),
            )
            pages.append(
                (page_id, url, f"<article><p>{'<p>'.join(paragraphs)}</article>")
            )
            expected.append(
                (
                    page_id,
                    url,
                    text,
                    len(text),
                    len(paragraphs),
                    n_repeated,
                    len(expected_blocks),
                )
            )
    assert (
        rows_of(extract_main_text(frame(pages, PAGES_SCHEMA).coalesce(1), rules))
        == expected
    )


def test_handles_edge_case_pages_and_markup_without_repeated_boilerplate(frame):
    semantic_html = """<body class="has-sidebar"><header>Site</header><nav><a>Home</a></nav><div id="cookie-notice">OK?</div>
        <main><article><header><h1>Title</h1></header><p> Some\n text </p><div class="ad">Buy</div><form>Join</form>
        </article><section class="comments"><article>First!</article></section></main><aside>More</aside>"""
    long_text = " ".join(prose(Random(1), 200_000))
    duplicate_page = (7, "http://copies.test/a", f"<article><p>{SLOGAN}</p></article>")
    pages = [
        (1, "http://a.test", semantic_html),
        (2, None, semantic_html),
        (3, "nonsense", None),
        (4, "http://a.test/b", ""),
    ]
    pages += [(None, "http://b.test", f"<p>{long_text}"), *[duplicate_page] * 6]
    actual = rows_of(
        extract_main_text(with_clashing_columns(frame(pages, PAGES_SCHEMA))),
        "page_id",
        "text",
        "n_chars",
    )
    expected_texts = [
        (None, long_text),
        (1, "Title\n\nSome text"),
        (2, "Title\n\nSome text"),
        (3, ""),
        (4, ""),
        *[(7, SLOGAN)] * 6,
    ]
    assert actual == [(page_id, text, len(text)) for page_id, text in expected_texts]


def test_large_host_shuffles_and_writes_fewer_bytes_than_input_html(spark, frame):
    rng = Random(6)
    articles = [" ".join(prose(rng, 2000)) for _ in range(300)]
    pages = [
        (page_id, f"https://big.test/{page_id}", unmarked_page([text]))
        for page_id, text in enumerate(articles)
    ]
    actual, shuffle_bytes = [], []

    def run_extraction():
        actual.extend(
            rows_of(extract_main_text(frame(pages, PAGES_SCHEMA)), "page_id", "text")
        )

    _, bytes_written = measure_file_io(
        spark,
        lambda: shuffle_bytes.append(measure_shuffle_bytes(spark, run_extraction)),
    )
    assert actual == list(enumerate(articles))
    assert shuffle_bytes[0] + bytes_written < sum(len(html) for *_, html in pages)
