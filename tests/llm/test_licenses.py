import re
from random import Random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from lakemirror.llm.licenses.rules import TIERS, parse_rules, standard_rules
from lakemirror.llm.licenses.scan import scan_licenses
from tests.comparing import rows_of
from tests.llm.corpora import DOCS_SCHEMA, collect_by_id, with_clashing_columns

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "Copyright (c) 2020 Someone. ALL  RIGHTS\nRESERVED": ["copyright", "reserved"],
    "This is not licensed under the GNU General Public License": [],
    "Er kam mit dem Zug; the Apache flew by; acc by; cc byé": [],
}


def brute_force(text, rules):
    words = b" ".join(
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    ).decode()
    candidates = [
        (
            words[: match.start()].count(" "),
            words[: match.end()].count(" ") + 1,
            TIERS.index(rule.tier),
            index,
            rule,
        )
        for index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])({rule.pattern})(?![^ ])", words)
    ]

    def suppresses(other, span):
        if other[2] != span[2]:
            return other[2] > span[2] and other[0] < span[1] and span[0] < other[1]
        return (
            other[3] < span[3]
            if other[:2] == span[:2]
            else other[0] <= span[0] and span[1] <= other[1]
        )

    detections = (
        span
        for span in candidates
        if span[4].label and not any(suppresses(other, span) for other in candidates)
    )
    return sorted((start, end, rule.label) for start, end, _, _, rule in detections)


def test_assigns_most_specific_label_to_notices(frame):
    result_df = scan_licenses(frame(list(enumerate(NOTICES)), DOCS_SCHEMA))
    assert rows_of(result_df, "doc_id", "detections.label") == list(
        enumerate(NOTICES.values())
    )
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_overlap_resolution_matches_brute_force(frame):
    rules = parse_rules(
        """[denial]\n- d d a\n[identifier]\nabc a a b c\nbc b b c\nsame c b c\ncca c c c a
        [wording]\nlong a a( [bc]){2,4}\nab a a b\n[mention]\nb b b\nca c c a"""
    )
    rng = Random(1)
    texts = ["-".join(rng.choices("aabbccd", k=rng.randint(1, 30))) for _ in range(200)]
    rows_by_id = collect_by_id(
        scan_licenses(frame(list(enumerate(texts)), DOCS_SCHEMA), rules)
    )
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span.values()) for span in rows_by_id[doc_id]["detections"]
        ] == brute_force(text, rules), text


def test_handles_edge_case_rows(frame):
    docs = [
        (None, "cc by"),
        (1, None),
        (2, "..."),
        *[(3, "cc by")] * 2,
        (4, "word " * 200_000 + "cc by " * 5000),
    ]
    result_df = scan_licenses(with_clashing_columns(frame(docs, DOCS_SCHEMA)))
    assert rows_of(
        result_df,
        "doc_id",
        "n_words",
        "size(phrases)",
        "array_max(phrases.start)",
        "score",
    ) == [
        (None, 2, 1, 0, 0.6),
        (1, 0, 0, None, 0),
        (2, 0, 0, None, 0),
        (3, 2, 1, 0, 0.6),
        (4, 210_000, 5000, 209_998, 0.6),
    ]


def test_keyword_filter_has_no_false_negatives():
    for rule in standard_rules():

        @settings(max_examples=5, deadline=None, phases=[Phase.generate], database=None)
        @given(match=st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(keyword, match):
            assert keyword in match.split(" ")

        assert_contains_keyword(rule.keyword)


def test_rejects_rule_outside_section():
    with pytest.raises(ValueError, match="line 1"):
        parse_rules("mit mit mit license")
