import re
from random import Random

from lakemirror.llm.decontamination import benchmark_overlap
from tests.comparing import rows_of
from tests.llm.corpora import DOCS_SCHEMA, prose, with_clashing_columns

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        ngram_size = min(13, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if item
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_ngram_overlap_matches_brute_force(frame):
    rng = Random(5)
    passages = [prose(rng, n_words) for n_words in (40, 13, 12, 25)]
    items = [
        (item_id, " ".join(words))
        for item_id, words in zip((10, 9, 100, 2), passages, strict=True)
    ]
    items += [
        items[0],
        (11, items[0][1]),
        (3, None),
        (4, "?!"),
        (5, "Lone"),
        (6, "two words"),
        (None, "no id here"),
    ]
    items += [(7, "echo " * 20)]
    texts = [
        None,
        "",
        "lone",
        "Lonely",
        "two, WORDS",
        "words two",
        "no id here",
        "echo " * 12,
        "echo " * 50,
    ]
    texts += [
        " ".join(passages[0][3:15]),
        "!\n".join(passages[0][3:16]).upper(),
        " ".join(passages[1][::-1]),
    ]
    texts += [
        " ".join(prose(rng, n_words) + passages[1]) for n_words in (247, 248, 30_000)
    ]
    for _ in range(40):
        quoted_words = [
            word
            for passage in rng.sample(passages, 2)
            for word in passage[rng.randint(0, 2) :]
        ]
        quoted_words[rng.randrange(len(quoted_words))] = "changed"
        texts.append(" ".join(prose(rng, rng.randint(0, 9)) + quoted_words))
    docs = [*enumerate(texts), (2, "lone"), (2, "another text"), (None, "lone")]

    input_dfs = [
        with_clashing_columns(df)
        for df in (frame(docs, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA))
    ]
    actual = rows_of(
        benchmark_overlap(*input_dfs),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
    )
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *brute_force(text, items)) for doc_id, text in docs), key=repr
    )


def test_empty_benchmark_reports_no_contamination(frame):
    overlap_df = benchmark_overlap(
        frame([(1, "some words")], DOCS_SCHEMA), frame([], ITEMS_SCHEMA)
    )
    assert rows_of(overlap_df) == [(1, 2, [], [], 0, False)]
