from random import Random

import pytest

from lakemirror.llm.selection import mixing
from lakemirror.llm.selection.domains import DomainClassifier
from lakemirror.llm.selection.mixing import mix_domains, tempered_weights
from lakemirror.llm.words import TokenizedTexts
from tests.comparing import rows_of
from tests.llm.corpora import DOCS_SCHEMA, prose, with_clashing_columns

LANGUAGES = ["en"] * 7 + ["de"] * 2 + ["fr"]


@pytest.fixture(scope="module")
def docs(frame):
    """Return a mostly English corpus whose last 100 documents mix English and French."""
    rng = Random(6)
    texts = [
        prose(rng, rng.randint(20, 200), LANGUAGES[doc_id % 10])
        for doc_id in range(900)
    ]
    texts += [prose(rng, 40, "en") + prose(rng, 40, "fr") for _ in range(100)]
    return frame(list(enumerate(map(" ".join, texts))), DOCS_SCHEMA)


@pytest.fixture(scope="module")
def classifier(docs, frame):
    labels = [(doc_id, LANGUAGES[doc_id % 10]) for doc_id in range(300)] + [
        (None, "en"),
        (301, None),
    ]
    return DomainClassifier.fit(
        docs, frame(labels, "doc_id bigint, domain string"), max_examples=200
    )


def test_classifies_unseen_texts_and_splits_posterior_for_mixed_texts(classifier):
    rng = Random(7)
    texts = [prose(rng, 30, language) for language in classifier.domains]
    texts.append(prose(rng, 5000, "de") + prose(rng, 5000, "fr"))
    *monolingual, mixed = classifier.posteriors(
        TokenizedTexts([" ".join(words).encode() for words in texts])
    )
    assert all(
        posteriors[domain] > 0.99 for domain, posteriors in enumerate(monolingual)
    )
    assert min(mixed[0], mixed[2]) > 0.05


def test_expected_and_sampled_tokens_match_targets(docs, classifier):
    mixture = mix_domains(
        docs, classifier, {"en": 2, "de": 1, "fr": 1, "absent": 5}, epochs=0.5
    )
    rows = mixture.rates.collect()
    budget = 0.5 * sum(row.n_tokens for row in rows)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    for domain, share in {"en": 0.5, "de": 0.25, "fr": 0.25}.items():
        expected = sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        sampled = sum(
            row.copies * row.n_tokens * row.posteriors[domain] for row in rows
        )
        assert (
            expected
            == pytest.approx(mixture.expected_tokens[domain])
            == pytest.approx(share * budget, rel=0.002)
        )
        assert sampled == pytest.approx(share * budget, rel=0.15)


def test_mixture_meets_both_source_and_domain_targets(docs, classifier):
    source_expr = "CASE WHEN doc_id % 7 < 4 THEN 'crawl' WHEN doc_id % 7 < 6 THEN 'books' END AS source"
    languages = {"en": 0.5, "de": 0.25, "fr": 0.25}
    sources = {"crawl": 1, "books": 2, "absent": 9}
    mixture = mix_domains(
        docs.selectExpr("*", source_expr),
        classifier,
        languages,
        epochs=0.5,
        source_weights=sources,
    )
    tokens_df = mixture.rates.selectExpr(
        "source", "0.5D * n_tokens AS before", "rate * n_tokens AS after"
    )
    null_source, books, crawl = (
        tokens_df.groupBy("source").sum().orderBy("source").collect()
    )
    source_budget = books[1] + crawl[1]
    budget = books[1] + crawl[1] + null_source[1]
    assert (null_source[2], books[2], crawl[2]) == pytest.approx(
        (null_source[1], source_budget * 2 / 3, source_budget / 3), rel=0.005
    )
    assert mixture.expected_source_tokens == pytest.approx(
        {"absent": 0, "books": books[2], "crawl": crawl[2]}
    )
    assert mixture.expected_tokens == pytest.approx(
        {name: languages[name] * budget for name in languages}, rel=0.002
    )


def test_tempered_weights_equal_square_root_of_source_size(frame):
    rows = [("crawl", "x" * 450)] * 2 + [
        ("books", "é" * 50),
        ("tiny", "x"),
        ("blank", None),
        (None, "x" * 500),
    ]
    docs = with_clashing_columns(frame(rows, "source string, text string"))
    assert dict(tempered_weights(docs).collect()) == {
        "crawl": 30,
        "books": 10,
        "tiny": 1,
    }
    assert tempered_weights(docs.limit(0)).collect() == []


@pytest.mark.parametrize("shuffled", [False, True])
def test_tempering_handles_skewed_source_sizes(frame, monkeypatch, shuffled):
    if shuffled:
        monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 0)
    sizes = {"hot": 225} | {f"small-{number}": 1 + number % 2 for number in range(300)}
    sources = [name for name, size in sizes.items() for _ in range(size)]
    docs = frame(
        [(doc_id, "word " * 20, name) for doc_id, name in enumerate(sources)],
        f"{DOCS_SCHEMA}, source string",
    )
    classifier = DomainClassifier.fit(docs, frame([], "doc_id bigint, domain string"))
    rates_df = mix_domains(
        docs.coalesce(2), classifier, {}, source_weights=tempered_weights(docs)
    ).rates
    total_weight = sum(size**0.5 for size in sizes.values())
    expected = {
        name: len(sources) * size**0.5 / total_weight for name, size in sizes.items()
    }
    assert dict(rates_df.groupBy("source").sum("rate").collect()) == pytest.approx(
        expected, rel=0.005
    )


def test_rates_stay_within_bounds_for_infeasible_target(docs, classifier):
    rates_df = mix_domains(
        docs.filter("doc_id < 900"), classifier, {"fr": 1}, max_rate=2
    ).rates
    assert set(rows_of(rates_df, "domain", "round(rate, 2)")) == {
        ("de", 0),
        ("en", 0),
        ("fr", 2),
    }


def test_corpus_is_not_resampled_without_labels(frame):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, "long " * 300_000),
    ]
    docs = with_clashing_columns(frame(rows, DOCS_SCHEMA))
    classifier = DomainClassifier.fit(docs, frame([], "doc_id bigint, domain string"))
    actual = rows_of(
        mix_domains(docs, classifier, {"en": 1}).rates, "doc_id", "domain", "copies"
    )
    assert actual == [(doc_id, "unknown", int(bool(text))) for doc_id, text in rows]
