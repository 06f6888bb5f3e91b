"""Test the jobs and the pipeline against the sample corpus, injected test cases and empty tables."""

import html
import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakemirror.frames import parallel_map
from lakemirror.llm import __main__ as command_line
from lakemirror.llm.jobs import reports
from lakemirror.llm.jobs.expected import expected_sql
from lakemirror.llm.jobs.reports import JOBS
from lakemirror.storage.files import materialize
from tests.comparing import assert_same_rows, rows_of
from tests.datasets import write_table
from tests.llm.corpora import prose, with_clashing_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
JOBS_WITH_SQL = (
    reports.near_duplicate_groups,
    reports.exact_duplicate_groups,
    reports.conversation_audit,
    reports.license_report,
    reports.contamination_report,
)


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, shop_dir):
    return dict(
        parallel_map(spark, lambda job: (job, job(spark, shop_dir).toArrow()), JOBS)
    )


@pytest.fixture(scope="module")
def table(shop_dir):
    return lambda name: pq.read_table(Path(shop_dir) / f"{name}.parquet")


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, table, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, table(name))
        expected = pa.table(connection.sql(expected_sql(job)))
    assert_same_rows(results[job].select(expected.column_names), expected)


def test_extracted_text_matches_article_content(results, table):
    text_by_page_id = {
        row["page_id"]: row["text"] for row in results[reports.page_texts].to_pylist()
    }
    for page in table("pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert text_by_page_id[page["page_id"]] == "\n\n".join(filter(None, blocks))


def test_selection_and_scores_agree_with_quality_labels(results, table):
    selection_pdf = (
        results[reports.quality_selection]
        .join(table("labels"), "doc_id", join_type="inner")
        .to_pandas()
    )
    assert (selection_pdf["kept"] == selection_pdf["quality"]).mean() > 0.97
    scores_pdf = (
        results[reports.language_model_scores]
        .join(table("labels"), "doc_id", join_type="inner")
        .to_pandas()
    )
    high_quality_scores, low_quality_scores = (
        scores_pdf["score"][scores_pdf["quality"] == quality].to_numpy()
        for quality in (1, 0)
    )
    assert (high_quality_scores[:, None] < low_quality_scores).mean() > 0.9


def test_cli_writes_job_output(spark, shop_dir, results, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["page_texts", "--data", shop_dir, "--output", str(tmp_path / "texts")]
    )
    assert_same_rows(pq.read_table(tmp_path / "texts"), results[reports.page_texts])


def test_empty_input_returns_empty_results_with_same_column_types(
    spark, results, tmp_path
):
    data_dir = write_corpus(tmp_path)
    *empty_results, mixture = parallel_map(
        spark, lambda job: job(spark, data_dir).toArrow(), [*JOBS, corpus_pipeline.run]
    )
    assert [(result.num_rows, result.schema.types) for result in empty_results] == [
        (0, results[job].schema.types) for job in JOBS
    ]
    assert mixture.num_rows == 0


def test_each_stage_removes_only_its_injected_documents(spark, frame, tmp_path):
    rng = Random(1)
    languages = {doc_id: "de" if doc_id % 5 == 0 else "en" for doc_id in range(200)}
    clean_texts = {
        doc_id: " ".join(prose(rng, 100, language))
        for doc_id, language in languages.items()
    }
    clean_texts[199] = " ".join(prose(rng, 5000))
    benchmark_text = " ".join(prose(rng, 30))
    injected_by_stage = {
        "quality": {
            300: None,
            301: "",
            **{doc_id: "### ".join(prose(rng, 100)) for doc_id in range(302, 340)},
        },
        "exact_dedup": {-1: clean_texts[1], -2: clean_texts[2].capitalize()},
        "near_dedup": {400: f"{clean_texts[3]} on", 401: clean_texts[199][:-500]},
        "decontamination": {500: f"{' '.join(prose(rng, 100))} {benchmark_text}"},
    }
    texts = [
        *clean_texts.items(),
        *(pair for cases in injected_by_stage.values() for pair in cases.items()),
    ]
    rows = [
        (doc_id, text, languages.get(doc_id), None, None)
        for doc_id, text in [*texts, texts[7], (None, clean_texts[8])]
    ]
    labels = [
        (doc_id, int(doc_id < 200), 0) for doc_id in [*range(100), *range(302, 320)]
    ]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_text)])

    docs_df = input_df = with_clashing_columns(frame(rows, SCHEMAS["documents"]))
    expected_ids = {doc_id for doc_id, _ in texts}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_ids -= injected_by_stage[name].keys()
        assert docs_df.columns == input_df.columns
        assert {
            doc_id for (doc_id,) in rows_of(docs_df, "doc_id")
        } == expected_ids, name
    assert docs_df.count() == len(clean_texts)

    mix_rates_df = (
        mix_stage(spark, docs_df, data_dir)
        .where("doc_id <> 199")
        .groupBy("mix_domain", "lang")
        .agg({"mix_rate": "avg"})
    )
    [(_, _, german_rate), (_, _, english_rate)] = rows_of(mix_rates_df)
    assert (german_rate, english_rate) == pytest.approx(
        (24_900 / 3 / 4000, 24_900 * 2 / 3 / 20_900), rel=0.01
    )
