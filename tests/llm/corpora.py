"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "en": "th an er in on re st ly",
    "de": "sch ei ung ach zu ver ü ß",
    "fr": "é ou eau ai que ment ç oi",
}

# Column names that the operators use internally.
CLASHING_NAMES = """bucket component_id content copies count domain group_size host in_target keep_id kept key label
    labels log_weight n_words other part position quality rank rate row score shard shingle size spans words""".split()


def prose(rng: Random, n_words: int, language: str = "en") -> list[str]:
    """Generate random words of one to three syllables, so short words repeat often and long words rarely."""
    return [
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("unrelated") for name in CLASHING_NAMES if name not in df.columns}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.toArrow().to_pylist()}
