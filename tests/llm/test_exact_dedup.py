from hashlib import sha256
from pathlib import Path

import pytest

from lakemirror.llm.dedup.directory import Bucket, HashDirectory
from lakemirror.llm.dedup.exact import exact_duplicates
from tests.comparing import rows_of
from tests.llm.corpora import DOCS_SCHEMA, with_clashing_columns

LONG_TEXT = "Word " * 200_000
TEXTS = [
    None,
    "",
    " ",
    "Tea",
    "TEA",
    "tea ",
    "É",
    "é",
    "Éa",
    "ÉA",
    "\u212a",
    "k",
    LONG_TEXT + "a",
    LONG_TEXT + "A",
    LONG_TEXT + "b",
]
ROWS = list(
    enumerate(
        [*TEXTS, *["a crowd"] * 200, *(f"text {i % 150}" for i in range(200))], -3
    )
)
ROWS += [ROWS[3], ROWS[4], ROWS[5]]


def brute_force():
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(("key_bits", "has_chains"), [(60, False), (7, True)])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    frame, spark, home, key_bits, has_chains
):
    docs_df = with_clashing_columns(frame([*ROWS, (None, "tea")], DOCS_SCHEMA))
    assert (
        rows_of(
            exact_duplicates(
                docs_df, home.path, bucket_bytes=200_000, key_bits=key_bits
            )
        )
        == brute_force()
    )

    entries_df, slots_df = (
        spark.read.parquet((home / name).path) for name in ("buckets", "directory")
    )
    assert rows_of(entries_df, "max(link) > 1", "count(text) > 0") == [
        (has_chains, has_chains)
    ]
    assert slots_df.count().bit_count() == 1 and slots_df.count() > 1
    bucket_files = rows_of(
        entries_df.selectExpr("bucket", "input_file_name()").distinct()
    )
    assert (
        len(bucket_files)
        == len(dict(bucket_files))
        == len({Path(file).name for _, file in bucket_files})
        > 1
    )


def test_directory_splits_only_overflowing_buckets_and_doubles_when_needed():
    directory = HashDirectory.fitting(
        {0: 6, 1: 6, 2: 3, 7: 9}, resolution=3, capacity=10
    )
    assert directory.depth == 3
    assert directory.buckets == [Bucket(0, 3), Bucket(1, 3), Bucket(1, 2), Bucket(1, 1)]
    directory.split(Bucket(1, 1))
    assert (
        directory.depth == 3
        and directory.slots[4:] == [Bucket(2, 2)] * 2 + [Bucket(3, 2)] * 2
    )


def test_directory_depth_is_bounded_for_hot_key():
    assert HashDirectory.fitting({5: 10**12}, resolution=4, capacity=1).depth == 4
