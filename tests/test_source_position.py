from lakemirror.shop import SNAPSHOT_LSN
from lakemirror.sources.source import Source
from tests.comparing import rows_of
from tests.datasets import change, write_dataset


def test_changes_after_until_lsn_are_not_decoded(spark, tmp_path):
    feed = [
        change(offset, "categories", "U", 1, name=f"name {offset}")
        for offset in (3, 1, 2)
    ]
    source = Source(spark, write_dataset(tmp_path, change_feed=feed)).decoded(
        "categories", until_lsn=SNAPSHOT_LSN + 2
    )
    assert rows_of(source.live("categories"), "name") == [("name 2",)]
    assert (
        spark.read.parquet(*source.change_versions("categories").inputFiles()).count()
        == 2
    )
