import pytest

from lakemirror.jobs.reconciliation.running_check import verify_running_mirror
from lakemirror.sources import source
from tests.datasets import write_dataset


def test_only_probed_tables_are_decoded(spark, tmp_path, monkeypatch):
    def raise_with_table_names(feed, publication, *options):
        raise InterruptedError(", ".join(publication.names))

    monkeypatch.setattr(source, "split_by_table", raise_with_table_names)
    with pytest.raises(InterruptedError, match="^categories, orders, order_items$"):
        verify_running_mirror(spark, write_dataset(tmp_path))
