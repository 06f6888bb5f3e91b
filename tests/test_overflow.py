"""Test that overflow fields (payload fields with no column) are extracted in a single JSON parse."""

from lakemirror.operators.evolution import overflow
from lakemirror.shop import CATEGORIES
from lakemirror.sources.source import Source
from tests.comparing import rows_of
from tests.datasets import change, write_dataset
from tests.test_plans import get_formatted_plan


def test_payload_with_unknown_fields_is_parsed_once(spark, tmp_path):
    endings = [
        "}",
        ', "category_id": 2}',
        ', "category_id": 9}',
        ', "rank": null, "tags": [1]}',
    ]
    payload = change(0, "categories", "I", 0)["payload"]
    feed = [
        change(key, "categories", "I", key) | {"payload": payload[:-1] + end}
        for key, end in enumerate(endings, 1)
    ]
    valid_df = (
        Source(spark, write_dataset(tmp_path, change_feed=feed))
        .routed()
        .selectExpr("*", "NULL AS reason")
    )
    overflow_df = valid_df.select("row_key", overflow([CATEGORIES]).alias("members"))
    assert rows_of(overflow_df) == [
        (1, None),
        (2, None),
        (3, '{"category_id":9}'),
        (4, '{"rank":null,"tags":[1]}'),
    ]
    assert get_formatted_plan(overflow_df).count("from_json(") == 1
