from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from lakemirror.operators.versions import latest, live, get_live_rows_as_of
from tests.comparing import rows_of
from tests.datasets import START

SCHEMA = "id bigint, label string, amount int, _version bigint, _is_deleted boolean"

writes = st.lists(
    st.tuples(
        st.integers(-2, 2),
        st.none() | st.sampled_from(["", "a", "b"]),
        st.none() | st.integers(0, 3),
        st.booleans(),
    ),
    max_size=25,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(writes=writes, shuffler=st.randoms(use_true_random=False))
def test_live_rows_match_replay_despite_reordering_duplicates_and_compaction(
    frame, writes, shuffler
):
    versions = [
        (key, label, amount, lsn, deleted)
        for lsn, (key, label, amount, deleted) in enumerate(writes)
    ]
    latest_by_key = {version[0]: version for version in versions}
    delivered_rows = versions + versions[::3]
    shuffler.shuffle(delivered_rows)
    early_df = frame(delivered_rows[::2], SCHEMA)
    late_df = frame(delivered_rows[1::2], SCHEMA)
    partially_compacted_df = latest(early_df, "id").unionByName(late_df)
    assert rows_of(live(partially_compacted_df, "id")) == sorted(
        row for row in latest_by_key.values() if not row[-1]
    )


def test_null_overwrites_earlier_value(frame):
    versions = frame([(1, "old", 5, 1, False), (1, None, None, 2, False)], SCHEMA)
    assert rows_of(latest(versions, "id")) == [(1, None, None, 2, False)]


def test_value_filter_does_not_return_superseded_versions(frame):
    versions = frame(
        [
            (1, "paid", 5, 1, False),
            (1, "cancelled", 5, 2, False),
            (2, "paid", 5, 3, False),
            (2, None, None, 4, True),
        ],
        SCHEMA,
    )
    assert live(versions, "id").filter("label = 'paid'").isEmpty()
    assert rows_of(latest(versions, "id").filter("_is_deleted"), "id") == [(2,)]


def test_as_of_query_excludes_changes_committed_exactly_at_cutoff(frame):
    rows = [
        (1, 0, False, None),
        (1, 5, False, START),
        (1, 6, True, START + timedelta(days=1)),
    ]
    versions = frame(
        rows, "id bigint, _version bigint, _is_deleted boolean, _committed_at timestamp"
    )
    cutoffs = [START + timedelta(days=days) for days in range(3)]
    assert rows_of(
        get_live_rows_as_of(versions, "id", cutoffs), "cutoff", "_version"
    ) == [(cutoffs[0], 0), (cutoffs[1], 5)]
