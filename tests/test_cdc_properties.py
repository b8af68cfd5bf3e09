"""Change-log operators against brute force on random small logs.

Logs are made up by the test: a few keys, sync times drawn from a small
range so that ties are common, change ids, delete flags that may be NULL,
exact repeats, and a payload value that may be NULL.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators import cdc

SCHEMA = "k string, v string, _synced_at timestamp, _deleted boolean, _change_id string"
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.one_of(st.none(), st.sampled_from(["x", "y", "z"])),
        st.sampled_from([0, 1, 30, 31, 75]),
        st.one_of(st.none(), st.booleans()),
        st.sampled_from(["1", "2", "3"]),
    ),
    max_size=14,
).flatmap(lambda r: st.lists(st.sampled_from(r), max_size=3).map(lambda extra: r + extra) if r else st.just(r))


def order_key(r):
    # (sync, change id, payload with NULL lowest, delete flag with NULL lowest)
    return (r[2], r[4], (r[1] is not None, r[1] or ""), (r[3] is not None, bool(r[3])))


def to_df(spark, log):
    return spark.createDataFrame([(k, v, BASE + dt.timedelta(hours=s), d, c) for k, v, s, d, c in log], SCHEMA)


def brute_latest(log):
    out = {}
    for r in log:
        if r[3] is False and (r[0] not in out or order_key(r) > order_key(out[r[0]])):
            out[r[0]] = r
    return {k: r[1] for k, r in out.items()}


def brute_replica(log):
    out = {}
    for r in log:
        if r[0] not in out or order_key(r) > order_key(out[r[0]]):
            out[r[0]] = r
    return {k: r[1] for k, r in out.items() if r[3] is False}


def brute_history(log):
    versions = sorted(set(log), key=lambda r: (r[0], order_key(r)))
    out = []
    for i, r in enumerate(versions):
        nxt = versions[i + 1] if i + 1 < len(versions) and versions[i + 1][0] == r[0] else None
        if r[3] is False:
            out.append((r[0], r[1], r[2], None if nxt is None else nxt[2]))
    return sorted(out, key=repr)


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(log=rows)
def test_latest_live_version(spark, log):
    got = {r.k: r.v for r in cdc.latest_by_key(to_df(spark, log), "k").collect()}
    assert got == brute_latest(log)


@SETTINGS
@given(log=rows, split=st.integers(0, 20))
def test_replica_in_two_batches_in_either_order(spark, log, split):
    df = to_df(spark, log)
    first, second = to_df(spark, log[:split]), to_df(spark, log[split:])
    expected = brute_replica(log)
    for a, b in ((first, second), (second, first)):
        state = cdc.apply_changes(cdc.apply_changes(None, a, ["k"]), b, ["k"])
        assert {r.k: r.v for r in cdc.visible(state).collect()} == expected
    assert {r.k: r.v for r in cdc.visible(cdc.winning_versions(df, "k")).collect()} == expected


def hours(t):
    return None if t is None else int((t.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds() // 3600)


@SETTINGS
@given(log=rows, method=st.sampled_from(["split", "window"]))
def test_history(spark, log, method):
    history = cdc.scd2_history(to_df(spark, log), "k", method)
    got = sorted(((r.k, r.v, hours(r.valid_from), hours(r.valid_to)) for r in history.collect()), key=repr)
    assert got == brute_history(log)
