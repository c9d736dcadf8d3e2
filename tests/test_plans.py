"""Physical-plan properties that the jobs rely on to scale; a change that loses one fails here."""

from eventfuse import jobs
from eventfuse.operators.normalize import normalize_messages
from eventfuse.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalization_has_no_shuffle_and_prunes_columns(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_messages", balance=False)
    p = plan(normalize_messages(raw))
    assert "Exchange" not in p
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in p


def test_first_copies_hash_aggregate(spark, sf_small):
    p = plan(jobs.daily_active_users(spark, sf_small))
    assert "HashAggregate(keys=[value" in p and "SortAggregate(key=[value" not in p


def test_committed_offsets_are_broadcast(spark, sf_small):
    p = plan(jobs.consumer_lag(spark, sf_small))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_failure_lookback_is_split_by_user_and_slot(spark, sf_small):
    p = plan(jobs.compromise_after_failures(spark, sf_small))
    assert "hashpartitioning(user_id" in p and "_slot" in p.split("hashpartitioning(user_id")[1].split(")")[0]
    assert p.count("MapInArrow") == 1


def test_multi_branch_reports_decode_once(spark, sf_small):
    for fn in (jobs.sessionize_by_gap, jobs.impossible_travel, jobs.login_anomaly_scores):
        assert "MapInArrow" not in plan(fn(spark, sf_small))
