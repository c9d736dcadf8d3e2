"""Security, activity and sketch reports compared with brute-force Python over the same events."""

import math
from collections import Counter

import pytest

import brute
from helpers import as_multiset, diff, spark_multiset

from eventfuse import jobs

FAIL = {"connexion_echouee", "login_failure"}
SUCC = {"connexion_reussie", "login_success"}


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def sf_mid(request):
    from conftest import data_root
    import os
    return os.path.join(data_root(), request.param)


def check(df, rows, cols=None):
    cols = cols or df.columns
    got, want = spark_multiset(df, cols), as_multiset(rows, cols)
    assert got == want, diff(got, want)


def test_calendar_fields_ignore_session_time_zone(spark, sf_small):
    # Day and hour buckets are UTC whatever the session's zone is.
    ref = sorted(map(tuple, jobs.hourly_event_counts(spark, sf_small).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = sorted(map(tuple, jobs.hourly_event_counts(spark, sf_small).collect()))
        days = sorted(map(tuple, jobs.daily_active_users(spark, sf_small).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ref
    assert days == sorted(map(tuple, jobs.daily_active_users(spark, sf_small).collect()))


def test_long_chain_of_accounts_is_one_group(spark):
    # Made-up chain: account i shares a device with account i+1, 300 accounts long.
    from pyspark.sql import functions as F

    from eventfuse.plans.graph import linked_account_groups

    rows = [(f"A{i:04d}", f"FP{i:04d}") for i in range(300)] + [(f"A{i + 1:04d}", f"FP{i:04d}") for i in range(299)]
    ev = spark.createDataFrame(rows, "user_id string, device_fingerprint string")
    out = linked_account_groups(ev).agg(F.countDistinct("group_id"), F.min("group_size"), F.count("*")).first()
    assert tuple(out) == (1, 300, 300)


def test_heavy_hitters_with_pruned_summaries(spark):
    # Made-up skewed activity for the test: two heavy users among many light ones, spread
    # over several partitions, with a summary budget small enough to force pruning.
    import random

    from eventfuse.plans.approx import heavy_hitter_users

    rnd = random.Random(7)
    users = ["HOT1"] * 900 + ["HOT2"] * 450 + [f"U{rnd.randrange(400)}" for _ in range(2650)] + [None] * 50
    rnd.shuffle(users)
    ev = spark.createDataFrame([(u,) for u in users], "user_id string").repartition(6)
    got = {r["user_id"]: r["events"] for r in heavy_hitter_users(ev, share=0.1, counters=20).collect()}
    exact = Counter(u for u in users if u is not None)
    n = len(users)
    want = {u: c for u, c in exact.items() if c >= 0.1 * n}
    assert got == want and set(want) == {"HOT1", "HOT2"}
