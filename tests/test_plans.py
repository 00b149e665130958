"""Physical plans: what must be summed before a join on a skewed key."""

import os
import re

from staylens import jobs


def test_stays_are_summed_before_joining_subscribed_hotels(spark, data_root):
    """A busy hotel enters the join with a row per pair of dates, not per booking."""
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        days = jobs.subscription_days(spark, os.path.join(data_root, "sf0.001"))
        plan = days._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    lines = plan.splitlines()
    depth = lambda line: len(re.match(r"[ :+-]*", line)[0])
    semi = next(n for n, line in enumerate(lines) if "Join LeftSemi" in line and any(
        "Aggregate [hotel_id" in x and "checkin" in x and "checkout" in x
        for x in lines[n + 1 : n + 4] if depth(x) > depth(line)
    ))
    assert semi >= 0


def test_forms_of_all_hotels_codes_are_not_broadcast(spark, data_root):
    slips = jobs.sheet_code_slips(spark, os.path.join(data_root, "odd"))
    plan = slips._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [form#" in plan and "BroadcastHashJoin [form#" not in plan
