"""Physical plans keep the properties the jobs rely on at scale."""

import re

from fleetpulse.operators import codec
from fleetpulse.operators.state import ARRIVAL, EVENT_TIME, latest_state
from fleetpulse.plans import state, stored
from fleetpulse.sources.log import read_log


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_state_shuffles_once_without_python(spark, data_dir):
    log = read_log(spark, f"{data_dir}/sf0.001/signal_log.parquet")
    for order in (ARRIVAL, EVENT_TIME):
        plan = plan_of(latest_state(codec.decode(log), order))
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
        assert "partial_max" in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_each_record_is_parsed_once(spark, data_dir):
    log = read_log(spark, f"{data_dir}/sf0.001/signal_log.parquet")
    plan = codec.decode(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_merges_fold_stored_rows_in_the_same_shuffle(spark, data_dir):
    plan = plan_of(state.state_reconcile(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_key_lookups_reach_the_parquet_scan(spark, data_dir):
    plan = plan_of(stored.lookup_state(spark, f"{data_dir}/sf0.001", "7781"))
    assert "PushedFilters: [IsNotNull(did), EqualTo(did,7781)]" in plan
    assert "Exchange" not in plan
