"""Physical plans: what runs where, and what never appears."""

from skyledger.operators import itineraries as I
from skyledger.operators import rankings as R
from skyledger.operators import tokens as TK
from skyledger.plans.inputs import flights_from_topic, shard_payloads


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_stay_in_the_jvm_and_aggregate_map_side(spark, tables):
    flights = flights_from_topic(spark, tables["sf0.001"])
    for df in (R.top_carriers_by_route(flights), R.carrier_ranking(flights)):
        plan = plan_of(df)
        assert "partial_avg" in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # The full weekday ranking is numbered from a checkpointed, sorted aggregate.
    assert "EvalPython" not in plan_of(R.weekday_ranking(flights))
    assert "WindowGroupLimit" in plan_of(R.top_carriers_by_route(flights))
    assert "TakeOrderedAndProject" in plan_of(R.carrier_ranking(flights))


def test_topic_scan_reads_only_needed_columns(spark, tables):
    flights = flights_from_topic(spark, tables["sf0.001"])
    plan = plan_of(R.top_carriers_by_route(flights))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary>" in scan


def test_itinerary_join_is_keyed_on_hub_and_date(spark, tables):
    flights = flights_from_topic(spark, tables["sf0.001"])
    df = I.best_itineraries(flights)
    plan = plan_of(df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    join = [line for line in plan.split("\n") if "HashJoin" in line or "SortMergeJoin" in line][0]
    assert "date_add" in join and "dest_1" in join
    # Minima are aggregated map-side; no window gathers a route-day into one task.
    assert "partial_min" in plan and "Window" not in plan
    assert "EvalPython" not in plan
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_token_and_hash_work_has_no_python(spark, tables):
    payloads = shard_payloads(spark, tables["sf0.001"])
    for df in (TK.token_counts(TK.split_tokens(payloads)), TK.archive_payloads(payloads),
               TK.hash_collisions(payloads)):
        assert "EvalPython" not in plan_of(df)
    assert "partial_count" in plan_of(TK.token_counts(TK.split_tokens(payloads)))
