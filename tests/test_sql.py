"""Queries compared with DuckDB statements of the same rules."""

import pyarrow as pa
import pytest

from skyledger.operators import itineraries as I
from skyledger.operators import rankings as R
from skyledger.plans import itineraries as PI
from skyledger.plans import messages as PM
from skyledger.plans import rankings as PR
from skyledger.plans.inputs import flights_from_topic
from skyledger.sources.tables import table_path
from tests.duck import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_queries_match_sql(spark, tables, scale):
    views = {"flight_csv_lines": table_path(tables[scale], "flight_csv_lines")}
    assert_same(PM.read_flight_csv(spark, tables[scale]), PM.READ_FLIGHT_CSV_SQL, views)
    assert_same(PM.flight_csv_rejects(spark, tables[scale]), PM.FLIGHT_CSV_REJECTS_SQL, views)
    assert_same(PR.rankings_from_csv(spark, tables[scale]), PR.RANKINGS_FROM_CSV_SQL, views)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def typed(request, spark, tables):
    flights = flights_from_topic(spark, tables[request.param])
    arrow = pa.Table.from_pylist([r.asDict() for r in flights.collect()])
    return flights, {"typed_flights": arrow}


def test_rankings_match_sql(typed):
    flights, views = typed
    assert_same(R.weekday_ranking(flights), PR.WEEKDAY_RANKING_SQL, views)
    assert_same(R.carrier_ranking(flights), PR.CARRIER_RANKING_SQL, views)
    assert_same(R.top_carriers_by_origin(flights), PR.TOP_CARRIERS_BY_ORIGIN_SQL, views)
    assert_same(R.top_dests_by_origin(flights), PR.TOP_DESTS_BY_ORIGIN_SQL, views)
    assert_same(R.top_carriers_by_route(flights), PR.TOP_CARRIERS_BY_ROUTE_SQL, views)
    assert_same(R.mean_delay_by_route_carrier(flights), PR.MEAN_DELAY_BY_ROUTE_CARRIER_SQL, views)


def test_itineraries_match_sql(typed):
    flights, views = typed
    assert_same(I.best_itineraries(flights), PI.BEST_ITINERARIES_SQL, views)
