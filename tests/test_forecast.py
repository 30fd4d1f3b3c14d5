"""Cost forecasts beat repeating the last weeks, and never look ahead."""

import pytest
from pyspark.sql import functions as F

from submetrics.functions import as_ts
from submetrics.operators.forecast import forecast_subscriber_cost
from submetrics.sources.tables import load_tables
from tests.compare import duck_rows
from tests.conftest import data_dir

COSTS = """
WITH payer AS (
    SELECT DISTINCT user_account_id FROM subscription JOIN plan_price USING (plan_price_id) JOIN plan USING (plan_id)
    WHERE lower(plan_name) <> 'free' AND plan_start_date <= TIMESTAMP '2024-10-01' AND plan_end_date > TIMESTAMP '2024-10-01'
), request AS (SELECT DISTINCT ai_request_id, user_account_id, request_time AS t, 0.01 + context_length * 0.00001 AS cost FROM ai_request)
SELECT user_account_id,
       coalesce(sum(cost) FILTER (WHERE t >= TIMESTAMP '2024-10-01' AND t < TIMESTAMP '2024-10-29'), 0),
       coalesce(sum(cost) FILTER (WHERE t >= TIMESTAMP '2024-09-03' AND t < TIMESTAMP '2024-10-01'), 0)
FROM payer LEFT JOIN request USING (user_account_id) GROUP BY 1
"""


@pytest.mark.parametrize("scale,allowed", [("sf0.01", 1.1), ("sf0.1", 0.95)])
def test_forecast_beats_last_weeks(spark, scale, allowed):
    want = {user: (actual, before) for user, actual, before in duck_rows(data_dir(scale), COSTS)}
    got = forecast_subscriber_cost(load_tables(spark, data_dir(scale))).collect()
    assert {r.user_account_id: r.actual_cost for r in got} == {user: actual for user, (actual, _) in want.items()}
    assert len(got) == len(want)
    error = sum(abs(r.forecast_cost - float(r.actual_cost)) for r in got)
    assert error <= allowed * float(sum(abs(actual - before) for actual, before in want.values()))
    if scale == "sf0.1":
        total = float(sum(r.actual_cost for r in got))
        assert abs(sum(r.forecast_cost for r in got) - total) <= 0.3 * total


def test_later_requests_change_no_forecast(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    past = t.replace(ai_request=t.ai_request.filter(F.col("request_time") < as_ts("2024-10-01")))
    forecasts = [{r.user_account_id: round(r.forecast_cost, 9) for r in forecast_subscriber_cost(tables).collect()} for tables in (t, past)]
    assert forecasts[0] and forecasts[0] == forecasts[1]
