"""Test point-in-time lag features against a brute-force lookup of each lag."""

from collections import defaultdict
from datetime import date, datetime

from tallycast.functions.months import shift_month
from tallycast.operators.lags import LAGS
from tallycast.operators.releases import add_point_in_time_lags
from tallycast.sources.tables import read_table
from tests.compare import run_sql

POINT_IN_TIME_SQL = """
SELECT market_id, indicator, observation_date,
       coalesce(published_at, TIMESTAMP '1900-01-01'), coalesce(release_id, 0), value
FROM (FROM indicator_history WHERE year(observation_date) < 2019
      UNION ALL BY NAME FROM indicator_releases)
WHERE NOT isnan(value)
"""


def test_lags_use_latest_value_published_as_of_forecast_time(spark, frame, odd_dir):
    series = defaultdict(list)
    for market, indicator, *observation in map(
        dict.values, run_sql(POINT_IN_TIME_SQL, odd_dir).to_pylist()
    ):
        series[market, indicator].append(observation)
    keys = [
        (market, date(2019, month, 1)) for market in range(12) for month in range(2, 13)
    ]
    history_df = read_table(spark, odd_dir, "indicator_history").filter(
        "year(observation_date) < 2019"
    )
    releases_df = read_table(spark, odd_dir, "indicator_releases")
    lags_df = add_point_in_time_lags(
        frame(keys, "market_id bigint, date date"), history_df, releases_df
    )
    rows_by_key = {row[:2]: row for row in lags_df.collect()}
    assert sorted(rows_by_key) == keys
    for (market, month), row in rows_by_key.items():
        as_of, n_carried = datetime(2019, month.month, 15), 0
        for lag in LAGS:
            cutoff = shift_month(month, 1 - lag.months)
            available = [
                obs
                for obs in series[market, lag.column]
                if obs[0] < cutoff and obs[1] <= as_of
            ]
            observation_date, _, _, value = max(
                available, default=[cutoff, None, None, None]
            )
            n_carried += observation_date < shift_month(
                cutoff, -3 if lag.column == "gdp" else -1
            )
            assert row[lag.name] == value
        assert row.carried_lags == n_carried
