"""Trip reports against their DuckDB statements, on the small and the irregular tables."""

import pytest

from tests.duck_compare import assert_same_rows, duck
from tripstream.plans import estimates, graphs, trip_reports

TRIP_REPORTS = [
    "trip_quality_report", "quarantine_trips", "dedupe_trips", "late_trip_records", "od_matrix",
    "borough_daily_revenue", "tip_rate_by_zone", "payment_mix_by_vendor", "trip_duration_histogram",
    "speed_outliers", "trips_in_progress", "weekday_hour_profile", "fare_consistency_check",
    "top_zones_by_revenue", "zone_rolling_revenue", "zone_hourly_demand", "od_median_duration",
]


@pytest.mark.parametrize("name", TRIP_REPORTS)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_trip_report_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    sql = getattr(trip_reports, name.upper() + "_SQL")
    assert_same_rows(getattr(trip_reports, name)(spark, folder), duck(folder), sql, abs_tol=1e-6)


def test_components_match_sql(spark, small):
    assert_same_rows(graphs.od_graph_components(spark, small), duck(small), graphs.OD_GRAPH_COMPONENTS_SQL)


def _exact_trip_durations(con):
    return con.execute(
        """
        WITH t AS (SELECT * FROM trip_records QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1),
        b AS (SELECT LocationID, min(borough) AS borough FROM taxi_zones GROUP BY LocationID)
        SELECT b.borough, CAST(floor(epoch_us(tpep_dropoff_datetime) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6) AS BIGINT) AS d
        FROM t JOIN b ON b.LocationID = t.PULocationID
        WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        """
    ).fetchall()


def test_duration_quantiles_within_rank_error(spark, odd):
    by_borough = {}
    for b, d in _exact_trip_durations(duck(odd)):
        by_borough.setdefault(b, []).append(d)
    rows = estimates.approx_duration_quantiles(spark, odd).collect()
    assert len(rows) == 3 * len(by_borough)
    for r in rows:
        values = by_borough[r["borough"]]
        n = len(values)
        assert r["n_trips"] == n
        below = sum(1 for v in values if v < r["duration_s"]) / n
        at_most = sum(1 for v in values if v <= r["duration_s"]) / n
        assert r["duration_s"] in set(values)
        assert below - 0.01 <= r["q"] <= at_most + 0.01


def test_distinct_pairs_within_five_percent(spark, odd):
    exact = dict(
        duck(odd).execute(
            """
            WITH t AS (SELECT * FROM trip_records QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1)
            SELECT CAST(tpep_pickup_datetime AS DATE), count(DISTINCT (PULocationID, DOLocationID)) FROM t
            WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
              AND tpep_pickup_datetime >= TIMESTAMP '2026-03-01' AND tpep_pickup_datetime < TIMESTAMP '2026-04-01'
            GROUP BY 1
            """
        ).fetchall()
    )
    rows = estimates.approx_distinct_od_pairs(spark, odd).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r["n_pairs_est"] - exact[r["pickup_date"]]) <= 0.05 * exact[r["pickup_date"]]


def test_top_pairs_satisfy_bounds(spark, medium):
    con = duck(medium)
    counts = con.execute(
        """
        WITH t AS (SELECT * FROM trip_records QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1)
        SELECT PULocationID, DOLocationID, count(*) FROM t WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL
        """
    ).fetchall()
    c = {(a, b): n for a, b, n in counts}
    total = sum(c.values())
    twentieth = sorted(c.values(), reverse=True)[19]
    rows = estimates.top_od_pairs_approx(spark, medium).collect()
    got = {(r[0], r[1]): r[2] for r in rows}
    assert len(got) == 20
    for k, est in got.items():
        assert abs(est - c[k]) <= 0.001 * total
        assert c[k] >= twentieth - 0.002 * total
    for k, n in c.items():
        if n > twentieth + 0.002 * total:
            assert k in got


def test_stratified_sample_sizes_are_exact(spark, odd):
    import math

    population = duck(odd).execute(
        """
        WITH t AS (SELECT DISTINCT trip_id, PULocationID FROM trip_records),
        b AS (SELECT LocationID, min(borough) AS borough FROM taxi_zones GROUP BY LocationID)
        SELECT b.borough, count(*) FROM t JOIN b ON b.LocationID = t.PULocationID GROUP BY 1
        """
    ).fetchall()
    rows = estimates.sample_trips_by_borough(spark, odd).collect()
    ids = [r["trip_id"] for r in rows]
    assert len(ids) == len(set(ids))
    got = {}
    for r in rows:
        got[r["borough"]] = got.get(r["borough"], 0) + 1
    assert got == {b: math.ceil(0.01 * n) for b, n in population}
