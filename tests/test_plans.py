"""Physical plans: broadcast dimension joins, pruned scans, pushed filters, no Python evaluation."""

from tripstream.plans import ping_reports, trip_reports


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_scan_reads_only_needed_columns(spark, small):
    plan = _plan(trip_reports.od_matrix(spark, small))
    scan = [line for line in plan.splitlines() if "trip_records" in line and "ReadSchema" in line][0]
    assert "fare_amount" not in scan and "passenger_count" not in scan and "total_amount" in scan


def test_slices_push_filters_into_the_scan(spark, small):
    plan = _plan(ping_reports.order_by_second(spark, small))
    assert "PushedFilters: [IsNotNull(day_of_week), IsNotNull(hour), IsNotNull(minute), EqualTo(day_of_week,6), EqualTo(hour,21), EqualTo(minute,41)]" in plan
