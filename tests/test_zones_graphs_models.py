"""Zone geometry reports, point-in-zone joins, graph ranks, clustering and the fare fit, against brute force."""

import json
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripstream.plans import graphs, models, zone_reports


def _polys(text):
    try:
        g = json.loads(text)
    except (TypeError, ValueError):
        return None, None
    if g.get("type") == "Polygon":
        return "Polygon", [g["coordinates"]]
    if g.get("type") == "MultiPolygon":
        return "MultiPolygon", g["coordinates"]
    return None, None


def _signed(r):
    return sum(ax * by - bx * ay for (ax, ay, *_), (bx, by, *_) in zip(r, r[1:])) / 2


def _region(polys):
    """Area and moments of an outline in exact fractions."""
    area = mx = my = Fraction(0)
    for poly in polys:
        for i, own in enumerate(poly):
            r = [(Fraction(x), Fraction(y)) for x, y, *_ in own]
            a = _signed(r)
            sign = (1 if a > 0 else -1) * (1 if i == 0 else -1)
            area += sign * a
            cx = sum((ax + bx) * (ax * by - bx * ay) for (ax, ay, *_), (bx, by, *_) in zip(r, r[1:])) / 6
            cy = sum((ay + by) * (ax * by - bx * ay) for (ax, ay, *_), (bx, by, *_) in zip(r, r[1:])) / 6
            mx += sign * cx
            my += sign * cy
    return area, mx, my


def test_zone_quality_and_bounds(spark, odd):
    zones = pq.read_table(f"{odd}/taxi_zones.parquet").to_pylist()
    per_id = {}
    for z in zones:
        per_id[z["LocationID"]] = per_id.get(z["LocationID"], 0) + 1
    report = {(r["LocationID"], r["zone"]): r for r in zone_reports.zone_quality_report(spark, odd).collect()}
    bounds = {(r["LocationID"], r["zone"]): r for r in zone_reports.zone_bounds(spark, odd).collect()}
    assert len(report) == len(zones)
    for z in zones:
        key = (z["LocationID"], z["zone"])
        kind, polys = _polys(z["geometry"])
        r = report[key]
        assert r["geometry_type"] == kind and r["n_features"] == per_id[z["LocationID"]]
        if kind is None:
            assert r["problem"] == "no_geometry" and r["area"] is None and key not in bounds
            continue
        area, mx, my = _region(polys)
        assert r["n_parts"] == len(polys)
        assert r["n_rings"] == sum(len(p) for p in polys)
        assert r["n_vertices"] == sum(len(rg) for p in polys for rg in p)
        assert r["area"] == pytest.approx(float(area), rel=1e-11, abs=1e-15)
        expected_problem = "zero_area" if r["area"] == 0 else ("repeated_id" if per_id[z["LocationID"]] > 1 else None)
        assert r["problem"] == expected_problem
        b = bounds[key]
        xs = [v[0] for p in polys for rg in p for v in rg]
        ys = [v[1] for p in polys for rg in p for v in rg]
        assert (b["min_lon"], b["max_lon"], b["min_lat"], b["max_lat"]) == (min(xs), max(xs), min(ys), max(ys))
        if area > 1e-12:
            assert b["centroid_lon"] == pytest.approx(float(mx / area), abs=1e-11)
            assert b["centroid_lat"] == pytest.approx(float(my / area), abs=1e-11)
        else:
            assert b["centroid_lon"] is None


def _inside(px, py, polys):
    c = 0
    for poly in polys:
        for r in poly:
            for (ax, ay, *_), (bx, by, *_) in zip(r, r[1:]):
                if (ay > py) != (by > py) and px < ax + (py - ay) * (bx - ax) / (by - ay):
                    c += 1
    return c % 2 == 1


def test_point_in_zone_matches_ray_casting(spark, small):
    zones = [(z["LocationID"], _polys(z["geometry"])[1]) for z in pq.read_table(f"{small}/taxi_zones.parquet").to_pylist()]
    pings = pq.read_table(f"{small}/gps_pings.parquet").to_pylist()[:400]
    got = {}
    for r in zone_reports.ping_zone_assignment(spark, small).collect():
        got.setdefault((r["trip_id"], r["seq"], r["timestamp"].replace(tzinfo=None)), []).append(r["LocationID"])
    expected = {}
    for p in pings:
        hits = [lid for lid, polys in zones if polys and _inside(p["lon"], p["lat"], polys)] or [None]
        expected.setdefault((p["trip_id"], p["seq"], p["timestamp"].replace(tzinfo=None)), []).extend(hits)
    for k, v in expected.items():
        assert sorted(got[k], key=str) == sorted(v, key=str)


def _flows(folder):
    return duckdb.sql(
        f"""WITH t AS (SELECT * FROM '{folder}/trip_records.parquet' QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1)
        SELECT PULocationID, DOLocationID, count(*) FROM t WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL"""
    ).fetchall()


def test_pagerank_solves_the_linear_system(spark, small):
    rows = _flows(small)
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    ix = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for a, b, c in rows:
        m[ix[a], ix[b]] += c
    w = m.sum(1)
    p = np.where(w[:, None] > 0, m / np.where(w == 0, 1, w)[:, None], 1.0 / len(nodes))
    r = np.linalg.solve(np.eye(len(nodes)) - 0.85 * p.T, np.full(len(nodes), 0.15 / len(nodes)))
    got = {row["LocationID"]: row["rank"] for row in graphs.zone_flow_rank(spark, small).collect()}
    assert set(got) == set(nodes)
    for n in nodes:
        assert got[n] == pytest.approx(r[ix[n]], abs=1e-10)


def test_kmeans_matches_plain_lloyd(spark, medium):
    pings = pq.read_table(f"{medium}/gps_pings.parquet").to_pylist()
    first = {}
    for p in pings:
        if p["seq"] == 0 and p["lon"] is not None and p["lat"] is not None:
            cand = (p["lon"], p["lat"])
            first[p["trip_id"]] = min(first.get(p["trip_id"], cand), cand)
    ids = sorted(first)
    pts = np.array([first[i] for i in ids])
    centres = pts[:8].copy()
    assign = None
    for _ in range(100):
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        new = d.argmin(1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(len(centres)):
            if (assign == k).any():
                centres[k] = pts[assign == k].mean(0)
    got = sorted(models.pickup_hotspots_kmeans(spark, medium).collect(), key=lambda r: r["cluster"])
    for r in got:
        assert r["lon"] == pytest.approx(centres[r["cluster"]][0], abs=1e-9)
        assert r["lat"] == pytest.approx(centres[r["cluster"]][1], abs=1e-9)
        assert r["n_points"] == int((assign == r["cluster"]).sum())


def test_fare_model_matches_least_squares(spark, medium):
    rows = duckdb.sql(
        f"""WITH t AS (SELECT * FROM '{medium}/trip_records.parquet' QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1),
        d AS (SELECT *, floor(epoch_us(tpep_dropoff_datetime) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6) AS d FROM t)
        SELECT trip_distance, d / 60.0, fare_amount FROM d WHERE RatecodeID = 1 AND fare_amount > 0
          AND trip_distance > 0 AND trip_distance <= 100 AND d BETWEEN 60 AND 10800"""
    ).fetchall()
    a = np.array([[1.0, x1, x2] for x1, x2, _ in rows])
    y = np.array([f for _, _, f in rows])
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    got = {r["term"]: r for r in models.fare_model(spark, medium).collect()}
    for i, term in enumerate(["intercept", "distance", "minutes"]):
        assert got[term]["coefficient"] == pytest.approx(coef[i], rel=1e-7, abs=1e-9)
        assert got[term]["n_rows"] == len(rows)


def test_models_produce_held_out_predictions(spark, small):
    tips = models.tip_classifier(spark, small).collect()
    assert tips and all(0.0 <= r["p_tip"] <= 1.0 for r in tips)
    eta = models.eta_model(spark, small).collect()
    assert eta and all(r["estimated_s"] is not None and r["estimated_s"] > 0 for r in eta)
    forecast = models.demand_forecast(spark, small).collect()
    zones = {r["PULocationID"] for r in forecast}
    assert {(r["PULocationID"], r["hour"]) for r in forecast} == {(z, h) for z in zones for h in range(24)}
    assert all(r["forecast_trips"] >= 0 for r in forecast) and any(r["forecast_trips"] > 0 for r in forecast)
    scores = models.trip_anomaly_scores(spark, small).collect()
    assert scores and all(r["score"] >= 0 for r in scores)


def test_arrival_estimates_beat_the_overall_median(spark, medium):
    rows = models.eta_model(spark, medium).collect()
    actual = np.array([r["actual_s"] for r in rows], dtype=float)
    estimate = np.array([r["estimated_s"] for r in rows], dtype=float)
    overall = np.median(actual)
    assert np.abs(actual - estimate).mean() < np.abs(actual - overall).mean()


def test_tip_model_is_no_worse_than_the_majority_guess(spark, medium):
    rows = models.tip_classifier(spark, medium).collect()
    tipped = np.array([r["tipped"] for r in rows])
    predicted = np.array([r["predicted"] for r in rows])
    majority = max(tipped.mean(), 1 - tipped.mean())
    assert (tipped == predicted).mean() >= majority - 0.02


def test_absurd_distances_score_high(spark, medium):
    scores = {r["trip_id"]: r["score"] for r in models.trip_anomaly_scores(spark, medium).collect()}
    absurd = duckdb.sql(
        f"SELECT DISTINCT trip_id FROM '{medium}/trip_records.parquet' WHERE trip_distance >= 1000 AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND fare_amount IS NOT NULL"
    ).fetchall()
    for (trip_id,) in absurd:
        assert scores[trip_id] > 3.0


def test_one_more_trip_changes_an_estimate_only_slightly(spark):
    # A group with a median of 1000 s within a wider one of 500 s.
    estimates = [r[0] for r in spark.range(1, 60).select(models.blended(F.lit(1000.0), F.col("id"), F.lit(500.0), 5)).collect()]
    assert estimates == sorted(estimates)
    assert max(b - a for a, b in zip([500.0, *estimates], estimates, strict=False)) < 100
    assert estimates[-1] > 950
    assert spark.range(1).select(models.blended(F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(500.0), 5)).first()[0] == 500.0
