"""Approximate profiles against exact brute-force answers on the sf0.01 tables."""

import math
import os

from visitflow import jobs


def test_approx_quantiles_within_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    counts = spark.read.parquet(f"{d}/daily_counts.parquet")
    values = {}
    for r in counts.select("clinic_id", "appointment_count").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_daily_count_quantiles(spark, d).collect():
        xs = sorted(values[r["clinic_id"]])
        n = len(xs)
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (r["clinic_id"], p)


def test_approx_top_clinics(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{d}/booking_rows.parquet").select("clinic_id")
    from visitflow.functions import is_null_token, normalize_clinic_id

    exact = {
        r[0]: r[1]
        for r in rows.where(~is_null_token("clinic_id")).groupBy(normalize_clinic_id("clinic_id")).count().collect()
    }
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = jobs.approx_top_clinics(spark, d).collect()
    assert len(got) == min(10, len(exact))
    for r in got:
        assert abs(r["rows_estimate"] - exact[r["clinic_id"]]) <= 0.001 * total
        assert exact[r["clinic_id"]] >= tenth - 0.002 * total
