"""Queries whose result is an estimate or a model, checked against their stated tolerance."""

import math

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans.long_star import long_silver_set
from starforge.sources.raw import read_long


def test_distinct_licence_estimates_within_5_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {(r.year, r.month): r.licences_estimate for r in jobs.approx_distinct_licences_by_month(spark, folder).collect()}
    ls = long_silver_set(read_long(spark, folder)).filter(F.col("license").isNotNull())
    exact = ls.groupBy(F.year("inspection_date").alias("y"), F.month("inspection_date").alias("m")).agg(
        F.count_distinct("license").alias("n")
    )
    for r in exact.collect():
        assert abs(est[(r.y, r.m)] - r.n) <= 0.05 * r.n


def test_sample_is_repeatable_and_near_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    a = jobs.sample_inspections_by_zip(spark, folder)
    b = jobs.sample_inspections_by_zip(spark, folder).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
    units = long_silver_set(read_long(spark, folder)).select("inspection_id", "zip").distinct()
    n = {r.zip: r["count"] for r in units.groupBy("zip").count().collect()}
    k = {r.zip: r["count"] for r in a.groupBy("zip").count().collect()}
    for z, total in n.items():
        assert abs(k.get(z, 0) - 0.05 * total) <= 4 * math.sqrt(0.0475 * total) + 1


def test_fail_risk_model_ranks_failures(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = jobs.fail_risk_model(spark, folder)
    units = jobs.models.inspection_units(long_silver_set(read_long(spark, folder)))
    rows = scores.join(units.select("inspection_id", "failed"), "inspection_id").collect()
    if len(rows) < 1000:
        pytest.skip("fewer than 1,000 test units")
    pos = [r.p_fail for r in rows if r.failed == 1.0]
    neg = [r.p_fail for r in rows if r.failed == 0.0]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for x in ranked[i:j] if x[1] == 1)
        i = j
    auc = (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.60
    assert all(0.0 <= r.p_fail <= 1.0 for r in rows)
