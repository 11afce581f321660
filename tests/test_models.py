"""The level classifier beats always guessing the most common level on held-out rows; the
imputer fills every missing count and keeps every known one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from facstar.plans.models import facility_level_classifier, staff_count_imputation


def test_classifier_beats_majority(spark, data_dir):
    pred = facility_level_classifier(spark, os.path.join(data_dir, "sf0.01"))
    held = pred.where((F.col("split") == "test") & F.col("facility_level").isin("primary", "secondary", "tertiary"))
    rows = held.collect()
    accuracy = sum(r.facility_level == r.predicted_level for r in rows) / len(rows)
    majority = max(sum(r.facility_level == lvl for r in rows) for lvl in ("primary", "secondary", "tertiary")) / len(rows)
    assert accuracy >= majority


def test_imputation_fills_gaps(spark, data_dir):
    out = staff_count_imputation(spark, os.path.join(data_dir, "sf0.01"))
    assert out.where(F.col("value").isNull()).count() == 0
    assert out.where(~F.col("imputed") & (F.col("value") != F.col("observed"))).count() == 0
