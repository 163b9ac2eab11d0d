"""One-column isolation forest: its flags obey the contamination share and value consistency."""

import numpy as np
import pytest

from riskloom.operators.isolation import average_path, flag_top_share, forest_profile, isolation_scores
from riskloom.plans.hotel import isolation_outliers


def test_average_path_small_cases():
    assert average_path(1) == 0.0
    assert average_path(2) == 1.0
    assert abs(average_path(256) - 10.2448) < 1e-3


def test_profile_is_a_step_function_of_value():
    rng = np.random.default_rng(3)
    samples = [rng.normal(0, 1, 64) for _ in range(5)]
    cuts, lengths = forest_profile(samples, 64, 42)
    assert np.all(np.diff(cuts) > 0)
    assert lengths.size == cuts.size + 1
    # Far tails isolate faster than the middle.
    mid = lengths[np.searchsorted(cuts, 0.0, side="right")]
    tail = lengths[np.searchsorted(cuts, 8.0, side="right")]
    assert tail < mid


def test_extremes_flagged_in_built_table(spark):
    rng = np.random.default_rng(11)
    vals = list(rng.normal(100, 10, 2000)) + [1000.0, 1500.0, -400.0] + [100.0] * 50
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "k long, x double")
    out = flag_top_share(isolation_scores(df, "k", "x"), "score", 0.1).toPandas()
    assert 0.09 <= out.flagged.mean() <= 0.12
    assert out[out.x.isin([1000.0, 1500.0, -400.0])].flagged.all()
    assert out.groupby("x").flagged.nunique().max() == 1


def test_isolation_outliers_laws(spark, sf_mid):
    pdf = isolation_outliers(spark, sf_mid).toPandas()
    assert pdf.booking_id.is_unique
    assert 0.09 <= pdf.flagged.mean() <= 0.12
    far = (pdf.adr - pdf.adr.median()).abs()
    top = pdf[far >= far.quantile(0.99)]
    assert top.flagged.mean() >= 0.8
    assert pdf.groupby("adr").flagged.nunique().max() == 1
