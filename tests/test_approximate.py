"""The approximate queries against brute-force exact answers at sf0.01."""

import numpy as np

from accessrisk.plans import catalog as C


def test_approx_percentile_risk_within_stated_error(spark, sf_dir):
    exact = C.percentile_risk(spark, sf_dir).toPandas().set_index("event_id")
    approx = C.approx_percentile_risk(spark, sf_dir).toPandas().set_index("event_id")
    scores = C.saved_model_scores(spark, sf_dir).toPandas().set_index("event_id")
    both = exact.join(approx, lsuffix="_exact", rsuffix="_approx").join(scores)
    p_exact = (both["base_risk_exact"] / 100.0) ** (1 / 2.5)
    p_approx = (both["base_risk_approx"] / 100.0) ** (1 / 2.5)
    assert (p_exact - p_approx).abs().max() < 0.001
    assert ((both["base_risk_approx"] > 0) & (both["base_risk_approx"] <= 100)).all()
    ordered = both.sort_values("anomaly_score")
    assert (np.diff(ordered["base_risk_approx"].to_numpy()) >= -1e-12).all()
    assert (ordered.groupby("anomaly_score")["base_risk_approx"].nunique() == 1).all()
    assert (both["ml_score_approx"] == np.round(both["base_risk_approx"], 2)).mean() > 0.999


def test_approx_quartiles_within_rank_tolerance(spark, sf_dir):
    approx = C.approx_describe_features(spark, sf_dir).toPandas().set_index("column_name")
    exact = C.describe_features(spark, sf_dir).toPandas().set_index("column_name")
    feats = C.event_features(spark, sf_dir).toPandas()
    for name, row in approx.iterrows():
        values = np.sort(feats[name].dropna().astype(float).to_numpy())
        n = len(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = row[col]
            assert v in set(values)
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right") - 1
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
        for col in ("count", "mean", "std", "min", "max"):
            assert row[col] == exact.loc[name, col]
