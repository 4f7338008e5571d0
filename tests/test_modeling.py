"""Model-input and evaluation jobs against their reference SQL."""

import pytest

from courtline.operators.sql import reference_sql
from courtline.plans import modeling as M
from tests.compare import assert_same, duck, rows_of_spark

EXACT = {
    "eligible_plays": M.eligible_plays,
    "eligibility_breakdown": M.eligibility_breakdown,
    "play_features": M.play_features,
    "validate_states": M.validate_states,
    "state_features": M.state_features,
    "training_frame": M.training_frame,
    "game_outcomes": M.game_outcomes,
    "split_games": M.split_games,
    "split_sizes": M.split_sizes,
    "training_checks": M.training_checks,
    "calibration_bins": M.calibration_bins,
    "calibration_accuracy": M.calibration_accuracy,
    "brier_score": M.brier_score,
    "log_loss": M.log_loss,
    "roc_auc": M.roc_auc,
    "model_scorecard": M.model_scorecard,
    "latency_summary": M.latency_summary,
    "scoring_backlog": M.scoring_backlog,
    "stale_predictions": M.stale_predictions,
    "compare_models": M.compare_models,
}


@pytest.mark.parametrize("name", sorted(EXACT))
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert_same(EXACT[name](spark, base), base, reference_sql(name))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_binned_auc_within_tolerance(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {r[0]: r for r in duck(base).execute(reference_sql("roc_auc")).fetchall()}
    for model, pos, neg, approx in rows_of_spark(M.roc_auc_binned(spark, base)):
        _, epos, eneg, eauc = exact[model]
        assert (pos, neg) == (epos, eneg)
        assert (approx is None) == (eauc is None)
        if eauc is not None:
            assert abs(approx - eauc) <= 0.005


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_percentiles_within_rank_bound(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    got = M.latency_percentiles_approx(spark, base).collect()
    assert got
    for row in got:
        lat = [r[0] for r in con.execute(
            "SELECT latency_ms FROM request_log WHERE ok AND run_id = ? ORDER BY latency_ms",
            [row.run_id]).fetchall()]
        assert row.successes == len(lat)
        n = len(lat)
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            ranks = [i for i, x in enumerate(lat) if x == v]
            assert ranks and min(abs(r - q * (n - 1)) for r in ranks) <= max(0.01 * n, 0.5)
