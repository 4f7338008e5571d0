"""Physical plan shapes: built-in expressions only, no single-task gathering of
whole tables, and projections that reach the scan."""

import pytest

from courtline.plans import feed as P
from courtline.plans import modeling as M
from courtline.plans import reports as R

JOBS = {
    "game_stats": R.game_stats, "standings": R.standings, "season_board": R.season_board,
    "game_list": R.game_list, "play_log": R.play_log, "warehouse_overview": R.warehouse_overview,
    "training_frame": M.training_frame, "roc_auc": M.roc_auc, "split_games": M.split_games,
    "latency_summary": M.latency_summary, "model_scorecard": M.model_scorecard,
    "normalize_plays": P.normalize_plays, "correction_diff": P.correction_diff,
}


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_single_partition(spark, mid_dir, name):
    plan = executed_plan(JOBS[name](spark, mid_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "PythonUDF"):
        assert marker not in plan, marker
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # allowed only when each task sends one partial aggregate row, a bounded
            # top-k, or the per-partition counts of a numbering (one row per partition)
            below = lines[i + 1] if i + 1 < len(lines) else ""
            bounded = ("partial_" in below or "TakeOrdered" in below or "LocalLimit" in below
                       or "HashAggregate(keys=[_slice" in below)
            assert bounded, below


def test_scan_reads_only_needed_columns(spark, mid_dir):
    plan = M.eligibility_breakdown(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "raw_json" not in plan and "text" not in plan.replace("context", "")


def test_one_game_filter_reaches_both_scans(spark, mid_dir):
    df = R.play_log(spark, mid_dir, "400000000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [IsNotNull(game_id), EqualTo(game_id,400000000)") >= 2


def test_one_game_page_reads_one_game(spark, mid_dir):
    df = R.game_detail(spark, mid_dir, "400000000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("EqualTo(game_id,400000000)" in line for line in scans)


def test_game_measures_build_the_play_log_once(spark, mid_dir):
    plan = R.game_stats(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("/predictions.parquet" in line for line in scans) <= 2  # store and latest model
    assert sum("/plays.parquet" in line for line in scans) <= 2  # log and lead changes


def test_lead_changes_scan_once(spark, mid_dir):
    plan = executed_plan(R.lead_changes(spark, mid_dir))
    assert "rangepartitioning" not in plan
