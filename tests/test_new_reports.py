"""Report cards, feature drift and training artifacts on hand-worked rows."""

import datetime as dt

from courtline.functions.features import FEATURES
from courtline.operators.artifacts import training_artifacts
from courtline.operators.evaluation import feature_drift
from courtline.operators.reports import report_cards
from courtline.schemas import ARTIFACT_FILES, TRAINING_RUNS


def _rows(spark, values):
    return spark.createDataFrame([(float(v),) * 12 for v in values],
                                 ", ".join(f"{f} double" for f in FEATURES))


def test_drift_is_the_greatest_gap_of_shares(spark):
    rows = feature_drift(_rows(spark, [1, 2, 3, 4]), _rows(spark, [3, 4])).collect()
    assert {r.feature for r in rows} == set(FEATURES)
    assert {tuple(r)[1:] for r in rows} == {(0.5, 2.5, 3.5, 4, 2)}
    rows = feature_drift(_rows(spark, [1, 1]), _rows(spark, [])).collect()
    assert len(rows) == 12 and {tuple(r)[1:] for r in rows} == {(None, 1.0, None, 2, 0)}


def test_cards_are_display_texts(spark):
    schema = ("games long, scored_plays long, avg_swing double, calibration_accuracy double, "
              "roc_auc double, model_path string")
    summary = spark.createDataFrame([(1401, 1093785, 1.0, 0.9812, 0.8375, "m")], schema)
    runs = spark.createDataFrame([], TRAINING_RUNS)
    cards = [tuple(r) for r in report_cards(summary, runs).orderBy("position").collect()]
    assert cards == [
        (1, "Games", "1,401"), (2, "Scored Plays", "1,093,785"), (3, "Calibration", "98.1%"),
        (4, "ROC AUC", "0.838"), (5, "Avg Swing", "100.0%"), (6, "Train Rows", "n/a"),
        (7, "Test Rows", "n/a"), (8, "Log Loss", "n/a"), (9, "Brier Score", "n/a")]


def test_artifact_figures(spark):
    bins = 'bin,samples,gap\r\n"(0.1, 0.2]",12,0.5\r\n"say ""x""",,7\r\n'
    files = [("r1", "training_metrics.json", 1, '{"auc":0.5,"n":3,"t":"9","f":[1],"z":null,"b":true}'),
             ("r2", "training_metrics.json", 2, '{"auc":0.75}'), ("r2", "training_metrics.json", 1, "{}"),
             ("r3", "training_metrics.json", 3, '{"auc":1'), ("r4", "calibration_bins.csv", 1, None),
             ("r1", "calibration_bins.csv", 1, bins), ("r5", "calibration_bins.csv", 1, ""),
             ("r1", "notes.txt", 1, "a,b\nc,1")]
    rows = [(i, run, name, dt.datetime(2025, 1, day), text)
            for i, (run, name, day, text) in enumerate(files)]
    found = training_artifacts(spark.createDataFrame(rows, ARTIFACT_FILES)).collect()
    assert {(r.run_id, r.item, r.measure, r.value, r.previous_value) for r in found} == {
        ("r1", "", "auc", 0.5, None), ("r1", "", "n", 3.0, None), ("r2", "", "auc", 0.75, 0.5),
        ("r1", "(0.1, 0.2]", "samples", 12.0, None), ("r1", "(0.1, 0.2]", "gap", 0.5, None),
        ("r1", 'say "x"', "gap", 7.0, None)}
    assert len(found) == 6
