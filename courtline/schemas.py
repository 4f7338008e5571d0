"""Explicit schemas of the warehouse tables and landed feed fetches.

All ids from the feed are strings; all times are UTC timestamps.
"""

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCOREBOARDS = _schema(("fetch_id", L), ("game_day", S), ("fetched_at", TS), ("payload", S))

SUMMARIES = _schema(("fetch_id", L), ("event_id", S), ("fetched_at", TS), ("payload", S),
                    ("error", S))

GAMES = _schema(("game_id", S), ("game_date", TS), ("name", S), ("short_name", S),
                ("status", S), ("home_team_id", S), ("home_team_name", S),
                ("home_team_abbrev", S), ("away_team_id", S), ("away_team_name", S),
                ("away_team_abbrev", S), ("updated_at", TS))

PLAYS = _schema(("game_id", S), ("play_id", S), ("sequence_number", I), ("period", I),
                ("clock_display", S), ("seconds_remaining", I), ("home_score", I),
                ("away_score", I), ("score_margin", I), ("scoring_play", B), ("team_id", S),
                ("play_type_id", S), ("play_type_text", S), ("text", S), ("raw_json", S),
                ("updated_at", TS))

PREDICTIONS = _schema(("game_id", S), ("play_id", S), ("model_path", S),
                      ("home_win_probability", D), ("scored_at", TS))

TRAINING_RUNS = _schema(("run_id", S), ("created_at", TS), ("model_path", S),
                        ("train_games", I), ("test_games", I), ("train_rows", I),
                        ("test_rows", I), ("brier_score", D), ("log_loss", D), ("roc_auc", D),
                        ("calibration_accuracy", D), ("metrics_json", S))

INGEST_RUNS = _schema(("run_id", S), ("started_at", TS), ("finished_at", TS), ("source", S),
                      ("requested_events", I), ("successful_events", I), ("total_plays", I),
                      ("status", S), ("error", S))

GAME_STATES = _schema(("request_id", L), ("received_at", TS), ("period", I),
                      ("seconds_remaining", I), ("home_score", I), ("away_score", I),
                      ("scoring_play", B))

REQUEST_LOG = _schema(("run_id", S), ("request_no", I), ("started_at", TS), ("latency_ms", D),
                      ("ok", B), ("status_code", I))

ARTIFACT_FILES = _schema(("file_id", L), ("run_id", S), ("file_name", S), ("written_at", TS),
                         ("content", S))

#: Summary fetches an ingest run could not load, with the reason, per run.
QUARANTINE = _schema(("run_id", S), ("fetch_id", L), ("event_id", S), ("reason", S),
                     ("error", S), ("quarantined_at", TS))

#: Newest probability of each play of a running game, with the fetch it comes from.
LIVE_PREDICTIONS = _schema(("game_id", S), ("play_id", S), ("model_path", S), ("sequence_number", I),
                           ("seconds_remaining", I), ("score_margin", I), ("home_win_probability", D),
                           ("fetched_at", TS), ("fetch_id", L))

#: Which feed fetch wrote each stored play / game, for order-independent
#: stream merges: (fetched_at, fetch_id, sequence_number) orders versions.
PLAY_VERSIONS = _schema(("game_id", S), ("play_id", S), ("fetched_at", TS), ("fetch_id", L),
                        ("sequence_number", I))
GAME_VERSIONS = _schema(("game_id", S), ("fetched_at", TS), ("fetch_id", L))

TABLES = {
    "scoreboards": SCOREBOARDS,
    "summaries": SUMMARIES,
    "games": GAMES,
    "plays": PLAYS,
    "predictions": PREDICTIONS,
    "training_runs": TRAINING_RUNS,
    "ingest_runs": INGEST_RUNS,
    "game_states": GAME_STATES,
    "request_log": REQUEST_LOG,
    "artifact_files": ARTIFACT_FILES,
}

#: Stored play columns in table order, without the write timestamp.
PLAY_COLUMNS = [f.name for f in PLAYS.fields if f.name != "updated_at"]
#: Stored game columns in table order, without the write timestamp.
GAME_COLUMNS = [f.name for f in GAMES.fields if f.name != "updated_at"]
