"""Scoreboards read by format name, against a made-up feed that notes each request."""

from courtline.sources.scoreboard_source import ScoreboardSource


def _source(log):
    def answer(url, params, timeout):
        with open(log, "a") as f:
            f.write(params["dates"] + "\n")
        return (503, "") if params["dates"] == "20250102" else (200, "{}")

    class MadeUpFeed(ScoreboardSource):
        transport = staticmethod(answer)

    return MadeUpFeed


def _options(reader, start, end):
    return reader.format("scoreboards").options(baseUrl="https://feed.invalid", startDate=start, endDate=end,
                                                retries="0", retryDelay="0")


def test_range_of_days(spark, tmp_path):
    spark.dataSource.register(_source(str(tmp_path / "log")))
    rows = _options(spark.read, "2024-12-31", "2025-01-02").load().collect()
    assert sorted((r.game_day, r.payload, r.error, r.attempts) for r in rows) == [
        ("20241231", "{}", None, 1), ("20250101", "{}", None, 1), ("20250102", None, "HTTPError: 503", 1)]
    assert _options(spark.read, "2025-01-02", "2025-01-01").load().count() == 0


def test_restarted_stream_asks_for_no_day_twice(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    spark.dataSource.register(_source(log))
    for end in ("2025-01-02", "2025-01-02", "2025-01-04"):
        query = (_options(spark.readStream, "2025-01-01", end).load().writeStream.format("parquet")
                 .option("checkpointLocation", str(tmp_path / "chk")).trigger(availableNow=True).start(out))
        query.awaitTermination(60)
        query.stop()
    days = ["20250101", "20250102", "20250103", "20250104"]
    with open(log) as f:
        assert sorted(f.read().split()) == days
    assert sorted(r.game_day for r in spark.read.parquet(out).collect()) == days
