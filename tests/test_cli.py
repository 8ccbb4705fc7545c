"""The command line runs a backfill and a daily run into an output folder."""

from __future__ import annotations

import datetime as dt

from playledger import config
from playledger.__main__ import main
from playledger.sources.store import read_output, stored_weeks


def test_cli_backfill_then_daily(spark, data_dir, tmp_path, capsys):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "reports")
    main(["backfill", "--input", root, "--out", out, "--start", "2024-12-02", "--end", "2024-12-15"])
    assert "report rows stored" in capsys.readouterr().out
    weeks = {dt.date(2024, 12, 2), dt.date(2024, 12, 9)}
    assert stored_weeks(spark, out, config.WEEKLY_REPORTING) == weeks
    before = read_output(spark, out, config.WEEKLY_REPORTING).count()
    main(["daily", "--input", root, "--out", out, "--ds", "2024-12-12"])
    assert "week of 2024-12-12" in capsys.readouterr().out
    assert read_output(spark, out, config.WEEKLY_REPORTING).count() == before


def test_cli_stream_ingest_once(spark, data_dir, tmp_path):
    from playledger.sources.tables import read_table
    from playledger.streaming.listens import read_ingested

    listens = read_table(spark, f"{data_dir}/sf0.001", config.LISTEN_EVENTS)
    source = str(tmp_path / "source")
    listens.write.partitionBy("shard_date").parquet(source)
    out = str(tmp_path / "ingested")
    main(["stream-ingest", "--source", source, "--out", out, "--checkpoint", str(tmp_path / "ckpt"), "--once"])
    assert read_ingested(spark, out).count() == listens.count()
