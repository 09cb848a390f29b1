"""The command line writes a report to a new folder and refuses to replace one."""

import os
import tempfile

import pytest

from tripyard.__main__ import find_report, main


def test_report_writes_new_folder_and_refuses_existing(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "payment_mix")
    main(["report", "payment_mix", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["report", "payment_mix", "--tables", sf0001, "--out", out])


def test_unknown_report_and_bad_period():
    with pytest.raises(SystemExit):
        find_report("no_such_report")
    with pytest.raises(SystemExit):
        main(["run-month", "--deliveries", "x", "--lake", "y", "--period", "2025-13"])


def test_run_month_and_backfill_commands(spark, sf0001, capsys):
    import json

    work = tempfile.mkdtemp(prefix="cli-")
    trips = os.path.join(sf0001, "trip_records.parquet")
    main(["run-month", "--deliveries", trips, "--lake", os.path.join(work, "lake"), "--period", "2025-01",
          "--warehouse", os.path.join(work, "wh"), "--warehouse-db", "cli_wh", "--catalog-db", "cli_lake"])
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["landing"] == "landed" and summary["silver_rows"] == summary["clean_rows"] - summary["stray_rows"]
    main(["backfill", "--deliveries", trips, "--lake", os.path.join(work, "lake2")])
    months = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["months"]
    assert len(months) == 12 and months[0] == "2024-07"
