"""Catching up on a range of months: absent ones change nothing, finished ones stay. All trips are made up."""

import tempfile
import uuid

import pytest

from tests.rows import RAW_WITH_PERIOD, raw_row
from tripyard.operators.warehouse import Warehouse
from tripyard.plans import stages
from tripyard.schema import Period
from tripyard.session import new_run_dir
from tripyard.sources import fs
from tripyard.sources.lake import Lake


def trip(month, pickup_month):
    time = f"2024-{pickup_month:02}-05 10:00:00"
    return raw_row(time, time, 1.0, 2.0, 8.0, 1.0, 10.0, src=(2024, month))


def outcomes(ledger):
    return {r["src_month"]: (r["outcome"], r["silver_rows"]) for r in ledger.collect()}


def test_stopped_run_keeps_finished_months_and_goes_on(spark, monkeypatch):
    monkeypatch.setattr(stages, "MONTHS_TOGETHER", 1)
    lake = Lake(spark, new_run_dir(spark, "catch-up-test"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), f"wh_{uuid.uuid4().hex[:8]}")
    deliveries = spark.createDataFrame([trip(2, 2), trip(2, 2), trip(3, 2), trip(5, 5)], RAW_WITH_PERIOD)
    plain = stages.run_months

    def stop_in_may(spark, deliveries, periods, *args):
        if Period(2024, 5) in periods:
            raise OSError("the cluster is gone")
        return plain(spark, deliveries, periods, *args)

    monkeypatch.setattr(stages, "run_months", stop_in_may)
    catch_up = lambda df: stages.catch_up(spark, df, Period(2024, 1), Period(2024, 5), lake, wh)
    with pytest.raises(OSError):
        catch_up(deliveries)
    found = {1: ("not_delivered", 0), 2: ("loaded", 2), 3: ("no_trips", 0), 4: ("not_delivered", 0)}
    assert outcomes(stages.read_ledger(lake)) == found
    assert wh.read("daily_summary").count() == 1
    assert not fs.exists(spark, lake.bronze_dir(Period(2024, 3)))

    # The next run takes the month that stopped it, and one delivered since, but not February again.
    ran = []
    monkeypatch.setattr(stages, "run_months", lambda s, d, periods, *a: ran.extend(periods) or plain(s, d, periods, *a))
    later = deliveries.union(spark.createDataFrame([trip(1, 1)], RAW_WITH_PERIOD))
    assert outcomes(catch_up(later)) == found | {1: ("loaded", 1), 5: ("loaded", 1)}
    assert ran == [Period(2024, 1), Period(2024, 5)]
    assert wh.read("hourly_demand").count() == 3
