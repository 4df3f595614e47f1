"""Overdue daily files are reported once, also when the stream stops in between."""

from __future__ import annotations

import datetime as dt

from shoplake.sources.schemas import LANDED_FILES
from shoplake.streaming.missing import ALERTS, missing_files, watch_for_missing_files

# Made-up file bodies.
ONE_CUSTOMER = "customer_id,name,country,email\n1,Ann,Peru,a@example.org\n"
HEADER = "customer_id,name,country,email\n"
SALE = '{"sale_id": 1'


def _at(day: int, hour: int = 6, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, 0, second)


def _file(entity: str, day: int, arrived: dt.datetime, body: str, name: str = "f"):
    return f"raw/{entity}/batch_date=2025-03-{day:02}/{name}-{arrived:%d%H%M%S}", arrived, body


def test_gaps_are_reported_once_and_stay(spark, scratch_dir):
    source, root = f"{scratch_dir}/log", f"{scratch_dir}/lake"
    waves = [
        [_file("customers", 1, _at(1), ONE_CUSTOMER), _file("customers", 2, _at(2), HEADER), _file("sales", 2, _at(2), SALE)],
        # Only a file outside the landing folders moves time on; the second day's customers are overdue since midnight.
        [("elsewhere/x.csv", _at(4, 1), "")],
        # They come late, with a sales file from before the first one and one that comes exactly when it is due.
        [_file("customers", 2, _at(4, 3), ONE_CUSTOMER), _file("sales", 1, _at(4, 4), SALE), _file("sales", 3, _at(5, 0), SALE), ("raw/other/x", _at(5, 0), "")],
        [],
    ]
    raised = []
    for wave in waves:
        if wave:
            spark.createDataFrame(wave, LANDED_FILES).coalesce(1).write.mode("append").parquet(source)
        watch_for_missing_files(spark, source, root).awaitTermination()
        alerts = spark.read.schema(ALERTS).parquet(f"{root}/missing_files/alerts")
        raised.append(sorted((r.entity, r.batch_date.day) for r in alerts.collect()))
    assert raised[0] == []
    assert raised[1] == [("customers", 2)]
    assert raised[2] == raised[3] == [("customers", 2), ("sales", 1)]
    found = sorted((r.entity, r.batch_date.day, r.due_at, r.arrived_at) for r in missing_files(spark, root).where("arrived_at is not null").collect())
    assert found == [("customers", 2, _at(4, 0), _at(4, 3)), ("sales", 1, _at(3, 0), _at(4, 4))]
    # The third day's customers fall due with the latest arrival and never came.
    never = [(r.entity, r.batch_date.day, r.due_at) for r in missing_files(spark, root).where("arrived_at is null").collect()]
    assert never == [("customers", 3, _at(5, 0))]
