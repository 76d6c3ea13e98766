"""The streaming loader equals the batch backfill, also across restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.plans import loading
from tripmart.streaming.incremental import incremental_file_load

HEADER = ",".join(schemas.FHV.columns)
# Made-up FHV rows: the second file redelivers one trip of the first and has a
# late row; the third repeats a row within itself.
FILES = {
    "fhv_tripdata_2019-01.csv": ["B00001,2019-01-03 10:00:00,2019-01-03 10:20:00,10,20,,B00001",
                                 "B00002,2019-01-04 11:00:00,2019-01-04 11:30:00,,21,1,B00002"],
    "fhv_tripdata_2019-02.csv": ["B00001,2019-01-03 10:00:00,2019-01-03 10:20:00,10,20,,B00001",
                                 "B00003,2019-01-30 09:00:00,2019-01-30 09:10:00,11,22,,",
                                 "B00004,2019-02-10 08:00:00,,12,23,,B00004"],
    "fhv_tripdata_2019-03.csv": ["b00005 ,2019-03-01 07:00:00,2019-03-01 07:05:00,13,24,,",
                                 "b00005 ,2019-03-01 07:00:00,2019-03-01 07:05:00,13,24,,"],
}


def _land(folder, names):
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write("\n".join([HEADER] + FILES[name]) + "\n")
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def test_stream_equals_backfill_across_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")
    spark.sql("DROP TABLE IF EXISTS stream_fhv")
    location = str(tmp_path / "stream_fhv")
    names = sorted(FILES)
    _land(landing, names[:2])
    incremental_file_load(spark, landing, "fhv", "stream_fhv", location, checkpoint, max_files_per_batch=1)
    _land(landing, names)          # a third file arrives; the first two are rewritten unchanged
    incremental_file_load(spark, landing, "fhv", "stream_fhv", location, checkpoint, max_files_per_batch=2)
    incremental_file_load(spark, landing, "fhv", "stream_fhv", location, checkpoint)   # restart: nothing new
    streamed = loading.loaded_rows(spark, "stream_fhv", "fhv")

    raw = loading.read_month_files(spark, os.path.join(landing, "*.csv"), "fhv")
    spark.sql("DROP TABLE IF EXISTS batch_fhv")
    loading.backfill(spark, raw, "batch_fhv", str(tmp_path / "batch_fhv"), "fhv")
    batch = loading.loaded_rows(spark, "batch_fhv", "fhv")

    assert streamed.count() == 6
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.filter(F.col("dispatching_base_num") == "B00001").select("filename").collect()[0][0] \
        == "fhv_tripdata_2019-01.csv"
