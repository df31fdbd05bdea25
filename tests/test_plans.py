"""Physical plans: pruned scans, pushed filters, no Python in native jobs, no single-task windows over whole tables."""

from pyspark.sql import functions as F

from kestrel.operators import running, watermarks
from kestrel.plans import purchases, sensors
from kestrel.plans.inputs import valid
from kestrel.sources.tables import read_table
from oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_job_prunes_columns_and_pushes_filters(spark):
    plan = _plan(sensors.window_tumbling(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ingest_ts" not in scan
    assert "IsNotNull(temperature)" in scan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_prefix_filter_reaches_the_scan(spark):
    plan = _plan(sensors.filter_prefix(spark, data_dir("sf0.001")))
    assert "StringStartsWith(id,sensor_1)" in plan


def test_blocked_scans_partition_by_key_and_block(spark):
    df = valid(spark, data_dir("sf0.01"), ["seq", "id", "ts", "temperature"])
    plan = _plan(running.running_sum(df, "id", "seq", "temperature", "ts", block_rows=4000))
    assert "hashpartitioning(id#" in plan and "_arrival_block" in plan
    assert "EvalPython" not in plan


def test_last_values_of_blocks_are_found_before_the_shuffle(spark):
    df = valid(spark, data_dir("sf0.01"), ["seq", "id", "temperature"])
    plan = _plan(running.keyed_history(df, "id", "seq", "temperature", 5, block_rows=4000)).splitlines()
    below = [under for line, under in zip(plan, plan[1:]) if "Exchange hashpartitioning(id#" in line and "_arrival_block" in line]
    # One exchange carries all rows, the other at most five rows of a block from each task.
    assert len(below) == 2 and len([x for x in below if "WindowGroupLimit" in x and "row_number(), 5, Partial" in x]) == 1


def test_global_watermark_never_windows_the_whole_table_in_one_task(spark):
    df = read_table(spark, data_dir("sf0.01"), "readings", ["seq", "id", "ts"])
    out = watermarks.arrival_watermark(df, "seq", "ts", 1, block_rows=4000)
    plan = _plan(out)
    # Rows are windowed per block; only the small table of block maxima is gathered in one task
    # and broadcast back.
    assert "hashpartitioning(_arrival_block" in plan
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    assert out.where(F.col("wm").isNull()).count() == 1


def test_purchase_report_does_not_shuffle_the_buyers_of_every_hour_again(spark):
    plan = _plan(purchases.purchase_report(spark, data_dir("sf0.001")))
    # Hourly rows leave the buyer behind; a distinct count would send every buyer of every hour once more.
    assert "count(distinct" not in plan
    assert [x for x in plan.splitlines() if "Expand [" in x and ", null, 1]" in x]


def test_purchase_report_of_odd_messages(spark, tmp_path):
    # Made-up purchases: one sent twice, one without item and date, and three that are no purchases.
    texts = ["7\tPen\t2026-03-14 00:00:00\t\n", "7\tPen\t2026-03-14 00:00:00\t\n", "7\tPen\t2026-03-14 00:00:09\t\n",
             "7\tPen\t2026-03-14 01:00:00\t\n", "8\tPen\t2026-03-14 00:10:00\t\n", "7\t\t\t\n", None, "", "x\tPen\t2026-03-14 00:00:00\t\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "msg_id LONG, message STRING").withColumn("received_at", F.timestamp_seconds("msg_id"))
    rows.write.parquet(f"{tmp_path}/some/purchase_messages.parquet")
    found = {tuple(x) for x in purchases.purchase_report(spark, f"{tmp_path}/some").select("items", "hour", "purchases", "buyers").collect()}
    assert found == {("Pen", "2026-03-14 00", 3, 2), ("Pen", "2026-03-14 01", 1, 1), ("", "1970-01-01 00", 1, 1),
                     ("Pen", None, 4, 2), ("", None, 1, 1), (None, None, 5, 2)}
    rows.where("msg_id > 5").write.parquet(f"{tmp_path}/none/purchase_messages.parquet")
    assert purchases.purchase_report(spark, f"{tmp_path}/none").count() == 0
