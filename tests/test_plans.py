"""Plan shape: JVM-only triage and silver, pruned silver reads."""

from pyspark.sql import functions as F

from triagelake.plans import queries
from triagelake.sources import silver_table as st

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_triage_and_silver_run_without_python(spark, tables_dir):
    for df in (queries.triage_decision(spark, tables_dir), queries.drop_deletes(spark, tables_dir),
               queries.typed_transactions(spark, tables_dir)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text[:2000]


def test_scan_reads_only_needed_columns(spark, tables_dir):
    text = plan_text(queries.sink_error_classify(spark, tables_dir))
    assert "ReadSchema: struct<message_id:string,attempt:int,error_code:string,error_message:string,observed_at" in text


def test_silver_day_filter_prunes_partitions(spark, tables_dir):
    run, table = queries._lake_run(spark, tables_dir, "plan_check")
    df = spark.table(table).where((F.col("year") == 2026) & (F.col("month") == 3) & (F.col("day") == 5))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in text
    assert df.count() == run.silver.where("year = 2026 and month = 3 and day = 5").count()
    assert st.partition_counts(spark, table).count() == run.silver.select("year", "month", "day").distinct().count()
