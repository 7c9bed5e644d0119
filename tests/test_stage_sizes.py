"""Stage tables hold only what later stages need, and model fits use all tasks."""

from flowlens.operators.forecast import fit_model
from flowlens.plans.engine import FlowRun
from pyspark.sql import functions as F

from conftest import assert_same_rows


def test_texts_stay_in_the_clean_feed(spark, small_dir):
    run = FlowRun(spark, small_dir)
    assert not {"description_raw", "posting_date", "transfer_link_id"} & {*run.marked.columns, *run.tagged.columns}


def test_customers_are_fitted_in_many_tasks(spark):
    months = spark.range(16 * 14).selectExpr(
        "concat('c', id % 16) as customer_id", "date_format(add_months(date'2023-01-01', int(id / 16)), 'yyyy-MM') as month_key",
        "double(id % 7) as residual_clean",
    )
    fitted = fit_model(months, "holt_winters", 2).select("customer_id", F.spark_partition_id().alias("task"))
    assert fitted.select("task").distinct().count() > 1


def test_flows_are_found_without_the_texts_of_the_feed(spark, small_dir):
    run = FlowRun(spark, small_dir)
    run.monthly
    assert "clean" not in run.__dict__
    assert not {"description_raw", "posting_date"} & set(run.flow_rows.columns)
    columns = run.flow_rows.columns
    assert_same_rows(run.flow_rows.collect(), run.clean.select(*columns).collect(), columns)
