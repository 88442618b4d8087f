"""Report job: produce a short usage summary and export the chart data."""

import io
from functools import partial

from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from usagemill.adoption.rollups import (
    get_top_features,
    get_top_feature_series,
    aggregate_new_vs_repeat,
)
from usagemill.functions.ratios import (
    format_count,
    align_left,
    percent_label,
    align_right,
)
from usagemill.parallel import run_concurrently
from usagemill.plans.build import (
    ADOPTION_TABLE,
    COHORT_TABLE,
    build_adoption_from_raw,
    build_cohorts_from_raw,
)
from usagemill.quality.checks import union_with_labels
from usagemill.retention.rollups import (
    build_heatmap_cells,
    build_plan_curves,
    aggregate_cohorts,
)
from usagemill.retention.windows import WINDOWS
from usagemill.storage import files
from usagemill.storage.warehouse import Warehouse
from usagemill.storage.workspace import materialize


def run_report(
    spark: SparkSession, source: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write one CSV file per chart into `folder` and return the summary.

    Both fact tables are recomputed from the raw tables and materialized once, and all outputs are
    derived from them. Reruns overwrite the files. `source` falls back to the environment setting or
    the default source; `folder` defaults to `report` under `spark.sql.warehouse.dir`.
    """
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/report"
    adoption, cohorts = run_concurrently(
        spark,
        partial(materialize, build_adoption_from_raw(spark, source), ADOPTION_TABLE),
        partial(materialize, build_cohorts_from_raw(spark, source), COHORT_TABLE),
    )
    write_actions = (
        partial(_write_csv, chart_df, f"{folder}/{chart_name}.csv")
        for chart_name, chart_df in build_chart_data(adoption, cohorts).items()
    )
    run_concurrently(spark, *write_actions)
    return summary(adoption, cohorts)


def build_chart_data(adoption: DataFrame, cohorts: DataFrame) -> dict[str, DataFrame]:
    """Return each chart's data, keyed by chart name. Each has at most five rows per week."""
    return {
        "top_feature_trend": get_top_feature_series(adoption),
        "new_vs_repeat": aggregate_new_vs_repeat(adoption),
        "retention_heatmap": build_heatmap_cells(cohorts),
        "retention_by_plan": build_plan_curves(cohorts),
    }


def count_table_rows(adoption: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return the `row_count` of each fact table."""
    row_count = count("*").alias("row_count")
    return union_with_labels(
        "model",
        {ADOPTION_TABLE: adoption.agg(row_count), COHORT_TABLE: cohorts.agg(row_count)},
    )


def summary(adoption: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return the fact table row counts, the five most used features and overall retention."""
    model = col("model")
    row_count = col("row_count")
    user_weeks = col("user_weeks")
    model_no = when(model == ADOPTION_TABLE, 1).otherwise(2)
    row_count_item = _summary_item(model_no, model, row_count, format_count(row_count))
    top_feature_item = _summary_item(
        col("feature_rank"), col("feature"), user_weeks, format_count(user_weeks)
    )
    retention_items = (
        _summary_item(
            lit(item_no),
            lit(f"D{window.day}"),
            col(window.rate),
            percent_label(window.active, "cohort_size", places=1),
        )
        for item_no, window in enumerate(WINDOWS, start=1)
    )
    return union_with_labels(
        "section",
        {
            "rows": count_table_rows(adoption, cohorts).select(
                inline(array(row_count_item))
            ),
            "top_feature": get_top_features(adoption).select(
                inline(array(top_feature_item))
            ),
            "retention": aggregate_cohorts(cohorts).select(
                inline(array(*retention_items))
            ),
        },
    )


def format_published_summary(warehouse: Warehouse) -> DataFrame:
    """Format the summary of the published fact tables as at most ten aligned lines of text."""
    section = col("section")
    item = col("item")
    label = col("label")
    indent, gap = lit(" " * 4), lit(" " * 2)
    is_row_count = section == "rows"
    is_feature = section == "top_feature"
    line = (
        when(is_row_count, concat(gap, label, lit(" rows")))
        .when(
            is_feature, concat(indent, align_left(item, 30), gap, align_right(label, 6))
        )
        .otherwise(concat(indent, align_left(concat(item, lit(":")), 5), label))
    )
    is_cohort_item = ~is_feature & (item != ADOPTION_TABLE)
    line_no = row_number().over(
        Window.orderBy(is_cohort_item, ~is_row_count, "item_no")
    )
    summary_df = summary(warehouse.read(ADOPTION_TABLE), warehouse.read(COHORT_TABLE))
    return summary_df.select(line_no.alias("line_no"), line.alias("line"))


def _summary_item(
    item_no: Column, name: Column, value: Column, label: Column
) -> Column:
    return struct(
        item_no.alias("item_no"),
        name.alias("item"),
        value.cast("double").alias("value"),
        label.alias("label"),
    )


def _write_csv(chart_df: DataFrame, path: str) -> None:
    """Write chart data as CSV in plotting order, sorted by its columns from left to right."""
    arrow_table = chart_df.toArrow()
    buffer = io.BytesIO()
    csv.write_csv(
        arrow_table.sort_by([(name, "ascending") for name in chart_df.columns]), buffer
    )
    files.write_file(chart_df.sparkSession, path, buffer.getvalue())
