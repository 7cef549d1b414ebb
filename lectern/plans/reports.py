"""Jobs over monthly delay report shards and landed JSON event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import json_events, reports
from ..session import dataset_path
from ..sources.tables import publish, read_table


def delay_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shard line of every run with columns named by position, header lines dropped."""
    parts = read_table(spark, data_dir, "delay_parts")
    named = reports.name_columns(parts, reports.REPORT_COLUMNS, first=3)
    return reports.drop_header_rows(named).select(
        "run_id", "part_file", "line_no", "month", "arrival", "departure", "combined"
    )


def delay_report_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(run_id, month_no, arrival_hours, departure_hours, combined_hours)`` in run and month order."""
    hours = reports.in_hours(delay_report_lines(spark, data_dir))
    return hours.orderBy("run_id", "month_no")


def delay_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(month_no, reports, arrival_index, departure_index, combined_index)``; 1.2 is 20% above an average month."""
    return reports.seasonality(delay_report_lines(spark, data_dir))


def json_events_load(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One row per event of every valid JSON file; invalid files go to the quarantine by path."""
    parsed = json_events.parse_documents(read_table(spark, data_dir, "json_docs"))
    root = out_root or dataset_path(spark, data_dir, "tables")
    publish(json_events.invalid_documents(parsed), f"{root}/json_quarantine")
    return json_events.events(parsed).select("file_id", "event_id", "kind", "user", "tags", "ts", "value", "note")


def json_tag_activity(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Per tag and month: events, distinct users and mean value; invalid files go to the quarantine."""
    return json_events.tag_activity(json_events_load(spark, data_dir, out_root))


def json_first_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``(file_id, event_id, kind, ts)`` of the ``k`` first events by file and event id."""
    parsed = json_events.parse_documents(read_table(spark, data_dir, "json_docs"))
    first = json_events.events(parsed).orderBy("file_id", "event_id").limit(k)
    return first.select("file_id", "event_id", "kind", "ts")
