"""What jobs read."""

import re

import pytest

from socialtext.plans import  reports


def comment_columns(plan: str) -> set[str]:
    """Columns that a plan reads of the comments, the only table with parents and links."""
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*comments\.parquet", plan)
    assert scans
    return {column.split("#")[0] for scan in scans for column in scan.split(",")}


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_weeks_do_not_depend_on_the_time_zone(spark, data_dir):
    rows = lambda: sorted(map(tuple, reports.weekly_word_trends(spark, f"{data_dir}/sf0.001").collect()))
    want = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
