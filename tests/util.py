"""Small builders for hand-written test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens import schemas


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """web_events rows: (event_id, timestamp, user_id, session_id, event_type, page_url, source, device)."""
    return spark.createDataFrame(rows, schemas.WEB_EVENTS)


def ev(eid, t, user, sess="r", kind="page_view", source="direct", device="mobile", url="/home"):
    return (eid, t, user, sess, kind, url, source, device)


def as_dicts(df: DataFrame, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
