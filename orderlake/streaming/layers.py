"""Streaming ingestion into the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from orderlake.jobs.merges import SilverStore
from orderlake.plans.silver import Entity
from orderlake.sources.csv_files import with_audit_columns
from orderlake.sources.raw import LOAD_TIME_COLUMN, SOURCE_COLUMNS
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.inbox import LandingZone


def stream_bronze(
    landing_zone: LandingZone, source: str, target: Warehouse
) -> StreamingQuery:
    """Append each incoming row exactly once to the ``source`` table in ``target``, with audit columns."""
    df = landing_zone.read(target.spark, source).selectExpr(
        *SOURCE_COLUMNS[source], f"date({LOAD_TIME_COLUMN}) AS load_date"
    )
    return (
        landing_zone.writer(with_audit_columns(df), target)
        .format("parquet")
        .start(target.path(source))
    )


def stream_silver(
    landing_zone: LandingZone, entity: Entity, target: Warehouse
) -> StreamingQuery:
    """Upsert each micro-batch into the ``SilverStore`` for ``entity`` in ``target``."""
    return landing_zone.feed(entity.source, target, SilverStore(target, entity).merge)
