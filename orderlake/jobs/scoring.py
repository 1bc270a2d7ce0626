"""Flag unreviewed deliveries at risk of a bad review so that customer service can follow up proactively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderlake.jobs.training import MODELS, RELEASED_MODEL
from orderlake.ml.models import Model, load_model
from orderlake.plans.tables import Tables
from orderlake.sources.warehouse import Warehouse


def load_final_model(warehouse: Warehouse) -> Model:
    """Load the most recently released final model, including its alert threshold."""
    return load_model(warehouse.area(MODELS).area(RELEASED_MODEL))


def score_unreviewed(
    tables: Tables, warehouse: Warehouse, threshold: float | None = None
) -> DataFrame:
    """Score unreviewed deliveries with the released model and overwrite the ``unreviewed_deliveries`` table."""
    model = load_final_model(warehouse)
    scored_df = model.score(
        tables.delivery_features.filter("label IS NULL"), "order_id", "date_key"
    )
    return warehouse.area("alerts").replace(
        "unreviewed_deliveries", with_alerts(scored_df, model, threshold)
    )


def with_alerts(
    scored_df: DataFrame, model: Model, threshold: float | None = None
) -> DataFrame:
    """Add the columns ``threshold`` (the model's by default) and ``alert`` (``probability >= threshold``)."""
    alert_threshold = model.threshold if threshold is None else float(threshold)
    return scored_df.withColumns(
        {
            "threshold": lit(alert_threshold),
            "alert": col("probability") >= alert_threshold,
        }
    )
