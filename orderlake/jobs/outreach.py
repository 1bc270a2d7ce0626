"""Queue unreviewed deliveries for customer service, using the model with seller history features.

Automated outreach is cheap, so it applies to any likely complaint. Manual follow-up is costly, so it uses the
threshold that maximizes F1 on the validation set.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from orderlake.jobs.feature_study import SELECTED_SET, FeatureStudy
from orderlake.jobs.scoring import with_alerts
from orderlake.ml.models import DEFAULT_THRESHOLD, load_model
from orderlake.ml.splits import TimeSplit
from orderlake.operators.joins import union_by_name
from orderlake.plans.tables import Tables
from orderlake.session import materialize
from orderlake.sources.warehouse import Warehouse

AREA = "outreach"
# Alert threshold per action; None uses the threshold saved with the model.
ACTIONS = {"automated": DEFAULT_THRESHOLD, "manual": None}
EVIDENCE_COLUMNS = (
    "seller_id",
    "seller_past_reviews",
    "seller_past_bad_rate",
    "seller_past_late_rate",
    "seller_tenure_days",
)


def release_outreach_model(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Fit the outreach model, save it with its threshold in a separate area, and return its test set alert metrics."""
    area = warehouse.area(AREA)
    features_df = (
        tables.ready_for_extension().staged("features_extended").features_extended
    )
    study = FeatureStudy(
        features_df,
        area,
        [SELECTED_SET],
        [SELECTED_SET],
        TimeSplit(tables.periods.cutoff),
    )
    metrics_df = area.replace("alert_metrics", study.thresholds())
    threshold = metrics_df.agg(
        coalesce(F.max("threshold"), lit(DEFAULT_THRESHOLD))
    ).first()[0]
    replace(study.models[SELECTED_SET], threshold=threshold).save(area.area("model"))
    return metrics_df


def queue_outreach(
    tables: Tables,
    warehouse: Warehouse,
    action_thresholds: Mapping[str, float | None] = ACTIONS,
) -> DataFrame:
    """Score unreviewed deliveries once with the saved model, overwrite each action's queue, and return their union."""
    area = warehouse.area(AREA)
    model = load_model(area.area("model"))
    scored_df = materialize(
        model.score(
            tables.ready_for_history().unreviewed_features,
            "order_id",
            *EVIDENCE_COLUMNS,
        )
    )
    queues = {
        f"{action}_queue": with_alerts(scored_df, model, threshold).select(
            "order_id",
            lit(action).alias("action"),
            *EVIDENCE_COLUMNS,
            "probability",
            "threshold",
            "alert",
        )
        for action, threshold in action_thresholds.items()
    }
    return union_by_name(area.replace_all(queues).values())
