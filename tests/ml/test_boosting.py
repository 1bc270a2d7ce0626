from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, spark_partition_id

from orderlake.errors import TrainingDataError
from orderlake.ml import blocks, boosting
from orderlake.ml.boosting import ModelSpec, BoostingParams, fit_boosted
from orderlake.ml.models import load_model
from orderlake.ml.preparation import LabelledDataset
from orderlake.ml.splits import (
    IS_TEST,
    IS_TRAIN,
    with_chronological_position,
    trains_fold,
    validates_fold,
)
from orderlake.session import materialize
from tests.support.brute_force import average_precision, roc_auc
from tests.support.frames import collect_sorted_rows

FEATURES = ("delivery_delay_days", "distance_km", "sellers_qty", "main_category")
RECIPE = ModelSpec(features=FEATURES)


@pytest.fixture(scope="module")
def orders(spark, planted):
    return spark.createDataFrame(planted)


@pytest.fixture(scope="module")
def model(orders):
    return fit_boosted(LabelledDataset(orders, FEATURES), {"model": RECIPE})["model"]


def test_held_out_auc_is_close_to_true_risk_auc(orders, model):
    scored_pdf = model.score(orders.where(IS_TEST), "label", "risk").toPandas()
    assert (
        roc_auc(scored_pdf.label, scored_pdf.probability)
        > roc_auc(scored_pdf.label, scored_pdf.risk) - 0.02
    )


def test_class_weights_are_balanced(orders, model):
    scored_pdf = model.score(orders.where(IS_TRAIN), "label").toPandas()
    assert scored_pdf.groupby("label").probability.mean().mean() == pytest.approx(
        0.5, abs=0.01
    )


def test_model_is_independent_of_partitioning_test_rows_and_other_specs(
    orders, model, monkeypatch
):
    for name, value in {
        "BLOCK_ROWS": 400,
        "BLOCKS_PER_TASK": 3,
        "MODELS_PER_TASK": 1,
        "FAN_IN": 3,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    test_overrides = {
        name: expr(f"if({IS_TEST}, 1, {name})")
        for name in ("label", "delivery_delay_days")
    }
    specs = {
        "stumps": replace(RECIPE, settings=BoostingParams(max_rounds=5, max_leaves=2)),
        "model": RECIPE,
    }
    models = fit_boosted(
        LabelledDataset(orders.repartition(5).withColumns(test_overrides), FEATURES),
        specs,
    )
    assert models["model"].trees == model.trees
    assert [tree.size for tree in models["stumps"].trees] == [2] * 5


def test_reloaded_model_scores_identically_with_nulls_and_unseen_categories(
    orders, model, warehouse
):
    edge_case_df = orders.withColumns(
        {
            "delivery_delay_days": expr("nullif(delivery_delay_days, 3)"),
            "main_category": expr(
                "CASE main_category WHEN 'books' THEN 'kites' WHEN 'toys' THEN 'toys' END"
            ),
        }
    )
    replace(model, threshold=0.7).save(warehouse)
    loaded_model = load_model(warehouse)
    scores = collect_sorted_rows(loaded_model.score(edge_case_df, "order_id"))
    assert loaded_model.threshold == 0.7
    assert scores == collect_sorted_rows(model.score(edge_case_df, "order_id"))
    assert all(0 < probability < 1 for _, probability in scores)


@pytest.mark.parametrize("rows", ["label = 0", IS_TEST])
def test_training_requires_both_classes(orders, rows):
    with pytest.raises(TrainingDataError, match="both good and bad"):
        fit_boosted(LabelledDataset(orders.where(rows), FEATURES), {"model": RECIPE})


def test_early_stopping_applies_only_with_held_out_rows(orders, model):
    assert (
        len(model.trees) == model.parameters["rounds"] < model.parameters["max_rounds"]
    )
    no_holdout_params = BoostingParams(
        learning_rate=0.02, max_rounds=60, held_out_percent=0, patience=1
    )
    dataset = LabelledDataset(orders, FEATURES, max_bins=8)
    no_holdout_model = fit_boosted(
        dataset, {"model": replace(RECIPE, settings=no_holdout_params)}
    )["model"]
    assert (len(no_holdout_model.trees), no_holdout_model.parameters["max_bins"]) == (
        60,
        8,
    )
    assert len(no_holdout_model.preparation.scales["distance_km"].edges) == 7


def test_max_rounds_and_max_leaves_take_effect(orders):
    # Use a noise-free synthetic label so the model keeps improving for many rounds.
    nonlinear_df = orders.withColumn(
        "label", expr("int(sin(40 * distance_km) * 10 > delivery_delay_days)")
    )
    limits = [(200, 15), (240, 40)]
    param_grid = [
        BoostingParams(learning_rate=0.02, max_rounds=rounds, max_leaves=leaves)
        for rounds, leaves in limits
    ]
    models = fit_boosted(
        LabelledDataset(nonlinear_df, FEATURES),
        {params: replace(RECIPE, settings=params) for params in param_grid},
    )
    assert [
        (len(model.trees), max(tree.size for tree in model.trees))
        for model in models.values()
    ] == limits


def test_training_rows_are_materialized_once_per_cohort(orders, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        blocks,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    specs = {
        seed: replace(
            RECIPE, settings=BoostingParams(max_rounds=2, max_leaves=2, seed=seed)
        )
        for seed in range(12)
    }
    n_rows = fit_boosted(LabelledDataset(orders, FEATURES), specs)[0].preparation.rows
    (blocks_df,) = materialized_dfs
    assert blocks_df.agg(F.sum(length("content"))).first()[0] < n_rows * (
        len(FEATURES) + 3
    )


def test_partial_sums_are_not_shuffled_when_models_saturate_cores(
    spark, orders, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(
        blocks,
        "_group_summer",
        lambda *_, **__: pytest.fail("Partial sums were shuffled."),
    )
    seeds = range(2 * spark.sparkContext.defaultParallelism)
    specs = {
        seed: replace(
            RECIPE, settings=BoostingParams(max_rounds=2, max_leaves=2, seed=seed)
        )
        for seed in seeds
    }
    assert {
        len(model.trees)
        for model in fit_boosted(LabelledDataset(orders, FEATURES), specs).values()
    } == {2}


def test_checkpointing_limits_trees_per_pass_without_changing_models(
    orders, monkeypatch
):
    dataset = LabelledDataset(orders, FEATURES)
    tree_counts = []
    original_run = blocks.Blocks.run
    params = BoostingParams(
        learning_rate=0.02, max_rounds=200, max_leaves=4, held_out_percent=0
    )
    specs = {
        "long": ModelSpec(IS_TRAIN, FEATURES, params),
        "short": ModelSpec(
            f"{IS_TRAIN} AND distance_km < 0.7",
            FEATURES[:2],
            replace(params, max_rounds=100),
        ),
    }
    expected = {
        name: model.trees for name, model in fit_boosted(dataset, specs).items()
    }

    def run_and_record_tree_counts(self, steps):
        tree_counts.extend(len(step.finished) for step in steps)
        return original_run(self, steps)

    monkeypatch.setattr(blocks, "BLOCK_ROWS", 600)
    monkeypatch.setattr(blocks.Blocks, "run", run_and_record_tree_counts)
    assert {
        name: model.trees for name, model in fit_boosted(dataset, specs).items()
    } == expected
    assert 0 < max(tree_counts) < boosting.TREES_PER_CHECKPOINT


@pytest.mark.parametrize("shards, tasks", [(4, 1), (48, 2)])
def test_large_cohorts_use_two_tasks_per_core_for_load_balancing(spark, shards, tasks):
    df = spark.range(shards).selectExpr(
        "0 AS number", "binary('') AS content", "id AS shard"
    )
    partitioned_blocks = blocks.Blocks(df, [shards]).dealt_for(
        spark.sparkContext.defaultParallelism
    )
    assert (
        collect_sorted_rows(
            partitioned_blocks.frame.groupBy(spark_partition_id()).count(), "count"
        )
        == [(shards // tasks,)] * tasks
    )
