from orderlake.operators.checks import KeyConstraint, apply_rules, audit_keys
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import collect_sorted_rows


def test_null_metric_fails_its_check_without_affecting_others(spark):
    metric_dfs = [
        spark.range(0).selectExpr("count(*) AS none_left", "max(id) AS undefined")
    ]
    results_df = apply_rules(
        metric_dfs, {"none_left": "value = 0", "undefined": "value < 1"}
    )
    assert collect_sorted_rows(results_df) == [
        ("none_left", 0.0, True),
        ("undefined", None, False),
    ]


def test_audit_counts_null_duplicate_and_orphaned_keys(spark):
    ids_by_table = {
        "shops": ["a", "a", "a", "b"],
        "stalls": ["a", None],
        "sales": ["a", "x", "x"],
        "visits": ["b", None],
    }
    tables = {
        name: create_local_dataframe(spark, zip(values), "shop string")
        for name, values in ids_by_table.items()
    }
    constraints = [
        KeyConstraint("repeated", "shops", "shop"),
        KeyConstraint("incomplete", "stalls", "shop"),
        KeyConstraint("dangling", "sales", "shop", references="shops"),
        KeyConstraint("optional", "visits", "shop", references="shops"),
    ]
    assert collect_sorted_rows(audit_keys(tables, constraints)) == [
        ("dangling", 3, 0, 2, False),
        ("incomplete", 2, 1, 0, False),
        ("optional", 2, 1, 0, True),
        ("repeated", 4, 0, 2, False),
    ]
