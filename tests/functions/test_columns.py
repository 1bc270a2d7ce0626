import math
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from orderlake.functions import measures, parsing, text
from orderlake.functions.geo import EARTH_RADIUS_KM, great_circle_km
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import collect_sorted_rows

# The malformed values below are synthetic test data.
PARSING_CASES = {
    parsing.to_time: {
        "2018-03-04 05:06:07": datetime(2018, 3, 4, 5, 6, 7),
        "2018-03-04T05:06:07": datetime(2018, 3, 4, 5, 6, 7),
        " \t2018-03-04\n": datetime(2018, 3, 4),
        **dict.fromkeys(
            [
                "2018-02-30",
                "2018-03-04 25:00:00",
                "04/03/2018",
                "2018",
                "05:06:07",
                "n/a",
                "",
                None,
            ]
        ),
    },
    parsing.to_int: {
        " 01 ": 1,
        "+7": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(["3.0", "2147483648", "1e2", "x", "", None]),
    },
    parsing.to_money: {
        " 59.9 ": Decimal("59.90"),
        "12": Decimal("12.00"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        **dict.fromkeys(["59,90", "$ 59.90", "1e3", "10000000000", "NaN", "", None]),
    },
    parsing.to_degrees: {
        " -21.5 ": -21.5,
        "6": 6.0,
        **dict.fromkeys(["-21,5", "NaN", "-Infinity", "1d", "", None]),
    },
    text.normalize_city: {
        " SÃO João ": "sao joao",
        "Peña  Açu": "peña  acu",
        "\tvila\xa0": "\tvila\xa0",
        None: None,
    },
    text.normalize_zip: {
        " 123 ": "00123",
        "1234567": "12345",
        " ": "00000",
        "n/a": "00n/a",
        None: None,
    },
    text.normalize_state: {" aa ": "AA", None: None},
    text.one_line: {
        "\r\nGood\r\n\nbook\t \n": "Good book\t",
        " \r\n ": None,
        None: None,
    },
}


@pytest.mark.parametrize("rule", PARSING_CASES, ids=lambda rule: rule.__name__)
def test_parses_and_normalizes_raw_strings(spark, rule):
    df = create_local_dataframe(spark, zip(PARSING_CASES[rule]), "raw string")
    assert dict(collect_sorted_rows(df, "raw", rule("raw"))) == PARSING_CASES[rule]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    ratios = create_local_dataframe(
        spark, [(201, 200), (-201, 200), (1, 0)], "total int, parts int"
    )
    assert collect_sorted_rows(ratios, measures.rounded_ratio("total", "parts", 2)) == [
        (None,),
        (-1.01,),
        (1.01,),
    ]


def test_bucket_by_edges_assigns_boundary_values_to_lower_bucket(spark):
    values = create_local_dataframe(spark, zip([None, -1, 0, 1, 3, 4]), "value int")
    buckets = dict(
        collect_sorted_rows(values, "value", measures.bucket_by_edges("value", [0, 3]))
    )
    assert buckets == {None: None, -1: 1, 0: 1, 1: 2, 3: 2, 4: 3}


@pytest.mark.parametrize("size", [5, 7, 12, 104])
def test_bucket_by_rank_matches_pandas_qcut(spark, size):
    ranks = spark.range(1, size + 1).withColumn("size", lit(size))
    buckets = [
        bucket
        for _, bucket in collect_sorted_rows(
            ranks, "id", measures.bucket_by_rank("id", "size", 5)
        )
    ]
    assert buckets == list(pd.qcut(range(size), 5, labels=False) + 1)


def test_smoothed_rate_stays_near_prior_for_small_samples(spark):
    records = create_local_dataframe(
        spark, [(0, 0), (1, 1), (990, 990)], "hits int, trials int"
    )
    rates = [
        rate
        for (rate,) in collect_sorted_rows(
            records, measures.smoothed_rate("hits", "trials", lit(0.1), 10)
        )
    ]
    assert rates == pytest.approx([0.1, 2 / 11, 0.991])


def test_great_circle_km_returns_expected_distances(spark):
    routes = [
        ("same", 10, 20, 10, 20),
        ("pole", 0, 0, 90, 0),
        ("opposite", 8, 0, -8, 180),
        ("lost", 0, None, 1, 1),
    ]
    df = create_local_dataframe(
        spark, routes, "name string, a int, b int, c int, d int"
    )
    half_circumference = math.pi * EARTH_RADIUS_KM
    expected = {
        "same": 0,
        "pole": half_circumference / 2,
        "opposite": half_circumference,
        "lost": None,
    }
    assert dict(
        collect_sorted_rows(df, "name", great_circle_km(*"abcd"))
    ) == pytest.approx(expected)
