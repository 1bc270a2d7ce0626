from datetime import date

import pytest
from pyspark.sql.functions import col, lit, replace
from orderlake.jobs.period_refresh import refresh_periods
from orderlake.ml.splits import IS_TRAIN
from orderlake.plans.periods import Periods

# An eight-year shift keeps every date in the sample valid, including the leap day.
SHIFTED_PERIODS = Periods(
    calendar=(date(2024, 1, 1), date(2026, 12, 31)),
    charted=(date(2025, 1, 1), date(2026, 8, 31)),
    typical=(date(2025, 10, 1), date(2025, 11, 15)),
    cutoff=date(2026, 5, 1),
)


def shift_timestamps_eight_years(raw_df):
    def shift_year(column):
        for year in range(2015, 2020):
            column = replace(column, lit(f"{year}-"), lit(f"{year + 8}-"))
        return column

    timestamp_columns = [
        name for name in raw_df.columns if name.endswith(("_date", "_timestamp", "_at"))
    ]
    return raw_df.withColumns(
        {name: shift_year(col(name)) for name in timestamp_columns}
    )


def test_rejects_period_with_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        Periods(charted=(date(2018, 1, 2), date(2018, 1, 1)))
