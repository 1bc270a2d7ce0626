import numpy as np
import pandas as pd
import pytest


@pytest.fixture(scope="package")
def planted():
    """Return synthetic orders whose risk increases only for delays of 2 to 5 days and for the toys category."""
    rng, n_orders = np.random.default_rng(3), 6000
    delay = rng.integers(-10, 10, n_orders)
    category = rng.choice(["books", "toys", "tools"], n_orders)
    risk = 0.05 + 0.6 * ((delay >= 2) & (delay <= 5)) + 0.25 * (category == "toys")
    return pd.DataFrame(
        {
            "order_id": [f"o{number:04d}" for number in range(n_orders)],
            "date_key": pd.date_range("2017-05-01", "2018-08-31", n_orders).date,
            "delivery_delay_days": delay,
            "distance_km": rng.random(n_orders),
            "sellers_qty": 1,
            "main_category": category,
            "risk": risk,
            "label": (rng.random(n_orders) < risk).astype("int32"),
        }
    )
