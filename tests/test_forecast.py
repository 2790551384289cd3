"""The sales forecast is complete, finite and about as good as each store's own mean, or better."""

import math

import pytest

from compare import data_dir, duck
from tablestage.jobs.forecast import store_sales_forecast
from tablestage.jobs.receipts import RECEIPTS_PRIMARY_SQL

MEANS_SQL = f"""
SELECT store, COALESCE(sum(amount) FILTER (WHERE sold_date >= DATE '2024-01-01'), 0) / 18 FROM ({RECEIPTS_PRIMARY_SQL})
WHERE sold_date < DATE '2025-07-01' GROUP BY store
"""


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_against_the_stores_means(spark, dataset):
    rows = store_sales_forecast(spark, data_dir(dataset)).collect()
    means = dict(duck(data_dir(dataset)).sql(MEANS_SQL).fetchall())
    assert len(rows) == 6 * len(means) == len({(r.store, r.month) for r in rows})
    assert all(math.isfinite(r.forecast) for r in rows)
    error = math.sqrt(sum((r.forecast - r.gross) ** 2 for r in rows) / len(rows))
    plain = math.sqrt(sum((means[r.store] - r.gross) ** 2 for r in rows) / len(rows))
    print(dataset, error, plain)
    assert error <= 1.1 * plain
