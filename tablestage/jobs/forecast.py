"""A forecast of each store's monthly sales, learned from past receipts and set beside what was sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.jobs.receipts import receipts_primary
from tablestage.operators.storage import fresh_dir
from tablestage.operators.tables import read_raw, write_table

FIRST_MONTH, CUTOFF = dt.date(2024, 1, 1), dt.date(2025, 7, 1)
N_PAST, N_AHEAD = 18, 6


def monthly_forecast(monthly: DataFrame, first: dt.date, n_months: int) -> DataFrame:
    """One expected monthly gross per store: its mean over ``n_months`` from ``first``, drawn towards that of all stores.

    How far is learned from the data: as much of the spread between the stores' means as the months' own variation
    explains is taken as chance. Months without sales count as 0.
    """
    gross = F.when(F.col("month") >= F.lit(first), F.col("gross")).otherwise(0.0)
    sums = monthly.groupBy("store").agg(F.sum(gross).alias("s"), F.sum(gross * gross).alias("squares"))
    means = sums.select("store", (F.col("s") / n_months).alias("mean"), ((F.col("squares") - F.col("s") ** 2 / n_months) / (n_months - 1)).alias("spread"))
    overall = means.agg(F.avg("mean").alias("mean"), F.var_samp("mean").alias("between"), F.avg("spread").alias("within")).first()
    trust = max(0.0, 1 - overall.within / n_months / overall.between) if overall.between else 1.0
    return means.select("store", (F.lit(trust) * F.col("mean") + F.lit((1 - trust) * (overall.mean or 0.0))).alias("forecast"))


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual gross per store and month of the half year after the cutoff; the forecast is stored as a table.

    Only sales before the cutoff enter the forecast. Stores without any have none.
    """
    month = F.trunc("sold_date", "month").alias("month")
    monthly = receipts_primary(spark, data_dir).groupBy("store", month).agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("gross"))
    months = F.explode(F.array(*[F.add_months(F.lit(CUTOFF), i) for i in range(N_AHEAD)])).alias("month")
    path = fresh_dir(spark, "sales_forecast")
    past = monthly.where(F.col("month") < F.lit(CUTOFF))
    write_table(monthly_forecast(past, FIRST_MONTH, N_PAST).select("store", months, "forecast"), path)
    sold = monthly.where(F.col("month") >= F.lit(CUTOFF))
    return read_raw(spark, path).join(sold, ["store", "month"], "left").select(
        "store", "month", F.coalesce("gross", F.lit(0.0)).alias("gross"), "forecast"
    )
