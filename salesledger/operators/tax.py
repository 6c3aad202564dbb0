"""Sales tax operators: province maxima and country tax profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions import columns as C


def province_max_tax(rates: DataFrame, provinces: DataFrame) -> DataFrame:
    """Highest tax rate of every province, NULL for a province with none.

    Rates are reduced per province first, then attached to the provinces, so
    rates naming an unknown province are simply unmatched.
    """
    maxima = rates.groupBy("state_province_id").agg(F.max("tax_rate").alias("max_tax_rate"))
    return provinces.select("state_province_id", "country_region_code").join(
        maxima, "state_province_id", "left"
    )


def country_tax_profile(province_rates: DataFrame) -> DataFrame:
    """Per country: mean of the province maxima to one place, and the share of provinces with a rate.

    The mean skips provinces without a rate (a zero rate counts) and is
    NULL when none has one; the share is a fraction rounded to two places.
    """
    return province_rates.groupBy("country_region_code").agg(
        F.round(F.avg("max_tax_rate"), 1).cast("double").alias("mean_tax_rate"),
        C.rounded_ratio(F.count("max_tax_rate"), F.count(F.lit(1)), 2).alias("perc_provinces_w_tax"),
    )
