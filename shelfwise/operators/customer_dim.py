"""The wide customer dimension and lookup checks.

Every history version, open or closed, is widened with today's address, demographics,
household and income band rows. A NULL or unmatched key leaves that lookup's columns NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.joins import broadcast_if_small
from shelfwise.operators.history import HISTORY_COLUMNS, KEY

ADDRESS_COLUMNS = ["ca_street_name", "ca_suite_number", "ca_state", "ca_location_type", "ca_country",
                   "ca_address_id", "ca_county", "ca_street_number", "ca_zip", "ca_city", "ca_gmt_offset"]
DEMOGRAPHICS_COLUMNS = ["cd_dep_employed_count", "cd_dep_count", "cd_credit_rating", "cd_education_status",
                        "cd_purchase_estimate", "cd_marital_status", "cd_dep_college_count", "cd_gender"]
HOUSEHOLD_COLUMNS = ["hd_buy_potential", "hd_dep_count", "hd_vehicle_count", "hd_income_band_sk"]
INCOME_COLUMNS = ["ib_lower_bound", "ib_upper_bound"]

DIM_COLUMNS = (HISTORY_COLUMNS[:-2] + ADDRESS_COLUMNS + DEMOGRAPHICS_COLUMNS + HOUSEHOLD_COLUMNS
               + INCOME_COLUMNS + ["start_date", "end_date"])


def household_bands(household: DataFrame, income_band: DataFrame) -> DataFrame:
    """Households with their income band's bounds (NULL when the band is unknown)."""
    bands = broadcast_if_small(income_band.select("ib_income_band_sk", *INCOME_COLUMNS))
    return (household.select("hd_demo_sk", *HOUSEHOLD_COLUMNS)
            .join(bands, F.col("hd_income_band_sk") == F.col("ib_income_band_sk"), "left")
            .drop("ib_income_band_sk"))


def with_household(history: DataFrame, household: DataFrame, income_band: DataFrame) -> DataFrame:
    """Versions with their household and its income band."""
    hh = broadcast_if_small(household_bands(household, income_band))
    return history.join(hh, F.col("c_current_hdemo_sk") == F.col("hd_demo_sk"), "left")


def customer_dim(history: DataFrame, address: DataFrame, demographics: DataFrame,
                 household: DataFrame, income_band: DataFrame) -> DataFrame:
    """Widen every version with the four lookups, values copied unchanged.

    Demographics, households and income bands are bounded code tables, broadcast after a
    size check; addresses grow with customers and join by shuffle unless adaptive
    execution finds them small.
    """
    addr = address.select(F.col("ca_address_sk"), *ADDRESS_COLUMNS)
    demo = broadcast_if_small(demographics.select("cd_demo_sk", *DEMOGRAPHICS_COLUMNS))
    return (with_household(history, household, income_band)
            .join(addr, F.col("c_current_addr_sk") == F.col("ca_address_sk"), "left")
            .join(demo, F.col("c_current_cdemo_sk") == F.col("cd_demo_sk"), "left")
            .select(*DIM_COLUMNS))


CURRENT_COLUMNS = [KEY, "c_customer_id", "c_first_name", "c_last_name", "c_email_address",
                   "c_preferred_cust_flag", "ca_city", "ca_state", "cd_gender", "hd_buy_potential",
                   "ib_lower_bound", "ib_upper_bound", "start_date"]


def current_customers(dim: DataFrame) -> DataFrame:
    """Each customer's open version with its main lookup attributes."""
    return dim.where(F.col("end_date").isNull()).select(*CURRENT_COLUMNS)


def lookup_orphans(history: DataFrame, address: DataFrame, demographics: DataFrame,
                   household: DataFrame, income_band: DataFrame) -> DataFrame:
    """Lookup keys that versions point to but no lookup row carries, with how many
    versions point to each (through the household row for income bands)."""
    def orphans(refs: DataFrame, lookup: DataFrame, lookup_key: str, name: str) -> DataFrame:
        keys = lookup.select(F.col(lookup_key).alias("key_value"))
        return (refs.where(F.col("key_value").isNotNull())
                .groupBy("key_value").agg(F.count(F.lit(1)).alias("n_versions"))
                .join(keys, "key_value", "left_anti")
                .select(F.lit(name).alias("lookup"), "key_value", "n_versions"))

    addr = orphans(history.select(F.col("c_current_addr_sk").alias("key_value")), address,
                   "ca_address_sk", "address")
    demo = orphans(history.select(F.col("c_current_cdemo_sk").alias("key_value")), demographics,
                   "cd_demo_sk", "demographics")
    hh = orphans(history.select(F.col("c_current_hdemo_sk").alias("key_value")), household,
                 "hd_demo_sk", "household")
    per_household = (history.groupBy(F.col("c_current_hdemo_sk").alias("hd_demo_sk"))
                     .agg(F.count(F.lit(1)).alias("n")))
    via = (per_household.join(household.select("hd_demo_sk", "hd_income_band_sk"), "hd_demo_sk")
           .groupBy(F.col("hd_income_band_sk").alias("key_value")).agg(F.sum("n").alias("n_versions")))
    band = (via.where(F.col("key_value").isNotNull())
            .join(income_band.select(F.col("ib_income_band_sk").alias("key_value")), "key_value", "left_anti")
            .select(F.lit("income_band").alias("lookup"), "key_value", "n_versions"))
    return (addr.unionByName(demo).unionByName(hh).unionByName(band)
            .withColumn("n_versions", F.col("n_versions").cast("bigint")))
