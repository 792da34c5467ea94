"""Jobs that derive, cast and pseudonymize columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import functions as M
from martwright.sources.tables import read_table


def text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive display and contact fields from each profile's name, email and IP address."""
    full_name = M.concat("first_name", F.lit(" "), "last_name")
    return read_table(spark, data_dir, "customer_profiles").select(
        "profile_id",
        full_name.alias("full_name"),
        M.length(full_name).alias("name_length"),
        M.position("email", "@").alias("at_position"),
        M.split_part("email", "@", 2).alias("email_domain"),
        M.replace("ip_address", ":", "-").alias("ip_dashed"),
        M.right("last_name", 3).alias("name_tail"),
    )


def hash_personal_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize customer IDs and names as hashes that can still be compared for equality."""
    hashes = (
        M.md5_hash(name).alias(f"{name}_hash")
        for name in ("id", "first_name", "last_name")
    )
    customers = read_table(spark, data_dir, "raw_customers")
    return customers.select(F.col("id").alias("customer_id"), *hashes)


def keyed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a deterministic surrogate key over all columns to payments, which lack a primary key."""
    payments = read_table(spark, data_dir, "raw_payments")
    return payments.select(M.surrogate_key(*payments.columns).alias("payment_key"), "*")


def slugify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles and distinct spellings per city slug."""
    city_counts = (
        read_table(spark, data_dir, "customer_profiles").groupBy("city").count()
    )
    return city_counts.groupBy(M.slugify("city").alias("slug")).agg(
        F.sum("count").alias("n_profiles"), F.count("city").alias("n_spellings")
    )


def safe_cast_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast profile number and timestamp strings to standard types; invalid values become null."""
    return read_table(spark, data_dir, "customer_profiles").select(
        "profile_id",
        M.parse_text("points", "int").alias("points_int"),
        M.parse_text("points", "bigint").alias("points_bigint"),
        M.parse_text("credit", "numeric").alias("credit_numeric"),
        M.parse_text("credit", "float").alias("credit_float"),
        M.parse_text("last_login", "timestamp").alias("last_login"),
        M.bool_to_text("is_active").alias("is_active"),
    )
