"""PII masking, sampling and erasure jobs that run on a dataset directory."""

from __future__ import annotations

import logging
import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillworks.privacy import copies, erasure
from tillworks.session import run_concurrently
from tillworks.sources.dataset import Dataset
from tillworks.sources.lake import Lake

log = logging.getLogger(__name__)

SECRET_VARIABLE = "TILLWORKS_MASKING_SECRET"


def customer_masked_copy(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write a customer table for analysts, without names, passwords, streets or plaintext emails.

    The email tokenization secret comes from the caller or the environment. It is optional only for
    trial runs in a scratch lake, which fall back to a random, per-process secret.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE)
    if lake and not secret:
        raise ValueError(
            f"pass a secret for the email tokens, or set {SECRET_VARIABLE}"
        )
    masked_df = copies.mask_customers(
        Dataset(spark, data_dir).clean, secret or _one_time_secret()
    )
    return (lake or Lake.scratch(spark)).replace(copies.MASKED_TABLE, masked_df)


def customer_sample_extract(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write a 10% customer sample with its orders and items, and return row counts per customer."""
    extract = copies.extract_customers(
        Dataset(spark, data_dir).raw, lake or Lake.scratch(spark)
    )
    return copies.rows_per_customer(extract)


def customer_erasure(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load customers, their change feed and orders, erase closed accounts, and return a receipt."""
    dataset, lake = Dataset(spark, data_dir), lake or Lake.scratch(spark)
    tables = {
        erasure.CUSTOMERS_TABLE: dataset.raw.customer,
        erasure.FEED_TABLE: dataset.customer_updates,
        erasure.ORDERS_TABLE: dataset.raw.orders,
    }
    run_concurrently(spark, lambda table: lake.replace(table, tables[table]), tables)
    return erasure.erase_closed_accounts(lake)


@cache
def _one_time_secret() -> str:
    log.warning(
        "%s is not set; email tokens will not match those of other runs",
        SECRET_VARIABLE,
    )
    return secrets.token_hex(32)
