"""The three stages of the data, built lazily from a folder of delivered tables.

raw       -> the tables as delivered, missing-value tokens read as null
clean     -> each raw table through its cleaner
published -> clean tables conformed and validated, quarantined rows removed

raw is lazy: Catalyst sees the chain from the Parquet scan to the result,
so column pruning and filter push-down reach the files. Clean and
published tables are what the clean and publish jobs wrote: the first
request in a session runs the job for that data folder, later requests
read the written tables (`clean_tables_lazy` and `published_tables_lazy`
build the same rows as one plan without writing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buslane.operators.cleaning import clean_all
from buslane.operators.publish import flag_all, published_rows
from buslane.plans.jobs import clean_from_snapshot, published_from_snapshot
from buslane.sources.raw import read_raw_tables


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, data_dir)


def clean_tables_lazy(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return clean_all(raw_tables(spark, data_dir))


def clean_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return clean_from_snapshot(spark, data_dir)


def flagged_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return flag_all(clean_tables(spark, data_dir))


def published_tables_lazy(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: published_rows(df) for t, df in flagged_tables(spark, data_dir).items()}


def published_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return published_from_snapshot(spark, data_dir)
