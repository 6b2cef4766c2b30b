"""Explicit schemas and readers for the input tables.

Tables are Parquet folders or files named ``<table>.parquet`` below a data
folder. Reading with a declared schema keeps types stable (no inference pass)
and lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FINDINGS = (
    "opacity", "effusion", "enlarged_heart", "nodule", "mass",
    "collapse", "fluid_overload", "scarring", "air_leak", "thickening",
)


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type"`` without a running session."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "shop_item_daily": _struct(
        "date string, date_block_num int, shop_id bigint, item_id bigint, "
        "item_price double, item_cnt_day double"
    ),
    "forecast_requests": _struct("ID bigint, shop_id bigint, item_id bigint"),
    "shops": _struct("shop_id bigint, shop_name string"),
    "item_catalog": _struct("item_name string, item_id bigint, item_category_id bigint"),
    "item_categories": _struct("item_category_id bigint, item_category_name string"),
    "stock_reports": _struct(
        "year int, month int, region string, district string, site_code string, "
        "product_code string, product_type string, stock_initial double, stock_received double, "
        "stock_distributed double, stock_adjustment double, stock_end double, "
        "average_monthly_consumption double, stock_stockout_days double, stock_ordered double"
    ),
    "stock_sites": _struct("site_code string, site_region string, site_district string, site_type string"),
    "complaints": _struct(
        "complaint_id bigint, date_received timestamp_ntz, product string, sub_product string, "
        "company string, state string, narrative string, company_response string, "
        "consumer_disputed string"
    ),
    "protein_domains": _struct(
        "seq_id bigint, split string, sequence_name string, family_id string, "
        "family_accession string, sequence string"
    ),
    "cohort_patients": _struct(
        "patient_id bigint, enrolled_at timestamp_ntz, age double, sex int, systolic_bp double, "
        "diastolic_bp double, cholesterol double, bmi double, poverty_index double, albumin double, "
        "bilirubin double, platelets double, stage int, time_days double, event int"
    ),
    "trial_patients": _struct(
        "patient_id bigint, treated boolean, sex int, age int, obstruct int, perfor int, adhere int, "
        "nodes int, node4 int, differ int, extent int, outcome int"
    ),
    "finding_scores": _struct(
        "image_id string, patient_id bigint, split string, view string, "
        + ", ".join(f"{f} int, {f}_pred double" for f in _FINDINGS)
    ),
}

FINDINGS: tuple[str, ...] = _FINDINGS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (or the file's own for other tables)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
