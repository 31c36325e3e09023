"""The two raw inspection feeds: column lists, header names and readers.

Raw tables store each feed header name lower-cased, with every run of characters other than
letters and digits made one underscore, followed by three lineage columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Long feed header: one row per inspection and violation; 28 names in file order.
LONG_HEADER: list[str] = [
    "Inspection_ID", "DBA_Name", "New_DBA Name", "AKA_Name", "New_AKA Name", "Address",
    "New_Address", "City", "New_City", "License", "Facility_Name", "Risk", "State", "Zip",
    "Inspection_Date", "Inspection_Type", "Results", "Violations", "Latitude", "Longitude",
    "Location", "FileName", "Violation_Count", "Valid_Coordinates", "Valid_Zip",
    "Violation_Code", "Violation_Code2", "Violation_Description",
]

# Spark types of the long feed, in header order.
LONG_TYPES: list[str] = [
    "bigint", "string", "string", "string", "string", "string",
    "string", "string", "string", "string", "string", "string", "string", "string",
    "date", "string", "string", "string", "double", "double",
    "string", "string", "int", "string", "string",
    "string", "string", "string",
]

# Wide feed header: one row per inspection with 25 violation slots; 43 names in file order.
WIDE_HEADER: list[str] = (
    [
        "Restaurant Name", "Street Number", "Street Name", "Street Direction", "Street Type",
        "Street Unit", "Street Address", "Zip Code", "Inspection Date", "Inspection Type",
        "Inspection Score", "Inspection Year", "Inspection Month",
    ]
    + [f"Violation Description - {i}" for i in range(1, 26)]
    + ["Lat Long Location", "Has_Critical", "Latitude", "Longitude", "FileName"]
)

# Spark types of the wide feed, in header order.
WIDE_TYPES: list[str] = (
    [
        "string", "int", "string", "string", "string",
        "string", "string", "string", "date", "string",
        "int", "int", "int",
    ]
    + ["string"] * 25
    + ["string", "boolean", "double", "double", "string"]
)

LINEAGE_COLUMNS: list[str] = ["load_dt", "source_file_path", "source_file_name"]


def stored_name(header_name: str) -> str:
    """Header name as a raw-table column: lower-case, non-alphanumeric runs made one ``_``."""
    return re.sub(r"[^0-9a-z]+", "_", header_name.lower()).strip("_")


LONG_COLUMNS: list[str] = [stored_name(h) for h in LONG_HEADER]
WIDE_COLUMNS: list[str] = [stored_name(h) for h in WIDE_HEADER]
WIDE_SLOTS: list[str] = [f"violation_description_{i}" for i in range(1, 26)]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_long(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "insp_long")


def read_wide(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "insp_wide")
