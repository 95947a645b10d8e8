"""Warehouse tables with declared types in Spark's catalog.

Files alone take whatever is written to them. Here every table of the star or
snowflake warehouse is declared once: a load must bring each column with its
declared type, and a row without a required value stops it.

Creating a warehouse anew drops the tables that the database holds and makes
them again, empty. Each table gets a fresh folder, so readers of the dropped one
can finish; its files stay until the storage owner removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaarlake.sources.schema import STAGING_SCHEMA

_FULFILLMENT = "fulfillment_id bigint not null, fulfillment_type string not null, description string, created_date timestamp"

STAR = {
    "staging": STAGING_SCHEMA,
    "brand": "brand_id bigint not null, brand_name string not null, created_date timestamp",
    "seller": "seller_id bigint not null, seller_name string not null, created_date timestamp",
    "fulfillment": _FULFILLMENT,
    "fact": (
        "fact_id bigint not null, product_id bigint not null, brand_id bigint not null, seller_id bigint not null, fulfillment_id bigint not null, "
        "price decimal(15,2) not null, quantity_sold int, rating_average decimal(3,2), review_count int, created_date timestamp"
    ),
}

# Spark's own catalog forgets NOT NULL for file tables, so a comment keeps it.
REQUIRED = "required"

SNOWFLAKE = {
    "brand": "brand_id bigint not null, brand_name string not null, brand_type string, created_date timestamp",
    "seller": STAR["seller"],
    "category": "category_id bigint not null, category_name string not null, created_date timestamp",
    "product": (
        "product_id bigint not null, source_product_id bigint not null, product_name string not null, brand_id bigint not null, "
        "category_id bigint not null, has_video boolean, created_date timestamp"
    ),
    "fulfillment": _FULFILLMENT,
    "fact": (
        "product_id bigint not null, brand_id bigint not null, seller_id bigint not null, category_id bigint not null, fulfillment_id bigint not null, "
        "original_price decimal(15,2), current_price decimal(15,2) not null, quantity_sold int, review_count int, rating_average decimal(3,2), favourite_count int"
    ),
}


class TypedWarehouse:
    """The tables of one warehouse, by role, in a database of Spark's catalog."""

    def __init__(self, spark: SparkSession, database: str, tables: dict[str, str | StructType]):
        self.spark, self.database = spark, database
        self.schemas = {role: s if isinstance(s, StructType) else StructType.fromDDL(s) for role, s in tables.items()}

    def name(self, role: str) -> str:
        return f"`{self.database}`.`{role}`"

    def create_all(self, root: str) -> None:
        """Drop the tables that are there and make all of them, typed and empty, under ``root``."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for role, schema in self.schemas.items():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(role)}")
            folder = os.path.join(root, f"{role}-{uuid.uuid4().hex[:12]}")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else f" NOT NULL COMMENT '{REQUIRED}'"}" for f in schema)
            self.spark.sql(f"CREATE TABLE {self.name(role)} ({columns}) USING parquet LOCATION '{folder}'")

    def read(self, role: str) -> DataFrame:
        return self.spark.table(self.name(role))

    def load(self, role: str, rows: DataFrame) -> DataFrame:
        """Append the declared columns of ``rows``; others are left out.

        A column that is missing or has another type is an error before anything
        is written. A NULL in a required column fails the load, which then adds
        no row.
        """
        wrong = [f"{f.name} is {rows.schema[f.name].dataType.simpleString() if f.name in rows.columns else 'missing'}, not {f.dataType.simpleString()}"
                 for f in self.schemas[role] if f.name not in rows.columns or rows.schema[f.name].dataType != f.dataType]
        if wrong:
            raise TypeError(f"{role}: {'; '.join(wrong)}")

        def checked(field):
            column = F.col(field.name)
            missing = F.raise_error(F.lit(f"{role}: {field.name} is NULL")).cast(field.dataType)
            return column if field.nullable else F.when(column.isNull(), missing).otherwise(column).alias(field.name)

        rows.select(*[checked(f) for f in self.schemas[role]]).write.insertInto(self.name(role))
        return self.read(role)

    def columns(self) -> list[tuple[str, int, str, str, bool]]:
        """Every column as the catalog knows it: role, position from 1, name, type and whether it is required."""
        found = []
        for role in self.schemas:
            columns = self.spark.catalog.listColumns(self.name(role))
            found += [(role, i, c.name, c.dataType, c.description == REQUIRED) for i, c in enumerate(columns, 1)]
        return found
