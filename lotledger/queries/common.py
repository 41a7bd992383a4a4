"""Default parameters and shared input/output helpers for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from lotledger.plans import marts
from lotledger.sources.tables import read_table

# Fixed reference date, used instead of the current date to keep results reproducible.
AS_OF = date(2026, 1, 1)
RANKING_YEARS = (2022, 2023, 2024)
EXTRACT_RANGE = ("2021-01-15", "2025-11-02")
SEED = 42


def read_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from ``data_dir``."""
    return read_table(spark, data_dir, "awarded_lots")


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mart on the fly from the fact table in ``data_dir``."""
    return marts.contracts_by_date(read_lots(spark, data_dir), AS_OF)


def company_directory_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company directory mart on the fly from the fact table in ``data_dir``."""
    return marts.all_companies(read_lots(spark, data_dir))


def company_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company profile mart on the fly from the fact table in ``data_dir``."""
    return marts.dims_per_company(read_lots(spark, data_dir))


def published(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply after aggregating so sums stay exact."""
    return df.selectExpr(
        *(
            (
                f"double({field.name}) AS {field.name}"
                if isinstance(field.dataType, DecimalType)
                else field.name
            )
            for field in df.schema
        )
    )
