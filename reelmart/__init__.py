"""A cinema ticket sales warehouse on Spark: ETL, data quality, incremental loads and reporting."""

from reelmart.schema import DateRange
from reelmart.session import get_spark
from reelmart.warehouse import Warehouse

__all__ = ["DateRange", "Warehouse", "get_spark"]
