"""Partition key and sort key expressions for the profile store."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelake.functions.text import to_column

PK_PREFIX = "EMP#"
PROFILE_SK = "PROFILE"


def employee_pk(employee_id: Column | str = "employeeid") -> Column:
    """Build the partition key shared by all of an employee's items."""
    return F.concat(F.lit(PK_PREFIX), to_column(employee_id).cast("string"))


def is_profile() -> Column:
    """Check whether an item is a profile rather than a note or another item type."""
    return F.col("sk") == PROFILE_SK


def employee_id_in(pk: Column | str) -> Column:
    """Extract the employee ID from a partition key; null unless it matches the ``employee_pk`` format exactly."""
    employee_id = F.substr(pk, F.lit(len(PK_PREFIX) + 1)).try_cast("bigint")
    return F.when(employee_pk(employee_id) == to_column(pk), employee_id)
