"""Compensation rules as expressions over the standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelake.functions.text import to_column

# Rejection reasons, in order of precedence.
REASON_NULL_ID = "null_employeeid"
REASON_NULL_SALARY = "null_salary"
REASON_NO_BAND = "null_comparatio_unmatched_dept"
REASON_NON_POSITIVE_SALARY = "negative_salary"


def compa_ratio(band_maximum: Column | str = "maxsalaryrange") -> Column:
    """Divide salary by the band maximum (not the midpoint), rounding half up to two decimal places.

    Returns null if either value is null or the maximum is 0.
    """
    return F.round(
        F.try_divide(F.col("salary").cast("double"), to_column(band_maximum)), 2
    )


def has_salary_band() -> Column:
    """Check whether the department has a non-null, non-zero band maximum. Never returns null."""
    return F.col("maxsalaryrange").isNotNull() & (F.col("maxsalaryrange") != 0)


def is_paid_employee() -> Column:
    return F.col("employeeid").isNotNull() & (F.col("salary") > 0)


def is_manager_inactive() -> Column:
    """Check whether the manager's ``isactive`` is exactly the string ``False``. Never returns null."""
    return F.col("isactive").eqNullSafe("False")


def is_manager_unknown() -> Column:
    return F.col("isactive").isNull()


def lacks_active_manager() -> Column:
    return is_manager_inactive() | is_manager_unknown()


def requires_review(ratio: Column | str = "comparatio") -> Column:
    """Flag employees who are paid above the band or whose manager is inactive or unknown.

    Returns null when the manager is active but the ratio is null.
    """
    return (to_column(ratio) > 1) | lacks_active_manager()


def reject_reason() -> Column:
    """Return the first rejection reason for a row joined to its salary band, or null if the row is valid."""
    return (
        F.when(F.col("employeeid").isNull(), REASON_NULL_ID)
        .when(F.col("salary").isNull(), REASON_NULL_SALARY)
        .when(~has_salary_band(), REASON_NO_BAND)
        .when(F.col("salary") <= 0, REASON_NON_POSITIVE_SALARY)
    )
