"""Build profile items for the keyed store and responses for the lookup service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions.keys import PROFILE_SK, employee_pk, is_profile
from wagelake.functions.text import empty_as_null, null_as_empty, strip
from wagelake.operators.columns import conform_to_schema, fill_nulls_by_type
from wagelake.operators.joins import lookup_join

# Maps each enriched column to the attribute name that store clients depend on.
ATTRIBUTE_NAMES = {
    "employeeid": "EmployeeID",
    "firstname": "FirstName",
    "lastname": "LastName",
    "email": "Email",
    "deptid": "DeptID",
    "department": "Department",
    "jobtitle": "JobTitle",
    "salary": "Salary",
    "hiredate": "HireDate",
    "city": "City",
    "state": "State",
    "employmentstatus": "EmploymentStatus",
    "managerid": "ManagerID",
    "manager": "Manager",
    "departmentname": "DepartmentName",
    "maxsalaryrange": "MaxSalaryRange",
    "minsalaryrange": "MinSalaryRange",
    "budget": "Budget",
    "managername": "ManagerName",
    "isactive": "IsActive",
    "level": "ManagerLevel",
    "highesttitlesalary": "HighestTitleSalary",
    "comparatio": "CompaRatio",
    "requiresreview": "RequiresReview",
}

PROFILE = schemas.schema(
    schemas.schema(PK=schemas.TEXT, SK=schemas.TEXT),
    schemas.schema(
        **{ATTRIBUTE_NAMES[field.name]: field.dataType for field in schemas.ENRICHED}
    ),
    HireDate=schemas.TEXT,
)

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_store_items(employees_df: DataFrame) -> DataFrame:
    """Add partition and sort keys to employee rows and fill nulls, which the store does not accept."""
    key_columns = {"PK": employee_pk(), "SK": F.lit(PROFILE_SK)}
    return fill_nulls_by_type(employees_df.withColumns(key_columns))


def to_profile_items(enriched_df: DataFrame) -> DataFrame:
    """Convert enriched rows to store items using ``ATTRIBUTE_NAMES``. Other columns pass through."""
    formatted_df = enriched_df.withColumn("hiredate", F.col("hiredate").cast("string"))
    return to_store_items(formatted_df).withColumnsRenamed(ATTRIBUTE_NAMES)


def payload() -> Column:
    """Build the service's 15-field response struct from a stored profile's attributes.

    Names from lookup tables take precedence over the export's denormalized labels. The store
    writes a missing number as 0, so 0 is returned as null.
    """
    full_name = F.concat(
        null_as_empty("FirstName"), F.lit(" "), null_as_empty("LastName")
    )
    numeric_cols = ("Salary", "CompaRatio", "HighestTitleSalary")
    return F.struct(
        F.col("EmployeeID").cast("string").alias("EmployeeID"),
        strip(full_name).alias("Name"),
        "Email",
        F.coalesce(empty_as_null("DepartmentName"), "Department").alias("Department"),
        "JobTitle",
        F.coalesce(empty_as_null("ManagerName"), "Manager").alias("Manager"),
        "ManagerLevel",
        "HireDate",
        "City",
        "State",
        "EmploymentStatus",
        *(F.nullifzero(column).alias(column) for column in numeric_cols),
        "RequiresReview",
    )


def build_lookup_responses(requests_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add ``status``, ``error``, ``profile`` and the JSON ``body`` to each request.

    The status is 400 if ``employee_id`` is missing, 404 if no stored profile matches that exact
    string, and 200 otherwise. The store is first semi-joined to the requested keys, so a small
    batch of requests is broadcast and the store is not shuffled.
    """
    keyed_requests_df = requests_df.withColumn(
        "PK", employee_pk(empty_as_null("employee_id"))
    )
    profiles_df = conform_to_schema(items_df, PROFILE).filter(is_profile())
    requested_profiles_df = profiles_df.join(
        keyed_requests_df.select("PK").distinct(), "PK", "left_semi"
    )
    joined_df = lookup_join(
        keyed_requests_df,
        requested_profiles_df.select("PK", payload().alias("profile")),
        "PK",
    )

    is_missing_id = F.col("PK").isNull()
    is_not_found = F.col("profile").isNull()
    not_found_message = F.concat(F.lit("Employee "), "employee_id", F.lit(" not found"))
    error = F.when(is_missing_id, "employee_id is required").when(
        is_not_found, not_found_message
    )
    error_body = F.when(is_not_found, F.to_json(F.struct(error.alias("error"))))
    return joined_df.withColumns(
        {
            "status": F.when(is_missing_id, 400).when(is_not_found, 404).otherwise(200),
            "error": error,
            "body": error_body.otherwise(F.to_json("profile", _JSON_OPTIONS)),
        }
    ).drop("PK")
