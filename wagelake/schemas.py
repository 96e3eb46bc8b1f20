"""Explicit schemas. Readers apply them as declared and never infer types."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Merge schemas and named columns. A duplicate column keeps its first position and takes the last type."""
    column_types = {
        field.name: field.dataType for part in parts for field in part
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


EMPLOYEE = schema(
    employeeid=LONG,
    firstname=TEXT,
    lastname=TEXT,
    email=TEXT,
    deptid=LONG,
    department=TEXT,
    jobtitle=TEXT,
    salary=INT,
    hiredate=TEXT,
    city=TEXT,
    state=TEXT,
    employmentstatus=TEXT,
    managerid=LONG,
    manager=TEXT,
)

DEPARTMENT = schema(
    deptid=LONG,
    departmentname=TEXT,
    budget=LONG,
    minsalaryrange=INT,
    maxsalaryrange=INT,
    isremotefriendly=TEXT,
)

MANAGER = schema(
    managerid=LONG,
    managername=TEXT,
    department=TEXT,
    manageremail=TEXT,
    isactive=TEXT,
    level=TEXT,
)

# The enriched employee record passed to every sink.
ENRICHED = schema(
    EMPLOYEE,
    deptid=TEXT,
    salary=DOUBLE,
    hiredate=DATE,
    managerid=TEXT,
    departmentname=TEXT,
    maxsalaryrange=DOUBLE,
    minsalaryrange=DOUBLE,
    budget=LONG,
    managername=TEXT,
    isactive=TEXT,
    level=TEXT,
    highesttitlesalary=DOUBLE,
    comparatio=DOUBLE,
    requiresreview=BOOLEAN,
)

METRIC_POINT = schema(
    metric=TEXT, dimension=TEXT, ts=TIMESTAMP, value=LONG, received_at=TIMESTAMP
)

# Input table schemas, keyed by file or folder name within a data directory.
TABLES = {
    "raw_employees": EMPLOYEE,
    "raw_departments": DEPARTMENT,
    "raw_managers": MANAGER,
    "employee_updates": schema(
        schema(line_id=LONG, delivery=INT, exported_at=TIMESTAMP), EMPLOYEE
    ),
    "employee_csv_lines": schema(file_name=TEXT, line_no=LONG, line=TEXT),
    "profile_items": schema(
        schema(pk=TEXT, sk=TEXT), EMPLOYEE, deptid=TEXT, salary=DOUBLE, managerid=TEXT
    ),
    "lake_employees": schema(
        employeeid=LONG,
        firstname=TEXT,
        lastname=TEXT,
        email=TEXT,
        deptid=TEXT,
        jobtitle=TEXT,
        salary=DOUBLE,
        hiredate=DATE,
        city=TEXT,
        state=TEXT,
        employmentstatus=TEXT,
        managerid=TEXT,
        written_at=TIMESTAMP,
    ),
    "quarantine_records": schema(
        schema(run_name=TEXT, quarantined_at=TIMESTAMP), EMPLOYEE
    ),
    "erasure_requests": schema(employeeid=LONG, requested_at=TIMESTAMP, status=TEXT),
    "lookup_requests": schema(
        request_id=LONG, requested_at=TIMESTAMP, caller=TEXT, employee_id=TEXT
    ),
    "metric_points": METRIC_POINT,
}
