"""Department totals maintained incrementally from a stream of employee updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions import pay
from wagelake.operators.versions import ARRIVAL_ORDER, get_latest_records
from wagelake.schemas import INT, LONG, TEXT
from wagelake.scratch import Scratch
from wagelake.sinks.layout import Layout
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.tables import read_table, stream_table
from wagelake.streaming.job import StreamJob


class DepartmentPayroll(StreamJob):
    """Maintains headcount, payroll and highest salary per department from each employee's latest record.

    A maximum cannot be retracted by subtraction, so the job stores employee counts by department and salary.
    An update adds 1 to the count for its new values and subtracts 1 for the previous record, which is looked up
    by key. A micro-batch therefore reads only its own employees and those counts, regardless of total headcount.
    """

    name = "department_payroll"
    CURRENT = schemas.schema(
        employeeid=LONG, deptid=LONG, salary=INT, delivery=INT, line_id=LONG
    )
    COUNTS = schemas.schema(deptid=LONG, salary=INT, people=LONG, batch_id=LONG)
    TOTALS = schemas.schema(
        deptid=LONG,
        departmentname=TEXT,
        headcount=LONG,
        payroll=LONG,
        highest_salary=INT,
    )

    def __init__(self, warehouse: Warehouse, read_departments: Callable[[], DataFrame]):
        super().__init__(warehouse)
        self.read_departments = read_departments
        self.current = warehouse.store("current_pay", self.CURRENT, ["employeeid"])
        self.counts = warehouse.table(
            "salary_counts", Layout(self.COUNTS, ("batch_id",))
        )
        self.totals = warehouse.table(
            "department_payroll", Layout.keyed(self.TOTALS, "deptid", 1)
        )

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        paid_df = batch_df.filter(pay.is_paid_employee()).select(*self.CURRENT.names)
        latest_df = scratch.keep(
            get_latest_records(paid_df, ["employeeid"], ARRIVAL_ORDER)
        )
        existing_df = self.current.read(latest_df.select("employeeid")).join(
            latest_df, "employeeid", "left_semi"
        )
        previous_df = existing_df.select(
            "employeeid",
            F.struct(*ARRIVAL_ORDER).alias("age"),
            F.struct("deptid", "salary").alias("old"),
        )
        is_newer = F.coalesce(F.struct(*ARRIVAL_ORDER) > F.col("age"), F.lit(True))
        changes = scratch.keep(
            latest_df.join(previous_df, "employeeid", "left").filter(is_newer)
        )

        # Write the counts, tagged with the batch ID, before upserting the records so a replay cannot double count.
        existing_partitions = self.counts.partitions()
        if (str(batch_id),) not in existing_partitions:
            inserts = changes.select("deptid", "salary", F.lit(1))
            retractions = changes.filter(F.col("old").isNotNull()).select(
                "old.*", F.lit(-1)
            )
            entries = (
                self.counts.read().drop("batch_id").union(inserts).union(retractions)
            )
            counts = (
                entries.groupBy("deptid", "salary")
                .agg(F.sum("people").alias("people"))
                .filter("people > 0")
            )
            self.counts.replace(
                counts.withColumn("batch_id", F.lit(batch_id)),
                within=existing_partitions,
            )
        self.current.put(changes.select(*self.CURRENT.names))

        counts_by_department = self.counts.read().groupBy("deptid")
        totals = counts_by_department.agg(
            F.sum("people").alias("headcount"),
            F.sum(F.col("people") * F.col("salary")).alias("payroll"),
            F.max("salary").alias("highest_salary"),
        )
        department_names = self.read_departments().select("deptid", "departmentname")
        self.totals.write(totals.join(department_names, "deptid", "left"))

    def result(self) -> DataFrame:
        return self.totals.read().select(*self.TOTALS.names)


def stream_department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the employee updates into each department's current headcount and payroll."""
    warehouse = Warehouse.scratch(
        spark, read_table(spark, data_dir, "employee_updates")
    )
    job = DepartmentPayroll(
        warehouse, lambda: read_table(spark, data_dir, "raw_departments")
    )
    job.catch_up(stream_table(spark, data_dir, "employee_updates"))
    return job.result()
