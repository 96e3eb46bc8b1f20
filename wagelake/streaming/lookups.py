"""Streaming jobs that respond to lookup requests and detect bulk reads of profiles."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions.dates import period_start
from wagelake.functions.keys import employee_pk
from wagelake.functions.text import empty_as_null
from wagelake.operators.joins import lookup_join
from wagelake.operators.profiles import build_lookup_responses
from wagelake.operators.skew import settled
from wagelake.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP
from wagelake.scratch import Scratch
from wagelake.sinks.warehouse import PROFILE_TABLE, Warehouse
from wagelake.sources.tables import read_table, stream_table
from wagelake.streaming.job import StreamJob
from wagelake.streaming.journal import Journal
from wagelake.streaming.spans import with_session_start

SESSION_GAP_SECONDS = 30 * 60
BULK_READ_IDS = 25


class LookupResponder(StreamJob):
    """Appends one response per request, even if the request is duplicated or arrives late.

    ``read_items`` is called with each micro-batch's keys and must return at least the matching items, so
    responses reflect changes to the store. By default it reads the warehouse's profiles (``sinks.keyed``).
    """

    name = "lookup_responses"
    RESPONSES = schemas.schema(
        request_id=LONG,
        status=INT,
        name=TEXT,
        jobtitle=TEXT,
        salary=DOUBLE,
        body=TEXT,
        requested_at=TIMESTAMP,
    )

    def __init__(
        self,
        warehouse: Warehouse,
        read_items: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(warehouse)
        self.read_items = read_items or partial(warehouse.read, PROFILE_TABLE)
        self.responses = Journal(
            warehouse, "lookup_responses", self.RESPONSES, "requested_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        requests = scratch.keep(
            batch_df.select("request_id", "employee_id", "requested_at").distinct()
        )
        new_requests = scratch.keep(
            self.responses.unseen(requests, ["request_id"], batch_id)
        )
        items = self.read_items(new_requests.select(employee_pk("employee_id")))
        responses = build_lookup_responses(new_requests, items).select(
            "request_id",
            "status",
            *(
                F.col("profile")[field].alias(field.lower())
                for field in ("Name", "JobTitle", "Salary")
            ),
            "body",
            "requested_at",
        )
        self.responses.append(responses, batch_id)

    def result(self) -> DataFrame:
        return self.responses.read().drop("body", "requested_at")


class LookupSessions(StreamJob):
    """Sessionizes each caller's requests using a 30-minute inactivity gap.

    Requests in the same 30-minute tumbling window always share a session, so the job stores one aggregate
    per caller, window and requested ID, and builds sessions from those on read. A late request therefore
    costs no more than any other, even for a continuously active caller.
    """

    name = "lookup_sessions"
    SEEN = schemas.schema(request_id=LONG, requested_at=TIMESTAMP)
    READS = schemas.schema(
        caller=TEXT,
        slot=TIMESTAMP,
        employee_id=TEXT,
        requests=LONG,
        first=TIMESTAMP,
        last=TIMESTAMP,
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.seen = Journal(warehouse, "lookup_request_ids", self.SEEN, "requested_at")
        merges = {"requests": "sum", "first": "min", "last": "max"}
        self.reads = Journal(warehouse, "lookup_reads", self.READS, "slot", merges)

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        requests = scratch.keep(batch_df.filter(F.col("caller").isNotNull()).distinct())
        new_requests = scratch.keep(
            self.seen.unseen(requests, ["request_id"], batch_id)
        )
        self.seen.append(new_requests, batch_id)
        slot = period_start("requested_at", SESSION_GAP_SECONDS).alias("slot")
        reads = new_requests.groupBy(
            "caller", slot, empty_as_null("employee_id").alias("employee_id")
        ).agg(
            F.count("*").alias("requests"),
            F.min("requested_at").alias("first"),
            F.max("requested_at").alias("last"),
        )
        self.reads.append(reads, batch_id)

    def result(self) -> DataFrame:
        """Return the sessions. Only one row per caller and window is sorted, regardless of request volume."""
        reads = settled(self.reads.read())
        slots = reads.groupBy("caller", "slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        sessionized_slots = with_session_start(
            slots, ["caller"], "first", "last", SESSION_GAP_SECONDS
        )
        distinct_ids = F.count_distinct("employee_id")
        return (
            lookup_join(
                reads,
                sessionized_slots.select("caller", "slot", "started_at"),
                ["caller", "slot"],
            )
            .groupBy("caller", "started_at")
            .agg(
                F.max("last").alias("ended_at"),
                F.sum("requests").alias("requests"),
                distinct_ids.alias("distinct_ids"),
                (distinct_ids >= BULK_READ_IDS).alias("bulk_read"),
            )
        )


def stream_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to the stream of lookup requests using the existing profile store."""
    items = read_table(spark, data_dir, "profile_items")
    warehouse = Warehouse.scratch(spark, items)
    warehouse.store(PROFILE_TABLE, items.schema, ["pk", "sk"]).reset(items)
    job = LookupResponder(warehouse)
    job.catch_up(stream_table(spark, data_dir, "lookup_requests"))
    return job.result()


def stream_lookup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of lookup requests and flag sessions that read profiles in bulk."""
    job = LookupSessions(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, data_dir, "lookup_requests"))
    return job.result()
