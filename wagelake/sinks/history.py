"""Delivery ledger and row version history, including superseded versions.

An edition is the set of rows written by one delivery attempt. The ledger tracks which editions are active, and
the sinks hold each employee's row from the latest active delivery. Rolling back or replacing a delivery
deactivates its edition and recomputes the latest version for the affected employees only.

An edition is persisted before it is written to a sink, and is dropped only after it has been removed from all
sinks. Anything an interrupted job may have published is therefore still here for the next job to roll back.

Rows that reach the sinks in other ways are also stored as editions; otherwise a rollback would lose them. Versions
are ordered by ``place`` (position in the delivery sequence), then ``turn`` (tiebreaker). A load sorts after the
latest delivery so far. A snapshot, which replaces deliveries whose editions are not retained, sorts just before
the delivery it represents.
"""

import math
import uuid
from collections.abc import Collection, Iterable
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.operators.columns import conform_to_schema, create_literal_df
from wagelake.operators.versions import get_latest_records
from wagelake.schemas import INT, TEXT, TIMESTAMP
from wagelake.scratch import Scratch
from wagelake.sinks.layout import Layout
from wagelake.sinks.table import PartitionedTable

# Delivery outcomes. REMOVED means the delivery is no longer present in its source files.
PUBLISHED = "published"
EMPTY = "empty"
REFUSED = "refused"
WITHDRAWN = "withdrawn"
REMOVED = "removed"
# A published delivery whose edition was replaced by a snapshot. It can no longer be rolled back.
SEALED = "sealed"
# Actions for an employee's row in the sinks, in addition to REMOVED.
WRITTEN = "written"
RESTORED = "restored"
SUPERSEDED = "superseded"

VERSION = schemas.schema(
    schemas.ENRICHED,
    last_run=INT,
    written_at=TIMESTAMP,
    place=INT,
    turn=INT,
    edition=TEXT,
)
LEDGER_LAYOUT = Layout(
    schemas.schema(
        run=TEXT,
        delivery=INT,
        fingerprint=TEXT,
        attempt=INT,
        outcome=TEXT,
        edition=TEXT,
        start=INT,
    ),
    ("start",),
)

PLACE, TURN = "place", "turn"
DELIVERY_TURN, _STAND_IN_TURN = 0, -1

_KEY = "employeeid"
_ADOPTED = "adopted"


@dataclass(frozen=True)
class LedgerEntry:
    """A ledger record. ``delivery`` is None for the full export, which sorts before all other deliveries.

    For a load or snapshot, ``delivery`` is the maximum ``place`` of its rows.
    """

    run: str
    delivery: int | None
    fingerprint: str | None
    attempt: int
    outcome: str | None
    edition: str
    start: int

    @property
    def order(self) -> float:
        return -math.inf if self.delivery is None else self.delivery

    @property
    def attempt_name(self) -> str:
        """The name under which this attempt's quality gate results and any failure are recorded."""
        return self.run if self.attempt == 1 else f"{self.run}-attempt-{self.attempt}"


def new_edition_id(run: str) -> str:
    return f"{run}.{uuid.uuid4().hex[:16]}"


def next_start(entries: Iterable[LedgerEntry]) -> int:
    return max((entry.start for entry in entries), default=0) + 1


def versions_layout(num_buckets: int) -> Layout:
    return replace(
        Layout.keyed(VERSION, _KEY, num_buckets, within=["edition"]), point_reads=False
    )


class History:
    """Manages the ``ledger`` table (a few entries per delivery) and the ``versions`` table (unmasked rows)."""

    def __init__(self, ledger: PartitionedTable, versions: PartitionedTable):
        self.ledger, self.versions = ledger, versions

    def entries(self) -> dict[str, LedgerEntry]:
        """Return the latest ledger entry for each run."""
        all_entries = (
            LedgerEntry(**row.asDict()) for row in self.ledger.read().collect()
        )
        return {
            entry.run: entry
            for entry in sorted(all_entries, key=lambda entry: entry.start)
        }

    def record(self, entries: Iterable[LedgerEntry]) -> None:
        """Atomically commit ledger entries that share the same ``start``."""
        if records := list(map(astuple, entries)):
            self.ledger.write(
                create_literal_df(
                    self.ledger.spark, LEDGER_LAYOUT.schema.toDDL(), records
                )
            )

    def add(self, rows: DataFrame) -> None:
        self.versions.write(conform_to_schema(rows, VERSION))

    def has_begun(self) -> bool:
        """Return whether history tracks the sinks' rows. Until then, loads store no versions; ``adopt`` backfills."""
        ledger_partitions = self.ledger.layout.below(self.ledger.folder)
        return bool(ledger_partitions) or any(
            not edition.startswith(_ADOPTED) for edition in self.fallen([])
        )

    def adopt(self, rows: DataFrame) -> None:
        """Bootstrap the history from the rows already in the sinks. They sort before the full export."""
        self.drop_fallen([])
        self._add_stand_in(_ADOPTED, rows)

    def add_load(self, rows: DataFrame) -> None:
        """Commit the rows a load is about to publish. Rows with a ``place`` become a snapshot of those deliveries."""
        if PLACE in rows.columns:
            self._add_stand_in("load", rows)
            return
        entries = self.entries().values()
        latest_delivery = max(
            {entry.delivery for entry in entries} - {None}, default=None
        )
        self._commit(
            "load",
            rows.withColumns(
                {PLACE: F.lit(latest_delivery), TURN: F.lit(next_start(entries))}
            ),
            latest_delivery,
        )

    def merge(self, entries: Collection[LedgerEntry]) -> None:
        """Compact the given active editions into a snapshot of each employee's latest version."""
        versions_df = self.versions.read_by_name().filter(
            F.col("edition").isin([entry.edition for entry in entries])
        )
        self._add_stand_in(
            SEALED, get_latest_records(versions_df, [_KEY], [PLACE, TURN])
        )
        self.retire(entries)

    def retire(self, entries: Iterable[LedgerEntry]) -> None:
        """Seal the given editions if active, then drop all inactive ones. The sinks must hold no inactive edition."""
        start = next_start(self.entries().values())
        self.record(
            replace(entry, outcome=SEALED, start=start)
            for entry in entries
            if entry.outcome == PUBLISHED
        )
        self.drop_fallen(self.entries().values())

    def fallen(self, entries: Collection[LedgerEntry]) -> set[str]:
        """Return the stored editions that are inactive: replaced, withdrawn, or never committed."""
        stored_editions = {
            edition for (edition,) in self.versions.layout.below(self.versions.folder)
        }
        return stored_editions - {
            entry.edition for entry in entries if entry.outcome == PUBLISHED
        }

    def decide(
        self,
        entries: Collection[LedgerEntry],
        scratch: Scratch,
        pending: Collection[str] = (),
    ) -> DataFrame | None:
        """Compute the sink changes for employees in inactive or ``pending`` editions, or None if there are none.

        Each employee gets an ``action``, the latest active version if any, and the ``editions`` that contain them.
        Other editions are read only if they can affect the result, so in-order deliveries read none.
        """
        active = {
            entry.edition: entry for entry in entries if entry.outcome == PUBLISHED
        }
        inactive = self.fallen(entries)
        # An interrupted attempt may have partially rolled back the edition it was replacing.
        affected_runs = {edition.rpartition(".")[0] for edition in inactive}
        pending = {
            edition
            for edition, entry in active.items()
            if edition in pending or entry.run in affected_runs
        }
        if not pending and not inactive:
            return None
        min_order = (
            -math.inf if inactive else min(active[edition].order for edition in pending)
        )
        competing = {
            edition for edition, entry in active.items() if entry.order >= min_order
        } - pending

        edition = F.col("edition")
        if len(pending) == 1 and not inactive and not competing:
            versions_df = self.versions.read([(name,) for name in pending])
            return versions_df.withColumns(
                {"action": F.lit(WRITTEN), "editions": F.array(edition)}
            )
        # All versions of an employee share a bucket number, so they are co-located without a shuffle.
        stored_df = self.versions.read_by_name()
        versions_df = stored_df.filter(edition.isin(pending | inactive | competing))
        if competing:
            affected_keys_df = stored_df.filter(
                edition.isin(pending | inactive)
            ).select(_KEY)
            versions_df = versions_df.join(
                affected_keys_df.hint("shuffle_hash"), _KEY, "left_semi"
            )
        is_active = ~edition.isin(inactive)
        rank_window = Window.partitionBy(_KEY).orderBy(
            is_active.desc(), F.desc(PLACE), F.desc(TURN)
        )
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {
            "rank": F.row_number().over(rank_window),
            "latest": F.max_by(edition, F.struct(PLACE, TURN)).over(unbounded_window),
            "editions": F.collect_list(edition).over(unbounded_window),
        }
        action = (
            F.when(F.col("latest").isin(competing), SUPERSEDED)
            .when(~is_active, REMOVED)
            .when(edition.isin(pending), WRITTEN)
            .otherwise(RESTORED)
        )
        version_cols = (
            F.when(is_active, F.col(name)).alias(name)
            for name in VERSION.names
            if name != _KEY
        )
        top_ranked_df = versions_df.withColumns(window_cols).filter(F.col("rank") == 1)
        return scratch.keep(
            top_ranked_df.select(
                _KEY, *version_cols, action.alias("action"), "editions"
            )
        )

    def drop_fallen(self, entries: Collection[LedgerEntry]) -> None:
        if inactive := self.fallen(entries):
            self.versions.replace(
                self.versions.read([]), within=[(edition,) for edition in inactive]
            )

    def _add_stand_in(self, run_prefix: str, rows: DataFrame) -> None:
        turn = F.coalesce(F.nullif(TURN, F.lit(DELIVERY_TURN)), F.lit(_STAND_IN_TURN))
        rows = conform_to_schema(rows, VERSION).withColumn(TURN, turn)
        self._commit(run_prefix, rows, rows.agg(F.max(PLACE)).first()[0])

    def _commit(self, run_prefix: str, rows: DataFrame, max_place: int | None) -> None:
        start = next_start(self.entries().values())
        run = f"{run_prefix}-{start}"
        entry = LedgerEntry(
            run, max_place, None, 1, PUBLISHED, new_edition_id(run), start
        )
        self.add(rows.withColumn("edition", F.lit(entry.edition)))
        self.record([entry])
