"""Stopping a job at a chosen moment, and seeing which files it has touched."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from wagelake.sinks.table import PartitionedTable
from wagelake.sinks.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Stands for the loss of the application."""


@contextmanager
def stopping_at(owner, name: str) -> Iterator[None]:
    """The block must reach a call of ``owner.name``, and stops there."""
    with mock.patch.object(
        owner, name, side_effect=SimulatedCrash("stopped on purpose")
    ):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def get_local_path(table: PartitionedTable) -> Path:
    return Path(urlparse(table.folder.path).path)


def list_data_files(table: PartitionedTable, under: str = "") -> set[Path]:
    """The files below a table's folder, stages included. A rewritten file has a new name."""
    return set((get_local_path(table) / under).rglob("part-*"))


@contextmanager
def counting_writes(warehouse: Warehouse, counts: list[int]) -> Iterator[None]:
    """Append the number of rows in the Parquet files that the block leaves in the warehouse."""
    root = Path(urlparse(warehouse.root.path).path)
    before = set(root.rglob("part-*.parquet"))
    yield
    counts.append(
        sum(
            pq.read_metadata(file).num_rows
            for file in set(root.rglob("part-*.parquet")) - before
        )
    )


@contextmanager
def staging(plans: dict[str, str]) -> Iterator[None]:
    """Note, under each table's own name, the physical plan of the rows that the block last stages for it."""
    stage = PartitionedTable._stage

    def noted(table, rows, *others):
        plans[table.name.rpartition(".")[2]] = (
            rows._jdf.queryExecution().executedPlan().toString()
        )
        return stage(table, rows, *others)

    with mock.patch.object(PartitionedTable, "_stage", noted):
        yield
