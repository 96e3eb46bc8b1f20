"""Physical table layout: schema, partitions, buckets and segments."""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelake import schemas
from wagelake.files import Folder
from wagelake.functions.statements import join_with_or, sql_text
from wagelake.operators.columns import conform_to_schema
from wagelake.scratch import COMPRESSED_WRITE_OPTIONS

# Partition values as strings. Directory names cannot distinguish null from '', so None represents both.
# A prefix of the values identifies a parent directory, and one extra value identifies a segment.
Partition = tuple[str | None, ...]

SEGMENT = "segment"

FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "csv": {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark escapes as %XX in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_LAYOUT_METADATA = "_layout"


@dataclass(frozen=True)
class Layout:
    """A table's schema and directory structure, persisted with the table.

    In a ``segmented`` table, each file has its own directory inside its partition. A directory is the
    smallest unit Spark can overwrite, so this allows replacing one file without touching the others.
    A keyed table without ``point_reads`` is mostly scanned, so its files are optimized for compression instead.
    """

    schema: StructType
    partition_by: tuple[str, ...]
    file_format: str = "parquet"
    bucket_by: str | None = None
    buckets: int = 0
    unique_by: tuple[str, ...] = ()
    segmented: bool = False
    point_reads: bool = True

    @classmethod
    def keyed(
        cls, schema: StructType, key: str, num_buckets: int, within: Sequence[str] = ()
    ) -> "Layout":
        """Create a layout bucketed by ``key``, with one directory per bucket under the ``within`` partition columns.

        Bucketing lets the planner join without a shuffle. The directories let buckets be overwritten individually.
        """
        return cls(
            schemas.schema(schema, bucket=schemas.INT),
            (*within, "bucket"),
            "parquet",
            key,
            num_buckets,
        )

    @property
    def folder_by(self) -> tuple[str, ...]:
        return (*self.partition_by, SEGMENT) if self.segmented else self.partition_by

    @property
    def data_schema(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )

    @property
    def stored_schema(self) -> StructType:
        """The schema with partition and segment columns last, the order Spark uses for reads and inserts."""
        full_schema = schemas.schema(schemas.schema(segment=schemas.TEXT), self.schema)
        return schemas.schema(
            self.data_schema,
            **{name: full_schema[name].dataType for name in self.folder_by},
        )

    @property
    def options(self) -> dict[str, str]:
        """File format options.

        Keyed files are sorted, so a Bloom filter locates a key's row group and the page index locates its small page.
        """
        if not self.bucket_by:
            return FORMAT_OPTIONS[self.file_format]
        if not self.point_reads:
            return COMPRESSED_WRITE_OPTIONS
        return FORMAT_OPTIONS["parquet"] | {
            f"parquet.bloom.filter.enabled#{self.bucket_by}": "true",
            f"parquet.bloom.filter.candidates.number#{self.bucket_by}": "10",
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.block.size": str(16 << 20),
            "parquet.page.row.count.limit": "200",
        }

    def placed(self, df: DataFrame) -> DataFrame:
        """For a keyed table, add a ``bucket`` column that matches Spark's bucket assignment."""
        if self.bucket_by not in df.columns:
            return df
        key_hash = F.hash(
            F.col(self.bucket_by).cast(self.schema[self.bucket_by].dataType)
        )
        return df.withColumn("bucket", F.pmod(key_hash, F.lit(self.buckets)))

    def path_of(self, partition: Partition) -> str:
        """Return a partition's path relative to the table root."""

        def escape_value(value: str | None) -> str:
            return (
                _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
                if value
                else _HIVE_NULL_PARTITION
            )

        if not 0 < len(partition) <= len(self.folder_by):
            raise ValueError(f"{partition} is no partition by {self.folder_by}")
        return "/".join(
            f"{key}={escape_value(value)}"
            for key, value in zip(self.folder_by, partition)
        )

    def below(self, folder: Folder, partition: Partition = ()) -> set[Partition]:
        """List the immediate child partitions of ``partition``, or of the table root by default."""
        names = folder.names(self.path_of(partition) if partition else None)
        return {
            (*partition, *parse_partition_path(name)) for name in names if "=" in name
        }

    def read(
        self, folder: Folder, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the table, including any segment column. If ``partitions`` is given, list and read only those."""
        reader = (
            folder.spark.read.schema(self.stored_schema)
            .format(self.file_format)
            .options(**self.options)
        )
        if partitions is None:
            return reader.load(folder.path)
        paths = [
            f"{folder.path}/{path}"
            for path in set(map(self.path_of, partitions))
            if folder.holds(path)
        ]
        if not paths:
            return conform_to_schema(folder.spark.range(0).select(), self.stored_schema)
        return reader.load(paths, basePath=folder.path)

    def lies_in(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate matching rows in the given partitions. It never evaluates to null.

        The predicate only compares bare partition columns with literals, so it can be pushed down to the
        metastore for partition pruning.
        """

        def build_in_predicate(key: str, values: Collection[str | None]) -> str:
            data_type = self.schema[key].dataType
            literals = [
                f"CAST({sql_text(value)} AS {data_type.simpleString()})"
                for value in values
                if value is not None
            ]
            if None in values and data_type == schemas.TEXT:
                literals.append("''")
            conditions = (
                [f"`{key}` IS NOT NULL AND `{key}` IN ({', '.join(literals)})"]
                if literals
                else []
            )
            return join_with_or(
                [*conditions, f"`{key}` IS NULL"] if None in values else conditions
            )

        def build_predicate(keys: Sequence[str], suffixes: Iterable[Partition]) -> str:
            branches = defaultdict(list)
            for first, *rest in suffixes:
                branches[first].append(rest)
            if len(keys) == 1:
                return build_in_predicate(keys[0], branches)
            return join_with_or(
                [
                    f"{build_in_predicate(keys[0], [first])} AND {build_predicate(keys[1:], rest)}"
                    for first, rest in branches.items()
                ]
            )

        # Use a single SQL expression, because building thousands of literal columns individually is slow.
        return F.expr(build_predicate(self.partition_by, partitions))

    def save(self, folder: Folder) -> None:
        metadata = vars(self) | {"schema": self.schema.jsonValue()}
        folder.notes(_LAYOUT_METADATA).add(json.dumps(metadata))

    @classmethod
    def load(cls, folder: Folder) -> "Layout | None":
        layout_json = folder.notes(_LAYOUT_METADATA).last()
        if layout_json is None:
            if folder.holds(f"{_LAYOUT_METADATA}.json"):
                raise ValueError(
                    f"{folder.path} was made before version 0.3; rebuild the warehouse in a new folder"
                )
            return None
        saved = cls(**json.loads(layout_json))
        tuple_fields = {
            "partition_by": tuple(saved.partition_by),
            "unique_by": tuple(saved.unique_by),
        }
        return replace(saved, schema=StructType.fromJson(saved.schema), **tuple_fields)


def parse_partition_path(path: str) -> Partition:
    values = (part.split("=", 1)[1] for part in path.split("/"))
    return tuple(
        None if value == _HIVE_NULL_PARTITION else unquote(value) for value in values
    )


def partition_value_columns(keys: Sequence[str]) -> list[Column]:
    """Return expressions that normalize the given partition columns to their ``Partition`` representation."""
    return [
        F.expr(f"nullif(nullif(string(`{key}`), ''), '{_HIVE_NULL_PARTITION}')")
        for key in keys
    ]
