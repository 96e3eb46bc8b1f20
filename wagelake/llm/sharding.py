"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards (Weil et al., 2006).

At each level, the row's key is hashed with each child's name and converted to an exponential variate whose
rate is the child's weight. The child with the smallest value is selected, with probability proportional to
its weight. Each value is independent of the other children, so changing one weight only moves rows into or
out of that subtree, never between two unchanged subtrees. Only built-in Spark functions are used.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelake.operators.joins import lookup_join
from wagelake.scratch import materialize

# The path from the root to a region, rack or shard.
Path = tuple[str | int, ...]

_CHILDREN_SCHEMA = "array<array<struct<name string, weight double, number int>>>"


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> Path:
        return self.region, self.rack, self.number


@dataclass(frozen=True)
class ShardTree:
    """Shard topology. Regions and racks sum their shards' weights unless ``pinned``. Zero weight drains a shard."""

    shards: tuple[Shard, ...]
    pinned: Mapping[Path, float] = field(default_factory=dict)
    seed: int = 0

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Two shards have the same number")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "Shards need finite weights of zero or more, and one of them above zero"
            )
        if not all(0 < weight < math.inf for weight in self.pinned.values()):
            raise ValueError("A pinned weight must be finite and above zero")

    @classmethod
    def regular(
        cls,
        num_shards: int,
        *,
        per_rack: int = 4,
        racks_per_region: int = 2,
        seed: int = 0,
    ) -> "ShardTree":
        """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order."""
        placements = (
            (number, *divmod(number // per_rack, racks_per_region))
            for number in range(num_shards)
        )
        return cls(
            tuple(
                Shard(n, f"region-{region}", f"rack-{rack}")
                for n, region, rack in placements
            ),
            seed=seed,
        )

    def with_shard(self, region: str, rack: str, weight: float = 1.0) -> "ShardTree":
        """Add a shard with the next number, without moving rows between existing shards.

        Its ancestors' weights are pinned, so it takes rows from its rack if the rack exists, from its region
        if the rack is new, and evenly from all shards if the region is new. ``rebalanced`` clears the pins.
        """
        weights = self.weights()
        ancestor_weights = {
            path: weights[path]
            for path in ((region,), (region, rack))
            if path in weights
        }
        new_shard = Shard(
            max(shard.number for shard in self.shards) + 1, region, rack, weight
        )
        return replace(
            self,
            shards=(*self.shards, new_shard),
            pinned={**self.pinned, **ancestor_weights},
        )

    def reweighted(self, weights: Mapping[int, float]) -> "ShardTree":
        """Return a tree with updated weights for the given shard numbers."""
        if unknown := set(weights) - {shard.number for shard in self.shards}:
            raise ValueError(f"There are no shards {sorted(unknown)}")
        return replace(
            self,
            shards=tuple(
                replace(s, weight=weights.get(s.number, s.weight)) for s in self.shards
            ),
        )

    def rebalanced(self) -> "ShardTree":
        """Return a tree with no pinned weights, so each shard's share of rows is proportional to its weight."""
        return replace(self, pinned={})

    def weights(self) -> dict[Path, float]:
        """Return the effective weight of every node that can receive rows."""
        sums = defaultdict(float)
        for shard in sorted(self.shards, key=lambda shard: shard.number):
            for depth in range(1, len(shard.path) + 1):
                sums[shard.path[:depth]] += shard.weight
        return {
            path: self.pinned.get(path, weight)
            for path, weight in sums.items()
            if weight
        }

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key, which is hashed as a string. All null keys map to the same shard."""
        key_hash = F.xxhash64(F.lit(self.seed).cast("long"), key.cast("string"))
        weights = self.weights()

        def score_child(child: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, child["name"]), 12) + 0.5
            ) / float(1 << 52)
            return F.struct(
                (-F.log(uniform) / child["weight"]).alias("time"),
                child["number"].alias("number"),
            )

        node, parents = F.lit(0), [()]
        for depth in (1, 2, 3):
            paths = [path for path in weights if len(path) == depth]
            children = {parent: [] for parent in parents}
            for index, path in enumerate(paths):
                number = path[-1] if depth == 3 else index
                children[path[:-1]].append(
                    {
                        "name": json.dumps(path),
                        "weight": weights[path],
                        "number": number,
                    }
                )
            level = F.from_json(
                F.lit(json.dumps(list(children.values()))), _CHILDREN_SCHEMA
            )
            node, parents = (
                F.array_min(F.transform(F.get(level, node), score_child))["number"],
                paths,
            )
        return node


def assign_shards(
    docs: DataFrame, tree: ShardTree, key_column: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's consecutive zero-based index in its shard, ordered by key.

    The shard depends only on the key and the tree. Rows with equal keys, including duplicate rows, share a
    shard and get adjacent slots in unspecified order, so keying on the text co-locates exact duplicates.
    Null keys sort first. Texts of any length are never inspected and pass through like all other columns.
    Empty input returns no rows.

    To avoid numbering a whole shard in one task, rows are range-partitioned, which also splits hot keys.
    A slot is the row's index within its range plus the row counts of the shard's preceding ranges.
    """
    key = F.col(key_column)
    rows = docs.select(
        F.struct("*").alias("row"), key.alias("key"), tree.shard_of(key).alias("shard")
    )
    partitioned = rows.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        "shard", "key", "origin"
    )
    # Range boundaries are resampled on every evaluation, so materialize to keep the numbering stable.
    numbered = materialize(
        partitioned.sortWithinPartitions("shard", "key").select(
            "row",
            "shard",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    range_stats = numbered.groupBy("shard", "range").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("size")
    offsets = materialize(
        range_stats.select(
            "shard", "range", (preceding_count - F.col("first")).alias("shift")
        )
    )
    passthrough = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    slot = F.col("serial") + F.col("shift")
    return lookup_join(numbered, offsets, ["shard", "range"], "inner").select(
        *passthrough, "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, tree: ShardTree, path: str, key_column: str = "doc_id"
) -> None:
    """Write the output of ``assign_shards`` as Parquet to the new directory ``path``, partitioned by shard."""
    assigned = assign_shards(docs, tree, key_column)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{path}/shards"
    )
    # Empty input writes no data files, so save the schema separately. It also serves as a completion marker.
    assigned.limit(0).write.parquet(f"{path}/columns")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_shards``. Filters on ``shard`` use partition pruning to skip other shards."""
    schema = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(schema).parquet(f"{path}/shards").to(schema)


def plan_moves(
    docs: DataFrame,
    old_tree: ShardTree,
    new_tree: ShardTree,
    key_column: str = "doc_id",
) -> DataFrame:
    """Count the ``rows`` that a topology change would move between each pair of shards. Reads only the key column."""
    key = F.col(key_column)
    moves = docs.groupBy(
        old_tree.shard_of(key).alias("from_shard"),
        new_tree.shard_of(key).alias("to_shard"),
    )
    return moves.agg(F.count("*").alias("rows")).filter(
        F.col("from_shard") != F.col("to_shard")
    )
