"""Queries on hierarchies in which each node has at most one parent. Cycles are allowed.

All queries use pointer jumping (Wyllie, 1979): each pass replaces a node's ancestor with that
ancestor's ancestor, so the number of joins is logarithmic in the depth. Most nodes quickly converge
on a few ancestors, which skews the join key, so the joins use ``lookup_join``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.operators.joins import lookup_join
from wagelake.scratch import Scratch


class Forest:
    """A hierarchy built from ``edges``: one row per ``node``, whose ``parent`` is another row's node or null.

    Returned DataFrames are backed by tables in ``scratch`` and are only valid for its lifetime.
    """

    def __init__(self, edges: DataFrame, scratch: Scratch):
        self._scratch = scratch
        # After n passes, ``ancestor`` is 2**n levels above the node, unless the root is closer, in
        # which case the node is ``rooted``. ``lowest`` is the minimum node along that path.
        initial_state = edges.select(
            "node",
            "parent",
            F.coalesce("parent", "node").alias("ancestor"),
            F.col("parent").isNotNull().cast("bigint").alias("steps"),
            F.col("parent").isNull().alias("rooted"),
            F.col("node").alias("lowest"),
        )
        self._passes: list[DataFrame] = []
        self._loops: DataFrame | None = None
        self._record(initial_state.withColumn("lowered", F.lit(True)))
        # If no new node reaches a root in a pass, all remaining nodes lead into cycles.
        prev_unrooted = None
        while self._unrooted not in (0, prev_unrooted):
            prev_unrooted = self._unrooted
            self._jump()

    def roots(self) -> DataFrame:
        """Return each node's ``parent``, ``root`` and ``depth``. The last two are null if it leads into a cycle."""
        return self._passes[-1].select(
            "node",
            "parent",
            F.when(F.col("rooted"), F.col("ancestor")).alias("root"),
            F.when(F.col("rooted"), F.col("steps")).alias("depth"),
        )

    def loops(self) -> DataFrame:
        """Return the nodes that are on a cycle, with the cycle's minimum node as ``loop``."""
        if self._loops is None:
            self._settle_loops()
            state = self._passes[-1].filter(~F.col("rooted"))
            cycle_nodes = state.select(F.col("ancestor").alias("node")).distinct()
            self._loops = state.join(cycle_nodes, "node", "left_semi").select(
                "node", F.col("lowest").alias("loop")
            )
        return self._loops

    def subtree_totals(self, values: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Sum ``columns`` over each node and all of its descendants.

        ``values`` has one row per node. In each pass, every node propagates its partial sums to its
        ancestor for that pass. Nodes on a cycle all get the total of their connected component.
        """
        cycles = self.loops()
        sum_exprs = [F.sum(name).alias(name) for name in columns]
        totals = values.join(cycles, "node", "left").select(
            "node", F.col("loop").isNull().alias("in_tree"), *columns
        )
        for state in self._passes[:-1]:
            ancestors = state.filter(~F.col("rooted")).select("node", "ancestor")
            self_target = F.struct(F.col("node"), F.col("in_tree"))
            ancestor_target = F.struct(
                F.col("ancestor").alias("node"), F.lit(False).alias("in_tree")
            )
            should_propagate = F.col("in_tree") & F.col("ancestor").isNotNull()
            targets = F.when(
                should_propagate, F.array(self_target, ancestor_target)
            ).otherwise(F.array(self_target))
            totals = (
                totals.join(ancestors, "node", "left")
                .select(F.inline(targets), *columns)
                .groupBy("node")
                .agg(F.bool_or("in_tree").alias("in_tree"), *sum_exprs)
            )

        unrooted_df = (
            self._passes[-1].filter(~F.col("rooted")).select("node", "ancestor")
        )
        cycle_inputs = lookup_join(
            unrooted_df.join(values, "node"),
            cycles.toDF("ancestor", "loop"),
            "ancestor",
        )
        cycle_totals = lookup_join(
            cycles, cycle_inputs.groupBy("loop").agg(*sum_exprs), "loop"
        )
        return (
            totals.filter("in_tree")
            .select("node", *columns)
            .union(cycle_totals.select("node", *columns))
        )

    def _settle_loops(self) -> None:
        """Iterate until every unrooted node's ancestor is on a cycle and each cycle's minimum node is known.

        Convergence is reached when a pass reduces neither any ``lowest`` nor the number of distinct ancestors.
        """

        def count_ancestors(state: DataFrame) -> int:
            return state.filter(~F.col("rooted")).select("ancestor").distinct().count()

        while self._unrooted and (
            self._lowered
            or count_ancestors(self._passes[-1]) < count_ancestors(self._passes[-2])
        ):
            self._jump()

    def _jump(self) -> None:
        state = self._passes[-1]
        ancestor_state = state.select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "steps", "rooted", "lowest").alias("above"),
        )
        updated_state = lookup_join(
            state.filter(~F.col("rooted")), ancestor_state, "ancestor", "inner"
        ).select(
            "node",
            "parent",
            "above.ancestor",
            (F.col("steps") + F.col("above.steps")).alias("steps"),
            "above.rooted",
            F.least("lowest", "above.lowest").alias("lowest"),
            (F.col("above.lowest") < F.col("lowest")).alias("lowered"),
        )
        self._record(updated_state.unionByName(state.filter("rooted")))

    def _record(self, state: DataFrame) -> None:
        is_unrooted = ~F.col("rooted")
        materialized_state, metrics = self._scratch.keep_and_measure(
            state,
            unrooted=F.count_if(is_unrooted),
            lowered=F.count_if(is_unrooted & F.col("lowered")),
        )
        self._passes.append(materialized_state)
        self._unrooted, self._lowered = metrics["unrooted"], metrics["lowered"]
