"""Measure filter overlap: the rows each filter removes under every ordering, and its Shapley share of all removals.

The rows a filter removes depend only on the *set* of filters applied before it. These sets form a lattice, where an
edge applies one more filter and an ordering is a path from the empty set to the full set. Rows are aggregated into
counts per failure bitmask, those counts give the removals on every edge, and all reports are derived from the edges.
Forward and backward path counts give the number of orderings through each edge, so Shapley values are computed without
enumerating permutations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.groups import with_group_totals
from stationcast.llm.tables import stored

# These limits cap the two broadcast tables at 24,576 lattice edges and 322,560 ordering steps.
MAX_FILTERS = 12
MAX_FILTERS_IN_ORDERS = 8
_RESERVED_COLUMNS = "part applied filter orders kept removed redundant unique_fails shapley filter_order step".split()


@dataclass(frozen=True)
class FilterAudit:
    """Row counts on the lattice ``edges`` for each ``part``.

    An edge applies ``filter`` after the set ``applied``, a bitmask over ``filters``, and ``orders`` is the number of
    orderings that include it. Each edge counts the rows ``kept`` after it, ``removed`` by it, and ``redundant``
    (failing its filter but already removed). Each column in ``losses`` counts the removed rows in one category.
    """

    filters: Sequence[str]
    losses: Sequence[str]
    edges: DataFrame

    def shares(self) -> DataFrame:
        """Return ``unique_fails`` and ``shapley`` per ``part`` and ``filter``.

        ``unique_fails`` counts the rows that fail only that filter. ``shapley`` is the sum of its removals over all
        orderings; divide it by ``orders`` to get the filter's Shapley value.
        """
        is_last_filter = F.bit_count("applied") == len(self.filters) - 1
        return self.edges.groupBy("part", "filter").agg(
            F.sum(F.when(is_last_filter, F.col("removed"))).alias("unique_fails"),
            F.sum(F.col("orders") * F.col("removed")).alias("shapley"),
            F.sum("orders").alias("orders"),
        )

    def steps(self, separator: str = "") -> DataFrame:
        """Return the edge counts and filter shares per ``part``, ``filter_order`` and 1-based ``step``."""
        if len(self.filters) > MAX_FILTERS_IN_ORDERS:
            raise ValueError(
                f"Over {MAX_FILTERS_IN_ORDERS} filters have too many orders to list; use the edges."
            )
        filter_bits = {name: 1 << i for i, name in enumerate(self.filters)}
        step_rows = [
            {
                "filter_order": separator.join(order),
                "step": step,
                "applied": applied,
                "filter": name,
            }
            for order in permutations(self.filters)
            for step, (name, applied) in enumerate(
                zip(order, accumulate(map(filter_bits.get, order), initial=0)), 1
            )
        ]
        steps_df = F.broadcast(
            self.edges.sparkSession.createDataFrame(pa.Table.from_pylist(step_rows))
        )
        count_columns = [
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *self.losses,
            "shapley",
        ]
        joined = self.edges.join(self.shares(), ["part", "filter"]).join(
            steps_df, ["applied", "filter"]
        )
        return joined.select(
            "part", "filter_order", F.col("step").cast("int"), *count_columns
        )


def audit_filters(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    *,
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Audit filters within each ``part``. A filter removes the rows that match its entry in ``failure_conditions``.

    ``losses`` defines named row categories whose removals are also counted. A null condition is treated as false, and
    a null part as the empty string. Duplicate rows are all counted, and an empty input yields no parts. The input is
    scanned once and aggregated before the shuffle, so large parts do not cause skew.
    """
    filter_names, losses = list(failure_conditions), dict(losses or {})
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters.")
    if invalid_names := [
        name
        for name in losses
        if name.lower() in _RESERVED_COLUMNS or not name.isidentifier()
    ]:
        raise ValueError(f"Losses cannot be called {invalid_names}.")

    part = F.lit("") if part is None else F.coalesce(part.cast("string"), F.lit(""))
    failure_mask = sum(
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(failure_conditions.values())
    )
    counts = F.array(F.count("*"), *map(F.count_if, losses.values())).alias("counts")
    mask_counts = df.groupBy(part.alias("part"), failure_mask.alias("failed")).agg(
        counts
    )

    def sum_counts_if(condition: Column, count_idx: int = 0) -> Column:
        return F.sum(F.when(condition, F.col("counts")[count_idx]).otherwise(0))

    lattice = build_lattice_edges(filter_names)
    edge_counts = mask_counts.withColumn(
        "edge", F.explode(F.sequence(F.lit(0), F.lit(len(lattice) - 1)))
    )
    edge_counts = edge_counts.join(
        F.broadcast(df.sparkSession.createDataFrame(lattice)), "edge"
    )
    passes_previous = F.expr("failed & applied = 0")
    fails_current = F.expr("failed & bit != 0")
    edges = edge_counts.groupBy("part", "applied", "filter", "orders").agg(
        sum_counts_if(passes_previous & ~fails_current).alias("kept"),
        sum_counts_if(passes_previous & fails_current).alias("removed"),
        sum_counts_if(~passes_previous & fails_current).alias("redundant"),
        *(
            sum_counts_if(passes_previous & fails_current, count_idx).alias(name)
            for count_idx, name in enumerate(losses, 1)
        ),
    )
    return FilterAudit(filter_names, list(losses), stored(edges, "filter-edges"))


def build_lattice_edges(filters: Sequence[str]) -> pa.Table:
    """Build one numbered ``edge`` for each set of ``applied`` filters and next ``filter``, with that filter's ``bit``.

    ``orders`` counts the orderings through the edge: the paths into its source times the paths out of its target.
    """
    num_states = 1 << len(filters)
    filter_bits = {name: 1 << i for i, name in enumerate(filters)}
    edges = [
        (state, name, bit)
        for state in range(num_states)
        for name, bit in filter_bits.items()
        if not state & bit
    ]
    paths_to = [1] + [0] * (num_states - 1)
    paths_from = [0] * (num_states - 1) + [1]
    for state, _, bit in edges:
        paths_to[state | bit] += paths_to[state]
    for state, _, bit in reversed(edges):
        paths_from[state] += paths_from[state | bit]
    applied, names, edge_bits = zip(*edges)
    order_counts = [
        paths_to[state] * paths_from[state | bit] for state, _, bit in edges
    ]
    return pa.table(
        {
            "edge": range(len(edges)),
            "applied": applied,
            "filter": names,
            "bit": edge_bits,
            "orders": order_counts,
        }
    )


def flag_duplicates(df: DataFrame, digest_column: str, output_column: str) -> DataFrame:
    """Add ``output_column``, true if a row with a smaller ``doc_id`` has the same digest and false for null ids.

    ``df`` is read twice and shuffled, so it should be materialized without its text column.
    """
    aggregates = F.min("doc_id").alias("_first_id"), F.count("*").alias("_copies")
    grouped = with_group_totals(
        df,
        digest_column,
        *aggregates,
        spread_by="doc_id",
        having="_copies > 1",
        how="left",
    )
    return grouped.withColumn(
        output_column, F.expr("(doc_id > _first_id) IS TRUE")
    ).drop("_first_id", "_copies")
