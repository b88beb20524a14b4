"""The two graph shapes the library works with.

``PropertyGraph`` is the input: node tables keyed by their first column and
edge tables with ``source``/``target`` endpoint columns.  ``CsrGraph`` is the
Compressed Sparse Row encoding: per node type a dense id mapping and the node
rows in key order, and per edge type a row-pointer array (``indptr``) and a
column array (``indices``).  Every table carries an explicit ``pos`` column in
memory, because DataFrames have no row order; it is dropped on disk, where the
physical row order carries it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PropertyGraph:
    nodes: dict[str, DataFrame]
    edges: dict[str, DataFrame]
    endpoints: dict[str, tuple[str, str]]
    node_tables: dict[str, str] = field(default_factory=dict)
    edge_tables: dict[str, str] = field(default_factory=dict)

    def key_column(self, node_type: str) -> str:
        return self.nodes[node_type].columns[0]


@dataclass(frozen=True)
class NodeEncoding:
    """Dense ids of one node type.

    ``nodes``: (pos, <input columns>) in key order; ``mapping``:
    (csr_index, original_node_id); ``count``: N.
    """

    nodes: DataFrame
    mapping: DataFrame
    count: int
    key: str


@dataclass(frozen=True)
class EdgeEncoding:
    """CSR arrays of one edge type.

    ``entries``: the stored entries as (csr_source, csr_target,
    <properties>), in no particular order; the column array is these rows
    sorted by source, target and properties (see
    ``graphloom.operators.csr.indices_order``).  ``indptr``: (pos, ptr) for
    pos in 0..N(source type), in position order.  ``count``: number of
    stored entries.
    """

    entries: DataFrame
    indptr: DataFrame
    count: int
    from_type: str
    to_type: str
    properties: list[str]


@dataclass(frozen=True)
class CsrGraph:
    nodes: dict[str, NodeEncoding]
    edges: dict[str, EdgeEncoding]
    directed: bool
    node_tables: dict[str, str] = field(default_factory=dict)
    edge_tables: dict[str, str] = field(default_factory=dict)

    @property
    def n_nodes(self) -> int:
        return sum(n.count for n in self.nodes.values())

    @property
    def n_edges(self) -> int:
        return sum(e.count for e in self.edges.values())
