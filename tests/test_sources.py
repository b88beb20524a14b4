"""Schema-file declarations and edge-list line rules on invented inputs."""

from __future__ import annotations
from graphloom.sources.schema_catalog import declarations, resolve_edge_types

import pytest


def test_relationship_declarations(spark):
    text = (
        "CREATE NODE TABLE A(id INT64, PRIMARY KEY(id));\r\n"
        "create rel table `Knows` (\n from `A` to B, x INT64);\n"
        "CREATE REL TABLE IF NOT EXISTS Skip(FROM A TO B);\n"
        "// CREATE REL TABLE Commented(FROM A TO C);\n"
        "CREATE REL TABLE Pair(FROM A TO B, FROM B TO C);\n"
        "CREATE REL TABLE Knows(FROM B TO C);\n"
    )
    files = spark.createDataFrame([("x.cypher", text), ("empty.cypher", "")], "path string, content string")
    got = sorted(tuple(r) for r in declarations(files).collect())
    assert got == [("x.cypher", "commented", "a", "c"), ("x.cypher", "knows", "b", "c"),
                   ("x.cypher", "pair", "a", "b")]


def test_resolution_rules():
    assert resolve_edge_types(["Follows"], ["account"], {}) == [("Follows", "account", "account", "fallback")]
    assert resolve_edge_types(["follows"], ["account", "city"], {"FOLLOWS": ("Account", "City")}) == [
        ("follows", "account", "city", "schema")]
    with pytest.raises(ValueError):
        resolve_edge_types(["x"], ["a", "b"], {})
