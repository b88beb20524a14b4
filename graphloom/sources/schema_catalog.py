"""Relationship declarations of graph schema files, read as a Spark job.

A schema file holds ``CREATE NODE TABLE`` / ``CREATE REL TABLE`` statements.
Only the endpoint types of relationships matter to a conversion.  The match
is deliberately simple and stable: it ignores case, allows backticks around
names, takes only the first ``FROM ... TO ...`` pair, does not match
``IF NOT EXISTS``, does not understand comments (a declaration inside one
counts), and lets the later of two declarations of one name win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Case-insensitive pattern of one relationship declaration; groups: name,
# from-type, to-type.  Names are runs of ASCII letters, digits and
# underscores, optionally in backticks; words are separated by white space
# (line breaks included), the parenthesis may follow the name directly.
# The pattern is valid in both Java and RE2 syntax.
_NAME = r"\s+`?(\w+)`?"
REL_DECLARATION = r"(?i)CREATE\s+REL\s+TABLE" + _NAME + r"\s*\(\s*FROM" + _NAME + r"\s+TO" + _NAME


def declarations(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """(path, edge, from_type, to_type) per file and relationship name, all
    names lower-cased, the later declaration of a name winning."""
    text = F.col(content)
    found = files.select(
        F.col(path).alias("path"),
        F.arrays_zip(
            F.regexp_extract_all(text, F.lit(REL_DECLARATION), 1).alias("edge"),
            F.regexp_extract_all(text, F.lit(REL_DECLARATION), 2).alias("from_type"),
            F.regexp_extract_all(text, F.lit(REL_DECLARATION), 3).alias("to_type"),
        ).alias("decl"),
    )
    rows = found.select("path", F.posexplode("decl").alias("i", "d")).select(
        "path",
        "i",
        F.lower(F.col("d.edge")).alias("edge"),
        F.lower(F.col("d.from_type")).alias("from_type"),
        F.lower(F.col("d.to_type")).alias("to_type"),
    )
    last = rows.groupBy("path", "edge").agg(
        F.max_by(F.struct("from_type", "to_type"), F.col("i")).alias("ft")
    )
    return last.select("path", "edge", "ft.from_type", "ft.to_type")


def relationship_catalog(spark: SparkSession, schema_files: DataFrame) -> DataFrame:
    """Declared relationships of every stored schema file."""
    return declarations(schema_files)


def endpoint_map(decls: DataFrame) -> dict[str, tuple[str, str]]:
    """Declarations of one file as {edge: (from_type, to_type)}; the result
    is one row per declared relationship, so it is small."""
    return {r["edge"]: (r["from_type"], r["to_type"]) for r in decls.collect()}


class EdgeTypeError(ValueError):
    """An edge table's endpoint types cannot be decided without guessing."""


def resolve_edge_types(
    edge_types: list[str],
    node_types: list[str],
    declared: dict[str, tuple[str, str]],
) -> list[tuple[str, str, str, str]]:
    """(edge_type, from_type, to_type, resolved_by) for each edge type.

    Names compare without regard to case.  A declaration naming two existing
    node types resolves by schema; otherwise a graph with exactly one node
    type falls back to it at both ends; anything else raises.
    """
    by_lower = {n.lower(): n for n in node_types}
    decl = {k.lower(): v for k, v in declared.items()}
    out = []
    for et in edge_types:
        d = decl.get(et.lower())
        if d and d[0].lower() in by_lower and d[1].lower() in by_lower:
            out.append((et, by_lower[d[0].lower()], by_lower[d[1].lower()], "schema"))
        elif len(node_types) == 1:
            only = node_types[0]
            out.append((et, only, only, "fallback"))
        else:
            raise EdgeTypeError(
                f"edge type {et}: no declaration names two existing node types "
                f"({sorted(node_types)}) and there are several node types"
            )
    return out
