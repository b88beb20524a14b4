"""Operator-level jobs over the account graph (accounts and follows).

These expose the individual conversion steps — dense ids, self-loop
filtering, encoding, degrees, pointers, column array, mirroring, limits —
and the other per-edge-type builds of the social graph, as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom import fs
from graphloom.functions.columns import col
from graphloom.functions.ordering import aggregation_tasks
from graphloom.model import NodeEncoding
from graphloom.operators.csr import (
    build_indices,
    build_indptr,
    dense_ids,
    drop_self_loops,
    edge_properties,
    encode_edges,
    fill_degrees,
    limit_edges,
    out_degrees,
    symmetrize,
)
from graphloom.operators.joins import lookup_join
from graphloom.operators.quality import parallel_pairs, quarantine, valid_edges
from graphloom.sources.tables import read_table

TEST_MODE_LIMIT = 50_000


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "nodes_account")


def follows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edges_follows")


def account_ids(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> NodeEncoding:
    """Dense ids of the accounts; of their other columns only ``keep`` is read."""
    nodes = accounts(spark, folder)
    return dense_ids(nodes.select(col(nodes.columns[0]), *[col(c) for c in keep]))


def valid_follows(spark: SparkSession, folder: str, edges: DataFrame | None = None,
                  keep: tuple[str, ...] = ()) -> tuple[NodeEncoding, DataFrame, list[str]]:
    """Account ids and the valid follows entries (both endpoints accounts,
    source != target) encoded as (csr_source, csr_target, <properties>)."""
    enc = account_ids(spark, folder, keep)
    edges = follows(spark, folder) if edges is None else edges
    props = edge_properties(edges)
    return enc, encode_edges(drop_self_loops(edges), enc, enc, props), props


def dense_ids_account(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping of account ids to dense ids (the CSR mapping table)."""
    return account_ids(spark, folder).mapping


def dense_ids_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping of venue keys (ordered by code point) to dense ids."""
    return dense_ids(read_table(spark, folder, "nodes_venue")).mapping


def sort_nodes_account(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows in key order with their dense id as ``pos``."""
    return dense_ids(accounts(spark, folder)).nodes


def drop_self_loops_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Follows rows with both endpoints set and different."""
    return drop_self_loops(follows(spark, folder))


def encode_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Follows rows with both endpoints replaced by dense account ids;
    self-loops stay, dangling and null endpoints drop out."""
    enc = account_ids(spark, folder)
    edges = follows(spark, folder)
    return encode_edges(edges, enc, enc, edge_properties(edges))


def out_degrees_follows(spark: SparkSession, folder: str) -> DataFrame:
    _, entries, _ = valid_follows(spark, folder)
    return out_degrees(entries)


def fill_degrees_follows(spark: SparkSession, folder: str) -> DataFrame:
    enc, entries, _ = valid_follows(spark, folder)
    return fill_degrees(spark, out_degrees(entries), enc.count)


def build_indptr_follows(spark: SparkSession, folder: str) -> DataFrame:
    enc, entries, _ = valid_follows(spark, folder)
    return build_indptr(spark, entries, enc.count)[0]


def reverse_follows_csr(spark: SparkSession, folder: str) -> DataFrame:
    """Row pointers grouped by dense target: the incoming-edge index."""
    enc, entries, _ = valid_follows(spark, folder)
    return build_indptr(spark, entries, enc.count, by="csr_target")[0]


def build_indices_follows(spark: SparkSession, folder: str) -> DataFrame:
    _, entries, props = valid_follows(spark, folder)
    indices, _ = build_indices(entries, props)
    return indices.drop("csr_source")


def symmetrize_follows(spark: SparkSession, folder: str) -> DataFrame:
    _, entries, props = valid_follows(spark, folder)
    return symmetrize(entries, props)


def limit_edges_test_mode(spark: SparkSession, folder: str, limit: int = TEST_MODE_LIMIT,
                          edge_tables: int = 3) -> DataFrame:
    """Test-mode slice of follows: ``limit // edge_tables`` smallest valid
    entries (the per-table share of the limit over the graph's edge tables);
    a limit of 0 keeps everything."""
    _, entries, props = valid_follows(spark, folder)
    if not limit:
        return entries
    return limit_edges(entries, limit // edge_tables, props)


def snapshot_follows_csr_as_of(spark: SparkSession, folder: str,
                               cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """Row pointers of the follows graph built from rows created before
    ``cutoff`` (event time); every account keeps its slot."""
    edges = follows(spark, folder).where(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"))
    enc, entries, _ = valid_follows(spark, folder, edges)
    return build_indptr(spark, entries, enc.count)[0]


def lives_in_to_csr(spark: SparkSession, folder: str) -> DataFrame:
    """Directed account-to-city row pointers; rows whose raw account id
    equals the raw city id are dropped even though the types differ."""
    acc = account_ids(spark, folder)
    city = dense_ids(read_table(spark, folder, "nodes_city"))
    edges = read_table(spark, folder, "edges_lives_in")
    entries = encode_edges(drop_self_loops(edges), acc, city, edge_properties(edges))
    return build_indptr(spark, entries, acc.count)[0]


def attended_to_csr_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Account-to-venue column array with exact string key matching."""
    acc = account_ids(spark, folder)
    venue = dense_ids(read_table(spark, folder, "nodes_venue"))
    edges = read_table(spark, folder, "edges_attended")
    props = edge_properties(edges)
    entries = encode_edges(drop_self_loops(edges), acc, venue, props)
    return build_indices(entries, props)[0].drop("csr_source")


def attribute_names(nodes: DataFrame) -> DataFrame:
    """Property columns (all but the key) that some row carries, in
    ascending name order: (position, name).  One aggregation of non-null
    counts over the property columns."""
    props = nodes.columns[1:]
    spark = nodes.sparkSession
    if not props:
        return spark.createDataFrame([], "position long, name string")
    counts = nodes.agg(*[F.count(col(c)).alias(f"c{i}") for i, c in enumerate(props)]).collect()[0]
    carried = sorted(c for i, c in enumerate(props) if counts[f"c{i}"] > 0)
    return spark.createDataFrame(list(enumerate(carried, start=1)), "position long, name string")


def attribute_names_account(spark: SparkSession, folder: str) -> DataFrame:
    return attribute_names(accounts(spark, folder))


def valid_follow_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid follows rows with original ids and all columns."""
    acc = accounts(spark, folder)
    return valid_edges(follows(spark, folder), acc, acc)


def quarantine_invalid_follows(spark: SparkSession, folder: str, csr_dir: str | None = None) -> DataFrame:
    """Every follows row the conversion drops, with the first reason, written
    as ``social_quarantine_follows`` beside the CSR tables and read back.
    Without ``csr_dir``, the folder of a stored CSR, the CSR is built first."""
    acc = accounts(spark, folder)
    csr_dir = csr_dir or stored_follows_csr(spark, folder, follows(spark, folder))
    path = f"{csr_dir}/social_quarantine_follows.parquet"
    quarantine(follows(spark, folder), acc, acc).write.mode("errorifexists").parquet(path)
    fs.record_made(spark, path)
    return spark.read.parquet(path)


def parallel_follows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered account pairs joined by more than one valid follows row."""
    return parallel_pairs(valid_follow_rows(spark, folder))


def isolated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that are neither source nor target of any valid row."""
    enc, entries, _ = valid_follows(spark, folder)
    touched = entries.select(F.explode(F.array("csr_source", "csr_target")).alias("csr_index")).distinct()
    return enc.mapping.join(touched, "csr_index", "left_anti").select(F.col("original_node_id").alias("id"))


def degree_histogram_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of accounts per undirected degree (out + in), zeros included."""
    enc, entries, props = valid_follows(spark, folder)
    ends = entries.select(F.explode(F.array("csr_source", "csr_target")).alias("n"))
    deg = fill_degrees(spark, out_degrees(ends, "n").withColumnRenamed("n", "csr_source"), enc.count)
    return deg.groupBy(F.col("deg").alias("degree")).agg(F.count(F.lit(1)).alias("accounts"))


def top_followed_accounts(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the most distinct followers, ties by smaller id.
    Distinct (target, follower) pairs first, then counts per target; both
    aggregations combine map-side, so the hub costs no single task."""
    enc, entries, _ = valid_follows(spark, folder)
    followers = (
        entries.select("csr_target", "csr_source").distinct()
        .groupBy("csr_target").agg(F.count(F.lit(1)).alias("followers"))
    )
    top = followers.orderBy(F.col("followers").desc(), F.col("csr_target").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("followers").desc(), F.col("csr_target").asc()))
    )
    ids = enc.mapping.select(F.col("csr_index").alias("csr_target"), F.col("original_node_id").alias("id"))
    return ranked.join(ids, "csr_target").select(F.col("rank").cast("long"), "id", "followers")


def follows_growth_diff(spark: SparkSession, folder: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """Per ordered pair, valid rows before ``cutoff`` (by created_at) and in
    all, where they differ.  One aggregation over the valid rows."""
    rows = follows(spark, folder).select("source", "target", "created_at")
    acc = accounts(spark, folder)
    # a pair hardly repeats, so each task gets about as many rows however many there are
    valid = valid_edges(rows, acc, acc).repartition(aggregation_tasks(rows), "source", "target")
    before = F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")
    per_pair = valid.groupBy("source", "target").agg(
        F.count_if(before).cast("long").alias("rows_before"),
        F.count(F.lit(1)).cast("long").alias("rows_after"),
    )
    return per_pair.where(F.col("rows_before") != F.col("rows_after")).withColumn(
        "added", F.col("rows_after") - F.col("rows_before")
    )


def approx_distinct_followers(spark: SparkSession, folder: str, log_registers: int = 14) -> DataFrame:
    """Estimated distinct followers per followed account.

    One HyperLogLog sketch per account, merged map-side.  Sketches of few
    followers list them and are all but exact; the others have a relative
    error of about 0.8 % with 2^14 registers."""
    enc, entries, _ = valid_follows(spark, folder)
    est = entries.groupBy("csr_target").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("csr_source", log_registers)).cast("double").alias("followers_estimate")
    )
    ids = enc.mapping.select(F.col("csr_index").alias("csr_target"), F.col("original_node_id").alias("id"))
    return lookup_join(est, "csr_target", ids, enc.count).select("id", "followers_estimate")


def approx_out_degree_quantiles(spark: SparkSession, folder: str,
                                quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of out-degree over all accounts (zeros
    included), from one mergeable quantile sketch."""
    enc, entries, _ = valid_follows(spark, folder)
    deg = fill_degrees(spark, out_degrees(entries), enc.count)
    qs = list(quantiles)
    row = deg.agg(F.percentile_approx("deg", qs, accuracy).alias("q"))
    return row.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                            F.col("q").alias("degree")))).select(
        F.col("quantile").cast("double"), F.col("degree").cast("long"))


def sample_follows(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Seeded Bernoulli sample of the valid follows rows.

    Each row is kept when a hash of the seed and the row's place in the
    input (file name and row index) falls below ``fraction``: repeated rows get
    independent draws, and the same input and seed give the same rows on
    any cluster layout."""
    acc = accounts(spark, folder)
    raw = follows(spark, folder)
    placed = raw.select("*", F.col("_metadata.file_name").alias("__gl_f"),
                        F.col("_metadata.row_index").alias("__gl_r"))
    draw = (F.xxhash64(F.lit(seed), F.col("__gl_f"), F.col("__gl_r")).bitwiseAND(F.lit((1 << 53) - 1))
            / F.lit(float(1 << 53)))
    kept = placed.where(draw < fraction)
    return valid_edges(kept.drop("__gl_f", "__gl_r"), acc, acc)


def stored_follows_csr(spark: SparkSession, folder: str, edges: DataFrame) -> str:
    """Store the directed account/follows CSR built from ``edges``; returns
    its folder (prefix ``social``)."""
    from graphloom.plans.social import SOCIAL_PREFIX, convert
    from graphloom.sources.tables import load_graph

    graph = load_graph({"nodes_account": accounts(spark, folder), "edges_follows": edges},
                       endpoints={"follows": ("account", "account")})
    out_dir, _, _ = convert(spark, graph, True, SOCIAL_PREFIX, run_name="append")
    return out_dir


def append_follows(spark: SparkSession, csr_dir: str, delta: DataFrame, batch_id: str) -> DataFrame:
    """Merge new follows rows into the stored CSR once per ``batch_id`` and
    return the merged row pointers (pos, ptr)."""
    from graphloom.operators.incremental import merge_edges
    from graphloom.plans.social import SOCIAL_PREFIX
    from graphloom.sources.csr_store import read_csr

    merge_edges(spark, csr_dir, SOCIAL_PREFIX, "follows", delta, batch_id)
    return read_csr(spark, csr_dir, SOCIAL_PREFIX).indptr["follows"]
