"""Publishing several tables together, so that a stopped run can be finished.

A build stages all its tables in one folder beside the published ones.  Once
they are complete, a small plan there names what is published and what is
retired.  From then on the swap is decided: each step can be repeated, and the
next run that opens the output folder finishes it before anything else.

A replaced table is removed if this run made it.  Otherwise it moves out of the
output folder into ``<output folder>-replaced``, for its owner to delete, and so
does what stopped runs left half written.  ``_written`` holds one empty file per
table that the library published; a table without one is never touched.  One run
at a time may write to an output folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from graphloom import fs

STAGING = "_staging-"
PLAN = "swap.json"


def new_staging(spark: SparkSession, out_dir: str) -> str:
    """A fresh folder under ``out_dir`` for the tables of one build."""
    path = f"{out_dir}/{STAGING}{uuid.uuid4().hex[:12]}"
    fs.mkdirs(spark, path)
    fs.record_made(spark, path)
    return path


def refuse_foreign(spark: SparkSession, out_dir: str, names: list[str]) -> None:
    """Raise if one of the existing files ``names`` was not written by this library."""
    foreign = [n for n in names if fs.exists(spark, f"{out_dir}/{n}")
               and not fs.made_here(spark, f"{out_dir}/{n}") and not fs.exists(spark, f"{out_dir}/_written/{n}")]
    if foreign:
        raise PermissionError(f"refusing to replace in {out_dir} what this library did not write: {', '.join(foreign)}")


def publish(spark: SparkSession, out_dir: str, staging: str, retired: list[str] | None = None,
            marker: str | None = None) -> str | None:
    """Put everything staged in place of what has the same name, take away the
    tables ``retired`` and the remains of stopped runs, and write the file
    ``marker`` last.  Returns the folder that took what an earlier run had
    written, or None if there was nothing."""
    names = fs.list_names(spark, staging)
    for name in names:
        fs.record_made(spark, f"{staging}/{name}")
        if not fs.exists(spark, f"{out_dir}/_written/{name}"):
            fs.write_bytes(spark, f"{out_dir}/_written/{name}", b"")
    gone = sorted(set(retired or []) - set(names))
    remains = [n for n in fs.list_names(spark, out_dir) if n.startswith(STAGING) and not staging.endswith(n)]
    plan = {"tables": names, "retired": gone + [f"_written/{n}" for n in gone] + remains, "marker": marker}
    fs.write_bytes(spark, f"{staging}/{PLAN}", json.dumps(plan).encode("utf-8"))
    return _finish(spark, out_dir, staging)


def finish_swaps(spark: SparkSession, out_dir: str) -> None:
    """Finish what an earlier run had decided to publish but did not complete."""
    for name in fs.list_names(spark, out_dir):
        if name.startswith(STAGING) and fs.exists(spark, f"{out_dir}/{name}/{PLAN}"):
            _finish(spark, out_dir, f"{out_dir}/{name}")


def _finish(spark: SparkSession, out_dir: str, staging: str) -> str | None:
    plan = json.loads(fs.read_text(spark, f"{staging}/{PLAN}"))
    replaced = f"{out_dir}-replaced/{uuid.uuid4().hex[:12]}"
    for name in plan["retired"]:
        _take_away(spark, f"{out_dir}/{name}", f"{replaced}/{name}")
    for name in plan["tables"]:
        if fs.exists(spark, f"{staging}/{name}"):
            _take_away(spark, f"{out_dir}/{name}", f"{replaced}/{name}")
            fs.rename(spark, f"{staging}/{name}", f"{out_dir}/{name}")
    if plan["marker"] and not fs.exists(spark, f"{out_dir}/{plan['marker']}"):
        folder = f"{out_dir}/{plan['marker']}".rsplit("/", 1)[0]
        if not fs.exists(spark, folder):
            fs.mkdirs(spark, folder)
            fs.record_made(spark, folder)
        fs.write_bytes(spark, f"{out_dir}/{plan['marker']}", b"")
    fs.rename(spark, f"{staging}/{PLAN}", f"{staging}/{PLAN}.done")
    _take_away(spark, staging, f"{replaced}/{staging.rsplit('/', 1)[1]}")
    return replaced if fs.exists(spark, replaced) else None


def _take_away(spark: SparkSession, path: str, aside: str) -> None:
    if not fs.exists(spark, path):
        return
    if fs.made_here(spark, path):
        fs.remove_made(spark, path)
    else:
        fs.mkdirs(spark, aside.rsplit("/", 1)[0])
        fs.rename(spark, path, aside)
