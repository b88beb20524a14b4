"""File-system helpers over the Hadoop FileSystem API of the running session.

Everything goes through the JVM's Hadoop client, so the same code works for
local paths, HDFS and object stores.  The module also keeps a ledger of the
paths this process published: destructive helpers only ever remove paths that
are in that ledger, never a path that merely arrived as an argument.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

_LEDGER_LOCK = threading.Lock()
_LEDGER: set[str] = set()


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _jvm_path(spark, path)
    return str(fs.makeQualified(p).toString())


def record_made(spark: SparkSession, path: str) -> None:
    """Note that this process created ``path`` in the current run."""
    with _LEDGER_LOCK:
        _LEDGER.add(qualify(spark, path))


def made_here(spark: SparkSession, path: str) -> bool:
    with _LEDGER_LOCK:
        return qualify(spark, path) in _LEDGER


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside directory ``path`` (empty if absent)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, size) of the plain files directly inside directory ``path``."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        if s.isFile():
            out.append((str(s.getPath().getName()), int(s.getLen())))
    return sorted(out)


def file_size(spark: SparkSession, path: str) -> int:
    fs, p = _jvm_path(spark, path)
    return int(fs.getFileStatus(p).getLen())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename where the file system offers one (HDFS, local).

    What this process made stays known as such under its new name."""
    made = made_here(spark, src)
    fs, p = _jvm_path(spark, src)
    _, q = _jvm_path(spark, dst)
    if fs.exists(q):
        raise FileExistsError(dst)
    if not fs.rename(p, q):
        raise OSError(f"could not rename {src} to {dst}")
    with _LEDGER_LOCK:
        _LEDGER.discard(qualify(spark, src))
    if made:
        record_made(spark, dst)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove ``path`` recursively, but only if this process created it.

    Anything else is refused: the library never deletes data it did not write
    in the same run.
    """
    if not made_here(spark, path):
        raise PermissionError(
            f"refusing to remove {path}: it was not written by this run; "
            "remove it yourself or choose another output directory"
        )
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
    with _LEDGER_LOCK:
        _LEDGER.discard(qualify(spark, path))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file (a sidecar) atomically: temporary name, then rename."""
    fs, p = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".inprogress")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    if fs.exists(p):
        if not made_here(spark, path):
            fs.delete(tmp, False)
            raise FileExistsError(path)
        fs.delete(p, False)
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")
    record_made(spark, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file (a sidecar) through the Hadoop client."""
    return read_bytes(spark, path).decode("utf-8")


def concat_files(spark: SparkSession, parts: list[str], target: str) -> None:
    """Join ``parts`` (in the given order) into one file ``target``.

    Uses the file system's metadata-only ``concat`` where supported (HDFS);
    otherwise streams the parts through the JVM with a fixed-size buffer.
    """
    fs, t = _jvm_path(spark, target)
    jvm = spark.sparkContext._jvm
    if fs.exists(t):
        raise FileExistsError(target)
    jparts = [jvm.org.apache.hadoop.fs.Path(x) for x in parts]
    if str(fs.getScheme()) == "hdfs" and len(jparts) > 1 and all(made_here(spark, x) for x in parts):
        # HDFS joins blocks of files in one namespace operation; the parts
        # (written by this run) are consumed into the target.
        fs.rename(jparts[0], t)
        rest = jvm.java.lang.reflect.Array.newInstance(jvm.org.apache.hadoop.fs.Path, len(jparts) - 1)
        for i, jp in enumerate(jparts[1:]):
            rest[i] = jp
        fs.concat(t, rest)
        record_made(spark, target)
        return
    out = fs.create(t, False)
    try:
        for jp in jparts:
            stream = fs.open(jp)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()
    record_made(spark, target)


def open_for_write(spark: SparkSession, path: str):
    """A new Hadoop output stream at ``path`` (fails if it exists)."""
    fs, p = _jvm_path(spark, path)
    return fs.create(p, False)


def copy_into(spark: SparkSession, path: str, out, without_last: int = 0) -> None:
    """Copy the file at ``path``, less its last ``without_last`` bytes, to the
    open stream ``out``; the bytes stay inside the JVM."""
    fs, p = _jvm_path(spark, path)
    size = int(fs.getFileStatus(p).getLen()) - without_last
    stream = fs.open(p)
    try:
        copied = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.copyLarge(stream, out, 0, size)
    finally:
        stream.close()
    if copied != size:
        raise OSError(f"{path} ended after {copied} of {size} bytes")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Contents of a small file (a header or sidecar)."""
    fs, p = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        buf = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 65536, False)
        return bytes(buf.toByteArray())
    finally:
        stream.close()
