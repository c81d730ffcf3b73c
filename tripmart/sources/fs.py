"""Small file-system helpers that work on any path Spark can write.

They go through Hadoop's ``FileSystem`` of the running session, so the same
calls serve local folders, HDFS and object stores alike. A session without a
JVM gateway (a remote client) can still use local paths, through Python's
own file functions.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def _gateway(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None


def _local(path: str) -> str:
    if path.startswith("file:"):
        return urlparse(path).path
    if "://" not in path:
        return path
    raise RuntimeError(f"{path} needs a session with a JVM gateway")


def _jvm_fs(sc, path: str):
    jvm = sc._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    sc = _gateway(spark)
    if sc is None:
        return os.path.exists(_local(path))
    fs, p, _ = _jvm_fs(sc, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    sc = _gateway(spark)
    if sc is None:
        return os.path.isdir(_local(path))
    fs, p, _ = _jvm_fs(sc, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def signature(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder, as text."""
    sc = _gateway(spark)
    if sc is None:
        local = _local(path)
        st = os.stat(local)
        size = st.st_size
        if os.path.isdir(local):
            size = sum(os.path.getsize(os.path.join(d, f)) for d, _, fs_ in os.walk(local) for f in fs_)
        return f"{path}:{size}:{int(st.st_mtime * 1000)}"
    fs, p, _ = _jvm_fs(sc, path)
    status = fs.getFileStatus(p)
    size = fs.getContentSummary(p).getLength() if status.isDirectory() else status.getLen()
    return f"{path}:{size}:{status.getModificationTime()}"


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path``; empty when it is absent."""
    sc = _gateway(spark)
    if sc is None:
        local = _local(path)
        if not os.path.isdir(local):
            return []
        return sorted(d for d in os.listdir(local) if os.path.isdir(os.path.join(local, d)))
    fs, p, _ = _jvm_fs(sc, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it."""
    sc = _gateway(spark)
    if sc is None:
        with open(_local(path), "w", encoding="utf-8") as f:
            f.write(text)
        return
    fs, p, _ = _jvm_fs(sc, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    sc = _gateway(spark)
    if sc is None:
        local = _local(path)
        if not os.path.exists(local):
            return None
        with open(local, encoding="utf-8") as f:
            return f.read()
    fs, p, jvm = _jvm_fs(sc, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def join(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for r in rest:
        out = out + "/" + r.strip("/")
    return out
