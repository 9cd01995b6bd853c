"""File-system calls through the file-system client that Spark uses, so that paths on any cluster store work."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    p = _path(spark, path)
    return str(_fs(spark, path).makeQualified(p))


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Remove a folder this run created."""
    return bool(_fs(spark, path).delete(_path(spark, path), True))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    return bool(_fs(spark, src).rename(_path(spark, src), _path(spark, dst)))


def mkdirs(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).mkdirs(_path(spark, path)))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file (a pointer or a marker) in one piece, replacing it."""
    fs = _fs(spark, path)
    out = fs.create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def replace_pointer(spark: SparkSession, path: str, text: str) -> None:
    """Atomically point ``path`` at a new value: write a sibling, then rename over it."""
    tmp = f"{path}.tmp-{spark.sparkContext.applicationId}"
    write_small_text(spark, tmp, text)
    fs = _fs(spark, path)
    target = _path(spark, path)
    if fs.exists(target):
        # A plain rename does not overwrite; FileContext's rename with OVERWRITE does.
        jvm = spark.sparkContext._jvm
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        gateway = spark.sparkContext._gateway
        opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = overwrite
        fc.rename(_path(spark, tmp), target, opts)
    else:
        fs.rename(_path(spark, tmp), target)


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path equals or lies inside the other."""
    qa, qb = qualified(spark, a).rstrip("/") + "/", qualified(spark, b).rstrip("/") + "/"
    return qa.startswith(qb) or qb.startswith(qa)


def set_modified(spark: SparkSession, folder: str, times: dict[str, int]) -> None:
    """Set the modification times (milliseconds since the epoch) of files of one file system below ``folder``."""
    fs, path = _fs(spark, folder), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name, millis in times.items():
        fs.setTimes(path(name), int(millis), -1)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files below ``folder``, searched recursively."""
    it = _fs(spark, folder).listFiles(_path(spark, folder), True)
    out = []
    while it.hasNext():
        out.append(str(it.next().getPath()))
    return out


def hidden_folders(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the folders below ``folder`` whose names start with ``_`` or ``.``.

    Each level is matched as a whole, so only these folders cross to Python, not every file of the tree.
    """
    fs, level, found = _fs(spark, folder), literal(folder.rstrip("/")), []
    while len(fs.globStatus(_path(spark, f"{level}/*")) or ()):
        found += [str(s.getPath()) for s in fs.globStatus(_path(spark, f"{level}/[_.]*")) if s.isDirectory()]
        level += "/*"
    return found


def literal(path: str) -> str:
    """The path with its wildcard characters escaped."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)
