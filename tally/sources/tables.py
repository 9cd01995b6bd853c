"""Reading the Parquet tables the jobs run over, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import scratch_path

# The layouts of the input tables. Reading with a declared schema skips inference and
# fails early if a folder does not hold what the jobs expect.
SCHEMAS = {
    "corpus_lines": "path string, offset bigint, line string",
    "corpus_files": ("file_id bigint, path string, parent string, name string, is_dir boolean, "
                     "length bigint, modified timestamp, owner string, replication int"),
    "stop_words": "list_file string, line_no bigint, word string",
    "flow_log": "log_file string, offset bigint, arrived timestamp, line string",
    "term_count_lines": "export_file string, offset bigint, line string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, stored as ``<root>/<name>.parquet``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df`` written below ``spark.checkpoint.dir`` and read back, so that they are computed
    once, a lost executor costs only running tasks, and Spark knows their size."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
