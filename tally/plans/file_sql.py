"""DuckDB SQL stating what the file-listing queries return."""

from __future__ import annotations

_DATA_FILES = """data_files AS (
  SELECT path, name, length, string_split(substr(path, 9), '/') AS segs FROM corpus_files
  WHERE NOT is_dir AND length > 0 AND starts_with(path, '/corpus/')
    AND len(list_filter(string_split(substr(path, 9), '/'),
                        lambda s: starts_with(s, '_') OR starts_with(s, '.'))) = 0)"""

FILE_INVENTORY_SQL = f"""WITH {_DATA_FILES}
SELECT path, name, length FROM data_files"""

LIST_CHILDREN_SQL = f"""WITH {_DATA_FILES}
SELECT segs[1] AS name, bool_or(len(segs) > 1) AS is_dir FROM data_files GROUP BY 1"""

CORPUS_FILE_RECONCILE_SQL = """WITH d AS (SELECT DISTINCT path FROM corpus_lines),
l AS (SELECT DISTINCT path FROM corpus_files WHERE NOT is_dir AND length > 0)
SELECT path, 'not_listed' AS status FROM d WHERE path NOT IN (SELECT path FROM l)
UNION ALL
SELECT path, 'not_dumped' AS status FROM l WHERE path NOT IN (SELECT path FROM d)"""

SQL = {
    "file_inventory": FILE_INVENTORY_SQL,
    "list_children": LIST_CHILDREN_SQL,
    "corpus_file_reconcile": CORPUS_FILE_RECONCILE_SQL,
}
