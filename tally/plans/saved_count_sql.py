"""DuckDB SQL stating what the saved term-count queries return."""

from __future__ import annotations

# A saved line: the word runs to the first '-->', the document to the last tab, then a
# signed decimal count and nothing more.
_PARSED = """t AS (SELECT export_file, "offset", line, instr(line, '-->') AS p FROM term_count_lines),
u AS (SELECT *, CASE WHEN p > 1 THEN substr(line, 1, p - 1) END AS word,
             CASE WHEN p > 1 THEN substr(line, p + 3) END AS rest FROM t),
v AS (SELECT *, CASE WHEN instr(rest, chr(9)) > 0
                     THEN length(rest) - instr(reverse(rest), chr(9)) + 1 END AS tp FROM u),
w AS (SELECT *, substr(rest, 1, tp - 1) AS doc, substr(rest, tp + 1) AS c FROM v),
parsed AS (SELECT export_file, "offset", line, word, doc, TRY_CAST(c AS BIGINT) AS cnt,
                  coalesce(word IS NOT NULL AND tp > 1 AND regexp_full_match(c, '[+-]?[0-9]+')
                           AND TRY_CAST(c AS BIGINT) IS NOT NULL, false) AS valid FROM w)"""

PARSE_TERM_COUNT_LINES_SQL = f"""WITH {_PARSED}
SELECT export_file, "offset", word, doc, cnt FROM parsed WHERE valid"""

TERM_COUNT_REJECTS_SQL = f"""WITH {_PARSED}
SELECT export_file, "offset", line FROM parsed WHERE NOT valid"""

POSTINGS_FROM_COUNTS_SQL = f"""WITH {_PARSED}
SELECT word, list(struct_pack(doc := doc, cnt := cnt) ORDER BY doc, cnt) AS postings
FROM parsed WHERE valid GROUP BY word"""

SQL = {
    "parse_term_count_lines": PARSE_TERM_COUNT_LINES_SQL,
    "term_count_rejects": TERM_COUNT_REJECTS_SQL,
    "postings_from_counts": POSTINGS_FROM_COUNTS_SQL,
}
