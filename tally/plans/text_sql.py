"""DuckDB SQL stating what the corpus queries return, over the same tables as views.

These are independent statements of the results, used to check the Spark jobs. DuckDB's
``lower`` maps ``İ`` to ``i`` and never produces a final sigma, while Spark follows the
full Unicode mapping; ``LOWER`` below adds both cases so the two engines agree.
"""

from __future__ import annotations

# Base name of the path: the text after the last '/'.
_BASE = "regexp_extract(path, '[^/]*$')"

# Full Unicode lower-casing: İ becomes i plus a combining dot, and a capital sigma that
# ends a word after a letter becomes the final form.
_LOWER = ("lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))")

# Tokens: punctuation mode (white space and 18 punctuation characters separate),
# letters-only mode and space mode.
_PUNCT = f"regexp_extract_all({_LOWER}, '[^ \\t\\n\\r\\f!-.:;?\\]]+')"
_ALPHA = f"regexp_extract_all({_LOWER}, '[a-z]+')"
_SPACE = "regexp_extract_all(line, '[^ ]+')"

# Visible, non-NULL lines, one per (path, offset), with the document name.
_LINES = f"""lines AS (
  SELECT path, "offset", any_value(line) AS line, any_value({_BASE}) AS doc
  FROM corpus_lines
  WHERE line IS NOT NULL
    AND NOT starts_with({_BASE}, '_') AND NOT starts_with({_BASE}, '.')
  GROUP BY path, "offset")"""

_STOPS = "stops AS (SELECT DISTINCT word FROM stop_words)"

_TERM_COUNTS = f"""{_LINES},
{_STOPS},
toks AS (SELECT doc, unnest({_ALPHA}) AS word FROM lines),
counts AS (
  SELECT word, doc, count(*) AS cnt FROM toks
  WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.word = toks.word)
  GROUP BY word, doc)"""

_RANKED = f"""{_LINES},
{_STOPS},
toks AS (SELECT unnest({_PUNCT}) AS word FROM lines),
counts AS (
  SELECT word, count(*) AS cnt FROM toks
  WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.word = toks.word)
  GROUP BY word),
ranked AS (SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, cnt, word FROM counts)"""

WORD_COUNT_SQL = f"""WITH {_LINES},
toks AS (SELECT unnest({_SPACE}) AS word FROM lines)
SELECT word, count(*) AS cnt FROM toks GROUP BY word"""

WORD_FREQUENCY_SQL = f"""WITH {_RANKED}
SELECT rank, cnt, word FROM ranked"""

WORD_FREQUENCY_TOP_SQL = f"""WITH {_RANKED}
SELECT rank, word, cnt FROM ranked WHERE rank <= 100"""

TERM_DOC_COUNTS_SQL = f"""WITH {_TERM_COUNTS}
SELECT word, doc, cnt FROM counts"""

TERM_DOC_COUNTS_UNFILTERED_SQL = f"""WITH {_LINES},
toks AS (SELECT doc, unnest({_ALPHA}) AS word FROM lines)
SELECT word, doc, count(*) AS cnt FROM toks GROUP BY word, doc"""

INVERTED_INDEX_SQL = f"""WITH {_TERM_COUNTS}
SELECT word, list(struct_pack(doc := doc, cnt := cnt) ORDER BY doc, cnt) AS postings
FROM counts GROUP BY word"""

INVERTED_INDEX_LINES_SQL = f"""WITH {_TERM_COUNTS}
SELECT word, word || chr(9) || string_agg(doc || '-->' || cnt::VARCHAR || ' ', '' ORDER BY doc)
  AS line
FROM counts GROUP BY word"""

DOCUMENT_FREQUENCY_SQL = f"""WITH {_TERM_COUNTS}
SELECT word, count(*) AS df, sum(cnt)::BIGINT AS cnt FROM counts GROUP BY word"""

TF_IDF_SQL = f"""WITH {_TERM_COUNTS},
n AS (SELECT count(DISTINCT doc) AS n FROM counts),
dfs AS (SELECT word, count(*) AS df FROM counts GROUP BY word)
SELECT c.word, c.doc, c.cnt, d.df, c.cnt * ln(n.n / d.df) AS tfidf
FROM counts c JOIN dfs d USING (word), n"""

TOP_WORDS_PER_DOCUMENT_SQL = f"""WITH {_TERM_COUNTS},
r AS (SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY cnt DESC, word) AS rank, word, cnt
      FROM counts)
SELECT doc, rank, word, cnt FROM r WHERE rank <= 10"""

_QUERY_TERMS = """terms AS (
  SELECT DISTINCT t AS word FROM (SELECT unnest(regexp_extract_all(lower('{query}'), '[a-z]+')) AS t)
  WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.word = t))"""

BOOLEAN_SEARCH_SQL = f"""WITH {_TERM_COUNTS},
{_QUERY_TERMS.format(query="People, little")},
m AS (SELECT doc, count(*) AS m, sum(cnt)::BIGINT AS hits FROM counts JOIN terms USING (word)
      GROUP BY doc)
SELECT doc, hits FROM m WHERE m = (SELECT count(*) FROM terms) AND m > 0"""

RANKED_SEARCH_SQL = f"""WITH {_TERM_COUNTS},
{_QUERY_TERMS.format(query="little way back")},
n AS (SELECT count(DISTINCT doc) AS n FROM counts),
dfs AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
s AS (SELECT doc, sum(c.cnt * ln(n.n / d.df)) AS score
      FROM counts c JOIN terms USING (word) JOIN dfs d USING (word), n GROUP BY doc),
r AS (SELECT row_number() OVER (ORDER BY score DESC, doc) AS rank, doc, score FROM s)
SELECT rank, doc, score FROM r WHERE rank <= 10"""

WORD_COOCCURRENCE_SQL = f"""WITH {_LINES},
{_STOPS},
toks AS (SELECT path, "offset", unnest({_ALPHA}) AS w,
                generate_subscripts({_ALPHA}, 1) AS pos FROM lines),
kept AS (SELECT path, "offset", w,
                row_number() OVER (PARTITION BY path, "offset" ORDER BY pos) AS k
         FROM toks WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.word = toks.w)),
pairs AS (SELECT least(a.w, b.w) AS word_a, greatest(a.w, b.w) AS word_b
          FROM kept a JOIN kept b ON a.path = b.path AND a."offset" = b."offset"
           AND b.k > a.k AND b.k <= a.k + 2
          WHERE a.w <> b.w)
SELECT word_a, word_b, count(*) AS cnt FROM pairs GROUP BY word_a, word_b"""

BIGRAM_FREQUENCY_SQL = f"""WITH {_LINES},
arr AS (SELECT {_PUNCT} AS t FROM lines),
pairs AS (SELECT t[i] AS first, t[i + 1] AS second
          FROM arr, range(1, len(t)) AS r(i) WHERE len(t) >= 2)
SELECT first, second, count(*) AS cnt FROM pairs GROUP BY first, second"""

HAPAX_WORDS_SQL = f"""WITH {_LINES},
toks AS (SELECT doc, unnest({_PUNCT}) AS word FROM lines)
SELECT word, min(doc) AS doc FROM toks GROUP BY word HAVING count(*) = 1"""

CORPUS_STATS_SQL = f"""WITH {_LINES},
sizes AS (SELECT doc, count(*) AS lines, sum(length(line))::BIGINT AS chars,
                 sum(len({_PUNCT}))::BIGINT AS tokens FROM lines GROUP BY doc),
toks AS (SELECT DISTINCT doc, unnest({_PUNCT}) AS word FROM lines),
vocab AS (SELECT doc, count(*) AS distinct_words FROM toks GROUP BY doc)
SELECT doc, lines, chars, tokens, coalesce(distinct_words, 0) AS distinct_words
FROM sizes LEFT JOIN vocab USING (doc)"""

LINE_COUNTS_BY_FILE_SQL = f"""WITH l AS (
  SELECT path, "offset", any_value(line) AS line, any_value({_BASE}) AS doc FROM corpus_lines
  WHERE NOT starts_with({_BASE}, '_') AND NOT starts_with({_BASE}, '.')
  GROUP BY path, "offset")
SELECT doc, count(*) AS lines,
       coalesce(sum(CASE WHEN line IS NOT NULL THEN octet_length(encode(line)) + 1 END), 0)::BIGINT
         AS bytes
FROM l GROUP BY doc"""

DUPLICATE_BASE_NAMES_SQL = f"""WITH p AS (SELECT DISTINCT path, {_BASE} AS doc FROM corpus_lines)
SELECT doc, count(*) AS n_paths, list(path ORDER BY path) AS paths FROM p
WHERE NOT starts_with(doc, '_') AND NOT starts_with(doc, '.')
GROUP BY doc HAVING count(*) >= 2"""

STOPWORD_HITS_SQL = f"""WITH {_LINES},
toks AS (SELECT unnest({_PUNCT}) AS word FROM lines),
hits AS (SELECT word, count(*) AS hits FROM toks GROUP BY word)
SELECT s.list_file, s.line_no, s.word, coalesce(h.hits, 0) AS hits
FROM stop_words s LEFT JOIN hits h ON h.word = s.word"""

WORD_COUNT_BY_COLLECTION_SQL = f"""WITH {_LINES},
toks AS (SELECT split_part(path, '/', 3) AS collection, unnest({_SPACE}) AS word FROM lines)
SELECT collection, word, count(*) AS cnt FROM toks GROUP BY collection, word"""

READ_LINES_WITH_FILE_SQL = f"""SELECT path, "offset", any_value({_BASE}) AS doc, any_value(line) AS line
FROM corpus_lines
WHERE NOT starts_with({_BASE}, '_') AND NOT starts_with({_BASE}, '.')
GROUP BY path, "offset\""""

READ_STOPWORDS_SQL = "SELECT DISTINCT word FROM stop_words"

NORMALIZE_TEXT_SQL = f"""WITH l AS (SELECT path, "offset", any_value(line) AS line FROM corpus_lines
                          GROUP BY path, "offset"),
low AS (SELECT path, "offset", {_LOWER} AS lowered FROM l)
SELECT path, "offset", lowered,
       regexp_replace(lowered, '[!-.:;?\\]]', ' ', 'g') AS depunct,
       trim(regexp_replace(lowered, '[^a-z]+', ' ', 'g'), ' ') AS letters
FROM low"""


def _positions(tokens: str, with_doc: bool = False) -> str:
    doc = "doc, " if with_doc else ""
    return f"""WITH {_LINES}
SELECT {doc}path, "offset", generate_subscripts({tokens}, 1)::BIGINT AS pos,
       unnest({tokens}) AS token
FROM lines"""


TOKENIZE_SPACE_SQL = _positions(_SPACE)
TOKENIZE_PUNCT_SQL = _positions(_PUNCT)
TOKENIZE_ALPHA_SQL = _positions(_ALPHA, with_doc=True)

REMOVE_STOPWORDS_SQL = f"""WITH {_LINES},
{_STOPS},
t AS (SELECT path, "offset", generate_subscripts({_PUNCT}, 1)::BIGINT AS pos,
             unnest({_PUNCT}) AS token FROM lines)
SELECT path, "offset", pos, token FROM t
WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.word = t.token)"""

ZIPF_EXPONENT_SQL = f"""WITH {_LINES},
toks AS (SELECT unnest({_PUNCT}) AS word FROM lines),
c AS (SELECT word, count(*) AS cnt FROM toks GROUP BY word),
r AS (SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, cnt FROM c),
top AS (SELECT ln(rank) AS x, ln(cnt) AS y FROM r WHERE rank <= 1000)
SELECT -regr_slope(y, x) AS s, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
       count(*) AS n_words FROM top"""

TEXT_OUTPUT_ROUNDTRIP_SQL = f"""WITH {_RANKED}
SELECT rank AS line_no, cnt::VARCHAR || chr(9) || word AS line FROM ranked"""

EXPORT_FILES_SQL = f"""WITH {_LINES}
SELECT split_part(path, '/', 3) AS collection, line FROM lines"""

COLLECTION_STATS_SQL = f"""WITH {_LINES},
c AS (SELECT split_part(path, '/', 3) AS collection, path, line FROM lines),
sizes AS (SELECT collection, count(DISTINCT path) AS files, count(*) AS lines FROM c
          GROUP BY collection),
toks AS (SELECT collection, unnest({_PUNCT}) AS token FROM c),
vocab AS (SELECT collection, count(*) AS tokens, count(DISTINCT token) AS distinct_words
          FROM toks GROUP BY collection)
SELECT collection, files, lines, coalesce(tokens, 0) AS tokens,
       coalesce(distinct_words, 0) AS distinct_words
FROM sizes LEFT JOIN vocab USING (collection)"""

# The default phrase "of the": positions where its two tokens start, overlaps included.
PHRASE_SEARCH_SQL = f"""WITH {_LINES},
t AS (SELECT doc, {_ALPHA} AS toks FROM lines),
m AS (SELECT doc, len(list_filter(range(1, len(toks)), lambda i: toks[i:i + 1] = ['of', 'the']))
        AS occ FROM t)
SELECT doc, count(*) AS lines, sum(occ)::BIGINT AS occurrences FROM m WHERE occ > 0 GROUP BY doc"""

STORED_INDEX_SEARCH_SQL = f"""WITH {_TERM_COUNTS},
n AS (SELECT count(DISTINCT doc) AS n FROM counts),
w AS (SELECT word, doc, cnt * ln((SELECT n FROM n) / count(*) OVER (PARTITION BY word)) AS weight FROM counts),
q AS (SELECT DISTINCT name AS query, unnest({_ALPHA.replace("line", "name")}) AS word FROM corpus_files),
scored AS (SELECT query, doc, round(sum(weight), 6) AS score FROM q JOIN w USING (word) GROUP BY query, doc),
ranked AS (SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc) AS rank, doc, score FROM scored)
SELECT * FROM ranked WHERE rank <= 10"""

WILDCARD_SEARCH_SQL = f"""WITH {_TERM_COUNTS},
words AS (SELECT word, count(*) AS df, sum(cnt)::BIGINT AS cnt FROM counts GROUP BY word),
patterns AS (SELECT unnest(['*lor*', 'KEL*', '*dun', 'm*r*th', 'little']) AS pattern)
SELECT pattern, word, df, cnt FROM patterns JOIN words
  ON regexp_full_match(word, replace(lower(pattern), '*', '.*'))"""

INVERTED_INDEX_BY_PATH_SQL = f"""WITH {_LINES},
{_STOPS},
toks AS (SELECT path, unnest({_ALPHA}) AS word FROM lines),
counts AS (SELECT word, path, count(*) AS cnt FROM toks
           WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.word = toks.word) GROUP BY word, path)
SELECT word, list({{'path': path, 'cnt': cnt}} ORDER BY path) AS postings FROM counts GROUP BY word"""

CORPUS_KEYWORDS_SQL = f"""WITH {_TERM_COUNTS},
own AS (SELECT word, sum(cnt) AS a FROM counts GROUP BY word),
saved AS (
  SELECT regexp_extract(line, '(?s)^(.+?)-->(.+)\t[+]?[0-9]+$', 1) AS word,
         TRY_CAST(regexp_extract(line, '\t([+]?[0-9]+)$', 1) AS BIGINT) AS cnt
  FROM term_count_lines WHERE regexp_full_match(line, '(?s)(.+?)-->(.+)\t[+]?[0-9]+') AND NOT starts_with(line, '-->')),
other AS (SELECT word, sum(cnt) AS b FROM saved
          WHERE cnt > 0 AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.word = saved.word) GROUP BY word),
both_sides AS (SELECT word, coalesce(a, 0)::DOUBLE AS a, coalesce(b, 0)::DOUBLE AS b FROM own FULL JOIN other USING (word)),
t AS (SELECT *, sum(a) OVER () AS ta, sum(b) OVER () AS tb FROM both_sides),
k AS (SELECT *, 2 * (CASE WHEN a > 0 THEN a * ln(a / (ta * (a + b) / (ta + tb))) ELSE 0 END
                   + CASE WHEN b > 0 THEN b * ln(b / (tb * (a + b) / (ta + tb))) ELSE 0 END) AS g FROM t)
SELECT word, a::BIGINT AS corpus_cnt, b::BIGINT AS saved_cnt,
       round(CASE WHEN a * tb < b * ta THEN -g ELSE g END, 4) + 0.0 AS keyness FROM k"""

_PHRASE_LEVELS = " UNION ALL ".join(
    f"SELECT array_to_string(t[i:i + {n - 1}], ' ') AS phrase, {n}::BIGINT AS words "
    f"FROM (SELECT t, unnest(range(1, len(t) - {n - 2})) AS i FROM toks)" for n in range(2, 7))

RECURRING_PHRASES_SQL = f"""WITH {_LINES},
toks AS (SELECT {_PUNCT} AS t FROM lines)
SELECT phrase, words, count(*) AS cnt FROM ({_PHRASE_LEVELS}) GROUP BY phrase, words HAVING count(*) >= 10"""


SQL = {
    "stored_index_search": STORED_INDEX_SEARCH_SQL,
    "wildcard_search": WILDCARD_SEARCH_SQL,
    "inverted_index_by_path": INVERTED_INDEX_BY_PATH_SQL,
    "corpus_keywords": CORPUS_KEYWORDS_SQL,
    "recurring_phrases": RECURRING_PHRASES_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_frequency": WORD_FREQUENCY_SQL,
    "word_frequency_top": WORD_FREQUENCY_TOP_SQL,
    "term_doc_counts": TERM_DOC_COUNTS_SQL,
    "term_doc_counts_unfiltered": TERM_DOC_COUNTS_UNFILTERED_SQL,
    "inverted_index": INVERTED_INDEX_SQL,
    "inverted_index_lines": INVERTED_INDEX_LINES_SQL,
    "document_frequency": DOCUMENT_FREQUENCY_SQL,
    "tf_idf": TF_IDF_SQL,
    "top_words_per_document": TOP_WORDS_PER_DOCUMENT_SQL,
    "boolean_search": BOOLEAN_SEARCH_SQL,
    "ranked_search": RANKED_SEARCH_SQL,
    "phrase_search": PHRASE_SEARCH_SQL,
    "word_cooccurrence": WORD_COOCCURRENCE_SQL,
    "bigram_frequency": BIGRAM_FREQUENCY_SQL,
    "hapax_words": HAPAX_WORDS_SQL,
    "corpus_stats": CORPUS_STATS_SQL,
    "line_counts_by_file": LINE_COUNTS_BY_FILE_SQL,
    "duplicate_base_names": DUPLICATE_BASE_NAMES_SQL,
    "stopword_hits": STOPWORD_HITS_SQL,
    "word_count_by_collection": WORD_COUNT_BY_COLLECTION_SQL,
    "read_lines_with_file": READ_LINES_WITH_FILE_SQL,
    "read_stopwords": READ_STOPWORDS_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "tokenize_space": TOKENIZE_SPACE_SQL,
    "tokenize_punct": TOKENIZE_PUNCT_SQL,
    "tokenize_alpha": TOKENIZE_ALPHA_SQL,
    "remove_stopwords": REMOVE_STOPWORDS_SQL,
    "zipf_exponent": ZIPF_EXPONENT_SQL,
    "text_output_roundtrip": TEXT_OUTPUT_ROUNDTRIP_SQL,
    "export_files": EXPORT_FILES_SQL,
    "collection_stats": COLLECTION_STATS_SQL,
    "term_count_export_roundtrip": TERM_DOC_COUNTS_SQL,
}
