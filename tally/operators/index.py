"""Term counts per document and inverted indexes.

The long table ``(word, doc, cnt)`` is the scalable form of the index: it is what the
shuffle produces and what later jobs (document frequency, tf-idf, search) read. The
array form gathers a word's postings into one row, so a word that occurs in every
document carries one entry per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.format import postings_text
from tally.functions.numbers import parse_int64
from tally.operators.counts import count_by
from tally.operators.stopwords import remove_stopwords
from tally.operators.tokenize import tokenize

# A saved term count: word, "-->", document, a tab, then a signed decimal count.
# The word is the text before the first "-->", so it may not start with "-->"; the
# document runs to the last tab and is kept whole, "-" and ">" included.
TERM_COUNT_LINE = r"(?s)^(?!-->)(.+?)-->(.+)\t([+-]?[0-9]+)\z"


def term_doc_counts(lines: DataFrame, stop_words: DataFrame | None = None,
                    doc_col: str = "doc", text_col: str = "line",
                    mode: str = "alpha") -> DataFrame:
    """Occurrences of each letters-only word in each document: ``(word, doc, cnt)``.

    Stop words are removed before the aggregate, and the aggregate adds up each task's
    tokens before the shuffle on ``(word, doc)``.
    """
    tokens = tokenize(lines, mode=mode, text_col=text_col, keep=[doc_col], out="word")
    if stop_words is not None:
        tokens = remove_stopwords(tokens, stop_words, token_col="word")
    return count_by(tokens, ["word", doc_col]).withColumnRenamed(doc_col, "doc")


def collect_postings(counts: DataFrame, word_col: str = "word", doc_col: str = "doc",
                     cnt_col: str = "cnt") -> DataFrame:
    """One row per word with its ``(doc, cnt)`` postings ordered by doc, then cnt."""
    return counts.groupBy(word_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col(doc_col).alias("doc"),
                                             F.col(cnt_col).cast("bigint").alias("cnt"))))
        .alias("postings"))


def inverted_index(lines: DataFrame, stop_words: DataFrame | None = None,
                   doc_col: str = "doc", text_col: str = "line") -> DataFrame:
    """``(word, postings)``: counted per document first, then gathered per word."""
    return collect_postings(term_doc_counts(lines, stop_words, doc_col, text_col))


def index_lines(index: DataFrame) -> DataFrame:
    """``(word, line)`` with line = word, a tab, then ``doc-->cnt `` per posting."""
    return index.select("word", F.concat(F.col("word"), F.lit("\t"),
                                         postings_text("postings")).alias("line"))


def parse_term_count_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Unpack ``word-->doc<TAB>count`` lines; adds ``word``, ``doc``, ``cnt`` and ``valid``.

    ``cnt`` is NULL when the count does not fit in 64 bits, and such a line is invalid.
    """
    line = F.col(line_col)
    matched = line.rlike(TERM_COUNT_LINE)
    word = F.regexp_extract(line, TERM_COUNT_LINE, 1)
    doc = F.regexp_extract(line, TERM_COUNT_LINE, 2)
    cnt = parse_int64(F.regexp_extract(line, TERM_COUNT_LINE, 3))
    parsed = raw.select(*raw.columns,
                        F.when(matched, word).alias("word"),
                        F.when(matched, doc).alias("doc"),
                        F.when(matched, cnt).alias("cnt"))
    return parsed.withColumn("valid", F.coalesce(matched & F.col("cnt").isNotNull(), F.lit(False)))


def postings_from_counts(parsed: DataFrame) -> DataFrame:
    """The index from saved term counts; a pair given twice stays two postings."""
    return collect_postings(parsed.where("valid"))
