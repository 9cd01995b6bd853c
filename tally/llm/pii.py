"""Personal data in whole texts: fixed patterns, and identifiers learned from their context.

Email addresses, IP addresses, payment cards and phone numbers have fixed patterns. Other
identifiers are bootstrapped. The fixed finds are seeds. The word in front of a find is a
lexical pattern, and whatever word follows the same pattern elsewhere is an instance of it, be it a
number, ``AB-123`` or a user name. Over this graph of patterns and instances, scores are passed back
and forth: a pattern is trusted by the share of its uses that lead to trusted instances, an instance as
much as its best pattern. What trusted patterns introduce is personal data as well.

Everything is DataFrame functions. Spark has no function for the places of all matches, so
they are summed up from the text between the matches and the matches themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import saved

_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "learned")

ROUNDS = 3
LEAST_INSTANCES = 3
"""Different finds that a pattern must have introduced."""

LEAST_SEEDED = 0.1
"""The share of a pattern's uses that must introduce fixed finds before others are looked at."""

LEAST_TRUST = 0.5

BLOCK = 256
"""Matches are gathered in blocks of so many; adding to one long array would copy it each time."""

_SPAN = "array<struct<start:long,end:long,value:string,pattern:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches with their places in code points (end exclusive)
    and the pattern in front of each."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def size(pair: Column) -> Column:
        return (F.length(pair["between"]) + F.length(pair["value"])).cast("long")

    def add(spans: Column, pair: Column) -> Column:
        start = spans["at"] + F.length(pair["between"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.array_append(spans["spans"], F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value"), _context(pair["between"]).alias("pattern"))).alias("spans"))

    blocks = F.transform(_once(F.arrays_zip(between.alias("between"), found.alias("value"))), lambda pairs: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")), lambda k: F.slice(pairs, k * BLOCK + 1, BLOCK)))
    begins = F.transform(blocks, lambda bs: F.struct(bs.alias("blocks"), F.aggregate(
        bs, F.array(F.lit(0).cast("long")), lambda at, block: F.array_append(at, F.element_at(at, -1) + F.aggregate(
            block, F.lit(0).cast("long"), lambda total, pair: total + size(pair)))).alias("at")))
    spans = F.transform(begins, lambda x: F.flatten(F.zip_with(x["blocks"], F.slice(x["at"], 1, F.size(x["blocks"])), lambda block, at: F.aggregate(
        block, F.struct(at.alias("at"), F.array().cast(_SPAN).alias("spans")), add)["spans"])))
    return F.when(F.size(found) > 0, spans[0]).otherwise(F.array().cast(_SPAN))


def _once(value: Column) -> Column:
    """The value as an array of one, so that a function over it names the value without computing it again."""
    return F.array(value)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _above_255(number: Column) -> Column:
    digits = F.ltrim(number, F.lit("0"))
    return (F.length(digits) > 3) | (F.lpad(digits, 3, "0") > "255")


def _fixed(text: Column) -> dict[str, Column]:
    """The valid matches of each fixed pattern; a cheap test spares most texts the search."""
    none = F.array().cast(_SPAN)
    return {
        "email": F.when(text.contains("@"), matches(text, EMAIL)).otherwise(none),
        "ip": F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(
            matches(text, IP), lambda m: ~F.exists(F.split(m["value"], r"\."), _above_255))).otherwise(none),
        "card": F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"), F.filter(
            matches(text, CARD), lambda m: F.call_function("luhn_check", _digits(m["value"])))).otherwise(none),
        "phone": F.when(text.contains("+"), F.filter(
            matches(text, PHONE), lambda m: F.length(_digits(m["value"])).between(9, 15))).otherwise(none),
    }


def _of_kind(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), *(m[c].alias(c) for c in ("start", "end", "pattern", "value"))))


def _context(before: Column) -> Column:
    """The word in front, in lower case with its punctuation; empty at a text's start."""
    return F.lower(F.regexp_extract(before, r"(?<!\S)(\S++)\s++$", 1))


def _word_pairs(text: Column) -> Column:
    """Each word but the first as (``start``, ``end``, ``value``, ``pattern``), with the word in front as its pattern."""
    words = F.transform(F.array(matches(text, r"\S++")), lambda w: F.zip_with(
        F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda word, front: F.struct(
            word["start"].alias("start"), word["end"].alias("end"), word["value"].alias("value"), F.lower(front["value"]).alias("pattern"))))
    return F.get(words, F.lit(0))


def seeded_patterns(finds: DataFrame, words: DataFrame) -> DataFrame:
    """The patterns that introduce enough different fixed finds, in a large enough share of their uses.

    ``finds`` has one row per fixed find (``pattern``, ``value``), ``words`` one per word of the corpus (``pattern``).
    """
    seeds = finds.where("pattern <> ''").groupBy("pattern", "value").agg(F.count("*").alias("uses")).groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("uses").alias("seeded")).where(F.col("instances") >= LEAST_INSTANCES)
    return (words.groupBy("pattern").agg(F.count("*").alias("total")).join(seeds, "pattern")
            .where(F.col("seeded") >= LEAST_SEEDED * F.col("total")).select("pattern"))


def trusted_patterns(uses: DataFrame) -> DataFrame:
    """(``pattern``, ``trust``) of the patterns that mostly introduce identifiers.

    ``uses`` has one row per use of a seeded pattern: ``pattern``, ``value`` and ``seed`` (whether it is a fixed find).
    """
    edges = saved(uses.groupBy("pattern", "value").agg(F.count("*").alias("uses"), F.max("seed").cast("double").alias("seed")), "pii-graph")
    instances = edges.groupBy("value").agg(F.max("seed").alias("confidence"))
    for _ in range(ROUNDS):
        patterns = saved(edges.join(instances, "value").groupBy("pattern").agg(
            (F.sum(F.col("uses") * F.col("confidence")) / F.sum("uses")).alias("trust")), "pii-trust")
        instances = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("trust"), F.max("seed")).alias("confidence"))
    return patterns.where(F.col("trust") >= LEAST_TRUST)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every text.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input
    row: ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``; by kind as in ``KINDS``,
    then start). Null and empty texts have none. Spans of different kinds may overlap;
    learned ones are whole words and never overlap others. Equal texts count once when patterns are
    learned, and get the same spans. Without fixed finds nothing is learned.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("a"),
                        F.xxhash64(F.lit(1), text).alias("b"))
    fixed = _fixed(F.col("text"))
    found = texts.select("doc_id", "a", "b", *(spans.alias(kind) for kind, spans in fixed.items()))
    found = saved(found.select("doc_id", "a", "b", F.flatten(F.array(*(
        _of_kind(F.col(kind), number) for number, kind in enumerate(fixed)))).alias("spans")), "pii-spans")

    finds = found.select("a", "b", F.inline("spans"))
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("pattern"))
    seeded = saved(seeded_patterns(finds, words), "pii-patterns")
    followers = texts.select("a", "b", F.inline(_word_pairs(F.col("text")))).join(seeded, "pattern")
    followers = saved(followers.select("a", "b", "start", "end", "pattern", "value").distinct(), "pii-followers")

    # A fixed find that overlaps a word starts before the word's end and ends behind its start.
    places = finds.join(followers.select("a", "b").distinct(), ["a", "b"], "left_semi").select(
        "a", "b", "start", "end", "pattern", "value", F.lit(True).alias("seed")).distinct().unionByName(followers.withColumn("seed", F.lit(False)))
    before = Window.partitionBy("a", "b").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    # Read backwards: a frame that ends with the partition would be gone over again for each row.
    behind = Window.partitionBy("a", "b").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    free = saved(places.select("*", F.max(F.when(F.col("seed"), F.col("end"))).over(before).alias("ended"),
                               F.min(F.when(F.col("seed"), F.col("start"))).over(behind).alias("next")).where(
        F.col("seed") | (F.coalesce(F.col("ended") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("next") >= F.col("end"), F.lit(True)))
    ).drop("ended", "next"), "pii-uses")
    trusted = trusted_patterns(free.join(seeded, "pattern"))
    learned = free.where("not seed").join(trusted, "pattern").groupBy("a", "b").agg(
        F.sort_array(F.collect_list(F.struct(F.lit(len(fixed)).alias("kind"), "start", "end"))).alias("learned"))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(learned, ["a", "b"], "left").select("doc_id", F.transform(
        F.concat(spans, F.coalesce("learned", F.slice(spans, 1, 0))), lambda s: F.struct(
            F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
