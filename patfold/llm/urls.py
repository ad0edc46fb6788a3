"""Judge urls by many pattern rules, running few patterns on each.

Most rules name words that any url they fit must contain.  Such a rule is filed
under the one of them that the fewest urls have.  A url looks up only the rules
filed under its own words, and only the patterns of these are run.  Rules for parts
of a host, also inside its words, are filed in the same way under their first
characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters of a host by which rules for parts of hosts are found.
PART = 4


def site_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules for ``(site, verdict)``, a site being a host and the beginning of a path: ``example.com/de/``.

    They fit the host, its subdomains, and all paths that begin so.  The longest wins.
    """
    site = F.col("rule")
    quoted = F.regexp_replace(site, r"([^A-Za-z0-9/])", r"\\$1")
    whole_words = F.regexp_replace(site, "[^/.]*$", "")
    made = spark.createDataFrame(rules, "rule string, verdict string")
    return made.select(
        "rule", whole_words.alias("words"), F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted).alias("pattern"), "verdict",
        (F.length(site) + 1000).alias("rank"),
    )


def word_rules(spark: SparkSession, words: list[str], verdict: str = "block", host_only: bool = False) -> DataFrame:
    """Rules for words joined by ``-`` anywhere in a url, or in its host; all site rules outrank them."""
    made = spark.createDataFrame([(w,) for w in words], "rule string")
    before = "(?i)^(?:[^/]*[^a-z0-9/])?" if host_only else "(?i)(?:^|[^a-z0-9])"
    pattern = F.concat(F.lit(before), "rule", F.lit("(?:[^a-z0-9]|$)"))
    return made.select("rule", F.col("rule").alias("words"), pattern.alias("pattern"), F.lit(verdict).alias("verdict"), F.length("rule").alias("rank"))


def host_part_rules(spark: SparkSession, parts: list[str], verdict: str = "block") -> DataFrame:
    """Rules for patterns that a host contains anywhere, also inside a word; all site rules outrank them.

    Each pattern begins with at least four letters or digits that the host must contain.
    """
    if unclear := [p for p in parts if not re.match(f"[a-z0-9]{{{PART}}}(?![*+?{{|])", p) or "|" in p]:
        raise ValueError(f"patterns don't begin with {PART} plain characters: {unclear}")
    made = spark.createDataFrame([(p,) for p in parts], "rule string")
    pattern = F.concat(F.lit("^[^/]*(?:"), "rule", F.lit(")"))
    return made.select("rule", F.concat(F.lit("*"), F.substring("rule", 1, PART)).alias("words"), pattern.alias("pattern"), F.lit(verdict).alias("verdict"), F.length("rule").alias("rank"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for null and for urls without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``row`` (all columns of ``pages``), ``host``, ``path``, ``rule`` and ``verdict``.

    Of the rules that fit, the highest ``rank`` wins, then the first by name.
    Each distinct url is judged once.  Without a fitting rule, ``rule`` is null.
    The rules are broadcast, so they must fit into memory.
    """
    host, path = host_and_path(F.col("url"))
    source = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"), F.col("url").cast("string").alias("url"))
    located = source.select("row", host.alias("host"), path.alias("path")).withColumn("site", F.concat("host", "path"))
    sites = located.select("site", "host").distinct()
    filed = rules.select("*", F.explode(_words("words")).alias("word"))
    keys = F.broadcast(filed.select("word").distinct())
    by_word = sites.select("site", F.explode(F.array_union(_words("site"), _parts("host"))).alias("word")).join(keys, "word", "left_semi")
    fits, found = F.expr("site rlike pattern"), ["site", "rank", "rule", "verdict"]
    fitting = by_word.join(F.broadcast(file_rules(filed, by_word)), "word").where(fits).select(*found)
    unfiled = rules.where(F.size(_words("words")) == 0)
    if not unfiled.isEmpty():  # such as a site that may end inside a word
        fitting = fitting.union(sites.join(F.broadcast(unfiled), fits).select(*found))
    best = fitting.groupBy("site").agg(F.min(F.struct((-F.col("rank")).alias("rank"), "rule", "verdict")).alias("best"))
    judged = located.join(best.withColumnRenamed("site", "of_site"), F.col("site") == F.col("of_site"), "left")
    return judged.select("row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def file_rules(listed: DataFrame, by_word: DataFrame) -> DataFrame:
    """Each rule once, with the ``word`` of its own that the fewest urls contain."""
    common = by_word.groupBy("word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("rule", "pattern").orderBy(F.coalesce("n", F.lit(0)), "word")
    return listed.join(common, "word", "left").withColumn("place", F.row_number().over(order)).where("place = 1").drop("place", "n")


def _words(column: str) -> Column:
    """Distinct words; a star before a word marks a part of a host."""
    return F.array_distinct(F.array_remove(F.split(F.lower(column), "[^a-z0-9*]+"), ""))


def _parts(column: str) -> Column:
    """All texts of ``PART`` letters and digits in a host, marked by a star."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(column) - (PART - 1), F.lit(1)))
    parts = F.transform(starts, lambda k: F.concat(F.lit("*"), F.substr(F.col(column), k, F.lit(PART))))
    return F.filter(parts, lambda part: part.rlike("^[*][a-z0-9]{%d}$" % PART))
