"""Answering a batch of logged search requests in one distributed job.

Each request is a conjunction of up to eight conditions.  Instead of one
scan per request, the batch is answered with equi-joins that produce only
matching (request, family) pairs:

* A request's *driving* condition is its first set part among ipc, cpc,
  country and company.  Class prefixes join the class index expanded to
  its 1-4 character prefixes; countries join the country bridge; company
  patterns find candidate names by a short text that both must hold, are
  compared with these only, and joined back by name.
* Every family carries the set of values it has among those that requests
  ask for, so all other set parts are checked on the spot and pairs of
  requests and families are never sent over the network for them.
* Requests with none of the four parts (attribute-only) are answered from
  a cube of family counts per (primary field, status, year), which has a
  bounded size however many families there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patfold.functions.text import like_pattern_col

#: Characters of a name by which company patterns find it.
FRAGMENT = 3

#: Filter parts that can drive a request, the first one set does, and their columns.
PARTS = {"ipc": "ipc", "cpc": "cpc", "country": "country", "q": "pattern"}


def clean_filters(validated: DataFrame) -> DataFrame:
    """Per request: filter parts in the form the join plan needs."""
    return validated.select(
        "request_id",
        "field",
        F.col("country"),
        F.when(F.col("q") != "", like_pattern_col(F.col("q"))).alias("pattern"),
        F.when(F.col("status") == "granted", 1).when(F.col("status") == "application", 0).alias("want_granted"),
        "y0",
        "y1",
        F.upper(F.regexp_replace("ipc", " ", "")).alias("ipc"),
        F.upper(F.regexp_replace("cpc", " ", "")).alias("cpc"),
    )


def _attr_ok(granted: Column, year: Column, field: Column | None) -> Column:
    ok = (F.col("want_granted").isNull() | (granted == F.col("want_granted")))
    ok = ok & ((F.col("y0") == 0) | (year >= F.col("y0"))) & ((F.col("y1") == 0) | (year <= F.col("y1")))
    if field is not None:
        ok = ok & ((F.col("field") == 0) | (field == F.col("field")))
    return ok


def class_prefixes(classes: DataFrame) -> DataFrame:
    """(family_id, scheme, prefix) for every 1-4 character prefix of each subclass; rows may repeat."""
    return classes.select(
        "family_id", "scheme", F.explode(F.array(*[F.substring("code", 1, n) for n in range(1, 5)])).alias("prefix")
    )


def pattern_fragment(pattern: Column) -> Column:
    """The first characters of the longest text without wildcards in a pattern; empty if it has none."""
    runs = F.transform(F.split(pattern, "[%_]"), lambda run: F.replace(run, F.lit("\\\\"), F.lit("\\")))
    longest = F.array_max(F.transform(runs, lambda run: F.struct(F.length(run).alias("length"), run.alias("run"))))
    return F.substring(longest["run"], 1, FRAGMENT)


def name_fragments(name: Column) -> Column:
    """All distinct texts of up to ``FRAGMENT`` characters in a name, the empty one included."""
    each = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda k: F.substr(name, k, F.lit(n)))
    return F.array_distinct(F.concat(F.array(F.lit("")), *(each(n) for n in range(1, FRAGMENT + 1))))


def name_matches(assignees: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, family_id) for applicant names matching a request pattern.

    A name can match a pattern only if it holds the pattern's fragment, so names
    and patterns meet by an equi-join on fragments, and only these pairs are compared.
    """
    pats = patterns.select("pattern").distinct().withColumn("fragment", pattern_fragment(F.col("pattern")))
    names = assignees.select("name").distinct().select("name", F.explode(name_fragments(F.col("name"))).alias("fragment"))
    hits = names.join(pats, "fragment").where(F.like(F.col("name"), F.col("pattern"))).select("name", "pattern").distinct()
    return hits.join(assignees.select("name", "family_id"), "name").select("pattern", "family_id").distinct()


def _with_driver(filters: DataFrame) -> DataFrame:
    """Name each request's first set part among ipc, cpc, country and company."""
    driver = (
        F.when(F.col("ipc") != "", "ipc").when(F.col("cpc") != "", "cpc")
        .when(F.col("country") != "", "country").when(F.col("pattern").isNotNull(), "q")
    )
    return filters.withColumn("driver", driver)


def part(name: str, value: Column) -> Column:
    """A value of one of the four filter parts, as it is looked up."""
    return F.struct(F.lit(name).alias("part"), value.alias("value"))


def asked_parts(filters: DataFrame, classes: DataFrame, bridge: DataFrame, assignees: DataFrame) -> DataFrame:
    """(family_id, held): which of the classes, countries and name patterns that any request asks for each family has."""
    asked = filters.select(F.explode(F.array(*(part(name, F.col(c)) for name, c in PARTS.items()))).alias("held")).where("held.value <> ''").distinct()
    prefixes = class_prefixes(classes).select("family_id", F.struct(F.col("scheme").alias("part"), F.col("prefix").alias("value")).alias("held"))
    countries = bridge.select("family_id", part("country", F.col("country_code")).alias("held"))
    names = name_matches(assignees, filters.where(F.col("pattern").isNotNull())).select("family_id", part("q", F.col("pattern")).alias("held"))
    found = prefixes.union(countries).join(asked, "held", "left_semi").unionByName(names)
    return found.groupBy("family_id").agg(F.collect_set("held").alias("held"))


def driven_matches(
    filters: DataFrame, families: DataFrame, classes: DataFrame, bridge: DataFrame, assignees: DataFrame
) -> DataFrame:
    """(request_id, family_id, granted) of every request with a class, country or company part."""
    attrs = families.select("family_id", "primary_field_number", "granted", "filing_year")
    held = attrs.join(asked_parts(filters, classes, bridge, assignees), "family_id")
    driving = F.coalesce(*(F.when(F.col("driver") == name, part(name, F.col(c))) for name, c in PARTS.items()))
    requests = _with_driver(filters).where(F.col("driver").isNotNull()).withColumn("driving", driving)
    matched = held.withColumn("driving", F.explode("held")).join(requests, "driving")
    for name, c in PARTS.items():
        is_set = F.col(c).isNotNull() if name == "q" else F.col(c) != ""
        matched = matched.where(~is_set | F.array_contains("held", part(name, F.col(c))))
    matched = matched.where(_attr_ok(F.col("granted"), F.col("filing_year"), F.col("primary_field_number")))
    return matched.select("request_id", "family_id", "granted")


def plain_cells(filters: DataFrame, families: DataFrame) -> DataFrame:
    """Matching cells of a cube of family counts for requests without a class, country or company part.

    The cube counts families per primary field, status and year, so its size is
    bounded however many families there are.
    """
    cube = families.groupBy("primary_field_number", F.col("granted").alias("c_granted"), "filing_year").agg(F.count("*").alias("n"))
    plain = _with_driver(filters).where(F.col("driver").isNull())
    ok = _attr_ok(F.col("c_granted"), F.col("filing_year"), F.col("primary_field_number"))
    return plain.join(F.broadcast(cube), ok).select("request_id", "primary_field_number", "c_granted", "filing_year", "n")


def matching_families(
    filters: DataFrame, families: DataFrame, classes: DataFrame, bridge: DataFrame, assignees: DataFrame
) -> DataFrame:
    """(request_id, family_id) of all matches of all requests."""
    cells = plain_cells(filters, families).select("request_id", F.struct("primary_field_number", F.col("c_granted").alias("granted"), "filing_year").alias("cell"))
    members = families.select("family_id", F.struct("primary_field_number", "granted", "filing_year").alias("cell"))
    plain = members.join(F.broadcast(cells), "cell").select("request_id", "family_id")
    return driven_matches(filters, families, classes, bridge, assignees).select("request_id", "family_id").union(plain)


def pick_up_to(matches: DataFrame, limits: DataFrame, parts: int = 256) -> DataFrame:
    """Any ``row_limit`` matches of each request, or all if there are fewer.

    Matches are dealt to parts by family and each part gets its share of the
    limit, so a request that matches most families isn't numbered in one task.
    """
    dealt = matches.withColumn("part", F.pmod(F.xxhash64("family_id"), F.lit(parts)))
    in_turn = Window.partitionBy("request_id").orderBy("part")
    sizes = dealt.groupBy("request_id", "part").agg(F.count("*").alias("n")).join(limits.select("request_id", "row_limit"), "request_id")
    shares = sizes.select("request_id", "part", (F.col("row_limit") - F.sum("n").over(in_turn) + F.col("n")).alias("share")).where("share > 0")
    place = F.row_number().over(Window.partitionBy("request_id", "part").orderBy("family_id"))
    return dealt.withColumn("place", place).join(shares, ["request_id", "part"]).where("place <= share").select("request_id", "family_id")


def answer_requests(
    filters: DataFrame, families: DataFrame, classes: DataFrame, bridge: DataFrame, assignees: DataFrame
) -> DataFrame:
    """request_id, total, granted, pending for every request of ``filters``."""
    driven = driven_matches(filters, families, classes, bridge, assignees).groupBy("request_id").agg(
        F.count("*").alias("total"), F.sum("granted").alias("granted")
    )
    from_cube = plain_cells(filters, families).groupBy("request_id").agg(
        F.sum("n").alias("total"), F.sum(F.col("n") * F.col("c_granted")).alias("granted")
    )
    counts = driven.unionByName(from_cube)
    return (
        filters.select("request_id")
        .join(counts, "request_id", "left")
        .select(
            "request_id",
            F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
            F.coalesce(F.col("granted"), F.lit(0)).cast("long").alias("granted"),
        )
        .withColumn("pending", F.col("total") - F.col("granted"))
    )
