"""Roll-up of publications into patent families.

All roll-ups aggregate in two steps.  The first groups by
``(family_id, publication_number)`` (plus the application number, which
copies share): copies of a publication collapse map-side and the shuffle
key spreads evenly even when one family holds a large share of all rows.  The second groups by ``family_id`` with map-side partial
aggregation, so a hot family sends one partial row per task, not its rows.
Ordered code lists are built from one row per distinct ``(family, code)``,
never by collecting every member's list.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patfold.functions.dates import positive
from patfold.sources.publications import family_publications

# Preset origin list "US and Europe": the US plus European countries.
US_EU = (
    "US", "AT", "BE", "BG", "HR", "CY", "CZ", "DK", "EE", "FI", "FR", "DE", "GR", "HU",
    "IE", "IT", "LV", "LT", "LU", "MT", "NL", "PL", "PT", "RO", "SK", "SI", "ES", "SE",
    "GB", "CH", "IS", "LI", "NO", "AL", "BA", "ME", "MK", "RS", "XK", "RU", "UA", "BY",
    "MD", "GE", "AM", "AZ", "TR", "AD", "MC", "SM", "VA",
)

# Rows of a family from which on they are spread over many tasks.
LARGE_FAMILY = 10_000

# Publications gathered in one task: their codes, sorted by family, fit its share of memory.
GATHERED_ROWS = 50_000

DATE_COLUMNS = ("priority_date", "filing_date", "publication_date", "grant_date")


def named_applicant() -> Column:
    """Row flag: some applicant entry has a non-empty name."""
    return F.exists(
        F.coalesce(F.col("assignee_harmonized"), F.array()),
        lambda a: a["name"].isNotNull() & (a["name"] != ""),
    )


def applicant_from(origins: tuple[str, ...] | list[str]) -> Column:
    """Row flag: some applicant entry, named or not, has a country code in ``origins``."""
    codes = list(origins)
    return F.exists(
        F.coalesce(F.col("assignee_harmonized"), F.array()),
        lambda a: F.coalesce(a["country_code"].isin(codes), F.lit(False)),
    )


def gather(rows: DataFrame, gathered: bool | int) -> DataFrame:
    """``rows`` with those of each family in one task, if asked for; a number says in how many tasks in all.

    Everything grouped or joined by family after that moves no more data.
    """
    if not gathered:
        return rows
    return rows.repartition("family_id") if gathered is True else rows.repartition(gathered, "family_id")


def gathering_tasks(pubs: DataFrame, rows: int = GATHERED_ROWS) -> int:
    """Tasks to gather publications in, so that what one of them holds doesn't grow with the source."""
    return max(pubs.sparkSession.sparkContext.defaultParallelism, -(-family_publications(pubs).count() // rows))


def large_families(pubs: DataFrame, rows: int = LARGE_FAMILY) -> DataFrame:
    """Ids of the families with more than so many rows, too many to be gathered in one task."""
    return family_publications(pubs).groupBy("family_id").agg(F.count("*").alias("n")).where(F.col("n") > rows).select("family_id")


def by_size(pubs: DataFrame, large: DataFrame, derive: Callable[[DataFrame, bool | int], DataFrame], tasks: bool | int = True) -> DataFrame:
    """``derive(rows, gathered)`` for the rows of ordinary families, gathered in ``tasks``, and for those of ``large`` ones, spread."""
    members, large = family_publications(pubs), F.broadcast(large)
    ordinary = derive(members.join(large, "family_id", "left_anti"), tasks)
    return ordinary.unionByName(derive(members.join(large, "family_id", "left_semi"), False))


def family_codes(pubs: DataFrame, gathered: bool | int = False) -> DataFrame:
    """Distinct code texts per family and scheme, with their first appearance.

    Returns ``family_id, scheme ('ipc'|'cpc'), code, first_pub, first_pos``:
    the member (lowest publication number) and list position where the code
    text first appears.  NULL codes are dropped; empty and junk texts stay.
    Repeated codes collapse in the map-side partial aggregate before the
    shuffle, or move as lists if rows are ``gathered`` (see :func:`gather`).
    """
    texts = [F.col(f"{scheme}.code").alias(scheme) for scheme in ("ipc", "cpc")]
    rows = gather(family_publications(pubs).select("family_id", "publication_number", *texts), gathered)

    def listed(scheme: str) -> Column:
        entry = lambda code, pos: F.struct(F.lit(scheme).alias("scheme"), pos.alias("pos"), code.alias("code"))
        return F.coalesce(F.transform(scheme, entry), F.array())

    return (
        rows.select("family_id", "publication_number", F.inline(F.concat(listed("ipc"), listed("cpc"))))
        .where(F.col("code").isNotNull())
        .groupBy("family_id", "scheme", "code")
        .agg(F.min(F.struct("publication_number", "pos")).alias("first"))
        .select("family_id", "scheme", "code",
                F.col("first.publication_number").alias("first_pub"),
                F.col("first.pos").cast("int").alias("first_pos"))
    )


def ordered_code_lists(codes: DataFrame, *measures: Column) -> DataFrame:
    """Per family: ``ipc_list`` and ``cpc_list`` arrays in first-appearance order, and further aggregates."""

    def ordered(scheme: str) -> Column:
        entries = F.collect_list(
            F.when(F.col("scheme") == scheme, F.struct("first_pub", "first_pos", "code"))
        )
        return F.transform(F.array_sort(entries), lambda e: e["code"])

    return codes.groupBy("family_id").agg(
        ordered("ipc").alias("ipc_list"), ordered("cpc").alias("cpc_list"), *measures
    )


def code_entries() -> Column:
    """The rows of :func:`family_codes` as an aggregate over a family's codes, to be stored with the family."""
    return F.collect_list(F.struct("scheme", "code", "first_pub", "first_pos")).alias("codes")


def per_publication(pubs: DataFrame, flags: Mapping[str, Column] | None = None, gathered: bool | int = False) -> DataFrame:
    """One row per (family_id, publication_number); copies collapse.

    Carries the positive dates, the citation-list length and any extra
    boolean row flags.  Copies are identical, so the application number is
    a grouping key and every aggregate buffer is fixed-width, which keeps
    this step a hash aggregation.
    """
    flags = dict(flags or {})
    keys = ["family_id", "publication_number", "application_number"]
    rows = family_publications(pubs).select(
        *keys, *(positive(F.col(d)).alias(d) for d in DATE_COLUMNS), F.coalesce(F.size("citation"), F.lit(0)).alias("n_cit"),
        *(expr.alias(name) for name, expr in flags.items()),
    )
    aggs = [F.min(c).alias(c) for c in (*DATE_COLUMNS, "n_cit")] + [F.bool_or(name).alias(name) for name in flags]
    return gather(rows, gathered).groupBy(*keys).agg(*aggs)


def scalars_from_publications(per_pub: DataFrame) -> DataFrame:
    """Per family: earliest dates, status, counts, representatives, member list, flags.

    ``per_pub`` holds one row per (family_id, publication_number) as made by
    :func:`per_publication`; flag columns start with an underscore.
    """
    flags = [c for c in per_pub.columns if c.startswith("_")]
    return per_pub.groupBy("family_id").agg(
        *[F.min(d).alias(d) for d in DATE_COLUMNS],
        F.max(F.when(F.col("grant_date").isNotNull(), 1).otherwise(0)).alias("granted"),
        F.count("*").alias("n_publications"),
        F.sum("n_cit").alias("n_bwd_citations"),
        F.min("publication_number").alias("rep_publication"),
        F.min_by("application_number", "publication_number").alias("rep_application"),
        F.array_join(F.array_sort(F.collect_list("publication_number")), "; ").alias("member_publications"),
        *[F.bool_or(name).alias(name) for name in flags],
    )


def family_scalars(pubs: DataFrame, flags: Mapping[str, Column] | None = None, gathered: bool | int = False) -> DataFrame:
    """Per family scalars straight from publication rows."""
    return scalars_from_publications(per_publication(pubs, flags, gathered))


def filing_year(priority: Column, filing: Column) -> Column:
    """Year of the earliest priority date, else of the earliest filing date."""
    return F.floor(F.coalesce(priority, filing) / 10000).cast("int")


ROLLUP_COLUMNS = [
    "family_id", "rep_publication", "rep_application", "priority_date", "filing_date",
    "publication_date", "grant_date", "filing_year", "granted", "n_publications",
    "n_bwd_citations", "ipc_main", "ipc_codes", "cpc_codes", "member_publications",
]


def rollup_from_parts(scalars: DataFrame, codes: DataFrame, *measures: Column) -> DataFrame:
    """Assemble roll-up rows from family scalars and the family code table.

    ``measures`` are further aggregates over a family's codes, added as columns.
    """
    flags = [c for c in scalars.columns if c.startswith("_")]
    lists = ordered_code_lists(codes, *measures)
    joined = scalars.join(lists, "family_id", "left")
    ipc = F.coalesce(F.col("ipc_list"), F.array().cast("array<string>"))
    cpc = F.coalesce(F.col("cpc_list"), F.array().cast("array<string>"))
    return joined.select(
        "family_id", "rep_publication", "rep_application",
        *DATE_COLUMNS,
        filing_year(F.col("priority_date"), F.col("filing_date")).alias("filing_year"),
        F.col("granted").cast("int").alias("granted"),
        "n_publications",
        F.col("n_bwd_citations").cast("long").alias("n_bwd_citations"),
        F.get(ipc, 0).alias("ipc_main"),
        F.array_join(ipc, "; ").alias("ipc_codes"),
        F.array_join(cpc, "; ").alias("cpc_codes"),
        "member_publications",
        *flags,
        *lists.columns[3:],
    )


def rollup_families(
    pubs: DataFrame,
    codes: DataFrame | None = None,
    flags: Mapping[str, Column] | None = None,
    gathered: bool | int = False,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """One row per family of the publications that belong to a family.

    ``codes`` may pass a precomputed :func:`family_codes` table so that
    callers sharing it scan the code lists once.  ``flags`` adds boolean
    columns (named with a leading underscore) that are true when any
    member row satisfies the expression, and ``measures`` adds aggregates
    over the family's codes.
    """
    scalars = family_scalars(pubs, flags, gathered)
    return rollup_from_parts(scalars, codes if codes is not None else family_codes(pubs, gathered), *measures)


def scope_years(fams: DataFrame, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Families whose filing year lies in [y0, y1]; undated families drop out."""
    return fams.where(F.col("filing_year").isNotNull() & F.col("filing_year").between(y0, y1))


def origin_flags(origins: tuple[str, ...] | list[str] | None, require_assignee: bool) -> dict[str, Column]:
    """Row flags needed to decide :func:`scope_origins` during a roll-up."""
    if origins is not None:
        return {"_origin_ok": applicant_from(origins)}
    if require_assignee:
        return {"_origin_ok": named_applicant()}
    return {}


def origin_condition(flags: Mapping[str, Column]) -> Column:
    return F.col("_origin_ok") if "_origin_ok" in flags else F.lit(True)


def scope_origins(
    pubs: DataFrame,
    origins: tuple[str, ...] | list[str] | None = None,
    require_assignee: bool = True,
) -> DataFrame:
    """Families with an applicant from ``origins``, or worldwide with a named applicant.

    With a list, any applicant entry of any member whose country code is
    exactly in the list admits the family, named or not.  Worldwide,
    ``require_assignee`` asks for an entry with a non-empty name; without
    it every family is kept.
    """
    flags = origin_flags(origins, require_assignee)
    fams = family_publications(pubs)
    if not flags:
        return fams.select("family_id").distinct()
    return (
        fams.groupBy("family_id")
        .agg(F.bool_or(flags["_origin_ok"]).alias("_ok"))
        .where("_ok")
        .select("family_id")
    )


def first_filings(pubs: DataFrame) -> DataFrame:
    """Earliest positive filing date per family; only the family id and filing date are read."""
    return family_publications(pubs).groupBy("family_id").agg(F.min(positive(F.col("filing_date"))).alias("filed"))


def count_years(filed: DataFrame, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Families of :func:`first_filings` per year in [y0, y1], plus a total row with a NULL year."""
    years = filed.select(F.floor(F.col("filed") / 10000).cast("int").alias("filing_year"))
    in_range = years.where(F.col("filing_year").between(y0, y1))
    return in_range.rollup("filing_year").agg(F.count("*").alias("families"))


def count_families_by_year(pubs: DataFrame, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Families per earliest filing year in [y0, y1], plus a total row with a NULL year.

    Priority dates play no part; families without a positive filing date are
    left out.
    """
    return count_years(first_filings(pubs), y0, y1)


def rollup_families_lean(pubs: DataFrame, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Lean families dated by earliest filing date, with code and country sets.

    One row per family whose earliest positive filing date falls in a year of
    [y0, y1]; no applicant is required.  ``ipc_codes`` holds the distinct
    non-NULL code texts, and ``applicant_countries`` / ``inventor_countries``
    the distinct non-empty country codes, all sorted; empty when none.

    Publication numbers, codes and countries are read in one scan, as values of
    four kinds, so the source isn't joined with itself.
    """
    sets = {"ipc_codes": "ipc.code", "applicant_countries": "assignee_harmonized.country_code", "inventor_countries": "inventor_harmonized.country_code"}

    def valued(kind: str, values: Column) -> Column:
        return F.transform(F.coalesce(values, F.array()), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    number = valued("publication", F.array("publication_number"))
    values = F.array_distinct(F.concat(number, *(valued(kind, F.col(c)) for kind, c in sets.items())))
    each = family_publications(pubs).select("family_id", positive(F.col("filing_date")).alias("filed"), F.inline(values))
    known = F.col("value").isNotNull() & ((F.col("value") != "") | F.col("kind").isin("ipc_codes", "publication"))
    distinct = each.where(known).groupBy("family_id", "kind", "value").agg(F.min("filed").alias("filed"))
    fams = distinct.groupBy("family_id").agg(
        F.min("filed").alias("earliest_filing_date"), F.count_if(F.col("kind") == "publication").alias("n_publications"),
        *(F.array_sort(F.collect_list(F.when(F.col("kind") == k, F.col("value")))).alias(k) for k in sets),
    )
    year = F.floor(F.col("earliest_filing_date") / 10000).cast("int")
    return fams.withColumn("earliest_filing_year", year).where(F.col("earliest_filing_year").between(y0, y1)).select(
        "family_id", "earliest_filing_year", "earliest_filing_date", "n_publications", *sets
    )


def family_size_profile(fams: DataFrame) -> DataFrame:
    """Families per (filing_year, n_publications), with the share of publications they hold.

    Shows how skewed family sizes are before a roll-up is run at scale: a
    single very large family stands out as a row with one family and a
    large publication share.
    """
    per_size = fams.groupBy("filing_year", "n_publications").agg(F.count("*").alias("families"))
    total = fams.select(F.sum("n_publications")).scalar()
    return per_size.select(
        "filing_year",
        "n_publications",
        "families",
        (F.col("families") * F.col("n_publications") / total).alias("publication_share"),
    )
