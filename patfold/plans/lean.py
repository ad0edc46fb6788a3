"""Jobs of the lean analysis model: weights, the fractional cube and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patfold.operators import families, lean
from patfold.plans import storage
from patfold.plans.dataset import concordance
from patfold.session import fresh_dir, materialize, work_dir
from patfold.sources.publications import read_publications
from patfold.sources.rules import Concordance
from patfold.sources.tables import table_path

LEAN_TABLES = (
    "field", "family", "family_field", "family_applicant_country", "family_inventor_country",
    "agg_year_field_applicant",
)
CHILD_TABLES = ("family", "family_field", "family_applicant_country", "family_inventor_country")


def _lean(spark: SparkSession, source_dir: str, y0: int, y1: int) -> DataFrame:
    return families.rollup_families_lean(read_publications(spark, source_dir), y0, y1)


def _lean_once(spark: SparkSession, source_dir: str, y0: int, y1: int) -> DataFrame:
    """Lean families computed once, for jobs that use them several times."""
    return materialize(_lean(spark, source_dir, y0, y1))


def applicant_country_weights(spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026) -> DataFrame:
    return lean.applicant_country_weights(_lean(spark, source_dir, y0, y1))


def inventor_country_weights(spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026) -> DataFrame:
    return lean.inventor_country_weights(_lean(spark, source_dir, y0, y1))


def fractional_cube(spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Lean families per year, field and applicant country, fractionally and whole."""
    fams = _lean_once(spark, source_dir, y0, y1)
    fw = lean.lean_field_weights(fams, concordance(spark, source_dir))
    return lean.fractional_cube(fams, fw, lean.applicant_country_weights(fams))


def top_fields_fractional(spark: SparkSession, source_dir: str, k: int = 8, y0: int = 2000, y1: int = 2026) -> DataFrame:
    conc = concordance(spark, source_dir)
    fw = lean.lean_field_weights(_lean(spark, source_dir, y0, y1), conc)
    return lean.top_fields_fractional(fw, conc.fields, k)


def extract(pubs: DataFrame, conc: Concordance, y0: int, y1: int) -> dict[str, DataFrame]:
    """The lean child tables of one year range (before storage)."""
    fams = materialize(families.rollup_families_lean(pubs, y0, y1))
    fw = lean.lean_field_weights(fams, conc)
    return {
        "family": lean.lean_family_table(fams, fw),
        "family_field": fw,
        "family_applicant_country": lean.applicant_country_weights(fams),
        "family_inventor_country": lean.inventor_country_weights(fams),
    }


def _root(spark: SparkSession, source_dir: str, y0: int, y1: int) -> str:
    fp = storage.fingerprint(spark, [table_path(source_dir, "publications"), table_path(source_dir, "tech_rules")])
    return work_dir(spark, "datasets", "lean", f"y{y0}-{y1}", fp)


def _report(ts: storage.TableSet, conc: Concordance) -> None:
    fam = ts.read("family")
    counts = fam.agg(F.count("*").alias("n"), F.count_if(F.col("n_fields") == 0).alias("unmapped")).first()
    print(f"lean families: {counts['n']}, unmapped: {counts['unmapped']}")
    for row in lean.top_fields_fractional(ts.read("family_field"), conc.fields, 8).collect():
        print(f"  field {row['field_number']:>2} {row['field_name']}: {row['n']:.0f}")


def _finish(ts: storage.TableSet, conc: Concordance, loads: list[dict], source_dir: str) -> None:
    ts.write(
        "agg_year_field_applicant",
        lean.fractional_cube(ts.read("family"), ts.read("family_field"), ts.read("family_applicant_country")),
    )
    ts.publish({
        "source": table_path(source_dir, "publications"),
        "unit": "family",
        "rule_table": table_path(source_dir, "tech_rules"),
        "loads": loads,
        "year_range": [min(x["year_range"][0] for x in loads), max(x["year_range"][1] for x in loads)],
    })


def build(
    spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026, root: str | None = None,
    expected_fields: int = 35, provenance: bool = False,
) -> storage.TableSet:
    """Build and publish a lean dataset version for earliest filing years [y0, y1].

    With ``provenance``, the table of that name tells where the families come
    from and how many each selection step dropped.
    """
    conc = concordance(spark, source_dir, expected_fields)
    ts = storage.new_version(spark, root or _root(spark, source_dir, y0, y1))
    ts.write("field", conc.fields)
    for name, df in extract(read_publications(spark, source_dir), conc, y0, y1).items():
        ts.write(name, df)
    if provenance:
        ts.write("provenance", _provenance(read_publications(spark, source_dir), ts.read("family"), y0, y1))
    _finish(ts, conc, [{"year_range": [y0, y1], "mode": "replace"}], source_dir)
    _report(ts, conc)
    return ts


def _provenance(pubs: DataFrame, fams: DataFrame, y0: int, y1: int) -> DataFrame:
    """``key`` and ``value`` of everything known about the selection, counts in plain digits."""
    kept = fams.agg(F.count("*").alias("kept"), F.count_if(F.col("n_fields") == 0).alias("unmapped"))
    known = {"source": "publications", "unit": "DOCDB family, earliest filing year", "year_range": f"{y0}-{y1}", "concordance": "tech_rules"}
    counts = lean.selection_counts(pubs, y0, y1).join(kept)
    entries = {k: F.lit(v) for k, v in known.items()} | {c: F.col(c).cast("string") for c in counts.columns}
    return counts.select(F.inline(F.array(*(F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in entries.items()))))


def dataset_provenance(spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Build the lean dataset with its provenance table, and return that."""
    return build(spark, source_dir, y0, y1, provenance=True).read("provenance")


def build_lean_dataset(spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Build and store the lean model; returns its family table."""
    return build(spark, source_dir, y0, y1).read("family")


def append(spark: SparkSession, source_dir: str, base: storage.TableSet, y0: int, y1: int) -> storage.TableSet:
    """Append another year range to a lean dataset as a new version.

    A family present in both is replaced as a unit: its family row and all
    its weight rows come from the new extract.  The cube is rebuilt and the
    version published last, so readers see the old or the new dataset whole.
    """
    conc = concordance(spark, source_dir)
    new = extract(read_publications(spark, source_dir), conc, y0, y1)
    ts = storage.new_version(spark, base.root)
    ts.write("field", conc.fields)
    staged = {name: ts.write(f"_new_{name}", new[name]) for name in CHILD_TABLES}
    ids = staged["family"].select("family_id")
    for name in CHILD_TABLES:
        kept = base.read(name).join(ids, "family_id", "left_anti")
        ts.write(name, staged[name].unionByName(kept))
    for name in CHILD_TABLES:
        ts.drop(f"_new_{name}")
    loads = list(base.manifest().get("loads", [])) + [{"year_range": [y0, y1], "mode": "append"}]
    _finish(ts, conc, loads, source_dir)
    _report(ts, conc)
    return ts


def lean_append_load(
    spark: SparkSession, source_dir: str, first: tuple[int, int] = (2000, 2012), second: tuple[int, int] = (2010, 2026)
) -> DataFrame:
    """Load one year range, append a second; returns the family table after the append."""
    base = build(spark, source_dir, *first, root=fresh_dir(spark, "datasets", "lean-append"))
    return append(spark, source_dir, base, *second).read("family")


def field_trend_fractional(spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Fractional family counts per earliest filing year and technology field."""
    fams = _lean_once(spark, source_dir, y0, y1)
    return lean.field_trend_fractional(fams, lean.lean_field_weights(fams, concordance(spark, source_dir)))


def country_field_specialisation(spark: SparkSession, source_dir: str, y0: int = 2000, y1: int = 2026) -> DataFrame:
    """Revealed technological advantage of each applicant country in each field."""
    return lean.country_field_specialisation(fractional_cube(spark, source_dir, y0, y1))
