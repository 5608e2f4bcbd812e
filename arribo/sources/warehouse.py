"""The stored warehouse ("star"): five typed tables and the ids issued so far.

A :class:`Star` is an immutable bundle of lazy DataFrames.  Write jobs take a
star and return a new one; :func:`write_star` stores it in a fresh folder, so
a folder that is being read is never overwritten.

Facts are stored in segments, one for each write: ``load=<id>/anio=<year>``
under one facts folder that a warehouse's versions share.  A version lists its
segments and, for each, the years that it no longer takes from there.  A change
of some years thus writes only those, and all segments are read by one scan
that skips the files of other years.
"""

from __future__ import annotations

import posixpath
import uuid
from collections import defaultdict
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from arribo.schema import FACT_TURISMO, STAR_TABLES
from arribo.session import remove_written, timed

# Written last, so a version without it is incomplete: the fact segments and
# the highest id issued per dimension.
MANIFEST = "_manifest.parquet"
MANIFEST_SCHEMA = "kind string, seq int, name string, last_id long, without array<long>"
DIMS_WITH_IDS = ("dim_continente", "dim_region", "dim_pais")
FACTS = "fact_turismo"


@dataclass(frozen=True)
class Segment:
    """Stored facts: a folder ``load=<id>`` of years, or a plain table, less the years ``without``."""
    path: str
    without: tuple = ()


@dataclass(frozen=True)
class Star:
    continente: DataFrame
    region: DataFrame
    pais: DataFrame
    anio: DataFrame
    facts: DataFrame
    # Highest id ever issued per dimension.  Ids are never reused, so after a
    # delete this can exceed max(id).  None means "not known yet": the
    # highest stored id is used.
    issued: dict | None = field(default=None)
    # Segments the stored facts were read from, when ``facts`` is exactly
    # their union; a change can then keep most of them instead of rewriting all.
    fact_segments: tuple | None = field(default=None)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_continente": self.continente,
            "dim_region": self.region,
            "dim_pais": self.pais,
            "dim_anio": self.anio,
            "fact_turismo": self.facts,
        }

    def with_tables(self, **kw) -> "Star":
        if "facts" in kw:
            kw.setdefault("fact_segments", None)
        return replace(self, **kw)

    def issued_ids(self) -> dict[str, int]:
        """Highest issued id per dimension; one small aggregate when unknown."""
        if self.issued is not None:
            return dict(self.issued)
        row = (self.continente.agg(F.max("id").alias("c"))
               .crossJoin(self.region.agg(F.max("id").alias("r")))
               .crossJoin(self.pais.agg(F.max("id").alias("p")))
               .first())
        return {"dim_continente": int(row["c"] or 0),
                "dim_region": int(row["r"] or 0),
                "dim_pais": int(row["p"] or 0)}

    def with_issued(self, issued: dict) -> "Star":
        return replace(self, issued=dict(issued))


STORED_FACTS = StructType([*FACT_TURISMO.fields, StructField("load", StringType())])


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_facts(spark: SparkSession, segments) -> DataFrame:
    """The fact table of a version: one scan of the facts folder, and one of a plain table if it began with one."""
    folders = defaultdict(list)
    for segment in segments:
        root, name = posixpath.split(segment.path)
        folders[root if name.startswith("load=") else segment.path].append(segment)
    parts = []
    for root, found in folders.items():
        stored = found[0].path != root
        reader = spark.read.schema(STORED_FACTS).option("basePath", root) if stored else spark.read.schema(FACT_TURISMO)
        df = reader.parquet(*[s.path for s in found])
        for segment in found:
            if segment.without:
                gone = F.col("anio").isin(*segment.without)
                if stored:
                    gone &= F.col("load") == posixpath.basename(segment.path).removeprefix("load=")
                df = df.where(~F.coalesce(gone, F.lit(False)))
        parts.append(df.select(*FACT_TURISMO.fieldNames()))
    return reduce(DataFrame.unionByName, parts)


class IncompleteVersion(Exception):
    """A warehouse folder without a manifest: its write did not finish."""


def _dimensions(spark: SparkSession, root: str) -> list[DataFrame]:
    return [_read(spark, f"{root}/{name}.parquet", schema)
            for name, schema in STAR_TABLES.items() if name != "fact_turismo"]


def read_star(spark: SparkSession, root: str) -> Star:
    """Read the warehouse version that :func:`write_star` wrote to ``root``.

    Raises :class:`IncompleteVersion` when the write did not finish."""
    root = root.rstrip("/")
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/{MANIFEST}").orderBy("seq").collect()
    except AnalysisException as e:
        raise IncompleteVersion(f"{root} has no manifest") from e
    segments = tuple(Segment(r["name"], tuple(r["without"])) for r in rows if r["kind"] == "segment")
    issued = {r["name"]: int(r["last_id"]) for r in rows if r["kind"] == "issued"}
    return Star(*_dimensions(spark, root), read_facts(spark, segments), issued, segments)


def star_from_tables(spark: SparkSession, tables_dir: str) -> Star:
    """The warehouse as given by plain tables ``<dir>/<table>.parquet`` that
    another system exported; the highest stored ids count as issued."""
    root = tables_dir.rstrip("/")
    segments = (Segment(f"{root}/{FACTS}.parquet"),)
    return Star(*_dimensions(spark, root), read_facts(spark, segments), None, segments)


def empty_star(spark: SparkSession) -> Star:
    """A warehouse with no rows, as right after the schema is created."""
    e = {n: spark.createDataFrame([], s) for n, s in STAR_TABLES.items()}
    return Star(e["dim_continente"], e["dim_region"], e["dim_pais"], e["dim_anio"],
                e["fact_turismo"], {n: 0 for n in DIMS_WITH_IDS})


def _write_facts(df: DataFrame, path: str) -> None:
    # Rebalancing groups rows by year; adaptive execution then splits a year
    # larger than the advisory partition size over tasks and files, and
    # merges small ones, so file sizes follow the data.  Sorted by country, row
    # groups tell by their bounds whether they can hold one.
    df = (df.select([F.col(f.name).cast(f.dataType) for f in FACT_TURISMO.fields]).hint("rebalance", "anio")
          .sortWithinPartitions("anio", "idpais"))
    with timed("write fact segment"):
        df.write.mode("errorifexists").partitionBy("anio").parquet(path)


def _new_segment(root: str, base: Star | None) -> Segment:
    """A segment in the facts folder that ``base`` uses, or in a new one for the version ``root``."""
    shared = [s.path for s in (base.fact_segments if base else None) or () if "/load=" in s.path]
    folder = posixpath.dirname(shared[-1]) if shared else f"{root}/{FACTS}"
    return Segment(f"{folder}/load={uuid.uuid4().hex[:12]}")


def write_star(star: Star, root: str, base: Star | None = None, new_facts: DataFrame | None = None,
               changed_years=()) -> Star:
    """Write ``star`` into the new folder ``root`` and return it read back.

    Dimensions are written whole.  With a stored ``base``, ``star``'s facts
    must be those of ``base`` outside ``changed_years`` plus ``new_facts``;
    only these are written, and the rest is shared with ``base`` and never
    modified.  Otherwise all facts are written as one segment, which also
    compacts a version of many segments.  The manifest is written last, so a
    reader never takes a half-written version for a whole one.
    """
    spark = star.facts.sparkSession
    root = root.rstrip("/")
    issued = star.issued_ids()
    write_dimensions(star, root)
    if base is not None and base.fact_segments:
        gone = {int(y) for y in changed_years}
        segments = [replace(s, without=tuple(sorted(gone | set(s.without)))) for s in base.fact_segments]
        if new_facts is not None:
            segments.append(_new_segment(root, base))
            _write_facts(new_facts, segments[-1].path)
    else:
        segments = [_new_segment(root, None)]
        _write_facts(star.facts, segments[0].path)
    written = write_manifest(spark, root, segments, issued)
    log = _WRITTEN.get()
    if log is not None:
        log.append((root, segments[-1].path if base is None or new_facts is not None else None))
    return written


def write_dimensions(star: Star, root: str) -> None:
    """Writes the four dimensions whole into the new version ``root``."""
    for name, df in star.tables().items():
        if name == FACTS:
            continue
        schema = STAR_TABLES[name]
        df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        with timed(f"write {name}"):
            df.write.mode("errorifexists").parquet(f"{root}/{name}.parquet")


def write_segment(facts: DataFrame, folder: str) -> Segment:
    """Stores ``facts`` in a new segment of ``folder``: each partition writes one file for each of its years."""
    segment = Segment(f"{folder}/load={uuid.uuid4().hex[:12]}")
    (facts.select(*FACT_TURISMO.fieldNames()).sortWithinPartitions("anio", "idpais")
     .write.mode("errorifexists").partitionBy("anio").parquet(segment.path))
    return segment


def write_manifest(spark: SparkSession, root: str, segments, issued: dict) -> Star:
    """Completes the version ``root``, whose tables are written, and reads it."""
    rows = [("segment", k, s.path, None, list(s.without)) for k, s in enumerate(segments)]
    rows += [("issued", k, name, int(last), None) for k, (name, last) in enumerate(issued.items())]
    (spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
     .write.mode("errorifexists").parquet(f"{root}/{MANIFEST}"))
    return read_star(spark, root)


# Versions that the running job wrote, as (folder, fact segment); see ``written_versions``.
_WRITTEN: ContextVar[list | None] = ContextVar("written", default=None)


@contextmanager
def written_versions():
    """Lists the versions that :func:`write_star` writes inside the block, for :func:`drop_versions`."""
    scope = _WRITTEN.set([])
    try:
        yield _WRITTEN.get()
    finally:
        _WRITTEN.reset(scope)


def drop_versions(spark: SparkSession, written: list, keep: list[Star]) -> None:
    """Deletes versions that this job wrote itself, but for fact segments that a version of ``keep`` uses.

    The manifest goes first, so a version that is deleted in part is never taken for a whole one.
    """
    used = {segment.path for star in keep for segment in star.fact_segments}
    for root, segment in written:
        for name in (MANIFEST, *[f"{name}.parquet" for name in STAR_TABLES if name != FACTS]):
            remove_written(spark, f"{root}/{name}")
        if segment and segment not in used:
            remove_written(spark, segment)


def country_paths(star: Star) -> DataFrame:
    """Every stored country with its full name path:
    ``idpais, pais, idregion, region, idcont, continente``."""
    c = star.continente.select(F.col("id").alias("idcont"), F.col("nombre").alias("continente"))
    r = star.region.select(F.col("id").alias("idregion"), F.col("idcontinente").alias("idcont"),
                           F.col("nombre").alias("region"))
    p = star.pais.select(F.col("id").alias("idpais"), "idregion", F.col("nombre").alias("pais"))
    return p.join(r, "idregion").join(c, "idcont")


def country_continent(star: Star) -> DataFrame:
    """``idpais, idcont, continente`` for every stored country."""
    return country_paths(star).select("idpais", "idcont", "continente")
