"""Compaction: the facts of many small loads rewritten into few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.functions import int_div
from arribo.schema import FACT_TURISMO
from arribo.sources.warehouse import FACTS, Star, read_facts, write_dimensions, write_manifest, write_segment

#: A year gets one file, and one more for each full number of facts of this size.
FACTS_PER_FILE = 10_000_000


class RowsDiffer(Exception):
    """The rewritten tables don't hold the same rows; the new version was not completed."""


def _hash_sum(columns: list[str]) -> Column:
    """The same for equal multisets of rows, in any order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))


def files_per_year(facts: DataFrame) -> DataFrame:
    """``anio, facts, total_aerea, total_maritima, rows_hash, files`` of stored facts."""
    columns = FACT_TURISMO.fieldNames()
    per_file = facts.select(*columns, F.input_file_name().alias("file")).groupBy("anio", "file").agg(
        F.count("*").alias("facts"), F.sum("aerea").alias("total_aerea"), F.sum("maritima").alias("total_maritima"),
        _hash_sum(columns).alias("rows_hash"))
    return per_file.groupBy("anio").agg(
        *[F.sum(c).alias(c) for c in ("facts", "total_aerea", "total_maritima", "rows_hash")], F.count("*").alias("files"))


def compact(star: Star, out_dir: str, facts_per_file: int = FACTS_PER_FILE) -> tuple[Star, DataFrame]:
    """Writes a version with the rows of ``star`` in few files, which readers see only once its rows are checked.

    A stopped run leaves no complete version behind, and never touches ``star``.
    Returns the new version and a row for each year with facts: their number,
    the sums of their measures, and the number of files before and after.
    """
    spark = star.facts.sparkSession
    out_dir = out_dir.rstrip("/")
    root, report = f"{out_dir}/star", f"{out_dir}/files"
    files_per_year(star.facts).write.parquet(f"{out_dir}/files-before")
    before = spark.read.parquet(f"{out_dir}/files-before")

    # One row per year: a calendar's worth, whatever the number of facts.
    parts = before.select("anio", (int_div(F.col("facts"), F.lit(facts_per_file)) + 1).alias("parts"))
    files = parts.agg(F.sum("parts")).first()[0] or 1
    spread = (star.facts.join(F.broadcast(parts), "anio")
              .repartition(int(files), "anio", F.pmod(F.xxhash64("idpais"), "parts")))
    segment = write_segment(spread, f"{root}/{FACTS}")
    write_dimensions(star, root)

    after = files_per_year(read_facts(spark, [segment])).withColumnsRenamed({"files": "files_after", "rows_hash": "new_hash"})
    both = before.join(after.select("anio", "files_after", "new_hash"), "anio", "full")
    both.write.parquet(report)
    stored = spark.read.parquet(report)
    if stored.where(~F.col("rows_hash").eqNullSafe(F.col("new_hash"))).count():
        raise RowsDiffer(f"facts in {root} differ from those before")
    written = Star(*[spark.read.parquet(f"{root}/{name}.parquet") for name in star.tables() if name != FACTS],
                   read_facts(spark, [segment]))
    for name, table in star.tables().items():
        if name != FACTS and _fingerprint(table) != _fingerprint(written.tables()[name]):
            raise RowsDiffer(f"{name} in {root} differs from that before")
    return write_manifest(spark, root, [segment], star.issued_ids()), stored.select(
        "anio", "facts", "total_aerea", "total_maritima", F.col("files").alias("files_before"), "files_after")


def _fingerprint(table: DataFrame) -> tuple:
    return tuple(table.agg(F.count("*"), _hash_sum(sorted(table.columns))).first())
