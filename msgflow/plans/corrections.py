"""Completing and correcting the numbers by which bills, units and certificates are matched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators.layouts import PORT_BILLS
from msgflow.operators.relational import attach_counts, own_shuffle
from msgflow.plans.declarations import CERTIFICATES, flatten_declarations
from msgflow.plans.voyages import declared
from msgflow.session import new_run_dir
from msgflow.sources.tables import Catalog

BILLS = "bl_status"
NO_NUMBER = ["", "N/A"]  # texts that stand for a missing IMO number

WRITTEN = ["ctnNo", "CertCtnrztnNo"]
OFFERED = ["CTNR_NO", "CTNR_PACKING_CERT_NO"]
LONG = 64  # from this length on, texts are compared by their ends


def _known(number: Column) -> Column:
    return F.coalesce(~number.isin(NO_NUMBER), F.lit(False))


def identify_bill_vessels(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Tracked bills with the IMO number that declarations and packing certificates give for them.

    ``outcome`` is 'given' if the bill had a number, 'found' if all evidence agrees on one,
    'conflict' if it does not and 'unknown' if there is none. The evidence shrinks to its
    least and greatest number per bill before it is shuffled.
    """
    cat = catalog or Catalog(spark, folder)
    bills = cat.table(BILLS).select("VSL_IMO_NO", "VSL_NAME", "BL_NO")
    evidence = declared(spark, folder, catalog, PORT_BILLS).select("billNo", "VslImoNo").union(cat.table(CERTIFICATES).select("BL_NO", "VSL_IMO_NO"))
    evidence = evidence.where(F.col("billNo").isNotNull() & _known(F.col("VslImoNo")))
    numbers = evidence.groupBy(F.col("billNo").alias("ship_r0")).agg(F.min("VslImoNo").alias("least"), F.max("VslImoNo").alias("greatest"))
    found = attach_counts(bills, ["BL_NO"], numbers, "ship")
    given, agreed = _known(F.col("VSL_IMO_NO")), F.col("least") == F.col("greatest")
    outcome = F.when(given, "given").when(F.col("least").isNull(), "unknown").when(agreed, "found").otherwise("conflict")
    return found.select(F.when(~given & agreed, F.col("least")).otherwise(F.col("VSL_IMO_NO")).alias("VSL_IMO_NO"), "VSL_NAME", "BL_NO", outcome.alias("outcome"))


def _plain(number: str) -> Column:
    """A number without spaces and in capitals, as far as these are A to Z."""
    return F.translate(F.col(number), "abcdefghijklmnopqrstuvwxyz ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _clues(text: Column) -> Column:
    """Hashes of which two texts share one if they differ by one character at most.

    Those are the text itself and the text without each of its characters. Long texts give their
    two ends instead, since one slip leaves one end as it was.
    """
    size = F.length(text)
    without = lambda at: F.xxhash64(F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, size)))
    short = F.when(size <= LONG, F.concat(F.array(F.xxhash64(text)), F.transform(F.sequence(F.lit(1), size), without)))
    ends = F.when(size >= LONG, F.array(F.xxhash64(F.lit("left"), F.left(text, F.lit(LONG // 2))), F.xxhash64(F.lit("right"), F.right(text, F.lit(LONG // 2)))))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.coalesce(short, none), F.coalesce(ends, none)))


def _alike(wanted: DataFrame, offered: DataFrame, same: str, other: str) -> DataFrame:
    """Pairs that agree in ``same`` and differ by one character at most in ``other``.

    Rows whose ``same`` the other table lacks are left out before the clues of the rest are shuffled.
    """

    def clued(rows: DataFrame, others: DataFrame, name: str) -> DataFrame:
        shared = rows.join(others.select(same).distinct(), same, "left_semi")
        return shared.select(F.struct("container", "certificate").alias(name), F.explode(_clues(F.col(other))).alias(f"{name}_clue"))

    left, right = clued(wanted, offered, "wanted"), clued(offered, wanted, "offered")
    keys = [[F.col(f"{name}.{same}"), F.col(f"{name}_clue")] for name in ("wanted", "offered")]
    met = left.join(right, (keys[0][0] == keys[1][0]) & (keys[0][1] == keys[1][1]) & own_shuffle(same, *keys))
    # With a threshold, texts further apart give -1 at once.
    mistakes = F.levenshtein(f"wanted.{other}", f"offered.{other}", 1)
    return met.select("wanted", "offered", mistakes.alias("mistakes")).where("mistakes >= 0")


def near_numbers(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """Pairs of numbers that differ by one character at most.

    Both tables have ``container`` and ``certificate`` in their plain form, each pair once. Returns
    both pairs and ``mistakes``. One of the two numbers always agrees, and only rows that share it and
    a clue of the other one meet, so the work follows the number of near spellings, not that of all pairs.
    """
    return _alike(wanted, offered, "container", "certificate").union(_alike(wanted, offered, "certificate", "container")).distinct()


def suggest_certificates(spark: SparkSession, folder: str, catalog: Catalog | None = None) -> DataFrame:
    """Packing certificates that a declared unit without one may have meant.

    Spaces and the case of A to Z do not count as mistakes; one further character of either the
    container's or the certificate's number may be missing, added or wrong.
    """
    units = flatten_declarations(spark, folder, catalog).where("ctnNo IS NOT NULL AND CertCtnrztnNo IS NOT NULL").select("billNo", *WRITTEN).distinct()
    certificates = (catalog or Catalog(spark, folder)).table(CERTIFICATES).select(*OFFERED).where("CTNR_NO IS NOT NULL AND CTNR_PACKING_CERT_NO IS NOT NULL").distinct()
    same = (F.col("ctnNo") == F.col("CTNR_NO")) & (F.col("CertCtnrztnNo") == F.col("CTNR_PACKING_CERT_NO"))
    plain = lambda rows, columns, name: rows.withColumn(name, F.struct(*[_plain(c).alias(n) for c, n in zip(columns, ("container", "certificate"))]))
    # Stored, since the search reads the units several times and would parse all messages for each.
    staged = f"{new_run_dir(spark, 'uncertified_units')}/units"
    plain(units.join(certificates, same, "left_anti"), WRITTEN, "wanted").write.parquet(staged)
    wanted = spark.read.parquet(staged)
    offered = plain(certificates, OFFERED, "offered")
    near = near_numbers(wanted.select("wanted.*").distinct(), offered.select("offered.*").distinct())
    return wanted.join(near, "wanted").join(offered, "offered").select("billNo", *WRITTEN, "CTNR_PACKING_CERT_NO", "CTNR_NO", "mistakes")


# Jobs that take a session and a table folder.
JOBS = ("identify_bill_vessels", "suggest_certificates")
