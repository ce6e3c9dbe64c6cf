"""CSV snapshots: landing, scanning and typed bronze loads.

A snapshot is one folder per day, ``ROOT/CITY/yyyy-MM-dd/``, holding three
datasets: ``listings.csv.gz`` and ``reviews.csv.gz`` (gzip) and
``short-term-rental-registrations-data.csv`` (plain). Each name is a folder of
part files, so executors write and read them in parallel.

Files have a header row, commas between fields and optional double quotes with
a doubled quote inside; quoted fields may span lines. Loading binds header
names to the target columns ignoring case, reads '' and 'NULL' as NULL and
converts text to the bronze types, skipping rows that do not convert. Gzip
files accept ragged rows (padded or cut); plain files drop them.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions import values as vx
from staylens.sources.tables import folder_names, path_exists

log = logging.getLogger(__name__)

# File name of each dataset inside a day's folder, and whether it is gzip.
SNAPSHOT_FILES = {
    "listings": ("listings.csv.gz", True),
    "reviews": ("reviews.csv.gz", True),
    "registry": ("short-term-rental-registrations-data.csv", False),
}

# Reader options shared by both file formats: header row, double-quote quoting
# with doubled quotes inside, quoted newlines, outer spaces kept, every field text.
READ_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false", "enforceSchema": "false",
}

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def snapshot_day(day: date | str) -> str:
    """The day as yyyy-MM-dd; a date or ISO text is required, never "today"."""
    if isinstance(day, date):
        return day.isoformat()
    return date.fromisoformat(str(day)).isoformat()


def snapshot_path(root: str, city: str, day: date | str, dataset: str) -> str:
    name, _ = SNAPSHOT_FILES[dataset]
    return f"{root.rstrip('/')}/{city}/{snapshot_day(day)}/{name}"


@contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set session options for the duration of a block, then restore them."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# A strict read must see every field of a record to notice a wrong field count,
# so CSV column pruning is switched off while it runs.
STRICT_READ_CONF = {"spark.sql.csv.parser.columnPruning.enabled": "false"}


# ---------------------------------------------------------------- writing

def land_snapshot(df: DataFrame, root: str, city: str, dataset: str, day: date | str) -> str:
    """Write one dataset of a day's snapshot, replacing only that dataset of that day."""
    path = snapshot_path(root, city, day, dataset)
    _, gz = SNAPSHOT_FILES[dataset]
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if gz:
        writer = writer.option("compression", "gzip")
    writer.csv(path)
    return path


def land_daily_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                        city: str, day: date | str) -> DataFrame:
    """Write the listings, reviews and registry tables as one dated snapshot.

    Returns (dataset, path, row_count) per dataset.
    """
    rows = []
    for dataset in ("listings", "reviews", "registry"):
        df = tables[dataset]
        path = land_snapshot(df, root, city, dataset, day)
        rows.append((dataset, path, df.count()))
    return spark.createDataFrame(rows, "dataset string, path string, row_count bigint")


# ---------------------------------------------------------------- reading

def scan_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Every field as text, names from the header.

    ``strict=False`` keeps ragged records (short ones padded with NULL, long ones
    cut); ``strict=True`` drops records whose field count differs from the
    header's. Callers of a strict scan run their action inside
    ``session_conf(spark, STRICT_READ_CONF)``.
    """
    mode = "DROPMALFORMED" if strict else "PERMISSIVE"
    return spark.read.options(**READ_OPTIONS).option("mode", mode).csv(path)


def scan_csv_gzip(spark: SparkSession, path: str) -> DataFrame:
    """A gzip snapshot file: ragged records are kept, padded with NULL or cut."""
    return scan_csv(spark, path, strict=False)


def scan_csv_strict(spark: SparkSession, path: str) -> DataFrame:
    """A plain snapshot file: records with a wrong field count are dropped."""
    return scan_csv(spark, path, strict=True)


def existing_snapshot(spark: SparkSession, root: str, city: str, day: date | str, dataset: str) -> str:
    """Path of one dataset of one day's snapshot; fails when it was not landed."""
    path = snapshot_path(root, city, day, dataset)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no {dataset} snapshot for {snapshot_day(day)} at {path}")
    return path


def snapshot_days(spark: SparkSession, root: str, city: str) -> list[str]:
    """Days that have a snapshot folder, oldest first; other folders and files are ignored."""
    return [n for n in folder_names(spark, f"{root.rstrip('/')}/{city}")
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", n)]


def scan_snapshot(spark: SparkSession, root: str, city: str, dataset: str,
                  day: date | str, strict: bool | None = None) -> DataFrame:
    """The records of one dataset of one day's snapshot, as text; other days are never listed."""
    path = existing_snapshot(spark, root, city, day, dataset)
    gz = SNAPSHOT_FILES[dataset][1]
    return scan_csv(spark, path, strict=(not gz) if strict is None else strict)


def match_columns(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind file columns to the target fields by case-insensitive name.

    Extra file columns are dropped, but for those in ``keep``; target fields missing from the
    file are NULL.
    """
    by_name = {c.lower(): c for c in df.columns}
    exprs = []
    for f in schema.fields:
        src = by_name.get(f.name.lower())
        exprs.append((F.col(f"`{src}`") if src is not None else F.lit(None).cast("string")).alias(f.name))
    return df.select(*exprs, *keep)


def convert_text(c: Column, dtype: T.DataType) -> Column:
    """Text to a bronze type, NULL when it does not convert.

    Integers ignore outer spaces, round a fraction half away from zero and must
    fit in 64 bits (the text goes through decimal(38,0), never through a double).
    Doubles take number text; dates take ISO yyyy-MM-dd.
    """
    t = F.trim(c)
    if isinstance(dtype, T.LongType):
        return F.when(t.rlike(_NUMBER_TEXT), t.try_cast(T.DecimalType(38, 0)).try_cast(T.LongType()))
    if isinstance(dtype, T.DoubleType):
        return F.when(t.rlike(_NUMBER_TEXT), t.try_cast(T.DoubleType()))
    if isinstance(dtype, T.DateType):
        return vx.parse_date(t, strict=False)
    return c


def coerce_with_fault(df: DataFrame, schema: T.StructType, fault: str = "__fault") -> DataFrame:
    """Convert every field to its target type and name the first present value that failed.

    The added struct column holds ``column_name`` and ``bad_text``; it is NULL for good rows.
    """
    converted, failures = [], []
    for f in schema.fields:
        raw = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            converted.append(raw.alias(f.name))
            continue
        value = convert_text(raw, f.dataType)
        converted.append(value.alias(f.name))
        failures.append(F.when(raw.isNotNull() & value.isNull(),
                               F.struct(F.lit(f.name).alias("column_name"), raw.alias("bad_text"))))
    none = F.lit(None).cast("struct<column_name:string,bad_text:string>")
    others = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*converted, *others, F.coalesce(*failures, none).alias(fault))


def coerce_skip_errors(df: DataFrame, schema: T.StructType, report: bool = False) -> DataFrame:
    """Typed rows; rows with a value that does not convert are skipped.

    NULL, '' and 'NULL' give NULL and never cause a skip. With ``report`` the
    number of skipped rows is counted (one extra pass) and logged.
    """
    checked = coerce_with_fault(vx.nullify_tokens(df.select(*schema.fieldNames())), schema)
    if report:
        skipped = checked.where(F.col("__fault").isNotNull()).count()
        log.warning("skipped %d rows that did not convert to %s", skipped, schema.simpleString()[:80])
    return checked.where(F.col("__fault").isNull()).drop("__fault")


def scan_with_faults(spark: SparkSession, path: str, schema: T.StructType, strict: bool) -> DataFrame:
    """Every record of a CSV file, typed, with the reason why a load would skip it.

    Adds ``reason`` (``field_count`` for a record whose field count differs from the header's,
    which only a strict scan rejects; ``bad_value`` for a value that does not convert; NULL for
    good records), ``column_name`` and ``bad_text``. Run the action of a strict scan inside
    ``session_conf(spark, STRICT_READ_CONF)``.
    """
    names = scan_csv(spark, path).columns
    ragged = "__ragged"
    fields = T.StructType([T.StructField(c, T.StringType()) for c in [*names, ragged]])
    text = (spark.read.options(**READ_OPTIONS).schema(fields).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", ragged).csv(path))
    miscounted = F.col(ragged).isNotNull() if strict else F.lit(False)
    bound = match_columns(text.withColumn(ragged, miscounted), schema, keep=(ragged,))
    fault = F.when(~F.col(ragged), F.col("__fault"))
    return coerce_with_fault(vx.nullify_tokens(bound), schema).select(
        *schema.fieldNames(),
        F.when(F.col(ragged), "field_count").when(F.col("__fault").isNotNull(), "bad_value").alias("reason"),
        fault["column_name"].alias("column_name"), fault["bad_text"].alias("bad_text"))


def read_bronze(spark: SparkSession, path: str, schema: T.StructType, strict: bool) -> DataFrame:
    """A CSV file or folder bound by header name, tokens nulled and converted to ``schema``."""
    text = match_columns(scan_csv(spark, path, strict), schema)
    return coerce_skip_errors(text, schema)


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Column position, header name, inferred type and non-empty count of a CSV file.

    The inferred type is the first of bigint, double, date, string that every
    non-empty value parses as (string when none is non-empty); one aggregation
    pass reads the whole file.
    """
    df = scan_csv(spark, path, strict=False)
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        present = v.isNotNull() & ~v.isin(*vx.NULL_TOKENS)
        is_long = v.rlike(_INTEGER_TEXT) & v.try_cast(T.LongType()).isNotNull()
        is_double = v.rlike(_NUMBER_TEXT) & v.try_cast(T.DoubleType()).isNotNull()
        is_date = vx.parse_date(v, strict=False).isNotNull()
        aggs += [F.count_if(present).alias(f"n{i}"),
                 F.count_if(present & ~is_long).alias(f"l{i}"),
                 F.count_if(present & ~is_double).alias(f"d{i}"),
                 F.count_if(present & ~is_date).alias(f"t{i}")]
    counts = df.agg(*aggs)

    def kind(i: int) -> Column:
        n = F.col(f"n{i}")
        return (F.when(n == 0, "string").when(F.col(f"l{i}") == 0, "bigint")
                .when(F.col(f"d{i}") == 0, "double").when(F.col(f"t{i}") == 0, "date")
                .otherwise("string"))

    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("column_position"), F.lit(c).alias("column_name"),
                 kind(i).alias("inferred_type"), F.col(f"n{i}").alias("non_empty"))
        for i, c in enumerate(df.columns)])).alias("r"))
    return rows.select("r.*")


def read_ragged(spark: SparkSession, gzip_path: str, plain_path: str, columns: list[str]) -> DataFrame:
    """Rows of a gzip and a plain CSV as text, tagged by file; ragged plain records are dropped."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    gz = vx.nullify_tokens(match_columns(scan_csv(spark, gzip_path, strict=False), schema))
    plain = vx.nullify_tokens(match_columns(scan_csv(spark, plain_path, strict=True), schema))
    return (gz.select(F.lit("gzip").alias("file"), *columns)
            .unionByName(plain.select(F.lit("plain").alias("file"), *columns)))
