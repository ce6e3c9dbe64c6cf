"""Building blocks for the DuckDB reference SQL kept beside each job.

The reference statements re-state a job's result in plain SQL so that tests can
compare the Spark result with an independent engine over the same tables.
"""

from __future__ import annotations

from pyspark.sql import types as T


def nulled_columns(schema: T.StructType) -> str:
    """Select list reading '' and 'NULL' of every string column as NULL."""
    parts = []
    for f in schema.fields:
        q = f'"{f.name}"'
        if isinstance(f.dataType, T.StringType):
            parts.append(f"CASE WHEN {q} IN ('', 'NULL') THEN NULL ELSE {q} END AS {q}")
        else:
            parts.append(q)
    return ",\n  ".join(parts)


def nulled_table(table: str, schema: T.StructType) -> str:
    """A SELECT over ``table`` with its missing-value tokens read as NULL."""
    return f"SELECT\n  {nulled_columns(schema)}\nFROM {table}"


def order_all(schema: T.StructType, exclude: tuple[str, ...] = ()) -> str:
    """Ascending, NULLs-last order over every column: the tie-break the jobs use."""
    return ", ".join(f'"{f.name}" ASC NULLS LAST' for f in schema.fields if f.name not in exclude)


def clean_comment_sql(col: str) -> str:
    """The review cleaning chain in DuckDB (its regexp_replace needs the 'g' flag)."""
    return ("trim(regexp_replace(regexp_replace(regexp_replace("
            f"{col}, '<[^>]+>', ' ', 'g'), '[^\\x00-\\x7F]', '', 'g'), ' {{2,}}', ' ', 'g'), ' ')")


def price_sql(col: str, strict: bool = True) -> str:
    cast = "CAST" if strict else "TRY_CAST"
    return f"{cast}(replace(replace({col}, '$', ''), ',', '') AS DECIMAL(10,2))"


def iso_date_sql(col: str) -> str:
    """Lenient ISO date: NULL unless the text is a valid yyyy-MM-dd date."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")
