"""Load the marketplace tables from headed CSV files into typed Parquet tables.

Each table is read with its declared schema (nothing inferred).  A record is
rejected when its field count is wrong, a value does not parse as its column
type, or its first column is empty; rejected records go to a quarantine table
with the file name and the line they start on.  A file whose header does not
name the schema's columns in order stops its whole table: nothing is loaded.

A file is parsed once, in splits, unless a value of the table holds a line
break.  Only then is a line no longer a record, and each file needs one task.

CSV dialect: comma separated, a header line, values in double quotes when they
hold commas, quotes (doubled), blanks or line breaks, an empty unquoted field
for NULL (a quoted empty field is the empty string), timestamps as
``yyyy-MM-dd HH:mm:ss`` with an optional fraction.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dabba.sources.tables import SCHEMAS, TABLE_NAMES

_CORRUPT = "_corrupt_record"
# Stands for an unquoted empty field while parsing, so that a quoted empty
# field stays an empty string; it never occurs in the data.
_NULL_MARK = "\u0001"

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "encoding": "UTF-8",
}

WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` in the dialect :func:`read_csv_table` accepts (NULL as an empty unquoted field)."""
    df.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)


def file_facts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per file under ``path``: ``file``, whether its first line is the schema's header, and whether values hold line breaks.

    A line with an odd number of quotes begins or ends such a value.
    """
    expected = ",".join(f.name for f in schema.fields)
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("block"), F.monotonically_increasing_id().alias("id"),
        (F.regexp_replace(value, "\r$", "") == F.lit(expected)).alias("named"), (quotes % 2 == 1).alias("open"))
    return lines.groupBy("file").agg(F.min_by("named", F.struct("block", "id")).alias("header_ok"), F.bool_or("open").alias("line_breaks"))


def _line_breaks(schema: T.StructType) -> Column:
    """How many line breaks a parsed record holds."""
    def breaks(text: Column) -> Column:
        return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0))

    texts = [breaks(F.col(f.name)) for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return F.when(F.col(_CORRUPT).isNotNull(), breaks(F.col(_CORRUPT))).otherwise(sum(texts, F.lit(0)))


def parsed_records(spark: SparkSession, path: str, name: str, facts: DataFrame) -> DataFrame:
    """All records of one table's files in its declared types, with the file, the split and a number that follows their order.

    They are kept on the executors' disks.  So a file is parsed once for several
    results, and every column is checked, whatever a result reads.
    """
    breaks = facts.agg(F.bool_or("line_breaks")).first()[0]
    schema = T.StructType(SCHEMAS[name].fields + [T.StructField(_CORRUPT, T.StringType())])
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(bool(breaks)).lower()).schema(schema)
    records = reader.csv(path).select("*", F.input_file_name().alias("_file"), F.input_file_block_start().alias("_block"),
                                      F.monotonically_increasing_id().alias("_id"))
    return records.persist(StorageLevel.DISK_ONLY)


def loaded_and_rejected(parsed: DataFrame, name: str, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid rows of :func:`parsed_records`, and the others with their file, line and reason."""
    schema = SCHEMAS[name]
    key = schema.fields[0].name
    bad = F.col(_CORRUPT).isNotNull() | F.col(key).isNull()
    stopped = ~F.coalesce(facts.select(F.bool_and("header_ok")).scalar(), F.lit(False))
    loaded = parsed.where(~bad & ~stopped).select(*[f.name for f in schema.fields])
    # One task parses a split, so ids within it are consecutive: a record's place in its file is the id less the
    # split's first id, plus the records of the splits before.  Its line is further down by the header and the line
    # breaks inside earlier records, so only records with such breaks meet the rejected ones.
    splits = parsed.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier_splits = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_block", (F.coalesce(F.sum("_n").over(earlier_splits), F.lit(0)) - F.col("_first")).alias("_offset"))
    noted = parsed.withColumns({"_breaks": _line_breaks(schema), "_rejected": bad | stopped}).where("_rejected or _breaks > 0")
    earlier = Window.partitionBy("_file").orderBy("_block", "_id").rowsBetween(Window.unboundedPreceding, -1)
    noted = noted.withColumn("_shift", F.coalesce(F.sum("_breaks").over(earlier), F.lit(0)))
    rejected = noted.where("_rejected").join(splits, ["_file", "_block"]).select(
        F.col("_file").alias("file"), (F.col("_id") + F.col("_offset") + 2 + F.col("_shift")).cast("bigint").alias("line"),
        F.when(stopped, F.lit("header does not match the schema"))
        .when(F.col(_CORRUPT).isNotNull(), F.lit("wrong field count or unparsable value"))
        .otherwise(F.lit(f"{key} is empty")).alias("reason"),
        F.coalesce(F.col(_CORRUPT), F.to_json(F.struct(*[f.name for f in schema.fields]))).alias("raw"),
    )
    return loaded, rejected


def read_csv_table(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse one table's CSV files: (loaded rows, rejected records, facts per file)."""
    facts = file_facts(spark, path, SCHEMAS[name])
    return *loaded_and_rejected(parsed_records(spark, path, name, facts), name, facts), facts


def ingest_csv_tables(spark: SparkSession, csv_folder: str, out: str) -> DataFrame:
    """Load ``<csv_folder>/<table>.csv`` for the nine tables into ``<out>/tables/<table>.parquet``.

    Rejected records go to ``<out>/quarantine/<table>``.  Returns one row per
    table: ``table_name``, ``rows_read``, ``rows_loaded``, ``rows_rejected``,
    counted from what was written.
    """
    parts = []
    for name in TABLE_NAMES:
        path = csv_path(csv_folder, name)
        facts = file_facts(spark, path, SCHEMAS[name]).persist(StorageLevel.DISK_ONLY)
        parsed = parsed_records(spark, path, name, facts)
        loaded, rejected = loaded_and_rejected(parsed, name, facts)
        table_out, quarantine_out = f"{out}/tables/{name}.parquet", f"{out}/quarantine/{name}"
        loaded.write.mode("errorifexists").parquet(table_out)
        rejected.write.mode("errorifexists").parquet(quarantine_out)
        parsed.unpersist()
        facts.unpersist()
        n_loaded = spark.read.parquet(table_out).select(F.count("*")).scalar()
        n_rejected = spark.read.parquet(quarantine_out).select(F.count("*")).scalar()
        parts.append(spark.range(1).select(
            F.lit(name).alias("table_name"),
            (n_loaded + n_rejected).cast("bigint").alias("rows_read"),
            n_loaded.cast("bigint").alias("rows_loaded"), n_rejected.cast("bigint").alias("rows_rejected"),
        ))
    return reduce(DataFrame.unionByName, parts)
