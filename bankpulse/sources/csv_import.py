"""CSV import: load a headered CSV file into a table, or read a typed CSV export.

Two ways files enter the warehouse:

* ``load_csv_to_table`` takes a CSV of unknown types (an analyst's upload),
  infers each column as text, float, bigint or boolean in one distributed
  pass, and replaces the target table with the typed rows.
* ``read_typed_csv`` reads an export whose schema is known, validates every
  field against it and sets lines that do not parse aside in a quarantine
  folder instead of returning them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpulse.sources.storage import shared_dir

log = logging.getLogger(__name__)

# Text patterns of the inferred types. Values are trimmed before matching.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_PATTERN = r"^(?i)(true|false)$"


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text; empty fields are nulls, the text 'NULL' is kept."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", "")
        .option("multiLine", False)
        .csv(path)
    )


def infer_csv_types(text: DataFrame) -> dict[str, T.DataType]:
    """Infer bigint, float (double), boolean or text for each text column.

    A column is bigint when every non-null value is a whole number that fits
    in 64 bits, float when every non-null value is a number, boolean when
    every non-null value is true or false, and text otherwise (dates stay
    text). A column with no values is text. One aggregation over the data;
    only one row of counts per column reaches the driver.
    """
    checks = []
    for i, name in enumerate(text.columns):
        value = F.trim(F.col(f"`{name}`"))
        present = F.col(f"`{name}`").isNotNull()
        is_int = value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
        is_float = value.rlike(FLOAT_PATTERN) & value.try_cast("double").isNotNull()
        checks += [
            F.count_if(present).alias(f"c{i}_present"),
            F.count_if(present & ~is_int).alias(f"c{i}_not_int"),
            F.count_if(present & ~is_float).alias(f"c{i}_not_float"),
            F.count_if(present & ~value.rlike(BOOLEAN_PATTERN)).alias(f"c{i}_not_bool"),
        ]
    counts = text.agg(*checks).first().asDict()
    types: dict[str, T.DataType] = {}
    for i, name in enumerate(text.columns):
        if counts[f"c{i}_present"] == 0:
            types[name] = T.StringType()
        elif counts[f"c{i}_not_int"] == 0:
            types[name] = T.LongType()
        elif counts[f"c{i}_not_float"] == 0:
            types[name] = T.DoubleType()
        elif counts[f"c{i}_not_bool"] == 0:
            types[name] = T.BooleanType()
        else:
            types[name] = T.StringType()
    return types


def apply_types(text: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Cast text columns to the inferred types; text columns keep their value as written."""
    cols = []
    for name in text.columns:
        dtype = types[name]
        col = F.col(f"`{name}`")
        if isinstance(dtype, T.StringType):
            cols.append(col.alias(name))
        elif isinstance(dtype, T.BooleanType):
            cols.append((F.lower(F.trim(col)) == F.lit("true")).alias(name))
        else:
            cols.append(F.trim(col).try_cast(dtype).alias(name))
    return text.select(*cols)


def load_csv_to_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load a headered CSV into ``table`` with inferred types, replacing it.

    Logs one loaded row and returns a scan of the stored table: one row per CSV data line, the CSV's
    column names, values under the inferred types.
    """
    text = read_csv_as_text(spark, path)
    typed = apply_types(text, infer_csv_types(text))
    typed.write.mode("overwrite").format("parquet").saveAsTable(table)
    loaded = spark.table(table)
    log.info("Loaded %s, for example %s", table, loaded_row_report(loaded).first())
    return loaded


def loaded_row_report(loaded: DataFrame) -> DataFrame:
    """One stored row, as a confirmation that the load worked."""
    return loaded.limit(1)


CORRUPT_COLUMN = "_unparsed_line"


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    quarantine_path: str | None = None,
    index_column: bool = True,
    timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Read a headered CSV export under a declared schema.

    ``index_column`` drops a leading unnamed row-index column. A line with a
    field that does not parse under ``schema``, or with too few fields, is
    not returned; when
    ``quarantine_path`` is given those raw lines are appended there for
    inspection.
    """
    fields = list(schema.fields)
    if index_column:
        fields = [T.StructField("_row_index", T.StringType())] + fields
    read_schema = T.StructType(fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    raw = (
        spark.read.schema(read_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .option("dateFormat", date_format)
        .csv(path)
        .withColumn("_source_file", F.input_file_name())
    )
    # Parse once: the CSV reader prunes columns per query, and whether a line
    # is malformed depends on which columns are parsed, so both outputs read
    # one checkpointed parse (written to the shared checkpoint folder).
    shared_dir(spark)
    raw = raw.checkpoint(eager=True)
    if quarantine_path:
        (
            raw.filter(F.col(CORRUPT_COLUMN).isNotNull())
            .select(
                F.col(CORRUPT_COLUMN).alias("line"),
                F.col("_source_file").alias("source_file"),
                *[f.name for f in fields],
            )
            .write.mode("append")
            .parquet(quarantine_path)
        )
    return raw.filter(F.col(CORRUPT_COLUMN).isNull()).select(*[f.name for f in schema.fields])


NPS_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("user_ref", T.StringType()),
        T.StructField("recorded_ts", T.TimestampNTZType()),
        T.StructField("nps", T.IntegerType()),
    ]
)
