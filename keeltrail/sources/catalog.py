"""Source catalog: column descriptors, primary keys, engine types, JSON form.

The catalog holds one row per column of each source table (schema, table,
column_id, name, user type, base type, length, precision, scale, nullability,
key position, change tracking). Descriptors are derived for all tables at
once; alias user types (``claim_id_t``, ``sysname``) resolve to their base
type, so no column is repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DESCRIPTOR_COLUMNS = ["column_id", "column_name", "data_type", "length", "precision", "scale"]


def catalog_columns(catalog: DataFrame) -> DataFrame:
    """Descriptors of every catalogued column, base type as ``data_type``."""
    return catalog.select(
        "schema_name",
        "table_name",
        "column_id",
        "column_name",
        F.col("system_type_name").alias("data_type"),
        F.col("max_length").alias("length"),
        "precision",
        "scale",
    )


def catalog_primary_keys(catalog: DataFrame) -> DataFrame:
    """Descriptors of primary-key columns, with ``key_ordinal``; keyless tables give none."""
    keyed = catalog.where(F.col("pk_ordinal").isNotNull())
    return keyed.select(
        "schema_name",
        "table_name",
        "column_id",
        "column_name",
        F.col("system_type_name").alias("data_type"),
        F.col("max_length").alias("length"),
        "precision",
        "scale",
        F.col("pk_ordinal").alias("key_ordinal"),
    )


def spark_type_sql(base_type: Column, precision: Column, scale: Column) -> Column:
    """Engine type, in SQL type syntax, of a source base type."""
    t = F.lower(base_type)
    return (
        F.when(t.isin("datetime", "datetime2", "smalldatetime"), F.lit("timestamp_ntz"))
        .when(t == "date", F.lit("date"))
        .when(t.isin("timestamp", "rowversion"), F.lit("binary"))
        .when(t.isin("tinyint", "smallint"), F.lit("smallint"))
        .when(t == "int", F.lit("int"))
        .when(t == "bigint", F.lit("bigint"))
        .when(t == "bit", F.lit("boolean"))
        .when(t.isin("decimal", "numeric"), F.format_string("decimal(%d,%d)", precision.cast("int"), scale.cast("int")))
        .when(t.isin("money"), F.lit("decimal(19,4)"))
        .when(t == "smallmoney", F.lit("decimal(10,4)"))
        .when(t == "real", F.lit("float"))
        .when(t == "float", F.lit("double"))
        .when(t.isin("char", "varchar", "nchar", "nvarchar", "uniqueidentifier", "text", "ntext", "xml", "sysname"), F.lit("string"))
        .when(t.isin("binary", "varbinary", "image"), F.lit("binary"))
    )


def descriptor_spark_schema(catalog: DataFrame) -> DataFrame:
    """Engine column type and nullability for every catalogued column."""
    return catalog.select(
        "schema_name",
        "table_name",
        "column_id",
        "column_name",
        spark_type_sql(F.col("system_type_name"), F.col("precision"), F.col("scale")).alias("spark_type"),
        F.col("is_nullable").alias("nullable"),
    )


def descriptors_json(catalog: DataFrame) -> DataFrame:
    """One JSON array of string-valued descriptors per table, in column order.

    Every value is text; a null prints as ``None``, the form the table-creation
    step receives.
    """
    d = catalog_columns(catalog)
    as_text = [F.coalesce(F.col(c).cast("string"), F.lit("None")).alias(c) for c in DESCRIPTOR_COLUMNS]
    return d.groupBy("schema_name", "table_name").agg(
        F.to_json(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("column_id").alias("_o"), F.struct(*as_text).alias("d")))),
                lambda x: x["d"],
            )
        ).alias("descriptors")
    )


@dataclass(frozen=True)
class ColumnInfo:
    """One source column, as needed to build select lists and fingerprints."""

    name: str
    base_type: str
    spark_type: str
    key_ordinal: int | None
    nullable: bool


def table_columns(catalog: DataFrame, schema: str, table: str) -> list[ColumnInfo]:
    """The catalogued columns of one table in ``column_id`` order.

    This reads table metadata only (one row per column, a narrow projection
    with no shuffle), the way a reader takes a schema before planning.
    """
    rows = (
        catalog.where((F.col("schema_name") == schema) & (F.col("table_name") == table))
        .select(
            "column_id",
            "column_name",
            "system_type_name",
            "pk_ordinal",
            F.col("is_nullable").alias("nullable"),
            spark_type_sql(F.col("system_type_name"), F.col("precision"), F.col("scale")).alias("spark_type"),
        )
        .collect()
    )
    by_id = {r.column_id: r for r in rows}
    return [
        ColumnInfo(r.column_name, r.system_type_name, r.spark_type, r.pk_ordinal, bool(r.nullable))
        for r in (by_id[i] for i in sorted(by_id))
    ]


def key_names(columns: list[ColumnInfo]) -> list[str]:
    """Key columns in column order (fingerprints order keys by column_id)."""
    return [c.name for c in columns if c.key_ordinal is not None]


def source_types(columns: list[ColumnInfo]) -> dict[str, str]:
    """Base type per column name, for text rendering."""
    return {c.name: c.base_type for c in columns}


def to_struct_type(columns: list[ColumnInfo]) -> T.StructType:
    """A ``StructType`` from descriptors, for reading and table creation."""
    return T.StructType([T.StructField(c.name, T._parse_datatype_string(c.spark_type), c.nullable) for c in columns])


def conform(df: DataFrame, columns: list[ColumnInfo]) -> DataFrame:
    """Select ``columns`` from ``df`` by name, cast to their descriptor types."""
    return df.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in columns])


def project_extract_columns(df: DataFrame, columns: list[ColumnInfo]) -> DataFrame:
    """Columns in catalog order; datetimes and rowversions rendered as text."""
    from keeltrail.functions.text import datetime_text, rowversion_hex

    out = []
    for c in columns:
        t = c.base_type.lower()
        if t == "datetime":
            out.append(datetime_text(c.name).alias(c.name))
        elif t in ("timestamp", "rowversion"):
            out.append(rowversion_hex(c.name).alias(c.name))
        else:
            out.append(F.col(c.name))
    return df.select(*out)
