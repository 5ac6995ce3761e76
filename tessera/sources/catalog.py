"""Catalog tables: cell tables declared in the session catalog, and plain table loads.

Cell tables are Parquet tables partitioned by family; the declared families
and their version limits live in a table property, so the catalog itself is
the registry. All statements are idempotent (``IF NOT EXISTS`` / ``IF EXISTS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

FAMILIES_PROPERTY = "cell.families"

CATALOG_SCHEMA = StructType([
    StructField("namespace", StringType()),
    StructField("table_name", StringType()),
    StructField("family", StringType()),
    StructField("max_versions", IntegerType()),
])


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _declarations(schemas: DataFrame) -> dict[tuple[str, str], list[tuple[str, int]]]:
    """Table declarations, one entry per table (a catalog-sized, fixed result)."""
    rows = schemas.select("namespace", "table_name", "family", "max_versions").distinct().collect()
    tables: dict[tuple[str, str], list[tuple[str, int]]] = {}
    for r in rows:
        tables.setdefault((r["namespace"], r["table_name"]), []).append((r["family"], r["max_versions"]))
    return tables


def create_cell_tables(spark: SparkSession, schemas: DataFrame, location_root: str) -> None:
    """Create each declared namespace and cell table if absent; existing ones are left alone."""
    for (ns, table), families in sorted(_declarations(schemas).items()):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(ns)} LOCATION '{location_root}/{ns}.db'")
        spec = ",".join(f"{f}={v}" for f, v in sorted(families))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(ns)}.{_quote(table)} "
            "(row_key STRING, qualifier STRING, cell_ts BIGINT, mutation_id BIGINT, value BINARY, family STRING) "
            f"USING parquet PARTITIONED BY (family) LOCATION '{location_root}/{ns}.db/{table}' "
            f"TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{spec}')"
        )


def drop_cell_table(spark: SparkSession, schemas: DataFrame, table: str) -> None:
    """Drop a cell table by name in whichever declared namespace holds it; a missing one is a no-op."""
    for ns, name in sorted(_declarations(schemas)):
        if name == table:
            spark.sql(f"DROP TABLE IF EXISTS {_quote(ns)}.{_quote(name)}")


def cell_catalog(spark: SparkSession, schemas: DataFrame) -> DataFrame:
    """One row per (namespace, table, family) of the existing cell tables in the declared namespaces."""
    rows = []
    namespaces = sorted({ns for ns, _ in _declarations(schemas)})
    for ns in namespaces:
        if not spark.catalog.databaseExists(ns):
            continue
        for t in spark.catalog.listTables(ns):
            if t.isTemporary:
                continue
            props = spark.sql(f"SHOW TBLPROPERTIES {_quote(ns)}.{_quote(t.name)}").collect()
            spec = {p["key"]: p["value"] for p in props}.get(FAMILIES_PROPERTY)
            if spec is None:
                continue
            for item in spec.split(","):
                fam, _, versions = item.rpartition("=")
                rows.append((ns, t.name, fam, int(versions)))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def load_into_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Create catalog table ``name`` with ``df``'s columns if absent, then append ``df``'s rows."""
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")
    df.write.insertInto(name, overwrite=False)
    return spark.table(name)
