"""Keyed cell tables: a wide-column store modelled as long-form DataFrames.

A cell is ``(table_name, row_key, family, qualifier)``; every write is a row of
a mutation log ``(mutation_id, table_name, row_key, family, qualifier, cell_ts,
kind, cell_value)`` with ``kind`` one of ``put``, ``delete_row`` and
``delete_family``. Families are fixed when a table is created (the schema
table ``(table_name, namespace, family, max_versions)``); qualifiers are free.

Nothing is updated in place: writes append to the log, and readers resolve the
*current* cells. A put is hidden by a row or family delete whose time is at
least the put's time, whatever order they arrived in; among visible puts of a
cell the greatest ``(cell_ts, mutation_id)`` wins.

At scale the log is large and one row key can be very hot, so resolution is
two aggregations (pre-combined map-side) and one join on the row key, which AQE
splits when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import bounded_broadcast

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["cell_ts", "value"]


def classify_puts(mutations: DataFrame, schemas: DataFrame) -> DataFrame:
    """Tag every put with ``reason``: null when valid, else why it is rejected.

    A put is valid when its ``(table_name, family)`` was declared (compared
    exactly, case and spaces included) and its qualifier is not null.
    """
    families = bounded_broadcast(
        schemas.select("table_name", "family").where(F.col("family").isNotNull()).distinct()
        .withColumn("_declared", F.lit(True))
    )
    puts = mutations.where(F.col("kind") == "put")
    tagged = puts.join(families, ["table_name", "family"], "left")
    reason = (
        F.when(F.col("family").isNull(), F.lit("null_family"))
        .when(F.col("_declared").isNull(), F.lit("unknown_family"))
        .when(F.col("qualifier").isNull(), F.lit("null_qualifier"))
    )
    return tagged.withColumn("reason", reason).drop("_declared")


def rejected_puts(mutations: DataFrame, schemas: DataFrame) -> DataFrame:
    """Puts that were refused, with the reason (the quarantine of the log)."""
    return classify_puts(mutations, schemas).where(F.col("reason").isNotNull())


def visible_puts(mutations: DataFrame, schemas: DataFrame) -> DataFrame:
    """Valid puts that no delete hides."""
    puts = classify_puts(mutations, schemas).where(F.col("reason").isNull())
    row_deletes = (
        mutations.where(F.col("kind") == "delete_row")
        .groupBy("table_name", "row_key")
        .agg(F.max("cell_ts").alias("_row_del"))
    )
    family_deletes = (
        mutations.where((F.col("kind") == "delete_family") & F.col("family").isNotNull())
        .groupBy("table_name", "row_key", "family")
        .agg(F.max("cell_ts").alias("_fam_del"))
    )
    return (
        puts.join(row_deletes, ["table_name", "row_key"], "left")
        .join(family_deletes, ["table_name", "row_key", "family"], "left")
        .where(
            (F.col("_row_del").isNull() | (F.col("cell_ts") > F.col("_row_del")))
            & (F.col("_fam_del").isNull() | (F.col("cell_ts") > F.col("_fam_del")))
        )
    )


def current_cells(mutations: DataFrame, schemas: DataFrame) -> DataFrame:
    """Resolve a mutation log to the current cells of every table.

    Returns ``table_name, row_key, family, qualifier, cell_ts, mutation_id, value``.
    """
    newest = F.max_by(
        F.struct("cell_ts", "mutation_id", F.col("cell_value").alias("value")),
        F.struct("cell_ts", "mutation_id"),
    ).alias("_c")
    return visible_puts(mutations, schemas).groupBy(*CELL_KEY).agg(newest).select(
        *CELL_KEY, "_c.cell_ts", "_c.mutation_id", "_c.value"
    )


def cell_versions(mutations: DataFrame, schemas: DataFrame) -> DataFrame:
    """Each cell's newest values, as many as its family's ``max_versions``, numbered from 1 for the newest.

    Puts to a cell with one ``cell_ts`` are one version, which holds the value put last. Hidden and replaced puts take no place.
    """
    limits = bounded_broadcast(schemas.groupBy("table_name", "family").agg(F.max("max_versions").alias("_keep")))
    versions = visible_puts(mutations, schemas).groupBy(*CELL_KEY, "cell_ts").agg(F.max_by(F.struct("cell_value"), "mutation_id").alias("_v"))
    number = F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy(F.col("cell_ts").desc()))
    numbered = versions.withColumn("version", number).join(limits, ["table_name", "family"]).where("version <= _keep")
    return numbered.select(*CELL_KEY, "version", "cell_ts", F.col("_v.cell_value").alias("value"))


def changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cells of which only one side has any, or whose value bytes differ: ``change`` is 'added', 'removed' or 'changed'.

    Null, empty and absent values all differ from each other.
    """
    side = lambda cells, name: cells.select(*CELL_KEY, F.col("value").alias(f"{name}_value"), F.lit(True).alias(f"_{name}"))
    both = side(before, "old").join(side(after, "new"), CELL_KEY, "full_outer")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    return both.select(*CELL_KEY, change.alias("change"), "old_value", "new_value").where("change IS NOT NULL")


def delete_mutations(keys: DataFrame, table_name: str, at_ms: int, kind: str = "delete_row",
                     family: str | None = None, first_id: int | None = None) -> DataFrame:
    """Build delete mutations for the ``row_key`` values of ``keys``, to append to a log.

    ``first_id`` numbers the new mutations after the existing log; deletes are
    ordered by time, not by id, so any id beyond the log works.
    """
    base = F.lit(first_id if first_id is not None else 0).cast("long")
    return keys.select("row_key").distinct().select(
        (base + F.monotonically_increasing_id()).alias("mutation_id"),
        F.lit(table_name).alias("table_name"),
        F.col("row_key"),
        F.lit(family).cast("string").alias("family"),
        F.lit(None).cast("string").alias("qualifier"),
        F.lit(at_ms).cast("long").alias("cell_ts"),
        F.lit(kind).alias("kind"),
        F.lit(None).cast("binary").alias("cell_value"),
    )


def to_cells(df: DataFrame, row_key, family: str, columns: list[str], ts=0, seq=0) -> DataFrame:
    """Unpivot typed records into sparse cells: one cell per record and non-null column.

    The qualifier is the column name, the value the UTF-8 text of the column
    (strings as they are, numbers in their shortest round-trip decimal form).
    """
    rk = F.col(row_key) if isinstance(row_key, str) else row_key
    values = [F.struct(F.lit(c).alias("q"), F.col(c).cast("string").alias("v")) for c in columns]
    ts_col = F.lit(ts) if isinstance(ts, int) else ts
    seq_col = F.lit(seq) if isinstance(seq, int) else seq
    exploded = df.select(
        rk.cast("string").alias("row_key"),
        ts_col.cast("long").alias("ts"),
        seq_col.cast("long").alias("seq"),
        F.explode(F.array(*values)).alias("_kv"),
    )
    return exploded.where(F.col("_kv.v").isNotNull()).select(
        "row_key",
        F.lit(family).alias("family"),
        F.col("_kv.q").alias("qualifier"),
        "ts",
        "seq",
        F.encode(F.col("_kv.v"), "UTF-8").alias("value"),
    )


def newest_cells(cells: DataFrame, key: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """Keep the newest cell per ``key`` by ``order`` (default ``ts, seq, value``)."""
    key = key or ["row_key", "family", "qualifier"]
    order = order or ["ts", "seq", "value"]
    others = [c for c in cells.columns if c not in key]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_c")
    return cells.groupBy(*key).agg(best).select(*key, *[F.col(f"_c.{c}").alias(c) for c in others])


def get_rows(cells: DataFrame, keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """All cells of the rows whose key appears in ``keys`` (a semi join; repeats do not repeat)."""
    wanted = keys.select(F.col(key_col).alias("row_key")).where(F.col("row_key").isNotNull())
    return cells.join(wanted, "row_key", "left_semi")


def scan_column(cells: DataFrame, table_name: str, family: str, qualifier: str) -> DataFrame:
    """Cells of one column of one table; rows without it drop out."""
    return cells.where(
        (F.col("table_name") == table_name) & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    )


def row_counts(cells: DataFrame, tables: DataFrame) -> DataFrame:
    """Distinct row keys with at least one current cell, per table (0 for empty tables)."""
    counted = cells.groupBy("table_name").agg(F.count_distinct("row_key").alias("rows"))
    names = tables.select("table_name").distinct()
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def utf8_text(value):
    """Cell bytes as a string, or null when they are not valid UTF-8."""
    s = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def parse_int_value(value):
    """Decode a cell value as an int: optional '-' and ASCII digits, else null."""
    s = utf8_text(value)
    return F.when(s.rlike(r"^-?[0-9]+\z"), s.try_cast("int"))


def to_records(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Pivot cells into one typed row per ``row_key``.

    ``columns`` maps an output name to ``(family, qualifier)``; values are parsed
    as ints and left null when the cell is absent or unparsable. A row with any
    current cell appears, even if none of the listed columns is present.
    """
    aggs = []
    for name, (fam, qual) in columns.items():
        hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(f"_{name}"))
    wide = cells.groupBy("row_key").agg(*aggs)
    return wide.select("row_key", *[parse_int_value(f"_{n}").alias(n) for n in columns])


def value_tally(cells: DataFrame) -> DataFrame:
    """Rows per distinct current value (raw bytes compared exactly)."""
    return cells.groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def escape_bytes(value_col):
    """Render bytes as text: printable ASCII (0x20-0x7E) except backslash as is, others as \\xNN."""
    hexed = F.hex(value_col)
    pairs = F.regexp_extract_all(hexed, F.lit("(..)"), 1)
    rendered = F.transform(
        pairs,
        lambda h: F.when(
            (F.conv(h, 16, 10).cast("int") >= 32) & (F.conv(h, 16, 10).cast("int") <= 126) & (h != F.lit("5C")),
            F.decode(F.unhex(h), "US-ASCII"),
        ).otherwise(F.concat(F.lit("\\x"), h)),
    )
    return F.array_join(rendered, "")


def export_json(cells: DataFrame) -> DataFrame:
    """Per row: the number of current cells and one JSON object per cell joined by LF.

    Objects carry ``row, columnFamily, qualifier, timestamp, type, value`` as
    strings, in byte order of ``(family, qualifier)``.
    """
    obj = F.to_json(
        F.struct(
            F.col("row_key").alias("row"),
            F.col("family").alias("columnFamily"),
            F.col("qualifier").alias("qualifier"),
            F.col("cell_ts").cast("string").alias("timestamp"),
            F.lit("Put").alias("type"),
            escape_bytes(F.col("value")).alias("value"),
        )
    )
    per_cell = cells.select("row_key", F.struct("family", "qualifier", obj.alias("json")).alias("c"))
    grouped = per_cell.groupBy("row_key").agg(F.sort_array(F.collect_list("c")).alias("cs"))
    return grouped.select(
        "row_key",
        F.size("cs").cast("int").alias("cells"),
        F.array_join(F.transform("cs", lambda c: c["json"]), "\n").alias("json"),
    )


def to_records_text(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Pivot cells into one row per ``row_key`` with the listed columns as UTF-8 text."""
    aggs = []
    for name, (fam, qual) in columns.items():
        hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(f"_{name}"))
    wide = cells.groupBy("row_key").agg(*aggs)
    return wide.select("row_key", *[utf8_text(f"_{n}").alias(n) for n in columns])
