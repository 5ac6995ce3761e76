from pyspark.sql import functions as F

from tessera.operators import cells as C

SCHEMAS = [("scores", "campus", "grade", 1), ("scores", "campus", "course", 3)]


def log(spark, rows):
    return spark.createDataFrame(
        rows, "mutation_id long, table_name string, row_key string, family string, qualifier string, "
              "cell_ts long, kind string, cell_value binary")


def put(i, row, fam, q, ts, v):
    return (i, "scores", row, fam, q, ts, "put", bytearray(v.encode()))


def brute_force(rows, schemas):
    declared = {(t, f) for t, _, f, _ in schemas}
    row_del, fam_del, best = {}, {}, {}
    for m in rows:
        i, t, r, f, q, ts, kind, v = m
        if kind == "delete_row":
            row_del[(t, r)] = max(row_del.get((t, r), -1), ts)
        elif kind == "delete_family" and f is not None:
            fam_del[(t, r, f)] = max(fam_del.get((t, r, f), -1), ts)
    for m in rows:
        i, t, r, f, q, ts, kind, v = m
        if kind != "put" or (t, f) not in declared or q is None:
            continue
        if ts <= row_del.get((t, r), -1) or ts <= fam_del.get((t, r, f), -1):
            continue
        k = (t, r, f, q)
        if k not in best or (ts, i) > best[k][:2]:
            best[k] = (ts, i, bytes(v))
    return sorted((k + (b[0], b[2]) for k, b in best.items()))


def test_current_cells_match_brute_force(spark):
    # Made-up mutations: ties, late arrivals, an undeclared family, and deletes of rows and families.
    rows = [
        put(1, "r7", "course", "violin", 40, "31"), put(2, "r7", "course", "violin", 40, "32"),  # same time: the later id wins
        put(3, "r7", "course", "chess", 40, "70"), put(4, "r7", "course", "chess", 22, "12"),    # an older time loses
        put(5, "r9", "course", "rowing", 30, "55"), put(6, "r9", "grade", "", 30, "2"),
        (7, "scores", "r9", None, None, 35, "delete_row", None),
        put(8, "r9", "grade", "", 36, "6"),             # newer than the delete: visible again
        put(9, "r8", "grade ", "", 50, "9"),            # undeclared family
        put(10, "r8", "course", "drama", 18, "44"),
        (11, "scores", "r8", "course", None, 18, "delete_family", None),
        put(12, "r8", "course", "opera", 19, ""),       # an empty value is a value
        (13, "scores", "r8", None, None, 60, "delete_family", None),  # null family: no effect
    ]
    cur = C.current_cells(log(spark, rows), spark.createDataFrame(SCHEMAS, "table_name string, namespace string, family string, max_versions int"))
    got = sorted(tuple(r) for r in cur.select(*C.CELL_KEY, "cell_ts", "value").collect())
    got = [g[:5] + (bytes(g[5]),) for g in got]
    assert got == brute_force(rows, SCHEMAS)
    assert ("scores", "r8", "course", "opera", 19, b"") in got


def test_int_values_and_json_escape(spark):
    df = spark.createDataFrame([(bytearray(b"-12"),), (bytearray(b" 3"),), (bytearray(b"\xff1"),), (bytearray(b"12\n"),)], "value binary")
    assert [r[0] for r in df.select(C.parse_int_value("value")).collect()] == [-12, None, None, None]
    esc = spark.createDataFrame([(bytearray(b"a\\b\x01\xff~"),)], "v binary").select(C.escape_bytes(F.col("v"))).first()[0]
    assert esc == "a\\x5Cb\\x01\\xFF~"


def test_records_to_cells_and_back(spark):
    # Made-up records: a null column gives no cell, numbers keep their decimal text.
    recs = spark.createDataFrame([(1, "ann", 5, 1.5), (2, None, -3, 2.0)], "id long, name string, grade int, bal double")
    cells = C.to_cells(recs, F.col("id").cast("string"), "info", ["name", "grade", "bal"])
    assert cells.count() == 5
    cur = cells.withColumnRenamed("ts", "cell_ts")
    back = C.to_records(cur, {"grade": ("info", "grade")}).orderBy("row_key").collect()
    assert [(r["row_key"], r["grade"]) for r in back] == [("1", 5), ("2", -3)]
    text = C.to_records_text(cur, {"name": ("info", "name"), "bal": ("info", "bal")}).orderBy("row_key").collect()
    assert [(r["name"], float(r["bal"])) for r in text] == [("ann", 1.5), (None, 2.0)]


def test_json_export_orders_cells_and_escapes(spark):
    import json

    cur = spark.createDataFrame(
        [("r1", "b", "q", 2, bytearray(b"x\x00")), ("r1", "a", "", 1, bytearray(b"plain"))],
        "row_key string, family string, qualifier string, cell_ts long, value binary")
    row = C.export_json(cur).first()
    objs = [json.loads(line) for line in row["json"].split("\n")]
    assert row["cells"] == 2
    assert [o["columnFamily"] for o in objs] == ["a", "b"]
    assert objs[1]["value"] == "x\\x00" and objs[0]["timestamp"] == "1" and objs[0]["type"] == "Put"
