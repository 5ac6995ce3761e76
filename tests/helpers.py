import datetime
import math


def norm(v):
    """A comparable form of a result value: floats to 6 significant digits, UTC timestamps, tuples."""
    if v is None:
        return None
    if type(v).__name__ in ("NAType", "NaTType"):
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6g}")
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df):
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql, cols):
    out = con.execute(sql).fetchdf()
    return sorted((tuple(norm(x) for x in row) for row in out[cols].itertuples(index=False)), key=repr)
