"""Running SQL in DuckDB and comparing it with a Spark result."""

import datetime as dt
import math

import duckdb


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def duck_rows(sql: str, views: dict, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, source in views.items():
        if isinstance(source, str):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
        else:
            con.register(name, source)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(out, columns)


def spark_rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def assert_same(df, sql: str, views: dict):
    got = spark_rows(df)
    want = duck_rows(sql, views, df.columns)
    assert len(got) == len(want)
    assert got == want
