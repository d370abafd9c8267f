"""Plain-Python decoders used as brute-force references for the Spark jobs."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import re

import pandas as pd

INT = re.compile(r"[+-]?[0-9]+")


def plain_int(text, bits=32):
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def text(v):
    return None if v is None else bytes(v).decode("utf-8")


def csv_fields(value: str | None, n: int):
    if value is None or value == "":
        return [None] * n, (0 if value is None else 1)
    fields = next(csv.reader([value]))
    padded = [f if f != "" else None for f in fields] + [None] * n
    return padded[:n], len(fields)


def customer(value: str | None):
    f, _ = csv_fields(value, 5)
    return (plain_int(f[0]), f[1], f[2], plain_int(f[3]), f[4])


BOOK = (("title", str), ("author", str), ("year_written", int), ("edition", str), ("price", float))


def book_object(value: str | None):
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def book(value: str | None):
    obj = book_object(value)
    if obj is None:
        return (None,) * 5
    out = []
    for name, kind in BOOK:
        x = obj.get(name)
        if isinstance(x, bool) or x is None:
            out.append(None)
        elif kind is str:
            out.append(x if isinstance(x, str) else None)
        elif kind is int:
            out.append(x if isinstance(x, int) and -(2**63) <= x < 2**63 else None)
        else:
            out.append(float(x) if isinstance(x, (int, float)) else None)
    return tuple(out)


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def naive_utc(ts):
    if ts is None or pd.isna(ts):
        return None
    ts = pd.Timestamp(ts)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def utc_today():
    return dt.datetime.now(dt.timezone.utc).date()
