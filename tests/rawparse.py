"""Plain-Python reading of raw delimited lines: the csv module plus the typing rules, row by row."""

import csv
import datetime as dt
import math
import re


NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?")


def to_int(s, bits=32):
    if s is None:
        return None
    t = s.strip()
    if not INTEGER.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def to_double(s):
    if s is None:
        return None
    t = s.strip()
    if NUMBER.fullmatch(t):
        return float(t)
    low = t.lower()
    if low in ("nan", "+nan", "-nan"):
        return math.nan
    if low in ("infinity", "+infinity"):
        return math.inf
    if low == "-infinity":
        return -math.inf
    return None


def to_ts(s):
    if s is None:
        return None
    t = s.strip()
    if not TS.fullmatch(t):
        return None
    try:
        if len(t) == 10:
            return dt.datetime.fromisoformat(t + "T00:00:00")
        head, _, frac = t.replace(" ", "T").partition(".")
        base = dt.datetime.fromisoformat(head)
        return base.replace(microsecond=int(frac.ljust(6, "0"))) if frac else base
    except ValueError:
        return None


def cells(line, sep, null_tokens=()):
    row = next(csv.reader([line], delimiter=sep, quotechar='"', doublequote=True, quoting=csv.QUOTE_NOTNULL, strict=False))
    if null_tokens:
        # The reader cannot tell a quoted token from an unquoted one; unquoted tokens are null.
        raw = re.split(re.escape(sep) + r'(?=(?:[^"]*"[^"]*")*[^"]*$)', line)
        row = [None if r in null_tokens else c for c, r in zip(row, raw)] if len(raw) == len(row) else row
    return row
