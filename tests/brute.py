"""Single-machine re-implementations used as oracles for the file-based jobs.

They follow the same rules with the Python standard library (re, csv,
email) instead of Spark, one file at a time.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from tradelens.sources.mailbox import message_body

_WS = r"\s+"
_DT = r"(\d{4}\.\d{2}\.\d{2})\s+(\d{2}:\d{2}:\d{2})"
RECORD = re.compile(_WS.join([
    r"(\d+)", _DT, r"(buy|sell)", r"([\d.]+)", r"([A-Za-z0-9]+)", r"([\d.]+)", r"([\d.]+)",
    r"([\d.]+)", _DT, r"([\d.]+)", r"([-\d.]+)", r"([-\d.]+)", r"([-\d.]+)"]))
NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(folder):
    out = []
    for row in table(folder, "statement_mail"):
        if not row["path"].endswith(".eml"):
            continue
        _, body = message_body(row["content"])
        for i, m in enumerate(RECORD.finditer(body or ""), start=1):
            g = m.groups()
            out.append((row["path"], i, g[0], f"{g[1]} {g[2]}", g[3], g[4], g[5], g[6], g[7], g[8],
                        f"{g[9]} {g[10]}", g[11], g[12], g[13], g[14]))
    return out


def number(text, scale):
    if text is None or not NUMBER.fullmatch(text):
        return None
    try:
        return Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def stamp(text, formats):
    if text is None:
        return None
    for f in formats:
        try:
            return dt.datetime.strptime(text, f)
        except ValueError:
            continue
    return None


def statement_trades(folder):
    out = []
    for r in records(folder):
        path = r[0]
        account = int(re.search(r"([0-9]+)/[^/]*$", path).group(1))
        close = stamp(r[10], ["%Y.%m.%d %H:%M:%S"])
        if close is None:
            continue
        out.append((path, account, r[2], stamp(r[3], ["%Y.%m.%d %H:%M:%S"]), r[4], number(r[5], 8), r[6],
                    number(r[7], 8), number(r[8], 8), number(r[9], 8), close, number(r[11], 8),
                    number(r[12], 2), number(r[13], 2), number(r[14], 2)))
    return out


EXPORT = ["ticket", "opening_time_utc", "closing_time_utc", "type", "lots", "symbol", "opening_price",
          "closing_price", "stop_loss", "take_profit", "commission", "swap", "profit", "close_reason"]
RENAME = {"opening_time_utc": "open_time", "closing_time_utc": "close_time", "profit": "pnl"}


def audit(folder):
    out = {}
    for row in table(folder, "broker_export_files"):
        path = row["path"]
        if not path.endswith(".csv"):
            continue
        text = row["content"].decode("utf-8")
        lines = [ln for ln in re.split(r"\r?\n", text) if ln != ""]
        if row["length"] == 0 or not lines:
            out[path] = ("skipped", "unreadable", None, None, [])
            continue
        parsed = [next(csv.reader([ln])) for ln in lines]
        header, data = parsed[0], parsed[1:]
        if any(len(d) > len(header) for d in data):
            out[path] = ("skipped", "unreadable", None, None, [])
            continue
        renamed = [RENAME.get(h, h) for h in header]
        if not all(c in renamed for c in ("open_time", "close_time", "symbol", "pnl")):
            out[path] = ("skipped", "missing_columns", None, None, [])
            continue
        out[path] = ("accepted", None, len(data), header, data)
    return out


def combined(folder):
    rows = []
    for path, (status, _, _, header, data) in sorted(audit(folder).items()):
        if status != "accepted":
            continue
        account = int(re.search(r"([0-9]+)/[^/]*$", path).group(1))
        broker = re.search(r"exports/([^/]+)/", path).group(1)
        for d in data:
            values = []
            for name in EXPORT:
                names = [name] + ([RENAME[name]] if name in RENAME else [])
                v = None
                for n in names:
                    if n in header:
                        i = header.index(n)
                        v = d[i] if i < len(d) else None
                        break
                values.append(v if v != "" else None)
            rows.append((account, *values, broker, "broker_csv", path))
    return rows


EXPORT_TIMES = ["%Y-%m-%d %H:%M:%S", "%Y.%m.%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ"]


def ledger(folder):
    keys = set()
    for t in statement_trades(folder):
        keys.add((t[1], t[3], t[10], t[6], t[14]))
    for r in combined(folder):
        close = stamp(r[3], EXPORT_TIMES)
        pnl = number(r[13], 2)
        if close is None or pnl is None:
            continue
        keys.add((r[0], stamp(r[2], EXPORT_TIMES), close, r[6], pnl))
    return sorted(keys, key=repr)
