"""Plain-Python statements of the decoding and typing rules, used as the
independent side of the tests."""

import datetime as dt
import json
import math
import re

CSV_FIELDS = ["DayOfWeek", "FlightDate", "UniqueCarrier", "FlightNum", "Origin", "Dest",
              "CRSDepTime", "DepTime", "DepDelay", "CRSArrTime", "ArrTime", "ArrDelay"]


class Number(str):
    """A JSON number's own text."""


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def decode(value: bytes):
    """(reason, text, fields) of one topic message."""
    if value is None:
        return "null_value", None, {f: None for f in CSV_FIELDS}
    text = value.decode("utf-8", "replace")
    try:
        value.decode("utf-8")
        valid = True
    except UnicodeDecodeError:
        valid = False
    try:
        obj = json.loads(text)
        exact = json.loads(text, parse_float=Number, parse_int=Number)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        fields = {f: None for f in CSV_FIELDS}
        return ("bad_utf8" if not valid else "bad_json"), text, fields
    fields = {f: str(exact[f]) if isinstance(exact.get(f), Number) else json_text(obj.get(f)) for f in CSV_FIELDS}
    if not valid:
        return "bad_utf8", text, fields
    if any(fields[f] is None for f in CSV_FIELDS):
        return "missing_field", text, fields
    return None, text, fields


def as_int(s):
    if s is None or not re.fullmatch(r"\s*[+-]?\d+\s*", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def as_decimal(s):
    if s is None or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def as_date(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def sched(date, hhmm):
    if date is None or hhmm is None or len(hhmm) > 4:
        return None
    p = hhmm.rjust(4, "0")
    if not re.fullmatch(r"[0-9]{4}", p):
        return None
    h, m = int(p[:2]), int(p[2:])
    if h > 23 or m > 59:
        return None
    return dt.datetime(date.year, date.month, date.day, h, m)


def typed(fields):
    d = as_date(fields["FlightDate"])
    return {
        "day_of_week": as_int(fields["DayOfWeek"]), "flight_date": d,
        "carrier": fields["UniqueCarrier"], "flight_num": fields["FlightNum"],
        "origin": fields["Origin"], "dest": fields["Dest"],
        "sched_dep": sched(d, fields["CRSDepTime"]),
        "dep_hhmm": as_int(fields["DepTime"]), "dep_delay": as_decimal(fields["DepDelay"]),
        "sched_arr_hhmm": as_int(fields["CRSArrTime"]), "arr_hhmm": as_int(fields["ArrTime"]),
        "arr_delay": as_decimal(fields["ArrDelay"]),
    }


def java_hash(text: str) -> int:
    h = 0
    units = text.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def java_split(text: str):
    if text == "":
        return [""]
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def csv_split(line: str):
    body = line[:-1] if line.endswith("\r") else line
    parts = body.split(",")
    if body.strip() == "":
        reason = "blank"
    elif parts[0] == "DayOfWeek":
        reason = "header"
    elif len(parts) < 12:
        reason = "short"
    elif len(parts) > 12:
        reason = "long"
    else:
        reason = None
    fields = {f: (parts[i] if i < len(parts) else None) for i, f in enumerate(CSV_FIELDS)}
    return len(parts), reason, fields
