"""CSV export parsing against a line-by-line Python reading of the same rules."""

import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest

from tsscope.plans import ingest_jobs
from tsscope.plans.ingest_jobs import daily_means_of_lines
from tsscope.sources.csv_exports import RAW_LINES_SCHEMA

TS_RE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?$")
NUM_RE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _clean(f):
    m = re.match(r'^"(.*)"$', f, re.S)
    if m:
        f = m.group(1)
    return f.strip()


def _ts(text):
    m = TS_RE.match(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, fr = m.groups()
    try:
        if hh is None:
            return dt.datetime(int(y), int(mo), int(d))
        micro = int((fr[1:] + "000000")[:6]) if fr else 0
        return dt.datetime(int(y), int(mo), int(d), int(hh), int(mi), int(ss), micro)
    except ValueError:
        return None


def _num(text):
    if text in ("NA", ""):
        return "missing", None
    if text == "NaN":
        return "ok", float("nan")
    if text == "Inf":
        return "ok", float("inf")
    if text == "-Inf":
        return "ok", float("-inf")
    if NUM_RE.match(text):
        v = float(text)
        if math.isfinite(v):
            return "ok", v
    return "bad", None


def line_by_line_parse(rows):
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    good, bad = {}, {}
    for name, lines in files.items():
        head = [r for r in lines if r["line_no"] == 1]
        header = None
        if head:
            header = re.sub(r"\r$", "", head[0]["line"])
            header = header[1:] if header.startswith("\ufeff") else header
            header = header.strip()
        names = header.split(",") if header is not None else None
        for r in lines:
            if r["line_no"] <= 1:
                continue
            line = re.sub(r"\r$", "", r["line"])
            if line.strip() == "" or (header is not None and line == header):
                continue
            fields = [_clean(f) for f in line.split(",")]
            key = (name, r["line_no"])
            if names is None or names[0].strip() != "TS":
                bad[key] = "bad_header"
            elif len(fields) != len(names):
                bad[key] = "field_count"
            elif not (fields[0] in ("NA", "") or _ts(fields[0]) is not None):
                bad[key] = "bad_ts"
            elif any(_num(f)[0] == "bad" for f in fields[1:]):
                bad[key] = "bad_number"
            else:
                vals = {}
                for k in range(1, 10):
                    col = f"TABLE1.SCORE_VAR{k}"
                    vals[f"score_var{k}"] = _num(fields[names.index(col)])[1] if col in names else None
                good[key] = (_ts(fields[0]) if fields[0] not in ("NA", "") else None, vals)
    return good, bad


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_matches_line_by_line_reading(spark, request, which):
    base = request.getfixturevalue(which)
    rows = pq.read_table(f"{base}/raw_lines.parquet").to_pylist()
    good, bad = line_by_line_parse(rows)
    got_bad = {(r["file_name"], r["line_no"]): r["reason"] for r in ingest_jobs.rejected_lines(spark, base).collect()}
    assert got_bad == bad
    got = ingest_jobs.load_exports(spark, base).collect()
    assert len(got) == len(good)
    for r in got:
        ts, vals = good[(r["file_name"], r["line_no"])]
        assert r["ts"] == ts
        for c, v in vals.items():
            assert _same(r[c], v), (r, c, v)


def test_reload_adds_nothing(spark, sf0001):
    first = ingest_jobs.load_exports(spark, sf0001).count()
    again = ingest_jobs.load_exports(spark, sf0001).count()
    assert first == again


def test_text_days(spark, odd):
    rows = pq.read_table(f"{odd}/raw_lines.parquet").to_pylist()
    got = {(r["file_name"], r["line_no"]): (r["ts_text"], r["day"]) for r in ingest_jobs.raw_line_days(spark, odd).collect()}
    assert len(got) == sum(1 for r in rows if r["line_no"] > 1)
    for r in rows:
        if r["line_no"] <= 1:
            continue
        line = re.sub(r"\r$", "", r["line"])
        text = _clean(line.split(",", 1)[0])
        m = re.match(r"^(\d{4})-(\d{1,2})-(\d{1,2})", text)
        day = None
        if m:
            try:
                day = dt.date(*map(int, m.groups()))
            except ValueError:
                day = None
        assert got[(r["file_name"], r["line_no"])] == (text, day)


def test_daily_means_of_lines_with_text_times(spark):
    # made up for the test, the broken fields too
    lines = {
        "a": ["TS,TABLE1.SCORE_VAR2,TABLE1.SCORE_VAR1", "2024-1-5,bad,1", '"2024-01-05 99:00:00",2, 3 ', "2024-01-05,2,NaN", "2024-01-05,2",
              "2024-02-30,2,9", "junk,2,9", "2024-01-06,2,Inf", "2024-01-06,2,-Inf", ""],
        "b": ["TS,TABLE1.SCORE_VAR2", "2024-01-05,1"],
        "c": ["WHEN,TABLE1.SCORE_VAR1", "2024-01-05,1"],
    }
    rows = [(f, i + 1, line, None) for f, all_lines in lines.items() for i, line in enumerate(all_lines)]
    found = daily_means_of_lines(spark.createDataFrame(rows, RAW_LINES_SCHEMA)).collect()
    assert [(r.file_name, str(r.ts_index), r.n, r.value) for r in found] == [("a", "2024-01-05", 2, 2.0)]
