"""Parse delivered CSV export files held as lines (one row per physical line).

A file's first line is its header: ``TS`` then export names
``TABLE1.SCORE_VARk`` in any order (some files lack some).  Data lines are
validated and typed with built-in column functions only; the header of each
file is attached by an equi-join on the file name, so files are parsed in
parallel and lines of one large file are spread over many tasks.

Rules:

* a trailing carriage return is removed from every line; the header also
  loses a leading byte-order mark and outer spaces;
* later lines that are blank or equal to the header are skipped;
* fields are split on commas, lose one pair of enclosing double quotes and
  are trimmed;
* a line is valid when the header's first name is ``TS`` (else
  ``bad_header``), it has the header's field count (``field_count``), TS is
  ``NA``, empty or a real ``yyyy-M-d`` date optionally followed by a space or
  ``T`` and ``HH:mm:ss`` with an optional fraction (``bad_ts``), and every
  variable field is ``NA``, empty, ``NaN``, ``Inf``, ``-Inf`` or a finite
  decimal number (``bad_number``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsscope.functions.buckets import day_from_text

RAW_LINES_SCHEMA = "file_name string, line_no bigint, line string, file_received_at timestamp_ntz"
EXPORT_PREFIX = "TABLE1.SCORE_VAR"  # export column name of score_var<k>
N_VARIABLES = 9
TIME_FIELD = "TS"

BOM = "\ufeff"  # byte-order mark that may open a header
TS_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
MISSING_TOKENS = ("NA", "")
SPECIAL_NUMBERS = {"NaN": float("nan"), "Inf": float("inf"), "-Inf": float("-inf")}

READING_COLUMNS = ["ts"] + [f"score_var{k}" for k in range(1, N_VARIABLES + 1)]


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r$", "")


def clean_field(field: Column) -> Column:
    """Remove one pair of enclosing double quotes, then trim."""
    return F.trim(F.regexp_replace(field, r'^"(.*)"$', "$1"))


def ts_text(line: Column) -> Column:
    """The TS field of a line: text up to the first comma, unquoted and trimmed."""
    return clean_field(F.substring_index(strip_cr(line), ",", 1))


def text_day(raw_lines: DataFrame) -> DataFrame:
    """Every data line's TS text and the day it names (null when not a real date)."""
    t = ts_text(F.col("line"))
    return raw_lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", t.alias("ts_text"), day_from_text(t).alias("day")
    )


def parse_ts(text: Column) -> Column:
    """timestamp_ntz of a valid TS text; null for anything else (and for NA or empty)."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TS_PATTERN, i)

    matched = text.rlike(TS_PATTERN)
    has_time = part(4) != F.lit("")
    hour = F.when(has_time, part(4).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, part(5).cast("int")).otherwise(F.lit(0))
    sec_int = F.when(has_time, part(6).cast("int")).otherwise(F.lit(0))
    frac = F.when(part(7) != F.lit(""), F.concat(F.lit("0"), F.substring(part(7), 1, 7))).otherwise(F.lit("0"))
    seconds = (sec_int.cast("decimal(16,6)") + frac.cast("decimal(16,6)")).cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), hour, minute, seconds
    )
    return F.when(matched & (sec_int < 60), ts)


def parse_number(text: Column) -> Column:
    """Double of a valid number field; null for NA/empty or anything invalid."""
    special = F.when(text == F.lit("NaN"), F.lit(SPECIAL_NUMBERS["NaN"])) \
        .when(text == F.lit("Inf"), F.lit(SPECIAL_NUMBERS["Inf"])) \
        .when(text == F.lit("-Inf"), F.lit(SPECIAL_NUMBERS["-Inf"]))
    plain = text.try_cast("double")
    finite_plain = F.when(text.rlike(NUMBER_PATTERN) & (F.abs(plain) != F.lit(float("inf"))), plain)
    return F.coalesce(special, finite_plain)


def number_is_valid(text: Column) -> Column:
    return text.isin(*MISSING_TOKENS, *SPECIAL_NUMBERS) | parse_number(text).isNotNull()


def _headers(raw_lines: DataFrame) -> DataFrame:
    header = F.trim(F.regexp_replace(strip_cr(F.col("line")), "^" + BOM, ""))
    return raw_lines.where(F.col("line_no") == 1).select(
        "file_name", header.alias("_header"), F.split(header, ",").alias("_names")
    )


def classify_lines(raw_lines: DataFrame) -> DataFrame:
    """Every data line with its cleaned text, fields, header names and rejection reason.

    ``reason`` is null for valid lines.  Blank lines and repeated headers are
    dropped here, so they are neither readings nor rejects.
    """
    headers = _headers(raw_lines)
    text = strip_cr(F.col("line"))
    data = raw_lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "file_received_at", text.alias("line")
    )
    j = data.join(headers, "file_name", "left").where(
        (F.trim(F.col("line")) != F.lit("")) & (F.col("_header").isNull() | (F.col("line") != F.col("_header")))
    )
    fields = F.transform(F.split(F.col("line"), ","), clean_field)
    j = j.withColumn("_fields", fields)
    # the time is parsed once here and reused by :func:`readings`
    j = j.withColumn("_t", F.col("_fields")[0]).withColumn("_ts", parse_ts(F.col("_t")))
    var_fields = F.slice(F.col("_fields"), 2, F.size("_fields"))
    bad_number = F.exists(var_fields, lambda f: ~number_is_valid(f))
    ts_ok = F.col("_t").isin(*MISSING_TOKENS) | F.col("_ts").isNotNull()
    reason = (
        F.when(F.col("_names").isNull() | (F.trim(F.col("_names")[0]) != F.lit(TIME_FIELD)), F.lit("bad_header"))
        .when(F.size("_fields") != F.size("_names"), F.lit("field_count"))
        .when(~ts_ok, F.lit("bad_ts"))
        .when(bad_number, F.lit("bad_number"))
    )
    return j.withColumn("reason", reason)


def readings(classified: DataFrame) -> DataFrame:
    """Typed readings of the valid lines; variables the header lacks are null.

    Fields are first picked out by header position, then parsed, so each
    field text is computed once however often the parser refers to it.
    """
    valid = classified.where(F.col("reason").isNull())
    picked = [F.col("_ts")]
    for k in range(1, N_VARIABLES + 1):
        pos = F.array_position(F.col("_names"), f"{EXPORT_PREFIX}{k}")
        picked.append(F.when(pos > 0, F.element_at(F.col("_fields"), pos.cast("int"))).alias(f"_f{k}"))
    fields = valid.select("file_name", "line_no", "file_received_at", *picked)
    return fields.select(
        "file_name", "line_no", F.col("_ts").alias("ts"),
        *[parse_number(F.col(f"_f{k}")).alias(f"score_var{k}") for k in range(1, N_VARIABLES + 1)],
        "file_received_at",
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected data lines with the first reason they fail."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
