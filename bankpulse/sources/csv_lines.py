"""Parsing and validating the raw lines of landed customer CSV files.

Input rows are (file_name, line_no, line). Everything runs as native Spark
expressions - regular expressions, higher-order array functions and casts -
so parsing stays inside whole-stage code generation and scales with the
number of lines; no Python runs per row.

Rules:
* a leading byte-order mark and a trailing carriage return are stripped;
* line 1 of a file, blank lines and repeated header lines are skipped;
* fields are split on commas with RFC 4180 quoting (a quoted field may hold
  commas, ``""`` escapes a quote);
* a record is valid when it has exactly 14 fields and each non-empty field
  reads as its column's type; blanks around numeric fields are ignored,
  string fields are kept verbatim after unquoting, empty fields are NULL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpulse.schema import CSV_HEADER, EXTRACT_COLUMNS, EXTRACT_TYPES

# One field: a quoted field (its closing quote may be missing on a cut line)
# or an unquoted run without commas; each field starts at the line start or
# right after a comma.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"?|[^,]*)'

# A field is valid for a numeric column when it is empty or blank, or when,
# blanks at either end aside, it matches the column type's pattern.
INTEGER_PATTERN = r"^[ \t]*([+-]?[0-9]+)?[ \t]*$"
DOUBLE_PATTERN = r"^[ \t]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?[ \t]*$"
BLANKS = " \t"

FIELD_COUNT = len(EXTRACT_COLUMNS)


def stripped(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def is_skipped(line_no: Column, text: Column) -> Column:
    """Line 1, blank lines and lines equal to the header carry no record."""
    return (line_no == 1) | (text == "") | (text == F.lit(CSV_HEADER))


def split_fields(text: Column) -> Column:
    """The unquoted fields of a CSV line, as an array of strings."""
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(F.regexp_replace(f, r'^"|"$', ""), '""', '"'),
        ).otherwise(f),
    )


def _numeric_text(field: Column) -> Column:
    return F.btrim(field, F.lit(BLANKS))


def _is_valid_value(field: Column, dtype) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, T.DoubleType):
        return field.rlike(DOUBLE_PATTERN)
    # The pattern admits only digits; the cast then rejects out-of-range values.
    text = _numeric_text(field)
    return field.rlike(INTEGER_PATTERN) & ((text == "") | text.try_cast(dtype).isNotNull())


def _typed_value(field: Column, dtype) -> Column:
    if isinstance(dtype, T.StringType):
        return F.when(field != "", field)
    text = _numeric_text(field)
    return F.when(text != "", text.try_cast(dtype))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every non-skipped line.

    Returns file_name, line_no, line (as stored), fields (array), reason
    (NULL for a valid record, else 'field_count' or 'bad_value').
    """
    text = stripped(F.col("line"))
    candidates = lines.withColumn("_text", text).filter(~is_skipped(F.col("line_no"), F.col("_text")))
    with_fields = candidates.withColumn("fields", split_fields(F.col("_text")))
    valid_values = F.lit(True)
    for i, c in enumerate(EXTRACT_COLUMNS):
        valid_values = valid_values & _is_valid_value(F.col("fields")[i], EXTRACT_TYPES[c])
    reason = F.when(F.size("fields") != FIELD_COUNT, F.lit("field_count")).when(~valid_values, F.lit("bad_value"))
    return with_fields.select("file_name", "line_no", "line", "fields", reason.alias("reason"))


def typed_records(parsed: DataFrame) -> DataFrame:
    """Valid records as typed rows: file_name, line_no, then the 14 extract columns."""
    valid = parsed.filter(F.col("reason").isNull())
    return valid.select(
        "file_name",
        "line_no",
        *[_typed_value(F.col("fields")[i], EXTRACT_TYPES[c]).alias(c) for i, c in enumerate(EXTRACT_COLUMNS)],
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason: file_name, line_no, line, reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def record_line_counts(lines: DataFrame) -> DataFrame:
    """Per file: lines present, and record lines (not skipped), valid or not."""
    text = stripped(F.col("line"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(~is_skipped(F.col("line_no"), text), 1)).alias("record_lines"),
    )
