"""Parse the received fleet-health CSV extract, already landed one row per line.

Input rows are ``(file_name, line_no, line)``.  Everything runs as built-in
column expressions, so parsing is distributed and stays in generated code:

1. A trailing carriage return and a leading byte-order mark are removed.
   Blank lines and lines starting with ``#`` are ignored.
2. Fields are matched together with a leading comma (``','+line``), so every
   match is non-empty: a double-quoted field (``""`` inside means one quote) or
   an unquoted run without commas or quotes.  A line whose matches do not
   re-assemble to the whole line is malformed and has no usable field list.
3. Line 1 of each file must list the 45 source columns in order; otherwise
   every line of that file is rejected as ``bad_header``.
4. A data line needs exactly 45 fields (else ``field_count``) and every field
   must convert to its column type (else ``bad_value``): an unquoted empty
   field is NULL; a quoted empty field is an empty string, valid only for text;
   integers are sign and digits within range; decimals are sign, digits and an
   optional point, rounded half away from zero to the column scale and failing
   on overflow; dates are real ``yyyy-mm-dd`` dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators.common import bounded_broadcast, cut_lineage
from fleetpulse.schemas import SOURCE_COLUMNS, SOURCE_NAMES

_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip CR and BOM, drop ignored lines, and split the rest into raw fields.

    Adds ``text`` (cleaned line), ``fields`` (array of raw field texts, NULL
    when the quoting is malformed) and ``_texts`` (the fields unquoted).  Two native regex passes: one captures the
    fields, one checks that the field pattern covers the whole line."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "\r$", ""), "^\ufeff", "")
    cleaned = lines.withColumn("text", text)
    kept = cleaned.where(~((F.trim(F.col("text")) == "") | F.col("text").startswith("#")))
    prefixed = F.concat(F.lit(","), F.col("text"))
    fields = F.regexp_extract_all(prefixed, F.lit(_FIELD), 1)
    whole = F.regexp_replace(prefixed, _FIELD, "") == F.lit("")
    # unquote every field once per line, before the per-file header join, so
    # per-column checks index this array instead of re-parsing the line
    return (kept.withColumn("fields", F.when(whole, fields))
            .withColumn("_texts", F.transform(F.col("fields"), _unquoted)))


def _unquoted(raw: Column) -> Column:
    quoted = raw.startswith('"')
    inner = raw.substr(F.lit(2), F.length(raw) - F.lit(2))
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw)


def _field_value(raw: Column, text: Column, dtype: T.DataType):
    """(typed value, ok flag, unquoted text) of one field, given its raw and unquoted text."""
    empty_unquoted = raw == F.lit("")
    if isinstance(dtype, T.StringType):
        return F.when(empty_unquoted, F.lit(None).cast("string")).otherwise(text), F.lit(True), text
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.LongType)):
        pattern = _INTEGER
    elif isinstance(dtype, T.DecimalType):
        pattern = _DECIMAL
    elif isinstance(dtype, T.DateType):
        pattern = _DATE
    else:
        raise TypeError(f"unsupported column type {dtype}")
    converted = F.when(text.rlike(pattern), text.try_cast(dtype))
    ok = empty_unquoted | converted.isNotNull()
    return converted, ok, text


def _well_headed(lines: DataFrame) -> DataFrame:
    """The files whose line 1 names the 45 source columns in order; no other line is read for it."""
    expected = F.array(*[F.lit(n) for n in SOURCE_NAMES])
    return (clean_lines(lines.where(F.col("line_no") == 1)).where(F.col("_texts") == expected)
            .select("file_name").distinct().withColumn("_named", F.lit(True)))


def _with_headers(lines: DataFrame) -> DataFrame:
    headed = clean_lines(lines).join(bounded_broadcast(_well_headed(lines)), "file_name", "left")
    good_shape = F.col("fields").isNotNull() & (F.size("fields") == len(SOURCE_COLUMNS))
    return headed.withColumns({"_header_ok": F.col("_named").isNotNull(), "_good_shape": good_shape}).drop("_named")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-ignored line with its typed values and reason.

    ``reason`` is NULL for a valid data line and for a good header line.  All
    per-field work is plain column expressions in one projection (shared
    sub-expressions are evaluated once)."""
    staged = _with_headers(lines)
    parsed, oks = [], []
    for i, (name, dtype) in enumerate(SOURCE_COLUMNS):
        value, ok, _ = _field_value(F.col("fields")[i], F.col("_texts")[i], dtype)
        parsed.append(value.alias(name))
        oks.append(ok)
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    is_header = F.col("line_no") == 1
    reason = (F.when(~F.col("_header_ok"), F.lit(BAD_HEADER))
              .when(is_header, F.lit(None).cast("string"))
              .when(~F.col("_good_shape"), F.lit(FIELD_COUNT))
              .when(~all_ok, F.lit(BAD_VALUE)))
    return staged.select(
        "file_name", "line_no", "_header_ok", "_good_shape",
        F.when(F.col("_good_shape"), F.struct(*parsed)).alias("_values"),
        reason.alias("reason"))


def parse_errors(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, reason) for every line that cannot be loaded."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason")


def load_rows(lines: DataFrame, batch_id: int, loaded_at, snapshot_date) -> DataFrame:
    """Typed raw snapshot rows for every valid data line, stamped for the load."""
    return load_rows_from(classify_lines(lines), batch_id, loaded_at, snapshot_date)


def load_rows_from(c: DataFrame, batch_id: int, loaded_at, snapshot_date) -> DataFrame:
    """``load_rows`` on lines already classified by ``classify_lines``."""
    valid = c.where(F.col("reason").isNull() & (F.col("line_no") != 1))
    return valid.select(
        "_values.*",
        F.lit(int(batch_id)).cast("long").alias("load_batch_id"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.lit(snapshot_date).cast("date").alias("snapshot_date"))


def nonconforming_fields(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, column_name, raw_value) for each field that fails
    conversion on 45-field data lines of correctly headed files."""
    staged = _with_headers(lines)
    rows = staged.where(F.col("_header_ok") & (F.col("line_no") != 1) & F.col("_good_shape"))
    checks = []
    for i, (name, dtype) in enumerate(SOURCE_COLUMNS):
        if isinstance(dtype, T.StringType):
            continue
        _, ok, text = _field_value(F.col("fields")[i], F.col("_texts")[i], dtype)
        checks.append(F.when(~ok, F.struct(F.lit(name).alias("column_name"), text.alias("raw_value"))))
    bad = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (rows.select("file_name", "line_no", F.inline(bad))
            .select("file_name", "line_no", "column_name", "raw_value"))


def read_csv_lines(spark, path: str) -> DataFrame:
    """Land CSV extract files as (file_name, line_no, line) rows for the parser.

    Large files are read in blocks by several tasks.  Lines are numbered within
    their block, whose size is bounded, and counts per block (one small row each)
    give the number of lines before it.  A carriage return before the newline stays
    on the line and is removed by the parser, like a byte-order mark at the start
    of the file.
    """
    block = ["_path", "_start"]
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_order")))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy(*block).count().select(*block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*block).orderBy("_order"))
    return (lines.withColumn("_within", within).join(counts, block)
            .select("file_name", (F.col("_before") + F.col("_within")).cast("long").alias("line_no"), "line"))


def load_extract(wh, lines: DataFrame, batch_id: int, run_time, snapshot_date) -> DataFrame:
    """Load extract lines into the raw table and set rejected ones aside with their reason.

    All earlier rows and rejects of the batch are replaced, whatever their date."""
    classified = cut_lineage(classify_lines(lines))
    rejects = classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", F.lit(int(batch_id)).cast("long").alias("load_batch_id"))
    batch = {"load_batch_id": int(batch_id)}
    wh.extract_rejects().write(rejects, batch)
    wh.raw().write(load_rows_from(classified, batch_id, run_time, snapshot_date), batch)
    return wh.raw().read().where((F.col("snapshot_date") == F.lit(snapshot_date))
                                 & (F.col("load_batch_id") == F.lit(int(batch_id))))
