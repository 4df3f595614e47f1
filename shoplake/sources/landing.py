"""Parsing landed files into typed bronze rows and rejected records.

A landed file is a row ``(file_path, arrived_at, body)``: the landing zone
read with Spark's whole-file text or binary source, or kept as a table.
Each file is one row, so parsing is a narrow, per-file transformation with
no shuffle; records are produced with ``posexplode`` and every decision is a
JVM-side expression (regular expressions, casts and the variant JSON
parser), so nothing leaves whole-stage code generation for Python.

Routing: a file belongs to an entity when its path starts with
``raw/customers/``, ``raw/products/`` or ``raw/sales/``; its batch date is
the ``YYYY-MM-DD`` after ``batch_date=`` in the path.

CSV (customers, products): a leading byte-order mark is dropped; records end
at LF or CRLF outside double quotes; empty lines are skipped; the first
record is the header.  Fields are comma-separated and may be quoted, with
``""`` for a quote inside quotes.  An unquoted empty field is null, a quoted
one is ''.  A record loads when it has exactly four fields and its typed
fields parse; any other record is a reject.

JSON (sales): a body that is one object whose values are all objects is
column-oriented (one record per row key in the union of the inner keys);
otherwise every non-empty line is a record.  A record loads when it is an
object whose id and quantity fields are absent, null or 64-bit integers and
whose sale_date is absent, null, or a date in the years 1 to 9999 given as
epoch milliseconds or as a 'YYYY-MM-DD' text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import epoch_millis_to_date, iso_text_to_date
from shoplake.sources.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALE_COLUMNS

ENTITY_PATTERN = r"^raw/(customers|products|sales)/"
BATCH_DATE_PATTERN = r"batch_date=(\d{4}-\d{2}-\d{2})"

# One CSV record: quoted segments (which may hold commas and line breaks) and
# runs of other characters up to an unquoted line feed.  An unterminated
# quote runs to the end of the file.  Possessive quantifiers keep the Java
# regex engine from backtracking or recursing per character.
_CSV_RECORD = r'(?:"[^"]*+(?:"|\z)|[^"\n]++)++'
# One field of a record: a quoted field or a run without commas and quotes.
# Fields are extracted from the record with a comma put in front, so that
# every field, the first one included, is matched as ",<field>".
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_CSV_FIELDS = rf',({_CSV_FIELD})'
_CSV_WELL_FORMED = rf'^(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z'

_INTEGER = r"^[+-]?\d+\z"
_DECIMAL = r"^[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def route(landed: DataFrame) -> DataFrame:
    """Add ``entity``, ``batch_date`` and ``routed`` to each landed file."""
    entity = F.regexp_extract(F.col("file_path"), ENTITY_PATTERN, 1)
    day = F.regexp_extract(F.col("file_path"), BATCH_DATE_PATTERN, 1)
    return landed.withColumns(
        {
            "entity": F.when(entity != "", entity),
            "batch_date": F.when(day != "", F.try_to_date(day, "yyyy-MM-dd")),
        }
    ).withColumn("routed", F.col("entity").isNotNull())


def files_of(landed: DataFrame, entity: str, spread: int | None = None) -> DataFrame:
    """Routed files of one entity with their batch date.

    Parsing is CPU work per file.  When the landing table arrives in fewer
    input partitions than ``spread`` (by default the session's shuffle
    partitions), the files are hash-distributed over that many tasks first,
    so a table stored in a few large row groups is still parsed in parallel;
    an input that is already split widely is parsed where it is read.  A
    single file always stays in one task.
    """
    routed = route(landed).where(F.col("entity") == entity)
    tasks = spread or int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if landed.isStreaming or landed.rdd.getNumPartitions() >= tasks:
        return routed
    return routed.repartition(tasks, "file_path")


# -- CSV ----------------------------------------------------------------------


def _unquote(field: Column) -> Column:
    """Field text as a value: quotes removed and '""' undone; unquoted '' is null."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return (
        F.when(field.startswith('"'), inner)
        .when(field == "", F.lit(None).cast("string"))
        .otherwise(field)
    )


def csv_records(files: DataFrame) -> DataFrame:
    """One row per record after the header.

    Columns: ``file_path``, ``batch_date``, ``record_no`` (0 is the header),
    ``raw_record`` (the record text without its line end), ``n_fields`` and
    ``f1``..``f4`` (the first four values, unquoted).  A record that is not
    well-formed CSV has ``n_fields`` null.
    """
    body = F.regexp_replace(F.col("body"), r"^\x{FEFF}", "")
    records = F.transform(
        F.regexp_extract_all(body, F.lit(_CSV_RECORD), 0),
        lambda r: F.regexp_replace(r, r"\r\z", ""),
    )
    records = F.filter(records, lambda r: r != "")
    exploded = files.select(
        "file_path", "batch_date", F.posexplode(records).alias("record_no", "raw_record")
    ).where(F.col("record_no") > 0)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), F.col("raw_record")), F.lit(_CSV_FIELDS), 1
    )
    well_formed = F.col("raw_record").rlike(_CSV_WELL_FORMED)
    with_fields = exploded.withColumn("_fields", raw_fields)
    return with_fields.select(
        "file_path",
        "batch_date",
        "record_no",
        "raw_record",
        F.when(well_formed, F.size("_fields")).alias("n_fields"),
        *[_unquote(F.try_element_at("_fields", F.lit(i))).alias(f"f{i}") for i in range(1, 5)],
    )


def _integer(text: Column) -> tuple[Column, Column]:
    """(value, ok): empty or a base-10 integer with optional sign within 64 bits."""
    value = F.when(text.rlike(_INTEGER), text.try_cast("long"))
    ok = text.isNull() | (text == "") | value.isNotNull()
    return value, ok


def _decimal(text: Column) -> tuple[Column, Column]:
    """(value, ok): empty, NaN, or a decimal number read as the nearest double."""
    value = F.when(text.rlike(_DECIMAL) | (text == "NaN"), text.try_cast("double"))
    ok = text.isNull() | (text == "") | value.isNotNull()
    return value, ok


def _csv_entity(files: DataFrame, columns: tuple[str, ...], numeric: dict) -> DataFrame:
    parsed = csv_records(files)
    converted = {}
    ok = F.col("n_fields") == 4
    for i, name in enumerate(columns, start=1):
        text = F.col(f"f{i}")
        if name in numeric:
            value, good = numeric[name](text)
            converted[name] = value
            ok = ok & good
        else:
            converted[name] = text
    return parsed.select(
        "file_path",
        "batch_date",
        "record_no",
        "raw_record",
        F.coalesce(ok, F.lit(False)).alias("loaded"),
        *[converted[name].alias(name) for name in columns],
    )


def parse_customer_files(files: DataFrame) -> DataFrame:
    """Customer records of routed files, with ``loaded`` telling good from reject."""
    return _csv_entity(files, CUSTOMER_COLUMNS, {"customer_id": _integer})


def parse_product_files(files: DataFrame) -> DataFrame:
    """Product records of routed files, with ``loaded`` telling good from reject."""
    return _csv_entity(files, PRODUCT_COLUMNS, {"product_id": _integer, "price": _decimal})


# -- JSON ---------------------------------------------------------------------

_COLUMN_OBJECT_START = r'^\s*\{\s*"(?:[^"\\]|\\.)*+"\s*:\s*\{'
# A sale record typed strictly: an id or quantity that is not a JSON integer
# within 64 bits (a quoted number, 2.0, true, an overflow) or a record that
# is not a JSON object fills the corrupt-record column instead.
_SALE_RECORD = (
    "sale_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
    "sale_date variant, _corrupt_record string"
)
_JSON = {"allowSingleQuotes": "false"}
_STRICT = {**_JSON, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
# Stands for a record with a value of the wrong type; not an object, so it is rejected.
_MISTYPED = '"mistyped"'


def _is_one_value(text: Column) -> Column:
    """Whether a text is a single JSON value with nothing after it.

    Spark's parser stops after the first value.  Text after it would have to
    go on an array in one wrapping and an object in the other, which only a
    comma can, and a comma adds an element.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>", _JSON)
    named = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), "map<string, variant>", _JSON)
    return F.coalesce((F.size(listed) == 1) & named.isNotNull(), F.lit(False))


def sale_records(files: DataFrame) -> DataFrame:
    """Sale records of routed files as JSON object text, one row per record.

    Columns: file columns, ``record_no``, ``raw_record`` (the line, or the row
    key of a column-oriented body) and ``record_json``.
    """
    body = F.col("body")
    columns_map = F.from_json(body, "map<string, map<string, variant>>", _JSON)
    column_oriented = body.rlike(_COLUMN_OBJECT_START) & columns_map.isNotNull() & _is_one_value(body)
    staged = files.withColumns(
        {"_columns": F.when(column_oriented, columns_map), "_column_oriented": column_oriented}
    )

    # Column-oriented bodies: every (column, row key, value) cell is exploded
    # and cells are regrouped by (file, row key) -- one record per key of the
    # union of the inner keys, a missing cell being an absent field.  This is
    # linear in the cells, with a shuffle keyed by file and row key.  The
    # regrouped cells are written back as one JSON object per record.
    cells = (
        staged.where("_column_oriented")
        .select("file_path", "batch_date", F.explode("_columns").alias("_column", "_inner"))
        .select("file_path", "batch_date", "_column", F.explode("_inner").alias("raw_record", "_value"))
    )
    kinds = {c: F.coalesce(F.schema_of_variant(c), F.lit("VOID")) for c in SALE_COLUMNS}
    typed = F.lit(True)
    for c in SALE_COLUMNS:
        typed &= kinds[c].isin("VOID", "BIGINT", *(["STRING"] if c == "sale_date" else []))
    by_key = (
        cells.groupBy("file_path", "batch_date", "raw_record")
        .agg(
            *[
                F.first(F.when(F.col("_column") == c, F.col("_value")), ignorenulls=True).alias(c)
                for c in SALE_COLUMNS
            ]
        )
        .select(
            "file_path",
            "batch_date",
            F.lit(None).cast("int").alias("record_no"),
            "raw_record",
            F.when(typed, F.to_json(F.struct(*SALE_COLUMNS))).otherwise(_MISTYPED).alias("record_json"),
        )
    )

    return by_key.unionByName(line_records(staged.where(~F.col("_column_oriented"))))


def line_records(files: DataFrame) -> DataFrame:
    """``sale_records`` of bodies in JSON lines: every non-empty line, without its line end, is a record."""
    lines = F.filter(
        F.transform(F.split("body", r"\n"), lambda line: F.regexp_replace(line, r"\r\z", "")),
        lambda line: line != "",
    )
    return files.select("file_path", "batch_date", F.posexplode(lines).alias("record_no", "raw_record")).withColumn(
        "record_json", F.when(_is_one_value(F.col("raw_record")), F.col("raw_record")).otherwise(_MISTYPED)
    )


def typed_sales(records: DataFrame) -> DataFrame:
    """Sale records as typed columns, with ``loaded`` telling good from reject."""
    records = records.withColumn("_r", F.from_json("record_json", _SALE_RECORD, _STRICT))
    date_cell = F.col("_r.sale_date")
    kind = F.schema_of_variant(date_cell)
    from_millis = epoch_millis_to_date(F.try_variant_get(date_cell, "$", "bigint"))
    from_text = iso_text_to_date(F.try_variant_get(date_cell, "$", "string"))
    sale_date = F.when(kind == "BIGINT", from_millis).when(kind == "STRING", from_text)
    date_ok = date_cell.isNull() | (kind == "VOID") | sale_date.isNotNull()
    ok = F.col("_r").isNotNull() & F.col("_r._corrupt_record").isNull() & date_ok
    return records.select(
        "file_path",
        "batch_date",
        "record_no",
        "raw_record",
        F.coalesce(ok, F.lit(False)).alias("loaded"),
        *[F.col(f"_r.{c}").alias(c) for c in SALE_COLUMNS[:-1]],
        sale_date.alias("sale_date"),
    )


def parse_sale_files(files: DataFrame) -> DataFrame:
    """Sale records of routed files, with ``loaded`` telling good from reject."""
    return typed_sales(sale_records(files))


PARSERS = {
    "customers": (parse_customer_files, CUSTOMER_COLUMNS),
    "products": (parse_product_files, PRODUCT_COLUMNS),
    "sales": (parse_sale_files, SALE_COLUMNS),
}


def parse_entity(landed: DataFrame, entity: str) -> DataFrame:
    """Parsed records of one entity's routed files (loaded rows and rejects)."""
    parser, _ = PARSERS[entity]
    return parser(files_of(landed, entity))


def loaded_rows(parsed: DataFrame, entity: str) -> DataFrame:
    """Bronze rows: the entity's columns plus batch_date and source_file."""
    _, columns = PARSERS[entity]
    return parsed.where("loaded").select(
        *columns, "batch_date", F.col("file_path").alias("source_file")
    )


def rejected_records(parsed: DataFrame, entity: str) -> DataFrame:
    """Quarantine rows: entity, source_file, raw_record."""
    return parsed.where(~F.col("loaded")).select(
        F.lit(entity).alias("entity"), F.col("file_path").alias("source_file"), "raw_record"
    )
