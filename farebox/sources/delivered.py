"""Delivered CSV files kept as line tables: (file_name, line_no, line, arrived_at).

A landing zone that keeps each delivered text line with its file name, line
number and arrival time can be parsed with plain Spark expressions: each data
line is joined to its own file's header line (one row per delivery, broadcast
after a size check), split on commas, bound to the declared columns by header
name, and typed. Files may list their columns in different orders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from farebox.functions.columns import parse_double, parse_int, parse_long, parse_timestamp
from farebox.operators import bounded_broadcast

# Quarantine reasons.
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_FILE_PARTS = r"^([A-Za-z]+)_tripdata_([0-9]{4}-[0-9]{2})"


def file_service(c: str = "file_name") -> Column:
    return F.regexp_extract(F.col(c), _FILE_PARTS, 1)


def file_month(c: str = "file_name") -> Column:
    return F.regexp_extract(F.col(c), _FILE_PARTS, 2)


def service_lines(lines: DataFrame, service: str, months: Sequence[str] | None = None) -> DataFrame:
    """Lines of one service's files, optionally only the files of ``months`` ('yyyy-mm')."""
    out = lines.where(F.col("file_name").startswith(f"{service}_tripdata_"))
    if months is not None:
        out = out.where(file_month().isin(list(months)))
    return out


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of each file name at its earliest delivery.

    The first arrival per file is found on a per-delivery summary (one row per
    delivery), then joined back, so no file's lines are gathered in one task.
    """
    first = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return lines.join(bounded_broadcast(first), ["file_name", "arrived_at"], "left_semi")


def _parse(text: Column, dtype) -> Column:
    if isinstance(dtype, LongType):
        return parse_long(text)
    if isinstance(dtype, IntegerType):
        return parse_int(text)
    if isinstance(dtype, DoubleType):
        return parse_double(text)
    if isinstance(dtype, TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(dtype, StringType):
        return text
    raise TypeError(f"no text parser for {dtype}")


def header_lines(lines: DataFrame) -> DataFrame:
    """The header of every delivery: file_name, arrived_at, header."""
    return lines.where(F.col("line_no") == 1).select("file_name", "arrived_at", F.col("line").alias("header"))


def _tidy(name: Column) -> Column:
    """A column name in lower case without surrounding white space."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def parse_delivered_lines(
    lines: DataFrame,
    schema: StructType,
    headers: DataFrame | None = None,
    exact_names: bool = True,
    texts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bind and type every non-empty data line by its file's header.

    Returns file_name, line_no, line, arrived_at, ``reason`` (NULL for a good
    line, else 'field_count' or 'bad_value') and the ``schema`` columns. Fields
    bind by header name; an empty field, a field that does not parse, and a
    missing trailing field are NULL; fields beyond the header are ignored. Of a
    name that the header holds twice, the first field counts.

    Headers are the deliveries' first lines; pass them as ``headers`` (file_name,
    arrived_at, header) where ``lines`` may not hold them. Without
    ``exact_names``, case and surrounding white space of header names are ignored.
    ``texts`` adds columns that hold a field as written: new name to schema column.

    Where each column stands is worked out once per header and each field is
    parsed once, so the generated code stays small.
    """
    if headers is None:
        headers = header_lines(lines)
    names = F.split("header", ",", -1)
    known = names if exact_names else F.transform(names, _tidy)
    wanted = [f.name if exact_names else f.name.lower() for f in schema.fields]
    headers = headers.select(
        "file_name",
        "arrived_at",
        F.size(names).alias("__width"),
        F.array(*[F.array_position(known, name).cast("int") - 1 for name in wanted]).alias("__at"),
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(bounded_broadcast(headers), ["file_name", "arrived_at"], "inner")
    base = ["file_name", "line_no", "line", "arrived_at"]
    split = joined.select(*base, "__width", "__at", F.split("line", ",", -1).alias("__fields"))
    fields = split.select(
        *base,
        (F.size("__fields") != F.col("__width")).alias("__short"),
        *[
            F.nullif(F.get("__fields", F.col("__at")[i]), F.lit("")).alias(f"__t{i}")
            for i in range(len(schema.fields))
        ],
    )
    typed = fields.select(
        *base,
        "__short",
        *[F.col(f"__t{i}") for i in range(len(schema.fields))],
        *[_parse(F.col(f"__t{i}"), f.dataType).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    )
    any_bad = F.lit(False)
    for i, f in enumerate(schema.fields):
        if not isinstance(f.dataType, StringType):
            any_bad = any_bad | (F.col(f"__t{i}").isNotNull() & F.col(f.name).isNull())
    reason = F.when(F.col("__short"), F.lit(FIELD_COUNT)).when(any_bad, F.lit(BAD_VALUE))
    written = [F.col(f"__t{schema.fieldNames().index(c)}").alias(alias) for alias, c in (texts or {}).items()]
    return typed.select(*base, reason.alias("reason"), *schema.fieldNames(), *written)


def typed_rows(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Every parsed line as a typed row (bad values already NULL)."""
    return parsed.select(*schema.fieldNames())


def valid_rows(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Typed rows of the lines that passed validation."""
    return parsed.where(F.col("reason").isNull()).select(*schema.fieldNames())


def quarantined(parsed: DataFrame) -> DataFrame:
    """The lines that failed validation, exactly as delivered, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
