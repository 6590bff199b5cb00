"""Validation of uploaded CSV files, given as numbered lines: ``file_name``, ``line_no``, ``line_text``.

Line 1 of a file is its header. Header metadata is materialized first, one compact row per file, and is
broadcast if small enough. Otherwise it is joined by file and block of lines, so no task processes a whole file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import InputFormat
from shelfcast.functions.csv import (
    VALUE_PATTERNS,
    parse_value,
    split_header,
    split_record,
)
from shelfcast.functions.names import clean_name_column
from shelfcast.operators.lookup import join_lookup
from shelfcast.schema import RAW_SCHEMA
from shelfcast.sources.scratch import materialize

_TYPES = (*VALUE_PATTERNS, "string")
_LINES_PER_BLOCK = 1000


def parse_header_names(lines: DataFrame) -> DataFrame:
    """Return each header field's raw and standardised name, flagging standardised names that collide within a file."""
    headers = _parse_headers(lines).withColumn(
        "clean", F.transform("names", clean_name_column)
    )
    fields = F.transform(
        "clean",
        lambda name, index: F.struct(
            (index + 1).alias("position"),
            F.get("names", index).alias("raw_name"),
            name.alias("clean_name"),
            (F.size("clean") - F.size(F.array_remove("clean", name)) > 1).alias(
                "collides"
            ),
        ),
    )
    return headers.select("file_name", F.inline(fields))


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer, per file and column, the narrowest of int, bigint, double, date and string that fits every value.

    Records whose field count differs from the header's are ignored.
    """
    field_counts = materialize(
        _parse_headers(lines).select("file_name", F.size("names").alias("width"))
    )
    fields = (
        _join_data_lines(lines, field_counts, "inner")
        .withColumn("fields", split_record(F.col("line_text")))
        .select(
            "file_name",
            F.posexplode(F.when(F.size("fields") == F.col("width"), F.col("fields"))),
        )
        .select(
            "file_name",
            (F.col("pos") + 1).alias("position"),
            F.col("col").alias("text"),
        )
    )
    all_positions = field_counts.select(
        "file_name", F.explode(F.sequence(F.lit(1), "width")).alias("position")
    )
    text = F.col("text")
    min_rank = F.min("rank")
    max_rank = F.max("rank")
    # Mixed numeric types are promoted to the widest one. Any other mix falls back to string.
    has_common_type = (max_rank <= _TYPES.index("double")) | (min_rank == max_rank)
    return (
        fields.withColumn("rank", F.when(text != "", _rank_of_narrowest_type(text)))
        .unionByName(all_positions, allowMissingColumns=True)
        .groupBy("file_name", "position")
        .agg(
            F.when(has_common_type, F.lit(list(_TYPES))[max_rank])
            .otherwise("string")
            .alias("inferred_type"),
            F.count_if(text != "").alias("value_count"),
            F.count_if(text == "").alias("empty_count"),
        )
    )


def validate_lines(lines: DataFrame, layout: InputFormat = InputFormat()) -> DataFrame:
    """Parse each data line into typed values and set a rejection ``reason`` if it is invalid.

    The reasons are ``bad_header`` (the header does not match the layout), ``bad_shape`` (malformed
    quoting, or a field count that differs from the header's) and ``bad_value``, for which
    ``bad_column`` names the first field that cannot be parsed as its type. Empty fields become null.
    """
    raw_values = {
        name: F.get("_fields", F.get("_places", index))
        for index, name in enumerate(RAW_SCHEMA.names)
    }
    types = {field.name: field.dataType.simpleString() for field in RAW_SCHEMA}
    invalid_columns = [
        F.when(F.col(name).isNull() & (raw_values[name] != ""), name)
        for name in raw_values
        if types[name] != "string"
    ]
    reason = (
        F.when(F.col("_width").isNull(), "bad_header")
        .when(~F.array_size("_fields").eqNullSafe(F.col("_width")), "bad_shape")
        .when(F.col("_unfit").isNotNull(), "bad_value")
    )
    validation_result = F.struct(
        "reason",
        F.when(F.col("reason") == "bad_value", F.col("_unfit")).alias("bad_column"),
    )
    return (
        _join_data_lines(lines, _resolve_file_layouts(lines, layout), "left")
        .withColumn("_fields", split_record(F.col("line_text")))
        .withColumns(
            {
                name: parse_value(text, types[name], layout.date_formats)
                for name, text in raw_values.items()
            }
        )
        .withColumn("_unfit", F.coalesce(*invalid_columns, F.lit(None).cast("string")))
        .withColumn("reason", reason)
        # The generator blocks predicate pushdown, which would otherwise reparse the line for each field.
        .select(
            "file_name",
            "line_no",
            "line_text",
            *RAW_SCHEMA.names,
            F.inline(F.array(validation_result)),
        )
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, with their file name and line number."""
    return validated.filter(F.col("reason").isNull()).drop(
        "line_text", "reason", "bad_column"
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "bad_column", "line_text"
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    is_header = F.col("line_no") == 1
    # Without this guard, a filter on the names could be pushed down to the scan and parse every line as a header.
    names = F.when(is_header, split_header(F.col("line_text")))
    return (
        lines.filter(is_header)
        .select("file_name", names.alias("names"))
        .filter(F.col("names").isNotNull())
    )


def _resolve_file_layouts(lines: DataFrame, layout: InputFormat) -> DataFrame:
    """Return each accepted file's field count and the field index of each schema column (-1 if missing)."""
    if unknown_columns := set(layout.required_columns) - set(RAW_SCHEMA.names):
        raise ValueError(
            f"These required columns are not part of a daily record: {sorted(unknown_columns)}"
        )
    names = F.col("names")
    schema_names = F.lit(RAW_SCHEMA.names)
    has_required = (
        F.size(F.array_except(F.lit(list(layout.required_columns)), names)) == 0
    )
    is_accepted = (
        (has_required & (F.array_distinct(names) == names))
        if layout.by_name
        else (names == schema_names)
    )
    field_indices = F.transform(
        schema_names, lambda name: (F.array_position(names, name) - 1).cast("int")
    )
    headers = (
        _parse_headers(lines)
        .withColumn("names", F.transform("names", clean_name_column))
        .filter(is_accepted)
    )
    return materialize(
        headers.select(
            "file_name", F.size(names).alias("_width"), field_indices.alias("_places")
        )
    )


def _join_data_lines(lines: DataFrame, file_metadata: DataFrame, how: str) -> DataFrame:
    block_id = F.floor(F.col("line_no") / _LINES_PER_BLOCK)
    return join_lookup(
        lines.filter(F.col("line_no") > 1),
        file_metadata,
        ["file_name"],
        how,
        spread=block_id,
    )


def _rank_of_narrowest_type(text: Column) -> Column:
    return F.coalesce(
        *(
            F.when(parse_value(text, type_name).isNotNull(), rank)
            for rank, type_name in enumerate(_TYPES)
        )
    )
