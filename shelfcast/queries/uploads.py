"""Queries on uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import ISO_DATE, Config, InputFormat
from shelfcast.operators.uploads import parse_header_names, infer_types
from shelfcast.plans.features import features_from_csv
from shelfcast.plans.ingest import ingest_uploads, quarantine
from shelfcast.plans.workflow import Workflow
from shelfcast.queries.shared_sql import STRICT_ROWS_CTE, standard_features_sql
from shelfcast.schema import FACT_COLUMNS, RAW_SCHEMA
from shelfcast.sources.csv_files import land_files
from shelfcast.sources.scratch import unique_folder_path
from shelfcast.sources.tables import read_table
from shelfcast.streaming.csv_folder import CsvFolderLoader

BY_NAME = Config(
    "named_", input=InputFormat(by_name=True, date_formats=(ISO_DATE, "d/M/yyyy"))
)

_FIELD = """("(?:[^"]|"")*"|[^",]*)"""
_SPELLINGS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "string": "(?s).+",
}


def _try_cast_sql(expr: str, type_name: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_SPELLINGS[type_name]}') THEN try_cast({expr} AS {type_name}) END"


_VALUES = {
    f.name: _try_cast_sql(f"fields[{pos}]", f.dataType.simpleString())
    for pos, f in enumerate(RAW_SCHEMA, 1)
}
_UNFIT_CASES = [
    f"WHEN fields[{pos}] <> '' AND {name} IS NULL THEN '{name}'"
    for pos, name in enumerate(_VALUES, 1)
]
_TYPE_CASES = [
    f"WHEN bool_and({_try_cast_sql('cell', t)} IS NOT NULL) FILTER (cell <> '') THEN '{t}'"
    for t in _SPELLINGS
]

_RECORDS = f"""records AS (
    SELECT file_name, line_no, line_text,
        CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN line_text[2:] ELSE line_text END AS text,
        CASE WHEN regexp_full_match(text || ',', '({_FIELD},)+') THEN list_transform(
            regexp_extract_all(text || ',', '{_FIELD},', 1),
            lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END)
        END AS fields
    FROM upload_lines),
headers AS (
    SELECT file_name, fields AS raw_names,
        list_transform(fields, lambda name: trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_')) AS names
    FROM records WHERE line_no = 1 AND fields IS NOT NULL)"""

_CHECKED = f"""{_RECORDS},
typed AS (
    SELECT *, {", ".join(f"{value} AS {name}" for name, value in _VALUES.items())}
    FROM records LEFT JOIN headers USING (file_name) WHERE line_no > 1),
checked AS (
    SELECT *,
        CASE {" ".join(_UNFIT_CASES)} END AS unfit,
        CASE WHEN names IS DISTINCT FROM {RAW_SCHEMA.names} THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM {len(RAW_SCHEMA)} THEN 'bad_shape'
            WHEN unfit IS NOT NULL THEN 'bad_value' END AS reason
    FROM typed),
loaded AS (SELECT file_name, line_no, {", ".join(_VALUES)} FROM checked WHERE reason IS NULL),
daily_facts AS (SELECT * EXCLUDE (file_name, line_no) FROM loaded)"""


def ingest_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads as CSV files, load them with the declared schema and return the catalog table."""
    folder = unique_folder_path(spark, "ingest")
    result = ingest_uploads(
        read_table(spark, data_dir, "upload_lines"), f"{folder}/raw", f"{folder}/table"
    )
    return spark.table(result.table_name)


INGEST_RAW_CSV_SQL = f"WITH {_CHECKED} SELECT * FROM loaded"


def ingest_csv_by_name(
    spark: SparkSession, data_dir: str, config: Config = BY_NAME
) -> DataFrame:
    """Land the uploads and load them into a catalog table, matching columns by name and accepting day-first dates."""
    lines = read_table(spark, data_dir, "upload_lines")
    folder = unique_folder_path(spark, "ingest")
    raw_dir, table_dir, rejected_dir = (
        f"{folder}/{name}" for name in ("raw", "table", "rejected")
    )
    result = ingest_uploads(
        lines,
        raw_dir,
        table_dir,
        config.table_prefix,
        rejected_dir,
        config.input,
        must_load=True,
    )
    return spark.table(result.table_name)


_CELLS = {name: f"fields[list_position(names, '{name}')]" for name in RAW_SCHEMA.names}
_NAMED_VALUES = {
    field.name: _try_cast_sql(_CELLS[field.name], field.dataType.simpleString())
    for field in RAW_SCHEMA
} | {
    "date": f"""CASE WHEN regexp_full_match({_CELLS["date"]}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN try_strptime({_CELLS["date"]}, '%d/%m/%Y')::DATE ELSE {_try_cast_sql(_CELLS["date"], "date")} END"""
}

INGEST_CSV_BY_NAME_SQL = f"""
WITH {_RECORDS}
SELECT file_name, line_no, {", ".join(f"{value} AS {name}" for name, value in _NAMED_VALUES.items())}
FROM records JOIN headers USING (file_name)
WHERE line_no > 1 AND len(fields) = len(names) AND list_unique(names) = len(names)
    AND list_has_all(names, {list(FACT_COLUMNS)})
    AND {" AND ".join(f"({name} IS NOT NULL OR coalesce({cell}, '') = '')" for name, cell in _CELLS.items())}"""


def csv_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads as CSV files, then build and save the feature table from them."""
    folder = unique_folder_path(spark, "csv-features")
    land_files(read_table(spark, data_dir, "upload_lines"), f"{folder}/raw")
    return features_from_csv(spark, f"{folder}/raw", f"{folder}/features")


CSV_TO_FEATURE_TABLE_SQL = f"WITH {_CHECKED} {standard_features_sql('daily_facts')}"


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type for each column of each uploaded file."""
    return infer_types(read_table(spark, data_dir, "upload_lines"))


INFER_CSV_SCHEMA_SQL = f"""
WITH {_RECORDS},
positions AS (SELECT file_name, len(names) AS width, generate_subscripts(names, 1)::INT AS position FROM headers),
cells AS (
    SELECT p.file_name, position, fields[position] AS cell
    FROM positions p LEFT JOIN records r ON r.file_name = p.file_name AND line_no > 1 AND len(fields) = width)
SELECT file_name, position,
    CASE {" ".join(_TYPE_CASES)} ELSE 'string' END AS inferred_type,
    count(*) FILTER (cell <> '') AS value_count, count(*) FILTER (cell = '') AS empty_count
FROM cells GROUP BY file_name, position"""


def standardise_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and standardised name of each header field, flagging name collisions."""
    return parse_header_names(read_table(spark, data_dir, "upload_lines"))


STANDARDISE_HEADERS_SQL = f"""
WITH {_RECORDS}
SELECT *, count(*) OVER (PARTITION BY file_name, clean_name) > 1 AS collides
FROM (
    SELECT file_name, generate_subscripts(names, 1)::INT AS position,
        unnest(raw_names) AS raw_name, unnest(names) AS clean_name
    FROM headers)"""


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the uploaded lines that cannot be loaded, recording the rejection reason."""
    return quarantine(
        read_table(spark, data_dir, "upload_lines"),
        unique_folder_path(spark, "quarantine"),
    )


REJECTED_CSV_LINES_SQL = f"""
WITH {_CHECKED}
SELECT file_name, line_no, reason, CASE WHEN reason = 'bad_value' THEN unfit END AS bad_column, line_text
FROM checked WHERE reason IS NOT NULL"""


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads, load the raw folder as a stream and return per-file load statistics."""
    folder = unique_folder_path(spark, "csv-stream")
    land_files(read_table(spark, data_dir, "upload_lines"), f"{folder}/raw")
    loader = CsvFolderLoader(spark, f"{folder}/raw", f"{folder}/loaded")
    loader.start().awaitTermination()
    return loader.files()


STREAM_CSV_FOLDER_SQL = f"""
WITH {_CHECKED}
SELECT file_name, count(l.line_no) AS loaded_rows, count(*) FILTER (u.line_no > 1) - count(l.line_no) AS rejected_rows,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units
FROM upload_lines u LEFT JOIN loaded l USING (file_name, line_no) GROUP BY file_name"""


def run_all_stages(
    spark: SparkSession, data_dir: str, config: Config = Config(), folder: str = ""
) -> DataFrame:
    """Run every stage from ingestion to the dashboard extracts and return the row count of each output.

    Pass the ``folder`` of an interrupted run to resume it.
    """
    workflow = Workflow(spark, folder or unique_folder_path(spark, "workflow"), config)
    return workflow.run(read_table(spark, data_dir, "upload_lines"))


RUN_ALL_STAGES_SQL = f"""
WITH {_CHECKED}, {STRICT_ROWS_CTE},
features AS ({standard_features_sql("daily_facts")}),
forecast AS (
    SELECT store_id, product_id, DATE '2024-01-01' + unnest(range(366))::INT AS date
    FROM (SELECT DISTINCT store_id, product_id FROM strict_rows WHERE date < DATE '2024-01-01'))
SELECT 'raw' AS output_name, count(*) AS row_count FROM loaded
UNION ALL SELECT 'features', count(*) FROM features
UNION ALL SELECT 'train_rows', count(*) FROM features WHERE date <= DATE '2023-09-30'
UNION ALL SELECT 'test_predictions', count(*) FROM features WHERE date BETWEEN DATE '2023-10-01' AND DATE '2024-01-01'
UNION ALL SELECT 'forecast', count(*) FROM forecast
UNION ALL SELECT 'daily_store_actuals', count(DISTINCT (date, store_id)) FROM loaded
    WHERE date IS NOT NULL AND store_id IS NOT NULL
UNION ALL SELECT 'daily_product_predictions', count(DISTINCT (date, product_id)) FROM forecast
UNION ALL SELECT 'predictions_vs_actuals', count(*) FROM forecast LEFT JOIN loaded USING (date, store_id, product_id)"""
