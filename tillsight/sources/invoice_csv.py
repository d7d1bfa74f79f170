"""Reader for invoice CSV files: Latin-1, one record per line, with a header and eight positional columns.

Spark's CSV source can neither reject a whole file based on its header nor detect a record truncated
inside its last quoted field. Files are therefore read as splittable text, and each line is parsed with
built-in string functions and cast to ``schemas.CSV_RAW``.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.functions import parsing
from tillsight.operators.relational import (
    broadcast_if_small,
    computed,
    with_pushdown_barrier,
)
from tillsight.sources.files import Folder

log = logging.getLogger(__name__)

ENCODING = "ISO-8859-1"

# Maximum number of rejected files listed in a warning or error message.
MAX_REPORTED_FILES = 20

# Field values parsed as null, whether or not they are quoted.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Record classification outcomes, in order of precedence.
OUTCOMES = ("refused", "empty", "malformed", "guest", "loadable")

COLUMNS = schemas.columns(schemas.CSV_RAW)

_NUMERIC_PATTERNS = {
    "quantity": parsing.INTEGER_PATTERN,
    "unit_price": parsing.NUMBER_PATTERN,
    "customer_id": parsing.NUMBER_PATTERN,
}

# A field may start with a quoted section, in which commas are not delimiters. Any other quote is a literal.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'

# Split a record into raw fields, or null if a quote is unclosed. Most records have no quotes and skip the regex.
_SPLIT_FIELDS_SQL = rf"""CASE
    WHEN NOT contains(record, '"') THEN split(record, ',')
    WHEN record RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' THEN regexp_extract_all(record || ',', r'({_FIELD_PATTERN}),')
END"""


def _read_lines(
    spark: SparkSession, sources: Sequence[Folder], encoding: str
) -> DataFrame:
    """Read and decode the lines of the given files, searching folders recursively."""
    text_df = spark.read.text(
        [source.pattern for source in sources], lineSep="\n", recursiveFileLookup=True
    )
    strip_cr_sql = r"if(endswith(value, '\r'), substr(binary(value), 1, octet_length(value) - 1), binary(value))"
    return text_df.select(
        F.expr("_metadata.file_path AS path"),
        F.expr("_metadata.file_block_start = 0 AS in_first_split"),
        F.decode(F.expr(strip_cr_sql), encoding).alias("record"),
    )


def chunk_folder(file_name_col: str, chunk_number_col: str) -> Column:
    """Build the folder name for a file chunk. A large file may arrive in chunks, each with a copy of the header."""
    encoded_name = (
        f"replace(replace(url_encode({file_name_col}), '*', '%2A'), '%', '~')"
    )
    return F.expr(f"concat({encoded_name}, '@', {chunk_number_col}) AS piece")


def _file_name() -> Column:
    """Extract the base file name from ``path``, or the original file name if the path is a chunk."""
    chunk_pattern = r"r'/piece=([^/]*)@-?\d+/[^/]*$'"
    return F.expr(f"""url_decode(if(path RLIKE {chunk_pattern},
            replace(regexp_extract(path, {chunk_pattern}), '~', '%'),
            replace(substring_index(path, '/', -1), '+', '%2B')))""")


def _is_header() -> Column:
    """Flag each file's header: the first line a task reads from the file's first split.

    The text source has no line numbers, and a window would shuffle all lines. This relies only on row order
    within a task, so it works regardless of how files are split. Only a hash of the path is sent to Python.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_key = None
        for batch in batches:
            keys = batch.to_numpy()
            yield pa.array(np.append(keys[0] != previous_key, keys[1:] != keys[:-1]))
            previous_key = keys[-1]

    is_split_start = differs_from_previous.asNondeterministic()(
        F.xxhash64("path", "in_first_split")
    )
    return is_split_start & F.col("in_first_split")


def _read_headers(
    spark: SparkSession, sources: Sequence[Folder], encoding: str
) -> DataFrame:
    """Read only the first line of each file, using a separate session configured for one task per file."""
    header_session = spark.newSession()
    file_system_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.")
    }
    no_split_conf = dict.fromkeys(
        ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "1t"
    )
    for key, value in (
        file_system_conf
        | no_split_conf
        | {"spark.sql.files.maxPartitionNum": 2**31 - 1}
    ).items():
        header_session.conf.set(key, value)
    # PySpark has no per-partition limit, so extract the LocalLimit node from under the plan's GlobalLimit.
    local_limit_plan = (
        _read_lines(header_session, sources, encoding)
        .limit(1)
        ._jdf.queryExecution()
        .analyzed()
        .child()
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    headers_jdf = dataset_class.ofRows(header_session._jsparkSession, local_limit_plan)
    return DataFrame(
        spark._jsparkSession.createDataFrame(headers_jdf.rdd(), headers_jdf.schema()),
        spark,
    ).filter("in_first_split")


def _unquote_field(position: int) -> Column:
    """Unquote and unescape a field's leading quoted section, keeping any text after the closing quote."""
    field = f"get(fields, {position})"
    quoted_text, suffix = (
        rf"""regexp_extract({field}, r'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)', {group})"""
        for group in (1, 2)
    )
    return F.expr(
        f"""if(startswith({field}, '"'), replace({quoted_text}, '""', '"') || {suffix}, {field})"""
    )


def _classify_record() -> Column:
    has_invalid_number = " OR ".join(
        rf"{name} NOT RLIKE r'\A *+{pattern} *+\z'"
        for name, pattern in _NUMERIC_PATTERNS.items()
    )
    return F.expr(f"""CASE
            WHEN is_header THEN 'header'
            WHEN NOT accepted THEN 'refused'
            WHEN record = '' THEN 'empty'
            WHEN NOT array_size(fields) <=> {len(COLUMNS)} OR {has_invalid_number} THEN 'malformed'
            WHEN quantity IS NOT NULL AND try_cast(quantity AS BIGINT) IS NULL THEN 'malformed'
            WHEN customer_id IS NULL THEN 'guest'
            ELSE 'loadable'
        END""")


def classify_files(
    spark: SparkSession,
    sources: Sequence[Folder],
    encoding: str = ENCODING,
    strict: bool = False,
) -> DataFrame:
    """Return every line with its ``file_name``, file-level ``accepted`` flag, ``outcome`` and parsed values.

    The outcome is ``header`` or one of ``OUTCOMES``. Files with the wrong column count are logged, or raise
    an error if ``strict`` is set. Lines are parsed in a single scan and joined only to the rejected paths.
    """
    headers_df = _read_headers(spark, sources, encoding)
    rejected_df = computed(
        headers_df.filter(
            f"NOT array_size({_SPLIT_FIELDS_SQL}) <=> {len(COLUMNS)}"
        ).select("path")
    )
    lines_df = _read_lines(spark, sources, encoding).withColumn(
        "is_header", _is_header()
    )
    if rejected_names := sorted(
        {row[0] for row in rejected_df.select(_file_name()).take(MAX_REPORTED_FILES)}
    ):
        message = (
            f"Files without {len(COLUMNS)} columns include {', '.join(rejected_names)}."
        )
        if strict:
            raise ValueError(message)
        log.warning(message)
        lines_df = lines_df.join(
            broadcast_if_small(rejected_df).withColumn("refused", F.lit(True)),
            "path",
            "left",
        )
    lines_df = lines_df.withColumn(
        "accepted", F.isnull("refused") if rejected_names else F.lit(True)
    )

    split_df = with_pushdown_barrier(lines_df, {"fields": F.expr(_SPLIT_FIELDS_SQL)})
    fields_df = with_pushdown_barrier(
        split_df,
        {name: _unquote_field(position) for position, name in enumerate(COLUMNS)},
    )
    fields_df = fields_df.withColumns(
        {
            name: F.expr(f"if({name} IN {NULL_MARKERS}, NULL, {name})")
            for name in COLUMNS
        }
    )
    typed_columns = (
        F.expr(
            f"if(outcome IN ('guest', 'loadable'), CAST({name} AS {data_type}), NULL) AS {name}"
        )
        for name, data_type in schemas.column_types(schemas.CSV_RAW).items()
    )
    classified_df = with_pushdown_barrier(fields_df, {"outcome": _classify_record()})
    return classified_df.select(
        _file_name().alias("file_name"), "accepted", "outcome", "record", *typed_columns
    )


def read_records(
    source: Folder, encoding: str = ENCODING, strict: bool = False
) -> DataFrame:
    """Run :func:`classify_files` on a file or folder. A folder may be empty only if it is marked complete."""
    if not source.children() and not source.is_complete():
        raise FileNotFoundError(f"There are no invoice files at {source.path}.")
    return classify_files(source.spark, [source], encoding, strict)


def ingest_csv(
    source: Folder, encoding: str = ENCODING, strict: bool = True
) -> DataFrame:
    """Read all files as typed raw invoice lines, including guest records.

    A file with the wrong column count raises immediately, while a malformed record raises lazily when it is
    read. Without ``strict``, both are skipped; use :func:`read_records` to inspect them.
    """
    records_df = read_records(source, encoding, strict)
    is_valid = "outcome IN ('guest', 'loadable')"
    if strict:
        is_valid = f"if(outcome = 'malformed', raise_error(concat('Malformed record in ', file_name)), {is_valid})"
    return records_df.filter(is_valid).select(*COLUMNS)
