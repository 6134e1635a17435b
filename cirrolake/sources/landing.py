"""Read and write the landing folder: gzipped JSON Lines files in one subfolder per location.

Raw text is represented as *lines*, a DataFrame of ``file_path`` (relative to the landing root) and
``line_text``, whether it is read from the folder itself or from an archive table.
"""

import gzip
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow
import pyarrow.compute
import pyarrow.fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    isnotnull,
    lit,
    md5,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    try_url_decode,
    unix_date,
    when,
)

from cirrolake.functions.json_values import parse_json_map, parse_json_struct
from cirrolake.functions.values import evaluate_once
from cirrolake.operators.spread import spread
from cirrolake.schemas import LOAD_ID, RAW_SCHEMA, ROW_ID, SOURCE_FILE
from cirrolake.session import overridden, estimate_task_count
from cirrolake.sources.folders import Folder

FOLDER_PREFIX = "daily_weather_"
FILE_SUFFIX = ".jsonl.gz"

# Gzip files are not splittable, so large files roll over into parts named "<n>~~<name>".
LINES_PER_FILE = 250_000

# Recursive lookup disables partition inference for folders named like "a=b".
_LISTING = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{FILE_SUFFIX}"}

_GZIP_LEVEL = 3

# In compressed bytes: the input size per task, the file open cost, and the small-file threshold.
_BYTES_PER_TASK = 16 * 1024 * 1024
_OPEN_COST_BYTES = 4 * 1024
SHORT_FILE_BYTES = 1024 * 1024


def is_data_file(path: Column) -> Column:
    """Check whether a path matches ``daily_weather_*/*.jsonl.gz``, excluding metadata, backup and temp files."""
    is_one_level_deep = path.contains("/") & (substring_index(path, "/", 2) == path)
    return (
        path.startswith(FOLDER_PREFIX) & path.endswith(FILE_SUFFIX) & is_one_level_deep
    )


def is_blank(text: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~(text.startswith("{") | text.rlike(r"\S"))


def location_folder(location: Column) -> Column:
    """Return a location's subfolder name. Names that are not path-safe are sanitized and get a hash suffix."""
    sanitized = substring(regexp_replace(location, "[^a-z0-9_]", "_"), 1, 100)
    hashed = concat_ws("-", sanitized, substring(sha2(location, 256), 1, 16))
    is_safe = location.rlike(r"\A[a-z0-9_]{0,100}+\z")
    return concat(lit(FOLDER_PREFIX), when(is_safe, location).otherwise(hashed))


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Parse data file lines into a ``fields`` map, dropping any that are not valid JSON objects."""
    data_df = spread(lines.where(is_data_file(col("file_path"))), "line_text")
    return data_df.withColumn(
        "fields", evaluate_once(parse_json_map("line_text"))
    ).where(isnotnull("fields"))


def parse_raw_rows(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line with the fixed raw schema and add its source file.

    Missing fields and non-numeric metrics become null, and extra fields are ignored. A malformed
    line becomes a row of nulls, which the landing checks then catch.
    """
    return (
        lines.where(~is_blank(col("line_text")))
        .withColumn("row", evaluate_once(parse_json_struct("line_text", RAW_SCHEMA)))
        .select("row.*", col("file_path").alias(SOURCE_FILE))
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core; Spark's default of one per folder is wasteful for tiny folders."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def balance_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Balance scan partitions by size. By default, each gets a few dozen small files, however tiny they are."""
    settings = {
        "spark.sql.files.maxPartitionBytes": str(_BYTES_PER_TASK),
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
    }
    return overridden(spark, settings)


def read_lines(
    spark: SparkSession, landing_path: str, spread_long_files: bool = False
) -> DataFrame:
    """Read the lines of all data files. Raise ``FileNotFoundError`` if the folder does not exist.

    Gzip files are not splittable, so ``spread_long_files`` rebalances the lines of large files to
    reduce downstream skew. The lines of a small file stay together and in order.
    """
    root = Folder(spark, landing_path)
    if not root.exists():
        raise FileNotFoundError(f"there is no landing folder at {root.path}")
    try:
        with limit_listing_parallelism(spark):
            text_df = spark.read.options(**_LISTING).text(_data_folder_glob(root))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "file_path string, line_text string")
    if not spread_long_files:
        return _to_landing_lines(text_df, root)
    is_small = col("_metadata.file_size") <= SHORT_FILE_BYTES
    small_df, large_df = (
        _to_landing_lines(text_df.where(condition), root)
        for condition in (is_small, ~is_small)
    )
    return small_df.union(large_df.hint("rebalance"))


def stream_lines(
    spark: SparkSession, landing_path: str, files_per_batch: int
) -> DataFrame:
    """Stream the lines of all data files, processing each file once."""
    root = Folder(spark, landing_path)
    # By default, Spark skips files more than a week older than the newest it has seen.
    reader = spark.readStream.options(
        **_LISTING, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    with limit_listing_parallelism(spark):
        return _to_landing_lines(reader.text(_data_folder_glob(root)), root)


def _data_folder_glob(root: Folder) -> str:
    """Build a glob for the location folders, so that metadata and backups are never listed."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root.path) + f"/{FOLDER_PREFIX}*"


def _to_landing_lines(text: DataFrame, root: Folder) -> DataFrame:
    """Return data file lines with their relative paths. Filtering only on file metadata prunes other files."""
    file_uri = col("_metadata.file_path")
    rel_path = substring_index(file_uri, "/", -2)
    is_under_root = file_uri.endswith(
        concat(lit(f"{urlsplit(root.uri).path}/"), rel_path)
    )
    encoded_path = regexp_replace(_url_decode_path(rel_path), r"/\d+~~", "/")
    is_plain = ~rel_path.contains("%") & ~rel_path.contains("~")
    path = when(is_plain, rel_path).otherwise(_url_decode_path(encoded_path))
    # Spark evaluates this filter for every line, so keep URI splitting to a minimum.
    data_df = text.where(
        is_under_root
        & rel_path.startswith(FOLDER_PREFIX)
        & file_uri.endswith(FILE_SUFFIX)
    )
    return data_df.select(path.alias("file_path"), col("value").alias("line_text"))


def _url_decode_path(path: Column) -> Column:
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)


def add_load_metadata(rows: DataFrame, load_id: str) -> DataFrame:
    """Add load ID and row ID columns. The rows must be unique by ``location`` and ``date``."""
    row_id = md5(concat_ws("|", lit(load_id), col("date").cast("string"), "location"))
    return rows.withColumns({LOAD_ID: lit(load_id), ROW_ID: row_id})


def serialize_load(
    rows: DataFrame, fields: Sequence[str], file_id: Column
) -> DataFrame:
    """Serialize ``fields`` of :func:`add_load_metadata` rows to lines, one file per location, load and ``file_id``."""
    file_name = concat(col(LOAD_ID), lit("."), file_id, lit(FILE_SUFFIX))
    return rows.select(
        concat_ws("/", location_folder(col("location")), file_name).alias("file_path"),
        unix_date("date").alias("line_no"),
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("line_text"),
    )


def write_lines(
    lines: DataFrame, landing_path: str, lines_per_file: int = LINES_PER_FILE
) -> int:
    """Write lines as gzipped files, each in ``line_no`` order, and return the number of files.

    Spark's built-in writers do not support custom file names, so tasks stream their files through Arrow.
    Each file is written atomically, and task retries are idempotent.
    """
    root = Folder(lines.sparkSession, landing_path)
    root.create()
    part_index = greatest(floor((col("line_no") - 1) / lines_per_file), lit(0))
    # The cost depends on the file count rather than the data size, so small partitions must not be coalesced.
    sorted_df = (
        lines.withColumn("piece", part_index)
        .repartition(estimate_task_count(lines), "file_path", "piece")
        .sortWithinPartitions(F.hash("file_path"), "file_path", "line_no")
        .select(concat_ws(":", "piece", "file_path").alias("file"), "line_text")
    )
    file_counts_df = sorted_df.mapInArrow(partial(_write_files, root.uri), "files long")
    return file_counts_df.agg(F.sum("files")).first()[0] or 0


def _write_files(
    root_uri: str, batches: Iterator[pyarrow.RecordBatch]
) -> Iterator[pyarrow.RecordBatch]:
    arrow_uri = quote(root_uri.replace("s3a://", "s3://", 1), safe="%/:@")
    file_system, root = pyarrow.fs.FileSystem.from_uri(arrow_uri)
    num_files = 0
    for file_key, chunks in itertools.groupby(
        _iter_file_chunks(batches), key=itemgetter(0)
    ):
        part_index, _, path = file_key.partition(":")
        target_path = f"{root}/{_sanitize_path(path, int(part_index))}"
        folder = posixpath.dirname(target_path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        file_system.create_dir(folder)
        with (
            file_system.open_output_stream(temp_path, compression=None) as stream,
            gzip.GzipFile(
                mode="wb", compresslevel=_GZIP_LEVEL, fileobj=stream, mtime=0
            ) as gzip_file,
        ):
            gzip_file.writelines(chunk for _, chunk in chunks)
        file_system.move(temp_path, target_path)
        num_files += 1
    yield pyarrow.record_batch({"files": [num_files]})


def _iter_file_chunks(
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield the file key and encoded text for each run of lines from the same file within a batch."""
    for batch in batches:
        runs = pyarrow.compute.run_end_encode(batch["file"])
        lines = batch["line_text"].to_numpy(zero_copy_only=False)
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for file_key, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield file_key, "\n".join([*lines[start:end], ""]).encode()


def _sanitize_path(path: str, piece: int) -> str:
    """Escape a path so that it stays under the root and Spark does not treat the file as hidden."""
    folder, _, name = quote(path).replace("~", "%7E").rpartition("/")
    safe_folder = re.sub(
        r"(?<![^/])[./]|/$", lambda match: f"%{ord(match[0]):02X}", folder
    )
    is_hidden = not name or name[0] in "._"
    return posixpath.join(
        safe_folder, f"{piece}~~{name}" if piece or is_hidden else name
    )
