"""Read raw CSV files, which have a header line followed by one eight-field record per non-empty line.

Files are read as splittable text and then parsed. This preserves each record's raw text for the quarantine
and its position in the file, both of which Spark's CSV reader discards.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.text import (
    decode_single_byte,
    parse_exact_number,
    null_if_missing,
)
from tillstar.operators.columns import with_column_computed_once
from tillstar.operators.grouping import summarise
from tillstar.operators.joins import (
    lookup_join,
    repartition_across_cores,
    repartition_small_input,
)
from tillstar.schemas import LINE_FIELDS
from tillstar.session import clone_session
from tillstar.sources.folders import Folder, literally
from tillstar.sources.scratch import checkpoint, stage

NUMERIC_FIELDS = {
    name: sql_type for name, sql_type in LINE_FIELDS.items() if sql_type != "string"
}

# Opening a file takes about as long as parsing this many bytes. Spark's default of 4 MB produces many nearly
# empty tasks for a folder of small files.
OPEN_COST_BYTES = 32 * 1024

# Files stored in a table are split into chunks of about this many bytes, so large files are parsed in parallel.
PIECE_BYTES = 256 * 1024

# A quoted field is fully enclosed in quotes, with inner quotes doubled. Any other field is read verbatim.
QUOTED_FIELD = '"(?:[^"]++|"")*+"'
FIELD_AND_COMMA = f"({QUOTED_FIELD}|[^,]*+),"

# Spark readers skip files and folders whose names match this pattern.
HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)(?:\.|_[^/=]*(?:/|$))|\._COPYING_$")
CSV_NAME_PATTERN = re.compile(r"\.csv(?:\.gz|\.bz2|\.zst)?$", re.IGNORECASE)


class RawFolder:
    """A folder tree of raw files. Set `escaped` if file names are percent-encoded, as written by `unpack`."""

    def __init__(self, spark: SparkSession, path: str, escaped: bool = False):
        # Cap file listing parallelism. Otherwise a stream launches one task per file just to look up its size.
        overrides = {
            "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
        }
        self.spark = clone_session(spark, overrides)
        self.folder = Folder(spark, str(path))
        self.escaped = escaped

    @classmethod
    def unpack(cls, files: DataFrame, path: str) -> "RawFolder":
        """Write each (`file_path`, `content`) row as a file under `path`, directly from the executors.

        Writes are atomic and existing files are skipped, so tasks are safe to retry. Names are escaped to
        prevent path traversal and to keep files from being treated as hidden.
        """
        raw_folder = cls(files.sparkSession, path, escaped=True)
        raw_folder.folder.make()
        root_uri = raw_folder.folder.uri.replace("s3a://", "s3://", 1)

        # Nested so that it is serialized with the task and executors do not need this package installed.
        def write_files(rows):
            import uuid
            from urllib.parse import quote

            from pyarrow import fs

            filesystem, root = fs.FileSystem.from_uri(root_uri)
            for file_path, content in rows:
                escaped_path = re.sub(
                    r"(?:^|(?<=/))[._/]|/$",
                    lambda match: f"%{ord(match[0]):X}",
                    quote(file_path),
                )
                target = f"{root}/{escaped_path}"
                if filesystem.get_file_info(target).type == fs.FileType.NotFound:
                    parent = target.rpartition("/")[0]
                    temp_path = f"{parent}/.{uuid.uuid4().hex}"
                    filesystem.create_dir(parent)
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(content)
                    filesystem.move(temp_path, target)

        repartition_small_input(
            files.select("file_path", "content"), "file_path"
        ).foreachPartition(write_files)
        return raw_folder

    def names(self) -> list[str]:
        """List the relative paths of the raw files recursively.

        Hidden files are skipped because they are markers or incomplete uploads. A hidden file with a CSV extension
        raises an error, since skipping it would silently drop its records.
        """
        names = self.folder.files()
        if hidden_csvs := [
            name
            for name in names
            if HIDDEN_PATH_PATTERN.search(name) and CSV_NAME_PATTERN.search(name)
        ]:
            raise OSError(
                f"Spark skips names that start with _ or a dot; rename {hidden_csvs} in {self.folder.path}"
            )
        return [name for name in names if not HIDDEN_PATH_PATTERN.search(name)]

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read and parse the files in `names` (see `records`). By default, read all files and require at least one."""
        # An unpacked tree has no hidden files or empty folders, so listing the top level is sufficient.
        if names is None and not (
            self.folder.names() if self.escaped else self.names()
        ):
            raise FileNotFoundError(f"no raw files under {self.folder.path}")
        paths = (
            [self.folder.path]
            if names is None
            else [f"{self.folder.path}/{name}" for name in names]
        )
        return self.records(
            _read_text_lines(self.spark.read, list(map(literally, paths)))
        )

    def stream(self, options: dict[str, str]) -> DataFrame:
        """Stream the text lines of incoming files, reading each file once. Pass each micro-batch to `records`."""
        self.folder.make()
        return _read_text_lines(
            self.spark.readStream.options(**options), literally(self.folder.path)
        )

    def records(self, text_lines: DataFrame) -> DataFrame:
        """Parse lines into records with `file_path` and a 1-based `record_no` per file. Parsing runs only once.

        Each task numbers the lines of its splits as it reads them. `record_no` is then derived from the record
        counts of the file's preceding splits, which avoids shuffling the records or reading each file in one task.
        `line_slot` increments on every line and `text_slot` only on non-empty lines. The header is record 0.
        """
        indexed_lines = text_lines.selectExpr(
            "file_uri",
            "split_start",
            f"{_decode_line_expr('binary(value)')} AS text",
            "monotonically_increasing_id() AS line_slot",
            r"if(value IN ('', '\r'), NULL, monotonically_increasing_id()) AS text_slot",
        )
        parsed, _ = stage(parse_records(indexed_lines))
        split_stats = summarise(
            parsed,
            "file_uri",
            "split_start",
            first_text="min(text_slot)",
            texts="count(text_slot)",
            headers="int(split_start = 0 AND min_by(text_slot, line_slot) IS NOT NULL)",
        )
        running_count_expr = (
            "sum(texts - headers) OVER (PARTITION BY file_uri ORDER BY split_start)"
        )
        offsets = split_stats.selectExpr(
            "file_uri",
            "split_start",
            f"{self._relative_path('file_uri')} AS file_path",
            f"{running_count_expr} - texts + 1 - first_text AS shift",
        )
        joined = lookup_join(
            parsed,
            checkpoint(offsets),
            ["file_uri", "split_start"],
            "inner",
            row_id="line_slot",
        )
        numbered = joined.selectExpr(
            "file_path",
            "text_slot + shift AS record_no",
            *LINE_FIELDS,
            "text",
            "reason",
        )
        return numbered.filter("record_no > 0")

    def _relative_path(self, uri_column: str) -> str:
        root = unquote(urlsplit(self.folder.uri).path).rstrip("/")
        encoded_path = (
            f"replace(regexp_replace({uri_column}, '^[^/]*(//[^/]*)?', ''), '+', '%2B')"
        )
        path = f"substr(url_decode({encoded_path}), {len(root) + 2})"
        return f"url_decode({path})" if self.escaped else path


def parse_files_table(files: DataFrame) -> DataFrame:
    """Parse files stored in a table into records with `file_path` and `size_bytes`.

    Every file produces at least one row. Only rows where `is_record` is true are data records.
    """
    chunks_expr = rf"regexp_extract_all(decode(content, 'ISO-8859-1'), r'(?s).{{1,{PIECE_BYTES}}}+[^\n]*', 0)"
    chunks = files.selectExpr(
        "file_path",
        "bigint(length(content)) AS size_bytes",
        f"posexplode_outer({chunks_expr}) AS (piece_no, piece)",
    )
    lines = repartition_across_cores(chunks, "file_path, piece_no").selectExpr(
        "file_path",
        "size_bytes",
        "piece_no",
        r"posexplode_outer(split(piece, '\n')) AS (line_no, line)",
    )
    raw_lines = lines.selectExpr(
        "*", "encode(if(piece_no + line_no > 0, line, NULL), 'ISO-8859-1') AS raw"
    )
    decoded_lines = raw_lines.selectExpr(
        "file_path", "size_bytes", f"{_decode_line_expr('raw')} AS text"
    )
    return parse_records(decoded_lines.selectExpr("*", "text <> '' AS is_record"))


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse `text` into eight typed fields. Malformed records retain their raw text and get a `reason`."""
    input_cols = lines.columns
    quoted_split = f"regexp_extract_all(text || ',', r'{FIELD_AND_COMMA}')"
    plain_split = "split(text, ',')"
    tokenized = with_column_computed_once(
        lines, "csv", f"""if(contains(text, '"'), {quoted_split}, {plain_split})"""
    )
    unquoted = tokenized.selectExpr(
        *input_cols,
        f"text <> '' AND size(csv) <> {len(LINE_FIELDS)} AS malformed",
        *[
            f"{_unquote_expr(f'get(csv, {index})')} AS {name}"
            for index, name in enumerate(LINE_FIELDS)
        ],
    )
    fields = unquoted.selectExpr(
        *input_cols,
        "malformed",
        *[f"{null_if_missing(name)} AS {name}" for name in LINE_FIELDS],
    )
    casts = ", ".join(
        f"{parse_exact_number(name, sql_type)} AS {name}"
        for name, sql_type in NUMERIC_FIELDS.items()
    )
    cast_checks = " ".join(
        f"WHEN {name} IS NOT NULL AND typed.{name} IS NULL THEN 'bad_{name}'"
        for name in NUMERIC_FIELDS
    )
    reason_expr = f"CASE WHEN malformed THEN 'wrong_field_count' {cast_checks} END"
    return with_column_computed_once(fields, "typed", f"struct({casts})").selectExpr(
        *[column for column in input_cols if column != "text"],
        *[f"typed.{name}" if name in NUMERIC_FIELDS else name for name in LINE_FIELDS],
        f"nvl2({reason_expr}, text, NULL) AS text",
        f"{reason_expr} AS reason",
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NULL").drop("text", "reason")


def broken_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NOT NULL")


def _read_text_lines(reader, paths: str | list[str]) -> DataFrame:
    lines = reader.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr(
        "_metadata.file_path AS file_uri",
        "_metadata.file_block_start AS split_start",
        "value",
    )


def _unquote_expr(field: str) -> str:
    is_quoted = rf"""startswith({field}, '"') AND {field} RLIKE r'\A{QUOTED_FIELD}\z'"""
    return f"""if({is_quoted}, replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _decode_line_expr(raw: str) -> str:
    """Build a SQL expression that decodes a line's bytes and strips the carriage return of a CRLF ending."""
    return decode_single_byte(
        f"if(endswith({raw}, X'0D'), substr({raw}, 1, length({raw}) - 1), {raw})"
    )
