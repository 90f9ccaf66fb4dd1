"""The landing zone, where each source is stored as ``<name>.csv`` or as a directory ``<name>/`` of CSV files.

Files in a directory may be gzip-compressed, in which case they end in ``.gz``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import csv_text
from lakemart.functions.csv_text import BYTE_ORDER_MARK
from lakemart.sources.deliveries import with_header_validation
from lakemart.sources.registry import SOURCES
from lakemart.storage.files import Folder

# Files up to this size are hashed and parsed by one task each; larger ones are split.
WHOLE_FILE_BYTES = 128 * 1024 * 1024
RECORDS_PER_FILE = 500_000

# Quotes are escaped by doubling them; backslashes and leading or trailing whitespace are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MALFORMED = "_malformed"


class LandingError(ValueError):
    """Raised when a source is missing or one of its files does not start with the declared header."""


@dataclass(frozen=True)
class LandedSource:
    """A source whose files all passed header validation.

    ``split_files`` are large files with one record per line, so each can be read by multiple tasks. In
    ``ambiguous_files``, a quoted last field ends in a carriage return, which Spark's parser cannot distinguish
    from a CRLF line ending. ``lines`` is the number of non-empty lines across all files.
    """

    name: str
    path: str
    checksum: str
    split_files: Sequence[str] = ()
    ambiguous_files: Sequence[str] = ()
    lines: int = 0

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records as raw strings, with empty fields as null. Each record may end in LF or CRLF.

        A record with too few or too many fields fails the read.
        """
        columns = SOURCES[self.name].columns
        file_path = F.col("_metadata.file_path")
        records = self._parsed(
            spark,
            ~file_path.isin([*self.split_files, *self.ambiguous_files]),
            multi_line=True,
        )
        if self.split_files:
            records = records.union(
                self._parsed(spark, file_path.isin(self.split_files), multi_line=False)
            )
        if self.ambiguous_files:
            records = records.union(
                self._cut_by_pattern(spark, file_path.isin(self.ambiguous_files))
            )
        # Reference every column to prevent column pruning; Spark does not check the field count of a pruned record.
        record = F.coalesce(_MALFORMED, *columns)
        error_message = F.concat(
            F.lit(f"{self.name}: record without exactly {len(columns)} fields: "),
            record,
        )
        return records.filter(
            F.assert_true(F.col(_MALFORMED).isNull(), error_message).isNull()
        ).select(*columns)

    def _parsed(
        self, spark: SparkSession, file_filter: Column, multi_line: bool
    ) -> DataFrame:
        reader = spark.read.schema(f"{SOURCES[self.name].schema}, {_MALFORMED} string")
        records = reader.options(
            **_CSV_OPTIONS, multiLine=multi_line, columnNameOfCorruptRecord=_MALFORMED
        ).csv(self.path)
        # Handle CRLF here because the parser's auto-detection would also rewrite line breaks inside quoted fields.
        first, *middle, last = SOURCES[self.name].columns
        is_empty_line = (
            F.col(first).eqNullSafe("\r")
            & F.coalesce(*middle, last).isNull()
            & F.isnotnull(_MALFORMED)
        )
        last_without_cr = F.expr(
            rf"if(endswith({last}, '\r'), nullif(left({last}, length({last}) - 1), ''), {last})"
        )
        return records.filter(file_filter & ~is_empty_line).withColumn(
            last, last_without_cr
        )

    def _cut_by_pattern(self, spark: SparkSession, file_filter: Column) -> DataFrame:
        contents = spark.read.text(self.path, wholetext=True).filter(file_filter)
        records = contents.select(
            F.posexplode(csv_text.records("value")).alias("line", "record")
        ).filter("line > 0")
        columns = SOURCES[self.name].columns
        malformed = F.when(F.size("fields") != len(columns), F.col("record")).alias(
            _MALFORMED
        )
        parsed = records.withColumn("fields", csv_text.parse_fields("record"))
        return parsed.select(*csv_text.fields_to_columns("fields", columns), malformed)


Manifest = dict[str, LandedSource]


def land(
    df: DataFrame,
    landing_dir: str,
    source: str,
    *,
    byte_order_mark: bool = False,
    gzip: bool = False,
) -> None:
    """Write ``df`` to a new directory of CSV files, each small enough for one task to read."""
    if byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.csv(f"{landing_dir}/{source}", compression="gzip" if gzip else None)


def inspect_landing(
    spark: SparkSession,
    landing_dir: str,
    sources: Iterable[str] = SOURCES,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> Manifest:
    """Validate every file's header and compute each source's checksum, in one job over all sources.

    A file's checksum covers its size and each line together with its line number, and does not depend on
    how many tasks read it. A source's checksum combines its file checksums, ignoring file names. Raises
    ``LandingError`` listing every invalid source, so nothing is loaded.
    """
    folder = Folder(spark, landing_dir)
    paths = {name: _resolve_source_path(folder, name) for name in sources}
    line_dfs = [
        _read_numbered_lines(spark, path, whole_file_bytes).withColumn(
            "source_name", F.lit(name)
        )
        for name, path in paths.items()
    ]
    files = with_header_validation(
        _summarize_files(reduce(DataFrame.unionByName, line_dfs), whole_file_bytes)
    )
    drift_message = F.format_string(
        "%s: missing [%s], unexpected [%s], same names: %s",
        "path",
        "missing",
        "unexpected",
        "same_names",
    )
    summaries = files.groupBy("source_name").agg(
        _combined_digest(F.col("sha256")).alias("checksum"),
        F.min(F.when(~F.col("header_ok"), drift_message)).alias("drift"),
        F.collect_list(
            F.when(F.col("splits") & ~F.col("ambiguous"), F.col("path"))
        ).alias("split_files"),
        F.collect_list(F.when(F.col("ambiguous"), F.col("path"))).alias(
            "ambiguous_files"
        ),
        F.sum("lines").alias("lines"),
    )
    by_source = {row.source_name: row for row in summaries.collect()}
    errors = [
        by_source[name].drift if name in by_source else f"{path}: no header"
        for name, path in paths.items()
    ]
    if any(errors):
        raise LandingError("; ".join(filter(None, errors)))
    return {
        name: LandedSource(
            name,
            paths[name],
            row.checksum,
            row.split_files,
            row.ambiguous_files,
            row.lines,
        )
        for name, row in sorted(by_source.items())
    }


def _resolve_source_path(landing: Folder, source: str) -> str:
    matches = [name for name in (f"{source}.csv", source) if landing.exists(name)]
    if len(matches) != 1:
        raise LandingError(
            f"{landing.path} must hold either {source}.csv or a folder {source}"
        )
    return landing.path_of(matches[0])


def _read_numbered_lines(
    spark: SparkSession, path: str, whole_file_bytes: int
) -> DataFrame:
    """Return one row per ``line``, with its line ``number`` and its file's ``path`` and ``size``."""
    file_cols = ["_metadata.file_path AS path", "_metadata.file_size AS size"]
    text_expr = "make_valid_utf8(string(if(substring(content, 1, 3) = X'EFBBBF', substring(content, 4), content)))"
    is_gzip = F.col("_metadata.file_name").endswith(".gz")
    folder = Folder(spark, path)
    small_df = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(f"length <= {whole_file_bytes}")
        .filter(~is_gzip)
    )
    small_df = small_df.selectExpr(
        *file_cols, rf"posexplode_outer(split({text_expr}, '\n')) AS (number, line)"
    )
    if folder.total_bytes() <= whole_file_bytes and not any(
        name.endswith(".gz") for name in folder.names_in()
    ):
        return small_df

    # A line's number is its offset within its block plus the line count of preceding blocks, from a first pass.
    large_df = spark.read.text(path, lineSep="\n").filter(
        is_gzip | (F.col("_metadata.file_size") > whole_file_bytes)
    )
    position_cols = [
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS id",
    ]
    large_df = large_df.selectExpr(*file_cols, *position_cols, "value")
    blocks = large_df.groupBy("path", "block").agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    last_line_number = "sum(lines) OVER (PARTITION BY path ORDER BY block) - 1"
    blocks = blocks.selectExpr(
        "path", "block", f"{last_line_number} - last_id AS shift"
    )
    # Safe to broadcast: one row per file block is no more than Spark's own scan plan already holds.
    large_df = large_df.join(F.broadcast(blocks), ["path", "block"])
    return small_df.union(
        large_df.selectExpr("path", "size", "id + shift", "make_valid_utf8(value)")
    )


def _summarize_files(lines: DataFrame, whole_file_bytes: int) -> DataFrame:
    """Return each file's header line (as ``content``), checksum, line count and parsing flags."""
    hash_exprs = [
        f"bit_xor(xxhash64({seed}, bigint(number), line)) FILTER (WHERE line != '')"
        for seed in (1, 2)
    ]
    aggs = {
        "content": "array_join(collect_list(if(number = 0, line, NULL)), '')",
        "sha256": f"sha2(concat_ws(':', size, {', '.join(hash_exprs)}), 256)",
        "lines": "count_if(line != '')",
        "splits": f"""bool_and(size > {whole_file_bytes} AND regexp_count(line, '"') % 2 = 0)""",
        "ambiguous": r"""bool_or(endswith(line, '\r"') OR endswith(line, '\r"\r'))""",
    }
    return lines.groupBy("source_name", "path", "size").agg(
        *[F.expr(sql).alias(name) for name, sql in aggs.items()]
    )


def _combined_digest(sha256: Column) -> Column:
    """Aggregate SHA-256 digests into one order-independent digest by hashing the sums of their 64-bit chunks."""
    sums = [
        F.sum(F.conv(F.substring(sha256, start, 16), 16, 10).cast("decimal(28,0)"))
        for start in (1, 17, 33, 49)
    ]
    return F.sha2(F.concat_ws(":", *sums), 256)
