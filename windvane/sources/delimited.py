"""Scan of semicolon-separated observation export files held as text lines.

The export arrives as ``(file_name, line_no, line)`` rows, line 1 of each file being its header.
Column order differs between files, so every file is bound by the names in its own header, never by
position. The scan is three small steps, all JVM-side:

1. Split each line into cells at ``;`` outside double quotes (a quoted cell may hold ``;`` and loses
   its quotes; cells are never trimmed). A byte-order mark before the header and one trailing
   carriage return per line are dropped first.
2. Reduce each header to the positions of the needed columns: one small row per file.
3. Join data lines to their file's positions on ``file_name`` and pick cells by position.

Files whose header lacks a required column are rejected whole, with the reason; data lines whose
cell count differs from the header's are set aside with file and line number; blank lines are
skipped. The join is an equi-join on ``file_name``; a file holds a few thousand lines, so no key is
hot, and adaptive execution broadcasts the per-file side when its measured size is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.functions.messages import NUMBER_TEXT

# Header names of the columns the scan binds.
STATION = "station"
OBS_TIME = "date (UTC)"
DEPARTMENT = "department (name)"
TEMPERATURE = "Température"
REQUIRED = (DEPARTMENT, TEMPERATURE)

# A ';' followed by an even number of double quotes up to the end of the line is outside quotes.
_CELL_SEPARATOR = ';(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


@dataclass(frozen=True)
class ExportScan:
    """Result of :func:`scan_export`."""

    accepted: DataFrame
    """``file_name, line_no, station_id, obs_time, dep, temp_text, temp``."""
    rejected_files: DataFrame
    """``file_name, reason``: files whose header lacks a required column."""
    bad_lines: DataFrame
    """``file_name, line_no, line, n_cells, n_header_cells``: lines with the wrong cell count."""

    def store_rejects(self, folder: str) -> None:
        """Write rejected files and bad lines to ``folder/files`` and ``folder/lines``. A batch that is
        repeated writes the same folder again."""
        self.rejected_files.write.mode("overwrite").parquet(f"{folder}/files")
        self.bad_lines.write.mode("overwrite").parquet(f"{folder}/lines")


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without one trailing carriage return and, on line 1, without a byte-order mark."""
    text = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^\\x{FEFF}", "")).otherwise(text)


def split_cells(text: Column) -> Column:
    """Cells of a ``;``-separated line; quoted cells lose their quotes (``""`` inside is one quote).

    Lines without a double quote, nearly all of them, take a plain split.
    """
    quoted = F.transform(
        F.split(text, _CELL_SEPARATOR, -1),
        lambda cell: F.when(
            cell.rlike('^"(?s:.*)"$'),
            F.replace(F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(cell),
    )
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ";", -1))


def _position(header: Column, name: str) -> Column:
    return F.array_position(header, F.lit(name)).cast("int")


def _cell(cells: Column, position: Column) -> Column:
    return F.when(position > 0, F.get(cells, position - 1))


def _cleaned(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", "line", clean_line(F.col("line"), F.col("line_no")).alias("_text"))


def scan_export(lines: DataFrame, headers: DataFrame | None = None) -> ExportScan:
    """Parse export lines into typed observation rows, bound by header name.

    ``headers`` holds the first line of each file, if the caller has those apart.
    """
    cleaned = _cleaned(lines)
    headers = (cleaned if headers is None else _cleaned(headers)).where(F.col("line_no") == 1).select(
        "file_name", split_cells(F.col("_text")).alias("_header")
    )
    positions = headers.select(
        "file_name",
        F.size("_header").alias("_n_header"),
        _position(F.col("_header"), STATION).alias("_p_station"),
        _position(F.col("_header"), OBS_TIME).alias("_p_time"),
        _position(F.col("_header"), DEPARTMENT).alias("_p_dep"),
        _position(F.col("_header"), TEMPERATURE).alias("_p_temp"),
    )
    missing = F.filter(
        F.array(*[F.when(F.col(p) == 0, F.lit(name)) for p, name in (("_p_dep", DEPARTMENT), ("_p_temp", TEMPERATURE))]),
        lambda x: x.isNotNull(),
    )
    rejected_files = positions.where((F.col("_p_dep") == 0) | (F.col("_p_temp") == 0)).select(
        "file_name", F.concat(F.lit("header lacks "), F.array_join(missing, ", ")).alias("reason")
    )
    usable = positions.where((F.col("_p_dep") > 0) & (F.col("_p_temp") > 0))

    data = cleaned.where((F.col("line_no") > 1) & (F.btrim("_text", F.lit(" \t")) != "")).select(
        "file_name", "line_no", "line", split_cells(F.col("_text")).alias("_cells")
    )
    bound = data.join(usable, "file_name", "inner").withColumn("_n_cells", F.size("_cells"))
    good = bound.where(F.col("_n_cells") == F.col("_n_header"))
    bad_lines = bound.where(F.col("_n_cells") != F.col("_n_header")).select(
        "file_name",
        "line_no",
        "line",
        F.col("_n_cells").alias("n_cells"),
        F.col("_n_header").alias("n_header_cells"),
    )

    cells = F.col("_cells")
    dep = _cell(cells, F.col("_p_dep"))
    temp_text = _cell(cells, F.col("_p_temp"))
    accepted = good.select(
        "file_name",
        "line_no",
        _cell(cells, F.col("_p_station")).try_cast("bigint").alias("station_id"),
        _cell(cells, F.col("_p_time")).try_cast("timestamp").alias("obs_time"),
        F.when(dep != "", dep).alias("dep"),
        F.when(temp_text != "", temp_text).alias("temp_text"),
        F.when(temp_text.rlike(NUMBER_TEXT), temp_text.try_cast("double")).alias("temp"),
    )
    return ExportScan(accepted=accepted, rejected_files=rejected_files, bad_lines=bad_lines)


@dataclass(frozen=True)
class ExportFiles:
    """Export files on disk, as :func:`read_export_files` finds them."""

    lines: DataFrame
    """``file_name, line_no, line``: every line, numbered from 1 in its file."""
    headers: DataFrame
    """``file_name, line_no, line``: the first line of every file."""

    def scan(self) -> ExportScan:
        return scan_export(self.lines, self.headers)


def read_export_files(spark: SparkSession, paths: str | list[str]) -> ExportFiles:
    """Read ``;``-separated export files (folders, files or globs), large ones by several tasks each.

    Spark cuts every file into byte ranges. A first pass counts the lines of each range and keeps the
    header of each file; it leaves one row per range. Running totals of those counts number the lines of
    the second pass. Both passes need the same ranges. These depend on the number of cores, so a job
    whose cluster changed size in between stops with an error instead of numbering lines wrongly;
    ``spark.sql.files.minPartitionNum`` fixes the ranges.

    Files are named by their last path part, or by the whole path where several share that part. A
    byte-order mark at the start of a file is no part of its first line.
    """
    rows = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_range"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"),
    )
    ranges = (
        rows.groupBy("_path", "_name", "_range")
        .agg(F.min("_id").alias("_first"), F.count("*").alias("_n"), F.min_by(F.when(F.col("_range") == 0, F.col("line")), "_id").alias("_header"))
        .checkpoint()
    )
    earlier = Window.partitionBy("_path").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    same_name = Window.partitionBy("_name")
    numbered = ranges.select(
        "_path",
        "_range",
        "_first",
        "_n",
        "_header",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.when(F.min("_path").over(same_name) == F.max("_path").over(same_name), F.col("_name")).otherwise(F.col("_path")).alias("file_name"),
    )
    position = F.col("_id") - F.col("_first")
    checked = F.when(position.between(0, F.col("_n") - 1), F.col("_before") + position + 1).otherwise(
        F.raise_error(F.lit("the byte ranges of the export files changed while they were read; set spark.sql.files.minPartitionNum")).cast("bigint")
    )
    lines = rows.drop("_name").join(numbered.drop("_header"), ["_path", "_range"], "left").select("file_name", checked.alias("line_no"), "line")
    headers = numbered.where("_range = 0").select("file_name", F.lit(1).cast("bigint").alias("line_no"), F.col("_header").alias("line"))
    return ExportFiles(lines, headers)
