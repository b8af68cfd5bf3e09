"""Raw file loads: header CSV exports, mixed encodings and file provenance.

Everything is read as text, exactly as written: no type inference, so zip
prefixes such as ``01037`` and numbers such as ``40.0`` survive unchanged.
Quoted fields may hold commas, doubled quotes and line breaks. Spark's
``multiLine`` parsing makes each file one task, so a file of several blocks is
cut into records first, one task per block.
"""

from __future__ import annotations

import logging
import re
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sinks.tables import TableStore, WriteResult

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
# Parser NULL marker: a character that does not occur in text exports.
NULL_MARKER = "\u0000"
# Cells with a comma between each two; only a cell that is quoted as a whole has quotes.
_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
WELL_QUOTED = re.compile(f"{_CELL}(?:,{_CELL})*+")


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def file_formats(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """How each file is written: path, is_utf8, ends_cr, header (its first line), in_blocks, one_by_line and blocks.

    Every line is read undecoded in parallel. ``is_utf8`` holds if all bytes of
    the file form valid UTF-8, ``ends_cr`` if its first line ends with CR LF,
    ``in_blocks`` if several tasks read it, and ``one_by_line`` if no line is
    blank or has a quote without its counterpart, so that each is a record.
    ``blocks`` has the start of each part that a task reads and whether the
    lines beginning there have an odd number of quotes.
    """
    lines = spark.read.option("lineSep", "\n").text(_paths(paths))
    # The lines of a file's first block are numbered in order within their task.
    place = F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id())
    lines = lines.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), place.alias("place"))
    blocks = lines.groupBy("path", "block").agg(
        F.bool_and(F.is_valid_utf8("value")).alias("is_utf8"),
        F.min_by("value", "place").alias("first"),
        F.bool_and((_quotes("value") % 2 == 0) & (F.trim("value") != "")).alias("one_by_line"),
        _odd_quotes("value").alias("odd"),
    )
    first = F.min_by("first", "block")
    return blocks.groupBy("path").agg(
        F.bool_and("is_utf8").alias("is_utf8"),
        F.coalesce(F.endswith(first, F.lit("\r")), F.lit(False)).alias("ends_cr"),
        first.alias("header"),
        (F.max("block") > 0).alias("in_blocks"),
        F.bool_and("one_by_line").alias("one_by_line"),
        F.collect_list(F.struct(F.col("block").alias("start"), "odd")).alias("blocks"),
    )


def _quotes(column: str):
    return F.octet_length(column) - F.octet_length(F.replace(F.col(column), F.lit('"'), F.lit("")))


def _odd_quotes(column: str):
    return F.sum(_quotes(column)) % 2 == 1


def _cells(line_sep: str) -> dict[str, str]:
    """Options for the cells of a record."""
    return {
        "lineSep": line_sep,
        "nullValue": NULL_MARKER,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }


def _scan(spark: SparkSession, paths: list[str], encoding: str, line_sep: str, multi_line: bool) -> DataFrame:
    reader = spark.read.options(**_cells(line_sep)).option("header", True).option("inferSchema", False)
    return reader.option("multiLine", multi_line).option("encoding", encoding).csv(paths)


def _cut_records(inside: list[bool], opens_file: list[bool], line_sep: str, whole: bool):
    """The records in the lines of each block, of which ``inside`` says whether it begins within quotes.

    With ``whole``, those that lie in one block, without the header; else the pieces of all others, and a row
    with ``well_quoted`` false if a quote stands elsewhere than around a cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, begins, within, header = -1, [], True, False, False
        for batch in batches:
            out = []
            for number, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number != block:
                    if held and not whole:
                        out.append((block, begins, False, header, True, line_sep.join(held)))
                    block, held, within, header = number, [], inside[number], opens_file[number]
                    begins = not within
                if not line and not within:
                    continue
                was, within = within, within != (line.count('"') % 2 == 1)
                if not whole and not WELL_QUOTED.fullmatch('"' * was + line + '"' * within):
                    yield _pieces([(block, begins, False, header, False, "")])
                    return
                held.append(line)
                if not within:
                    if whole == begins and not (whole and header):
                        out.append((block, begins, True, header, True, line_sep.join(held)))
                    held, begins, header = [], True, False
            yield _pieces(out)
        if held and not whole:
            yield _pieces([(block, begins, False, header, True, line_sep.join(held))])

    return run


_PIECE = {"block": pa.int32(), "begins": pa.bool_(), "ends": pa.bool_(), "header": pa.bool_(), "well_quoted": pa.bool_(), "record": pa.string()}


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_PIECE)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE.values(), strict=True)], names=list(_PIECE))


def _scan_blocks(
    spark: SparkSession, paths: list[str], encoding: str, line_sep: str, known: tuple[list[str], list[tuple[str, int, bool]]] | None = None
) -> DataFrame:
    """The same rows as a multi-line scan, with a task for each block of a file.

    ``known`` has the paths of an earlier read of the same lines, and path, start and odd of each of its blocks (see
    ``file_formats``). Blocks depend on what is read together, so these paths are read again, not ``paths``.

    A block's quotes tell whether the next one begins within a quoted cell. Only records that lie across blocks,
    at most one per block, are put together outside of the tasks. Files with quotes inside of unquoted cells or
    with a quote that is never closed leave that open, so they are scanned whole.
    """
    scanned = _scan(spark, paths, encoding, line_sep, True)
    line = F.col("value") if encoding == UTF8 else F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.option("lineSep", line_sep).text(known[0] if known else paths)
    lines = lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")
    blocks = sorted(known[1] if known else map(tuple, lines.groupBy("path", "start").agg(_odd_quotes("value")).collect()))
    opens_file = [i == 0 or blocks[i - 1][0] != path for i, (path, _, _) in enumerate(blocks)]
    inside, within = [], False
    for (_, _, odd), opens in zip(blocks, opens_file, strict=True):
        if opens and within:
            return scanned
        inside.append(within)
        within = within != odd
    if within:
        return scanned
    numbers = spark.createDataFrame([(path, start, i) for i, (path, start, _) in enumerate(blocks)], "path string, start long, block int")
    # A left join: lines of a block without a number stop the scan instead of getting lost.
    numbered = lines.join(F.broadcast(numbers), ["path", "start"], "left").select("block", line.alias("line"))
    schema = "block int, begins boolean, ends boolean, header boolean, well_quoted boolean, record string"
    across, parts = [], []
    for piece in sorted(numbered.mapInArrow(_cut_records(inside, opens_file, line_sep, False), schema).collect()):
        if not piece.well_quoted:
            return scanned
        parts = [piece] if piece.begins else [*parts, piece]
        if piece.ends and not parts[0].header:
            across.append((line_sep.join(p.record for p in parts),))
    records = numbered.mapInArrow(_cut_records(inside, opens_file, line_sep, True), schema).select("record")
    records = records.union(spark.createDataFrame(across, "record string"))
    names = ", ".join(f"`{c.replace('`', '``')}` string" for c in scanned.columns)
    return records.select(F.from_csv("record", names, _cells(line_sep)).alias("cells")).select("cells.*")


def csv_scan_raw(
    spark: SparkSession,
    paths: str | Sequence[str],
    encoding: str | None = UTF8,
    multi_line: bool = True,
    line_sep: str | None = None,
) -> DataFrame:
    """Header CSV files as rows of strings, one column per header name.

    An empty unquoted cell is NULL; a quoted empty cell is empty text. Values
    are not trimmed, re-cased or converted. Files that are written alike (line
    ends, header line and, with ``encoding`` None, encoding) are scanned
    together and the scans are matched by column name; a column that some files
    lack is NULL there. Each scan gets its record separator explicitly: that is
    what keeps CR/LF inside quoted values exactly as written, since the parser
    would otherwise normalise line endings within quotes. The NUL character
    stands in as the parser's NULL marker so that only an unquoted empty cell
    reads as NULL while a quoted ``""`` stays empty text. A large file is read
    by several tasks, whether or not it has line breaks within quotes.
    """
    alike: dict[tuple[str, str, str, str], list[str]] = {}
    formats = sorted(file_formats(spark, paths).collect(), key=lambda f: f["path"])
    for f in formats:
        own = encoding or (UTF8 if f["is_utf8"] else LATIN1)
        separator = line_sep or ("\r\n" if f["ends_cr"] else "\n")
        way = "whole"
        if multi_line and f["in_blocks"] and separator in ("\n", "\r\n") and (own == LATIN1 or own == UTF8 and f["is_utf8"]):
            way = "lines" if f["one_by_line"] else "blocks"
        alike.setdefault((own, separator, (f["header"] or "").rstrip("\r"), way), []).append(f["path"])
    if not alike:  # no line at all: leave it to the reader to say what is missing
        return _scan(spark, _paths(paths), encoding or UTF8, line_sep or "\n", multi_line)
    blocks = [(f["path"], b["start"], b["odd"]) for f in formats for b in f["blocks"]]
    out = None
    for (own, separator, _, way), files in alike.items():
        known = (_paths(paths), blocks) if len(alike) == 1 and separator == "\n" else None
        part = _scan_blocks(spark, files, own, separator, known) if way == "blocks" else _scan(spark, files, own, separator, multi_line and way == "whole")
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def csv_encoding_fallback(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Header CSV files that are each either UTF-8 or Latin-1, decided per whole file."""
    return csv_scan_raw(spark, paths, None, multi_line)


def with_provenance(df: DataFrame, batch_id: str) -> DataFrame:
    """Tag each row of a file scan with its file name (no folder) and the load batch."""
    return df.select("*", F.col("_metadata.file_name").alias("source_file"), F.lit(batch_id).alias("load_batch"))


def table_name_for(file_name: str, prefix: str = "") -> str:
    """Table name of an export file: the lower-cased stem, less ``prefix`` and a
    trailing ``_dataset``, plus ``_table`` (``shop_orders_dataset.csv`` gives ``orders_table``)."""
    stem = re.sub(r"\.csv$", "", file_name, flags=re.IGNORECASE).lower()
    if prefix and stem.startswith(prefix.lower()):
        stem = stem[len(prefix) :]
    stem = re.sub(r"_dataset$", "", stem)
    return f"{stem}_table"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``.csv`` files directly inside ``folder`` (any file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().toString()
        for s in fs.listStatus(p)
        if s.isFile() and s.getPath().getName().lower().endswith(".csv")
    )


@dataclass(frozen=True)
class LoadedTable:
    table_name: str
    rows: int
    columns: list[str]
    result: WriteResult


def ingest_directory(
    spark: SparkSession, folder: str, store: TableStore, prefix: str = "", parallel: int = 4
) -> list[LoadedTable]:
    """Load every CSV file of ``folder`` into its own all-text table in ``store``.

    Each load publishes a new version of the table, so loading the same folder
    again replaces rather than doubles it. Up to ``parallel`` files are loaded
    as concurrent Spark jobs, each writing its own table. A folder with no CSV
    file is an error.
    """
    files = list_csv_files(spark, folder)
    if not files:
        raise FileNotFoundError(f"no CSV files in {folder}")
    log = logging.getLogger(__name__)

    def load(path: str) -> LoadedTable:
        name = table_name_for(path.rsplit("/", 1)[-1], prefix)
        df = csv_scan_raw(spark, path)
        result = store.write(name, df)
        if result.status != "success":
            raise RuntimeError(f"loading {path} failed: {result.error}")
        log.info("loaded %s into %s: %d rows", path, name, result.rows or 0)
        return LoadedTable(name, result.rows or 0, list(df.columns), result)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        loaded = list(pool.map(load, files))
    log.info("loaded %d files, %d rows in total", len(loaded), sum(t.rows for t in loaded))
    return loaded


MANIFEST_SCHEMA = "table_name string, rows bigint, columns array<string>"


def loaded_manifest(spark: SparkSession, loaded: Sequence[LoadedTable], total: bool = False) -> DataFrame:
    """Loaded tables with their row counts (observed during the writes) and
    columns; with ``total``, a final ``total`` row sums the rows of all files."""
    rows = [(t.table_name, t.rows, t.columns) for t in loaded]
    if total:
        rows.append(("total", sum(t.rows for t in loaded), []))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def ingest_manifest(tables: Mapping[str, DataFrame], total: bool = True) -> DataFrame:
    """Per table: name, row count and column names; plus a ``total`` row."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.array(*[F.lit(c) for c in df.columns]).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if total:
        out = out.unionByName(
            out.agg(F.sum("rows").cast("long").alias("rows")).select(
                F.lit("total").alias("table_name"), "rows", F.array().cast("array<string>").alias("columns")
            )
        )
    return out
