"""Parse landed prediction CSV files whose headers vary from model to model.

Each landed row holds one whole file. Parsing stays inside that row: the body is
split into records, the header is resolved once per file with array lookups, and
the data lines are exploded with their line numbers. Everything is a built-in
expression in one narrow stage, with no shuffle and no Python, so it scales
with the number of files and lines.

A single ``spark.read.csv`` over many files would bind columns by position and
put tickers into the date column; resolving names per file avoids that.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse_calendar_date, parse_number

# Accepted column names in priority order; the first present name wins, case-sensitive.
DATE_NAMES = ("date", "Date", "as_of", "timestamp")
SYMBOL_NAMES = ("symbol", "ticker", "SYM", "Symbol", "Ticker")
PREDICTION_NAMES = ("pred_log_ret", "pred", "pred_ret", "predicted", "y_hat", "y_pred", "prediction")

# Values used when a file has no such column at all.
DEFAULT_MODEL = "baseline"
DEFAULT_VERSION = "v1"


def _first_present(header: Column, names) -> Column:
    """1-based position of the first of ``names`` present in ``header``, else NULL."""
    return F.coalesce(*[F.nullif(F.array_position(header, F.lit(n)), F.lit(0)) for n in names])


def _cell(cells: Column, pos: Column) -> Column:
    return F.when(pos.isNotNull(), F.try_element_at(cells, pos.cast("int")))


def universe_of(path: Column) -> Column:
    """The directory right below ``predictions/``; UNKNOWN for files directly in it."""
    u = F.regexp_extract(path, r"(?:^|/)predictions/([^/]+)/", 1)
    return F.when(u != "", u).otherwise(F.lit("UNKNOWN"))


# A CSV field: quoted from its first character, with doubled quotes inside, or plain up to the next comma or line end.
# A quote that is never closed is plain text.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_FIELD = rf"(?:{_QUOTED.replace('(', '(?:', 1)}[^,\n]*+|[^,\n]*+)"


def csv_records(body: Column) -> Column:
    """Records of a CSV text, without their line ends; a quoted field may hold line ends itself."""
    quoted = F.regexp_extract_all(F.concat(F.lit("\n"), body), F.lit(rf"\n({_FIELD}(?:,{_FIELD})*+)"), F.lit(1))
    records = F.when(F.contains(body, F.lit('"')), quoted).otherwise(F.split(body, "\n", -1))
    return F.transform(records, lambda s: F.regexp_replace(s, "\r$", ""))


def csv_cells(record: Column) -> Column:
    """Values of a CSV record; quotes around a value go, and doubled ones inside it become single."""
    def bare(cell):
        inside = F.regexp_extract(cell, f"^{_QUOTED}", 1)
        after = F.regexp_replace(cell, f"^{_QUOTED}", "")
        return F.when(cell.rlike(f"^{_QUOTED}"), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after)).otherwise(cell)

    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1)), bare)
    return F.when(F.contains(record, F.lit('"')), quoted).otherwise(F.split(record, ",", -1))


def file_headers(files: DataFrame) -> DataFrame:
    """Per file: its lines, header and the positions of the columns it provides."""
    body = F.regexp_replace(F.col("body"), r"^\x{FEFF}", "")  # leading byte-order mark
    f = files.select("file_id", "path", "landed_at", csv_records(body).alias("lines"))
    first = F.try_element_at(F.filter("lines", lambda s: s != ""), F.lit(1))
    header = F.transform(csv_cells(F.coalesce(first, F.lit(""))), lambda s: F.trim(s))
    f = f.withColumn("header", header)
    return f.select(
        "file_id", "path", "landed_at", "lines", "header",
        (F.array_position(F.transform("lines", lambda s: s != ""), F.lit(True)) - 1).alias("header_pos"),
        universe_of(F.col("path")).alias("universe"),
        _first_present(F.col("header"), DATE_NAMES).alias("date_pos"),
        _first_present(F.col("header"), SYMBOL_NAMES).alias("symbol_pos"),
        _first_present(F.col("header"), PREDICTION_NAMES).alias("pred_pos"),
        _first_present(F.col("header"), ("model_name",)).alias("model_pos"),
        _first_present(F.col("header"), ("version",)).alias("version_pos"),
        _first_present(F.col("header"), ("run_timestamp",)).alias("run_ts_pos"),
    )


def parsed_lines(files: DataFrame, run_timestamp: dt.datetime | Column) -> DataFrame:
    """Every non-empty data line of every file, parsed.

    Columns: file_id, path, line_no (1-based within the body; a record with line ends in quotes counts as one line), universe,
    has_prediction, date_text, date, symbol, pred_log_ret, model_name,
    version, run_timestamp.
    """
    run_ts = run_timestamp if isinstance(run_timestamp, Column) else F.lit(run_timestamp).cast("timestamp")
    h = file_headers(files)
    exploded = h.select("*", F.posexplode("lines").alias("pos", "line")).drop("lines")
    # the header is the first non-empty line; data lines are the non-empty ones after it
    data = exploded.where((F.col("line") != "") & (F.col("pos") > F.col("header_pos")))
    data = data.withColumn("cells", csv_cells(F.col("line")))
    sym = _cell(F.col("cells"), F.col("symbol_pos"))
    model = F.when(F.col("model_pos").isNull(), F.lit(DEFAULT_MODEL)).otherwise(F.nullif(_cell(F.col("cells"), F.col("model_pos")), F.lit("")))
    version = F.when(F.col("version_pos").isNull(), F.lit(DEFAULT_VERSION)).otherwise(
        F.nullif(_cell(F.col("cells"), F.col("version_pos")), F.lit(""))
    )
    stamp_text = F.nullif(F.trim(_cell(F.col("cells"), F.col("run_ts_pos"))), F.lit(""))
    stamp = F.when(F.col("run_ts_pos").isNull(), run_ts).otherwise(stamp_text.try_cast("timestamp"))
    date_text = _cell(F.col("cells"), F.col("date_pos"))
    return data.select(
        "file_id", "path", (F.col("pos") + 1).alias("line_no"), "pos", "universe",
        F.col("pred_pos").isNotNull().alias("has_prediction"),
        F.col("date_pos").isNotNull().alias("has_date"),
        F.col("symbol_pos").isNotNull().alias("has_symbol"),
        date_text.alias("date_text"),
        parse_calendar_date(date_text).alias("date"),
        F.upper(sym).alias("symbol"),
        parse_number(_cell(F.col("cells"), F.col("pred_pos"))).alias("pred_log_ret"),
        model.alias("model_name"), version.alias("version"), stamp.alias("run_timestamp"),
        F.col("header"),
    )


def _skipped_names(spark, folder: str) -> list[str]:
    """CSV files below a folder that Spark's readers pass over; files of unfinished writes don't count."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    top = fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    found, names = fs.listFiles(path, True), []
    while found.hasNext():
        name = found.next().getPath().toUri().getPath().removeprefix(top)
        parts = name.split("/")
        if name.endswith(".csv") and "_temporary" not in parts and any(p.startswith((".", "_")) for p in parts):
            names.append(name)
    return sorted(names)


def landed_files(spark, folder: str) -> DataFrame:
    """A folder tree of prediction CSV files as rows of (file_id, path, landed_at, body).

    Each file is read whole with the text source; ``path`` starts at the file's
    ``predictions/`` directory (or is relative to ``folder`` when there is
    none), ``landed_at`` is its modification time and ``file_id`` a hash of the
    full path. Spark's file listing skips names starting with ``_`` or ``.``; if there
    are such CSV files, a ``ValueError`` names them, so that none is left out unseen.
    """
    if skipped := _skipped_names(spark, folder):
        raise ValueError(f"Spark can't read {len(skipped)} CSV files whose path has a name starting with _ or . below {folder}: {', '.join(skipped)}")
    raw = (
        spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
        .text(folder, wholetext=True)
        .select("value", "_metadata.file_path", "_metadata.file_modification_time")
    )
    # file paths are percent-encoded; a literal '+' must survive the decoding
    full = F.url_decode(F.regexp_replace(F.col("file_path"), r"\+", "%2B"))
    bare = F.regexp_replace(full, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "")
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "", folder).rstrip("/") + "/"
    under_predictions = F.regexp_extract(bare, r"(?:^|/)(predictions/.*)$", 1)
    under_root = F.regexp_extract(bare, "^/?" + re.escape(root.lstrip("/")) + "(.*)$", 1)
    path = F.when(under_predictions != "", under_predictions).otherwise(under_root)
    return raw.select(
        F.xxhash64(full).alias("file_id"), path.alias("path"), F.col("file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
