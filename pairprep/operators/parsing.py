"""Header removal, field splitting and routing of malformed lines.

Every line is exactly one of: a header (skipped), a record (exactly four
fields) or an error (any other field count, with a reason). The split is a
single projection over the scan, so a filter on the status stays in the
same stage as the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pairprep import config
from pairprep.functions.parsing import error_reason, split_fields
from pairprep.functions.text import drop_trailing_cr

FIELDS = list(config.HEADER_FIELDS)


def is_header(line: F.Column, header: str = config.HEADER) -> F.Column:
    """True for a line (carriage return dropped) exactly equal to the header."""
    return drop_trailing_cr(line) == F.lit(header)


def drop_header(lines: DataFrame, line: str = "line", header: str = config.HEADER) -> DataFrame:
    """Remove lines exactly equal to the header, wherever they stand.

    Rows are returned unchanged (a carriage return stays). Header variants
    in other case or spacing, or with a byte-order mark, are data.
    """
    return lines.where(~F.coalesce(is_header(F.col(line), header), F.lit(False)))


def tag_lines(
    lines: DataFrame,
    line: str = "line",
    header: str = config.HEADER,
    sep: str = config.SEPARATOR,
) -> DataFrame:
    """Add ``status``, the four fields (records only) and ``error`` (errors only).

    ``line`` is replaced by the line without its trailing carriage return;
    all other columns pass through.
    """
    text = drop_trailing_cr(F.col(line))
    staged = lines.withColumn(line, text).withColumn("_fields", split_fields(F.col(line), sep))
    n = F.size("_fields")
    status = (
        F.when(F.col(line).isNull(), F.lit(config.STATUS_ERROR))
        .when(F.col(line) == F.lit(header), F.lit(config.STATUS_HEADER))
        .when(n == 4, F.lit(config.STATUS_RECORD))
        .otherwise(F.lit(config.STATUS_ERROR))
    )
    staged = staged.withColumn("status", status)
    is_record = F.col("status") == config.STATUS_RECORD
    cols = {name: F.when(is_record, F.get(F.col("_fields"), i)) for i, name in enumerate(FIELDS)}
    cols["error"] = F.when(
        F.col("status") == config.STATUS_ERROR,
        F.when(F.col(line).isNull(), F.lit(config.ERROR_NULL_LINE)).otherwise(error_reason(n)),
    )
    return staged.withColumns(cols).drop("_fields")


def parse_records(lines: DataFrame, line: str = "line", **kw) -> DataFrame:
    """Valid lines as records: passthrough columns and the four raw fields."""
    tagged = tag_lines(lines, line, **kw)
    return tagged.where(F.col("status") == config.STATUS_RECORD).drop(line, "status", "error")


def reject_records(lines: DataFrame, line: str = "line", **kw) -> DataFrame:
    """Non-header lines without four fields: passthrough columns, ``error``, ``line``."""
    tagged = tag_lines(lines, line, **kw)
    return tagged.where(F.col("status") == config.STATUS_ERROR).drop("status", *FIELDS)


def counter_columns(status: str = "status") -> list[F.Column]:
    s = F.col(status)
    return [
        F.count(F.lit(1)).alias("input_records"),
        F.count_if(s == config.STATUS_RECORD).alias("correct_records"),
        F.count_if(s == config.STATUS_ERROR).alias("wrong_records"),
    ]


def extract(lines: DataFrame, line: str = "line", **kw) -> tuple[DataFrame, Observation]:
    """Records and errors of one scan as one tagged frame, with run counters.

    Returns the non-header rows (``status`` 'record' or 'error') and an
    ``Observation`` that holds ``input_records``, ``correct_records`` and
    ``wrong_records`` once the first action over the frame has finished.
    The counters are collected while the rows stream past, before the
    header filter, so header lines count as input only.
    """
    observation = Observation("parse_counters")
    tagged = tag_lines(lines, line, **kw).observe(observation, *counter_columns())
    return tagged.where(F.col("status") != config.STATUS_HEADER), observation
