"""Checks of landed CSV files before the builds read them.

The builds bind fields by header name and take what they get: an unknown column
is ignored, a missing one is null, and a line with a lost quote shifts its
values. This job finds such files first and sets their broken lines apart.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake import presets as P
from gradelake.operators.coercion import union_sources
from gradelake.operators.joins import join_small, materialize, work_scope
from gradelake.plans.landing import landing_names
from gradelake.sinks import write_parquet
from gradelake.sources.landed import decoded_text, landed_lines, unquoted
from gradelake.workspace import output_path

log = logging.getLogger(__name__)

# A well-formed field with the separator before it. Unlike in the builds' pattern, a field that begins with a quote must end with one.
WELL_FORMED = r';("[^"]*+(?:""[^"]*+)*+"(?=;|\z)|(?!")[^;]*+)'
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
FILE = ["archive", "member"]


def line_fields(text: Column) -> Column:
    """The unquoted fields of a line, or null if it is wrongly quoted."""
    line = F.concat(F.lit(";"), text)
    fields = F.regexp_extract_all(line, F.lit(WELL_FORMED), F.lit(1))
    # Where a field is not well-formed, the matches leave out some of the line.
    matched = F.aggregate(fields, F.lit(0), lambda n, f: n + F.length(f) + 1)
    return F.when(matched == F.length(line), F.transform(fields, unquoted))


def check_landed_files(spark: SparkSession, landing_root: str, out_dir: str | None = None) -> DataFrame:
    """One row per landed CSV file: what is wrong with its columns and lines, and whether it is accepted.

    A file is accepted if its header names each attribute once and no line is
    broken, that is wrongly quoted or with another number of fields than the
    header. Broken lines are written with their file, number and bytes to
    ``<output>/broken_lines``, the verdicts to ``<output>/files``.
    """
    root = (out_dir or output_path(spark, landing_root, "landing_checks")).rstrip("/")
    with work_scope(spark):
        files = landing_names(spark, landing_root).where(F.lower("member").endswith(".csv"))
        lines = landed_lines(spark, landing_root, P.ATTRIBUTES, files)
        first = lines.where("line_no = 1")
        marked = F.startswith("line", F.lit(BYTE_ORDER_MARK))
        first = first.withColumn("line", F.when(marked, F.substring("line", 4, 1 << 30)).otherwise(F.col("line")))
        # A wrongly quoted header counts as one column without a name.
        names = F.coalesce(line_fields(decoded_text(first)), F.array(F.lit("")))
        headers = materialize(first.select(*FILE, names.alias("names")))
        data = lines.where("line_no > 1").withColumn("text", decoded_text(lines)).where("text <> ''")
        width = materialize(headers.frame.select(*FILE, F.size("names").alias("width")))
        broken = join_small(data, width, FILE).where(~F.coalesce(F.size(line_fields(F.col("text"))) == F.col("width"), F.lit(False)))
        broken, found = write_parquet(broken.select(*FILE, "line_no", "line"), f"{root}/broken_lines")
        verdicts, info = write_parquet(_verdicts(headers.frame, data, broken), f"{root}/files")
    log.log(logging.WARNING if found["rows"] else logging.INFO, "%d broken lines in %d files, kept in %s", found["rows"], info["rows"], found["path"])
    return verdicts


def _verdicts(headers: DataFrame, data: DataFrame, broken: DataFrame) -> DataFrame:
    lines = F.count(F.lit(1))
    parts = union_sources(
        [headers, data.groupBy(*FILE).agg(lines.alias("data_lines")), broken.groupBy(*FILE).agg(lines.alias("broken_lines"))]
    )
    # One row per file and part; grouping takes null archives as equal.
    files = parts.groupBy(*FILE).agg(
        F.first("names", ignorenulls=True).alias("names"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("data_lines", "broken_lines")],
    )
    attributes = F.array(*map(F.lit, P.ATTRIBUTES))
    known = F.filter("names", lambda n: n.isin(*P.ATTRIBUTES))
    checked = files.select(
        *FILE,
        F.array_sort(F.array_except(attributes, "names")).alias("missing_columns"),
        F.array_sort(F.array_except("names", attributes)).alias("unknown_columns"),
        "data_lines",
        "broken_lines",
        (F.size(known) == F.size(F.array_distinct(known))).alias("once"),
    )
    accepted = F.col("once") & (F.size("missing_columns") == 0) & (F.col("broken_lines") == 0)
    return checked.withColumn("accepted", accepted).drop("once")
