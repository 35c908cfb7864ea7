"""Wide CSV tables: one file per study under ``study_id=<id>``, a row per day and columns per member.

Each study has different columns, so no single DataFrame schema fits them all. CSV lines are built
as text instead, which lets a single job write or read every study.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    date_add,
    explode,
    inline_outer,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from crosscurrent.columns import MEASURE_COLUMNS
from crosscurrent.functions import csv_text
from crosscurrent.functions.statistics import min_max_scale
from crosscurrent.runtime import batched_listing, repartition_by_input_size

_DATE_HEADER = "Date"
_LINE_END = "\r\n"
_DAYS_PER_BLOCK = 64


def write_wide_tables(
    members: DataFrame,
    root: str,
    mode: str = "errorifexists",
    compression: str = "none",
    max_members_per_task: int = 100,
) -> None:
    """Write one wide CSV per study, with each member's raw then scaled columns in ticker order.

    ``members`` has one packed row per study and ``ticker``, holding the measures, their scaling
    ``bounds`` and the column ``headers``. CSV text is several times larger than the numeric data,
    so it is formatted after the shuffle, by the task that writes the file. Only studies larger
    than ``max_members_per_task`` are formatted across multiple tasks and shuffled as text.
    """
    is_large = col("n_members") > max_members_per_task
    small_study_lines = _format_csv_lines(
        repartition_by_input_size(members.filter(~is_large), "study_id")
    )
    lines = small_study_lines.union(
        repartition_by_input_size(
            _format_csv_lines(members.filter(is_large)), "study_id"
        )
    )
    writer = (
        lines.sortWithinPartitions("study_id", "line_no")
        .drop("line_no")
        .write.mode(mode)
    )
    writer = writer.option("maxRecordsPerFile", 0).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.partitionBy("study_id").text(root, compression, lineSep=_LINE_END)


def profile_wide_tables(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count and the first, last and mean value for each study and stored column."""
    with batched_listing(spark):
        lines = spark.read.text(root, lineSep=_LINE_END)
    study_id = col("study_id") if "study_id" in lines.columns else lit(None)
    lines = lines.withColumn("study_id", study_id.cast("long"))
    is_header = col("value").startswith(_DATE_HEADER)
    column_names = (
        lines.filter(is_header)
        .select(
            "study_id", posexplode(csv_text.cells(col("value"))).alias("place", "cell")
        )
        .select("study_id", "place", csv_text.unquote(col("cell")).alias("column_name"))
    )
    values = (
        lines.filter(~is_header)
        .withColumn("day", substring_index("value", ",", 1).cast("date"))
        .select(
            "study_id", "day", posexplode(split("value", ",")).alias("place", "cell")
        )
        .filter(col("place") > 0)
        .withColumn("number", col("cell").try_cast("double"))
    )
    profile = values.groupBy("study_id", "place").agg(
        count("*").alias("n_rows"),
        min_by("number", "day").alias("first_value"),
        max_by("number", "day").alias("last_value"),
        avg("number").alias("mean_value"),
    )
    return column_names.join(profile, ["study_id", "place"]).drop("place")


def read_wide_table(spark: SparkSession, root: str, study_id: int) -> DataFrame:
    """Read one study's wide table, inferring its schema."""
    return spark.read.csv(
        f"{root}/study_id={study_id}", header=True, escape='"', inferSchema=True
    )


def _format_csv_lines(members: DataFrame) -> DataFrame:
    """Format each study as CSV, with one ``line`` per ``line_no``. The header is line 0."""
    start = col("start")
    group_keys = ["study_id", "first_date", "n_days", "start"]
    block_starts = sequence(lit(0), col("n_days") - 1, lit(_DAYS_PER_BLOCK))
    with_header = members.withColumn(
        "header", array_join(transform("headers", csv_text.quote), ",")
    )
    slices = (
        F.slice(name, start + 1, _DAYS_PER_BLOCK).alias(name)
        for name in MEASURE_COLUMNS
    )
    blocks = (
        with_header.withColumn("start", explode(block_starts))
        .select(*group_keys, "ticker", "header", "bounds", *slices)
        .groupBy(group_keys)
        .agg(
            collect_list(struct("ticker", "header", "bounds", *MEASURE_COLUMNS)).alias(
                "members"
            )
        )
        .withColumn("members", sort_array("members"))
    )

    def format_line(line_no: Column) -> Column:
        day = date_add("first_date", line_no - 1).cast("string")
        cells = transform("members", lambda member: _cells(member, line_no - 1 - start))
        header = concat_ws(",", lit(_DATE_HEADER), "members.header")
        text = when(line_no == 0, header).otherwise(concat_ws(",", day, cells))
        return struct(line_no.alias("line_no"), text.alias("line"))

    first_line_no = when(start == 0, 0).otherwise(start + 1)
    line_nos = sequence(first_line_no, least(start + _DAYS_PER_BLOCK, "n_days"))
    return blocks.select("study_id", inline_outer(transform(line_nos, format_line)))


def _cells(member: Column, day_index: Column) -> Column:
    raw = [member[name][day_index] for name in MEASURE_COLUMNS]
    bounds = member["bounds"]
    scaled = [
        min_max_scale(value, bounds[i]["low"], bounds[i]["high"])
        for i, value in enumerate(raw)
    ]
    return concat_ws(",", *(value.cast("string") for value in raw + scaled))
