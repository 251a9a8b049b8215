"""Feed quality checks: missing or low-volume daily loads, and files that duplicate earlier ones."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    greatest,
    lag,
    lit,
    sha2,
    sort_array,
    struct,
    substring_index,
    trim,
    unhex,
    when,
)

from tallywatch.functions.amounts import total
from tallywatch.functions.times import truncate_to_day
from tallywatch.operators.joins import lookup_join
from tallywatch.session import checkpoint

# Number of preceding weeks in each day's same-weekday baseline.
BASELINE_WEEKS = 4


def summarize_daily_arrivals(
    postings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the load volume, baseline volume and feed status for each day in the date range.

    Postings loaded before the baseline period are collapsed into a single day, so the unpartitioned windows
    process little more than one row per day in the range.
    """
    floor_date = start_date - timedelta(weeks=BASELINE_WEEKS, days=1)
    day_offsets = postings.sparkSession.range((end_date - floor_date).days + 1)
    date_spine = day_offsets.select(
        date_add(lit(floor_date), col("id").cast("int")).alias("load_day")
    )
    load_day = greatest(truncate_to_day("loaded_at"), lit(floor_date))
    arrivals = postings.select(
        load_day.alias("load_day"),
        when(load_day >= lit(start_date), col("accountid")).alias("accountid"),
        "loaded_at",
    )
    daily_stats = (
        arrivals.where(col("load_day") <= lit(end_date))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("load_day")
        .agg(F.count("loaded_at"), count_distinct("accountid"), F.max("loaded_at"))
        .toDF("load_day", "postings", "accounts", "last_loaded")
    )
    day_window = Window.orderBy("load_day")
    count = col("postings")
    baseline_counts = sort_array(
        array(
            *(
                lag(count, 7 * week).over(day_window)
                for week in range(1, BASELINE_WEEKS + 1)
            )
        )
    )
    median = (
        baseline_counts[(BASELINE_WEEKS - 1) // 2]
        + baseline_counts[BASELINE_WEEKS // 2]
    ) / 2
    status = (
        when(count == 0, "silent")
        .when(count <= col("usual_postings") / 2, "thin")
        .otherwise("ok")
    )
    return (
        daily_stats.withColumns(
            {
                "last_loaded": F.max("last_loaded").over(day_window),
                "usual_postings": median,
            }
        )
        .where(col("load_day") >= lit(start_date))
        .withColumn("status", status)
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """For each export file, count the data lines first seen in an earlier file and identify their main source file.

    Lines are first hashed with SHA-256 and deduplicated per file, so large files, long lines and frequently
    repeated lines do not overload a task.
    """
    text = col("line_text")
    is_data = (trim(text) != "") & (trim(substring_index(text, "|", 1)) != "accountid")
    digest = when(is_data, unhex(sha2(text, 256))).alias("digest")
    line_counts = checkpoint(
        lines.groupBy("file_name", digest).agg(
            F.count("*").alias("lines"), F.min("line_id").alias("id")
        )
    )
    files = checkpoint(
        line_counts.groupBy("file_name").agg(
            struct(F.min("id").alias("first"), "file_name").alias("file")
        )
    )
    data_lines = lookup_join(
        line_counts.where(col("digest").isNotNull()),
        files,
        ["file_name"],
        spread=["id"],
    )
    origins = data_lines.groupBy("digest").agg(
        F.min("file").alias("origin"), F.count("*").alias("files")
    )
    data_lines = lookup_join(
        data_lines,
        checkpoint(origins.where(col("files") > 1)),
        ["digest"],
        "left",
        ["id"],
    )

    origin = when(col("origin") != col("file"), col("origin")).alias("origin")
    counts_by_origin = data_lines.groupBy("file_name", origin).agg(
        F.sum("lines").alias("lines")
    )
    is_resent = col("origin").isNotNull()
    top_source = F.min(
        when(is_resent, struct((-col("lines")).alias("rank"), "origin", "lines"))
    )
    data_count = total("lines")
    resent_count = total("lines", is_resent)
    status = when(data_count == 0, "empty").when(resent_count == data_count, "resent")
    return (
        counts_by_origin.unionByName(
            files.select("file_name"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            data_count.alias("data_lines"),
            resent_count.alias("resent_lines"),
            top_source["origin"]["file_name"].alias("source_file"),
            coalesce(top_source["lines"], lit(0)).alias("source_lines"),
            status.when(resent_count > 0, "overlap").otherwise("new").alias("status"),
        )
    )
