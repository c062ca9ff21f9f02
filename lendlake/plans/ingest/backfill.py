"""Backfill the conformed tables by re-parsing past ingest dates, e.g. after a parser fix."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from lendlake import __version__
from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import day_of, in_date_range
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.loading import Feed
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.plans.ingest.screenings import SCREENINGS
from lendlake.session import run_concurrently
from lendlake.sources.folders import materialize, create_small_df
from lendlake.sources.lake import Lake

FEEDS = (BUREAU, FRAUD, SCREENINGS, PROFILES)


def silver_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: date = date(2025, 6, 21),
    end: date = date(2025, 6, 27),
    parser_version: str = __version__,
) -> DataFrame:
    """Re-parse the raw objects in a date range, upserting and logging one day at a time.

    Values from newer objects are never overwritten. Days already completed by this parser version
    are skipped unless they have new objects, so an interrupted backfill resumes where it stopped.
    """
    lake = Lake(spark, input_dir, output_dir)
    finished = lake.runs.succeeded(
        f"""trigger_type = 'backfill' AND parser_version = {literal(parser_version)}
            AND scope BETWEEN {literal(str(start))} AND {literal(str(end))}"""
    )
    in_range = in_date_range("received_at", start, end)
    reports = run_concurrently(
        spark,
        *(
            partial(_backfill_feed, lake, feed, in_range, parser_version, finished)
            for feed in FEEDS
        ),
    )
    return create_small_df(
        spark,
        (row for report in reports for row in report),
        "feed string, ingest_date date, objects_read bigint, rows_parsed bigint",
    ).selectExpr("*", "'backfill' AS trigger_type")


def _backfill_feed(
    lake: Lake,
    feed: Feed,
    in_range: str,
    parser_version: str,
    finished: dict[tuple[str, str], Row],
) -> list[dict]:
    ingest_date = f"{day_of('received_at')} AS ingest_date"
    objects = feed.objects(lake).filter(in_range)
    objects_read = dict(objects.groupBy(*exprs(ingest_date)).count().collect())
    rows_parsed = {
        day: run.rows_stored
        for day, count in objects_read.items()
        if (run := finished.get((feed.name, str(day)))) and run.objects_read == count
    }

    if pending_days := sorted(objects_read.keys() - rows_parsed.keys()):
        # Scan the raw store once; each day then reads only its own materialized partition.
        objects_to_parse = objects.filter(
            in_date_range("received_at", pending_days[0], pending_days[-1])
        )
        records = feed.parse(lake, objects_to_parse).selectExpr("*", ingest_date)
        daily = materialize(
            feed.merged(records, "ingest_date"), partition_by=["ingest_date"]
        )
        counts = dict(
            daily.filter(feed.complete).groupBy("ingest_date").count().collect()
        )
        table = lake.stored(feed.table)
        for day in pending_days:
            with lake.runs.record(
                feed.name,
                scope=str(day),
                trigger_type="backfill",
                parser_version=parser_version,
            ) as run:
                table.upsert(
                    daily.filter(f"ingest_date = {literal(day)}").drop("ingest_date")
                )
                run.objects_read = objects_read[day]
                run.rows_stored = rows_parsed[day] = counts.get(day, 0)

    return [
        {
            "feed": feed.name,
            "ingest_date": day,
            "objects_read": object_count,
            "rows_parsed": rows_parsed[day],
        }
        for day, object_count in sorted(objects_read.items())
    ]
