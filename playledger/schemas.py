"""Declared schemas of the input tables and the stored outputs."""

from __future__ import annotations

from pyspark.sql import types as T

CLIENT = T.StructType(
    [
        T.StructField("os_version", T.StringType()),
        T.StructField("app_version", T.StringType()),
    ]
)

LISTEN_EVENTS = T.StructType(
    [
        T.StructField("listen_id", T.LongType()),
        T.StructField("shard_date", T.DateType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("duration", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("client", CLIENT),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# One daily shard as delivered: the shard's day lives in its folder name.
LISTEN_SHARD = T.StructType([f for f in LISTEN_EVENTS.fields if f.name != "shard_date"])

TRACK_RIGHTS = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("rightsholder_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

TRACK_INFORMATION = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("track_title", T.StringType()),
        T.StructField("artist_name", T.StringType()),
    ]
)

RIGHTSHOLDER_PAYOUTS = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("rightsholder_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

PAYOUT_TABLES = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

INPUTS = {
    "listen_events": LISTEN_EVENTS,
    "track_rights": TRACK_RIGHTS,
    "track_information": TRACK_INFORMATION,
    "rightsholder_payouts": RIGHTSHOLDER_PAYOUTS,
    "payout_tables": PAYOUT_TABLES,
}

# Columns a job cannot run without; the rest of a declared schema may be
# missing from the files and then reads as null.
REQUIRED = {
    "listen_events": ("shard_date", "track_id", "event_time", "duration"),
    "track_rights": ("track_id", "rightsholder_id", "valid_from", "valid_to"),
    "track_information": ("track_id", "track_title"),
    "rightsholder_payouts": ("week_start", "rightsholder_id", "amount"),
    "payout_tables": ("week_start",),
}

# Column order of each stage output (week_start is the partition column).
STAGE_COLUMNS = {
    "weekly_plays": tuple(LISTEN_EVENTS.fieldNames()),
    "weekly_plays_rightsholder": ("track_id", "track_count_per_rightsholder", "rightsholder_id"),
    "weekly_plays_title_rightsholder": (
        "track_id",
        "track_count_per_rightsholder",
        "rightsholder_id",
        "track_title",
    ),
    "weekly_rightsholder_payout": ("rightsholder_id", "total_plays", "weekly_payout", "per_track_payout"),
    "weekly_reporting": (
        "reporting_period_start_date",
        "reporting_period_end_date",
        "track_id",
        "track_title",
        "rightsholder_id",
        "total_plays",
        "unit_price",
    ),
}

REPORT_COLUMNS = STAGE_COLUMNS["weekly_reporting"]


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(n, t) for n, t in pairs]


_WEEK = T.StructField("week_start", T.DateType())

# Stored outputs: week_start (the partition column) first, then the stage's columns.
OUTPUTS = {
    "weekly_plays": T.StructType([_WEEK, *LISTEN_EVENTS.fields]),
    "weekly_plays_rightsholder": T.StructType(
        [
            _WEEK,
            *_fields(
                ("track_id", T.LongType()),
                ("track_count_per_rightsholder", T.LongType()),
                ("rightsholder_id", T.LongType()),
            ),
        ]
    ),
    "weekly_plays_title_rightsholder": T.StructType(
        [
            _WEEK,
            *_fields(
                ("track_id", T.LongType()),
                ("track_count_per_rightsholder", T.LongType()),
                ("rightsholder_id", T.LongType()),
                ("track_title", T.StringType()),
            ),
        ]
    ),
    "weekly_rightsholder_payout": T.StructType(
        [
            _WEEK,
            *_fields(
                ("rightsholder_id", T.LongType()),
                ("total_plays", T.LongType()),
                ("weekly_payout", T.DoubleType()),
                ("per_track_payout", T.DoubleType()),
            ),
        ]
    ),
    "weekly_reporting": T.StructType(
        [
            _WEEK,
            *_fields(
                ("reporting_period_start_date", T.StringType()),
                ("reporting_period_end_date", T.StringType()),
                ("track_id", T.LongType()),
                ("track_title", T.StringType()),
                ("rightsholder_id", T.LongType()),
                ("total_plays", T.LongType()),
                ("unit_price", T.DoubleType()),
            ),
        ]
    ),
}
