"""Sessionization of the clickstream and the session mart.

Gap sessions: per user, events ordered by (timestamp, event_id); an event opens
a new session when it is the user's first or when its minute-truncated time is
more than ``gap_minutes`` after the previous event's.  Session ids are the MD5
of ``user_id-<1-based number>``.

Skew.  One user (a crawler) can hold a large share of all events, so no
event-level step is partitioned by user alone.  Events are partitioned by
(user, time bucket); inside a bucket, windows find the gaps.  Bucket edges are
stitched on small per-bucket rows ordered per user: at most one or two rows per
user-hour, so a per-user window over them stays small even for the crawler.
Session totals are grouped aggregates, which combine map-side and so tolerate
hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.keys import packed_id, surrogate_key, unpacked_id
from growthlens.functions.timeexpr import epoch_minute, epoch_second

SESSION_COLUMNS = [
    "session_id",
    "user_id",
    "session_start_at",
    "session_end_at",
    "duration_seconds",
    "events_count",
    "page_views",
    "add_to_carts",
    "checkouts",
    "traffic_source",
    "device",
    "is_converted",
]


def clean_gap_events(events: DataFrame) -> DataFrame:
    """Events that can take part in gap sessions: user and time present."""
    return events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def _session_measures() -> list:
    et = F.col("event_type")
    return [
        F.min("timestamp").alias("session_start_at"),
        F.max("timestamp").alias("session_end_at"),
        F.count(F.lit(1)).alias("events_count"),
        F.count_if(et == "page_view").alias("page_views"),
        F.count_if(et == "add_to_cart").alias("add_to_carts"),
        F.count_if(et == "checkout_start").alias("checkouts"),
        F.count_if(et == "order_placed").alias("orders"),
    ]


def _finish_sessions(agg: DataFrame) -> DataFrame:
    return agg.withColumn(
        "duration_seconds", epoch_second("session_end_at") - epoch_second("session_start_at")
    ).withColumn("is_converted", F.when(F.col("orders") > 0, 1).otherwise(0).cast("int"))


def summarize_gap_sessions(tagged: DataFrame) -> DataFrame:
    """One row per tagged gap session with bounds, counts, orders, conversion and first touch."""
    # session_id and the first touch are the same on every row of a session, so min picks them.
    agg = tagged.groupBy("user_id", "session_index").agg(
        F.min("session_id").alias("session_id"),
        *_session_measures(),
        F.min("first_source").alias("traffic_source"),
        F.min("first_device").alias("device"),
    )
    return _finish_sessions(agg)


def _windowed_events(events: DataFrame, gap_minutes: int, bucket_minutes: int) -> DataFrame:
    """Events partitioned by (user, bucket) and cut into pieces by one ordered window pass.

    Adds ``_copy`` (a resent copy of the previous row), ``_split`` (opens a new
    piece), ``_local`` (piece number in the bucket), ``_prev_minute`` and
    ``_piece_touch`` (source and device of the piece's first event).  Copies of
    an event share user, time and id, so they sit next to each other in this
    order and the window flags them instead of a separate dedupe pass.  A copy
    is never a gap (same minute as its original).
    """
    touch = F.struct(F.col("source").alias("s"), F.col("device").alias("d"))
    e = (
        clean_gap_events(events)
        .withColumn("_minute", epoch_minute("timestamp"))
        .withColumn("_bucket", F.floor(F.col("_minute") / F.lit(bucket_minutes)))
        .repartition("user_id", "_bucket")
    )
    w = Window.partitionBy("user_id", "_bucket").orderBy("timestamp", "event_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.when((F.col("_split") == 1) | (F.col("_pos") == 1), F.col("_pos"))
    return (
        e.withColumn("_copy", F.coalesce(F.lag("event_id").over(w) == F.col("event_id"), F.lit(False)))
        .withColumn("_prev_minute", F.lag("_minute").over(w))
        .withColumn("_split", F.when(F.col("_minute") - F.col("_prev_minute") > gap_minutes, 1).otherwise(0))
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("_local", F.sum("_split").over(upto))
        .withColumn("_piece_touch", F.max_by(touch, starts).over(upto))
    )


def _pieces(windowed: DataFrame) -> DataFrame:
    """One row per piece: bounds, counts (copies skipped) and first touch, which is a grouping key."""
    et = F.col("event_type")
    once = ~F.col("_copy")
    return windowed.groupBy(
        "user_id", "_bucket", "_local", F.col("_piece_touch.s").alias("_s"), F.col("_piece_touch.d").alias("_d")
    ).agg(
        F.min("timestamp").alias("session_start_at"),
        F.max("timestamp").alias("session_end_at"),
        F.min("_minute").alias("_first_minute"),
        F.max("_minute").alias("_last_minute"),
        F.count_if(once).alias("events_count"),
        F.count_if(once & (et == "page_view")).alias("page_views"),
        F.count_if(once & (et == "add_to_cart")).alias("add_to_carts"),
        F.count_if(once & (et == "checkout_start")).alias("checkouts"),
        F.count_if(once & (et == "order_placed")).alias("orders"),
    )


def _place_pieces(pieces: DataFrame, gap_minutes: int) -> DataFrame:
    """Per user, in time order: whether each piece opens a session, its session number and touch.

    A bucket shorter than two gaps holds at most two pieces, so this per-user
    window sees at most about two rows per active bucket of a user, however
    many events the user sends.
    """
    wu = Window.partitionBy("user_id").orderBy("_bucket", "_local")
    so_far = wu.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("_last_minute").over(wu)
    return (
        pieces.withColumn("_prev_last_minute", prev_last)
        .withColumn("_opens", F.when(prev_last.isNull() | (F.col("_first_minute") - prev_last > gap_minutes), 1).otherwise(0))
        .withColumn("_ord", F.row_number().over(wu))
        .withColumn("session_index", F.sum("_opens").over(so_far).cast("long"))
        .withColumn(
            "_t",
            F.max_by(F.struct(F.col("_s").alias("s"), F.col("_d").alias("d")), F.when(F.col("_opens") == 1, F.col("_ord"))).over(
                so_far
            ),
        )
    )


def tag_sessions(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Tag each event with its user's gap-session number, session id and the session's first touch.

    Input: raw clickstream columns (``event_id``, ``timestamp``, ``user_id``,
    ``source``, ``device`` and any others).  Rows repeating an event_id count
    once; rows with NULL user or time are left out.  Adds
    ``minutes_since_previous`` (NULL for the user's first event),
    ``session_index``, ``session_id``, ``first_source`` and ``first_device``.
    Events join their placed piece on (user, bucket, piece); the events side
    is already partitioned by (user, bucket), so only pieces move.
    """
    windowed = _windowed_events(events, gap_minutes, bucket_minutes)
    placed = _place_pieces(_pieces(windowed), gap_minutes).select(
        "user_id", "_bucket", "_local", "_prev_last_minute", "session_index", "_t"
    )
    first_in_bucket = F.col("_prev_minute").isNull()
    prev_minute = F.when(first_in_bucket, F.col("_prev_last_minute")).otherwise(F.col("_prev_minute"))
    return (
        windowed.where(~F.col("_copy"))
        .join(placed, ["user_id", "_bucket", "_local"])
        .withColumn("minutes_since_previous", (F.col("_minute") - prev_minute).cast("long"))
        .withColumn("session_id", surrogate_key("user_id", "session_index"))
        .withColumn("first_source", F.col("_t.s"))
        .withColumn("first_device", F.col("_t.d"))
        .drop(
            "_minute", "_bucket", "_copy", "_prev_minute", "_split", "_pos", "_local", "_piece_touch",
            "_prev_last_minute", "_t",
        )
    )


def number_events(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Each event's ``minutes_since_previous``, ``session_index`` and ``session_id``, from one scan and one sort.

    Gives the same numbers as ``tag_sessions`` without the session's first
    touch.  The minutes in which a user was active within a time bucket fit the
    bits of one number, so buckets are summed up without sorting events.  What
    that gives, one row per user and bucket, joins events that stay in the order
    their window needed.
    """
    if not 0 < bucket_minutes <= 64:
        raise ValueError("bucket_minutes must be from 1 to 64, the bits of a number")
    e = (
        clean_gap_events(events)
        .select("event_id", "user_id", "timestamp")
        .withColumn("_minute", epoch_minute("timestamp"))
        .withColumn("_bucket", F.floor(F.col("_minute") / F.lit(bucket_minutes)))
        .where(F.col("_bucket").isNotNull())
        .repartition("user_id", "_bucket")
    )
    w = Window.partitionBy("user_id", "_bucket").orderBy("timestamp", "event_id")
    gaps = F.when(F.col("_minute") - F.col("_prev_minute") > gap_minutes, 1).otherwise(0)
    ordered = (
        e.withColumn("_copy", F.coalesce(F.lag("event_id").over(w) == F.col("event_id"), F.lit(False)))
        .withColumn("_prev_minute", F.lag("_minute").over(w))
        .withColumn("_gaps", F.sum(gaps).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    return (
        ordered.where(~F.col("_copy"))
        .join(_place_buckets(e, gap_minutes, bucket_minutes), ["user_id", "_bucket"])
        .withColumn("minutes_since_previous", F.col("_minute") - F.coalesce("_prev_minute", "_prev_last_minute"))
        .withColumn("session_index", F.col("_index") + F.col("_gaps"))
        .withColumn("session_id", surrogate_key("user_id", "session_index"))
        .select("event_id", "user_id", "timestamp", "minutes_since_previous", "session_index", "session_id")
    )


def _place_buckets(e: DataFrame, gap_minutes: int, bucket_minutes: int) -> DataFrame:
    """Per user and bucket: the last active minute before it, and the number of the session its first event is in."""
    bit = F.col("_minute") - F.col("_bucket") * F.lit(bucket_minutes)
    active = F.filter(F.sequence(F.lit(0), F.lit(bucket_minutes - 1)), lambda i: F.getbit("_active", i) == 1)
    buckets = (
        e.groupBy("user_id", "_bucket")
        .agg(
            F.min("_minute").alias("_first_minute"),
            F.max("_minute").alias("_last_minute"),
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))).alias("_active"),
            F.expr("count(event_id, timestamp)").alias("_events"),
        )
        # True of every bucket.  It keeps the columns the same as on the events' own side, so Spark reuses their scan and shuffle.
        .where(F.col("_events") > 0)
        .withColumn("_minutes", active)
        .withColumn("_splits", F.size(F.filter("_minutes", lambda m, i: m - F.get("_minutes", i - 1) > gap_minutes)))
    )
    wu = Window.partitionBy("user_id").orderBy("_bucket")
    opens = F.when(F.col("_first_minute") - F.col("_prev_last_minute") <= gap_minutes, 0).otherwise(1)
    so_far = F.sum(opens + F.col("_splits")).over(wu.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return buckets.withColumn("_prev_last_minute", F.lag("_last_minute").over(wu)).select(
        "user_id", "_bucket", "_prev_last_minute", (so_far - F.col("_splits")).alias("_index")
    )


def fact_sessions(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """The session mart from 30-minute inactivity sessions (see module doc).

    Built from session pieces so the events are shuffled and sorted once: one
    ordered window pass per (user, bucket) cuts events into pieces, a grouped
    aggregate sums each piece (first touch among the grouping keys, so the
    aggregation is hash-based), a per-user window over the few pieces numbers
    the sessions, and a last grouped aggregate adds up each session's pieces.
    """
    return numbered_sessions(events, gap_minutes, bucket_minutes).select(*SESSION_COLUMNS)


def numbered_sessions(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """The session mart's rows plus ``session_index`` (the session's 1-based number for its user)."""
    placed = _place_pieces(_pieces(_windowed_events(events, gap_minutes, bucket_minutes)), gap_minutes)
    # Every piece of a session carries the session's touch, so it is a grouping key, not an aggregate.
    agg = placed.groupBy("user_id", "session_index", F.col("_t.s").alias("traffic_source"), F.col("_t.d").alias("device")).agg(
        F.min("session_start_at").alias("session_start_at"),
        F.max("session_end_at").alias("session_end_at"),
        *[F.sum(c).cast("long").alias(c) for c in ("events_count", "page_views", "add_to_carts", "checkouts", "orders")],
    )
    return _finish_sessions(agg).withColumn("session_id", surrogate_key("user_id", "session_index"))


#: A session without its number, and the id of its first event.
PARTIAL_COLUMNS = [*(c for c in SESSION_COLUMNS if c != "session_id"), "first_event_id"]


def partial_sessions(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Sessions of some of the events, numbered among themselves, that ``join_sessions`` can join to others."""
    # The first event's id travels with its source.
    touch = F.struct(F.col("source"), F.col("event_id"))
    packed = events.withColumn("source", touch).withColumn("user_id", packed_id("user_id"))
    found = numbered_sessions(packed, gap_minutes, bucket_minutes)
    return (
        found.withColumn("user_id", unpacked_id("user_id"))
        .withColumn("first_event_id", F.col("traffic_source.event_id"))
        .withColumn("traffic_source", F.col("traffic_source.source"))
        .select("session_index", *PARTIAL_COLUMNS)
    )


def join_sessions(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Join each user's sessions that lie no more than the gap apart or overlap, and number the results.

    Sessions of different events join to the sessions of all those events.
    """
    w = Window.partitionBy("user_id").orderBy("session_start_at", "first_event_id")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_minute = F.max(epoch_minute("session_end_at")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    first = F.struct("traffic_source", "device", "first_event_id")
    placed = (
        parts.withColumn("_opens", F.when(epoch_minute("session_start_at") - last_minute <= gap_minutes, 0).otherwise(1))
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("session_index", F.sum("_opens").over(so_far))
        .withColumn("_first", F.max_by(first, F.when(F.col("_opens") == 1, F.col("_pos"))).over(so_far))
    )
    # Every part of a session carries the session's first touch, so it is a grouping key, not an aggregate.
    keys = [F.col(f"_first.{c}").alias(c) for c in ("traffic_source", "device", "first_event_id")]
    return (
        placed.groupBy("user_id", "session_index", *keys)
        .agg(
            F.min("session_start_at").alias("session_start_at"),
            F.max("session_end_at").alias("session_end_at"),
            *[F.sum(c).alias(c) for c in ("events_count", "page_views", "add_to_carts", "checkouts")],
            F.max("is_converted").alias("is_converted"),
        )
        .withColumn("duration_seconds", epoch_second("session_end_at") - epoch_second("session_start_at"))
        .select("session_index", *PARTIAL_COLUMNS)
    )


def fact_sessions_from_raw_ids(events: DataFrame) -> DataFrame:
    """The session mart keyed by the tracker's raw session id and the user.

    Rows repeating an event_id count once; rows with a NULL session id, user or
    time are left out.  A raw id shared by two users gives two sessions.  No gap
    rule applies.  First touch is the source and device of the earliest event by
    (timestamp, event_id), NULLs kept.
    """
    e = (
        events.where(
            F.col("session_id").isNotNull() & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
        )
        .dropDuplicates(["event_id"])
    )
    touch = F.min_by(F.struct(F.col("source").alias("s"), F.col("device").alias("d")), F.struct("timestamp", "event_id"))
    agg = e.groupBy("session_id", "user_id").agg(*_session_measures(), touch.alias("_touch"))
    return (
        _finish_sessions(agg)
        .withColumn("traffic_source", F.col("_touch.s"))
        .withColumn("device", F.col("_touch.d"))
        .select(*SESSION_COLUMNS)
    )


def build_sessions(events: DataFrame, session_key: str = "gap", gap_minutes: int = 30) -> DataFrame:
    """The session mart: ``"gap"`` for 30-minute inactivity sessions, ``"source"`` for the tracker's raw ids."""
    if session_key == "gap":
        return fact_sessions(events, gap_minutes)
    if session_key == "source":
        return fact_sessions_from_raw_ids(events)
    raise ValueError(f"session_key must be 'gap' or 'source', not {session_key!r}")


def session_stage_flags(numbered: DataFrame) -> DataFrame:
    """Per gap session: 0/1 flags for cart, checkout and purchase events, and the number of orders."""

    def flag(count: str):
        return F.when(F.col(count) > 0, 1).otherwise(0).cast("int")

    return numbered.select(
        "session_id",
        flag("add_to_carts").alias("has_cart"),
        flag("checkouts").alias("has_checkout"),
        flag("orders").alias("has_purchase"),
        "orders",
    )


def events_with_session_first_touch(tagged: DataFrame) -> DataFrame:
    """Every event of a gap session with the session's first-touch source and device."""
    return tagged.select("event_id", "session_id", "first_source", "first_device")


def event_session_tags(tagged: DataFrame) -> DataFrame:
    """Every event with its minute gap to the user's previous event, session number and id."""
    return tagged.select(
        "event_id",
        "user_id",
        F.col("timestamp").alias("event_at"),
        "minutes_since_previous",
        "session_index",
        "session_id",
    )
