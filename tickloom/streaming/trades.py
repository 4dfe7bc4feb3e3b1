"""Streaming jobs that monitor trades as they are booked.

Trades can be booked days late, so these jobs use no watermark and never drop late rows. The short
trade counts keep one row of state per login. The other jobs keep their state in partitioned
tables, and each batch reads back only the affected partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    HOUR,
    floor_div,
    explode_buckets,
    to_micros,
    ntz_to_micros,
)
from tickloom.operators.joins import join_summary
from tickloom.operators.trades.account_pairs import (
    ACCOUNT_PAIR_KEYS,
    BUCKET_KEYS,
    episodes,
    get_first_episodes,
    bucket_openings,
    sum_by_side,
)
from tickloom.operators.trades.holds import is_short, count_short_trades
from tickloom.operators.trades.marks import exclude_marked, filter_unmarked_trades
from tickloom.operators.trades.openings import (
    select_mt4_openings,
    filter_pairable,
    select_unmarked_openings,
    with_micros,
)
from tickloom.operators.trades.opposite_pairs import opposite_pairs
from tickloom.operators.trades.positions import opens_and_closes, period_bound_aggs
from tickloom.rules import BUCKET_SECONDS, PAIR_THRESHOLD, PAIR_WINDOW_SECONDS
from tickloom.sources.inputs import TradeLogs
from tickloom.sources.scratch import materialize_with_metric, scratch_scope
from tickloom.sources.stores import MonitorStore
from tickloom.sources.table import Table
from tickloom.streaming.runner import aggregate_into, for_each_batch

# Number of leading bits shared by the position IDs in a range, and minimum low bits it spans.
RANGE_LEADING_BITS, RANGE_LOW_BITS = 8, 20

_HOURS_PER_DAY = 24
_POSITION_KEYS = ["positionid", "login", "id_range"]


def stream_short_counts(
    trades: DataFrame, marks: DataFrame, store: MonitorStore, every: str | None = None
) -> StreamingQuery:
    """Maintain a running count of unmarked short MT4 trades per login."""
    counts = count_short_trades(filter_unmarked_trades(trades, marks))
    return aggregate_into(
        counts, store.short_counts, store.checkpoint("short_counts"), every
    )


def stream_positions(
    deals: DataFrame, marks: DataFrame, store: MonitorStore, every: str | None = None
) -> StreamingQuery:
    """Aggregate deals into unmarked MT5 positions, upserting each position as its deals arrive.

    The table is the only state. Each batch reads the affected ID range partitions and writes only
    the positions in that batch.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        positions = (
            opens_and_closes(batch_df)
            .filter("positionid IS NOT NULL")
            .groupBy("positionid", "login")
            .agg(*period_bound_aggs(), F.count("*").alias("deals"))
        )
        incoming, id_ranges = materialize_with_metric(
            exclude_marked(positions, marks, "positionid").withColumn(
                "id_range", _id_range()
            ),
            "arrived-positions",
            F.collect_set("id_range"),
        )
        existing = store.positions.read(partitions=id_ranges, extras=True).drop(
            "is_short"
        )
        updated = (
            incoming.unionByName(existing.join(incoming, "positionid", "left_semi"))
            .groupBy(*_POSITION_KEYS)
            .agg(
                F.min("open_time").alias("open_time"),
                F.max("close_time").alias("close_time"),
                F.sum("deals").alias("deals"),
            )
        )
        store.positions.upsert(
            updated.withColumn("is_short", is_short().eqNullSafe(True)), label
        )

    return for_each_batch(deals, store.checkpoint("positions"), process_batch, every)


def stream_pairs(
    trades: DataFrame,
    marks: DataFrame,
    store: MonitorStore,
    every: str | None = None,
    window_seconds: float = PAIR_WINDOW_SECONDS,
) -> StreamingQuery:
    """Append each opposite pair of unmarked MT4 trades as soon as both trades have arrived."""
    window_micros = to_micros(window_seconds)
    window_hours = explode_buckets(
        f"at - {window_micros}", f"at + {window_micros}", HOUR
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        openings = filter_pairable(
            select_mt4_openings(filter_unmarked_trades(batch_df, marks))
        )
        store.seen_openings.append(_add_hour_and_day(openings, "open_time"), label)
        incoming = store.seen_openings.read_label(label)
        hours = with_micros(incoming, at="open_time").select(window_hours.alias("hour"))
        history = _filter_history_by_hours(store.seen_openings, hours, before=label)
        matched = _filter_by_matching_keys(history, incoming, ["login", "symbol"])
        candidates = incoming.selectExpr("*", "true AS is_new").unionByName(
            matched.selectExpr("*", "false AS is_new")
        )
        pairs = opposite_pairs(candidates, window_seconds, involving="is_new")
        column_mapping = {"trade_id1": "ticket1", "trade_id2": "ticket2"}
        store.opposite_pairs.append(pairs.withColumnsRenamed(column_mapping), label)

    return for_each_batch(
        trades, store.checkpoint("opposite_pairs"), process_batch, every
    )


def stream_alerts(
    logs: TradeLogs,
    store: MonitorStore,
    every: str | None = None,
    bucket_seconds: float = BUCKET_SECONDS,
    threshold: int = PAIR_THRESHOLD,
) -> StreamingQuery:
    """Upsert one alert per account pair, for its first episode, once that time bucket has closed.

    The trades and deals in `logs` are streaming DataFrames. A bucket closes when an opening for a
    later bucket arrives, or when `flush_open_buckets` is called. With input in event-time order,
    each alert is written once and is final. A late opening reopens its bucket and updates any alert
    whose count or first bucket it changes.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        side_counts = sum_by_side(bucket_openings(batch_df, bucket_seconds))
        store.seen_activity.append(_add_hour_and_day(side_counts, "time_bucket"), label)
        incoming = store.seen_activity.read_label(label).select(*BUCKET_KEYS)
        bucket_start = ntz_to_micros("time_bucket")
        pending, latest_start = materialize_with_metric(
            incoming.union(store.open_buckets.read()).distinct(),
            "waiting-buckets",
            F.max(bucket_start),
        )
        _upsert_alerts(
            pending.filter(bucket_start < F.lit(latest_start)), store, threshold, label
        )
        store.open_buckets.replace(
            pending.filter(bucket_start == F.lit(latest_start)), label
        )

    return for_each_batch(
        select_unmarked_openings(logs), store.checkpoint("alerts"), process_batch, every
    )


def flush_open_buckets(store: MonitorStore, threshold: int = PAIR_THRESHOLD) -> None:
    """Emit alerts for the latest, still open bucket once the input has ended. Idempotent."""
    with scratch_scope():
        _upsert_alerts(store.open_buckets.read(), store, threshold)


def _upsert_alerts(
    closed: DataFrame, store: MonitorStore, threshold: int, label: str = ""
) -> None:
    activity = _filter_history_by_hours(
        store.seen_activity, _add_hour_and_day(closed, "time_bucket")
    )
    alerts = get_first_episodes(
        episodes(_filter_by_matching_keys(activity, closed, BUCKET_KEYS), threshold)
    )
    rank = "struct(time_bucket, symbol, -pair_count AS fewer)"
    existing = store.alerts.read().selectExpr(*ACCOUNT_PAIR_KEYS, f"{rank} AS raised")
    updates = alerts.join(existing, ACCOUNT_PAIR_KEYS, "left").filter(
        f"raised IS NULL OR {rank} < raised"
    )
    store.alerts.upsert(updates, label)


def _id_range() -> Column:
    """Return the lower bound of the range that contains `positionid`.

    Range width grows with ID magnitude, so there are at most a few thousand partitions.
    """
    bit_length = "length(bin(positionid ^ shiftright(positionid, 63)))"
    low_bits = f"greatest({RANGE_LOW_BITS}, {bit_length} - {RANGE_LEADING_BITS})"
    return F.expr(f"shiftleft(shiftright(positionid, {low_bits}), {low_bits})")


def _add_hour_and_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add `hour` and `day` columns, counted from the epoch to the wall-clock `time_col`."""
    with_hour = with_micros(df, at=time_col).withColumn("hour", floor_div("at", HOUR))
    return with_hour.withColumn("day", floor_div("hour", _HOURS_PER_DAY))


def _filter_history_by_hours(
    table: Table, hours: DataFrame, before: str | None = None
) -> DataFrame:
    """Read the day partitions of `table` that contain an `hour` in `hours`.

    The last day is read only from its earliest requested hour onward. The collect is bounded to one
    row per calendar day.
    """
    by_day = hours.groupBy(floor_div("hour", _HOURS_PER_DAY)).agg(F.min("hour"))
    min_hour_by_day = dict(by_day.collect())
    last_day, min_hour = max(min_hour_by_day.items(), default=(0, 0))
    df = table.read(before, partitions=list(min_hour_by_day))
    return df.filter(f"hour < {last_day * _HOURS_PER_DAY} OR hour >= {min_hour}")


def _filter_by_matching_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    return join_summary(
        df, keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
