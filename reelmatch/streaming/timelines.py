"""Streaming jobs in which late data can change the results for adjacent rows in event time.

Keyed state would hold a hot URL's entire history in one value, and a stream-stream join would pair
all its requests with all its fetches. These jobs instead append their narrow input to a log table,
sort the range affected by each micro-batch, and upsert the results that changed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.films import score_value
from reelmatch.functions.urls import search_url
from reelmatch.operators.keyed import newest
from reelmatch.operators.ordered import as_of_join, order_within_keys
from reelmatch.profiles import STORED_SITE, SearchProfile
from reelmatch.schemas import HTTP_OK, DETAIL_ORDER
from reelmatch.scratch import materialize
from reelmatch.sinks.logs import KeyedLog
from reelmatch.sinks.tables import KeyedTable
from reelmatch.streaming.job import StreamJob

_EVENT_SCHEMA = (
    "url string, time timestamp_ntz, id bigint, is_request boolean, batch_no bigint"
)
_PAIR_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, page_id bigint, fetched_at timestamp_ntz,"
    " batch_no bigint"
)
_DETAIL_SCHEMA = "detail_id bigint, detail_url string, captured_at timestamp_ntz"
_SCORE_SCHEMA = f"{_DETAIL_SCHEMA}, score int, batch_no bigint"
_ALERT_SCHEMA = (
    f"{_DETAIL_SCHEMA}, old_score int, new_score int, stands boolean, batch_no bigint"
)


def _time_bounds(batch_df: DataFrame, time_col: str) -> tuple[Column, ...]:
    """Return the batch's min and max `time_col` as literals, so that log scans can skip files."""
    bounds = batch_df.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    return tuple(F.lit(bound).cast("timestamp_ntz") for bound in bounds)


class AwaitedPages(StreamJob):
    """Joins each request to the next successful fetch of its search page, writing to `pairs`.

    A fetch matches requests for its URL made up to `max_wait` before it. `page_id` is null while
    a request is unmatched.
    """

    def __init__(
        self,
        requests: DataFrame,
        fetches: DataFrame,
        output_dir: str,
        max_wait: timedelta = timedelta(days=7),
        profile: SearchProfile = STORED_SITE,
    ):
        request_events = requests.where(F.col("movie_name").isNotNull()).select(
            search_url("movie_name", profile.search_prefix).alias("url"),
            F.col("requested_at").alias("time"),
            F.col("request_id").alias("id"),
            F.lit(True).alias("is_request"),
        )
        is_successful_search = (F.col("http_status") == HTTP_OK) & F.col(
            "url"
        ).startswith(profile.search_prefix)
        fetch_events = fetches.where(is_successful_search).select(
            "url", "fetched_at", "page_id", F.lit(False)
        )
        super().__init__(request_events.union(fetch_events), output_dir)
        self.patience = max_wait
        self.events = KeyedLog(self.spark, f"{output_dir}/events", _EVENT_SCHEMA, "url")
        self.pairs = KeyedTable(
            self.spark,
            f"{output_dir}/pairs",
            _PAIR_SCHEMA,
            keys=["request_id"],
            order=["batch_no"],
        )

    def commit(self, batch_df: DataFrame, batch_no: int, label: str) -> None:
        self.events.append(
            batch_df.distinct().withColumn("batch_no", F.lit(batch_no)), label
        )
        joined_df = self._with_serving_fetch(self._events_around(batch_df))
        is_changed = (F.col("batch_no") == batch_no) | (
            F.col("fetch.batch_no") == batch_no
        )
        updates_df = joined_df.where(is_changed).select(
            F.col("id").alias("request_id"),
            F.col("time").alias("requested_at"),
            F.col("fetch.id").alias("page_id"),
            F.col("fetch.time").alias("fetched_at"),
            F.lit(batch_no).alias("batch_no"),
        )
        self.pairs.merge(updates_df, label)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("batch_no")

    def _events_around(self, batch_df: DataFrame) -> DataFrame:
        """Return the logged events for the batch's URLs within `self.patience` of its time range."""
        min_time, max_time = _time_bounds(batch_df, "time")
        in_range = F.col("time").between(
            min_time - self.patience, max_time + self.patience
        )
        return materialize(self.events.of_keys(batch_df).where(in_range))

    def _with_serving_fetch(self, events: DataFrame) -> DataFrame:
        """Return the requests in `events` with their matching `fetch`, which is null if unmatched."""
        requests = events.where("is_request")
        fetches = events.where(~F.col("is_request"))
        # Reverse the time and id order so that the backward as-of join finds each request's next fetch.
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        reverse_order = (epoch - F.col("time"), F.bitwise_not("id"))
        joined_df = as_of_join(
            requests, fetches, "url", reverse_order, reverse_order, name="fetch"
        )
        within_max_wait = F.col("fetch.time") <= F.col("time") + self.patience
        return joined_df.withColumn("fetch", F.when(within_max_wait, F.col("fetch")))


class ScoreAlerts(StreamJob):
    """Maintains the `alerts` table of readings whose critic score changed by at least `min_delta`.

    Late readings are ordered by event time, which may raise or retract the next reading's alert.
    """

    def __init__(self, details: DataFrame, output_dir: str, min_delta: int = 5):
        score = score_value("critic_score").alias("score")
        readings = details.where("gate_ok").select("detail_url", *DETAIL_ORDER, score)
        super().__init__(readings.where(F.col("score").isNotNull()), output_dir)
        self.min_jump = min_delta
        self.readings = KeyedLog(
            self.spark, f"{output_dir}/readings", _SCORE_SCHEMA, "detail_url"
        )
        self.alerts = KeyedTable(
            self.spark,
            f"{output_dir}/alerts",
            _ALERT_SCHEMA,
            keys=["detail_id"],
            order=["batch_no"],
        )

    def commit(self, batch_df: DataFrame, batch_no: int, label: str) -> None:
        self.readings.append(
            batch_df.distinct().withColumn("batch_no", F.lit(batch_no)), label
        )
        meets_threshold = (
            F.abs(F.col("score") - F.col("previous.score")) >= self.min_jump
        )
        # Upsert an existing reading with a new predecessor even below the threshold, to retract its alert.
        needs_upsert = F.when(F.col("is_new"), meets_threshold).otherwise(
            F.col("previous.is_new")
        )
        updates_df = self._steps_around(batch_df, batch_no).where(needs_upsert)
        alert_columns = {
            "old_score": F.col("previous.score"),
            "new_score": F.col("score"),
            "stands": meets_threshold,
            "batch_no": F.lit(batch_no),
        }
        self.alerts.merge(updates_df.withColumns(alert_columns), label)

    def result(self) -> DataFrame:
        return self.alerts.read().where("stands").drop("stands", "batch_no")

    def _steps_around(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Return readings for the batch's films since its earliest time, each with its `previous` reading."""
        history_df = self.readings.of_keys(batch_df)
        min_time, _ = _time_bounds(batch_df, "captured_at")
        recent_df = history_df.where(F.col("captured_at") >= min_time)
        earlier_df = history_df.where(F.col("captured_at") < min_time)
        affected_df = recent_df.union(newest(earlier_df, ["detail_url"], DETAIL_ORDER))
        is_new = F.min("batch_no") == batch_no
        deduped_df = affected_df.groupBy("detail_url", *DETAIL_ORDER, "score").agg(
            is_new.alias("is_new")
        )
        ordered = order_within_keys(
            deduped_df, ["detail_url"], DETAIL_ORDER, sized_like=recent_df
        )
        return ordered.with_previous("previous", "score", "is_new").rows
