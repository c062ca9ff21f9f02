"""Stream-stream joins that match each event to its first response within a timeout.

A watermarked outer join pairs the two streams. It keeps only recent state and emits events that
are still unmatched at their timeout. Two kinds of event bypass it: late events, which it would
drop, and events with a hot key, which would cause a many-to-many join explosion. These, and any
events that could match them, fall back to an as-of join over the surrounding days of an event
archive. The result keeps the earliest response, regardless of which path found it or when.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import day_of, elapsed
from lendlake.operators.joins import lookup_join, prefilter
from lendlake.operators.ordered import asof_join
from lendlake.operators.picks import MergeRule, Pick
from lendlake.plans.decisions.caps import NO_BUREAU_POLICY
from lendlake.plans.ingest.bureau import parse_bureau_records
from lendlake.sources.folders import materialize, drop_scratch_tables
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec
from lendlake.streaming.progress import observe_lag
from lendlake.streaming.relay import Relay
from lendlake.streaming.runner import run_stream

# Hot-key threshold per key, slot and batch. A slot is a time bucket as long as the timeout.
MAX_EVENTS_PER_SLOT = 32


@dataclass(frozen=True)
class StreamJoinSpec:
    """The timeout, matching rules and output table of a stream-stream join.

    ``limit`` is the timeout, and ``strictly_later`` excludes responses with the same timestamp.
    An event is late if it is ``grace`` behind the latest one. ``columns`` are expressions over
    ``waiter``, ``key``, ``at``, ``answer`` and ``answered_at``; the first is the table's key.
    """

    name: str
    limit: timedelta
    grace: timedelta
    strictly_later: bool
    table_name: str
    columns: dict[str, str]

    @property
    def micros(self) -> int:
        return self.limit // timedelta(microseconds=1)

    @property
    def in_time(self) -> str:
        latency_micros = "unix_micros(answered_at) - unix_micros(at)"
        return f"{latency_micros} BETWEEN {int(self.strictly_later)} AND {self.micros}"

    @property
    def table(self) -> TableSpec:
        key, *values = self.columns
        return TableSpec(
            self.table_name, (key,), merge=MergeRule(Pick(("rank",), tuple(values)))
        )

    @property
    def timeouts(self) -> TableSpec:
        """The table that logs each timed-out request once, even if a response arrives later."""
        return TableSpec(f"{self.table_name}_timeouts")

    def rows(self, pairs_df: DataFrame) -> DataFrame:
        """Return one output row per request, using its earliest response if it has any."""
        ranked_df = pairs_df.selectExpr(
            *(f"{expr} AS {name}" for name, expr in self.columns.items()),
            "struct(answer IS NULL AS unanswered, answered_at, answer) AS rank",
        )
        return self.table.merge.apply(ranked_df, self.table.key)


FRAUD_CALLS = StreamJoinSpec(
    "fraud_calls",
    limit=timedelta(seconds=3),
    grace=timedelta(minutes=10),
    strictly_later=False,
    table_name="silver/fraud_calls",
    columns={
        "request_object_id": "waiter",
        "decision_id": "key",
        "requested_at": "at",
        "response_object_id": "answer",
        "latency_ms": elapsed("at", "answered_at", timedelta(milliseconds=1)),
        "fraud_present": "answer IS NOT NULL",
    },
)
BUREAU_ARRIVALS = StreamJoinSpec(
    "bureau_arrivals",
    limit=timedelta(days=7),
    grace=timedelta(days=2),
    strictly_later=True,
    table_name="gold/reassessment_queue",
    columns={
        "decision_id": "waiter",
        "state": "IF(answer IS NULL, 'unmatched', 'triggered')",
        "trigger_object_id": "answer",
        "arrived_at": "answered_at",
    },
)


class _StreamJoiner:
    def __init__(self, lake: Lake, spec: StreamJoinSpec):
        self._wait = spec
        self._table = lake.stored(spec.table)
        self._timeouts = lake.stored(spec.timeouts)
        self._archive = lake.stored(
            TableSpec(f"archive/{spec.name}", partition_by=("day",))
        )
        self._detours = lake.stored(TableSpec(f"state/{spec.name}_detours"))
        self._relay = Relay(
            lake, f"{spec.name}_join", spec.grace, self._join, self._record
        )

    def route(self, batch_df: DataFrame, batch: str) -> None:
        """Store new requests and route events to the streaming join or the as-of join fallback."""
        events_df = self._archive.append(
            batch_df.selectExpr("*", f"{day_of('at')} AS day"), batch
        )
        slot_expr = f"floor(unix_micros(at) / {self._wait.micros}BD)"
        slotted_df = events_df.selectExpr(
            "* EXCEPT (day)", f"bigint({slot_expr}) AS slot"
        )
        is_late = self._relay.is_late("at")
        routed_df = materialize(
            lookup_join(
                slotted_df, self._near_detours(slotted_df), ["key", "slot"]
            ).selectExpr(
                *slotted_df.columns,
                f"key IS NOT NULL AND NOT {is_late} AND bypassed IS NOT TRUE AS joins",
                f"key IS NOT NULL AND ({is_late} OR bypassed IS NOT NULL) AS looks_up",
            )
        )
        pairs_df = routed_df.filter("waiter IS NOT NULL").selectExpr(
            "waiter", "key", "at", "answer", "timestamp(NULL) AS answered_at"
        )
        if (nearby_df := self._around(routed_df.filter("looks_up"))) is not None:
            pairs_df = pairs_df.unionByName(
                self._answered(nearby_df.filter("waiter IS NOT NULL"), nearby_df)
            )
        self._table.upsert(self._wait.rows(pairs_df), batch)
        self._relay.send(
            routed_df.filter("joins OR waiter IS NOT NULL").drop("looks_up"), batch
        )
        drop_scratch_tables(routed_df)

    def _near_detours(self, events_df: DataFrame) -> DataFrame:
        """Return each key's slots that ``bypassed`` the streaming join, plus the adjacent slots.

        A slot is evicted from state once any event that could match one of its own would be late.
        """
        is_hot_or_late = (
            f"count(*) > {MAX_EVENTS_PER_SLOT} OR {self._relay.is_late('min(at)')}"
        )
        slots_df = events_df.groupBy("key", "slot").agg(
            F.expr(f"{is_hot_or_late} AS irregular")
        )
        bypassed_df = slots_df.filter("irregular AND key IS NOT NULL").drop("irregular")
        if self._detours.exists():
            bypassed_df = bypassed_df.union(self._detours.read()).distinct()
        is_expired = f"(slot + 2) * {self._wait.micros} <= {self._relay.horizon}"
        active_df = self._detours.replace(
            bypassed_df.filter(f"({is_expired}) IS NOT TRUE")
        )
        adjacent_df = active_df.selectExpr(
            "key", "slot centre", "explode(sequence(slot - 1, slot + 1)) slot"
        )
        return adjacent_df.groupBy("key", "slot").agg(
            F.expr("bool_or(slot = centre) AS bypassed")
        )

    def _join(self, events_df: DataFrame) -> DataFrame:
        """Left join requests to responses. Bypassed requests get a salted slot, only to time out."""
        requests_df = events_df.filter("waiter IS NOT NULL").selectExpr(
            "waiter", "key", "at", "clock", "IF(joins, slot, xxhash64(waiter)) AS slot"
        )
        responses_df = events_df.filter("answer IS NOT NULL").selectExpr(
            "answer",
            "key answer_key",
            "clock answered_at",
            "explode(array(slot - 1, slot)) reach",
        )
        timeout = f"INTERVAL {self._wait.micros} MICROSECONDS"
        join_condition = f"""key = answer_key AND slot = reach
                       AND answered_at >= clock AND answered_at <= clock + {timeout}"""
        pairs_df = requests_df.join(
            responses_df, F.expr(f"{join_condition} AND {self._wait.in_time}"), "left"
        )
        return pairs_df.select("waiter", "key", "at", "answer", "answered_at")

    def _record(self, pairs_df: DataFrame, batch: str) -> None:
        if not (matched_df := pairs_df.filter("answer IS NOT NULL")).isEmpty():
            self._table.upsert(self._wait.rows(matched_df), batch)
        expired_df = pairs_df.filter("answer IS NULL")
        if (nearby_df := self._around(expired_df)) is not None:
            unmatched_df = expired_df.join(
                self._answered(expired_df, nearby_df), "waiter", "left_anti"
            )
            self._timeouts.append(self._wait.rows(unmatched_df).drop("rank"), batch)

    def _around(self, events_df: DataFrame) -> DataFrame | None:
        """Return the archived events that could match ``events_df``, or None if it is empty."""
        min_ts, max_ts = events_df.agg(
            *exprs("unix_micros(min(at))", "unix_micros(max(at))")
        ).first()
        if min_ts is None:
            return None
        timeout = self._wait.micros
        start = f"timestamp_micros({min_ts - timeout})"
        end = f"timestamp_micros({max_ts + timeout})"
        partition_filter = f"day >= {day_of(start)} AND day <= {day_of(end)}"
        archived_df = self._archive.read().filter(
            f"{partition_filter} AND at >= {start} AND at <= {end}"
        )
        return prefilter(archived_df, events_df, "key")

    def _answered(self, requests_df: DataFrame, archived_df: DataFrame) -> DataFrame:
        nearest_df = asof_join(
            requests_df.select("waiter", "key", "at"),
            archived_df.filter("answer IS NOT NULL").selectExpr(
                "key", "at AS answered_at", "answer"
            ),
            on=["key"],
            row_id="waiter",
            row_time="at",
            mark_time="answered_at",
            forward=True,
            strict=self._wait.strictly_later,
        )
        return nearest_df.filter(self._wait.in_time)


def join_events_to_responses(
    lake: Lake,
    spec: StreamJoinSpec,
    requests_df: DataFrame,
    responses_df: DataFrame,
    interval: str | None,
) -> DataFrame:
    """Keep one row per request ``(key, at, waiter)`` with its first response ``(key, at, answer)``.

    A request is stored immediately as unmatched, then updated whenever an earlier response is found.
    """
    events_df = observe_lag(
        lake, requests_df.unionByName(responses_df, allowMissingColumns=True), "at"
    )
    result_df = run_stream(
        lake,
        spec.name,
        events_df,
        _StreamJoiner(lake, spec).route,
        spec.table,
        interval,
    )
    return result_df.select(*spec.columns)


def stream_fraud_pairing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Pair each fraud request with the first response within three seconds, or report a timeout."""
    lake = Lake(spark, input_dir, output_dir)

    def read_events(source: str, id_col: str) -> DataFrame:
        objects_df = lake.stream("bronze_objects", files_per_batch).filter(
            f"source = {literal(source)}"
        )
        return objects_df.selectExpr(
            "external_id AS key", "received_at AS at", f"object_id AS {id_col}"
        )

    requests_df = read_events("fraud_req", "waiter")
    responses_df = read_events("fraud_res", "answer")
    return join_events_to_responses(
        lake, FRAUD_CALLS, requests_df, responses_df, interval
    )


def stream_bureau_arrivals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Queue a no-bureau approval for reassessment when its report arrives within seven days."""
    lake = Lake(spark, input_dir, output_dir)
    approvals_df = lake.stream("decisions", files_per_batch).filter(
        f"decision_status = 'approved' AND policy_code = {literal(NO_BUREAU_POLICY)}"
    )
    national_ids_df = lake.table("known_customers").select(
        "customer_key", "emirates_id"
    )
    pending_df = lookup_join(
        approvals_df, national_ids_df, ["customer_key"]
    ).selectExpr("emirates_id AS key", "requested_at AS at", "decision_id AS waiter")
    files_df = lake.stream("bronze_objects", files_per_batch).filter("source = 'aecb'")
    reports_df = (
        parse_bureau_records(files_df)
        .filter("error IS NULL")
        .selectExpr("emirates_id AS key", "received_at AS at", "object_id AS answer")
    )
    return join_events_to_responses(
        lake, BUREAU_ARRIVALS, pending_df, reports_df, interval
    )
