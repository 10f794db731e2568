"""Streaming jobs that process history log lines sent by running games.

A message is ``(message_id, game_name, sent_at, received_at, line)``. It may arrive days late or
more than once, and a null line is a keep-alive. Jobs that count or append first deduplicate by
message ID. Jobs that keep only a maximum or minimum are unaffected by duplicates, so they need no
deduplication state.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cogledger.functions.kinds import is_fact_type
from cogledger.model import COUNTER_TYPES, FORCE_KEY, MATERIAL_TYPES, SIDES, STOCK_KEY
from cogledger.operators import parsing, research
from cogledger.operators.balances import join_inputs_outputs
from cogledger.operators.counters import readings
from cogledger.operators.sizing import lookup, checkpoint_with_size, checkpoint_rows
from cogledger.sources.store import KeyedTable, Store
from cogledger.streaming.job import StreamJob

_LATE_AFTER_MINUTES = 10
_SESSION_GAP_MINUTES = 30


class LiveFacts(StreamJob):
    """Parse deduplicated messages and store their facts, plus any rejections and their reasons."""

    SCHEMAS = {
        "facts": (
            "message_id bigint, field_no int, game_name string, received_at timestamp_ntz, "
            "force string, ig_date string, ig_tick bigint, data_type string, data_subtype string, "
            "data_name string, value string"
        ),
        "rejections": (
            "message_id bigint, game_name string, received_at timestamp_ntz, line string, "
            "token string, reason string"
        ),
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(Store(spark, root, self.SCHEMAS))

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_messages(_drop_null_lines(stream))

    def write(self, batch: DataFrame, label: str) -> None:
        parsed = parsing.parse_logs(checkpoint_rows(batch))
        self.store.commit(label, facts=parsed.facts, rejections=parsed.rejections)

    def result(self) -> DataFrame:
        return self.store.table("facts")


class LiveBalances(StreamJob):
    """Append a balance once both its input and output have arrived, with no time bound.

    Inputs and outputs are stored in a table rather than in stream-stream join state, which cannot
    split a skewed key across partitions.
    """

    KEY = (*STOCK_KEY, "ig_tick")
    _MOMENT = "game_name string, force string, ig_tick bigint, data_type string, data_name string"
    SCHEMAS = {
        "sides": f"{_MOMENT}, data_subtype string, message_id bigint, value string",
        "balances": (
            f"{_MOMENT}, input_message_id bigint, output_message_id bigint, input string, "
            "output string, stock double"
        ),
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(Store(spark, root, self.SCHEMAS))

    def transform(self, stream: DataFrame) -> DataFrame:
        facts = parsing.parse_logs(
            _deduplicate_messages(_drop_null_lines(stream))
        ).facts
        sides = facts.filter(is_fact_type(COUNTER_TYPES, SIDES))
        return sides.select(*self.KEY, "data_subtype", "message_id", "value")

    def write(self, batch: DataFrame, label: str) -> None:
        new_sides = checkpoint_rows(batch)
        keys = new_sides.select(*self.KEY).distinct()
        stored_sides = self.store.table("sides")
        old_sides = checkpoint_rows(
            lookup(stored_sides, keys, self.KEY, "left_semi", spread_by=["message_id"])
        )
        # Incremental join: match new inputs with all outputs, and old inputs with new outputs only.
        is_input = F.col("data_subtype") == "INPUT"
        sides = (
            new_sides.withColumn("input_is_new", F.lit(True))
            .unionByName(
                new_sides.filter(~is_input).withColumn("input_is_new", F.lit(False))
            )
            .unionByName(old_sides.withColumn("input_is_new", ~is_input))
        )
        balances = join_inputs_outputs(
            sides, COUNTER_TYPES, [*self.KEY, "input_is_new"], ["message_id"]
        )
        self.store.commit(label, sides=new_sides, balances=balances)

    def result(self) -> DataFrame:
        return self.store.table("balances")


class UpsertJob(StreamJob):
    """A job that upserts each micro-batch into one table, defined by ``SCHEMA`` and ``KEY``."""

    SCHEMA: str
    KEY: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(KeyedTable(spark, root, self.SCHEMA, self.KEY))

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert for the keys affected by a micro-batch."""
        return batch

    def write(self, batch: DataFrame, label: str) -> None:
        self.store.upsert(self.changes(batch), label)

    def result(self) -> DataFrame:
        return self.store.rows()


class StallAlerts(UpsertJob):
    """Track the two latest readings of each production counter and flag stalled counters."""

    SCHEMA = (
        "game_name string, force string, data_type string, data_name string, ig_tick bigint, "
        "amount double, prev_tick bigint, prev_amount double, stalled boolean"
    )
    KEY = STOCK_KEY

    def transform(self, stream: DataFrame) -> DataFrame:
        return parsing.parse_logs(_drop_null_lines(stream)).facts

    def changes(self, batch: DataFrame) -> DataFrame:
        new_readings = checkpoint_rows(
            readings(batch, MATERIAL_TYPES, "INPUT").drop("data_subtype")
        )
        unpivoted = F.stack(F.lit(2), "ig_tick", "amount", "prev_tick", "prev_amount")
        stored_readings = self.store.rows(among=new_readings).select(
            *STOCK_KEY, unpivoted.alias("ig_tick", "stored")
        )
        readings_by_tick = (
            stored_readings.dropna(subset="ig_tick")
            .unionByName(new_readings, allowMissingColumns=True)
            .groupBy(*STOCK_KEY, "ig_tick")
            .agg(
                F.max(F.greatest("amount", "stored")).alias("amount"),
                F.max("stored").alias("stored"),
            )
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*STOCK_KEY).orderBy(F.desc("ig_tick"))
        )

        def value_at_rank(rank: int, column: str) -> Column:
            return F.max(F.when(F.col("age") == rank, F.col(column)))

        counters = (
            readings_by_tick.withColumn("age", recency_rank)
            .filter(F.col("age") <= 2)
            .groupBy(*STOCK_KEY)
            .agg(
                value_at_rank(1, "ig_tick").alias("ig_tick"),
                value_at_rank(1, "amount").alias("amount"),
                value_at_rank(2, "ig_tick").alias("prev_tick"),
                value_at_rank(2, "amount").alias("prev_amount"),
                F.bool_or(~F.col("amount").eqNullSafe(F.col("stored"))).alias(
                    "changed"
                ),
            )
        )
        is_stalled = F.col("amount").eqNullSafe(F.col("prev_amount")) & (
            F.col("amount") > 0
        )
        return counters.filter("changed").withColumn("stalled", is_stalled)


class FeedHealth(UpsertJob):
    """Count messages per game and hour, updating past hours when late messages arrive."""

    SCHEMA = (
        "game_name string, hour_start timestamp_ntz, messages bigint, keep_alives bigint, "
        "bad_lines bigint, late_messages bigint, max_tick bigint"
    )
    KEY = ("game_name", "hour_start")
    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        delay = F.col("received_at") - F.col("sent_at")
        return (
            _validate_messages(stream)
            .groupBy(
                "game_name", _truncate_to_period("time", minutes=60).alias("hour_start")
            )
            .agg(
                F.count("*").alias("messages"),
                F.count_if("keep_alive").alias("keep_alives"),
                F.count_if(~F.col("keep_alive") & F.isnull("tick")).alias("bad_lines"),
                F.count_if(delay > _minute_interval(_LATE_AFTER_MINUTES)).alias(
                    "late_messages"
                ),
                F.max("tick").alias("max_tick"),
            )
        )


class PlaySessions(UpsertJob):
    """Sessionize each game's messages, ending a session after more than 30 minutes of inactivity.

    Messages are pre-aggregated into 30-minute tumbling windows, which are too short to contain a
    session gap. This limits the sort to 48 rows per game per day, regardless of message volume.
    """

    SCHEMA = (
        "game_name string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "messages bigint, first_tick bigint, last_tick bigint"
    )
    # A late message can merge two sessions, so all of a game's sessions are replaced together.
    KEY = ("game_name",)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _validate_messages(stream).select(
            "game_name",
            F.col("time").alias("session_start"),
            F.col("time").alias("session_end"),
            F.lit(1).alias("messages"),
            F.col("tick").alias("first_tick"),
            F.col("tick").alias("last_tick"),
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        new_spans = checkpoint_rows(
            self._merge(
                batch, _truncate_to_period("session_start", _SESSION_GAP_MINUTES)
            )
        )
        spans = self.store.rows(among=new_spans).unionByName(new_spans)
        window = Window.partitionBy("game_name").orderBy("session_start")
        last_activity = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("session_start") - last_activity > _minute_interval(
            _SESSION_GAP_MINUTES
        )
        sessionized = spans.withColumn("opens", is_new_session)
        sessionized = sessionized.withColumn(
            "session_no", F.count_if("opens").over(window)
        )
        return self._merge(sessionized, F.col("session_no"))

    @staticmethod
    def _merge(spans: DataFrame, session_key: Column) -> DataFrame:
        merged = spans.groupBy("game_name", session_key.alias("session")).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
        )
        return merged.drop("session")


class ResearchUnlocks(UpsertJob):
    """Record what a force unlocks when it completes a research.

    Tech trees are snapshotted from ``latest``, each game's latest stored import, at job creation.
    """

    SCHEMA = (
        "game_name string, force string, research string, kind string, target string, "
        "ig_tick bigint"
    )
    KEY = (*FORCE_KEY, "research", "kind", "target")
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, latest: DataFrame):
        super().__init__(spark, root)
        self.unlocks = checkpoint_with_size(research.unlocks(latest))

    def transform(self, stream: DataFrame) -> DataFrame:
        # Every completion contains one of these two markers, so filter on them before parsing.
        line = F.col("line")
        candidates = stream.filter(
            line.contains("RESEARCHED") | line.contains("COMPLETED")
        )
        return research.get_first_completions(parsing.parse_logs(candidates).facts)

    def changes(self, batch: DataFrame) -> DataFrame:
        return lookup(
            checkpoint_rows(batch), self.unlocks, research.RESEARCH, spread_by=["force"]
        )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(["message_id"])


def _drop_null_lines(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("line").isNotNull())


def _validate_messages(messages: DataFrame) -> DataFrame:
    """Return deduplicated messages with their event ``time`` and, for valid lines, ``tick``."""
    validated = parsing.validate_log_lines(messages).select(
        "message_id",
        "game_name",
        "sent_at",
        "received_at",
        F.coalesce("sent_at", "received_at").alias("time"),
        F.isnull("line").alias("keep_alive"),
        F.when(F.isnull("reason"), F.col("ig_tick")).alias("tick"),
    )
    return _deduplicate_messages(validated)


def _minute_interval(minutes: Column | int) -> Column:
    return F.make_dt_interval(mins=F.lit(minutes))


def _truncate_to_period(time_col: str, minutes: int) -> Column:
    """Truncate a ``timestamp_ntz`` column without converting it through the session time zone."""
    minute_of_day = F.hour(time_col) * 60 + F.minute(time_col)
    return F.to_date(time_col).cast("timestamp_ntz") + _minute_interval(
        minute_of_day - minute_of_day % minutes
    )
