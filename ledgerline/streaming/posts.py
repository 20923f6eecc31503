"""Structured Streaming ingestion of the keyword-tracking post feed.

Raw messages ``(msg_offset, received_at, payload)`` are parsed with an
explicit JSON schema. Valid posts go to an append-only Parquet table and
malformed or incomplete messages to a rejects table; both sinks are
checkpointed file sinks, so a stopped and restarted stream continues where it
left off and never writes a message twice. Downstream streams (keyword
tracking, scoring) read the posts table as a stream in turn.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

PAYLOAD_SCHEMA = StructType(
    [
        StructField("created_at", StringType()),
        StructField("id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField(
            "user",
            StructType([StructField("screen_name", StringType()), StructField("location", StringType())]),
        ),
    ]
)

POST_COLUMNS = ["msg_offset", "post_id", "received_at", "location", "username", "post_text", "lang"]


def _reject_reason() -> Column:
    keys = F.json_object_keys("payload")
    parsed = F.col("_p")
    return (
        F.when(keys.isNull(), "invalid_json")
        .when(parsed.isNull(), "invalid_json")
        .when(F.get_json_object("payload", "$.text").isNull(), "missing_text")
        .when(parsed["user"].isNull(), "missing_user")
        .when(parsed["user"]["screen_name"].isNull(), "missing_screen_name")
    )


def parse_posts(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw messages (batch or stream) into posts and rejects.

    A message is a post when its payload is a JSON object with a non-null
    ``text`` and a ``user`` object with a non-null ``screen_name``. A missing
    ``user.location`` is kept as null. Re-deliveries stay separate rows.
    """
    parsed = messages.withColumn("_p", F.from_json("payload", PAYLOAD_SCHEMA)).withColumn("_reason", _reject_reason())
    posts = parsed.where(F.col("_reason").isNull()).select(
        "msg_offset",
        F.col("_p.id").alias("post_id"),
        "received_at",
        F.col("_p.user.location").alias("location"),
        F.col("_p.user.screen_name").alias("username"),
        F.col("_p.text").alias("post_text"),
        F.col("_p.lang").alias("lang"),
    )
    rejects = parsed.where(F.col("_reason").isNotNull()).select("msg_offset", "received_at", F.col("_reason").alias("reason"))
    return posts, rejects


def message_stream(spark: SparkSession, folder: str, table: str = "post_messages", files_per_batch: int | None = None) -> DataFrame:
    """Raw messages landed as ``<table>*.parquet`` in a folder, each a file or a
    table of part files, all that have landed in one batch unless
    ``files_per_batch`` limits it."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def append_stream(df: DataFrame, path: str, checkpoint: str, name: str | None = None):
    """Append a stream to a Parquet table with exactly-once file-sink semantics;
    processes what is available now and stops (restartable at any point)."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()


def ingest(spark: SparkSession, source_folder: str, out_root: str) -> tuple[str, str]:
    """Run the ingestion stream to completion of the available input.

    Returns the paths of the posts and rejects tables.
    """
    posts, rejects = parse_posts(message_stream(spark, source_folder))
    posts_path, rejects_path = f"{out_root}/posts", f"{out_root}/rejects"
    q1 = append_stream(posts, posts_path, f"{out_root}/_checkpoints/posts")
    q2 = append_stream(rejects, rejects_path, f"{out_root}/_checkpoints/rejects")
    q1.awaitTermination()
    q2.awaitTermination()
    return posts_path, rejects_path


POST_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("post_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("location", StringType()),
        StructField("username", StringType()),
        StructField("post_text", StringType()),
        StructField("lang", StringType()),
    ]
)


def post_stream(spark: SparkSession, posts_path: str) -> DataFrame:
    """The ingested posts table read as a stream."""
    return spark.readStream.schema(POST_SCHEMA).parquet(posts_path)


def tracked_posts(posts: DataFrame, keywords=("lumen",), languages=("en",)) -> DataFrame:
    """Posts in tracked languages whose text contains a tracked keyword as a
    whole word (a maximal run of letters, digits and underscores), ignoring
    case; with the matched keywords, lower-case, sorted and distinct."""
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    words = F.regexp_extract_all(F.lower(F.col("post_text")), F.lit(r"(?U)\w+"), 0)
    matched = F.array_sort(F.array_distinct(F.array_intersect(words, wanted)))
    return posts.where(F.col("lang").isin(*languages)).withColumn("keywords", matched).where(F.size("keywords") > 0)


def keyword_matches(posts: DataFrame, keywords=("lumen",), languages=("en",)) -> DataFrame:
    return tracked_posts(posts, keywords, languages).select("msg_offset", "post_id", "username", "keywords")


def earliest_deliveries(posts: DataFrame) -> DataFrame:
    """Changes to the number of posts of each hour and label, from a stream of
    deliveries with ``post_id``, ``msg_offset``, ``received_at`` and ``sa``.

    Only a post's delivery of lowest offset counts. State keeps it by post; if
    an earlier one arrives later, one change takes the old one back and another
    adds the new one. The sum of all changes is thus right after every batch,
    however the stream is cut. Posts without an id all count.
    """

    def changes(key, batches, state):
        held = state.get if state.exists else None
        best = min(row for batch in batches for row in zip(batch["msg_offset"].tolist(), batch["hour"].tolist(), batch["sa"].tolist()))
        rows = []
        if held is None or best[0] < held[0]:
            rows = [(best[1], best[2], 1)] + ([(held[1], held[2], -1)] if held else [])
            state.update(best)
        if key[0] is None:
            state.remove()  # no other delivery can be told to be of this post
        yield pd.DataFrame(rows, columns=["hour", "sa", "change"])

    hours = F.floor(F.unix_timestamp("received_at") / 3600)
    alone = F.when(F.col("post_id").isNull(), F.col("msg_offset"))
    return (
        posts.select("post_id", alone.alias("alone"), "msg_offset", hours.alias("hour"), F.col("sa").cast("long").alias("sa"))
        .groupBy("post_id", "alone")
        .applyInPandasWithState(changes, CHANGES, "msg_offset long, hour long, sa long", "append", GroupStateTimeout.NoTimeout)
    )


CHANGES = "hour long, sa long, change long"


def hourly_sentiment(changes: DataFrame) -> DataFrame:
    """Posts by hour and label, given all changes so far."""

    def counted(condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("change"))), F.lit(0))

    return (
        changes.groupBy(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"))
        .agg(
            F.sum("change").alias("posts"),
            counted(F.col("sa") == 1).alias("positive"),
            counted(F.col("sa") == 0).alias("neutral"),
            counted(F.col("sa") == -1).alias("negative"),
        )
        .where(F.col("posts") > 0)
    )
