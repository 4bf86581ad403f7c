"""Path analysis of the action sequences within sessions.

A shared account's session can be unbounded, and its events can all have the same timestamp. Sessions are therefore
split into chunks that fit in a single task. Each chunk encodes its actions as a string with one character per action,
and only its boundary characters are needed to link it to the user's other chunks.
"""

from datetime import timedelta
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    left,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyloom.functions.measures import EVENT_TYPES, OTHER_TYPE, event_type_or_other
from tallyloom.functions.times import floor_time
from tallyloom.functions.values import all_not_null
from tallyloom.operators.etl.activity import SESSION_GAP
from tallyloom.operators.events import deduplicate_events
from tallyloom.sources.reuse import checkpoint, get_shuffle_parallelism

_ACTIONS = ("start", *EVENT_TYPES, OTHER_TYPE, "end")
_ACTION_CODES = dict(zip(_ACTIONS, ascii_lowercase))
_CHUNK_KEYS = ["user_id", "_slot", "_range"]


def count_action_paths(
    events: DataFrame, max_length: int = 4, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count occurrences, sessions and users for every path of 2 to `max_length` consecutive actions in a session.

    Events are ordered by `ts` and `event_id`, and inactivity longer than `gap` ends a session. Consecutive repeats of
    an action are collapsed, and each session is wrapped in 'start' and 'end' markers. `next_share` is the conditional
    probability of a path's last action given its prefix.
    """
    if max_length < 2:
        raise ValueError("a path has at least two actions")
    chunks = checkpoint(_pieces(events, gap))
    linked_chunks = chunks.select(*_CHUNK_KEYS, "_letters").join(
        _link_chunks(chunks, max_length, gap), _CHUNK_KEYS
    )

    def extract_ngrams(length: int) -> Column:
        codes = concat(
            right("_lead_in", lit(length - 1)), _trim_and_mark_boundaries("_letters")
        )
        return regexp_extract_all(codes, lit(f"(?=(.{{{length}}}))"))

    encoded_path = explode(
        concat(*(extract_ngrams(length) for length in range(2, max_length + 1)))
    )
    counts_by_session = (
        linked_chunks.select("user_id", "_visit", encoded_path.alias("_path"))
        .groupBy("_path", "user_id", "_visit")
        .count()
    )
    paths = counts_by_session.groupBy("_path").agg(
        F.sum("count").alias("occurrences"),
        count("*").alias("sessions"),
        count_distinct("user_id").alias("users"),
    )
    length = F.length("_path")
    code_to_action = map_from_arrays(
        lit(list(_ACTION_CODES.values())), lit(list(_ACTION_CODES))
    )
    prefix_window = Window.partitionBy(left("_path", length - 1))
    return paths.select(
        array_join(
            transform(split("_path", ""), lambda code: code_to_action[code]), ">"
        ).alias("path"),
        length.alias("length"),
        *("occurrences", "sessions", "users"),
        (col("occurrences") / F.sum("occurrences").over(prefix_window)).alias(
            "next_share"
        ),
    )


def _pieces(events: DataFrame, gap: timedelta) -> DataFrame:
    """Group each user's actions into chunks by time bucket and range partition. A chunk never spans sessions."""
    action_to_code = map_from_arrays(
        lit(list(_ACTION_CODES)), lit(list(_ACTION_CODES.values()))
    )
    action_code = action_to_code[event_type_or_other("event_type")].alias("letter")
    actions = deduplicate_events(
        events.filter(all_not_null("user_id", "ts")), "user_id", "ts", action_code
    )
    partitioned = actions.repartitionByRange(
        get_shuffle_parallelism(events.sparkSession), "user_id", "ts", "event_id"
    )
    keyed = partitioned.withColumns(
        {"_slot": floor_time("ts", gap), "_range": spark_partition_id()}
    )
    ordered_codes = sort_array(collect_list(struct("ts", "event_id", "letter")))[
        "letter"
    ]
    return keyed.groupBy(*_CHUNK_KEYS).agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        regexp_replace(array_join(ordered_codes, ""), r"(.)(?=\1)", "").alias(
            "_letters"
        ),
    )


def _link_chunks(chunks: DataFrame, max_length: int, gap: timedelta) -> DataFrame:
    """Return each chunk's session number, boundary flags and preceding action codes, dropping chunks that add no codes."""
    boundaries = chunks.withColumns(
        {"_head": left("_letters", lit(1)), "_tail": right("_letters", lit(max_length))}
    )
    user_window = Window.partitionBy("user_id").orderBy("_slot", "_range")
    starts_session = coalesce(
        col("started") > lag("ended").over(user_window) + gap, lit(True)
    )
    ends_session = coalesce(
        lead("started").over(user_window) > col("ended") + gap, lit(True)
    )
    repeats_previous = ~starts_session & lag("_tail").over(user_window).endswith(
        col("_head")
    )
    flagged = boundaries.drop("_letters").withColumns(
        {
            "_opens": starts_session,
            "_closes": ends_session,
            "_repeats": repeats_previous,
        }
    )
    sessionized = flagged.withColumns(
        {
            "_visit": count_if("_opens").over(user_window),
            "_tail": _trim_and_mark_boundaries("_tail"),
        }
    )

    session_window = Window.partitionBy("user_id", "_visit").orderBy("_slot", "_range")
    preceding_codes = concat_ws(
        "",
        *(
            lag("_tail", offset).over(session_window)
            for offset in range(max_length - 1, 0, -1)
        ),
    )
    non_empty_chunks = sessionized.filter(col("_tail") != "")
    return non_empty_chunks.select(
        *_CHUNK_KEYS,
        "_visit",
        "_opens",
        "_closes",
        "_repeats",
        preceding_codes.alias("_lead_in"),
    )


def _trim_and_mark_boundaries(codes_col: str) -> Column:
    """Drop a leading action code that repeats the previous chunk's last one, and add session start and end markers."""
    return concat_ws(
        "",
        when(col("_opens"), _ACTION_CODES["start"]),
        substr(codes_col, col("_repeats").cast("int") + 1),
        when(col("_closes"), _ACTION_CODES["end"]),
    )
