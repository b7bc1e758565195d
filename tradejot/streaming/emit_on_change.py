"""Emit a key's trade only when it differs from the last one emitted for it.

This is not de-duplication: versions X, X, Y, X of one key emit X, Y, X.
The last emitted record of every key lives in Spark's checkpointed state
(``applyInPandasWithState``), so a restart resumes with it and emits nothing
twice. The stream logs every version, marked as emitted, unchanged or late.

A version is late if one as new or newer of its key was there before it. What
should have been emitted since can only be told from the key's whole history,
so ``emitted_versions`` goes through the logged versions of such keys again, in
``saved_ts`` order. The result is the same however the versions land. Of
versions of a key with equal times, only the one with the least text counts;
those without a time have no place in the order and are left out.

Neither step holds more than one Arrow batch of a key's versions in memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tradejot.schemas import RECORD

LOG = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("state_key", T.StringType()),
        T.StructField("saved_us", T.LongType()),
        T.StructField("record_json", T.StringType()),
        T.StructField("emitted", T.BooleanType()),
        T.StructField("late", T.BooleanType()),
    ]
)
STATE = T.StructType(
    [
        T.StructField("last_record_json", T.StringType()),
        T.StructField("last_seen_us", T.LongType()),
    ]
)


def records_match(candidate: dict, stored: dict | None) -> bool:
    """The stored record holds every candidate key with equal text (null equals null)."""
    if stored is None:
        return False
    return all(k in stored and stored[k] == v for k, v in candidate.items())


def _mark(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last_json, last_seen = state.get if state.exists else (None, None)
    last = json.loads(last_json) if last_json is not None else None
    for rows in batches:
        rows = rows.sort_values(["saved_us", "record_json"]).drop_duplicates("saved_us")
        out = []
        for saved_us, record_json in zip(rows["saved_us"].tolist(), rows["record_json"], strict=True):
            late = last_seen is not None and saved_us <= last_seen
            changed = False
            if not late:
                record, last_seen = json.loads(record_json), saved_us
                changed = not records_match(record, last)
            if changed:
                last, last_json = record, record_json
            out.append((*key, saved_us, record_json, changed, late))
        yield pd.DataFrame(out, columns=LOG.names)
    state.update((last_json, last_seen))


def emit_on_change(versions: DataFrame) -> DataFrame:
    """Streaming: the marked log of versions (account_id, state_key, saved_ts, record)."""
    # Times travel as epoch microseconds so that no time zone is involved.
    prepared = versions.filter("saved_ts is not null").select(
        "account_id",
        "state_key",
        F.unix_micros("saved_ts").alias("saved_us"),
        F.coalesce(F.to_json("record"), F.lit("{}")).alias("record_json"),
    )
    return prepared.groupBy("account_id", "state_key").applyInPandasWithState(
        _mark, LOG, STATE, "append", GroupStateTimeout.NoTimeout
    )


def _emitted_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep what is emitted of rows sorted by key and time."""
    key = last = seen = None
    for batch in batches:
        keep = []
        for row in batch.to_pylist():
            own = (row["account_id"], row["state_key"])
            if own != key:
                key, last, seen = own, None, None
            record = json.loads(row["record_json"])
            keep.append(row["saved_us"] != seen and not records_match(record, last))
            seen = row["saved_us"]
            if keep[-1]:
                last = record
        yield batch.filter(pa.array(keep, pa.bool_()))


def emitted_versions(log: DataFrame) -> DataFrame:
    """All emitted versions of the marked log, with those of keys that had late ones found anew."""
    log = log.withColumn("_key", F.struct("account_id", "state_key"))  # equal also where a part is null
    late = log.filter("late").select("_key").distinct()
    columns = ["account_id", "state_key", "saved_us", "record_json"]
    in_order = log.filter("emitted").join(late, "_key", "left_anti").select(columns)
    again = (
        log.join(late, "_key", "left_semi")
        .select(columns)
        .repartition("account_id", "state_key")
        .sortWithinPartitions(columns)
        .mapInArrow(_emitted_in_order, T.StructType(LOG.fields[:4]))
    )
    return in_order.unionByName(again).select(
        "account_id",
        "state_key",
        F.timestamp_micros("saved_us").alias("saved_ts"),
        F.from_json("record_json", RECORD).alias("record"),
    )
