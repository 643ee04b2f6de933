"""Keyed state that stores the latest version of each URL for later micro-batches to query.

Events follow `EVENT_SCHEMA`. A version event has a page's `url`, the `time` and `id` of its fetch, and the
extracted data as `content`. A query event has kind `QUERY_KIND` and only a `url`.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from reelmatch.operators.replay import VERSION_SCHEMA
from reelmatch.session import get_shuffle_partitions

QUERY_KIND = "ask"
EVENT_SCHEMA = f"{VERSION_SCHEMA}, recalled boolean"
MIN_TIMESTAMP = -(2**63)

# Each state store call is a round trip from Python, so URLs share a fixed number of map entries (slots).
# URLs are addressed by shard and slot, so these two values must not change for the lifetime of a checkpoint.
STATE_SHARDS = 512
SLOTS_PER_SHARD = 128

# A batch that needs at least this fraction of a shard's slots reads the whole shard in one call.
FULL_SHARD_FRACTION = 1 / 8

SHARDS_PER_TASK = 16

_EVENT_COLUMNS = ["kind", "url", "time", "id", "content", "recalled"]
_NO_VERSION = (MIN_TIMESTAMP, 0, None)


def with_versions_from_state(
    events: DataFrame, kind: str, initial_state: DataFrame | None = None
) -> DataFrame:
    """Resolve the queries in `events` from state, and store the latest version of this `kind` per URL.

    Each queried URL gets one event flagged as `recalled`: the version stored by earlier batches, or an empty
    one at `MIN_TIMESTAMP` if there is none. Incoming versions and events of other kinds pass through.
    A stream without a checkpoint starts from the static `initial_state`, which has at most one version per URL.

    URLs are hashed to slots in `STATE_SHARDS` shards (the `lane` column), and a batch writes each changed slot once.
    Only one query and one version per URL and Arrow batch reach the state. Other events are spread across
    stateless shards, which have negative ids, so that a hot URL does not overload a single task.
    """
    routed_df = events.mapInArrow(
        partial(_route_events, kind), f"{EVENT_SCHEMA}, to_state boolean"
    )
    url_hash = F.xxhash64("url")
    state_shard = F.pmod(url_hash, STATE_SHARDS)
    slot = F.pmod(F.shiftright(url_hash, 32), SLOTS_PER_SHARD)
    stateless_shard = -1 - F.pmod(
        F.xxhash64("id"), SHARDS_PER_TASK * get_shuffle_partitions(events.sparkSession)
    )
    shard = F.when(F.col("to_state"), state_shard).otherwise(stateless_shard)
    grouped = (
        routed_df.withColumns({"lane": shard, "slot": slot})
        .drop("to_state")
        .groupBy("lane")
    )
    if initial_state is not None:
        initial_state = initial_state.withColumns(
            {"lane": state_shard, "slot": slot}
        ).groupBy("lane")
    return grouped.transformWithStateInPandas(
        _LatestVersionProcessor(kind), EVENT_SCHEMA, "Append", "None", initial_state
    )


def _route_events(
    kind: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch's queries and versions, and flag each URL's query and latest version as `to_state`."""
    for batch in batches:
        batch = batch.sort_by([("time", "descending"), ("id", "descending")])
        urls = batch["url"].dictionary_encode().indices.to_numpy()
        ids = batch["id"].to_numpy()
        kinds = batch["kind"].to_numpy(zero_copy_only=False)
        is_query = kinds == QUERY_KIND
        is_version = kinds == kind
        to_state = _first_occurrence_mask(urls, is_query) | _first_occurrence_mask(
            urls, is_version
        )
        keep_mask = (
            to_state
            | _first_occurrence_mask(ids, is_version)
            | ~(is_query | is_version)
        )
        yield batch.append_column("to_state", pa.array(to_state)).filter(keep_mask)


def _first_occurrence_mask(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each value among the rows selected by `mask`."""
    is_first = np.zeros(len(values), bool)
    is_first[np.flatnonzero(mask)[np.unique(values[mask], return_index=True)[1]]] = True
    return is_first


class _LatestVersionProcessor(StatefulProcessor):
    """Stores each shard's state as a map from slot to a JSON object of time, id and content by URL."""

    def __init__(self, kind: str):
        self._kind = kind

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._slots = handle.getMapState("slots", "slot bigint", "versions string")

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues
    ) -> None:
        self._remember(initialState, self._load(initialState))

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        if key[0] < 0:
            yield from (events[_EVENT_COLUMNS] for events in rows)
            return
        events = pd.concat(rows)
        is_query = events["kind"].to_numpy() == QUERY_KIND
        state = self._load(events)
        if queries := set(
            zip(
                events["slot"].to_numpy()[is_query].tolist(),
                events["url"].to_numpy()[is_query],
            )
        ):
            query_results = [
                (self._kind, url, *state[slot].get(url, _NO_VERSION), True)
                for slot, url in queries
            ]
            yield pd.DataFrame(query_results, columns=_EVENT_COLUMNS)
        if not is_query.all():
            incoming_versions = events[~is_query]
            self._remember(incoming_versions, state)
            yield incoming_versions[_EVENT_COLUMNS]

    def _load(self, events: pd.DataFrame) -> dict[int, dict[str, list]]:
        """Load the stored versions, keyed by URL, for each slot in `events`."""
        slots = set(events["slot"].tolist())
        if len(slots) >= FULL_SHARD_FRACTION * SLOTS_PER_SHARD:
            json_by_slot = {
                slot: versions for (slot,), (versions,) in self._slots.iterator()
            }
        else:
            # Read only existing keys, because Spark logs a warning for every lookup of a missing key.
            existing_slots = slots.intersection(slot for (slot,) in self._slots.keys())
            json_by_slot = {
                slot: self._slots.getValue((slot,))[0] for slot in existing_slots
            }
        return {slot: json.loads(json_by_slot.get(slot, "{}")) for slot in slots}

    def _remember(
        self, versions: pd.DataFrame, state: dict[int, dict[str, list]]
    ) -> None:
        """Upsert `versions` into `state`, keeping the latest per URL, and write back the changed slots."""
        columns = (
            versions[name].to_numpy(object, na_value=None)
            for name in ("slot", "url", "time", "id", "content")
        )
        changed_slots = set()
        for slot, url, *version in zip(*columns):
            if url not in state[slot] or version[:2] > state[slot][url][:2]:
                state[slot][url] = version
                changed_slots.add(slot)
        for slot in changed_slots:
            self._slots.updateValue((slot,), (json.dumps(state[slot]),))
