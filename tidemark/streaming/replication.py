"""Starting the full set of sinks for every subscribed table.

One quarantine query for all subscribed topics, plus an archive query and a
current-state query per table.  Each query asks the source only for the topics it
needs, and reads its source once.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.spec import DEFAULT_SERVER, Registry
from tidemark.streaming.jobs import CONTINUOUS, Trigger, start_archive, start_current_state, start_quarantine
from tidemark.streaming.state_table import StateTable

# Builds a stream of broker records for the given topics (files or a broker subscription).
SourceFactory = Callable[[list[str]], DataFrame]


@dataclass
class Replication:
    """Running queries and where each output lives."""

    queries: list[StreamingQuery] = field(default_factory=list)
    dead_letters: str = ""
    archives: dict[str, str] = field(default_factory=dict)
    states: dict[str, StateTable] = field(default_factory=dict)


def start_replication(
    spark: SparkSession,
    registry: Registry,
    source: SourceFactory,
    target: str,
    checkpoints: str,
    buckets: int,
    trigger: Trigger = CONTINUOUS,
    server: str = DEFAULT_SERVER,
    database: str | None = None,
    latest_specs: bool = True,
    archive_format: str = "parquet",
    only_topics: Collection[str] | None = None,
    log_counts: bool = False,
) -> Replication:
    """Start quarantine, archive and state queries for every subscribed table; return the handles.

    Outputs: `<target>/dlq`, `<target>/raw/<table>`, `<target>/current/<table>`; each query
    checkpoints under `<checkpoints>/<sink>`.  Callers wait with `await_all`, which fails
    as soon as any query fails.  `buckets` splits each state; choose it so that one holds
    about 1 GB.  Each table is read with its latest spec version unless
    `latest_specs` is false; a state table created with an older spec is widened.
    `only_topics` leaves out the other subscribed tables.
    """
    topics = registry.topics(server, subscribed_only=True, latest=latest_specs)
    if only_topics is not None:
        unknown = set(only_topics) - set(topics)
        if unknown:
            raise ValueError(f"not topics of subscribed tables: {sorted(unknown)}")
        topics = {t: s for t, s in topics.items() if t in only_topics}
    out = Replication(dead_letters=f"{target}/dlq")
    out.queries.append(
        start_quarantine(source(list(topics)), topics, out.dead_letters, f"{checkpoints}/dlq", trigger)
    )
    for topic, spec in topics.items():
        out.archives[spec.name] = f"{target}/raw/{spec.name}"
        out.queries.append(
            start_archive(
                source([topic]), spec, out.archives[spec.name], f"{checkpoints}/{spec.name}_archive", trigger, server,
                archive_format,
            )
        )
        state = StateTable(spark, f"{target}/current/{spec.name}", spec, buckets=buckets)
        out.states[spec.name] = state
        out.queries.append(
            start_current_state(
                source([topic]), state, f"{checkpoints}/{spec.name}_state", trigger,
                server=server, register_as=(database, spec.name), log_counts=log_counts,
            )
        )
    return out
