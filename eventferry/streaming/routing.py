"""Route events from the topic to separate warehouse tables by event type."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.record import CLICK, DESCRIPTION, PURCHASE, REVIEW, has_label
from eventferry.operators.messages import read_events
from eventferry.schemas import EVENT_FIELDS, POSITION_FIELDS, POSITIONED_EVENT
from eventferry.scratch import cached
from eventferry.sources.datasets import dataset_topic
from eventferry.sources.tables import Sink
from eventferry.streaming.runs import StreamRun
from eventferry.workspace import Workspace

ROUTES = {
    "browsing": (CLICK, DESCRIPTION),
    "purchases": (PURCHASE,),
    "reviews": (REVIEW,),
}
FALLBACK = "other"
DESTINATIONS = (*ROUTES, FALLBACK)


def destination() -> Column:
    """Return each event's destination name. Unknown labels and malformed messages map to ``FALLBACK``."""
    route_cases = [when(has_label(*labels), name) for name, labels in ROUTES.items()]
    return coalesce(*route_cases, lit(FALLBACK))


def start_event_routing(
    messages: DataFrame, tables: Mapping[str, Sink], run: StreamRun
) -> StreamingQuery:
    """Parse each batch once and route its events to ``tables``, which must cover all ``DESTINATIONS``."""
    for name in DESTINATIONS:
        tables[name].ensure()

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            for name in DESTINATIONS:
                tables[name].append(batch.filter(destination() == name), load_id)

    values = messages.select(*POSITION_FIELDS, "msg_value")
    return run.convert_batches(
        values, lambda batch: read_events(batch, keep=POSITION_FIELDS), write_batch
    )


def route_events_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into browsing, purchase, review and fallback tables, and return their union."""
    workspace = Workspace(spark)
    tables = {name: workspace.table(name, POSITIONED_EVENT) for name in DESTINATIONS}
    start_event_routing(
        dataset_topic(spark, data_dir).stream(), tables, workspace.run()
    ).awaitTermination()
    routed_dfs = [
        table.read().select(
            *POSITION_FIELDS, lit(name).alias("destination"), *EVENT_FIELDS
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, routed_dfs)
