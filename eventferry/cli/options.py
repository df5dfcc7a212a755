"""The commands and their options."""

from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable
from datetime import date

from eventferry.catalog import jobs
from eventferry.cli import commands
from eventferry.plans.topic_tools import DEBUG_GROUP
from eventferry.schemas import EVENT_FIELDS

AddCommand = Callable[..., ArgumentParser]

_HELP = {
    "input": "folder of CSV files",
    "output": "folder to write to",
    "table": "the table, as namespace.name",
    "source": "the operational table, as namespace.name",
    "snapshot": "Parquet copy of the operational table from when the feed began",
    "changes": "Parquet folder of the change feed",
    "archive": "folder of archived messages",
    "report": "table that lists the files a bad record stopped",
    "manifest": "table that describes every file seen",
    "dead-letters": "table of rejected messages",
    "unrecoverable": "table for the messages that cannot be repaired",
    "topic": "a folder, or kafka://SERVERS/NAME[/PARTITIONS]",
    "checkpoint": "folder in which the job keeps its position",
    "config": "TOML file naming the endpoints",
    "data": "folder of <table>.parquet files",
}
_DEFAULT = " (default: %(default)s)"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="eventferry",
        description="Move shopping events to a warehouse, and check on them.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def command(
        handler: Callable, *required: str, streams: bool = False
    ) -> ArgumentParser:
        name = handler.__name__.removesuffix("_command")
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for option in (*required, *(["checkpoint"] if streams else [])):
            sub.add_argument(f"--{option}", required=True, help=_HELP[option])
        if streams:
            sub.add_argument(
                "--every", help="keep running at this pace, such as '1 minute'"
            )
        return sub

    _add_csv_commands(command)
    _add_stream_commands(command)
    _add_batch_commands(command)
    subparsers.add_parser("jobs", help="List the jobs that run over a data folder.")
    return parser


def _add_csv_commands(command: AddCommand) -> None:
    seed = command(commands.seed_command, "output")
    seed.add_argument(
        "--rows", type=int, default=10_000, help="number of events" + _DEFAULT
    )
    seed.add_argument(
        "--seed", type=int, default=42, help="equal seeds give equal events" + _DEFAULT
    )
    command(commands.export_command, "table", "output")

    load = command(commands.load_command, "input", "table")
    load.add_argument(
        "--quarantine",
        metavar="TABLE",
        help="set bad records aside instead of stopping the file",
    )
    load.add_argument(
        "--multiline",
        action=BooleanOptionalAction,
        help="allow line breaks in fields (default: in own exports)",
    )
    command(commands.upload_command, "input", "config", "report")
    command(commands.watch_command, "input", "table", "manifest", streams=True)


def _add_stream_commands(command: AddCommand) -> None:
    relay = command(commands.relay_command, "topic", streams=True)
    relay.add_argument(
        "--key",
        choices=EVENT_FIELDS,
        help="field to key messages by (default: a constant)",
    )
    origin = relay.add_mutually_exclusive_group(required=True)
    origin.add_argument("--source", help=_HELP["source"])
    origin.add_argument("--changes", help=_HELP["changes"])

    ingest = command(commands.ingest_command, "topic", "table", streams=True)
    ingest.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="of a first run" + _DEFAULT,
    )
    variant = ingest.add_mutually_exclusive_group()
    variant.add_argument(
        "--dead-letters", metavar="TABLE", help="set invalid messages aside"
    )
    variant.add_argument(
        "--ledger", metavar="TABLE", help="record each batch's offsets"
    )
    variant.add_argument(
        "--deduplicate", action="store_true", help="land a redelivered event once"
    )
    variant.add_argument(
        "--deduplicate-within", metavar="INTERVAL", help="the same, with bounded state"
    )
    variant.add_argument(
        "--route",
        action="store_true",
        help="split by label into TABLE_browsing and so on",
    )

    command(commands.bootstrap_command, "source", "topic", "table", streams=True)
    command(
        commands.recover_command, "dead-letters", "table", "unrecoverable", streams=True
    )
    command(commands.archive_command, "topic", "output", streams=True)
    track = command(commands.track_command, "topic", "table", streams=True)
    track.add_argument("view", choices=commands.TOPIC_VIEWS | commands.ORDERED_VIEWS)
    follow = command(
        commands.follow_command, "snapshot", "changes", "table", streams=True
    )
    follow.add_argument("view", choices=commands.FEED_VIEWS)
    command(commands.live_command, "config")


def _add_batch_commands(command: AddCommand) -> None:
    replicate = command(
        commands.replicate_command, "source", "topic", "table", "checkpoint"
    )
    replicate.add_argument("--input", help=_HELP["input"])
    command(commands.backfill_command, "table", "source", "topic")
    command(commands.repair_command, "table", "source")
    command(commands.compact_command, "table")
    reload = command(commands.reload_command, "archive", "table")
    for bound in ("first", "last"):
        reload.add_argument(
            f"--{bound}",
            required=True,
            type=date.fromisoformat,
            help=f"{bound} day, as YYYY-MM-DD",
        )

    replay = command(commands.replay_command, "topic")
    replay.add_argument("--commits", help="Parquet log of committed offsets")
    replay.add_argument(
        "--group", default=DEBUG_GROUP, help="consumer group" + _DEFAULT
    )
    run = command(commands.run_command, "data")
    run.add_argument(
        "job",
        choices=sorted(jobs()),
        metavar="JOB",
        help="a name from the jobs command",
    )
    for sub in (replay, run):
        sub.add_argument(
            "--output",
            help=f"write all rows here as Parquet instead of showing {commands.PREVIEW_ROWS}",
        )
