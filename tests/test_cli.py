"""End-to-end CLI tests, from seeding synthetic events to maintaining the warehouse table."""

import pytest

from eventferry.catalog import get_reference_sql, jobs
from eventferry.cli import main
from eventferry.cli.commands import EXIT_FILES_STOPPED
from eventferry.operators.messages import to_warehouse_form
from eventferry.schemas import WAREHOUSE_EVENT
from eventferry.sources.generator import generate_events
from eventferry.sources.tables import Table
from tests.awkward_data import VALID_CSV_LINE, HEADER
from tests.support import assert_matches_sql, assert_same_rows, query_rows


@pytest.fixture
def cli(spark, namespace, tmp_path):
    """Return a CLI runner that replaces ``shop`` with a fresh namespace and ``~`` with a temporary directory."""

    def run(command):
        return main(
            command.replace("shop.", f"{namespace}.")
            .replace("~", str(tmp_path))
            .split(),
            spark,
        )

    run.events = lambda: Table(spark, f"{namespace}.events", WAREHOUSE_EVENT).read()
    return run


def generate_seed_events(spark, n_rows):
    return to_warehouse_form(generate_events(spark, n_rows)).drop("row_no")


def test_pipeline_stages_run_individually(spark, cli, capsys):
    ingest_cmd = "ingest --topic ~/topic --table shop.events --checkpoint ~/ingest"
    assert cli(ingest_cmd) == 0
    assert cli("seed --rows 300 --output ~/csv") == 0
    assert cli("load --input ~/csv --table shop.source") == 0
    assert (
        cli(
            "relay --source shop.source --topic ~/topic --checkpoint ~/relay --key event_id"
        )
        == 0
    )
    assert cli(ingest_cmd) == 0
    assert_same_rows(cli.events(), generate_seed_events(spark, 300))
    assert (
        cli("replay --topic ~/topic")
        == cli("export --table shop.source --output ~/again")
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        '{"event_id":"' in stdout
        and stdout.count("exported 300 rows of 7 columns") == 2
    )


def test_end_to_end_replication_and_maintenance(spark, cli, capsys):
    cli("seed --rows 100 --output ~/csv")
    replicate_cmd = "replicate --source shop.source --topic ~/topic --table shop.events --checkpoint ~/positions"
    for command in (
        f"{replicate_cmd} --input ~/csv",
        f"{replicate_cmd} --input ~/csv",
        replicate_cmd,
    ):
        assert cli(command) == 0
    assert cli.events().count() == 200
    cli("backfill --table shop.events --source shop.source --topic ~/topic")
    cli("repair --table shop.events --source shop.source")
    cli("compact --table shop.events")
    assert capsys.readouterr().out.splitlines()[-3:] == [
        "appended 0 rows",
        "repaired 0 rows",
        "100 rows remain",
    ]


def test_watch_and_bootstrap_load_all_seeded_rows(spark, cli):
    cli("seed --rows 100 --output ~/csv")
    assert (
        cli(
            "watch --input ~/csv --table shop.source --manifest shop.files --checkpoint ~/watch"
        )
        == 0
    )
    assert (
        cli(
            "bootstrap --source shop.source --topic ~/topic --table shop.events --checkpoint ~/new"
        )
        == 0
    )
    assert_same_rows(cli.events().drop("origin"), generate_seed_events(spark, 100))


def test_exit_code_reports_partially_loaded_file(cli, tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "\n".join([HEADER, VALID_CSV_LINE, "too,few"])
    )
    assert cli("load --input ~/csv --table shop.source") == EXIT_FILES_STOPPED
    assert "a.csv:3: stopped at bad shape: too,few" in capsys.readouterr().err
    assert cli("load --input ~/csv --table shop.source --quarantine shop.bad") == 0
    assert (
        cli(
            "watch --input ~/csv --table shop.watched --manifest shop.files --checkpoint ~/watch"
        )
        == 0
    )


def test_invalid_messages_are_dead_lettered_and_recovered(cli, awkward_dir):
    topic = f"{awkward_dir}/topic_messages.parquet"
    cli(
        f"ingest --topic {topic} --start earliest --table shop.events --dead-letters shop.dead --checkpoint ~/ingest"
    )
    [(n_valid,)] = query_rows(
        awkward_dir, "SELECT count(*) FROM message_faults WHERE reason IS NULL"
    )
    assert cli.events().count() == n_valid
    cli(
        "recover --dead-letters shop.dead --table shop.events --unrecoverable shop.lost --checkpoint ~/recover"
    )
    assert cli.events().count() > n_valid


@pytest.mark.parametrize(
    ("command", "job"),
    [
        (
            "track sessions --topic {0}/topic_messages.parquet",
            "stream_shopper_sessions",
        ),
        (
            "track silences --topic {0}/topic_messages.parquet",
            "stream_silent_partitions",
        ),
        (
            "track closed-windows --topic {0}/topic_messages.parquet",
            "stream_closed_windows",
        ),
        (
            "follow totals --snapshot {0}/source_events.parquet --changes {0}/source_changes.parquet",
            "maintain_totals_from_changes",
        ),
    ],
)
def test_live_tables_can_be_read_with_plain_sql(
    spark, cli, namespace, awkward_dir, command, job
):
    assert (
        cli(f"{command.format(awkward_dir)} --table shop.live --checkpoint ~/position")
        == 0
    )
    assert_matches_sql(
        spark.sql(f"SELECT * FROM {namespace}.live"),
        awkward_dir,
        get_reference_sql(jobs()[job]),
    )


def test_jobs_are_listed_and_run_by_name(spark, cli, sample_dir, tmp_path, capsys):
    cli("jobs")
    assert (
        "report_table_shapes: The size and the newest time" in capsys.readouterr().out
    )
    cli(f"run rollup_daily_category_activity --data {sample_dir} --output ~/result")
    assert (
        spark.read.parquet(str(tmp_path / "result")).filter("grain = 'all'").count()
        == 1
    )
    assert not spark.catalog.listDatabases("scratch_*")
