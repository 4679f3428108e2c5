from inspect import signature

import pytest

from tests.builders import message, make_order_message
from tests.compare import assert_rows
from tidemill import cli
from tidemill.schema import CUSTOMERS

WRITING_JOBS = [
    name
    for name, job in cli.get_builtin_jobs().items()
    if "lake_dir" in signature(job).parameters
]


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a helper that runs a CLI command in the test Spark session, checks its exit code and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_jobs_command_lists_all_jobs_with_descriptions(run):
    lines = run("jobs").splitlines()
    assert len(lines) == len(cli.get_builtin_jobs()) > 80
    assert all(line.endswith(".") for line in lines)


def test_run_command_prints_or_writes_job_output(spark, run, data_root, tmp_path):
    assert '"order_id"' in run("run", "top_by_key", data_root / "sf0.001")
    run("run", "table_preview", data_root / "sf0.001", "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


@pytest.mark.parametrize("job", WRITING_JOBS)
def test_job_rerun_preserves_row_counts(run, data_root, lake, job):
    def run_and_count():
        run("run", job, data_root / "sf0.001", "--lake", lake.root)
        return {name: lake.read(name).count() for name in lake.table_names()}

    assert run_and_count() == run_and_count()
    assert lake.files.exists(lake.root)


def test_deleted_customers_are_erased_from_streamed_history(run, inbox, lake):
    log = [
        (1, {"customer_id": 1, "name": "Gone"}),
        (2, {"customer_id": 2, "name": "Here"}),
        (1, None),
    ]
    log.insert(0, (1, {"customer_id": "1", "name": "Known by the key alone"}))
    inbox.deliver(
        "topic_messages",
        [message(CUSTOMERS, offset, *entry) for offset, entry in enumerate(log)],
    )
    path_args = ["--archive", inbox.path("topic_messages"), "--lake", lake.root]
    run("stream", *path_args)
    assert (
        run("erase", *path_args, status=1).split()
        == lake.table(CUSTOMERS.name).unused_folders()
    )
    expected = [(1, None), (2, "Here"), (None, None), (None, None)]
    assert_rows(lake.read(CUSTOMERS.name).select("customer_id", "name"), expected)
    versions = [lake.table(name).version() for name in lake.table_names()]
    run("erase", *path_args, status=1)
    assert [lake.table(name).version() for name in lake.table_names()] == versions


def test_tables_can_be_streamed_to_plain_parquet_and_profiled(run, inbox, lake):
    inbox.deliver(
        "topic_messages",
        [
            make_order_message(1, "2024-01-01", 5),
            make_order_message(2, "2024-01-05", 7),
        ],
    )
    lake_args = ["--lake", lake.root, "--format", "parquet"]
    run(
        "stream",
        "--archive",
        inbox.path("topic_messages"),
        *lake_args,
        "--metrics",
        "final"
    )
    assert '"total_sales":5.0' in run(
        "profile", "orders", "final_order_metrics", *lake_args
    )


def test_backup_and_restore_reject_nonexistent_paths(run, tmp_path):
    run(
        "backup", "--lake", tmp_path / "nowhere", "--to", tmp_path / "backups", status=2
    )
    run(
        "restore",
        tmp_path / "backups",
        "--lake",
        tmp_path / "new",
        "--source-lake",
        tmp_path / "source",
        status=2,
    )
    assert not list(tmp_path.iterdir())
