import pytest

from dimkeep import Warehouse, insert
from dimkeep.cli import EXIT_LOAD_REJECTED, build_parser, main
from dimkeep.functions.dates import today
from dimkeep.jobs.catalog import all_jobs
from dimkeep.jobs.run import AS_OF_VARIABLE
from dimkeep.plans.dimensions import CHANNELS, INITIAL_CHANNELS
from tests.support import (
    customer,
    make_message,
    read_target_rows,
    tuples,
    write_sources,
)


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())


def test_parser_rejects_unsupported_job_options():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["check_gender", "--source", "in", "--target", "out"])


def test_rejected_load_sets_exit_code(spark, tmp_path, target, capsys):
    source_dir = write_sources(tmp_path, customers_core=[customer(1)])
    command = ["load_country", "--source", source_dir, "--target", target]
    assert [main(command), main(command)] == [0, EXIT_LOAD_REJECTED]
    assert "PK_COUNTRY" in capsys.readouterr().out
    assert read_target_rows(spark, target, "country", "country_id") == [(1,)]


@pytest.mark.parametrize(
    ("options", "offenders"), [([], []), (["--as-of", "2000-01-01"], [(1,)])]
)
def test_as_of_date_defaults_to_today(spark, tmp_path, monkeypatch, options, offenders):
    monkeypatch.delenv(AS_OF_VARIABLE)
    source_dir = write_sources(
        tmp_path, customer_feed=[make_message(1, 1, cust_year_of_birth=today().year)]
    )
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "check_birth_year",
                "--source",
                source_dir,
                "--output",
                output_dir,
                *options,
            ]
        )
        == 0
    )
    assert tuples(spark.read.parquet(output_dir).select("feed_id")) == offenders


def test_alters_and_queries_existing_table_by_name(spark, tmp_path, target, capsys):
    Warehouse(spark, target).create(INITIAL_CHANNELS)
    alter_command = ["alter_table", "--target", target, "--table", "channels"]
    assert (
        main(
            [
                *alter_command,
                "--width",
                "channel_class=40",
                "--drop-rule",
                "CK_CHANNEL_CLASS",
            ]
        )
        == 0
    )
    row_sql = "SELECT 1 AS channel_id, 'Shop' AS channels_desc, 'Mail order and telephone' AS channel_class"
    insert(Warehouse(spark, target).table("channels"), spark.sql(row_sql))

    for rejected_args in (
        ["--width", "channel_class=20"],
        ["--add-check", "CK_ID:channel_id:channel_id > 1"],
    ):
        assert main([*alter_command, *rejected_args]) == EXIT_LOAD_REJECTED
    assert Warehouse(spark, target).table("channels").spec == CHANNELS.alter_column(
        "channel_class", width=40
    )
    assert (
        main(
            [
                "sql",
                "--target",
                target,
                "--query",
                "SELECT upper(channel_class) FROM channels",
            ]
        )
        == 0
    )
    assert "MAIL ORDER AND TELEPHONE" in capsys.readouterr().out
