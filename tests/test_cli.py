import pytest

from tests.helpers import rows_of
from tillwise import cli
from tillwise.operators.interactions import aggregate_pairs
from tillwise.sources.tables import Tables
from tillwise.streaming.hit_monitor import HitMonitor
from tillwise.streaming.interactions import InteractionStream


def test_every_job_is_listed_with_a_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_stream_rerun_is_idempotent(spark, odd_dir, tmp_path):
    purchases_df = Tables(spark, odd_dir).purchases
    purchases_df.write.parquet(f"{tmp_path}/in")
    for _ in range(2):
        cli.main(
            [
                "stream",
                "interactions",
                "--source",
                f"{tmp_path}/in",
                "--output",
                f"{tmp_path}/out",
            ]
        )
    assert rows_of(InteractionStream(spark, f"{tmp_path}/out").result()) == rows_of(
        aggregate_pairs(purchases_df)
    )


def test_hits_stream_requires_data_option(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    tables.purchases.write.parquet(f"{tmp_path}/in")
    command = [
        "stream",
        "hits",
        "--source",
        f"{tmp_path}/in",
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(SystemExit):
        cli.main(command)
    cli.main([*command, "--data", odd_dir])
    report_df = HitMonitor(spark, f"{tmp_path}/out", tables.candidate_pairs).result()
    assert rows_of(report_df, "week_no") == rows_of(
        tables.purchases.select("week_no").distinct()
    )


def test_output_option_is_rejected_when_nothing_is_written(odd_dir, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["run", "basket_totals", "--data", odd_dir, "--output", str(tmp_path)])
