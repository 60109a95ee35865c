"""End-to-end tests that run CLI commands in sequence on CSV files, as an operator would."""

import csv
import os
import re

import pytest

from tests.support import PURCHASE, collect_sorted_rows
from tillstream.cli import main
from tillstream.jobs.store import CompactStore, Report
from tillstream.schema import HEADER_NAMES, STORE_HEADER
from tillstream.sources.tables import PaymentStore
from tillstream.streaming.totals import StatisticsRefreshJob


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@name` to a path under `tmp_path`."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def write_csv(path, header: dict, row_overrides: list[dict]) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                header.values(),
                *(
                    [(PURCHASE | overrides)[name] for name in header]
                    for overrides in row_overrides
                ),
            ]
        )


def collect_yearly_totals(report_df) -> list[tuple]:
    return collect_sorted_rows(
        report_df.filter("level = 'year'"), "year", "txn_count", "total_vnd"
    )


def test_pipeline_from_ingestion_to_reports(run, tmp_path, folder, capsys):
    (tmp_path / "rate.html").write_text('<span class="text-success">1,000</span>')
    store_command = "store-payments --topic @topic --pages @pages --store @store --state @storage --once"
    for name, amount in [("before_any_rate", "$1"), ("afterwards", "$2")]:
        write_csv(
            tmp_path / "inbox" / f"{name}.csv",
            HEADER_NAMES,
            [{"amount": amount}, {"is_fraud": "Yes"}],
        )
        run("publish-files --inbox @inbox --topic @topic --state @publisher --once")
        run(store_command)
        run("refresh --store @store --state @refresh")
        run("fetch-rate --url file://@rate.html --pages @pages")
    assert collect_yearly_totals(StatisticsRefreshJob(folder / "refresh").result()) == [
        (2024, 1, 2000)
    ]

    write_csv(
        tmp_path / "old.csv",
        STORE_HEADER,
        [{"year": "2019", "amount_vnd": "156194.390625"}],
    )
    run("adopt --payments @old.csv --store @store")
    run("release --pages @pages --store @store --state @storage")
    run("refresh --store @store --state @refresh")
    run("snapshot --store @store --shared @shared")
    run("report --shared @shared --target @report")
    run("compact --store @store --target @compact")
    report_totals = collect_yearly_totals(Report(folder / "report").table.read())
    assert [row[:2] for row in report_totals] == [(2019, 1), (2024, 2)]
    assert (
        collect_yearly_totals(StatisticsRefreshJob(folder / "refresh").result())
        == report_totals
    )
    assert CompactStore(folder / "compact").table.read().count() == 3

    for command, expected_output in {
        "replay --topic @topic --state @replay --once": '"Is Fraud?":"Yes"',
        "console --topic @topic --state @console --pages @pages --starting earliest --once": "2000.00",
        "watch --table daily-totals --topic @topic --state @totals --once": "",
        "show --table daily-totals --state @totals": "73500.00",
    }.items():
        run(command)
        assert expected_output in capsys.readouterr().out


def test_late_file_with_epoch_mtime_is_processed_once_by_each_stage(
    run, tmp_path, folder
):
    def backdate_new_files(dir_name: str) -> None:
        for path in set((tmp_path / dir_name).rglob("*.*")) - existing_paths:
            os.utime(path, (0, 0))

    (tmp_path / "rate.html").write_text('<span class="text-success">100</span>')
    run("fetch-rate --url file://@rate.html --pages @pages")
    for delivery in ("first", "late"):
        existing_paths = set(tmp_path.rglob("*"))
        write_csv(tmp_path / "inbox" / f"{delivery}.csv", HEADER_NAMES, [{}])
        for source, command in {
            "inbox": "publish-files --inbox @inbox --topic @topic --state @publisher --once",
            "topic": "store-payments --topic @topic --pages @pages --store @store --state @storage --once",
            "pages": "release --pages @pages --store @store --state @storage",
            "store": "refresh --store @store --state @refresh",
        }.items():
            if delivery == "late":
                backdate_new_files(source)
            run(command)
    assert collect_yearly_totals(StatisticsRefreshJob(folder / "refresh").result()) == [
        (2024, 2, 26818)
    ]


def test_console_consumer_group_starts_at_latest_offset_and_resumes_with_current_rate(
    run, tmp_path, capsys
):
    for rate, expected_amounts in [(1, []), (2, ["268.18"]), (3, ["402.27"])]:
        (tmp_path / "rate.html").write_text(f'<span class="text-success">{rate}</span>')
        write_csv(tmp_path / f"{rate}.csv", HEADER_NAMES, [{}])
        run("fetch-rate --url file://@rate.html --pages @pages")
        run(f"publish-export --export @{rate}.csv --topic @topic")
        run(
            "console --topic @topic --state @console --pages @pages --group desk --once"
        )
        assert re.findall(r"\d+\.\d\d", capsys.readouterr().out) == expected_amounts


def test_chain_command_ingests_each_file_once(run, tmp_path, folder):
    (tmp_path / "rate.html").write_text('<span class="text-success">100</span>')
    run("fetch-rate --url file://@rate.html --pages @pages")
    write_csv(tmp_path / "inbox" / "a.csv", HEADER_NAMES, [{}, {}])
    for _ in range(2):
        run("chain --inbox @inbox --pages @pages --state @chain")
        assert collect_yearly_totals(
            Report(folder / "chain" / "report").table.read()
        ) == [(2024, 2, 26818)]


def test_export_can_be_published_or_backfilled(run, spark, tmp_path, folder):
    write_csv(tmp_path / "export.csv", HEADER_NAMES, [{}, {"errors": "Bad PIN"}])
    run("backfill --export @export.csv --store @store --rate 2 --splittable")
    assert collect_sorted_rows(PaymentStore(folder / "store").read(), "amount_vnd") == [
        ("268.18",)
    ]
    run("publish-export --export @export.csv --topic @topic")
    assert spark.read.parquet(str(tmp_path / "topic")).count() == 2


def test_cutover_can_be_rerun_without_duplicating_payments(
    run, spark, tmp_path, folder
):
    (tmp_path / "rate.html").write_text('<span class="text-success">100</span>')
    write_csv(
        tmp_path / "export.csv",
        HEADER_NAMES,
        [{"amount": "1", "year": "2023"}, {"amount": "1"}],
    )
    run("fetch-rate --url file://@rate.html --pages @pages")
    run("publish-export --export @export.csv --topic @topic")
    path_args = "--topic @topic --pages @pages --store @store --shared @shared --state @job --export @export.csv"
    for rate in (7, 9):
        run(f"cut-over --cutover 2024-01-01 {path_args} --rate {rate}")
        assert collect_yearly_totals(
            StatisticsRefreshJob(folder / "job" / "refresh").result()
        ) == [(2023, 1, rate), (2024, 1, 100)]
        assert spark.read.csv(str(tmp_path / "shared"), header=True).count() == 2


def test_scores_archived_topic_with_trained_model(run, spark, tmp_path):
    txns = [
        {"year": year} | overrides
        for year in ("2023", "2024")
        for overrides in [{}, {"mcc": "1", "is_fraud": "Yes"}] * 9
    ]
    write_csv(tmp_path / "export.csv", HEADER_NAMES, txns)
    run("train --export @export.csv --model @model --cutoff 2024-01-01")
    run("publish-export --export @export.csv --topic @topic")
    run("archive --topic @topic --state @keeper --once")
    run(
        "score --topic @keeper/archive --model @model --state @scorer --starting earliest --once"
    )
    scores_df = spark.read.parquet(str(tmp_path / "scorer" / "scores"))
    assert (
        collect_sorted_rows(scores_df.selectExpr("label", "score > 0.5 AS high"))
        == [(0, False)] * 18 + [(1, True)] * 18
    )


def test_redelivered_file_is_ingested_once(run, spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for day in ("monday", "tuesday"):
        write_csv(tmp_path / "inbox" / day / "a.csv", HEADER_NAMES, [{}, {}])
        run("ingest-files --inbox @inbox --state @ingest --once")
    assert spark.read.parquet(str(tmp_path / "ingest" / "landing")).count() == 2


@pytest.mark.parametrize(
    "line",
    [
        "console --topic @topic --state @state --pages @absent",
        "report --shared @absent --target @report",
        "compact --store @absent --target @compact",
        "query --name unheard_of --data @data",
    ],
)
def test_command_fails_on_missing_input(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code


def test_named_queries(run, spark, data_root, tmp_path, capsys):
    run("catalog")
    assert "stats_daily" in capsys.readouterr().out
    run(
        f"query --name weekday_hour_profile --data {data_root}/sf0.001 --target @result"
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 168
