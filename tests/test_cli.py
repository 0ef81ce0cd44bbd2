"""Tests for the command-line interface."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.builders import place, demographic_update
from walkshed.cli import build_parser, job_arguments, main
from walkshed.config import CITY, Box, Filters, Rules
from walkshed.jobs import JOBS
from walkshed.sources.table import Table


def parse_job_arguments(*argv):
    return job_arguments(
        JOBS[argv[0]], vars(build_parser().parse_args([*argv, "--source", "in"]))
    )


def test_options_override_only_specified_defaults(tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"cohort_weight": 0.45}')

    assert parse_job_arguments(
        "tier_summary", "--max-miles", "2", "--excluded-ids"
    ) == {"filters": Filters(max_miles=2, excluded_ids=())}
    options = [
        "--output",
        "out",
        "--box",
        "-1",
        "1",
        "-2",
        "2",
        "--rules",
        str(rules_path),
    ]
    assert parse_job_arguments("city_mart_build", *options) == {
        "output_dir": "out",
        "region": replace(CITY, box=Box(-1, 1, -2, 2)),
        "rules": Rules(cohort_weight=Decimal("0.45")),
    }


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('{"walk_m": "far"}', "must be a number"),
        ('{"walk_m": 2000}', "at most reach_m"),
        ('{"gym_words": ["Yoga"]}', "lower case"),
        ('{"radius": 1}', "radius"),
    ],
)
def test_rejects_invalid_rules(tmp_path, capsys, text, complaint):
    (tmp_path / "rules.json").write_text(text)
    with pytest.raises(SystemExit):
        parse_job_arguments("gym_directory", "--rules", str(tmp_path / "rules.json"))
    assert complaint in capsys.readouterr().err


def test_list_command_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_failed_check_sets_exit_code_in_strict_mode(spark, land, out):
    source = land(places=[place("a", name=None)])
    command = [
        "model_test_suite",
        "--source",
        source,
        "--output",
        out,
        "--select",
        "gyms.*",
    ]

    assert main(command, spark) == 0
    assert Table(spark, f"{out}/results", "model_test_suite").read().count() == 6
    assert main([*command, "--strict"], spark) == 1


def test_table_restore_and_show_commands(spark, land, out, capsys):
    for n, area_id in enumerate(["first-area", "second-area"]):
        source = land(
            demographic_updates=[demographic_update(n, area_id, "2024-01-01")]
        )
        main(["demographics_full_refresh", "--source", source, "--output", out], spark)
    capsys.readouterr()

    for action in ("restore", "show"):
        assert main(["table", action, f"{out}/current_demographics"], spark) == 0
    stdout = capsys.readouterr().out
    assert (
        "version 3 of 3" in stdout
        and "first-area" in stdout
        and "second-area" not in stdout
    )
