import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import coldtally
from coldtally.cli import build_parser, run_job
from coldtally.jobs import JOBS


def parse(line: str):
    return build_parser().parse_args(line.split())


@pytest.mark.parametrize("name", JOBS)
def test_job_help_includes_docstring_summary(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse(f"{name} --help")
    assert JOBS[name].__doc__.splitlines()[0] in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    options = parse(
        "dashboard_refresh --output out --stage-min-date none --sla-min-date 2026-02-01"
        " --deadline-days 3 --run-time 2026-08-09T10:11"
    )
    assert (options.stage_min_date, options.sla_min_date) == (None, date(2026, 2, 1))
    assert (options.deadline_days, options.run_time) == (
        3,
        datetime(2026, 8, 9, 10, 11),
    )


@pytest.mark.parametrize(
    "line", ["pending_report", "order_summary --date-order alphabet"]
)
def test_rejects_missing_output_or_invalid_choice(line):
    with pytest.raises(SystemExit, match="2"):
        parse(line)


def test_job_failure_exits_with_nonzero_code(tmp_path):
    line = f"-m coldtally all_reports_run --master local[1] --source {tmp_path} --output {tmp_path}"
    import_root = Path(coldtally.__file__).parents[1]
    command = [sys.executable, *line.split()]
    result = subprocess.run(command, cwd=import_root, capture_output=True, timeout=300)
    assert result.returncode == 1 and b"all_reports_run failed" in result.stderr
