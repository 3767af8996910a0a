"""Test the batch pipeline end to end from source files, through the CLI and across restarts."""

from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    customer,
    order,
    update,
    write_table,
)
from tillworks import cli
from tillworks.catalog import JOBS
from tillworks.plans import silver
from tillworks.sources.delimited import SourceFiles
from tillworks.streaming.alerts import CANCELLATIONS_TABLE

# The customer and password are dummy test values.
EXPORTS = {
    "departments": ["1|Home"],
    "categories": ["1,1,Rugs", "2,,Lamps"],
    "products": ["1|1|rug||600|", "2|2|lamp||10|"],
    "customer": ["1|Ada|Quill|ada@shop.example|made-up||||"],
    "orders": ["1|2024-03-05|1|CANCELED", "2|2024-04-01|1|PAID", "3||1|PAID"],
    "order_items": ["1|1|1|2|1200|600", "2|2|2|1|10.01|10", "3|2|2|0|10|10"],
}


def write_exports(export_dir: Path, **overrides: list[str]) -> str:
    for entity, lines in (EXPORTS | overrides).items():
        (export_dir / entity).mkdir(parents=True)
        (export_dir / entity / f"{entity}.csv").write_text("\n".join(lines))
    return str(export_dir)


@pytest.fixture
def source(spark, tmp_path) -> SourceFiles:
    return SourceFiles(spark, write_exports(tmp_path / "source"))


@pytest.fixture
def command(spark, lake):
    with patch.object(cli, "build_session", return_value=spark):
        yield lambda *args: cli.main([*map(str, args), "--lake", lake.root])


def test_cli_lists_and_runs_jobs_by_name(command, sample_dir, lake, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    command("run", "silver_departments", "--data", sample_dir)
    assert lake.has("silver/departments")
    with pytest.raises(SystemExit, match="--as-of"):
        command(
            "run", "silver_departments", "--data", sample_dir, "--as-of", "2024-01-01"
        )
