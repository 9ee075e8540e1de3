"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.support import make_image, rows, write_tables
from vulnscope import cli


def test_job_accepts_options_and_saves_result(spark, tmp_path):
    location = write_tables(
        tmp_path / "tables", images=[make_image(n, pull_count=n) for n in range(5)]
    )
    options = ["--batch-size", "2", "--save-to", f"{tmp_path}/claimed"]
    cli.main(["claim_scan_batch", location, "--target", f"{tmp_path}/audit", *options])
    assert rows(pq.read_table(tmp_path / "claimed"), "position", "image_id") == [
        (1, 4),
        (2, 3),
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["query", "no_such_query", "folder"], "invalid choice"),
        (["copy_catalog", "jdbc:derby:one", "jdbc:derby:two#images"], "#<table>"),
    ],
)
def test_rejects_invalid_arguments_before_execution(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
