"""Test the CLI against the demo dataset."""

import json

import pytest

from hazeline.catalog import get_named_queries
from hazeline.cli import main


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args: object) -> str:
        main(list(map(str, args)))
        return capsys.readouterr().out

    return invoke_cli


def test_named_queries_can_be_listed_and_run(run, small_data):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(
        get_named_queries()
    )
    assert "good_air_percentage" in run("query", "good_air_days", small_data)
