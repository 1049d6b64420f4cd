"""The command line."""

import inspect

import pytest

from lakelore import cli
from lakelore.models import HashingEmbedder

NARROW = HashingEmbedder(dimension=8)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_needs_only_a_session_and_a_data_folder():
    for job in cli.discover_jobs().values():
        parameters = inspect.signature(job).parameters.values()
        required = [each.name for each in parameters if each.default is each.empty]
        assert required == ["spark", "data_dir"]


def test_a_result_is_printed(handmade, capsys):
    cli.main(["top_states", "--data", handmade.path, "--rows", "1"])
    assert "total_revenue" in capsys.readouterr().out


def test_options_and_models_reach_the_job(spark, handmade, out):
    model = ["--embedder", f"{__name__}:NARROW", "--batch-size", "2"]
    cli.main(["embed_text", "--data", handmade.path, "--save", out, *model])
    assert {row.dimension for row in spark.read.parquet(out).collect()} == {8, None}


def test_an_option_of_another_job_is_refused(handmade):
    with pytest.raises(SystemExit):
        cli.main(["top_states", "--data", handmade.path, "--reindex"])
