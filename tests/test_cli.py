"""Test the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from shopstrata.catalog import QUERIES
from shopstrata.cli import main
from shopstrata.sources.schemas import CUSTOMER
from shopstrata.streaming.launch import STREAMS
from tests.marketplace import Marketplace

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_available_input(spark, tmp_path, name):
    shop = Marketplace()
    shop.account("buyer")
    shop.order("order", "buyer", "2018-01-10 12:00:00", hours=(1, 2, 3, 4))
    for table in STREAMS[name].streams:
        pq.write_to_dataset(shop.table(table), tmp_path / table)
    labels_df = spark.sql(
        f"SELECT 'buyer' AS {CUSTOMER}, 0 AS k_cluster, 'Gold' AS rfm_level"
    )
    pq.write_table(labels_df.toArrow(), tmp_path / "labels.parquet")

    path_args = [f"--tables={shop.write(tmp_path)}", f"--arrivals={tmp_path}"]
    assert main(["stream", name, *path_args, f"--folder={tmp_path}/job"]) == 0
    assert STREAMS[name].job(spark, f"{tmp_path}/job").result().count() == 1


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ([], "no model has been saved"),
        (["--window-end=2016-01-01"], "ends before it starts"),
        (["--database=absent.json"], "does not describe a database"),
    ],
)
def test_expected_errors_are_reported_without_traceback(
    tmp_path, capsys, options, message
):
    path_args = [
        f"--{flag}={tmp_path}/{flag}" for flag in ("exports", "stages", "model")
    ]
    assert main(["score", *path_args, *options]) == 1
    assert message in capsys.readouterr().err
