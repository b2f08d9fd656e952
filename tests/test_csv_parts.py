"""CSV files are read in parts unless a field holds a line break."""

import pytest

from scoreline.schemas import COUNTRY
from scoreline.sources.csv import read_csv_inferred, stage_csv


@pytest.fixture
def small_parts(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("name, parted", [('Land "" {}', True), ("Land\n{}", False), ("Land\r{}", False)])
def test_large_files_are_read_in_parts(spark, tmp_path, small_parts, ending, name, parted):
    names = [name.format(n) for n in range(1000)]
    path = tmp_path / "country.csv"
    path.write_bytes(ending.join(["id,name", *(f'{n},"{text}"' for n, text in enumerate(names))]).encode())
    staged = stage_csv(spark, str(path), COUNTRY)
    assert sorted(map(tuple, staged.collect())) == [(n, text.replace('""', '"')) for n, text in enumerate(names)]
    assert (staged.rdd.getNumPartitions() > 1) == parted
    assert read_csv_inferred(spark, str(path)).count() == 1000
