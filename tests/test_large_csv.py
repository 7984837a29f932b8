"""One large CSV file read in blocks: records that cross them, odd line ends, and refused files."""

import csv
import io
import os
import random

import pytest

from panelkit import preset
from panelkit.plans.publish import load_large_csv
from tests.compare import assert_same_rows

BLOCK = "spark.sql.files.maxPartitionBytes"
OPEN = "spark.sql.files.openCostInBytes"


@pytest.fixture(params=[150, 1 << 20])
def blocks(spark, request):
    """Blocks of a few bytes, so that records cross one or more of them."""
    before = {k: spark.conf.get(k) for k in (BLOCK, OPEN)}
    spark.conf.set(BLOCK, request.param)
    spark.conf.set(OPEN, 1)
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_file_replaces_the_panel_or_is_refused(spark, scratch):
    # Made up for the test: a household id with a newline, a comma and a quote.
    row = '"h\n,""1",2010,4,"Z001","Z001-2010-04",6.5' + "," * 21
    good = ",".join(preset.RAW_COLUMNS) + "\n" + f"{row}\n" * 40
    want = [('h\n,"1', 2010, 4, "Z001", "Z001-2010-04", 6.5, *[None] * 21)] * 40
    path = write(scratch, "large.csv", good)
    assert_same_rows(load_large_csv(spark, path).collect(), want)
    # Too many fields, an unparsable value, a quote that never ends: the panel stays.
    for bad in ("h" + "," * 27, "h,n/a,4", 'h,2010,4,"Z001'):
        write(scratch, "large.csv", f"{good}{bad}\n{row}\n")
        assert_same_rows(load_large_csv(spark, path).collect(), want)
    write(scratch, "large.csv", good.split("\n")[0])
    assert load_large_csv(spark, path).count() == 0
