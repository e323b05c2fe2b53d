"""Files and database tables read in parts give the same rows as read whole. All rows are made up."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest
from roadwise.runtime import  with_conf
from roadwise.sources import csv as csvio


@pytest.mark.parametrize("part", ["64m", "5000", "700"])
def test_quoted_newlines_survive_any_size_of_parts(spark, part):
    folder, r, want = tempfile.mkdtemp(prefix="run-"), random.Random(5), []
    for number in range(2):
        rows = [(f"{number}-{i}", "".join(r.choice(["a", "b,", '"', "\n", "é ", "\n\n", '""', "x" * 9]) for _ in range(r.randrange(12))), r.choice(["z", "", " p "])) for i in range(300)]
        with open(os.path.join(folder, f"f{number}.csv"), "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator="\n" if number else "\r\n")
            out.writerows([("key", "a, heading", "v"), *rows])
        want += [tuple(v or None for v in row) for row in rows]
    sizes = {"spark.sql.files.maxPartitionBytes": part, "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    with with_conf(spark, sizes):
        lines = csvio.read_raw_csv(spark, folder, columns=["k", "t", "v"], by_name=True)
        assert [(x.k, x.t, x.v) for x in lines.orderBy("line_no").collect()] == want
