"""Loading a landing folder with good, broken, empty and unfinished uploads.  All claim rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from lakegate.operators.claims import typed_projection
from lakegate.plans.claims import ClaimsLake, bronze_partition, fact_table, ingest_bronze
from lakegate.plans.landing import landed_files, landed_rows, load_folder
from lakegate.plans.store import Fs
from lakegate.specs import BRONZE_COLUMNS, BRONZE_DDL
from tests.conftest import normalise

COLUMNS = [c for c in BRONZE_COLUMNS if c not in ("source_system", "run_date")]


def claims(n: int, **changed) -> pa.Table:
    """Claim rows as text; ``changed`` replaces whole columns."""
    rows = {c: [f"{c}-{i}" for i in range(n)] for c in COLUMNS}
    rows |= {"claim_amount": ["12.50"] * n, "service_date": ["2025-06-01"] * n, "loaded_at": ["2025-06-02 03:04:05"] * n}
    return pa.table({c: pa.array(v) if c in changed else pa.array(v, pa.string()) for c, v in (rows | changed).items()})


def test_good_files_load_whatever_lies_beside_them(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    done, waiting = (f"{root}/landing/source_system=A%2FB/run_date=2025-06-0{d}" for d in (2, 3))
    for folder in (done, waiting):
        os.makedirs(folder)
        pq.write_table(claims(3), f"{folder}/good.parquet")
    open(f"{done}/_SUCCESS", "w").close()
    # Two equal rows are both loaded: they are re-sent claims.
    pq.write_table(pa.concat_tables([claims(2), claims(2)]), f"{done}/twice sent 50%.parquet")
    pq.write_table(claims(2, claim_amount=["1.00", "n/a"]), f"{done}/bad value.parquet")
    pq.write_table(claims(2, claim_amount=[1.0, 2.0]), f"{done}/numbers.parquet")
    pq.write_table(claims(0), f"{done}/no rows.parquet")
    pq.write_table(claims(5), f"{done}/unfinished.parquet.tmp")
    open(f"{done}/empty.parquet", "w").close()
    with open(f"{done}/text.parquet", "w") as out:
        out.write("not a table")
    pq.write_table(claims(3000), f"{done}/damaged.parquet", compression="none", use_dictionary=False)
    with open(f"{done}/damaged.parquet", "r+b") as out:
        out.seek(2000)
        out.write(b"\xff" * 60000)

    lake = ClaimsLake(f"{root}/lake")
    found = {(r["run_date"].day, r["file_name"]): tuple(r[3:]) for r in load_folder(spark, lake, f"{root}/landing").collect()}
    assert found == {
        (2, "good.parquet"): ("loaded", 3, 3),
        (3, "good.parquet"): ("waiting", 0, 0),
        (2, "twice sent 50%.parquet"): ("loaded", 4, 4),
        (2, "bad value.parquet"): ("skipped", 2, 0),
        (2, "numbers.parquet"): ("unreadable", 0, 0),
        (2, "no rows.parquet"): ("empty", 0, 0),
        (2, "unfinished.parquet.tmp"): ("unfinished", 0, 0),
        (2, "empty.parquet"): ("empty", 0, 0),
        (2, "text.parquet"): ("unreadable", 0, 0),
        (2, "damaged.parquet"): ("unreadable", 0, 0),
    }
    loaded = landed_rows(spark, f"{root}/landing").where("run_date = '2025-06-02' and source_file in ('good.parquet', 'twice sent 50%.parquet')")
    want = normalise(typed_projection(loaded).collect())
    assert normalise(fact_table(spark, lake).collect()) == want and len(want) == 7

    # The next day completes; what was loaded before is not loaded again.
    open(f"{waiting}/_SUCCESS", "w").close()
    again = {(r["run_date"].day, r["file_name"]): tuple(r[3:]) for r in load_folder(spark, lake, f"{root}/landing").collect()}
    assert again[2, "good.parquet"] == ("already loaded", 3, 0) and again[3, "good.parquet"] == ("loaded", 3, 3)
    assert fact_table(spark, lake).count() == 10


def test_source_systems_without_a_name_come_back_unchanged(spark):
    lake = ClaimsLake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    day = dt.date(2025, 6, 2)
    rows = [tuple(day if c == "run_date" else system if c == "source_system" else "x" for c in BRONZE_COLUMNS) for system in ("", None, "A")]
    source = spark.createDataFrame(rows, BRONZE_DDL)
    for _ in range(2):
        assert ingest_bronze(spark, lake, source, day) == "succeeded"
        assert normalise(bronze_partition(spark, lake, day).collect()) == normalise(rows)


def test_a_landing_folder_is_not_listed_file_by_file_on_the_driver(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day in (2, 3):
        os.makedirs(f"{root}/source_system=A+B%2F/run_date=2025-06-0{day}")
        open(f"{root}/source_system=A+B%2F/run_date=2025-06-0{day}/made up.parquet", "w").close()
    open(f"{root}/source_system=A+B%2F/run_date=2025-06-02/_SUCCESS", "w").close()
    monkeypatch.delattr(Fs, "files")
    found = [tuple(r)[:5] for r in landed_files(spark, root).orderBy("run_date").collect()]
    assert found == [("A+B/", dt.date(2025, 6, day), "made up.parquet", 0, day == 2) for day in (2, 3)]
