"""The standing reports come from the named tables and equal those computed from the change logs."""

from __future__ import annotations

import uuid

import pytest

from starmart import jobs
from starmart.operators.star import Star
from starmart.plans.warehouse import REPORTS, STAR_TABLES, Warehouse, run_reports
from starmart.sources.staging import Staging
from tests.conftest import data_dir
from tests.helpers import as_bag, normalize
from tests.test_plans import plan_text


@pytest.fixture
def database(spark):
    name = f"star_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_reports_read_the_stored_tables_only(spark, scratch, database):
    folder = data_dir("sf0.001")
    warehouse = Warehouse(spark, scratch, database)
    star = Star(Staging(spark, folder))
    warehouse.publish(star)
    for name, df in star.tables().items():
        assert as_bag(spark.table(f"{database}.{name}").collect()) == as_bag(df.collect())
    overview = {r.report: r for r in run_reports(warehouse).collect()}
    assert set(overview) == set(REPORTS)
    for name, (make, money) in REPORTS.items():
        if name != "star_detail":  # its plan starts from checkpointed rows
            plan = plan_text(make(warehouse))
            assert "stg_" not in plan and "FileScan" in plan
        expected = [tuple(normalize(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()]
        stored = spark.table(f"{database}.{name}")
        assert [tuple(normalize(v) for v in r) for r in stored.collect()] == expected
        assert (overview[name].rows, overview[name].columns) == (len(expected), stored.columns)
        total = sum(r[money] or 0 for r in stored.collect()) if money else None
        assert overview[name].revenue is None if money is None else float(overview[name].revenue) == pytest.approx(total)
    assert as_bag(run_reports(warehouse).collect()) == as_bag(overview.values())


def test_a_new_session_finds_the_tables_by_their_folder(spark, scratch, database):
    warehouse = Warehouse(spark, scratch, database)
    with pytest.raises(FileNotFoundError):
        warehouse.name("dim_date")
    warehouse.store.write("dim_date", Star(Staging(spark, data_dir("sf0.001"))).dim_date)
    warehouse.name("dim_date")
    assert warehouse.table("dim_date").count() > 0 and len(STAR_TABLES) == 5
