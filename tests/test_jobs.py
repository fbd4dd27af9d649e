"""Every job with a fixed result, against its brute-force version and its SQL."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from types import SimpleNamespace

import duckdb
import pytest

from hearthset.cli import get_all_jobs
from hearthset.plans.sql import load_statements
from hearthset.sources.schemas import SCHEMAS
from hearthset.sources.tables import table_path
from tests.brute_force import BruteForce
from tests.result_schemas import assert_schema
from tests.support import assert_same_rows, collect_rows

JOBS = {name: job for name, job in get_all_jobs().items() if hasattr(BruteForce, name)}


@pytest.fixture(scope="module")
def result_of(spark, request):
    """A job's columns and rows. On small tables one job leaves most cores idle, so several run at once."""
    selected = {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }

    def run(job, data_dir):
        result = assert_schema(job.__name__, job(spark, data_dir))
        return SimpleNamespace(columns=result.columns, rows=collect_rows(result))

    @cache
    def run_selected(data_dir):
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(run, job, data_dir)
                for name, job in JOBS.items()
                if name in selected
            }

    return lambda name, tables: run_selected(tables.data_dir)[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_equals_brute_force(result_of, tables, name):
    assert_same_rows(result_of(name, tables).rows, getattr(tables, name)())


def test_the_other_jobs_have_their_columns_too(spark, empty, tmp_path):
    (tmp_path / "folder").mkdir()
    (tmp_path / "catalog.json").write_text("{}")
    inputs = dict.fromkeys(
        ("scan_image_folder", "decode_image_folder", "unpack_image_store"),
        f"{tmp_path}/folder",
    )
    inputs["index_catalog_file"] = f"{tmp_path}/catalog.json"

    def check(name):
        collect_rows(
            assert_schema(
                name, get_all_jobs()[name](spark, inputs.get(name, empty.data_dir))
            )
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check, sorted(set(get_all_jobs()) - set(JOBS))))


@pytest.mark.parametrize("name", load_statements())
def test_job_equals_its_sql(result_of, given, name):
    with duckdb.connect() as database:
        for table in SCHEMAS:
            database.read_parquet(table_path(given.data_dir, table)).create_view(table)
        expected = database.sql(load_statements()[name])
        assert result_of(name, given).columns == expected.columns
        assert_same_rows(result_of(name, given).rows, expected.fetchall())
