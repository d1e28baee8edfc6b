"""Row counts of workbooks, load runs and outdated answers compared with expected-result SQL."""

from string import Template

import pytest

from tallyhouse import jobs
from tallyhouse.operators import history

from tests.helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = {
    "check_row_counts": (jobs.check_row_counts_job, history.CHECK_ROW_COUNTS_SQL),
    "load_history": (jobs.load_history_job, history.LOAD_HISTORY_SQL),
    "outdated_report_answers": (jobs.outdated_report_answers_job,
                                history.OUTDATED_REPORT_ANSWERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_history_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    d = data_dir(folder)
    want = duck_rows(duck(d), Template(sql).substitute(jobs.DEFAULTS))
    assert want
    assert_same_rows(spark_rows(job(spark, d)), want)


def test_empty_fact(spark):
    d = data_dir("sf0.001")
    empty = jobs.read_table(spark, d, "fact_sales_line").where("false")
    assert not history.outdated_report_answers(
        jobs.read_table(spark, d, "report_requests"), empty).count()
    runs = history.load_history(jobs.read_table(spark, d, "load_log"), empty)
    assert {r.fact_rows_after for r in runs.collect()} == {0}
