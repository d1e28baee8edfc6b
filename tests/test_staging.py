"""Staging rules compared with expected-result SQL, plus hand-made edge cells."""

from decimal import Decimal
from string import Template

import pytest

from tallyhouse import jobs
from tallyhouse.functions.cells import clean_name, parse_time_cell, quantize_cell
from tallyhouse.operators import staging

from tests.helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = {
    "parse_sale_time": (jobs.parse_sale_time_job, staging.PARSE_SALE_TIME_SQL),
    "normalize_text": (jobs.normalize_text_job, staging.NORMALIZE_TEXT_SQL),
    "quantize_measures": (jobs.quantize_measures_job, staging.QUANTIZE_MEASURES_SQL),
    "stage_sheet_rows": (jobs.stage_sheet_rows_job, staging.STAGE_SHEET_ROWS_SQL),
    "drop_incomplete": (jobs.drop_incomplete_job, staging.DROP_INCOMPLETE_SQL),
    "price_warnings": (jobs.price_warnings_job, staging.PRICE_WARNINGS_SQL),
    "unparsable_times": (jobs.unparsable_times_job, staging.UNPARSABLE_TIMES_SQL),
    "check_sheet_headers": (jobs.check_sheet_headers_job, staging.CHECK_SHEET_HEADERS_SQL),
    "late_arriving_lines": (jobs.late_arriving_lines_job, staging.LATE_ARRIVING_LINES_SQL),
    "source_path_collisions": (jobs.source_path_collisions_job,
                               staging.SOURCE_PATH_COLLISIONS_SQL),
    "late_landing_workbooks": (jobs.late_landing_workbooks_job,
                               staging.LATE_LANDING_WORKBOOKS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_staging_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    d = data_dir(folder)
    got = spark_rows(job(spark, d))
    want = duck_rows(duck(d), Template(sql).substitute(jobs.DEFAULTS))
    assert_same_rows(got, want)


def test_cells(spark):
    cells = [
        (" 2026-01-18T23:30:00-05:00 ", "2.675", "　A-1\t"),
        ("2026-02-30", "0.125", "NA"),
        ("2026-01-01 24:00:00", "-0.004", " NA "),
        ("2026-01-12", "12.", "\xa0"),
        ("2026-01-12 10:00:00.5Z", "$12.00", None),
        ("2026-01-12Z", "1,234.50", "Orbit  post"),
        ("not a date", "99999999999.99", ""),
    ]
    df = spark.createDataFrame(cells, "t string, n string, s string")
    out = df.select(
        parse_time_cell("t").alias("t"), quantize_cell("n").alias("n"), clean_name("s").alias("s"),
    ).collect()
    import datetime as dt

    assert out[0].t.replace(tzinfo=None) == dt.datetime(2026, 1, 19, 4, 30)  # process runs in UTC
    assert [r.t is None for r in out] == [False, True, True, False, False, True, True]
    assert out[4].t.replace(tzinfo=None) == dt.datetime(2026, 1, 12, 10, 0, 0, 500000)
    assert [r.n for r in out] == [Decimal("2.67"), Decimal("0.12"), Decimal("0.00"),
                                  Decimal("12.00"), None, None, None]
    assert [r.s for r in out] == ["A-1", None, "NA", None, None, "Orbit  post", None]


def test_strip_matches_python(spark):
    from hypothesis import given, settings, strategies as st

    alphabet = st.sampled_from(list(" \t\n\xa0　 abcAB-1"))

    @settings(max_examples=30, deadline=None)
    @given(st.lists(st.text(alphabet=alphabet, max_size=8), min_size=1, max_size=20))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = [r.s for r in df.select(clean_name("s").alias("s")).collect()]
        want = [None if v in ("",) or v.strip() == "" else v.strip() for v in values]
        assert got == want

    check()


def test_rounding_matches_python(spark):
    import random

    rnd = random.Random(7)
    values = [f"{rnd.randint(0, 99999)}.{rnd.randint(0, 999):03d}" for _ in range(3000)]
    values += ["2.675", "2.665", "0.125", "0.375", "1.005", "-2.675"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.q for r in df.select(quantize_cell("s").alias("q")).collect()]
    want = [Decimal(f"{round(float(v), 2):.2f}") for v in values]
    assert got == want


def test_time_layouts_against_python(spark):
    import datetime as dt
    import re

    from tallyhouse.functions.cells import TIME_PATTERN

    def expected(text):
        s = text.strip()
        m = re.fullmatch(TIME_PATTERN.strip("^$"), s)
        if not m:
            return None
        date, clock, frac, zone = m.groups()
        try:
            base = dt.datetime.fromisoformat(f"{date}T{clock or '00:00:00'}")
        except ValueError:
            return None
        base = base.replace(microsecond=int((frac or "").ljust(6, "0") or 0))
        offset = dt.timedelta(0)
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return base - offset

    cells = ["2026-01-12T10:00:00.123456+05:30", "2026-01-12 10:00:00-00:00",
             "2026-01-12T10:00:00.5", "2026-01-12T10:00:00.5Z", "2026-01-12 23:59:59.000001-11:00",
             "2026-01-12Z", "2026-01-12T10:00", "2026-1-12", "2026-02-29", "2024-02-29",
             "2026-01-12 10:00:00.1234567", "\t2026-01-12 10:00:00　", "2026-01-12  10:00:00",
             "2026-01-12T25:00:00", "2026-01-12T10:61:00", "2026-01-12T10:00:00+5:00"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [r.t for r in df.select(parse_time_cell("t").alias("t")).collect()]
    want = [expected(c) for c in cells]
    assert [g.replace(tzinfo=None) if g else None for g in got] == want  # process runs in UTC
