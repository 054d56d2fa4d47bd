"""Every job that states its result as reference SQL returns exactly that result."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import bedcast.plans
from tests.conftest import assert_same_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(bedcast.plans.__path__):
        mod = importlib.import_module(f"bedcast.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                job = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
