"""Every job with reference SQL must equal it on the small tables and on the
odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from worklens.plans import jobs
from worklens.plans.incident_sql import INCIDENT_SQL
from worklens.plans.reference_sql import ORACLE_SQL
from worklens.plans.timeline_sql import TIMELINE_SQL

from conftest import data_root
from oracle import assert_same_result, duckdb_over

FOLDERS = ("sf0.001", "odd")
SQL = {**ORACLE_SQL, **TIMELINE_SQL, **INCIDENT_SQL}
_CONNECTIONS = {}


def _connection(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duckdb_over(os.path.join(data_root(), folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    assert_same_result(getattr(jobs, name)(spark, root), _connection(folder), SQL[name])
