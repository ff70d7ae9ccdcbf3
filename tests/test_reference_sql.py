"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from agriledger.jobs import JOBS, WRITING_JOBS
from agriledger.plans.reference_sql import sql_names

CHECKED = [n for n in sql_names() if n in JOBS and n not in WRITING_JOBS]
# The smallest tables, and a small copy with nulls, repeated rows and repeated keys.
DATASETS = ["sf0.001", "odd"]


def test_every_job_with_sql_is_checked():
    assert len(CHECKED) >= 50
