"""The Spark plans against the plain-Python statement of the rules."""

import math
import pytest
from landed import data_dir
from ipolens.plans import queries as Q


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def test_failed_issues_have_no_valid_payload(spark):
    root = data_dir("odd")
    failed = Q.failed_issues(spark, root).collect()
    details = Q.ingest_issue_details(spark, root)
    keys = {(r["symbol"], r["start_date"]) for r in failed}
    assert not keys & {(r["symbol"], r["start_date"]) for r in details.collect()}
    assert len(keys) + details.count() == Q.ingest_issue_list(spark, root).count()
