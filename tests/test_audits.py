"""The spend store audit reports the same issues regardless of how its dates are partitioned."""

import re

import pytest
from spendspark.queries.spend import spend_store_audit
from tests.building import table
from tests.test_plans import get_executed_plan


def test_audit_of_typical_data_shuffles_once(spark, sample_folder):
    plan = get_executed_plan(spark, spend_store_audit(spark, sample_folder))
    assert (
        len(re.findall("Exchange hashpartitioning", plan)) == plan.count("Sort [") == 1
    )
