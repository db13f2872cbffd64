"""Stored sender profiles: the same for any division into batches, and right against plain SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from fraudlens.plans import features
from fraudlens.plans.sql import reference_sql
from fraudlens.plans.tables import history
from table_checks import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_profiles_equal_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same_rows(features.sender_profiles(spark, folder), reference_sql("sender_profiles"), folder, ["nameOrig"])
