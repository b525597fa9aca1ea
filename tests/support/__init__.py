"""Shared test helpers: table builders, result assertions and row-by-row reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.rows", "tests.support.nightly_by_hand")
