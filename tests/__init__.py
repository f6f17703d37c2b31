"""Test suite for tapeworks."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
