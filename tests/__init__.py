"""Test suite for shopstrata."""

import pytest

pytest.register_assert_rewrite("tests.support")
