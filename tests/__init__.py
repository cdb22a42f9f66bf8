"""Tests of the library. Every row that they build is made up for the test."""

import pytest

pytest.register_assert_rewrite("tests.expected")
