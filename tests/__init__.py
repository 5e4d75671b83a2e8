"""Tests for the chatterlake package."""

import pytest

pytest.register_assert_rewrite("tests.support")
