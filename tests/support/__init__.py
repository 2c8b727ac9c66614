"""Synthetic test data builders and plain-Python reference implementations of the library's rules."""

import pytest

pytest.register_assert_rewrite("tests.support.frames")
