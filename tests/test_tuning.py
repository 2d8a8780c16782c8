"""Tuning of tree models: sampled rows and features, minimum leaf sizes, and the search over folds."""

from __future__ import annotations

import numpy as np
import pytest
from loadsight.plans import tuning


def test_candidates_are_distinct_and_the_same_each_time():
    tried = tuning.candidates(10)
    assert tried == tuning.candidates(10) and len({spec.name for _, spec, _ in tried}) == len({(f, s) for f, _, s in tried}) == 30
