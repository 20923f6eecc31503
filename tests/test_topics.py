"""Latent components of reviews against NumPy."""

import numpy as np
import pytest

from ledgerline.plans import reviews


def test_reviews_are_cleaned_once_for_all_passes(spark, small):
    documents, n = reviews._documents(spark, small)
    assert documents.count() == n > 0
    assert documents.inputFiles() == []  # stored, so no pass reads and cleans the reviews again
