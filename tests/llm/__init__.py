"""Tests for the corpus operators. All texts, pages, toxic examples and corrupt files are synthetic test data."""
