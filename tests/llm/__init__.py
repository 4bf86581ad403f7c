"""Tests for the corpus operators. All texts, credentials and insults in these tests are synthetic."""
