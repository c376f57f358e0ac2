"""Tests for the corpus operators. All texts, pages and URLs in these tests are synthetic."""
