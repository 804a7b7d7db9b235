"""Tests for the text operators. All text, addresses and numbers in these tests are synthetic."""
