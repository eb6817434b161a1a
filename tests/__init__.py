"""Tests for the library. All people, ids, phone numbers and addresses in the test data are synthetic."""
