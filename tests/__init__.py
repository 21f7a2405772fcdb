"""Tests for the stopclock library."""
