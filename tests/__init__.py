"""Tests for the myolake library."""
