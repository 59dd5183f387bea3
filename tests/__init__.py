"""Tests for the wardbook library."""
