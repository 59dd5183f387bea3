"""Tests for the LLM text preprocessing operators."""
