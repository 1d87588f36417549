"""Helpers that build test inputs and compare results."""
