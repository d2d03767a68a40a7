"""Debugging jobs that run individual refresh steps in isolation to trace how a row was produced."""
