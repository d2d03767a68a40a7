"""Maintain, rebuild and query the SCD Type 2 history of customer loyalty points."""
