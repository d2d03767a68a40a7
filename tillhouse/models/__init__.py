"""Warehouse data models: staging, three dimension tables, the fact table and the sales summary."""
