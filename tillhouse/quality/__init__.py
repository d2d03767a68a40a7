"""Data quality: declarative checks, rejected rows, profiling, reconciliation and load audits."""
