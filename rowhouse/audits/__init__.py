"""Data quality reports for raw dumps and loaded datasets. Audits never run a load."""
