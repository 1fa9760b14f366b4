"""Data quality reports on raw exports, rejected rows and cleaned data."""
