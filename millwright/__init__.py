"""Spark ETL that builds a factory fact table from production, maintenance and roster exports."""

from millwright.plans.cleaning import clean_events, clean_operators, clean_readings
from millwright.plans.fact import build_fact_table
from millwright.plans.kpi import maintenance_kpis
from millwright.plans.plant import Delivery, Plant
from millwright.session import build_session
from millwright.sources.csv_files import read_csv

__all__ = [
    "Delivery",
    "Plant",
    "build_fact_table",
    "build_session",
    "clean_events",
    "clean_operators",
    "clean_readings",
    "maintenance_kpis",
    "read_csv",
]
