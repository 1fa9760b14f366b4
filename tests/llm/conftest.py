"""Shared fixtures for the sample corpus and PII detector."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millwright.llm.pii import PiiDetector
from millwright.llm.pii_examples import generate_synthetic_examples


@pytest.fixture(scope="session")
def sample_corpus(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def detector(spark: SparkSession) -> PiiDetector:
    return PiiDetector.learn(generate_synthetic_examples(spark))
