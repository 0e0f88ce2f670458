"""Ingest, profile, enrich and clean real-estate listing and sales extracts on Spark."""

from homeledger.datasets import DATASETS, LISTING, SOLD, Dataset

__all__ = ["DATASETS", "LISTING", "SOLD", "Dataset"]
