"""Settlement reconciliation of the card feed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from tallylake.settlement.files import parse_settlement_lines
from tallylake.sources.inputs import load
from tallylake.sources.lake import Lake
