"""runqc: quality-control analytics of DNA sequencing runs on Spark.

Loads drop folders of run and metric files into a Parquet star schema with
header, type and key checks, and answers a laboratory's questions as plain
DataFrames: activity by year, platform, protocol and instrument; metric means
and trends per flowcell and reagent kit; where a run sits among comparable
runs.
"""

from runqc.warehouse import Warehouse

__all__ = ["Warehouse"]
