"""cohortspark: longitudinal health-record analytics as Spark jobs.

Loaders type and clean raw claims, inpatient and signal tables; operators label
diabetes cohorts, build and cluster patient feature vectors, walk and compare a
patient-concept graph, turn hospital stays into visit sequences, and train, score
and evaluate classifiers with the rows staying on the executors.
"""

__version__ = "0.1.0"
