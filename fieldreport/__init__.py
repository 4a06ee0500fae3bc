"""Field-force activity reporting on Spark.

From tenant rosters (JSON documents in an object bucket) and tables of diagnostic tests
and prescriptions, the package computes month-to-date metrics per doctor and employee,
rolls them up a four-level management hierarchy (MR < ABM < RBM < SM) against camp
quotas, marks vacant or stray posts, and writes ordered subtotal reports for every
tenant in one distributed run.

Every function returns a lazy DataFrame; nothing is collected to the driver except
a handful of scalar parameters.
"""

from fieldreport.sources.tables import Inputs, load_inputs

__all__ = ["Inputs", "load_inputs"]
