"""credit_engine: credit-risk scoring analytics on Spark DataFrames.

Loan histories are rolled up into per-applicant features, features are
profiled and pruned, rare default labels are rebalanced, classifiers are
trained and compared, an acceptance threshold is chosen by expected profit,
and applicants are scored and explained in bulk.  Every step is a function
from DataFrame to DataFrame (or a ``pyspark.ml`` stage), so Catalyst plans
the whole job and nothing but small fitted parameters reaches the driver.
"""

__version__ = "0.1.0"
