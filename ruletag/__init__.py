"""Rule-driven user-profile tagging on Spark.

Reads tag rules from a catalog table, loads the user data each model's descriptor
points to, assigns tags by date band, exact value or a user-written matcher, merges
them into each user's stored tag set and commits the result as a new profile version.
"""

__version__ = "0.1.0"
