"""Payment-risk analytics on Spark.

Decode and clean payment messages, compute per-user ten-minute features,
train and evaluate the fraud classifier, score and route payments with
Structured Streaming, store scored payments once, and build the dashboard
reports -- each step a DataFrame function that Catalyst plans and the
cluster executes.
"""

__all__ = ["config", "schemas"]
