"""riskledger: Spark jobs for operational risk registers and their action
plans, from raw exports and REST payloads to monthly snapshots, lifecycle
statuses and the reports built on them."""

__version__ = "0.1.0"
