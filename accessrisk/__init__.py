"""accessrisk: data-access audit and insider-risk analytics on Apache Spark.

From an access log and a user directory it builds per-user and per-role
behavioural baselines, derives deviation and policy features, scores every
event with an isolation forest plus rule boosts, and produces severity-ranked
alerts, incident reports, DLP verdicts, detection metrics and reporting
tables -- all as DataFrame transformations that scale with the cluster.
"""

__version__ = "0.1.0"
