"""Subscriber-retention analytics on Apache Spark: cleaning, segments, profiles, churn model,
report jobs, delivery-folder ingest and streaming KPIs."""
