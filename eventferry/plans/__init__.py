"""Batch jobs and multi-stage pipelines: loads, exports, replication and table maintenance."""
